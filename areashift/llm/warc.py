"""Read WARC files into DataFrames with one row per record and parse their WARC and HTTP headers."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    when,
)

from areashift.functions.sql import exprs_by_name, literal, quoted

_RECORDS_PER_BATCH = 256
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*(\d{1,15})", re.IGNORECASE | re.MULTILINE
)
_URL_PATTERN = (
    r"(?s)^([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#@]*@)?([^/?#]*)([^?#]*)\??([^#]*)"
)

# Query parameters that only track visitors and do not identify a resource.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|fbclid|gclid|msclkid)(=|$)"


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into ``file``, ``record_no`` and raw ``record`` columns, one task per file.

    A truncated or corrupt file ends with a null record so that the data loss is visible. Each file is loaded fully
    into memory and must be under 2 GB, which is typical of crawler output.
    """

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"]):
                for chunk in batched(
                    enumerate(_split_records(content.as_buffer())), _RECORDS_PER_BATCH
                ):
                    record_numbers, records = zip(*chunk)
                    columns = [
                        pa.repeat(file_path, len(chunk)),
                        pa.array(record_numbers),
                        pa.array(records, pa.binary()),
                    ]
                    yield pa.record_batch(columns, ["file", "record_no", "record"])

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(split_files, "file string, record_no long, record binary")


def _split_records(content: pa.Buffer) -> Iterator[bytes | None]:
    stream = io.BufferedReader(pa.BufferReader(content))
    if content[:2].to_pybytes() == b"\x1f\x8b":
        stream = gzip.GzipFile(fileobj=stream)
    try:
        for line in stream:
            if not line.strip():
                continue
            header_lines = [line]
            while header_lines[-1].rstrip(b"\r\n"):
                header_lines.append(stream.readline())
            header_block = b"".join(header_lines)
            length_match = _CONTENT_LENGTH_PATTERN.search(header_block)
            if not (length_match and header_block.startswith(b"WARC/")):
                raise EOFError
            content_block = _read_exactly(stream, int(length_match[1]))
            yield header_block + content_block
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield None


def _read_exactly(stream: io.BufferedIOBase, length: int) -> bytes:
    """Read exactly ``length`` bytes in chunks, so that a corrupt length cannot trigger a huge allocation."""
    buffer = bytearray()
    while len(buffer) < length:
        if not (chunk := stream.read(min(length - len(buffer), 1 << 20))):
            raise EOFError
        buffer += chunk
    return bytes(buffer)


def parse_records(records: DataFrame, column: str = "record") -> DataFrame:
    """Parse each record into its WARC fields, HTTP ``status``, ``headers`` and ``payload``, dropping other columns.

    ``headers`` preserves order and duplicates, with lowercased names. Missing or malformed values are null, so a
    null record yields a row of nulls. Both CRLF and LF line endings are accepted. ``truncated`` is true if the
    record is marked as truncated, is shorter than its declared length, or has an unterminated HTTP header block.
    In the last case the payload is null.
    """
    warc_fields = {
        "record_id": "warc-record-id",
        "warc_type": "warc-type",
        "target_uri": "warc-target-uri",
        "profile": "warc-profile",
        "payload_digest": "warc-payload-digest",
    }
    is_marked_truncated = f"{header_value_expr('fields', 'warc-truncated')} IS NOT NULL"
    has_unterminated_headers = r"(http IS NOT NULL AND NOT (endswith(http, '\n\r\n') OR endswith(http, '\n\n')))"
    return (
        records.selectExpr(f"binary({quoted(column)}) AS record")
        .withColumns(exprs_by_name(head=_header_block_expr("record")))
        .withColumns(exprs_by_name(fields=_parse_headers("head")))
        .withColumns(
            exprs_by_name(
                declared=f"try_cast({header_value_expr('fields', 'content-length')} AS int)"
            )
        )
        .withColumns(
            exprs_by_name(block="substring(record, octet_length(head) + 1, declared)")
        )
        .withColumns(
            exprs_by_name(
                http=f"if(startswith(block, binary('HTTP/')), {_header_block_expr('block')}, NULL)"
            )
        )
        .selectExpr(
            *(
                f"{header_value_expr('fields', name)} AS {alias}"
                for alias, name in warc_fields.items()
            ),
            f"try_to_timestamp({header_value_expr('fields', 'warc-date')}) AS warc_date",
            f"{is_marked_truncated} OR octet_length(block) < declared OR {has_unterminated_headers} AS truncated",
            r"try_cast(regexp_extract(http, '^\\S+ +(\\d{3})') AS int) AS status",
            f"{_parse_headers('http')} AS headers",
            f"if({has_unterminated_headers}, NULL, substring(block, coalesce(octet_length(http), 0) + 1)) AS payload",
        )
    )


def header_value_expr(headers: str, name: str) -> str:
    """Return a SQL expression for a header's first non-empty value in a parsed list; null if there is none."""
    return f"get(filter({headers}, h -> h.name = {literal(name)} AND h.value != ''), 0).value"


def canonicalize_url(url: str) -> Column:
    """Normalize a URL to its canonical form; null if it is not an absolute URL.

    The scheme and host are lowercased. Credentials, default ports, fragments and tracking parameters are removed,
    an empty path becomes ``/``, and the remaining parameters are sorted.
    """
    trimmed_url = btrim(col(url), lit("<> \t"))
    scheme, authority, path, query = (
        regexp_extract(trimmed_url, _URL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    origin = lower(concat(scheme, lit("://"), authority))
    origin = regexp_replace(
        origin, r"^(http://.*?)\.?:80$|^(https://.*?)\.?:443$|\.?:?$", "$1$2"
    )
    query_params = sort_array(
        F.filter(
            split(query, "&"),
            lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
        )
    )
    base_url = concat(origin, when(path == "", "/").otherwise(path))
    return when(
        authority != "",
        concat_ws("?", base_url, nullif(array_join(query_params, "&"), lit(""))),
    )


def _header_block_expr(message: str) -> str:
    """Return a SQL expression for a message up to and including its first empty line, or all of it if it has none."""
    bytes_before = f"octet_length(substring_index(string({message}), '{{}}', 1))".format
    return f"string(substring({message}, 1, least({bytes_before(r'\n\r\n')} + 3, {bytes_before(r'\n\n')} + 2)))"


def _parse_headers(header_block: str) -> str:
    """Return a SQL expression that parses the lines after the first into name/value pairs.

    A line starting with a space or tab is a continuation of the previous one (header folding).
    """
    unfolded = (
        rf"regexp_replace(make_valid_utf8({header_block}), '\\r?\\n[ \\t]+', ' ')"
    )
    lines = rf"regexp_extract_all({unfolded}, '\\n([^:\\r\\n]+:[^\\r\\n]*)')"
    name = "lower(trim(substring_index(line, ':', 1)))"
    value = r"btrim(substring(line, instr(line, ':') + 1), ' \t')"
    return f"transform({lines}, line -> named_struct('name', {name}, 'value', {value}))"
