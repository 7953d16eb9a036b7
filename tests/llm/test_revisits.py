"""Tests for WARC parsing, URL canonicalization and revisit resolution. All records and credentials are synthetic."""

import gzip
import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from areashift.llm.queries import archived_revisits
from areashift.llm.revisits import resolve_revisits
from areashift.llm.warc import canonicalize_url, parse_records, read_records
from tests.expected import assert_same_rows
from tests.llm.brute_force import sha256

REVISIT_PROFILE_HEADER = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"
)
ALL_BYTES = bytes(range(256)) + b"\r\n\r\nWARC/1.1\r\n"


def record(record_id, warc_type, url, day, status, headers=(), payload=b"", fields=()):
    block = (
        "\r\n".join([f"HTTP/1.1 {status} X", *headers, "", ""]).encode() + payload
        if status
        else b""
    )
    lines = [
        "WARC/1.1",
        f"WARC-Type: {warc_type}",
        f"WARC-Record-ID: {record_id}",
        f"WARC-Date: 2024-01-{day:02}T00:00:00Z",
    ]
    lines += [
        f"WARC-Target-URI: {url}",
        *fields,
        f"Content-Length: {len(block)}",
        "",
        "",
    ]
    return "\r\n".join(lines).encode() + block


def make_response_record(record_id, url, day, *headers, payload=b"page", fields=()):
    return record(record_id, "response", url, day, 200, headers, payload, fields)


def make_revisit_record(record_id, url, day, *headers):
    return record(
        record_id, "revisit", url, day, 304, headers, fields=[REVISIT_PROFILE_HEADER]
    )


def parse_and_resolve_revisits(table, records):
    parsed_df = parse_records(
        table([(content,) for content in records], "record binary")
    )
    return resolve_revisits(
        parsed_df.withColumns(
            {name: lit("mine") for name in ("url", "kind", "row_id", "outcome")}
        )
    )


def test_reads_records_from_plain_gzipped_and_truncated_files(spark, tmp_path):
    records = [
        make_response_record("a", "http://a.example/é", 1, payload=ALL_BYTES * 5000),
        make_revisit_record("b", "http://a.example", 2),
    ]
    (tmp_path / "plain.warc").write_bytes(
        b"".join(content + b"\r\n\r\n" for content in records)
    )
    (tmp_path / "packed.warc.gz").write_bytes(
        b"".join(gzip.compress(content + b"\r\n\r\n") for content in records)
    )
    (tmp_path / "torn.warc").write_bytes(records[1] + b"\r\n\r\n" + records[0][:-9])
    records_df = read_records(spark, str(tmp_path)).orderBy("file", "record_no")
    assert [row.record for row in records_df.collect()] == [
        *records,
        *records,
        records[1],
        None,
    ]
    first = parse_records(records_df).first()
    assert (first.target_uri, first.status, first.payload) == (
        "http://a.example/é",
        200,
        ALL_BYTES * 5000,
    )


def test_resolves_revisit_across_archive_files(spark, tmp_path):
    url, etag = "http://a.example/", 'ETag: "1"'
    (tmp_path / "old.warc.gz").write_bytes(
        gzip.compress(make_response_record("full", url, 1, etag, payload=ALL_BYTES))
    )
    (tmp_path / "new.warc").write_bytes(
        make_revisit_record("again", url, 2, etag) + b"\r\n\r\nWARC/1.1\r\ntorn"
    )
    result_df = archived_revisits(spark, str(tmp_path)).select(
        "response_id", "payload_bytes", "payload_sha256"
    )
    assert_same_rows(result_df, [("full", len(ALL_BYTES), sha256(ALL_BYTES))])


def test_canonicalizes_url_variants(table):
    cases = {
        "<HTTP://user:pass@A.Example:80?b=2&utm_source=x&a=1&#top>": "http://a.example/?a=1&b=2",
        "https://a.example.:443/Path/?fbclid=1": "https://a.example/Path/",
        "https://a.example:80/x": "https://a.example:80/x",
        "http://[::1]:8080": "http://[::1]:8080/",
        "/relative": None,
        "": None,
        None: None,
    }
    assert (
        dict(
            table([(url,) for url in cases], "url string")
            .select("url", canonicalize_url("url"))
            .collect()
        )
        == cases
    )


def test_permitted_headers_are_merged(table):
    stored_headers = [
        'ETag: "1"',
        "Content-Length: 270",
        "Vary: a",
        "Vary: b",
        "Server: one,\r\n  two",
        "Keep-Alive: 5",
    ]
    revisit_headers = [
        'etag:  "1" ',
        "Content-Length: 0",
        "Content-Encoding: br",
        "VARY: c",
        "Connection: X-Hop",
        "X-Hop: 1",
    ]
    records = [
        make_response_record(
            "full", "http://a.example", 1, *stored_headers, payload=ALL_BYTES
        )
    ]
    row = parse_and_resolve_revisits(
        table,
        [
            *records,
            make_revisit_record("again", "http://A.example:80/#x", 2, *revisit_headers),
        ],
    ).first()
    assert (row.outcome, row.response_id, row.status, row.payload) == (
        "resolved",
        "full",
        200,
        ALL_BYTES,
    )
    assert row.headers == [
        ("content-length", "270"),
        ("server", "one, two"),
        ("etag", '"1"'),
        ("vary", "c"),
    ]


def make_record_with_block(block, line_end="\r\n"):
    lines = [
        "WARC/1.0",
        "WARC-Type: response",
        "WARC-Date: 2024-01-01T00:00:00Z",
        "WARC-Target-URI: http://a.example",
    ]
    return (
        line_end.join([*lines, f"Content-Length: {len(block)}", "", ""]).encode()
        + block
    )


@pytest.mark.parametrize("line_end", ["\r\n", "\n"])
def test_headers_end_at_first_blank_line_with_lf_or_crlf(spark, tmp_path, line_end):
    bodies = [b"", b"\nNot: a header\n\n", b"\r\n" + ALL_BYTES]
    blocks = [
        (terminator, body)
        for terminator in (b"\n\n", b"\r\n\n", b"\n\r\n", b"\r\n\r\n")
        for body in bodies
    ]
    records = (
        make_record_with_block(
            b"HTTP/1.0 200 \xff\nETag: 1" + terminator + body, line_end
        )
        for terminator, body in blocks
    )
    (tmp_path / "old.warc").write_bytes((2 * line_end).encode().join(records))
    rows = (
        parse_records(read_records(spark, str(tmp_path)))
        .select("truncated", "headers", "payload")
        .collect()
    )
    assert rows == [(False, [("etag", "1")], body) for _, body in blocks]


def test_bare_lf_preserves_payload_and_response_with_unterminated_headers_is_ignored(
    table,
):
    headers = b"HTTP/1.0 200\nETag: 1\n"
    revisit = make_revisit_record("again", "http://a.example", 2, "ETag: 1")
    complete_df, unterminated_df = (
        parse_and_resolve_revisits(
            table, [make_record_with_block(headers + suffix), revisit]
        )
        for suffix in (b"\nA: b", b"")
    )
    assert_same_rows(
        complete_df.select("outcome", "headers", "payload"),
        [("resolved", [("etag", "1")], b"A: b")],
    )
    assert_same_rows(
        unterminated_df.select("outcome", "payload"), [("no_earlier_response", None)]
    )


def test_assigns_expected_outcome_to_each_revisit(table):
    url = "http://a.example/"
    last_modified = "Last-Modified: Monday"
    digest = "WARC-Payload-Digest: sha1:AB"
    responses = [
        *[
            make_response_record(
                "v1", url, 2, 'ETag: "1"', last_modified, fields=[digest]
            )
        ]
        * 2,
        make_response_record(
            "cut", url, 4, 'ETag: "cut"', fields=["WARC-Truncated: length"]
        ),
        make_response_record("torn", url, 4, 'ETag: "torn"')[:-1],
        record("error", "response", url, 4, 500),
        make_response_record("v2a", url, 6, 'ETag: "other"'),
        make_response_record("v2b", url, 6, 'ETag: W/"2"', payload=b""),
        None,
        b"",
        b"\xff no record",
    ]
    cases = [
        (
            make_revisit_record("same day", url, 2, 'ETag: "1"'),
            "no_earlier_response",
            None,
        ),
        (
            make_revisit_record("other page", url + "b", 9, 'ETag: "1"'),
            "no_earlier_response",
            None,
        ),
        *[(make_revisit_record("twice", url, 5, 'ETag: "1"'), "resolved", "v1")] * 2,
        (make_revisit_record("weak", url, 5, 'ETag: W/"1"'), "resolved", "v1"),
        (make_revisit_record("by date", url, 5, last_modified), "resolved", "v1"),
        (
            record(
                "by digest",
                "revisit",
                url,
                5,
                None,
                fields=[REVISIT_PROFILE_HEADER, digest],
            ),
            "resolved",
            "v1",
        ),
        (record("plain 304", "response", url, 5, 304, ['ETag: "1"']), "resolved", "v1"),
        (
            make_revisit_record("tag beats date", url, 5, 'ETag: "9"', last_modified),
            "validator_mismatch",
            "v1",
        ),
        (make_revisit_record("bare", url, 5), "no_validator", "v1"),
        (
            make_revisit_record("outdated", url, 7, 'ETag: "1"'),
            "validator_mismatch",
            "v2b",
        ),
        (
            make_revisit_record("strong", url, 7, 'ETag: "2"'),
            "validator_mismatch",
            "v2b",
        ),
        (make_revisit_record("tie", url, 7, 'ETag: W/"2"'), "resolved", "v2b"),
        (make_revisit_record("no url", "", 7), "unusable", None),
        (make_revisit_record("no date", url, 77), "unusable", None),
    ]
    result_df = parse_and_resolve_revisits(
        table, responses + [case[0] for case in cases]
    )
    payloads = {"v1": b"page", "v2b": b""}
    expected = [
        (
            content.decode().split("\r\n")[2][16:],
            outcome,
            response_id,
            payloads[response_id] if outcome == "resolved" else None,
        )
        for content, outcome, response_id in cases
    ]
    assert_same_rows(
        result_df.select("record_id", "outcome", "response_id", "payload"), expected
    )


def test_skewed_url_split_across_range_partitions_matches_brute_force(table, settings):
    settings(
        {
            "spark.sql.shuffle.partitions": 23,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rng = random.Random(0)
    urls = ["http://hot.example/"] * 30 + [f"http://{i}.example/" for i in range(20)]
    events = [(f"{i:03}", rng.choice(urls), rng.randint(1, 28)) for i in range(500)]
    responses, revisits = events[:25], events[25:]
    result_df = parse_and_resolve_revisits(
        table,
        [make_response_record(*event) for event in responses]
        + [make_revisit_record(*event) for event in revisits],
    )
    expected = [
        (
            record_id,
            max(
                (
                    (resp_day, resp_id)
                    for resp_id, resp_url, resp_day in responses
                    if resp_url == url and resp_day < day
                ),
                default=(0, None),
            )[1],
        )
        for record_id, url, day in revisits
    ]
    assert_same_rows(result_df.select("record_id", "response_id"), expected)


def test_revisits_of_one_response_are_spread_across_partitions(table, settings):
    settings(
        {
            "spark.sql.shuffle.partitions": 23,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    url, etag = "http://hot.example/", 'ETag: "1"'
    result_df = parse_and_resolve_revisits(
        table,
        [
            make_response_record("full", url, 1, etag),
            *[make_revisit_record("again", url, 2, etag)] * 900,
        ],
    )
    row_counts = Counter(result_df.select(spark_partition_id(), "payload").collect())
    assert (
        {payload for _, payload in row_counts} == {b"page"}
        and row_counts.total() == 900
        and max(row_counts.values()) < 250
    )


def test_empty_input_returns_no_rows(table):
    assert parse_and_resolve_revisits(table, []).collect() == []
