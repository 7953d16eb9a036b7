"""Resolve "304 Not Modified" captures to the content they refer to.

A crawler that sends conditional requests stores only the headers of an unchanged page. Each such revisit is as-of
joined to the latest earlier full response for its canonical URL. If their validators match, the revisit gets that
response's payload, along with its headers updated from the revisit's own as RFC 9111 permits.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, spark_partition_id

from areashift.functions.sql import exprs_by_name, format_literals, aliased_exprs
from areashift.llm.tables import salted_lookup, stored
from areashift.llm.warc import canonicalize_url, header_value_expr
from areashift.runtime import materialize

# Headers that apply to a single connection only.
HOP_BY_HOP_HEADERS = [
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "upgrade",
]
# Headers that describe the stored payload, so a response without a body cannot update them.
PAYLOAD_HEADERS = [
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "transfer-encoding",
]


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified capture in the parsed ``records``, with its ``outcome``:

    ``resolved``             ``status``, merged ``headers`` and ``payload`` are set; for other outcomes they are null.
    ``validator_mismatch``   the page changed in between: the ETags, else Last-Modified, else the digests differ.
    ``no_validator``         the two records have no validator in common, so the content cannot be verified.
    ``no_earlier_response``  there is no strictly earlier, untruncated response with status 200.
    ``unusable``             the URL or date is null or cannot be parsed.

    Only the latest response is considered, with no fallback to older ones. Timestamp ties go to the greatest
    record id. Duplicate revisits are preserved, and duplicate responses do not affect the result.
    Payloads pass through unchanged, including empty ones. Other columns are ignored.
    """
    is_full_response = (
        "lower(warc_type) = 'response' AND status = 200 AND NOT truncated"
    )
    is_not_modified = (
        "lower(warc_type) = 'revisit' AND endswith(profile, '/server-not-modified')"
        " OR lower(warc_type) IN ('revisit', 'response') AND status = 304"
    )
    kind_expr = f"CASE WHEN {is_full_response} THEN 'full' WHEN {is_not_modified} THEN 'revisit' END"
    captures = stored(
        records.select(
            "record_id",
            "target_uri",
            "warc_date",
            "headers",
            "payload_digest",
            canonicalize_url("target_uri").alias("url"),
            *aliased_exprs(
                kind=kind_expr,
                payload=f"if({is_full_response}, payload, NULL)",
                content="xxhash64(headers, payload)",
            ),
            monotonically_increasing_id().alias("row_id"),
        )
    )
    asof_matches = stored(_asof_join_responses(captures))
    revisits = (
        captures.filter("kind = 'revisit'")
        .drop("payload")
        .join(asof_matches.hint("merge"), "row_id", "left")
    )
    responses = captures.filter("kind = 'full'").selectExpr(
        "row_id AS response_row",
        "struct(record_id, warc_date, headers, payload_digest, payload) AS response",
    )
    # Give each unmatched revisit a unique join key to avoid skew on null keys.
    keyed_revisits = revisits.withColumn(
        "response_row", F.expr("coalesce(response_row, -1 - row_id)")
    )
    joined = salted_lookup(
        keyed_revisits, responses, "response_row", salt="row_id", counted=asof_matches
    )
    with_outcome = joined.withColumns(exprs_by_name(outcome=_outcome_expr()))
    resolved_exprs = {
        "status": "200",
        "headers": _merged_headers_expr(),
        "payload": "response.payload",
    }
    return with_outcome.select(
        "record_id",
        "target_uri",
        "url",
        "warc_date",
        "outcome",
        *aliased_exprs(
            response_id="response.record_id", response_date="response.warc_date"
        ),
        *aliased_exprs(
            **{
                name: f"if(outcome = 'resolved', {expr}, NULL)"
                for name, expr in resolved_exprs.items()
            }
        ),
    )


def _asof_join_responses(captures: DataFrame) -> DataFrame:
    """Return the ``response_row`` for each revisit's ``row_id``, using an as-of join on the key columns only.

    Events are range partitioned by URL and time, so a URL with many captures is spread across tasks. Each revisit
    takes the latest earlier response in its own partition, falling back to the URL's latest in earlier partitions.
    """
    events = captures.filter(
        "kind IS NOT NULL AND url IS NOT NULL AND warc_date IS NOT NULL"
    ).selectExpr(
        "url",
        "warc_date",
        "kind = 'full' AS is_full",
        "row_id",
        "if(kind = 'full', struct(warc_date, record_id, content, row_id), NULL) AS response",
    )
    sort_columns = ["warc_date", "is_full", "row_id"]
    partitioned = materialize(
        events.repartitionByRange("url", *sort_columns).withColumn(
            "range", spark_partition_id()
        )
    )
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    carried_forward = (
        partitioned.groupBy("url", "range")
        .agg(*aliased_exprs(latest="max(response)"))
        .selectExpr(
            "url",
            "range",
            f"max(latest) OVER (PARTITION BY url ORDER BY range {preceding_frame}) AS carried",
        )
        .filter("carried IS NOT NULL")
    )
    latest_in_partition = f"max(response) OVER (PARTITION BY url, range ORDER BY {', '.join(sort_columns)} {preceding_frame})"
    # A sort-merge join adds no cost here: the window needs the same shuffle and nearly the same sort order.
    return (
        partitioned.join(carried_forward.hint("merge"), ["url", "range"], "left")
        .selectExpr(
            "row_id",
            "is_full",
            f"coalesce({latest_in_partition}, carried).row_id AS response_row",
        )
        .filter("NOT is_full")
        .drop("is_full")
    )


def _outcome_expr() -> str:
    """Build the ``outcome`` SQL. A strong revisit ETag must equal the stored one; a weak one also matches its strong form."""
    etag, stored_etag = (
        header_value_expr(headers, "etag")
        for headers in ("headers", "response.headers")
    )
    same_etag = f"{etag} IN ({stored_etag}, 'W/' || {stored_etag})"
    same_date = f"{header_value_expr('headers', 'last-modified')} = {header_value_expr('response.headers', 'last-modified')}"
    same_digest = "lower(payload_digest) = lower(response.payload_digest)"
    return f"""CASE
        WHEN url IS NULL OR warc_date IS NULL THEN 'unusable'
        WHEN response IS NULL THEN 'no_earlier_response'
        ELSE CASE coalesce({same_etag}, {same_date}, {same_digest})
            WHEN true THEN 'resolved' WHEN false THEN 'validator_mismatch' ELSE 'no_validator' END
    END"""


def _merged_headers_expr() -> str:
    """Build SQL for the stored headers that the revisit does not override, followed by its permitted header updates."""

    def end_to_end_headers_expr(headers: str) -> str:
        connection_options = f"split(lower(coalesce({header_value_expr(headers, 'connection')}, '')), '[ ,]+')"
        is_end_to_end = f"f.name NOT IN ({format_literals(HOP_BY_HOP_HEADERS)}) AND NOT array_contains(options, f.name)"
        return f"transform(array({connection_options}), options -> filter(coalesce({headers}, array()), f -> {is_end_to_end}))[0]"

    updates = f"filter({end_to_end_headers_expr('headers')}, f -> f.name NOT IN ({format_literals(PAYLOAD_HEADERS)}))"
    remaining = f"filter({end_to_end_headers_expr('response.headers')}, f -> NOT array_contains(updates.name, f.name))"
    return f"transform(array({updates}), updates -> concat({remaining}, updates))[0]"
