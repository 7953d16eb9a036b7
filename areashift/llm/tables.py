"""Helpers for document keys, joining results back to documents, and staging intermediate tables in shared storage.

A *document* is a ``doc_id`` and a ``text``. Documents are ordered by id, nulls last. Different texts with the same
id are distinct documents, with a hash as the tiebreaker. Rows with equal id and text are duplicates of one document.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, octet_length, struct

from areashift.functions.sql import ColumnOrName, aliased_exprs
from areashift.operators.joins import lookup
from areashift.operators.ordering import keep_first
from areashift.runtime import materialize, materialize_as_parquet

DOC_KEY = ["_id", "_tie"]
DOC_KEY_SCHEMA = "_id long, _tie long"

_MAX_ID = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_with_doc_key(docs: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select ``columns`` along with ``DOC_KEY``, a non-null key that both identifies and orders documents."""
    key_columns = aliased_exprs(
        _id=f"coalesce(bigint(doc_id), {_MAX_ID})",
        _tie="xxhash64(bigint(doc_id), string(text))",
    )
    return docs.select(*key_columns, *columns)


def pack_row() -> Column:
    """Pack all columns into a ``_row`` struct so their names cannot collide with an operator's own columns."""
    return struct("*").alias("_row")


def unpack_row(df: DataFrame, *result_cols: str) -> DataFrame:
    """Select the fields of ``_row`` followed by ``result_cols``, which replace fields of the same name."""
    replaced = {name.lower() for name in result_cols}
    fields = [
        name
        for name in df.schema["_row"].dataType.names
        if name.lower() not in replaced
    ]
    return df.select(*(col("_row")[name].alias(name) for name in fields), *result_cols)


def join_document_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results``, which must be unique on ``DOC_KEY``, to ``docs``; unmatched rows get nulls."""
    joined = select_with_doc_key(docs, pack_row()).join(results, DOC_KEY, "left")
    return unpack_row(
        joined, *(name for name in results.columns if name not in DOC_KEY)
    )


def select_one_row_per_document(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row for each document in ``keys``, using a row hash to choose among duplicates."""
    deduplicated = keep_first(
        select_with_doc_key(docs, pack_row()), DOC_KEY, [expr("xxhash64(string(_row))")]
    )
    return unpack_row(deduplicated.join(keys, DOC_KEY, "left_semi"))


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt: str,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Left join ``lookup_df``, which must be unique on ``key``, to ``df``, salting skewed keys.

    A key (including null) with more than one task's share of the rows is split into one bucket per share by
    hashing the ``salt`` column, and its lookup row is replicated to every bucket. There are fewer skewed keys
    than tasks, so they are broadcast. Key frequencies are counted on a materialized table: ``df``, or
    ``counted`` if provided, which must have the same keys.
    """
    counted = df if counted is None else counted
    rows_per_task = compute_num_partitions(counted.count(), _get_shuffle_partitions(df))
    bucket_counts = counted.groupBy(key).agg(
        *aliased_exprs(_parts=f"ceil(count(*) / {rows_per_task})")
    )
    skewed_keys = broadcast(materialize(bucket_counts.filter("_parts > 1")))

    def add_salt(side: DataFrame, bucket_expr: str) -> DataFrame:
        return lookup(side, skewed_keys, [key], match_nulls=True).selectExpr(
            "* EXCEPT (_parts)", f"{bucket_expr} AS _part"
        )

    replicated_df = add_salt(
        lookup_df, "explode(sequence(0L, coalesce(_parts, 1) - 1))"
    ).hint("merge")
    return (
        add_salt(df, f"pmod(xxhash64({salt}), coalesce(_parts, 1))")
        .join(replicated_df, [key, "_part"], "left")
        .drop("_part")
    )


def total_text_bytes(df: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return df.agg(F.sum(octet_length("text"))).first()[0] or 0


def compute_num_partitions(total: int, partition_size: int) -> int:
    """Return the number of partitions (at least one) needed to keep each within ``partition_size``."""
    return max(1, math.ceil(total / partition_size))


def repartition_round_robin(
    df: DataFrame, bucket_col: str, num_buckets: int
) -> DataFrame:
    """Assign similarly sized buckets, numbered from 0, to tasks round-robin; hash partitioning would be uneven.

    Grouping by the new ``task`` column and ``bucket_col`` then requires no further shuffle.
    """
    num_tasks = min(num_buckets, _get_shuffle_partitions(df))
    return df.selectExpr(
        "*", f"int({bucket_col} % {num_tasks}) AS task"
    ).repartitionById(num_tasks, "task")


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in shared storage as zstd-compressed Parquet, with row groups sized for long texts.

    The output survives executor loss, so the upstream shuffle files are released as soon as it is written.
    """
    with _temporary_conf(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return materialize_as_parquet(
            df, compression="zstd", **{"parquet.block.size": 16 << 20}
        )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)
