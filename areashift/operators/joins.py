"""Joins that handle skewed join keys."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from areashift.functions.sql import format_identifiers, literal, aliased_exprs, quoted
from areashift.operators.columns import all_not_null_expr, drop_null_rows, union_all
from areashift.runtime import materialize

MAX_BROADCAST_ROWS = 50_000
MAX_ROWS_PER_SALT = 2_000
SKEW_SAMPLE_FRACTION = 0.01
ROWS_PER_TASK = 600_000


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``rows`` to the lookup ``table``, which must have one row per join key.

    Keys are compared with null-safe equality. This forces an exchange directly under both sides of the join,
    even when ``table`` was just grouped by the same keys, which is the only plan shape in which adaptive query
    execution (AQE) splits a skewed key of ``rows``. Broadcasting is left to Spark's own size check.
    """
    if not match_nulls:
        table = drop_null_rows(table, on)
    key_aliases = {key: f"_lookup_{key}" for key in on}
    condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in key_aliases.items()
    )
    return rows.join(table.withColumnsRenamed(key_aliases), expr(condition), how).drop(
        *key_aliases.values()
    )


def attach_totals(rows: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Add the columns of the single-row ``totals_df`` to every row via a scalar subquery; null if it is empty."""
    totals_struct = totals_df.selectExpr("struct(*)").scalar()
    return rows.withColumn("_totals", totals_struct).selectExpr(
        "* EXCEPT (_totals)", "_totals.*"
    )


def attach_group_totals(
    rows: DataFrame, totals_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join group aggregates onto each row. Unlike a window, this does not force each group into a single task."""
    return (
        lookup(rows, totals_df, by, match_nulls=True)
        if by
        else attach_totals(rows, totals_df)
    )


def broadcast_if_small(
    table: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Count a stored or checkpointed table and add a broadcast hint if it has at most ``max_rows`` rows."""
    return broadcast(table) if table.count() <= max_rows else table


def sample_for_skew(df: DataFrame) -> DataFrame:
    """Sample rows for ``find_skewed_keys``. The sample affects how a join is partitioned, never its result."""
    return df.sample(fraction=SKEW_SAMPLE_FRACTION, seed=0)


def find_skewed_keys(
    left_sample: DataFrame,
    right_sample: DataFrame,
    on: Sequence[str],
    max_rows: int = MAX_ROWS_PER_SALT,
) -> DataFrame | None:
    """Return the keys estimated to have more than ``max_rows`` rows on either side, or None if there are none.

    Each key includes the number of salt buckets for each side, capped at the number of shuffle partitions.
    """
    num_partitions = int(
        left_sample.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    samples_by_side = {"_left_parts": left_sample, "_right_parts": right_sample}
    sampled_keys_df = union_all(
        df.selectExpr(*map(quoted, on), f"1 AS {side}")
        for side, df in samples_by_side.items()
    )
    salt_count_exprs = {
        side: f"least(greatest(ceil(count({side}) / {literal(SKEW_SAMPLE_FRACTION * max_rows)}), 1), {num_partitions})"
        for side in samples_by_side
    }
    salt_counts_df = (
        drop_null_rows(sampled_keys_df, on)
        .groupBy(*on)
        .agg(*aliased_exprs(**salt_count_exprs))
    )
    skewed_keys = materialize(
        salt_counts_df.filter("_left_parts > 1 OR _right_parts > 1")
    )
    return None if skewed_keys.isEmpty() else broadcast_if_small(skewed_keys)


def estimate_partitions_and_skew(
    on: Sequence[str], *dfs: DataFrame
) -> tuple[int, DataFrame | None]:
    """Estimate the shuffle partition count and skewed keys of one or two DataFrames from a single sample.

    AQE sizes partitions by compressed bytes, but repetitive rows take many times that in memory. Deriving the
    partition count from the row count keeps the rows per task bounded as the inputs grow.
    """
    tagged_samples = (
        sample_for_skew(df).selectExpr(*map(quoted, on), f"{i} AS _side")
        for i, df in enumerate(dfs)
    )
    sampled_keys_df = materialize(union_all(tagged_samples))
    required_partitions = math.ceil(
        sampled_keys_df.count() / SKEW_SAMPLE_FRACTION / ROWS_PER_TASK
    )
    num_partitions = max(
        sampled_keys_df.sparkSession.sparkContext.defaultParallelism,
        required_partitions,
    )
    return num_partitions, find_skewed_keys(
        sampled_keys_df.filter("_side = 0"), sampled_keys_df.filter("_side = 1"), on
    )


def skew_aware_left_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left-join two large tables, salting skewed keys. Rows with a null key cannot match, so they bypass the join."""
    joined_df = salted_join(
        drop_null_rows(left, on),
        right,
        on,
        find_skewed_keys(sample_for_skew(left), sample_for_skew(right), on),
        "left",
    )
    return union_all([joined_df, left.filter(f"NOT ({all_not_null_expr(on)})")])


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    skewed_keys: DataFrame | None,
    how: str = "inner",
) -> DataFrame:
    """Inner- or left-join two large tables, salting ``skewed_keys`` to spread them over many tasks.

    AQE splits partitions only by compressed size, which is tiny for duplicate rows, and splits only one side of
    a left join. Here both sides of a skewed key are salted, and each pair of salt buckets is joined separately.
    The salt includes the partition ID, which distinguishes identical rows and is stable across task retries. All
    other keys use a regular join, so the caller's filters are still pushed down to the scans.
    """
    join_keys = list(on)
    if skewed_keys is None:
        return left.join(right.hint("merge"), join_keys, how)
    non_skewed_df = salted_join(
        left.join(skewed_keys, join_keys, "left_anti"),
        right.join(skewed_keys, join_keys, "left_anti"),
        join_keys,
        None,
        how,
    )

    def add_salt(df: DataFrame, salt_column: str, other_salt_column: str) -> DataFrame:
        return df.join(skewed_keys, join_keys).selectExpr(
            "*",
            f"pmod(xxhash64({format_identifiers(df.columns)}, spark_partition_id()), {salt_column}s) AS {salt_column}",
            f"explode(sequence(0L, {other_salt_column}s - 1)) AS {other_salt_column}",
        )

    salt_columns = ["_left_part", "_right_part"]
    salted_right_df = add_salt(right, *reversed(salt_columns)).selectExpr(
        "* EXCEPT (_left_parts, _right_parts)", "true AS _matched"
    )
    skewed_df = add_salt(left, *salt_columns).join(
        salted_right_df.hint("merge"), [*join_keys, *salt_columns], how
    )
    # A key with several right-side buckets matches in at least one, so drop the unmatched rows from the others.
    return non_skewed_df.unionByName(
        skewed_df.filter("_matched OR _right_parts = 1").selectExpr(
            *map(quoted, non_skewed_df.columns)
        )
    )
