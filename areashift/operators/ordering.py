"""Deduplication, top-k, ranking and running totals that avoid shuffling a whole group to one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from areashift.functions.sql import (
    ColumnOrName,
    format_identifiers,
    aliased_exprs,
    quoted,
)
from areashift.operators.columns import drop_null_rows
from areashift.operators.joins import lookup
from areashift.runtime import materialize


def top_k(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    k: int,
    by: Sequence[str] = (),
    position: str = "position",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1.

    Each task emits at most ``k`` rows per group, so large groups do not cause skew.
    """
    if not by:
        df = df.orderBy(*order_by).limit(k)
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(position, row_number).filter(f"{quoted(position)} <= {k}")


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``. Tied rows must be exact duplicates."""
    return top_k(df, order_by, 1, by=keys, position="_place").drop("_place")


def keep_min_by(df: DataFrame, keys: Sequence[str], seq_col: str) -> DataFrame:
    """Like ``keep_first`` on one integer column, but uses an aggregation, which is cheaper when most keys are unique.

    Each column is aggregated separately, so unused columns can still be pruned. Nulls in ``seq_col`` sort first.
    """
    sort_key = f"nvl({quoted(seq_col)}, {-(2**63)}L)"
    agg_exprs = {
        name: f"min_by({quoted(name)}, {sort_key})"
        for name in df.columns
        if name not in keys
    }
    return df.groupBy(*keys).agg(*aliased_exprs(**agg_exprs))


def collect_ranked_lists(ranked: DataFrame, by: str, **columns: str) -> DataFrame:
    """Aggregate a ``top_k`` result to one row per group, collecting ``columns`` into arrays ordered by ``position``."""
    sorted_rows = f"sort_array(collect_list(struct(position, {format_identifiers(columns.values())})))"
    return ranked.groupBy(by).agg(
        *aliased_exprs(
            **{
                name: f"{sorted_rows}.{quoted(column)}"
                for name, column in columns.items()
            }
        )
    )


def running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    sum_exprs: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a running sum per group for each SQL expression in ``sum_exprs``. ``order_by`` must have no ties.

    The rows are range-partitioned evenly. Each partition is summed independently and then offset by the totals
    of the preceding partitions, which take only one row per partition and group.
    """
    # Wrapping the group and partition ID in structs gives a single, null-safe join key.
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by).selectExpr(
            "*",
            f"struct(struct({format_identifiers(by) or 0}) AS group, spark_partition_id() AS range) AS _piece",
        )
    )
    preceding_window = "PARTITION BY _piece.group ORDER BY _piece.range ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    offset_exprs = ", ".join(
        f"coalesce(sum({name}) OVER ({preceding_window}), 0) AS {name}"
        for name in map(quoted, sum_exprs)
    )
    offsets = (
        partitioned.groupBy("_piece")
        .agg(
            *aliased_exprs(**{name: f"sum({expr})" for name, expr in sum_exprs.items()})
        )
        .selectExpr("_piece", f"struct({offset_exprs}) AS _offsets")
    )

    running_window = (
        Window.partitionBy("_piece")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.sum(F.expr(expr)).over(running_window) + col("_offsets")[name]
        for name, expr in sum_exprs.items()
    }
    return (
        partitioned.join(offsets, "_piece")
        .withColumns(totals)
        .drop("_piece", "_offsets")
    )


def number_rows(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    position: str = "position",
) -> DataFrame:
    """Add a 1-based row number within each group. ``order_by`` must have no ties."""
    return running_totals(df, order_by, {position: "1L"}, by)


def rank_values(
    df: DataFrame, value_col: str, by: Sequence[str] = (), descending: bool = False
) -> DataFrame:
    """Add ``rows_ahead`` and ``rows_tied``: the number of rows in the group that precede or equal each row's value.

    Other rank measures can be derived from these two. Rows with a null value are not counted and get nulls.
    """
    value_counts = (
        drop_null_rows(df, [value_col])
        .groupBy(*by, value_col)
        .agg(*aliased_exprs(rows_tied="count(*)"))
    )
    order_by = [desc(value_col) if descending else value_col]
    ranks = running_totals(
        value_counts, order_by, {"_through": "rows_tied"}, by
    ).selectExpr("* EXCEPT (_through)", "_through - rows_tied AS rows_ahead")
    return lookup(df, ranks, [*by, value_col], match_nulls=True)
