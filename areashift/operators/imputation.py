"""Missing-value imputation and outlier capping."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from areashift.functions.sql import exprs_by_name, literal, aliased_exprs, quoted
from areashift.operators.columns import drop_null_rows, to_long
from areashift.operators.joins import attach_totals, lookup
from areashift.operators.ordering import keep_first
from areashift.operators.percentiles import exact_percentile, exact_percentiles


def count_missing(df: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """Count null and NaN values in each of the numeric ``columns``, omitting columns that have none."""
    count_exprs = (
        f"count_if(nanvl(double({quoted(name)}), NULL) IS NULL) AS {quoted(name)}"
        for name in columns
    )
    return {
        name: count
        for name, count in df.selectExpr(*count_exprs).first().asDict().items()
        if count
    }


def impute_median(
    df: DataFrame, columns: Sequence[str], fallback: float | None = None
) -> DataFrame:
    """Fill nulls and NaN with the column's exact median, or with ``fallback`` if it has no values.

    Columns with missing values are cast to double; the others are unchanged. ``df`` is scanned up to four
    times, so it should be stored or checkpointed.
    """
    columns_to_impute = list(count_missing(df, columns))
    if not columns_to_impute:
        return df
    medians = exact_percentiles(
        to_long(df, [], columns_to_impute), "value", {"median": 0.5}, by=["feature"]
    ).collect()
    imputed_exprs = {
        name: f"coalesce(nanvl(double({quoted(name)}), NULL), {literal(median)}, {literal(fallback)})"
        for name, median in medians
    }
    return df.withColumns(exprs_by_name(**imputed_exprs))


def mode_by_group(
    df: DataFrame, column: str, by: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Return the most frequent non-null value of ``column`` per group, breaking ties by the smallest value."""
    frequencies_df = (
        drop_null_rows(df, [column])
        .groupBy(*by, column)
        .agg(*aliased_exprs(_votes=f"sum({weight})"))
    )
    return keep_first(frequencies_df, by, [desc("_votes"), column]).drop("_votes")


def impute_from_parent(
    df: DataFrame,
    columns: Sequence[str],
    parent_column: str,
    observed_condition: str,
    source_labels: tuple[str, str, str],
) -> DataFrame:
    """Impute ``columns`` in rows that fail ``observed_condition`` with the mean of the rows that satisfy it.

    Use the mean of the row's ``parent_column`` group, or the overall mean if that group has no observed rows.
    The new ``source`` column holds the entry of ``source_labels`` for observed, parent or overall values.
    """
    observed_df = df.filter(observed_condition)

    def build_mean_aggs(prefix: str) -> list:
        return aliased_exprs(
            **{prefix: "count(*)"},
            **{prefix + name: f"avg({quoted(name)})" for name in columns},
        )

    def build_case_expr(
        observed_value: str, parent_value: str, overall_value: str
    ) -> str:
        return f"CASE WHEN {observed_condition} THEN {observed_value} WHEN _parent_ > 0 THEN {parent_value} ELSE {overall_value} END"

    imputed_exprs = {
        name: build_case_expr(
            f"double({quoted(name)})",
            quoted(f"_parent_{name}"),
            quoted(f"_overall_{name}"),
        )
        for name in columns
    }
    with_parent_means_df = lookup(
        df,
        observed_df.groupBy(parent_column).agg(*build_mean_aggs("_parent_")),
        [parent_column],
    )
    return (
        attach_totals(
            with_parent_means_df, observed_df.agg(*build_mean_aggs("_overall_"))
        )
        .withColumns(
            exprs_by_name(
                **imputed_exprs, source=build_case_expr(*map(literal, source_labels))
            )
        )
        .select(*df.columns, "source")
    )


def carry_forward(
    df: DataFrame,
    series_keys: Sequence[str],
    period_column: str,
    base_period: int,
    end_period: int,
) -> DataFrame:
    """Fill each series' missing periods, up to and including ``end_period``, with its ``base_period`` row."""
    quoted_period = quoted(period_column)
    expanded_df = df.withColumn(
        "_carried", expr(f"{quoted_period} = {base_period}")
    ).withColumn(
        period_column,
        expr(
            f"explode(if(_carried, sequence({base_period}, {max(base_period, end_period)}), array({quoted_period})))"
        ),
    )
    return keep_first(expanded_df, [*series_keys, period_column], ["_carried"]).drop(
        "_carried"
    )


def cap_outliers(
    df: DataFrame, column: str, output_column: str, quantile: float = 0.99
) -> DataFrame:
    """Add ``output_column`` with ``column`` capped at its exact ``quantile``. Nulls are preserved."""
    cap = literal(exact_percentile(df, column, quantile))
    return df.withColumn(
        output_column,
        expr(f"double(if({quoted(column)} > {cap}, {cap}, {quoted(column)}))"),
    )
