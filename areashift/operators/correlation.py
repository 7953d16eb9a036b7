"""Correlation and simple linear regression, with pairwise deletion of nulls and support for constant columns."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame

from areashift.functions.sql import (
    exprs_by_name,
    literal,
    format_literals,
    aliased_exprs,
    quoted,
)
from areashift.operators.columns import drop_null_rows, to_long
from areashift.operators.ordering import rank_values
from areashift.runtime import small_table

STRONG_THRESHOLD = 0.6
MODERATE_THRESHOLD = 0.3
SIGNIFICANCE_LEVEL = 0.05
REDUNDANCY_THRESHOLD = 0.9


def pair_statistics(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute ``n``, Pearson's r and the regression of y on x for each column pair, over its complete rows.

    Rows are exploded into the listed pairs and partially aggregated, so only one row per pair and task is
    shuffled. ``correlation`` is null if either column is constant; slope and intercept are null if x is.
    """
    columns = list(dict.fromkeys(name for pair in pairs for name in pair))
    value_exprs = ", ".join(f"nanvl(double({quoted(name)}), NULL)" for name in columns)
    index_pairs = ", ".join(
        f"struct({columns.index(x)}, {columns.index(y)})" for x, y in pairs
    )
    moments_df = (
        df.selectExpr(f"array({value_exprs}) AS cells")
        .selectExpr("cells", f"inline(array({index_pairs})) AS (i, j)")
        .selectExpr(
            "i",
            "j",
            "nvl2(cells[j], cells[i], NULL) AS x",
            "nvl2(cells[i], cells[j], NULL) AS y",
        )
        # Add a null placeholder row per pair so that every pair appears in the result, even for empty input.
        .unionByName(
            df.sparkSession.range(1, numPartitions=1).selectExpr(
                f"inline(array({index_pairs})) AS (i, j)"
            ),
            allowMissingColumns=True,
        )
        .groupBy("i", "j")
        .agg(
            *aliased_exprs(
                n="count(x)",
                mean_x="avg(x)",
                mean_y="avg(y)",
                spread_x="if(min(x) < max(x), stddev_pop(x), 0)",
                spread_y="if(min(y) < max(y), stddev_pop(y), 0)",
                covariance="covar_pop(x, y)",
            )
        )
        .withColumns(
            exprs_by_name(
                r="try_divide(covariance, spread_x * spread_y)",
                line_slope="try_divide(if(spread_y > 0, covariance, 0), spread_x * spread_x)",
            )
        )
    )
    return moments_df.selectExpr(
        f"array({format_literals(columns)})[i] AS feature_x",
        f"array({format_literals(columns)})[j] AS feature_y",
        "n",
        "if(i = j OR abs(r) > 1, signum(r), r) AS correlation",
        "line_slope",
        "mean_y - line_slope * mean_x AS line_intercept",
    )


def pearson(df: DataFrame, x: str, y: str) -> float | None:
    """Return Pearson's correlation, or None if there are fewer than two complete rows or a column is constant."""
    return pair_statistics(df, [(x, y)]).first()["correlation"]


def spearman(df: DataFrame, key: str, x: str, y: str) -> float | None:
    """Return Spearman's rank correlation, using average ranks for ties. ``key`` must uniquely identify a row."""
    ranks_df = rank_values(
        to_long(drop_null_rows(df, [x, y]), [key], [x, y]), "value", by=["feature"]
    )
    avg_rank_template = (
        "max(rows_ahead + (rows_tied + 1) / 2) FILTER (WHERE feature = {})"
    )
    paired_df = ranks_df.groupBy(key).agg(
        *aliased_exprs(
            _x=avg_rank_template.format(literal(x)),
            _y=avg_rank_template.format(literal(y)),
        )
    )
    return pearson(paired_df, "_x", "_y")


def correlations_with(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Return the ``correlation`` of each ``feature`` with the target column."""
    stats_df = pair_statistics(df, [(name, target) for name in features])
    return stats_df.selectExpr("feature_x AS feature", "correlation")


def correlation_matrix(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return one row per ordered feature pair, including the diagonal. The upper triangle is computed and mirrored."""
    upper_triangle_df = pair_statistics(
        df, list(combinations_with_replacement(features, 2))
    )
    symmetric_pairs = "array(struct(feature_x AS x, feature_y AS y), struct(feature_y AS x, feature_x AS y))"
    return upper_triangle_df.selectExpr(
        f"inline(array_distinct({symmetric_pairs})) AS (feature_x, feature_y)",
        "n",
        "correlation",
    )


def bivariate_fits(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Regress the target on each ``feature`` separately, using ``fit_pairs``."""
    fits_df = fit_pairs(df, [(name, target) for name in features])
    return fits_df.drop("feature_y").withColumnRenamed("feature_x", "feature")


def fit_pairs(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Regress y on x for each column pair, returning r, its two-sided p-value, its strength and the fitted line.

    With fewer than two rows, r is 0 and p is 1. Otherwise, both are null if either column is constant.
    """
    # Under Student's t with n - 2 degrees of freedom, p is the regularised incomplete beta function at
    # 1 - r^2. The implementation comes from Commons Math, which ships with every Spark installation.
    p_value_expr = """double(java_method('org.apache.commons.math3.special.Beta', 'regularizedBeta',
                                    1 - r * r, (n - 2) / 2, 0.5D))"""
    return (
        pair_statistics(df, pairs)
        .withColumns(exprs_by_name(r="if(n < 2, 0, correlation)"))
        .withColumns(
            exprs_by_name(
                p=f"CASE WHEN r IS NULL THEN NULL WHEN n <= 2 THEN 1 ELSE {p_value_expr} END"
            )
        )
        .selectExpr(
            "feature_x",
            "feature_y",
            "n",
            "r",
            "r * r AS r_squared",
            "round(p, 6) AS p_value",
            "line_slope",
            "line_intercept",
            f"""CASE WHEN abs(r) > {literal(STRONG_THRESHOLD)} THEN 'strong'
                     WHEN abs(r) > {literal(MODERATE_THRESHOLD)} THEN 'moderate'
                     ELSE 'weak' END AS strength""",
            f"coalesce(p < {literal(SIGNIFICANCE_LEVEL)}, false) AS significant",
        )
    )


def prune_correlated(
    df: DataFrame, features: Sequence[str], threshold: float = REDUNDANCY_THRESHOLD
) -> DataFrame:
    """Select features in order, dropping any whose absolute correlation with a selected one exceeds ``threshold``.

    Return one row per feature. For a dropped feature, ``repeats`` is the first such selected feature.
    """
    correlated_df = correlation_matrix(df, features).filter(
        f"abs(correlation) > {literal(threshold)}"
    )
    correlations = {
        (pair.feature_x, pair.feature_y): pair.correlation
        for pair in correlated_df.collect()
    }
    selected_features, results = [], []
    for position, feature in enumerate(features, start=1):
        correlated_with = next(
            (
                selected
                for selected in selected_features
                if (selected, feature) in correlations
            ),
            None,
        )
        if correlated_with is None:
            selected_features.append(feature)
        results.append(
            (
                feature,
                position,
                correlated_with is None,
                correlated_with,
                correlations.get((correlated_with, feature)),
            )
        )
    schema = (
        "feature string, position int, kept boolean, repeats string, correlation double"
    )
    return small_table(df.sparkSession, results, schema)
