"""Build the training label: 1 for an area that is gentrifying.

Apart from the overrides, the label is a rule over four of the model's own features. A high score against
it shows only that the model learnt the rule; forecasting performance is measured by the backtest.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from areashift.functions.sql import exprs_by_name, literal, aliased_exprs, quoted

# The threshold each feature must exceed to score a point, and the minimum points for a positive label.
POINT_THRESHOLDS = {
    "income_mean": 30.0,
    "income_change": 5.1,
    "count_end": 150.0,
    "annual_growth": 0.02,
}
MIN_POINTS = 3

ANCHOR_LENGTH = 3


def match_overrides(catalogue: DataFrame, overrides: DataFrame) -> DataFrame:
    """Return the lowest label per ``area_id`` among the patterns contained in any of its names, ignoring case.

    A name can contain a pattern only if it contains the pattern's prefix. Using the prefix as a blocking key
    allows an equi-join and avoids comparing every pattern with every name.
    """
    patterns = overrides.selectExpr(
        "upper(pattern) AS piece", f"left(piece, {ANCHOR_LENGTH}) AS anchor", "label"
    )
    ngrams_expr = f"""array_distinct(flatten(transform(
        sequence(1, length(name) + 1),
        start -> transform(sequence(0, {ANCHOR_LENGTH}), letters -> substr(name, start, letters)))))"""
    name_ngrams = catalogue.selectExpr(
        "cod_bar AS area_id", "upper(nombre) AS name"
    ).selectExpr("*", f"explode({ngrams_expr}) AS anchor")
    matches = name_ngrams.join(patterns, "anchor").filter("contains(name, piece)")
    return matches.groupBy("area_id").agg(*aliased_exprs(override="min(label)"))


def with_label(
    areas: DataFrame,
    overrides: DataFrame | None = None,
    point_above: Mapping[str, float] = POINT_THRESHOLDS,
    points_needed: int = MIN_POINTS,
) -> DataFrame:
    """Add ``points``, the ``label`` and its ``origin``. Rows from ``match_overrides`` take precedence over the rule."""
    if overrides is None:
        areas = areas.withColumns(exprs_by_name(override="int(NULL)"))
    else:
        areas = areas.join(overrides, "area_id", "left")
    points_expr = " + ".join(
        f"if({quoted(name)} > {literal(threshold)}, 1, 0)"
        for name, threshold in point_above.items()
    )
    return areas.selectExpr(
        "* EXCEPT (override)",
        f"{points_expr} AS points",
        f"coalesce(override, int(points >= {points_needed})) AS label",
        "nvl2(override, 'manual', concat('heurística(score=', points, ')')) AS origin",
    )


def compute_class_balance(labelled: DataFrame) -> DataFrame:
    """Compute the class counts and imbalance ratio per ``origin`` and overall ('all')."""
    return (
        labelled.selectExpr("explode(array(origin, 'all')) AS origin", "label")
        .groupBy("origin")
        .agg(
            *aliased_exprs(
                areas="count(*)",
                positives="count_if(label = 1)",
                negatives="count_if(label = 0)",
            )
        )
        .withColumns(
            exprs_by_name(
                positive_pct="100 * positives / areas",
                imbalance="try_divide(negatives, positives)",
            )
        )
    )
