"""Evaluation metrics for binary classification."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr

from areashift.functions.bands import DECISION_THRESHOLD, outcome
from areashift.functions.sql import exprs_by_name, literal, aliased_exprs, quoted
from areashift.operators.joins import attach_group_totals
from areashift.operators.ordering import running_totals
from areashift.runtime import materialize

RELIABILITY_BINS = 5


def confusion(
    scored: DataFrame,
    probability_col: str = "probability",
    by: Sequence[str] = (),
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Return the confusion matrix, precision, recall, F1 and accuracy per group; a zero denominator gives null."""
    count_exprs = {
        name.lower(): f"count_if(_outcome = '{name}')"
        for name in ("TP", "FP", "FN", "TN")
    }
    return (
        scored.withColumn("_outcome", outcome(probability_col, "label", threshold))
        .groupBy(*by)
        .agg(*aliased_exprs(**count_exprs))
        .withColumns(
            exprs_by_name(
                precision="try_divide(tp, tp + fp)",
                recall="try_divide(tp, tp + fn)",
                f1="try_divide(2 * tp, 2 * tp + fp + fn)",
                accuracy="try_divide(tp + tn, tp + fp + fn + tn)",
            )
        )
    )


def roc_curve(scored: DataFrame, score_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's ROC curve and its ``auc``, with one ``point`` per distinct score, numbered by descending score."""
    points = materialize(_roc_points(scored, score_col, by))
    return attach_group_totals(points, _roc_totals(points, by), by).selectExpr(
        *map(quoted, by),
        "point",
        "threshold",
        "true_positives",
        "false_positives",
        "try_divide(true_positives, all_positives) AS tpr",
        "try_divide(false_positives, all_negatives) AS fpr",
        "auc",
    )


def area_under_roc(
    scored: DataFrame, score_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``auc`` per group, or null unless both classes are present.

    AUC is the probability that a positive scores higher than a negative, with ties counting as half.
    """
    return _roc_totals(_roc_points(scored, score_col, by), by).select(*by, "auc")


def reliability_bin(probability_col: str, num_bins: int = RELIABILITY_BINS) -> Column:
    """Return the 1-based index of the probability's bin. Bins are equal-width and include their upper edge."""
    edge_indicators = (
        f"int({quoted(probability_col)} > {literal(edge / num_bins)})"
        for edge in range(1, num_bins)
    )
    return expr(" + ".join(["1", *edge_indicators]))


def reliability_curve(
    scored: DataFrame,
    probability_col: str,
    by: Sequence[str] = (),
    num_bins: int = RELIABILITY_BINS,
) -> DataFrame:
    """Return the mean predicted probability and the observed positive rate per ``reliability_bin``."""
    return scored.groupBy(
        *by, reliability_bin(probability_col, num_bins).alias("bin")
    ).agg(
        *aliased_exprs(
            areas="count(*)",
            mean_probability=f"avg({quoted(probability_col)})",
            positive_rate="avg(label)",
        )
    )


def _roc_points(scored: DataFrame, score_col: str, by: Sequence[str]) -> DataFrame:
    threshold_counts = scored.groupBy(
        *by, *aliased_exprs(threshold=f"double({quoted(score_col)})")
    ).agg(
        *aliased_exprs(positives="count_if(label = 1)", negatives="count_if(label = 0)")
    )
    running_total_exprs = {
        "point": "1L",
        "true_positives": "positives",
        "false_positives": "negatives",
    }
    return running_totals(
        threshold_counts, [desc("threshold")], running_total_exprs, by
    )


def _roc_totals(points: DataFrame, by: Sequence[str]) -> DataFrame:
    mann_whitney_u = "sum(negatives * (true_positives - positives / 2))"
    return points.groupBy(*by).agg(
        *aliased_exprs(
            all_positives="sum(positives)",
            all_negatives="sum(negatives)",
            auc=f"try_divide({mann_whitney_u}, double(sum(positives)) * sum(negatives))",
        )
    )
