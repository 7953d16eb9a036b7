"""Tuning of the decision threshold for flagging an area, without using the test set."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from areashift.functions.bands import DECISION_THRESHOLD
from areashift.functions.sql import literal
from areashift.ml.metrics import roc_curve
from areashift.runtime import materialize, small_table


def candidate_thresholds(
    scored_df: DataFrame, acceptance_thresholds: Mapping[str, float]
) -> DataFrame:
    """Compute precision, recall and F1 at the default ``threshold`` and at each distinct probability.

    A candidate ``passes`` if its precision and recall exceed their ``acceptance_thresholds``. A zero denominator
    gives 0. The counts are cumulative sums over ordered ranges, so evaluating all candidates takes a single sort.
    """
    default_threshold_df = small_table(
        scored_df.sparkSession,
        [(None, DECISION_THRESHOLD)],
        "label int, probability double",
    )
    roc_df = roc_curve(
        scored_df.select("label", "probability").union(default_threshold_df),
        "probability",
    )
    num_positives = scored_df.filter("label = 1").count()
    return materialize(
        roc_df.selectExpr(
            "threshold",
            "coalesce(try_divide(true_positives, true_positives + false_positives), 0) AS precision",
            "coalesce(tpr, 0) AS recall",
            f"coalesce(try_divide(2 * true_positives, true_positives + false_positives + {num_positives}), 0) AS f1",
            f"precision > {literal(acceptance_thresholds['precision'])} AND recall > {literal(acceptance_thresholds['recall'])} AS passes",
        )
    )


def choose(candidates_df: DataFrame) -> tuple[float, float]:
    """Return the best threshold and the threshold to apply: the default if it passes, otherwise the best.

    The best threshold maximises F1 among the passing candidates, or among all candidates if none pass. Ties go to
    the highest threshold.
    """
    best_threshold = (
        candidates_df.orderBy(desc("passes"), desc("f1"), desc("threshold"))
        .first()
        .threshold
    )
    default_row = candidates_df.filter(
        f"threshold = {literal(DECISION_THRESHOLD)}"
    ).first()
    return best_threshold, (
        default_row.threshold if default_row.passes else best_threshold
    )
