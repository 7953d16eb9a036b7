"""In-sample model diagnostics. For out-of-sample evaluation, see ``validation``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from areashift.functions.bands import outcome
from areashift.ml import metrics
from areashift.ml.classifiers import DEFAULT_HYPERPARAMETERS, Hyperparameters
from areashift.ml.risk_model import RiskModel
from areashift.ml.validation import MODELS, score_by_all_models
from areashift.operators.columns import to_long
from areashift.operators.joins import lookup
from areashift.runtime import run_concurrently, materialize


def compute_training_scores(
    df: DataFrame,
    features: Sequence[str],
    hyperparams: Hyperparameters = DEFAULT_HYPERPARAMETERS,
) -> DataFrame:
    """Return each area's ``probability`` per ``model``: the base models, their soft vote and the 'calibrated' risk model."""
    base_scores, risk_scores = run_concurrently(
        df.sparkSession,
        lambda: score_by_all_models(df, df, features, hyperparams),
        lambda: RiskModel.fit(df, features, hyperparams).score(df),
    )
    calibrated_scores = risk_scores.selectExpr(
        "'calibrated' AS model", "area_id", "label", "probability"
    )
    return materialize(
        calibrated_scores.unionByName(
            to_long(base_scores, ["area_id", "label"], MODELS, "model", "probability")
        )
    )


def with_curve_positions(
    scores: DataFrame, roc_curves: DataFrame, reliability_bins: DataFrame
) -> DataFrame:
    """Join each score to its model's ``roc_curve`` point and ``reliability_curve`` bin, and add its outcome."""
    roc_points = roc_curves.selectExpr(
        "model", "threshold AS probability", "tpr", "fpr", "auc"
    )
    bin_stats = reliability_bins.toDF(
        "model", "bin", "bin_areas", "bin_probability", "bin_positive_rate"
    )
    binned = lookup(scores, roc_points, ["model", "probability"]).withColumn(
        "bin", metrics.reliability_bin("probability")
    )
    return lookup(binned, bin_stats, ["model", "bin"]).withColumn(
        "outcome", outcome("probability", "label")
    )
