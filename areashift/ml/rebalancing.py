"""Strategies for class imbalance: class weights or SMOTE oversampling. Both use only the training data."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from areashift.functions.sql import literal, quoted
from areashift.ml.classifiers import DEFAULT_HYPERPARAMETERS, Hyperparameters
from areashift.ml.examples import Examples
from areashift.ml.risk_model import RiskModel
from areashift.ml.sampling import FOLDS, oversample
from areashift.ml.scaling import Scaler
from areashift.ml.validation import score_out_of_fold
from areashift.operators.columns import union_all
from areashift.runtime import map_concurrently, materialize

REBALANCING_STRATEGIES = ("none", "weights", "smote")
BOOSTING_POSITIVE_WEIGHT = 5.0
_FIRST_SYNTHETIC_ID = -(2**62)


def fit_with_rebalancing(
    df: DataFrame,
    features: Sequence[str],
    strategy: str,
    recipe: Hyperparameters = DEFAULT_HYPERPARAMETERS,
) -> tuple[RiskModel, tuple[int, int]]:
    """Fit the soft-voting ensemble with one of ``REBALANCING_STRATEGIES``; return it and its training class counts.

    'weights' balances the class weights in the SVM (the forest always does) and weights positives fivefold in
    boosting. 'smote' adds synthetic areas until the classes are balanced. The scaler is fitted on real areas only.
    """
    scaler = Scaler.fit(df, features)
    df = df.select("area_id", "label", *map(quoted, features))
    if strategy == "weights":
        recipe = replace(
            recipe, svm_balanced=True, boosting_positive_weight=BOOSTING_POSITIVE_WEIGHT
        )
    elif strategy == "smote":
        feature_exprs = (
            f"features[{i}] AS {quoted(name)}" for i, name in enumerate(features)
        )
        samples = oversample(df, features, seed=recipe.seed)
        synthetic = samples.selectExpr(
            f"{_FIRST_SYNTHETIC_ID} + sample_no AS area_id", "label", *feature_exprs
        )
        df = materialize(df.unionByName(synthetic))
    elif strategy != "none":
        raise ValueError(f"'{strategy}' is none of {', '.join(REBALANCING_STRATEGIES)}")
    examples = Examples.of(df, scaler)
    return RiskModel.uncalibrated(examples, scaler, recipe), examples.sizes


def score_rebalancing_strategies(
    df: DataFrame,
    features: Sequence[str],
    folds: int = FOLDS,
    recipe: Hyperparameters = DEFAULT_HYPERPARAMETERS,
) -> DataFrame:
    """Return each real area's out-of-fold ``probability`` per strategy (``remedy``), with the training class counts."""

    def score_fold(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
        def score_strategy(strategy: str) -> DataFrame:
            model, (negatives, positives) = fit_with_rebalancing(
                train_df, features, strategy, recipe
            )
            count_exprs = [
                f"{positives}L AS train_positives",
                f"{negatives}L AS train_negatives",
            ]
            scored = model.score(test_df)
            return scored.selectExpr(
                f"{literal(strategy)} AS remedy",
                "area_id",
                "label",
                "fold",
                "probability",
                *count_exprs,
            )

        return union_all(
            map_concurrently(df.sparkSession, score_strategy, REBALANCING_STRATEGIES)
        )

    return score_out_of_fold(df, score_fold, folds, recipe.seed)
