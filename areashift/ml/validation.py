"""Cross-validation and holdout evaluation. Scalers and models are fitted on training rows only, to avoid leakage."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from areashift.functions.bands import DECISION_THRESHOLD, outcome
from areashift.functions.sql import exprs_by_name, literal, aliased_exprs
from areashift.ml.classifiers import (
    DEFAULT_HYPERPARAMETERS,
    Hyperparameters,
    fit_logistic,
)
from areashift.ml.examples import Examples, with_model_inputs
from areashift.ml.metrics import area_under_roc, confusion
from areashift.ml.risk_model import SOFT_VOTE_EXPR, RiskModel, fit_voters
from areashift.ml.sampling import FOLDS, TEST_FRACTION, with_folds, with_split
from areashift.ml.scaling import Scaler
from areashift.operators.columns import to_long, union_all
from areashift.operators.joins import attach_totals
from areashift.runtime import map_concurrently, materialize

MODELS = ("logistic", "svm", "forest", "boosting", "ensemble")
STABILITY_FOLDS = 5

# A model is accepted only if its holdout metrics exceed these values.
ACCEPTANCE_THRESHOLDS = {"precision": 0.70, "recall": 0.70, "f1": 0.75}


def score_by_all_models(
    train_df: DataFrame,
    test_df: DataFrame,
    features: Sequence[str],
    recipe: Hyperparameters = DEFAULT_HYPERPARAMETERS,
) -> DataFrame:
    """Fit the scaler and each of ``MODELS`` on ``train_df``, and add one probability column per model to ``test_df``."""
    scaler = Scaler.fit(train_df, features)
    examples = Examples.of(train_df, scaler)
    fit_fns = (fit_logistic, fit_voters)
    baseline, voters = map_concurrently(
        test_df.sparkSession, lambda fit: fit(examples, recipe), fit_fns
    )
    return voters.transform(
        baseline.transform(with_model_inputs(test_df, scaler))
    ).withColumns(exprs_by_name(ensemble=SOFT_VOTE_EXPR))


def score_out_of_fold(
    df: DataFrame,
    score_fn: Callable[[DataFrame, DataFrame], DataFrame],
    num_folds: int,
    seed: int,
) -> DataFrame:
    """Call ``score_fn(train_df, test_df)`` for each fold and union the results.

    The training set is the other folds, or all areas if the other folds are empty.
    """
    df = materialize(with_folds(df, num_folds, seed))

    def score_fold(fold: int) -> DataFrame:
        train_df = df.filter(f"fold != {fold}")
        return materialize(
            score_fn(
                df if train_df.isEmpty() else train_df, df.filter(f"fold = {fold}")
            )
        )

    return union_all(map_concurrently(df.sparkSession, score_fold, range(num_folds)))


def compare_models(
    df: DataFrame,
    features: Sequence[str],
    num_folds: int = FOLDS,
    recipe: Hyperparameters = DEFAULT_HYPERPARAMETERS,
) -> DataFrame:
    """Cross-validate each model and return the per-fold values and mean of its AUC, F1 and accuracy."""

    def score_fold(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
        return score_by_all_models(train_df, test_df, features, recipe).select(
            "label", "fold", *MODELS
        )

    group_cols = ["model", "fold"]
    scores_df = to_long(
        score_out_of_fold(df, score_fold, num_folds, recipe.seed),
        ["label", "fold"],
        MODELS,
        "model",
        "probability",
    )
    metrics_df = (
        confusion(scores_df, by=group_cols)
        .withColumns(exprs_by_name(f1="coalesce(f1, 0)"))
        .join(area_under_roc(scores_df, "probability", by=group_cols), group_cols)
    )
    per_fold_exprs = ", ".join(
        f"max(value) FILTER (WHERE fold = {fold})" for fold in range(num_folds)
    )
    return (
        to_long(metrics_df, group_cols, ["auc", "f1", "accuracy"], "metric")
        .groupBy("model", "metric")
        .agg(
            *aliased_exprs(
                fold_values=f"array({per_fold_exprs})",
                mean_value=f"if(count(value) = {num_folds}, avg(value), NULL)",
            )
        )
    )


def evaluate_holdout(
    df: DataFrame,
    features: Sequence[str],
    test_fraction: float = TEST_FRACTION,
    recipe: Hyperparameters = DEFAULT_HYPERPARAMETERS,
) -> DataFrame:
    """Fit the risk model on the training split, then score all areas.

    Each row has its ``split`` and ``outcome``, the holdout metrics, and whether the model is ``accepted``.
    """
    df = materialize(with_split(df, test_fraction, recipe.seed))
    model = RiskModel.fit(df.filter("split = 'train'"), features, recipe)
    return with_acceptance_metrics(
        materialize(model.score(df).select("area_id", "label", "split", "probability"))
    )


def with_acceptance_metrics(
    scored_df: DataFrame,
    threshold: float = DECISION_THRESHOLD,
    acceptance_thresholds: Mapping[str, float] = ACCEPTANCE_THRESHOLDS,
) -> DataFrame:
    """Add each row's ``outcome`` at the threshold, the metrics of the 'test' split, and the ``accepted`` flag."""
    acceptance_df = confusion(
        scored_df.filter("split = 'test'"), threshold=threshold
    ).select(
        *aliased_exprs(
            **{
                f"test_{metric}": f"coalesce({metric}, 0)"
                for metric in acceptance_thresholds
            }
        ),
        *aliased_exprs(
            accepted=" AND ".join(
                f"coalesce({metric}, 0) > {literal(lower_bound)}"
                for metric, lower_bound in acceptance_thresholds.items()
            )
        ),
    )
    return attach_totals(
        scored_df.withColumn("outcome", outcome("probability", "label", threshold)),
        acceptance_df,
    )


def score_risk_out_of_fold(
    df: DataFrame,
    features: Sequence[str],
    num_folds: int = STABILITY_FOLDS,
    recipe: Hyperparameters = DEFAULT_HYPERPARAMETERS,
) -> DataFrame:
    """Add each area's ``fold`` and out-of-fold risk model ``probability``, and drop the feature columns."""

    def score_fold(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
        return RiskModel.fit(train_df, features, recipe).score(test_df).drop(*features)

    return score_out_of_fold(df, score_fold, num_folds, recipe.seed)


def f1_per_fold(
    df: DataFrame,
    features: Sequence[str],
    num_folds: int = STABILITY_FOLDS,
    recipe: Hyperparameters = DEFAULT_HYPERPARAMETERS,
) -> list[float]:
    """Return the F1 score of each non-empty fold, using a full risk model fitted on the other folds."""
    metrics_df = confusion(
        score_risk_out_of_fold(df, features, num_folds, recipe), by=["fold"]
    )
    return [row.f1 or 0.0 for row in sorted(metrics_df.select("fold", "f1").collect())]
