"""Feature selection methods and their out-of-fold evaluation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame

from areashift.functions.sql import literal
from areashift.ml.classifiers import (
    DEFAULT_HYPERPARAMETERS,
    Hyperparameters,
    fit_forest,
    get_feature_importances,
)
from areashift.ml.examples import Examples
from areashift.ml.risk_model import RiskModel
from areashift.ml.sampling import FOLDS
from areashift.ml.scaling import Scaler
from areashift.ml.validation import score_out_of_fold
from areashift.operators.columns import union_all
from areashift.runtime import map_concurrently

NUM_TOP_FEATURES = 15


@dataclass(frozen=True)
class FeatureSelection:
    """The score of each feature, and the ``selected`` features in input order."""

    scores: Mapping[str, float | None]
    selected: list[str]
    intercept: float | None = None


def select_all(
    examples: Examples,
    features: Sequence[str],
    recipe: Hyperparameters = DEFAULT_HYPERPARAMETERS,
) -> FeatureSelection:
    return FeatureSelection(dict.fromkeys(features), list(features))


def select_by_l1(
    examples: Examples,
    features: Sequence[str],
    recipe: Hyperparameters = DEFAULT_HYPERPARAMETERS,
) -> FeatureSelection:
    """Select the features with a non-zero coefficient in an L1-regularised logistic regression."""
    if not all(examples.sizes):
        return FeatureSelection(dict.fromkeys(features, 0.0), [], 0.0)
    model = LogisticRegression(
        featuresCol="inputs",
        regParam=1 / (recipe.c * examples.size),
        elasticNetParam=1.0,
        standardization=False,
        maxIter=recipe.logistic_iterations,
        tol=1e-8,
    ).fit(examples.rows)
    coefficients = dict(zip(features, model.coefficients.toArray().tolist()))
    return FeatureSelection(
        coefficients, [name for name in features if coefficients[name]], model.intercept
    )


def select_by_importance(
    examples: Examples,
    features: Sequence[str],
    recipe: Hyperparameters = DEFAULT_HYPERPARAMETERS,
    k: int = NUM_TOP_FEATURES,
) -> FeatureSelection:
    """Select the top ``k`` features by random forest importance, breaking ties by name."""
    importances = get_feature_importances(fit_forest(examples, recipe), features)
    top_features = sorted(features, key=lambda name: (-importances[name], name))[:k]
    return FeatureSelection(
        importances, [name for name in features if name in top_features]
    )


SELECTION_METHODS = {
    "all": select_all,
    "l1": select_by_l1,
    f"top{NUM_TOP_FEATURES}": select_by_importance,
}


def select_features(
    df: DataFrame,
    features: Sequence[str],
    recipe: Hyperparameters = DEFAULT_HYPERPARAMETERS,
) -> dict[str, FeatureSelection]:
    """Run each of ``SELECTION_METHODS`` on all areas and return the results by method name."""
    examples = Examples.of(df, Scaler.fit(df, features))
    selections = map_concurrently(
        df.sparkSession,
        lambda select: select(examples, features, recipe),
        SELECTION_METHODS.values(),
    )
    return dict(zip(SELECTION_METHODS, selections))


def score_selection_methods(
    df: DataFrame,
    features: Sequence[str],
    num_folds: int = FOLDS,
    recipe: Hyperparameters = DEFAULT_HYPERPARAMETERS,
) -> DataFrame:
    """Return each area's out-of-fold ``probability`` per selection ``method``.

    Each fold is scored by a soft-voting ensemble using the features selected on the other folds. ``n_features`` is
    the number of selected features. The probability is null if none were selected.
    """

    def score_fold(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
        examples = Examples.of(train_df, Scaler.fit(train_df, features))

        def score_method(method: str) -> DataFrame:
            scored_df = test_df.selectExpr("*", "double(NULL) AS probability")
            if selected := SELECTION_METHODS[method](
                examples, features, recipe
            ).selected:
                scaler = Scaler.fit(train_df, selected)
                scored_df = RiskModel.uncalibrated(
                    Examples.of(train_df, scaler), scaler, recipe
                ).score(test_df)
            metadata_exprs = [
                f"{literal(method)} AS method",
                "fold",
                f"{len(selected)} AS n_features",
            ]
            return scored_df.selectExpr(
                *metadata_exprs, "area_id", "label", "probability"
            )

        return union_all(
            map_concurrently(df.sparkSession, score_method, SELECTION_METHODS)
        )

    return score_out_of_fold(df, score_fold, num_folds, recipe.seed)
