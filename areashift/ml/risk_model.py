"""The risk model: the mean of three calibrated soft-voting ensembles of an SVM, a random forest and boosted trees."""

from collections.abc import Sequence
from dataclasses import asdict, astuple, dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession

from areashift.ml.calibration import Sigmoid, fit_sigmoid
from areashift.ml.classifiers import (
    DEFAULT_HYPERPARAMETERS,
    Hyperparameters,
    fit_boosting,
    fit_forest,
)
from areashift.ml.examples import Examples, with_model_inputs
from areashift.ml.sampling import FOLDS, with_folds
from areashift.ml.scaling import Scaler, fill_missing_features
from areashift.ml.svm import fit_svm
from areashift.runtime import SharedResourceLimiter, map_concurrently
from areashift.sources import files

SOFT_VOTE_EXPR = "(svm + forest + boosting) / 3"

# Together, the Spark ML estimators cache about 3 KB per example and read it hundreds of times.
CACHED_EXAMPLES_PER_CORE = 100_000
_CACHE = SharedResourceLimiter()


def fit_voters(
    examples: Examples, recipe: Hyperparameters = DEFAULT_HYPERPARAMETERS
) -> PipelineModel:
    """Concurrently fit the three base classifiers whose probabilities ``SOFT_VOTE_EXPR`` averages.

    Concurrent calls block when their cached examples would evict each other from executor memory.
    """
    spark = examples.rows.sparkSession
    fit_fns = (fit_svm, fit_forest, fit_boosting)
    with _CACHE.share(
        examples.size, CACHED_EXAMPLES_PER_CORE * spark.sparkContext.defaultParallelism
    ):
        svm, forest, boosting = map_concurrently(
            spark, lambda fit_fn: fit_fn(examples, recipe), fit_fns
        )
    return PipelineModel([svm, *forest.stages, *boosting.stages])


@dataclass(frozen=True)
class RiskModel:
    """A scaler and one Spark ML pipeline per fold, trained on the other folds and calibrated on the held-out fold.

    ``calibrations`` holds a copy of each member's sigmoid parameters, and is empty for an uncalibrated model.
    """

    scaler: Scaler
    members: list[PipelineModel]
    calibrations: list[Sigmoid] = field(default_factory=list)

    @property
    def features(self) -> list[str]:
        return self.scaler.features

    @classmethod
    def fit(
        cls,
        table: DataFrame,
        features: Sequence[str],
        recipe: Hyperparameters = DEFAULT_HYPERPARAMETERS,
        folds: int = FOLDS,
    ) -> "RiskModel":
        """Train on a table with ``area_id``, ``label`` and the feature columns. Folds are fitted concurrently."""
        table = fill_missing_features(table, features).select(
            "area_id", "label", *features
        )
        scaler = Scaler.fit(table, features)
        examples = Examples.of(with_folds(table, folds, recipe.seed), scaler)

        def fit_fold(fold: int) -> tuple[PipelineModel, Sigmoid]:
            ensemble = fit_voters(examples.without_fold(fold), recipe)
            holdout_scores = ensemble.transform(
                examples.rows.filter(f"fold = {fold}")
            ).selectExpr("label", f"{SOFT_VOTE_EXPR} AS vote")
            sigmoid = fit_sigmoid(holdout_scores, "vote")
            calibration_sql = f"SELECT *, {sigmoid.formula(SOFT_VOTE_EXPR)} AS calibrated FROM __THIS__"
            return (
                PipelineModel(
                    [*ensemble.stages, SQLTransformer(statement=calibration_sql)]
                ),
                sigmoid,
            )

        examples.rows.persist()
        try:
            members, calibrations = zip(
                *map_concurrently(table.sparkSession, fit_fold, range(folds))
            )
            return cls(scaler, list(members), list(calibrations))
        finally:
            examples.rows.unpersist()

    @classmethod
    def uncalibrated(
        cls,
        examples: Examples,
        scaler: Scaler,
        recipe: Hyperparameters = DEFAULT_HYPERPARAMETERS,
    ) -> "RiskModel":
        """Fit a single uncalibrated soft-voting ensemble on all examples, at a third of the cost of ``fit``."""
        identity_calibration = SQLTransformer(
            statement=f"SELECT *, {SOFT_VOTE_EXPR} AS calibrated FROM __THIS__"
        )
        return cls(
            scaler,
            [
                PipelineModel(
                    [*fit_voters(examples, recipe).stages, identity_calibration]
                )
            ],
        )

    def score(self, table: DataFrame) -> DataFrame:
        """Add ``probability``. Features are selected by name and imputed; nothing is refitted or shuffled."""
        imputed = (
            fill_missing_features(table, self.features)
            .drop("probability")
            .selectExpr("*", "struct(*) AS _row")
        )
        scored = with_model_inputs(imputed, self.scaler).selectExpr(
            "_row", "z", "inputs", "0D AS total"
        )
        for member in self.members:
            scored = member.transform(scored).selectExpr(
                "_row", "z", "inputs", "total + calibrated AS total"
            )
        return scored.selectExpr(
            "_row.*", f"total / {len(self.members)} AS probability"
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save each member in Spark ML's native format, and the scaler, feature order and calibrations as JSON."""

        def save_member(fold: int) -> None:
            self.members[fold].write().overwrite().save(f"{folder}/member_{fold}")

        map_concurrently(spark, save_member, range(len(self.members)))
        metadata = {
            "members": len(self.members),
            "calibrations": list(map(astuple, self.calibrations)),
        }
        files.write_json(
            spark, f"{folder}/scaling.json", metadata | asdict(self.scaler)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "RiskModel":
        metadata = files.read_json(spark, f"{folder}/scaling.json")
        member_paths = [
            f"{folder}/member_{fold}" for fold in range(metadata.pop("members"))
        ]
        calibrations = [Sigmoid(*params) for params in metadata.pop("calibrations", [])]
        return cls(
            Scaler(**metadata),
            map_concurrently(spark, PipelineModel.load, member_paths),
            calibrations,
        )
