"""Spark ML classifiers. Each fitted model reads the ``inputs`` vector and adds a probability column named after it."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param.shared import HasProbabilityCol
from pyspark.ml.regression import RandomForestRegressor
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, least, lit, when

from areashift.functions.text import sentence_label
from areashift.ml.examples import Examples
from areashift.ml.sampling import SEED, balanced_class_weight
from areashift.operators.ordering import top_k
from areashift.runtime import small_table

# Multiples of this step sum exactly in floating point, so totals do not depend on task completion order.
WEIGHT_STEP = 2**-16


@dataclass(frozen=True)
class Hyperparameters:
    """Hyperparameters for all classifiers.

    ``c`` is the inverse regularization strength: the weight of the summed loss relative to half the squared L2 norm.
    """

    seed: int = SEED
    c: float = 1.0
    logistic_iterations: int = 1000
    svm_landmarks: int = 256
    svm_tolerance: float = 1e-3
    svm_balanced: bool = False
    forest_trees: int = 100
    forest_depth: int = 5
    boosting_trees: int = 100
    boosting_depth: int = 3
    boosting_positive_weight: float = 1.0
    learning_rate: float = 0.05
    split_candidates: int = 64


DEFAULT_HYPERPARAMETERS = Hyperparameters()


class PositiveProbabilityExtractor(
    Transformer, HasProbabilityCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Extracts the positive-class probability from a probability vector or a regression prediction."""

    @classmethod
    def after(cls, model: Transformer, probability_col: str) -> PipelineModel:
        return PipelineModel([model, cls()._set(probabilityCol=probability_col)])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        col_name = self.getProbabilityCol()
        probability = (
            vector_to_array(col_name)[1]
            if isinstance(dataset.schema[col_name].dataType, VectorUDT)
            else col(col_name)
        )
        return dataset.withColumn(
            col_name, least(greatest(probability, lit(0.0)), lit(1.0))
        )


def fit_logistic(
    examples: Examples, recipe: Hyperparameters = DEFAULT_HYPERPARAMETERS
) -> Transformer:
    """Fit the ``logistic`` baseline: an L2-regularized logistic regression with an unpenalized intercept."""
    if not all(examples.sizes):
        return SQLTransformer(
            statement=f"SELECT *, double({examples.sizes[1] > 0}) AS logistic FROM __THIS__"
        )
    model = LogisticRegression(
        featuresCol="inputs",
        probabilityCol="logistic",
        regParam=1 / (recipe.c * examples.size),
        standardization=False,
        maxIter=recipe.logistic_iterations,
        tol=1e-10,
    ).fit(examples.rows)
    # Drop the training summary so it is not shipped with every task. It holds the session, which is not always serializable.
    model._java_obj.setSummary(examples.rows.sparkSession._jvm.scala.Option.empty())
    return PositiveProbabilityExtractor.after(
        model.setRawPredictionCol("").setPredictionCol(""), "logistic"
    )


def fit_forest(
    examples: Examples, recipe: Hyperparameters = DEFAULT_HYPERPARAMETERS
) -> PipelineModel:
    """Fit a random ``forest`` with balanced class weights. Each leaf needs at least two rows, so a split needs four.

    For a binary label, variance is half the Gini impurity, so regression trees choose the same splits as
    classification trees, and their leaves predict the probability.
    """
    weight = F.round(balanced_class_weight(examples.sizes) / WEIGHT_STEP) * WEIGHT_STEP
    model = RandomForestRegressor(
        featuresCol="inputs",
        predictionCol="forest",
        weightCol="weight",
        numTrees=recipe.forest_trees,
        maxDepth=recipe.forest_depth,
        maxBins=recipe.split_candidates,
        minInstancesPerNode=2,
        featureSubsetStrategy="sqrt",
        seed=recipe.seed,
    ).fit(examples.rows.withColumn("weight", weight))
    return PositiveProbabilityExtractor.after(model, "forest")


def fit_boosting(
    examples: Examples, recipe: Hyperparameters = DEFAULT_HYPERPARAMETERS
) -> PipelineModel:
    """Fit the ``boosting`` model: gradient-boosted trees with log loss."""
    weight = when(col("label") == 1, recipe.boosting_positive_weight).otherwise(1.0)
    model = GBTClassifier(
        featuresCol="inputs",
        weightCol="weight",
        maxIter=recipe.boosting_trees,
        maxDepth=recipe.boosting_depth,
        maxBins=recipe.split_candidates,
        stepSize=recipe.learning_rate,
        seed=recipe.seed,
    ).fit(examples.rows.withColumn("weight", weight))
    scorer = (
        model.setProbabilityCol("boosting").setRawPredictionCol("").setPredictionCol("")
    )
    return PositiveProbabilityExtractor.after(scorer, "boosting")


def get_feature_importances(
    forest: PipelineModel, features: Sequence[str]
) -> dict[str, float]:
    """Return each feature's importance in a fitted forest, as its share of the total impurity decrease."""
    return dict(zip(features, forest.stages[0].featureImportances.toArray().tolist()))


def top_features(
    spark: SparkSession, forest: PipelineModel, features: Sequence[str], k: int
) -> DataFrame:
    """Return the ``k`` most important features according to ``get_feature_importances``."""
    importances = small_table(
        spark,
        get_feature_importances(forest, features).items(),
        "feature string, importance double",
    )
    ranked = top_k(importances, [desc("importance"), "feature"], k)
    return ranked.select(
        "position",
        "feature",
        sentence_label("feature").alias("feature_label"),
        "importance",
    )
