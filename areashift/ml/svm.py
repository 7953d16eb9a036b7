"""A support vector classifier with a radial basis function (RBF) kernel.

An exact kernel SVM needs the kernel value of every pair of areas. The Nystroem approximation (Williams and
Seeger, 2001) instead represents each area by its kernel values against a fixed number of landmarks, mapped to a
feature space where Spark's linear SVM solves the same problem. It is exact when every area is a landmark.
"""

from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit
from pyspark.sql.types import ArrayType, DoubleType

from areashift.ml.calibration import Sigmoid, fit_sigmoid
from areashift.ml.classifiers import DEFAULT_HYPERPARAMETERS, Hyperparameters
from areashift.ml.examples import Examples, to_feature_matrix
from areashift.ml.sampling import balanced_class_weight, seeded_random_order

# Eigenvalues of the landmark kernel matrix below this fraction of the largest are dropped as numerical noise.
RANK_TOLERANCE = 1e-10
# Rows per block, sized so that their kernel values fit in the CPU cache.
BLOCK_ROWS = 512
# Margins are rounded because the low-order bits of a matrix product depend on a row's position in its block.
MARGIN_DECIMALS = 10


@dataclass(frozen=True)
class Kernel:
    """The RBF kernel ``exp(-gamma * squared distance)``, evaluated against each row of ``landmarks``."""

    gamma: float
    landmarks: np.ndarray

    @classmethod
    def fit(cls, examples: Examples, recipe: Hyperparameters) -> "Kernel":
        """Sample the landmarks and set ``gamma`` to ``1 / (number of features * variance of all z-scores)``."""
        sample_df = (
            examples.rows.orderBy(*seeded_random_order(recipe.seed))
            .limit(recipe.svm_landmarks)
            .select("z")
        )
        landmarks = np.array([row.z for row in sample_df.collect()])
        variance = (
            examples.rows.selectExpr("explode(z) AS value")
            .selectExpr("float(var_pop(value))")
            .first()[0]
        )
        return cls(1 / (landmarks.shape[1] * variance) if variance else 1.0, landmarks)

    def values(self, z: np.ndarray) -> np.ndarray:
        exponent = z @ (2 * self.gamma * self.landmarks.T)
        exponent -= self.gamma * (z**2).sum(axis=1, keepdims=True)
        exponent -= self.gamma * (self.landmarks**2).sum(axis=1)
        return np.exp(exponent, out=exponent)

    def whitening(self) -> np.ndarray:
        """Return the inverse square root of the landmark kernel matrix."""
        eigenvalues, eigenvectors = np.linalg.eigh(self.values(self.landmarks))
        significant = eigenvalues > RANK_TOLERANCE * eigenvalues.max()
        return (
            eigenvectors[:, significant] / np.sqrt(eigenvalues[significant])
        ) @ eigenvectors[:, significant].T


class KernelSvmModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Reads the array column ``z`` and adds the ``margin`` (higher favours label 1) and the probability ``svm``."""

    gamma = Param(Params._dummy(), "gamma", "the width of the kernel")
    landmarks = Param(Params._dummy(), "landmarks", "the z-scores of the landmarks")
    weights = Param(
        Params._dummy(), "weights", "the weight of each landmark's kernel value"
    )
    intercept = Param(Params._dummy(), "intercept", "the margin far from all landmarks")
    sigmoid = Param(
        Params._dummy(),
        "sigmoid",
        "the slope and intercept that make a probability of the margin",
    )

    def with_margin(self, dataset: DataFrame) -> DataFrame:
        kernel = Kernel(
            self.getOrDefault("gamma"), np.array(self.getOrDefault("landmarks"))
        )
        weights = np.array(self.getOrDefault("weights"))
        intercept = self.getOrDefault("intercept")

        @arrow_udf(DoubleType())
        def compute_margins(batch: pa.Array) -> pa.Array:
            blocks = np.array_split(
                to_feature_matrix(batch), 1 + len(batch) // BLOCK_ROWS
            )
            weighted_sums = np.concatenate(
                [kernel.values(block) @ weights for block in blocks]
            )
            return pa.array(np.round(weighted_sums + intercept, MARGIN_DECIMALS))

        return dataset.withColumn("margin", compute_margins("z"))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.with_margin(dataset).withColumn(
            "svm", Sigmoid(*self.getOrDefault("sigmoid")).of("margin")
        )


def fit_svm(
    examples: Examples, recipe: Hyperparameters = DEFAULT_HYPERPARAMETERS
) -> KernelSvmModel:
    """Fit the SVM on all examples, then fit a sigmoid that maps its margins to probabilities (Platt scaling)."""
    kernel = Kernel.fit(examples, recipe)
    whitening = kernel.whitening()

    @arrow_udf(ArrayType(DoubleType()))
    def compute_nystroem_features(batch: pa.Array) -> pa.Array:
        matrix = kernel.values(to_feature_matrix(batch)) @ whitening
        return pa.ListArray.from_arrays(
            range(0, matrix.size + 1, matrix.shape[1]), matrix.ravel()
        )

    estimator = LinearSVC(
        regParam=1 / (recipe.c * examples.size),
        standardization=False,
        tol=recipe.svm_tolerance,
    )
    weight = balanced_class_weight(examples.sizes) if recipe.svm_balanced else lit(1.0)
    linear_model = estimator.setWeightCol("weight").fit(
        examples.rows.withColumns(
            {
                "features": array_to_vector(compute_nystroem_features("z")),
                "weight": weight,
            }
        )
    )
    model = KernelSvmModel()._set(
        gamma=kernel.gamma,
        landmarks=kernel.landmarks.tolist(),
        weights=(whitening @ linear_model.coefficients.toArray()).tolist(),
        intercept=linear_model.intercept,
    )
    return model._set(
        sigmoid=astuple(fit_sigmoid(model.with_margin(examples.rows), "margin"))
    )
