"""Training examples, partitioned and sorted deterministically so that seeded fits are reproducible."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from areashift.errors import InputError
from areashift.ml.sampling import count_labels
from areashift.ml.scaling import Scaler
from areashift.runtime import materialize

ROWS_PER_PARTITION = 25_000

# Tells Spark ML estimators that there are two classes, even if the training data contains only one.
BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def with_model_inputs(df: DataFrame, scaler: Scaler) -> DataFrame:
    """Add the z-scores of the imputed features as classifier inputs: the array ``z`` and the vector ``inputs``.

    Casting to single precision discards the low-order bits, which vary with Spark's summation order.
    """
    return df.withColumn("z", scaler.z().cast("array<float>")).withColumn(
        "inputs", array_to_vector("z")
    )


def to_feature_matrix(batch: pa.Array) -> np.ndarray:
    """Convert an Arrow batch of ``z`` arrays to a matrix of doubles with one row per area."""
    return batch.flatten().to_numpy().reshape(len(batch), -1).astype(float)


@dataclass(frozen=True)
class Examples:
    """Labelled rows with scaled features as both the array ``z`` and the vector ``inputs``; ``sizes`` holds class counts."""

    rows: DataFrame
    sizes: tuple[int, int]

    @classmethod
    def of(cls, df: DataFrame, scaler: Scaler) -> "Examples":
        """Scale a DataFrame of imputed features and checkpoint it.

        Spark ML estimators seed their sampling per partition, so the partitioning and the row order within
        each partition must depend only on the ids.
        """
        class_counts = count_labels(df)
        if not sum(class_counts):
            raise InputError("there are no areas to learn from")
        rows = (
            with_model_inputs(df, scaler)
            .drop(*scaler.features)
            .repartition(math.ceil(sum(class_counts) / ROWS_PER_PARTITION), "area_id")
            .sortWithinPartitions("area_id")
        )
        vector_metadata = {"ml_attr": {"num_attrs": len(scaler.features)}}
        return cls(
            materialize(rows)
            .withMetadata("label", BINARY_LABEL_METADATA)
            .withMetadata("inputs", vector_metadata),
            class_counts,
        )

    @property
    def size(self) -> int:
        return sum(self.sizes)

    def without_fold(self, fold: int) -> "Examples":
        """Return the examples outside ``fold``, falling back to all examples if the other folds are empty."""
        train_df = self.rows.filter(f"fold != {fold}")
        class_counts = count_labels(train_df)
        return Examples(train_df, class_counts) if sum(class_counts) else self
