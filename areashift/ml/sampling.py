"""Stratified folds, train/test splits, class weights and SMOTE oversampling.

Every random value is a hash of the seed and an id, so results are deterministic regardless of
partitioning or task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from areashift.functions.sql import format_identifiers, literal
from areashift.ml.scaling import Scaler
from areashift.operators.joins import lookup
from areashift.operators.neighbours import nearest_neighbours
from areashift.operators.ordering import number_rows
from areashift.runtime import materialize

SEED = 42
FOLDS = 3
TEST_FRACTION = 0.2
SMOTE_NEIGHBOURS = 5


def seeded_random_order(seed: int = SEED) -> list[Column | str]:
    """Return sort keys that put areas in a reproducible pseudo-random order."""
    return [expr(f"xxhash64({seed}, area_id)"), "area_id"]


def count_labels(df: DataFrame) -> tuple[int, int]:
    """Return the number of areas with label 0 and with label 1."""
    negatives, positives = df.selectExpr(
        "count_if(label = 0)", "count_if(label = 1)"
    ).first()
    return negatives, positives


def with_folds(df: DataFrame, folds: int = FOLDS, seed: int = SEED) -> DataFrame:
    """Add a 0-based ``fold``, stratified by label. Within each class, fold sizes differ by at most one."""
    numbered = number_rows(
        df, seeded_random_order(seed), by=["label"], position="_turn"
    )
    return numbered.selectExpr(
        "* EXCEPT (_turn)", f"int((_turn - 1) % {folds}) AS fold"
    )


def with_split(
    df: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a stratified ``split``: 'test' for ``test_fraction`` of each class, rounded to the nearest row, else 'train'."""
    test_negatives, test_positives = (
        int(count * test_fraction + 0.5) for count in count_labels(df)
    )
    numbered = number_rows(
        df, seeded_random_order(seed), by=["label"], position="_turn"
    )
    return numbered.selectExpr(
        "* EXCEPT (_turn)",
        f"if(_turn <= if(label = 1, {test_positives}, {test_negatives}), 'test', 'train') AS split",
    )


def balanced_class_weight(class_counts: Sequence[int]) -> Column:
    """Return a row weight that gives every class present the same total weight; see ``count_labels``."""
    num_classes = sum(count > 0 for count in class_counts)
    negative_weight, positive_weight = (
        sum(class_counts) / (num_classes * count) if count else 0.0
        for count in class_counts
    )
    return expr(
        f"if(label = 1, {literal(positive_weight)}, {literal(negative_weight)})"
    )


def oversample(
    df: DataFrame, features: Sequence[str], k: int = SMOTE_NEIGHBOURS, seed: int = SEED
) -> DataFrame:
    """Generate the synthetic areas needed to balance the classes, using SMOTE (Chawla et al., 2002).

    Base areas are chosen round-robin from the minority class. Each sample is interpolated a random fraction
    (``gap``) of the way to one of the base's ``k`` nearest minority neighbours, with distances measured on z-scores.
    """
    class_counts = count_labels(df)
    minority_count = min(class_counts)
    num_samples = max(class_counts) - minority_count if minority_count >= 2 else 0
    minority_df = (
        df.filter(f"label = {class_counts.index(minority_count)}")
        .withColumn("vector", Scaler.fit(df, features).z())
        .selectExpr(
            "area_id",
            "label",
            "vector",
            f"array({format_identifiers(features)}) AS point",
        )
    )
    base_df = materialize(
        number_rows(minority_df, seeded_random_order(seed), position="turn").filter(
            f"turn <= {num_samples}"
        )
    )
    candidates, queries = (
        rows.withColumnRenamed("area_id", "id") for rows in (minority_df, base_df)
    )
    pairs = base_df.join(
        nearest_neighbours(candidates, k, of=queries).withColumnRenamed(
            "id", "area_id"
        ),
        "area_id",
    )
    point_pairs = lookup(
        pairs,
        minority_df.selectExpr("area_id AS neighbour_id", "point AS other_point"),
        ["neighbour_id"],
    )
    random_draws = df.sparkSession.range(num_samples).selectExpr(
        "id + 1 AS sample_no",
        f"id % {max(minority_count, 1)} + 1 AS turn",
        f"int(pmod(xxhash64({seed}, 'neighbour', id), {max(min(k, minority_count - 1), 1)})) + 1 AS position",
        f"shiftrightunsigned(xxhash64({seed}, 'gap', id), 11) / pow(2, 53) AS gap",
    )
    return lookup(
        random_draws, point_pairs, ["turn", "position"], how="inner"
    ).selectExpr(
        "sample_no",
        "label",
        "area_id AS base_id",
        "neighbour_id",
        "gap",
        "zip_with(point, other_point, (own, other) -> own + gap * (other - own)) AS features",
    )
