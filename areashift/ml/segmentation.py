"""Clustering areas into growth segments."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame

from areashift.functions.sql import aliased_exprs
from areashift.ml.examples import Examples
from areashift.ml.sampling import SEED
from areashift.ml.scaling import Scaler
from areashift.operators.imputation import impute_median
from areashift.operators.neighbours import RECALL, approximate_neighbours
from areashift.runtime import materialize, small_table

GROWTH_FEATURES = ("annual_growth", "acceleration", "income_change")
SEGMENTS = ("high", "medium", "low")
NUM_SIMILAR_AREAS = 5


def segment_areas(
    df: DataFrame,
    features: Sequence[str] = GROWTH_FEATURES,
    segment_names: Sequence[str] = SEGMENTS,
    seed: int = SEED,
) -> DataFrame:
    """Cluster areas with k-means on z-scores and assign ``segment_names`` in descending order of mean growth.

    Returns each area's ``segment``, its ``distance`` from the segment's centroid, and the segment's size,
    mean growth and mean income.
    """
    input_cols = list(dict.fromkeys([*features, "annual_growth", "income_mean"]))
    df = impute_median(
        df.select("area_id", "label", *input_cols), input_cols, fallback=0.0
    )
    scaler = Scaler.fit(df, features)
    points = df.withColumn("point", scaler.z()).selectExpr(
        "*", "annual_growth AS growth", "income_mean AS income"
    )
    train_df = Examples.of(points, scaler).rows
    assignments = materialize(
        _fit_kmeans(train_df, len(segment_names), seed)
        .transform(train_df)
        .drop("z", "inputs")
    )

    centroid_exprs = ", ".join(f"avg(point[{i}])" for i in range(len(features)))
    clusters = assignments.groupBy("cluster").agg(
        *aliased_exprs(
            centre=f"array({centroid_exprs})",
            areas="count(*)",
            growth="avg(growth)",
            income="avg(income)",
        )
    )
    ranked_clusters = sorted(
        clusters.collect(), key=lambda cluster: (-cluster.growth, cluster.centre)
    )
    segments = small_table(
        df.sparkSession,
        [(name, *cluster) for name, cluster in zip(segment_names, ranked_clusters)],
        """segment string, cluster int, centre array<double>, segment_areas bigint, segment_growth double,
           segment_income double""",
    )
    squared_distance = " + ".join(
        f"pow(point[{i}] - centre[{i}], 2)" for i in range(len(features))
    )
    return assignments.join(segments, "cluster").selectExpr(
        "area_id",
        "segment",
        f"sqrt({squared_distance}) AS distance",
        "segment_areas",
        "segment_growth",
        "segment_income",
    )


def _fit_kmeans(df: DataFrame, k: int, seed: int) -> KMeansModel:
    """Run k-means until the centroids converge.

    With ``k`` initialization steps, any ``k`` distinct points yield ``k`` centroids. The row solver, unlike the
    block solver, also handles fewer than ``k`` distinct points.
    """
    kmeans = KMeans(k=k, seed=seed, initSteps=k, solver="row", maxIter=300, tol=1e-9)
    return kmeans.setFeaturesCol("inputs").setPredictionCol("cluster").fit(df)


def find_similar_areas(
    df: DataFrame,
    features: Sequence[str],
    k: int = NUM_SIMILAR_AREAS,
    recall: float = RECALL,
) -> DataFrame:
    """Find each area's ``k`` nearest neighbours by Euclidean distance on z-scores of imputed features; exact at recall 1."""
    points = df.withColumn("vector", Scaler.fit(df, features).z()).withColumnRenamed(
        "area_id", "id"
    )
    neighbours = approximate_neighbours(points, k, recall)
    return neighbours.selectExpr(
        "id AS area_id", "position", "neighbour_id", "distance"
    )
