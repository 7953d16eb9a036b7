"""Geospatial joins between points and facilities.

Points have ``latitude`` and ``longitude``; facilities have a unique ``name``, ``lat`` and ``lon``. Both
joins operate on distinct coordinates, so any number of rows may share a location.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from areashift.functions.geo import to_cartesian, haversine_km, has_valid_coordinates
from areashift.functions.sql import literal, aliased_exprs
from areashift.operators.columns import to_long
from areashift.operators.joins import lookup
from areashift.operators.neighbours import (
    MAX_BROADCAST_TARGETS,
    nearest_neighbours,
    neighbour_candidates,
)
from areashift.operators.ordering import keep_first
from areashift.runtime import materialize

COORDINATE_COLUMNS = ["latitude", "longitude"]


def with_nearest_facility(
    points: DataFrame,
    facilities: DataFrame,
    max_broadcast_targets: int = MAX_BROADCAST_TARGETS,
) -> DataFrame:
    """Add the nearest ``facility`` and its ``distance_km``, with no distance limit.

    Ties are broken by the smallest name. Both columns are null for a point without finite coordinates.
    """
    targets = facilities.filter(has_valid_coordinates("lat", "lon")).selectExpr(
        "name AS facility", "lat", "lon"
    )
    candidates = neighbour_candidates(
        _with_position_vectors(points),
        targets.withColumn("vector", to_cartesian("lat", "lon")),
        target_id="facility",
        k=1,
        max_shipped=max_broadcast_targets,
    ).withColumn("distance_km", haversine_km(*COORDINATE_COLUMNS, "lat", "lon"))
    nearest = keep_first(
        candidates, COORDINATE_COLUMNS, [expr("round(distance_km, 9)"), "facility"]
    )
    return lookup(
        points,
        nearest.select(*COORDINATE_COLUMNS, "facility", "distance_km"),
        COORDINATE_COLUMNS,
    )


def count_within_radius(
    points: DataFrame, facilities: DataFrame, radius_km: float, output_col: str
) -> DataFrame:
    """Add ``output_col``: the number of facilities within ``radius_km``, inclusive, or 0 if coordinates are missing.

    Joins on a 3D grid whose cells are slightly wider than the search diameter, so each point probes only eight cells.
    """
    cell_size = literal(2.001 * radius_km)
    axes = range(3)
    facility_cells = (
        facilities.filter(has_valid_coordinates("lat", "lon"))
        .groupBy("lat", "lon")
        .count()
        .withColumn("vector", to_cartesian("lat", "lon"))
        .selectExpr(
            "* EXCEPT (vector)",
            *(f"floor(vector[{axis}] / {cell_size}) AS cube_{axis}" for axis in axes),
        )
    )
    point_cells = _with_position_vectors(points)
    for axis in axes:
        lower_cell = f"floor(vector[{axis}] / {cell_size} - 0.5D)"
        point_cells = point_cells.selectExpr(
            "*", f"explode(array({lower_cell}, {lower_cell} + 1)) AS cube_{axis}"
        )
    counts = (
        point_cells.join(facility_cells, [f"cube_{axis}" for axis in axes])
        .filter(haversine_km(*COORDINATE_COLUMNS, "lat", "lon") <= radius_km)
        .groupBy(*COORDINATE_COLUMNS)
        .agg(*aliased_exprs(**{output_col: "sum(count)"}))
    )
    return lookup(points, counts, COORDINATE_COLUMNS).fillna({output_col: 0})


def spatial_autocorrelation(
    points: DataFrame, id_col: str, features: Sequence[str], k: int
) -> DataFrame:
    """Compute Moran's I per feature over each point's ``k`` nearest neighbours; positive means neighbours are similar.

    Points without coordinates and pairs in which either value is null are excluded. ``morans_i``
    is null for a constant feature.
    """
    valid_points = materialize(
        points.filter(has_valid_coordinates(*COORDINATE_COLUMNS)).withColumnRenamed(
            id_col, "id"
        )
    )
    pairs = nearest_neighbours(
        valid_points.withColumn("vector", to_cartesian(*COORDINATE_COLUMNS)), k
    ).select("id", "neighbour_id")
    values = to_long(valid_points, ["id"], features).filter("value IS NOT NULL")
    moments = values.groupBy("feature").agg(
        *aliased_exprs(
            mean="avg(value)",
            variance="if(min(value) < max(value), var_pop(value), NULL)",
        )
    )
    neighbour_values = values.selectExpr(
        "id AS neighbour_id", "feature", "value AS neighbour_value"
    )
    return (
        lookup(
            pairs.join(values, "id"),
            neighbour_values,
            ["neighbour_id", "feature"],
            how="inner",
        )
        .join(broadcast(moments), "feature")
        .groupBy("feature")
        .agg(
            *aliased_exprs(
                pairs="count(*)",
                morans_i="avg(try_divide((value - mean) * (neighbour_value - mean), variance))",
            )
        )
    )


def _with_position_vectors(points: DataFrame) -> DataFrame:
    distinct_coords = (
        points.filter(has_valid_coordinates(*COORDINATE_COLUMNS))
        .select(*COORDINATE_COLUMNS)
        .distinct()
    )
    return distinct_coords.withColumn("vector", to_cartesian(*COORDINATE_COLUMNS))
