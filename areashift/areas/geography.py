"""Geographic features derived from the centroid of each area's premises."""

from pyspark.sql import DataFrame

from areashift.functions.geo import quadrant
from areashift.functions.sql import exprs_by_name, literal, aliased_exprs
from areashift.operators.joins import attach_totals

# The city centre in UTM metres.
CITY_CENTRE = (440000.0, 4474000.0)
# The panel row count at which proximity, a proxy for density, equals 0.5.
HALF_PROXIMITY_ROWS = 100

UNKNOWN_ZONE = "Unknown"
ZONES = ("Norte-Este", "Norte-Oeste", "Sur-Este", "Sur-Oeste", UNKNOWN_ZONE)
COLUMNS = ["centrality", "proximity", "zone"]


def with_geography(
    areas: DataFrame, area_tallies: DataFrame, centre: tuple[float, float] = CITY_CENTRE
) -> DataFrame:
    """Add ``centrality`` (0 for the centroid farthest from the centre, 1 for the nearest), ``proximity`` and ``zone``.

    Centroids weight premises by the number of months they appear. Areas without rows default to 0, 0 and 'Unknown'.
    """
    centroids = (
        area_tallies.groupBy("area_id")
        .agg(
            *aliased_exprs(
                panel_rows="sum(panel_rows)",
                x="try_divide(sum(x_sum), sum(x_count))",
                y="try_divide(sum(y_sum), sum(y_count))",
            )
        )
        .withColumns(
            {
                **exprs_by_name(
                    distance=f"hypot(x - {literal(centre[0])}, y - {literal(centre[1])})"
                ),
                "zone": quadrant("x", "y", centre),
            }
        )
    )
    distance_range = centroids.selectExpr(
        "min(distance) AS nearest", "max(distance) AS farthest"
    )
    geo_features = attach_totals(centroids, distance_range).selectExpr(
        "area_id",
        "1 - try_divide(distance - nearest, farthest - nearest) AS centrality",
        f"panel_rows / (panel_rows + {HALF_PROXIMITY_ROWS}) AS proximity",
        "zone",
    )
    return areas.join(geo_features, "area_id", "left").withColumns(
        exprs_by_name(
            centrality="nvl2(zone, centrality, 0)",
            proximity="coalesce(proximity, 0)",
            zone=f"coalesce(zone, {literal(UNKNOWN_ZONE)})",
        )
    )
