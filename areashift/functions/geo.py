"""Geospatial expressions for coordinates and distances. These functions take column names."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from areashift.functions.sql import literal, quoted

EARTH_RADIUS_KM = 6371.0


def has_valid_coordinates(lat_col: str, lon_col: str) -> Column:
    """Return whether both coordinates are finite numbers. The result is never null."""
    return expr(
        f"coalesce(abs({quoted(lat_col)}) + abs({quoted(lon_col)}) < double('inf'), false)"
    )


def haversine_km(lat1_col: str, lon1_col: str, lat2_col: str, lon2_col: str) -> Column:
    """Return the great-circle distance in kilometres between two points given in degrees."""
    col_names = (lat1_col, lon1_col, lat2_col, lon2_col)
    lat1, lon1, lat2, lon2 = (f"radians({quoted(name)})" for name in col_names)
    haversine = f"pow(sin(({lat2} - {lat1}) / 2), 2) + cos({lat1}) * cos({lat2}) * pow(sin(({lon2} - {lon1}) / 2), 2)"
    # Rounding can push the haversine just outside [0, 1]; abs keeps both square roots real and preserves nulls.
    central_angle = f"2 * atan2(sqrt(abs({haversine})), sqrt(abs(1 - ({haversine}))))"
    return expr(f"{literal(EARTH_RADIUS_KM)} * {central_angle}")


def to_cartesian(lat_col: str, lon_col: str) -> Column:
    """Convert a point to Earth-centred Cartesian coordinates [x, y, z], in kilometres.

    Euclidean distance between these vectors ranks points in the same order as great-circle distance, with no
    discontinuity at the poles or the antimeridian.
    """
    lat = f"radians({quoted(lat_col)})"
    lon = f"radians({quoted(lon_col)})"
    axes = (f"cos({lat}) * cos({lon})", f"cos({lat}) * sin({lon})", f"sin({lat})")
    return expr(
        "array("
        + ", ".join(f"{literal(EARTH_RADIUS_KM)} * {axis}" for axis in axes)
        + ")"
    )


def quadrant(x_col: str, y_col: str, centre: tuple[float, float]) -> Column:
    """Return the quadrant relative to ``centre``, such as 'Norte-Este'. Ties and nulls count as south and west."""
    north_south = f"if({quoted(y_col)} > {literal(centre[1])}, 'Norte', 'Sur')"
    east_west = f"if({quoted(x_col)} > {literal(centre[0])}, 'Este', 'Oeste')"
    return expr(f"concat({north_south}, '-', {east_west})")
