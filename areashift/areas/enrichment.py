"""Enrich the gold table with coordinates, prices, metro access and a trend score."""

from pyspark.sql import DataFrame

from areashift.areas.gold import trim_gold
from areashift.areas.prices import with_district_registry_price
from areashift.functions.parsing import nan_to_null
from areashift.functions.sql import exprs_by_name, literal, aliased_exprs
from areashift.operators.columns import numeric_columns
from areashift.operators.imputation import impute_median
from areashift.operators.joins import skew_aware_left_join, lookup
from areashift.operators.ordering import keep_first
from areashift.operators.spatial import with_nearest_facility

METRES_PER_MINUTE = 200
# Exclusive upper bounds on station distance, in kilometres, for access bands 1 and 2.
ACCESS_BAND_KM = (1.0, 2.0)
TREND_COMPONENTS = ("slope", "income_change")


def clean_coordinates(coordinates: DataFrame) -> DataFrame:
    """Standardize the manually maintained coordinates to ``seq``, ``area_name``, ``latitude`` and ``longitude``."""
    return coordinates.withColumns(
        {"latitude": nan_to_null("latitud"), "longitude": nan_to_null("longitud")}
    ).selectExpr("seq", "barrio_nombre AS area_name", "latitude", "longitude")


def with_coordinates(areas: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Add the first coordinates, by ``seq``, that match the area name exactly."""
    return lookup(
        areas,
        keep_first(clean_coordinates(coordinates), ["area_name"], ["seq"]).drop("seq"),
        ["area_name"],
    )


def join_area_coordinates(areas: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Left join areas to all coordinates by name and count the ``matches``. Unmatched areas get null coordinates."""
    join_keys = ["area_name"]
    points = clean_coordinates(coordinates).drop("seq")
    areas_with_counts = lookup(
        areas,
        points.groupBy(*join_keys).agg(*aliased_exprs(matches="count(*)")),
        join_keys,
    )
    return skew_aware_left_join(areas_with_counts, points, join_keys).selectExpr(
        "area_id",
        "area_name",
        "latitude",
        "longitude",
        "coalesce(matches, 0) AS matches",
        "latitude IS NULL AS missing",
    )


def with_station_access(
    points: DataFrame, stations: DataFrame, metres_per_minute: int = METRES_PER_MINUTE
) -> DataFrame:
    """Add the nearest ``station``, ``station_km``, ``walk_minutes`` and an ``access_band`` from 1 to 3.

    Walking time and band use the unrounded distance. Points without coordinates fall in band 3.
    """
    band_1_limit, band_2_limit = map(literal, ACCESS_BAND_KM)
    return with_nearest_facility(points, stations).selectExpr(
        "* EXCEPT (facility, distance_km)",
        "facility AS station",
        "round(distance_km, 2) AS station_km",
        f"floor(distance_km * 1000 / {metres_per_minute}) AS walk_minutes",
        f"CASE WHEN distance_km < {band_1_limit} THEN 1 WHEN distance_km < {band_2_limit} THEN 2 ELSE 3 END AS access_band",
    )


def with_trend_score(areas: DataFrame) -> DataFrame:
    """Add ``trend_score``, the mean of the area's non-null ``TREND_COMPONENTS``."""
    sum_expr = " + ".join(f"coalesce({name}, 0)" for name in TREND_COMPONENTS)
    count_expr = " + ".join(f"int({name} IS NOT NULL)" for name in TREND_COMPONENTS)
    return areas.withColumns(
        exprs_by_name(trend_score=f"try_divide({sum_expr}, {count_expr})")
    )


def build_area_context(
    areas: DataFrame, coordinates: DataFrame, registry: DataFrame, stations: DataFrame
) -> DataFrame:
    """Return each catalogue area's coordinates, district price and station access. Does not depend on the census."""
    priced_areas = with_district_registry_price(
        with_coordinates(areas, coordinates), registry
    )
    area_context = with_station_access(priced_areas, stations).drop(
        "area_name", "district", "station"
    )
    return area_context.withColumns(exprs_by_name(walk_minutes="double(walk_minutes)"))


def add_enrichments(gold: DataFrame, area_context: DataFrame) -> DataFrame:
    """Join trimmed gold to ``build_area_context`` output and add the trend score. Nulls are not yet imputed."""
    return with_trend_score(trim_gold(gold).join(area_context, "area_id", "left"))


def impute_medians(enriched: DataFrame) -> DataFrame:
    """Impute nulls in numeric columns with the column median. All-null columns stay null."""
    return impute_median(
        enriched, numeric_columns(enriched, exclude=["area_id", "label"])
    )
