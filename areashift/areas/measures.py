"""Compute measured replacements for the gold table's placeholder features and impute missing demography."""

from pyspark.sql import DataFrame

from areashift.areas.catalogue import DISTRICT_ID_EXPR
from areashift.areas.enrichment import with_coordinates
from areashift.functions.sql import exprs_by_name, aliased_exprs
from areashift.operators.imputation import cap_outliers, impute_from_parent
from areashift.operators.spatial import count_within_radius
from areashift.runtime import materialize

STATION_RADIUS_KM = 0.5
CAP_QUANTILE = 0.99
IMPUTED_COLUMNS = ["population", "mean_age", "pct_foreign", "pct_under_30"]


def compute_measured_features(
    areas: DataFrame, catalogue: DataFrame, coordinates: DataFrame, stations: DataFrame
) -> DataFrame:
    """Compute venues per 1,000 people (raw and capped), Shannon diversity, density and stations within 500 m.

    ``areas`` must have names, momentum and demography. ``catalogue`` must be cleaned, as it supplies ``surface_m2``.
    """
    surfaces = catalogue.groupBy(*aliased_exprs(area_id="cod_bar")).agg(
        *aliased_exprs(surface_m2="min_by(surface_m2, seq)")
    )
    foreign_share = "(pct_foreign / 100)"
    entropy_expr = f"-{foreign_share} * ln({foreign_share}) - (1 - {foreign_share}) * ln(1 - {foreign_share})"
    features = with_coordinates(
        areas.join(surfaces, "area_id", "left"), coordinates
    ).withColumns(
        exprs_by_name(
            venues_per_1000="if(population > 0, try_divide(1000 * count_end, population), NULL)",
            shannon=f"if(population > 0, coalesce({entropy_expr}, 0), NULL)",
            people_per_km2="if(surface_m2 > 0, try_divide(population, surface_m2 / 1000000), NULL)",
        )
    )
    capped = cap_outliers(
        materialize(features), "venues_per_1000", "venues_per_1000_capped", CAP_QUANTILE
    )
    return count_within_radius(
        capped, stations, STATION_RADIUS_KM, "stations_500m"
    ).select(
        "area_id",
        "venues_per_1000",
        "venues_per_1000_capped",
        "shannon",
        "people_per_km2",
        "stations_500m",
    )


def impute_demography(areas: DataFrame) -> DataFrame:
    """Impute demography for areas without residents using the district mean, falling back to the city mean."""
    demographics = materialize(
        areas.selectExpr(
            "area_id", f"{DISTRICT_ID_EXPR} AS district_id", *IMPUTED_COLUMNS
        )
    )
    return impute_from_parent(
        demographics,
        IMPUTED_COLUMNS,
        "district_id",
        "population > 0",
        ("own", "district", "city"),
    )
