"""Build the gold table: one row per area with four feature groups and the label."""

from pyspark.sql import DataFrame

from areashift.areas import demography, geography, income, momentum
from areashift.areas.crosswalk import materialize_by_area
from areashift.areas.labels import with_label
from areashift.functions.sql import literal
from areashift.operators.columns import numeric_columns, union_all
from areashift.operators.profiling import block_check
from areashift.periods import STUDY_CALENDAR, Calendar
from areashift.sources.schemas import column_types

GOLD_SCHEMA = """
    area_id bigint, area_name string,
    count_start bigint, count_end bigint, annual_growth double, acceleration double, trailing_mean double,
    slope double, volatility double, cumulative_pct double, category_count bigint, venues_per_1000 double,
    population bigint, population_growth double, mean_age double, pct_foreign double, density_proxy double,
    pct_under_18 double, diversity double, pct_under_30 double,
    income_mean double, income_median double, income_change double, income_band string, inequality double,
    pct_low_income double,
    centrality double, proximity double, zone string,
    label int"""
GOLD_COLUMNS = list(column_types(GOLD_SCHEMA))

# Maps each feature group to its columns and an indicator column that is positive when an area has data.
FEATURE_GROUPS = {
    "momentum_features": (momentum.COLUMNS, "count_end"),
    "demographic_features": (demography.FEATURE_COLUMNS, "population"),
    "income_features": (income.COLUMNS, "income_mean"),
    "geographic_features": (geography.COLUMNS, "proximity"),
}

# Areas without residents, age data or premises have only default feature values.
DEGENERATE_CONDITION = (
    f"population <=> 0 OR mean_age <=> 0 OR zone <=> {literal(geography.UNKNOWN_ZONE)}"
)
# Columns that are redundant with another column, and numeric columns that are not features.
COLLINEAR_COLUMNS = [
    "cumulative_pct",
    "density_proxy",
    "trailing_mean",
    "population_growth",
]
NON_FEATURE_COLUMNS = ["area_id", "label", "latitude", "longitude"]


def with_crosswalk_features(
    areas: DataFrame,
    panel_aggregates: DataFrame,
    population_aggregates: DataFrame,
    crosswalk: DataFrame,
    calendar: Calendar = STUDY_CALENDAR,
) -> DataFrame:
    """Add the feature groups that are mapped to areas through the crosswalk: momentum, demography and geography."""
    area_aggregates = materialize_by_area(panel_aggregates, crosswalk)
    return (
        areas.transform(momentum.with_momentum, area_aggregates, calendar)
        .transform(demography.with_demography, population_aggregates, crosswalk)
        .transform(geography.with_geography, area_aggregates)
    )


def build_gold(features: DataFrame, overrides: DataFrame) -> DataFrame:
    """Add the label to a table with all four feature groups and select the columns in gold schema order."""
    return with_label(features, overrides).selectExpr(*GOLD_COLUMNS)


def check_feature_groups(features: DataFrame) -> DataFrame:
    """Count the rows, duplicate areas, null values and areas with data for each feature group."""
    return union_all(
        block_check(
            features.select("area_id", *columns), "area_id", indicator_col
        ).selectExpr(f"{literal(name)} AS block", "*")
        for name, (columns, indicator_col) in FEATURE_GROUPS.items()
    )


def trim_gold(gold: DataFrame) -> DataFrame:
    """Drop degenerate areas and collinear columns to prepare the gold table for statistics and modelling."""
    return gold.filter(f"NOT ({DEGENERATE_CONDITION})").drop(*COLLINEAR_COLUMNS)


def feature_names(df: DataFrame) -> list[str]:
    """Return the numeric columns of a trimmed or enriched table in order, excluding ``NON_FEATURE_COLUMNS``."""
    return numeric_columns(df, exclude=NON_FEATURE_COLUMNS)
