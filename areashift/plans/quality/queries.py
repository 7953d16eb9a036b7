"""Data-quality checks for row counts, missing values, duplicates, encoding errors and out-of-range values."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from areashift.areas import gold, labels
from areashift.functions.sql import literal, aliased_exprs
from areashift.operators.columns import union_all
from areashift.plans.study import Study
from areashift.runtime import run_concurrently, materialize

AUXILIARY_TABLES = (
    "population_register",
    "income_indicators",
    "district_prices",
    "area_catalogue",
)

# Plausible value ranges (bounds are inclusive).
OPENING_DATE_RANGE = (date(2014, 1, 1), date(2026, 12, 31))
FEATURE_RANGES = {
    "annual_growth": (-0.5, 2.0),
    "mean_age": (30.0, 50.0),
    "pct_foreign": (5.0, 50.0),
    "pct_under_30": (20.0, 50.0),
    "income_mean": (15.0, 50.0),
}


def class_balance(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the class distribution, overall and by label origin."""
    return labels.compute_class_balance(Study(spark, data_dir, warehouse_dir).labelled)


def block_checks(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report each feature group's size, duplicate areas, nulls and coverage, as checked before building the gold table."""
    return gold.check_feature_groups(
        materialize(Study(spark, data_dir, warehouse_dir).features)
    )
