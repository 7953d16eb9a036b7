"""Queries that transform raw premises and activities into the panel."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areashift.census import activities, cleaning, panel
from areashift.census.snapshots import Census
from areashift.functions.sql import literal, aliased_exprs
from areashift.jobs.loading import read_ingested_rows
from areashift.plans.study import Study
from areashift.runtime import materialize

LATE_ARRIVAL_CUTOFF = date(2025, 2, 1)


def join_snapshots(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Join each month's raw premises to their activities without modifying any values."""
    return Study(spark, data_dir, warehouse_dir).census.joined()


def flag_hospitality(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Flag each activity as hospitality or not, and show where whole-word matching gives a different result."""
    return activities.flag_activities(
        Study(spark, data_dir, warehouse_dir).raw["activities"]
    )


def impute_postcodes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Impute missing postcodes in valid census rows with the most frequent postcode of the same year."""
    imputed_df = cleaning.impute_postcodes(Study(spark, data_dir, warehouse_dir).census)
    return imputed_df.select(
        "premises_seq", "activity_seq", "year", "cod_postal", "imputed"
    )


def venue_turnover(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute venue openings and closures per census area between consecutive snapshots."""
    return panel.compute_venue_turnover(Study(spark, data_dir, warehouse_dir).panel)


def recode_activities(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count monthly premises by standardized activity name, so counts stay comparable when descriptions change."""
    return activities.count_by_standard_name(
        Study(spark, data_dir, warehouse_dir).clean_census
    )


def venue_kind_growth(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare hospitality venue counts per activity code between the first and last months."""
    study = Study(spark, data_dir, warehouse_dir)
    return activities.compute_growth_by_activity(study.panel, study.calendar)


def monthly_count_jumps(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Detect months in which a district's premises count changes by over 20%, suggesting a census coverage issue."""
    return panel.detect_count_jumps(Study(spark, data_dir, warehouse_dir).panel)


def _ensure_initial_panel(study: Study, late_from: date) -> None:
    warehouse = study.warehouse
    if not warehouse.has("panel"):
        on_time_filter = f"fx_carga IS NULL OR fx_carga < {literal(late_from)}"
        census = Census.of(
            study.raw["premises"].filter(on_time_filter),
            study.raw["activities"].filter(on_time_filter),
            study.calendar,
        )
        warehouse.write(
            "panel",
            panel.build_panel(census, read_ingested_rows(warehouse, study.calendar)),
            "year",
        )
