"""Queries for cleaned auxiliary tables, the crosswalk, feature groups, and the gold table and its enrichments."""

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from areashift.areas import (
    crosswalk,
    demography,
    enrichment,
    geography,
    history,
    income,
    measures,
    momentum,
    prices,
)
from areashift.functions.sql import aliased_exprs
from areashift.operators.columns import require_rows, union_all
from areashift.operators.joins import attach_totals
from areashift.periods import Calendar, study_calendar
from areashift.plans.study import Study
from areashift.reports import label_checks
from areashift.runtime import run_concurrently, materialize, small_table

CUTOFF = date(2025, 6, 30)


def match_area_names(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fuzzy-match each census area name variant to the most similar name in the full catalogue."""
    study = Study(spark, data_dir, warehouse_dir)
    return crosswalk.match_area_names(study.panel, study.matched_spellings)


def unmatched_area_names(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List census area names with no catalogue match, with affected row counts and a suggested manual mapping."""
    study = Study(spark, data_dir, warehouse_dir)
    variant_counts, fuzzy_matches = run_concurrently(
        spark,
        lambda: materialize(crosswalk.aggregate_name_variants(study.panel)),
        lambda: study.matched_spellings,
    )
    matches = crosswalk.match_area_names(variant_counts, fuzzy_matches)
    crosswalk_df = crosswalk.build_crosswalk(matches, study.raw["manual_crosswalk"])
    return crosswalk.find_unmatched_names(
        variant_counts, matches, crosswalk_df, study.catalogue
    )


def name_match_margins(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each matched census name with its runner-up match, if any, to identify matches for manual review."""
    study = Study(spark, data_dir, warehouse_dir)
    return crosswalk.compute_match_margins(study.panel, study.catalogue)


def mapping_coverage(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count the panel, venue and population rows mapped by the crosswalk, and the areas they cover."""
    study = Study(spark, data_dir, warehouse_dir)
    sources = {
        "panel": study.panel_tallies,
        "venues": study.panel_tallies.filter("es_hosteleria"),
        "population": study.population.selectExpr(
            "cod_dist_barrio AS id_barrio_local", "1 AS panel_rows"
        ),
    }
    return union_all(
        crosswalk.compute_mapping_coverage(
            name,
            df.groupBy("id_barrio_local").agg(*aliased_exprs(count="sum(panel_rows)")),
            study.crosswalk,
            study.areas,
        )
        for name, df in sources.items()
    )


def match_registry_names(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fuzzy-match each area to a registry price by name within its district, and report unmatched areas."""
    study = Study(spark, data_dir, warehouse_dir)
    matches = materialize(
        prices.match_registry(study.areas, study.raw["registry_prices"])
    )
    study.warehouse.report_rows(
        "areas_without_registry_price",
        study.areas.join(matches, "area_id", "left_anti"),
    )
    return matches


def monthly_venue_counts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count hospitality venues per area and month, the time series used by all momentum features."""
    return momentum.count_monthly_venues(
        Study(spark, data_dir, warehouse_dir).area_tallies
    )


def venue_series_filled(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Densify each area's venue counts over the calendar, adding the monthly change and 12-month moving average."""
    study = Study(spark, data_dir, warehouse_dir)
    return momentum.densify_series(
        study.areas, momentum.count_monthly_venues(study.area_tallies), study.calendar
    )


def momentum_features(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute hospitality growth, acceleration, trend, volatility and diversity for each area."""
    study = Study(spark, data_dir, warehouse_dir)
    return study.with_momentum(study.areas).select("area_id", *momentum.COLUMNS)


def fastest_growing_areas(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the top 15 areas by hospitality growth, with the mean growth across all areas."""
    study = Study(spark, data_dir, warehouse_dir)
    return momentum.get_fastest_growing(
        materialize(study.with_momentum(study.areas))
    ).select(
        "position",
        "area_id",
        "area_name",
        "count_start",
        "count_end",
        "annual_growth",
        "acceleration",
        "mean_growth",
    )


def growth_extreme_series(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return monthly venue counts of the top five and bottom five areas by growth, for comparison plots."""
    study = Study(spark, data_dir, warehouse_dir)
    extremes = momentum.get_growth_extremes(
        materialize(study.with_momentum(study.areas))
    )
    counts = momentum.count_monthly_venues(study.area_tallies)
    return momentum.with_monthly_series(extremes, counts, study.panel, study.calendar)


def demographic_features(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute population, age structure and diversity features for each area."""
    study = Study(spark, data_dir, warehouse_dir)
    return study.with_demography(study.areas).select(
        "area_id", *demography.FEATURE_COLUMNS
    )


def income_features(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute income level, change and inequality features from each area's district."""
    study = Study(spark, data_dir, warehouse_dir)
    return study.with_income(study.areas).select("area_id", *income.COLUMNS)


def geographic_features(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute each area's centrality, density proxy and quadrant from the centroid of its premises."""
    study = Study(spark, data_dir, warehouse_dir)
    return geography.with_geography(study.areas, study.area_tallies).select(
        "area_id", *geography.COLUMNS
    )


def rule_label(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Label each area as gentrifying or not using the points-based rule, unless a name pattern overrides it."""
    return Study(spark, data_dir, warehouse_dir).labelled.select(
        "area_id", "points", "label", "origin"
    )


def attach_coordinates(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Join areas to all coordinates with a matching name, to expose missing or multiple matches."""
    study = Study(spark, data_dir, warehouse_dir)
    return enrichment.join_area_coordinates(study.areas, study.raw["area_coordinates"])


def attach_latest_price(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Add the latest year's district price to each area, imputing missing values with the median across areas."""
    study = Study(spark, data_dir, warehouse_dir)
    require_rows(study.catalogue, "the area catalogue")
    return prices.with_latest_price(
        study.areas.drop("area_name"), require_rows(study.prices, "the price history")
    )


def nearest_station(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find the nearest metro station to each area coordinate, with distance, walking time and access band."""
    raw = Study(spark, data_dir, warehouse_dir).raw
    access_df = enrichment.with_station_access(
        enrichment.clean_coordinates(raw["area_coordinates"]), raw["metro_stations"]
    )
    return access_df.drop("latitude", "longitude").withColumnRenamed(
        "area_name", "barrio_nombre"
    )


def documented_features(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute actual values for the gold placeholders: venues per capita, density, diversity and nearby stations."""
    study = Study(spark, data_dir, warehouse_dir)
    areas = study.with_demography(study.with_momentum(study.areas))
    coordinates = study.raw["area_coordinates"]
    stations = study.raw["metro_stations"]
    return measures.compute_measured_features(
        areas, study.catalogue, coordinates, stations
    )


def impute_from_district(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return demographic features per area, imputing district averages where register data is missing."""
    study = Study(spark, data_dir, warehouse_dir)
    return measures.impute_demography(study.with_demography(study.areas))


def population_change(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute each area's observed population growth and influx of young residents across register snapshots."""
    study = Study(spark, data_dir, warehouse_dir)
    changes = history.compute_population_change(
        study.raw["population_history"], study.population, study.crosswalk
    )
    return changes.join(study.areas, "area_id", "left_semi")


def align_sources_monthly(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Join each area's monthly venue counts to the latest population, income and price known as of month end."""
    study = Study(spark, data_dir, warehouse_dir)
    raw, calendar = study.raw, study.calendar
    matches = prices.match_registry(study.areas, raw["registry_prices"])
    return history.align_monthly(
        momentum.densify_series(
            study.areas, momentum.count_monthly_venues(study.area_tallies), calendar
        ),
        history.get_population_as_of(
            raw["population_history"], study.crosswalk, calendar
        ),
        history.get_income_as_of(
            raw["income_indicators"], raw["income_releases"], calendar
        ),
        history.get_prices_as_of(
            history.get_price_observations(
                matches, study.areas, raw["registry_price_history"]
            ),
            calendar,
        ),
    )


def validate_label(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate the label against the one-year change in registry prices and common gentrification indicators."""
    study = Study(spark, data_dir, warehouse_dir)
    raw = study.raw

    def compute_price_changes() -> DataFrame:
        matches = materialize(
            prices.match_registry(study.areas, raw["registry_prices"])
        )
        observations = history.get_price_observations(
            matches, study.areas, raw["registry_price_history"]
        )
        return history.with_price_change(
            matches, observations, label_checks.PRICE_BASELINE_DATE
        )

    labelled, price_changes = run_concurrently(
        spark, lambda: study.gold, compute_price_changes
    )
    population_changes = history.compute_population_change(
        raw["population_history"], study.population, study.crosswalk
    )
    past_income = income.average_income_over_years(
        raw["income_indicators"], label_checks.PAST_YEARS
    )
    influx = population_changes.filter(
        population_changes["snapshot"] == history.REGISTER_SNAPSHOT_DATE
    )
    indicators = label_checks.add_gentrification_indicators(
        labelled, past_income, influx
    )
    areas = materialize(
        indicators.join(
            price_changes.select("area_id", "price_change"), "area_id", "left"
        )
    )

    validation_result = label_checks.evaluate_label_validity(areas)
    counts = sorted(
        areas.groupBy("label", "signs").agg(*aliased_exprs(areas="count(*)")).collect()
    )
    study.warehouse.report(
        "label_validation", **validation_result, areas=[row.asDict() for row in counts]
    )
    schema = "label_correlation double, signs_correlation double, label_valid boolean"
    return attach_totals(
        areas, small_table(spark, [validation_result.values()], schema)
    )
