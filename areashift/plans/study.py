"""The tables that many queries start from, each taken from the warehouse or derived on first use."""

from collections.abc import Callable
from datetime import date
from functools import cached_property, wraps

from pyspark.sql import DataFrame, SparkSession

from areashift.areas import demography, enrichment, gold, income, labels, momentum
from areashift.areas.catalogue import clean_catalogue, list_areas
from areashift.areas.crosswalk import (
    build_crosswalk,
    match_area_names,
    fuzzy_match_names,
    map_to_areas,
)
from areashift.areas.prices import clean_prices
from areashift.census.cleaning import clean_census
from areashift.census.panel import (
    build_panel,
    deduplicate_premises_months,
    aggregate_panel,
)
from areashift.census.snapshots import Census
from areashift.functions.bands import risk_band
from areashift.jobs.lineage import INGESTED_CENSUS, Lineage
from areashift.jobs.loading import read_ingested_rows
from areashift.ml.linear_model import SUPPLIED_MODEL
from areashift.ml.scaling import fill_missing_features
from areashift.operators.joins import broadcast_if_small
from areashift.periods import Calendar, study_calendar
from areashift.runtime import run_concurrently, map_concurrently, materialize
from areashift.sources.as_of import AsOfTables
from areashift.sources.tables import RawTables
from areashift.sources.warehouse import Warehouse


def layer(derive: Callable[["Study"], DataFrame]) -> cached_property:
    """A property that is the warehouse's table of the same name, or is derived unless that is current."""

    @wraps(derive)
    def stored_or_derived(study: "Study") -> DataFrame:
        name = derive.__name__
        return (
            study.warehouse.read(name)
            if study.lineage.is_current(name)
            else derive(study)
        )

    return cached_property(stored_or_derived)


class Study:
    """One set of raw tables and what follows from it. Results that are read twice are checkpointed."""

    def __init__(
        self, spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
    ) -> None:
        self.spark = spark
        self.raw = RawTables(spark, data_dir)
        self.warehouse = Warehouse(spark, warehouse_dir)
        self.calendar = study_calendar(spark)
        self.lineage = Lineage(self.raw, self.warehouse, self.calendar)

    def as_of(self, cutoff: date, calendar: Calendar) -> "Study":
        """A study of those months from only what was known on that day. It reuses nothing that is stored."""
        earlier = Study(self.spark, self.raw.folder)
        earlier.raw, earlier.calendar = (
            AsOfTables(self.spark, self.raw.folder, cutoff),
            calendar,
        )
        return earlier

    def provide(self, *layers: str) -> None:
        """Store those of these independent layers that are absent or out of date, for a job that reads them."""

        def store(name: str) -> None:
            provenance = self.lineage.provenance(name)
            table = getattr(self, name)
            partition = "year" if "year" in table.columns else None
            setattr(
                self, name, self.warehouse.write(name, table, partition, provenance)
            )

        map_concurrently(
            self.spark,
            store,
            [name for name in layers if not self.lineage.is_current(name)],
        )

    @cached_property
    def census(self) -> Census:
        return Census.of(self.raw["premises"], self.raw["activities"], self.calendar)

    @layer
    def clean_census(self) -> DataFrame:
        return clean_census(
            self.census, read_ingested_rows(self.warehouse, self.calendar)
        )

    @layer
    def panel(self) -> DataFrame:
        if self.lineage.is_current("clean_census"):
            return deduplicate_premises_months(self.clean_census)
        return build_panel(
            self.census, read_ingested_rows(self.warehouse, self.calendar)
        )

    @layer
    def population(self) -> DataFrame:
        return demography.clean_population(self.raw["population_register"])

    @layer
    def income(self) -> DataFrame:
        return income.clean_income(self.raw["income_indicators"])

    @layer
    def prices(self) -> DataFrame:
        return clean_prices(self.raw["district_prices"])

    @layer
    def catalogue(self) -> DataFrame:
        return clean_catalogue(self.raw["area_catalogue"])

    @cached_property
    def areas(self) -> DataFrame:
        """``area_id``, ``area_name`` and ``district`` of every catalogued area."""
        return list_areas(self.catalogue)

    @cached_property
    def panel_tallies(self) -> DataFrame:
        """The only pass over the panel that area-level work needs."""
        return materialize(aggregate_panel(self.panel))

    @cached_property
    def spelt_in(self) -> DataFrame:
        """A panel that is derived from the raw tables alone has only their names, so matching need not wait."""
        only_raw = not any(
            map(self.warehouse.has, ("panel", "clean_census", INGESTED_CENSUS))
        )
        return self.raw["premises"] if only_raw else self.panel

    @cached_property
    def matched_spellings(self) -> DataFrame:
        return broadcast_if_small(
            materialize(fuzzy_match_names(self.spelt_in, self.catalogue))
        )

    @layer
    def crosswalk(self) -> DataFrame:
        tallies, spellings, manual_pairs = run_concurrently(
            self.spark,
            lambda: self.panel_tallies,
            lambda: self.matched_spellings,
            lambda: self.raw["manual_crosswalk"],
        )
        return broadcast_if_small(
            materialize(
                build_crosswalk(match_area_names(tallies, spellings), manual_pairs)
            )
        )

    @cached_property
    def area_tallies(self) -> DataFrame:
        return map_to_areas(self.panel_tallies, self.crosswalk)

    def with_momentum(self, areas: DataFrame) -> DataFrame:
        return momentum.with_momentum(areas, self.area_tallies, self.calendar)

    def with_demography(self, areas: DataFrame) -> DataFrame:
        return demography.with_demography(
            areas, demography.aggregate_population(self.population), self.crosswalk
        )

    def with_income(self, areas: DataFrame) -> DataFrame:
        return income.with_income(areas, income.pivot_district_income(self.income))

    @cached_property
    def overrides(self) -> DataFrame:
        return labels.match_overrides(self.catalogue, self.raw["label_overrides"])

    @cached_property
    def labelled(self) -> DataFrame:
        """The areas with their label and only the two blocks that it needs."""
        return labels.with_label(
            self.with_income(self.with_momentum(self.areas)), self.overrides
        )

    @cached_property
    def features(self) -> DataFrame:
        """The areas with all four blocks. The side tables are reduced while the census is being read."""
        crosswalk, residents, areas = run_concurrently(
            self.spark,
            lambda: self.crosswalk,
            lambda: materialize(demography.aggregate_population(self.population)),
            lambda: materialize(self.with_income(self.areas)),
        )
        return gold.with_crosswalk_features(
            areas, self.panel_tallies, residents, crosswalk, self.calendar
        )

    @layer
    def gold(self) -> DataFrame:
        features, overrides = run_concurrently(
            self.spark, lambda: self.features, lambda: materialize(self.overrides)
        )
        return materialize(gold.build_gold(features, overrides))

    @cached_property
    def trimmed_gold(self) -> DataFrame:
        return gold.trim_gold(self.gold)

    @layer
    def enriched_gold(self) -> DataFrame:
        def surroundings() -> DataFrame:
            sources = (
                self.raw[name]
                for name in ("area_coordinates", "registry_prices", "metro_stations")
            )
            return materialize(enrichment.build_area_context(self.areas, *sources))

        parts = run_concurrently(self.spark, lambda: self.gold, surroundings)
        return enrichment.impute_medians(
            materialize(enrichment.add_enrichments(*parts))
        )

    @cached_property
    def feature_names(self) -> list[str]:
        return gold.feature_names(self.enriched_gold)

    @cached_property
    def model_table(self) -> DataFrame:
        """``area_id``, ``label`` and the features as doubles without gaps."""
        return fill_missing_features(self.enriched_gold, self.feature_names).selectExpr(
            "area_id", "label", *self.feature_names
        )

    @cached_property
    def scored(self) -> DataFrame:
        """Trimmed gold with the supplied model's features filled, its ``probability`` and ``risk_band``."""
        scored = SUPPLIED_MODEL.score(SUPPLIED_MODEL.prepare(self.trimmed_gold))
        return scored.withColumn("risk_band", risk_band("probability"))
