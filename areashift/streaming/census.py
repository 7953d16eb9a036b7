"""Streaming jobs that maintain the live panel, live venue counts and the latest record of each premises."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from areashift.census.activities import HOSPITALITY_RULE
from areashift.census.cleaning import DETAIL_COLUMNS
from areashift.census.panel import join_first_rows
from areashift.census.snapshots import Census
from areashift.functions.parsing import parse_month
from areashift.functions.sql import aliased_exprs
from areashift.functions.text import clean_text
from areashift.operators.columns import drop_null_rows
from areashift.periods import STUDY_CALENDAR, Calendar
from areashift.sources.schemas import RAW_SCHEMAS
from areashift.sources.warehouse import Warehouse
from areashift.streaming.upserts import FileStreamSource, UpsertTable

log = logging.getLogger(__name__)

PREMISES_AREA_KEY = ["id_local", "id_barrio_local"]

LIVE_PANEL = UpsertTable(
    "live_panel", ["local_id", "fecha"], ["premises_seq"], partition="fecha"
)
LIVE_OBSERVATIONS = UpsertTable(
    "live_sightings",
    [*PREMISES_AREA_KEY, "fecha"],
    ["is_venue"],
    greatest=True,
    partition="fecha",
)
# Counts never decrease, so the highest values are the most recent.
LIVE_VENUE_COUNTS = UpsertTable(
    "live_venue_counts",
    ["id_barrio_local", "fecha"],
    ["premises", "venues"],
    greatest=True,
)
LATEST_PREMISES = UpsertTable(
    "latest_premises", PREMISES_AREA_KEY, ["fecha", "seq"], greatest=True
)


def stream_panel(
    source: FileStreamSource,
    activities_df: DataFrame,
    warehouse: Warehouse,
    calendar: Calendar = STUDY_CALENDAR,
) -> StreamingQuery:
    """Incrementally maintain ``LIVE_PANEL`` as the panel of all premises files received so far.

    A valid row with a lower ``seq`` replaces the stored row no matter how late it arrives. ``activities_df``
    is static, and each micro-batch reads only its own months from it.
    """

    def process_batch(premises_df: DataFrame, batch_id: int) -> None:
        joined_df = join_first_rows(
            Census.of(
                premises_df,
                activities_df.filter(
                    _build_month_filter(premises_df, batch_id, calendar)
                ),
                calendar,
            )
        )
        with_month_df = joined_df.withColumn("month", parse_month("fecha"))
        updates_df = with_month_df.selectExpr(
            "local_id", "month", *DETAIL_COLUMNS, "premises_seq", "fecha"
        )
        LIVE_PANEL.merge(warehouse, updates_df, thinned=True)

    return LIVE_PANEL.follow(warehouse, source, RAW_SCHEMAS["premises"], process_batch)


def stream_venue_counts(
    source: FileStreamSource, warehouse: Warehouse, calendar: Calendar = STUDY_CALENDAR
) -> StreamingQuery:
    """Maintain exact premises and venue counts per census area and month in ``LIVE_VENUE_COUNTS``.

    Here a premises counts as a venue if any of its activities is hospitality, not just the first. Exact distinct
    counts require tracking the keys already seen, so ``LIVE_OBSERVATIONS`` stores one row per premises, area and month.
    """

    def process_batch(activities_df: DataFrame, batch_id: int) -> None:
        month_filter = _build_month_filter(activities_df, batch_id, calendar)
        observations_df = (
            drop_null_rows(activities_df.filter(month_filter), PREMISES_AREA_KEY)
            .withColumn("description", clean_text("desc_epigrafe"))
            .withColumn(
                "is_venue", HOSPITALITY_RULE.matches("description", "id_epigrafe")
            )
        )
        LIVE_OBSERVATIONS.merge(
            warehouse, observations_df.select(*PREMISES_AREA_KEY, "is_venue", "fecha")
        )
        by_area_month = (
            LIVE_OBSERVATIONS.read(warehouse)
            .filter(month_filter)
            .groupBy(*LIVE_VENUE_COUNTS.keys)
        )
        LIVE_VENUE_COUNTS.merge(
            warehouse,
            by_area_month.agg(
                *aliased_exprs(premises="count(*)", venues="count_if(is_venue)")
            ),
        )

    return LIVE_OBSERVATIONS.follow(
        warehouse, source, RAW_SCHEMAS["activities"], process_batch
    )


def stream_latest_premises(
    source: FileStreamSource, warehouse: Warehouse, calendar: Calendar = STUDY_CALENDAR
) -> StreamingQuery:
    """Upsert the latest record per area and premises into ``LATEST_PREMISES``, ordering by month, then ``seq``."""

    def process_batch(premises_df: DataFrame, batch_id: int) -> None:
        month_filter = _build_month_filter(premises_df, batch_id, calendar)
        LATEST_PREMISES.merge(
            warehouse,
            drop_null_rows(premises_df.filter(month_filter), PREMISES_AREA_KEY),
        )

    return LATEST_PREMISES.follow(
        warehouse, source, RAW_SCHEMAS["premises"], process_batch
    )


def _build_month_filter(
    batch_df: DataFrame, batch_id: int, calendar: Calendar
) -> Column:
    """Build a predicate for the batch's months that fall within ``calendar``. Log a warning for rows outside it."""
    counts_by_month = dict(
        batch_df.groupBy(when(calendar.holds("fecha"), col("fecha"))).count().collect()
    )
    if out_of_range_count := counts_by_month.pop(None, 0):
        log.warning(
            "batch %d: ignored %d rows outside %s to %s",
            batch_id,
            out_of_range_count,
            calendar.first,
            calendar.last,
        )
    return col("fecha").isin(list(counts_by_month))
