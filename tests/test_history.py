"""Tests for the configurable study period, population changes and point-in-time (as-of) lookups."""

import shutil
from datetime import date

import numpy as np
import pyarrow.parquet as pq

from areashift.areas import history
from areashift.periods import PERIOD_CONF_KEY, Calendar
from areashift.plans.registry import QUERIES
from areashift.plans.statements import SqlStatementLoader
from tests.expected import assert_same_rows, get_physical_plan
from tests.made_up import make_raw_table

CROSSWALK_SCHEMA = "id_barrio_local bigint, cod_bar bigint"
KNOWN_BY_CUTOFF_FILTER = "known_from <= '2025-06-30'"
LOADED_BY_CUTOFF_FILTER = (
    "fecha <= '202506' AND (fx_carga IS NULL OR fx_carga < '2025-07-01')"
)
AS_OF_TABLE_QUERIES = {
    "premises": f"FROM premises WHERE {LOADED_BY_CUTOFF_FILTER}",
    "activities": f"FROM activities WHERE {LOADED_BY_CUTOFF_FILTER}",
    "income_indicators": f"""
        FROM income_indicators SEMI JOIN (FROM income_releases WHERE {KNOWN_BY_CUTOFF_FILTER}) USING (distritos, periodo)""",
    "label_overrides": f"SELECT pattern, label FROM label_override_history WHERE {KNOWN_BY_CUTOFF_FILTER}",
    "population_register": f"""
        SELECT * EXCLUDE (snapshot, known_from), '' AS fx_carga, '' AS fx_datos_ini, '' AS fx_datos_fin
        FROM population_history WHERE {KNOWN_BY_CUTOFF_FILTER} QUALIFY snapshot = max(snapshot) OVER (PARTITION BY cod_dist_barrio)""",
    "registry_prices": f"""
        SELECT * EXCLUDE (snapshot, known_from)
        FROM registry_price_history WHERE {KNOWN_BY_CUTOFF_FILTER} QUALIFY snapshot = max(snapshot) OVER (PARTITION BY distrito)""",
}


class PriorYearStatementLoader(SqlStatementLoader):
    def text(self, name):
        sql = super().text(name)
        return (
            sql.replace("2026-06-01", "2025-06-01").replace("4.5", "3.5")
            if name == "momentum_features"
            else sql
        )


def test_configured_period_can_extend_beyond_default(spark, odd):
    spark.conf.set(PERIOD_CONF_KEY, "202605-202608")
    try:
        series_df = QUERIES["venue_series_filled"](spark, odd.folder)
    finally:
        spark.conf.unset(PERIOD_CONF_KEY)
    totals = dict(series_df.groupBy("month").sum("venues").collect())
    assert {month: venues > 0 for month, venues in totals.items()} == {
        date(2026, n, 1): n < 7 for n in range(5, 9)
    }


def make_population_snapshots(spark, *rows):
    """Build population history for one census area from (snapshot, known_from, age, population) tuples."""
    defaults = {"cod_dist_barrio": 101, "cod_dist_seccion": 1, "cod_seccion": 1}
    defaults |= dict.fromkeys(
        ["espanolesmujeres", "extranjeroshombres", "extranjerosmujeres"], 0
    )
    columns = ["snapshot", "known_from", "cod_edad_int", "espanoleshombres"]
    return make_raw_table(
        spark,
        "population_history",
        (defaults | dict(zip(columns, row)) for row in rows),
    )


def test_population_change_skips_undated_rows_and_returns_null_growth_from_zero(
    spark, table
):
    first = date(2021, 7, 1)
    second = date(2022, 7, 1)
    last = history.REGISTER_SNAPSHOT_DATE
    history_df = make_population_snapshots(
        spark,
        (first, None, "20", 0),
        (second, None, "20", 100),
        (None, first, "20", 999),
    )
    register_df = make_population_snapshots(
        spark, (None, None, "20", 100), (None, None, "80", 20)
    ).drop("snapshot", "known_from")
    changes_df = history.compute_population_change(
        history_df, register_df, table([(101, 11)], CROSSWALK_SCHEMA)
    )
    assert_same_rows(
        changes_df.select(
            "snapshot",
            "population",
            "mean_age",
            "population_growth",
            "young_change_pct",
            "young_influx",
        ),
        [
            (first, 0, 0, None, None, False),
            (second, 100, 20, None, None, False),
            (last, 120, 30, 0.05, None, False),
        ],
    )


def test_as_of_lookups_ignore_late_arriving_older_snapshots_but_apply_revisions(
    spark, table
):
    old = date(2022, 7, 1)
    new = date(2023, 7, 1)
    calendar = Calendar.parse("202307-202310")
    _, august, september, october = calendar.months
    versions = [(new, date(2023, 8, 31)), (old, september), (new, october), (new, None)]
    population_df = make_population_snapshots(
        spark,
        *((*dates, "20", count) for dates, count in zip(versions, [100, 50, 7, 999])),
    )
    as_of_df = history.get_population_as_of(
        population_df, table([(101, 11)], CROSSWALK_SCHEMA), calendar
    ).select("month", "population")
    assert_same_rows(as_of_df, [(august, 100), (september, 100), (october, 107)])
    rows = (
        (11, seq, *dates, price)
        for seq, (dates, price) in enumerate(
            zip(versions, [3000.0, 2000.0, 3100.0, 9.0])
        )
    )
    prices_df = table(
        rows,
        "area_id bigint, seq bigint, snapshot date, known_from date, price_m2 double",
    )
    as_of_df = history.get_prices_as_of(prices_df, calendar).select("month", "price_m2")
    assert_same_rows(as_of_df, [(august, 3000), (september, 3000), (october, 3100)])


def test_as_of_prices_are_aggregated_before_months_are_exploded(table):
    quarters = [date(2023, month, 1) for month in (1, 4)]
    months = [date(2023, month, 1) for month in range(4, 10)]
    rows = [
        (7, 1, quarters[0], date(2022, 3, 9), 10.0),
        (7, 2, quarters[1], date(2023, 6, 30), 20.0),
        (7, 3, quarters[0], date(2023, 7, 1), 11.0),
        (7, 4, quarters[1], date(2023, 8, 2), 21.0),
        (7, 5, quarters[1], date(2023, 10, 1), 22.0),
        (7, 6, quarters[1], None, 23.0),
    ]
    prices_df = table(
        rows, "area_id long, seq long, snapshot date, known_from date, price_m2 double"
    )
    as_of_df = history.get_prices_as_of(prices_df, Calendar(months[0], months[-1]))
    expected = zip(months, [10.0, 10.0, 20.0, 20.0, 21.0, 21.0])
    assert_same_rows(
        as_of_df, [(7, month, quarters[price > 10], price) for month, price in expected]
    )
    operators = get_physical_plan(as_of_df).split("\n\n")[0]
    assert operators.index("Generate") < operators.index("Aggregate")
