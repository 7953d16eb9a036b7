"""Area time series: population change, price change and point-in-time alignment of all sources by month."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from areashift.areas.catalogue import DISTRICT_ID_EXPR
from areashift.areas.crosswalk import map_to_areas
from areashift.areas.demography import clean_population, aggregate_population
from areashift.areas.income import DISTRICT_NUMBER, MEAN_INDICATOR, compute_mean_income
from areashift.functions.parsing import nan_to_null
from areashift.functions.sql import (
    exprs_by_name,
    format_identifiers,
    literal,
    aliased_exprs,
)
from areashift.operators.columns import drop_null_rows, union_all
from areashift.operators.joins import lookup
from areashift.operators.ordering import keep_first
from areashift.periods import Calendar

REGISTER_SNAPSHOT_DATE = date(2026, 7, 1)
BASELINE_PRICE_DATE = date(2023, 7, 1)
YOUNG_INFLUX_THRESHOLD_PCT = 18
DAYS_PER_YEAR = 365.25


def compute_population_change(
    history: DataFrame,
    register: DataFrame,
    crosswalk: DataFrame,
    register_snapshot: date = REGISTER_SNAPSHOT_DATE,
) -> DataFrame:
    """Compute each area's population, annualized growth between snapshots and under-30 change since the first one."""
    current_snapshot = register.withColumns(
        exprs_by_name(snapshot=literal(register_snapshot))
    )
    snapshots = union_all([drop_null_rows(history, ["snapshot"]), current_snapshot])
    aggregates = aggregate_population(clean_population(snapshots), ["snapshot"])
    totals = (
        map_to_areas(aggregates, crosswalk, "cod_dist_barrio")
        .groupBy("area_id", "snapshot")
        .agg(
            *aliased_exprs(
                population="sum(people)",
                mean_age="if(sum(people) > 0, try_divide(sum(years_lived), sum(people)), 0)",
                pct_foreign="if(sum(people) > 0, 100 * try_divide(sum(foreigners), sum(people)), 0)",
                young="sum(under_30)",
            )
        )
    )
    window = "OVER (PARTITION BY area_id ORDER BY snapshot)"
    elapsed_years = (
        f"(datediff(snapshot, previous_snapshot) / {literal(DAYS_PER_YEAR)})"
    )
    return totals.selectExpr(
        "*",
        f"lag(snapshot) {window} AS previous_snapshot",
        f"lag(population) {window} AS before",
        f"first(young) {window} AS first_young",
    ).selectExpr(
        "* EXCEPT (before, first_young)",
        f"if(before > 0, try_divide(population - before, before) / {elapsed_years}, NULL) AS population_growth",
        "if(first_young > 0, try_divide(100 * (young - first_young), first_young), NULL) AS young_change_pct",
        f"coalesce(young_change_pct > {YOUNG_INFLUX_THRESHOLD_PCT}, false) AS young_influx",
    )


def get_price_observations(
    matches: DataFrame, areas: DataFrame, history: DataFrame
) -> DataFrame:
    """Return the price history rows that exactly match the name and district of each area's ``match_registry`` row."""
    registry_keys = matches.join(areas, "area_id").selectExpr(
        "area_id", "registry_name AS barrio_nombre", "district AS distrito"
    )
    prices = history.withColumn("price_m2", nan_to_null("precio_m2_registradores"))
    return lookup(prices, registry_keys, ["barrio_nombre", "distrito"], how="inner")


def with_price_change(
    matches: DataFrame,
    observations: DataFrame,
    baseline_date: date = BASELINE_PRICE_DATE,
) -> DataFrame:
    """Add ``price_change``, the percent change from the area's first price on ``baseline_date``, if that is positive."""
    baseline = keep_first(
        observations.filter(f"snapshot = {literal(baseline_date)}"),
        ["area_id"],
        ["seq"],
    )
    return matches.join(
        baseline.selectExpr("area_id", "price_m2 AS before"), "area_id", "left"
    ).selectExpr(
        "* EXCEPT (before)",
        "if(before > 0, try_divide(100 * (price_m2 - before), before), NULL) AS price_change",
    )


def get_population_as_of(
    history: DataFrame, crosswalk: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return the latest available snapshot per area and month, with its population summed over the rows known by then."""
    date_cols = ["snapshot", "known_from"]
    aggregates = aggregate_population(
        clean_population(drop_null_rows(history, date_cols)), date_cols
    )
    available = _with_available_month(
        map_to_areas(aggregates, crosswalk, "cod_dist_barrio"), calendar
    )
    running_totals = available.withColumns(
        exprs_by_name(
            people="sum(people) OVER (PARTITION BY area_id, snapshot ORDER BY month)"
        )
    )
    values = {"population_snapshot": "snapshot", "population": "people"}
    return _get_latest_as_of(
        running_totals, "area_id", ["snapshot", "month"], calendar, **values
    )


def get_income_as_of(
    indicators: DataFrame, releases: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return the latest released year's mean income per ``district_id`` and month, breaking ties by smallest name."""
    first_releases = releases.groupBy("distritos", "periodo").agg(
        *aliased_exprs(known_from="min(known_from)")
    )
    mean_income = compute_mean_income(
        indicators.filter(f"indicador = {literal(MEAN_INDICATOR)}")
    )
    released = mean_income.join(first_releases, ["distritos", "periodo"]).withColumns(
        exprs_by_name(district_id=DISTRICT_NUMBER)
    )
    as_of_income_expr = "min_by(total, distritos) OVER (PARTITION BY district_id, periodo ORDER BY month)"
    income_levels = _with_available_month(released, calendar).withColumns(
        exprs_by_name(total=as_of_income_expr)
    )
    return _get_latest_as_of(
        income_levels,
        "district_id",
        ["periodo", "month"],
        calendar,
        income_year="periodo",
        income_mean="total",
    )


def get_prices_as_of(observations: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the latest available snapshot with a price per area and month, using its latest available revision."""
    available_prices = _with_available_month(
        drop_null_rows(observations, ["snapshot", "price_m2"]), calendar
    )
    return _get_latest_as_of(
        available_prices,
        "area_id",
        ["snapshot", "seq"],
        calendar,
        price_snapshot="snapshot",
        price_m2="price_m2",
    )


def align_monthly(
    series: DataFrame, population: DataFrame, income: DataFrame, prices: DataFrame
) -> DataFrame:
    """Join each area's monthly ``venues`` to the values available at month end, leaving nulls where there are none."""
    join_keys = ["area_id", "month"]
    area_months = series.selectExpr(
        *join_keys, "venues", f"{DISTRICT_ID_EXPR} AS district_id"
    ).join(population, join_keys, "left")
    return (
        lookup(area_months, income, ["district_id", "month"])
        .drop("district_id")
        .join(prices, join_keys, "left")
    )


def _with_available_month(observations: DataFrame, calendar: Calendar) -> DataFrame:
    """Keep observations known by the calendar's end and add the first calendar ``month`` by whose end each was known."""
    month_expr = f"greatest(trunc(known_from, 'month'), {literal(calendar.first)})"
    return observations.filter(
        f"known_from <= last_day({literal(calendar.last)})"
    ).withColumns(exprs_by_name(month=month_expr))


def _get_latest_as_of(
    observations: DataFrame,
    key: str,
    order: Sequence[str],
    calendar: Calendar,
    **values: str,
) -> DataFrame:
    """Return, per key and month, the ``values`` of the last row by ``order`` among those available by then.

    The latest row is selected only in months with new data and then forward-filled, so observations are not replicated.
    """
    fields = ", ".join(f"{value} AS {name}" for name, value in values.items())
    monthly_updates = observations.groupBy(key, "month").agg(
        *aliased_exprs(
            best=f"max(struct({format_identifiers(order)}, struct({fields}) AS held))"
        )
    )
    window = f"OVER (PARTITION BY {key} ORDER BY month)"
    valid_to_expr = (
        f"coalesce(add_months(lead(month) {window}, -1), {literal(calendar.last)})"
    )
    intervals = monthly_updates.selectExpr(
        key, "month", f"max(best) {window} AS best", f"{valid_to_expr} AS until"
    )
    return intervals.selectExpr(
        key, "explode(sequence(month, until, INTERVAL 1 MONTH)) AS month", "best.held.*"
    )
