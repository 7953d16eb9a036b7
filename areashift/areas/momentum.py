"""Hospitality momentum: monthly venue counts per area and the trend metrics derived from them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc

from areashift.census.panel import explode_months
from areashift.functions.sql import (
    exprs_by_name,
    literal,
    format_literals,
    aliased_exprs,
)
from areashift.operators.columns import union_all
from areashift.operators.joins import attach_totals
from areashift.operators.ordering import top_k
from areashift.periods import STUDY_CALENDAR, Calendar

# Number of observations in the trailing mean and in each of the two windows compared for acceleration.
WINDOW_MONTHS = 12
EPSILON = 1e-9

COLUMNS = [
    "count_start",
    "count_end",
    "annual_growth",
    "acceleration",
    "trailing_mean",
    "slope",
    "volatility",
    "cumulative_pct",
    "category_count",
    "venues_per_1000",
]


def count_monthly_venues(area_tallies: DataFrame) -> DataFrame:
    """Count ``venues`` per ``area_id`` and ``month``, omitting months with no venues.

    The input either comes from ``aggregate_panel`` or already has ``panel_rows`` per ``month``. Venues with the same
    month bitmask are pre-aggregated and exploded only after repartitioning by area, so monthly rows are never shuffled.
    """
    venues = area_tallies.filter("es_hosteleria")
    if "month" not in venues.columns:
        bitmask_counts = venues.groupBy("area_id", "era", "months").agg(
            *aliased_exprs(panel_rows="count(*)")
        )
        # Set the partition count explicitly, because size estimates ignore the fan-out from exploding months.
        num_partitions = int(
            venues.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        venues = explode_months(bitmask_counts.repartition(num_partitions, "area_id"))
    return venues.groupBy("area_id", "month").agg(
        *aliased_exprs(venues="sum(panel_rows)")
    )


def get_period_years(calendar: Calendar) -> float:
    """Return the calendar's length in years, rounded to the nearest half year, for annualising growth."""
    return max(round(len(calendar.months) / 6), 1) / 2


def with_momentum(
    areas: DataFrame, area_tallies: DataFrame, calendar: Calendar = STUDY_CALENDAR
) -> DataFrame:
    """Add hospitality growth, acceleration, trend, volatility and category count; 0 for areas with no venues.

    Growth compares the calendar's first and last month. The other metrics use only months that have
    venues, so a month missing from the census shortens the series instead of counting as a drop to zero.
    ``venues_per_1000`` is a placeholder; the actual value is computed in ``areas.measures``.
    """
    window_spec = "OVER (PARTITION BY area_id ORDER BY month)"
    indexed_counts = count_monthly_venues(area_tallies).selectExpr(
        "*",
        f"row_number() {window_spec} AS from_start",
        f"count(*) OVER (PARTITION BY area_id) - row_number() {window_spec} + 1 AS from_end",
        f"venues - lag(venues) {window_spec} AS step",
    )

    def count_expr(condition: str) -> str:
        return f"sum(if({condition}, venues, 0))"

    def growth_expr(start: str, end: str) -> str:
        return f"coalesce(try_divide({count_expr(end)} - {count_expr(start)}, {count_expr(start)}), 0)"

    is_first_month = f"month = {literal(calendar.first)}"
    is_last_month = f"month = {literal(calendar.last)}"
    early_growth = growth_expr("from_start = 1", f"from_start = {WINDOW_MONTHS}")
    late_growth = growth_expr(f"from_end = {WINDOW_MONTHS}", "from_end = 1")
    metrics = {
        "count_start": count_expr(is_first_month),
        "count_end": count_expr(is_last_month),
        "annual_growth": f"{growth_expr(is_first_month, is_last_month)} / {literal(get_period_years(calendar))}",
        "acceleration": f"if(count(*) > {2 * WINDOW_MONTHS}, try_divide({late_growth} - {early_growth}, abs({early_growth})), 0)",
        "trailing_mean": f"avg(if(from_end <= {WINDOW_MONTHS}, venues, NULL))",
        "slope": f"if(abs(regr_slope(venues, from_start)) > {literal(EPSILON)}, regr_slope(venues, from_start), 0)",
        "volatility": "stddev_samp(step)",
        "cumulative_pct": f"100 * {growth_expr(is_first_month, is_last_month)}",
    }
    summary = indexed_counts.groupBy("area_id").agg(
        *aliased_exprs(**metrics, observations="count(*)")
    )
    category_counts = (
        area_tallies.filter("es_hosteleria")
        .groupBy("area_id")
        .agg(*aliased_exprs(category_count="count(DISTINCT desc_division)"))
    )
    defaults = {name: f"coalesce({name}, 0)" for name in [*metrics, "category_count"]}
    # Two observations give a single difference, whose sample standard deviation is undefined, so volatility stays null.
    defaults["volatility"] = "if(observations = 2, NULL, coalesce(volatility, 0))"
    return (
        areas.join(summary, "area_id", "left")
        .join(category_counts, "area_id", "left")
        .withColumns(exprs_by_name(**defaults, venues_per_1000="0D"))
        .drop("observations")
    )


def densify_series(
    areas: DataFrame, counts: DataFrame, calendar: Calendar = STUDY_CALENDAR
) -> DataFrame:
    """Return zero-filled venue counts for every area and month, with the monthly change and a moving mean."""
    grid = areas.selectExpr(
        "area_id", f"explode(array({format_literals(calendar.months)})) AS month"
    )
    window_spec = "PARTITION BY area_id ORDER BY month"
    return (
        grid.join(counts, ["area_id", "month"], "left")
        .fillna(0, ["venues"])
        .withColumns(
            exprs_by_name(
                change=f"venues - lag(venues) OVER ({window_spec})",
                moving_mean=f"avg(venues) OVER ({window_spec} ROWS {WINDOW_MONTHS - 1} PRECEDING)",
            )
        )
    )


def get_fastest_growing(areas: DataFrame, k: int = 15) -> DataFrame:
    """Return the top ``k`` areas by ``annual_growth``, with the ``mean_growth`` across all areas."""
    top_areas = top_k(areas, [desc(F.round("annual_growth", 9)), "area_id"], k)
    return attach_totals(
        top_areas, areas.selectExpr("avg(annual_growth) AS mean_growth")
    )


def get_growth_extremes(areas: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` and bottom ``k`` areas by growth as two ranked lists."""
    growth = F.round("annual_growth", 9)
    sort_orders = {"fastest": desc(growth), "slowest": growth}
    return union_all(
        top_k(areas, [order, "area_id"], k).selectExpr(
            f"{literal(name)} AS list_name",
            "position",
            "area_id",
            "area_name",
            "annual_growth",
        )
        for name, order in sort_orders.items()
    )


def with_monthly_series(
    areas: DataFrame,
    counts: DataFrame,
    census: DataFrame,
    calendar: Calendar = STUDY_CALENDAR,
) -> DataFrame:
    """Repeat each area row per ``month`` and add ``venues``: 0 if it had none, null if ``census`` lacks the month."""
    series = densify_series(
        areas.select("area_id").distinct(), counts, calendar
    ).select("area_id", "month", "venues")
    census_months = census.selectExpr("month", "true AS surveyed").distinct()
    area_months = areas.join(series, "area_id").join(
        broadcast(census_months), "month", "left"
    )
    return area_months.selectExpr(
        *areas.columns, "month", "if(surveyed, venues, NULL) AS venues"
    )
