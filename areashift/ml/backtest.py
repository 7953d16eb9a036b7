"""Point-in-time backtest of whether the model would have flagged the areas that later gentrified.

To avoid look-ahead bias, the forecast uses only data available at the end of the cut-off month: census rows
loaded by then, a crosswalk built from them, published income and prices, and static geographic data.
The population register, registry prices and label overrides all postdate the cut-off and are excluded.

The ground truth is independent of the labelling rule. An area has gentrified if, in the following year, its
venue count grew by more than 2% and its district's price change exceeded the median across districts.
"""

from datetime import date

from pyspark.sql import DataFrame

from areashift.areas import momentum
from areashift.areas.catalogue import list_areas
from areashift.areas.crosswalk import (
    build_crosswalk,
    materialize_by_area,
    match_area_names,
    fuzzy_match_names,
    map_to_areas,
)
from areashift.areas.enrichment import (
    impute_medians,
    with_coordinates,
    with_station_access,
    with_trend_score,
)
from areashift.areas.geography import UNKNOWN_ZONE, with_geography
from areashift.areas.gold import COLLINEAR_COLUMNS, feature_names
from areashift.areas.income import (
    STUDY_YEARS,
    IncomeYears,
    clean_income,
    pivot_district_income,
    with_income,
)
from areashift.areas.labels import with_label
from areashift.areas.prices import clean_prices, get_latest_prices
from areashift.census.panel import build_panel, aggregate_panel
from areashift.census.snapshots import Census
from areashift.functions.bands import outcome, predict_label
from areashift.functions.parsing import parse_date
from areashift.functions.sql import exprs_by_name, literal, aliased_exprs
from areashift.ml.classifiers import DEFAULT_HYPERPARAMETERS, Hyperparameters
from areashift.ml.metrics import area_under_roc, confusion
from areashift.ml.risk_model import RiskModel
from areashift.operators.columns import to_long
from areashift.operators.joins import attach_totals, lookup
from areashift.operators.percentiles import exact_percentile
from areashift.periods import STUDY_CALENDAR, Calendar, add_months
from areashift.runtime import run_concurrently, materialize
from areashift.sources.tables import RawTables

HORIZON_MONTHS = 12
INCOME_LAG_YEARS = 2
VENUE_GROWTH_THRESHOLD = 0.02


def backtest(
    raw: RawTables,
    calendar: Calendar = STUDY_CALENDAR,
    recipe: Hyperparameters = DEFAULT_HYPERPARAMETERS,
) -> DataFrame:
    """Return each area's forecast as of a year before the calendar ends, its actual outcome and overall metrics.

    ``gentrified`` and ``outcome`` are null, and the area is excluded from the metrics, if its district has
    no price change for the following year. ``lift`` is precision divided by the base rate, and
    ``baseline_auc`` is the AUC of ranking by past venue growth alone.
    """
    areas = materialize(list_areas(raw["area_catalogue"]))
    cutoff = add_months(calendar.last, -HORIZON_MONTHS)
    as_of_calendar = Calendar(calendar.first, cutoff)
    load_date_filter = (
        f"fx_carga IS NULL OR fx_carga < {literal(add_months(cutoff, 1))}"
    )
    panel_counts = _aggregate_panel(raw, as_of_calendar, load_date_filter)
    matches = match_area_names(
        panel_counts, fuzzy_match_names(panel_counts, raw["area_catalogue"])
    )
    crosswalk = materialize(build_crosswalk(matches, raw["manual_crosswalk"]))

    def fit_and_score() -> DataFrame:
        features_df = features_as_of(
            raw, areas, materialize_by_area(panel_counts, crosswalk), as_of_calendar
        )
        scored = RiskModel.fit(features_df, feature_names(features_df), recipe).score(
            features_df
        )
        return scored.select("area_id", "area_name", "probability", "annual_growth")

    scored, observed = run_concurrently(
        raw.spark,
        fit_and_score,
        lambda: compute_observed_change(raw, areas, crosswalk, cutoff),
    )
    return _evaluate_predictions(materialize(scored.join(observed, "area_id")), cutoff)


def features_as_of(
    raw: RawTables, areas: DataFrame, area_counts: DataFrame, calendar: Calendar
) -> DataFrame:
    """Build the labelled feature table using only data available at the end of ``calendar``."""
    published_year = min(calendar.last.year - INCOME_LAG_YEARS, STUDY_YEARS.published)
    years = IncomeYears(
        first=published_year - 1, published=published_year, last=published_year
    )
    income = clean_income(
        raw["income_indicators"].filter(f"periodo <= {published_year}"), years
    )
    published_prices = raw["district_prices"].filter(
        parse_date("fecha_actualizacion") < add_months(calendar.last, 1)
    )
    prices = get_latest_prices(clean_prices(published_prices))
    features_df = (
        areas.transform(momentum.with_momentum, area_counts, calendar)
        .transform(with_geography, area_counts)
        .filter(f"zone != {literal(UNKNOWN_ZONE)}")
        .transform(with_income, pivot_district_income(income, years))
        .transform(with_label)
        .transform(lookup, prices, ["district"])
        .transform(with_coordinates, raw["area_coordinates"])
        .transform(with_trend_score)
        .drop("points", *COLLINEAR_COLUMNS)
    )
    return impute_medians(
        materialize(
            with_station_access(materialize(features_df), raw["metro_stations"])
        )
    )


def compute_observed_change(
    raw: RawTables, areas: DataFrame, crosswalk: DataFrame, cutoff: date
) -> DataFrame:
    """Return each area's venue counts at the cut-off and a year later, its price change and the ``gentrified`` flag."""
    horizon_end = add_months(cutoff, HORIZON_MONTHS)
    panel_counts = _aggregate_panel(
        raw,
        Calendar(cutoff, horizon_end),
        f"fecha IN ('{cutoff:%Y%m}', '{horizon_end:%Y%m}')",
    )
    monthly_counts = momentum.count_monthly_venues(
        map_to_areas(panel_counts, crosswalk)
    )
    venue_counts = monthly_counts.groupBy("area_id").agg(
        *aliased_exprs(
            venues_before=f"sum(if(month = {literal(cutoff)}, venues, 0))",
            venues_after=f"sum(if(month = {literal(horizon_end)}, venues, 0))",
        )
    )
    prices = materialize(
        get_latest_prices(
            clean_prices(raw["district_prices"]).filter(f"anio = {horizon_end.year}")
        )
    )
    median_price_change = literal(exact_percentile(prices, "price_change", 0.5))
    growth_condition = (
        f"venues_after > venues_before * {literal(1 + VENUE_GROWTH_THRESHOLD)}"
    )
    return (
        lookup(areas, prices, ["district"])
        .join(venue_counts, "area_id", "left")
        .fillna(0, ["venues_before", "venues_after"])
        .selectExpr(
            "area_id",
            "venues_before",
            "venues_after",
            "price_change",
            f"nvl2(price_change, {growth_condition} AND price_change > {median_price_change}, NULL) AS gentrified",
        )
    )


def _aggregate_panel(raw: RawTables, calendar: Calendar, condition: str) -> DataFrame:
    census = Census.of(
        raw["premises"].filter(condition), raw["activities"].filter(condition), calendar
    )
    return materialize(aggregate_panel(build_panel(census)))


def _evaluate_predictions(df: DataFrame, cutoff: date) -> DataFrame:
    df = df.withColumns(exprs_by_name(label="int(gentrified)"))
    labelled = df.filter("label IS NOT NULL")
    aucs = area_under_roc(
        to_long(labelled, ["label"], ["probability", "annual_growth"]),
        "value",
        by=["feature"],
    )
    pivoted_aucs = aucs.selectExpr(
        "max(auc) FILTER (WHERE feature = 'probability') AS auc",
        "max(auc) FILTER (WHERE feature = 'annual_growth') AS baseline_auc",
    )
    metrics_df = attach_totals(confusion(labelled), pivoted_aucs).selectExpr(
        "precision",
        "recall",
        "f1",
        "auc",
        "baseline_auc",
        "try_divide(tp + fn, tp + fp + fn + tn) AS base_rate",
        "try_divide(precision, base_rate) AS lift",
    )
    forecasts = df.withColumns(
        {
            "flagged": predict_label("probability"),
            "outcome": outcome("probability", "label"),
        }
    )
    area_results = forecasts.selectExpr(
        "area_id",
        "area_name",
        f"{literal(cutoff)} AS cutoff",
        "probability",
        "flagged = 1 AS flagged",
        "venues_before",
        "venues_after",
        "price_change",
        "gentrified",
        "nvl2(label, outcome, NULL) AS outcome",
    )
    return attach_totals(area_results, materialize(metrics_df))
