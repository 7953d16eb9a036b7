"""Validate the label against price changes and common gentrification indicators."""

from datetime import date

from pyspark.sql import DataFrame

from areashift.areas.catalogue import DISTRICT_ID_EXPR
from areashift.functions.sql import exprs_by_name
from areashift.operators.correlation import pair_statistics
from areashift.operators.joins import lookup

# Low income in these years and rapid venue growth indicate gentrification. Income is in thousands of euros.
PAST_YEARS = range(2015, 2021)
LOW_INCOME_MAX_PERCENTILE = 25
BOOM_MIN_GROWTH_PCT = 40
GENTRIFICATION_INDICATORS = ("low_income", "venue_boom", "young_influx", "accelerating")

PRICE_BASELINE_DATE = date(2025, 7, 1)
VALID_CORRELATION_THRESHOLD = 0.5


def add_gentrification_indicators(
    gold_df: DataFrame, past_income_df: DataFrame, influx_df: DataFrame
) -> DataFrame:
    """Return each area's label, its district's ``past_income`` and the ``GENTRIFICATION_INDICATORS`` flags.

    Unknown indicators default to false, and ``signs`` counts those that are true. ``influx_df`` must have at most one
    ``young_influx`` per area. Income is rounded so that floating-point error in the mean cannot flip the comparison.
    """
    areas_df = lookup(
        gold_df.withColumns(exprs_by_name(district_id=DISTRICT_ID_EXPR)),
        past_income_df,
        ["district_id"],
    )
    indicator_exprs = exprs_by_name(
        low_income=f"round(past_income, 9) <= {LOW_INCOME_MAX_PERCENTILE}",
        venue_boom=f"count_start > 0 AND 100 * (count_end - count_start) >= {BOOM_MIN_GROWTH_PCT} * count_start",
        accelerating="acceleration > 1e-9",
    )
    flagged_df = areas_df.join(
        influx_df.select("area_id", "young_influx"), "area_id", "left"
    ).withColumns(indicator_exprs)
    count_expr = " + ".join(
        f"int({indicator})" for indicator in GENTRIFICATION_INDICATORS
    )
    return flagged_df.fillna(False, list(GENTRIFICATION_INDICATORS)).selectExpr(
        "area_id",
        "label",
        "past_income",
        *GENTRIFICATION_INDICATORS,
        f"{count_expr} AS signs",
    )


def evaluate_label_validity(areas_df: DataFrame) -> dict[str, float | bool | None]:
    """Correlate the label and indicator count with ``price_change``, and report whether the label is valid."""
    pair_stats_df = pair_statistics(
        areas_df, [("label", "price_change"), ("signs", "price_change")]
    )
    correlations = dict(pair_stats_df.select("feature_x", "correlation").collect())
    is_valid = (
        correlations["label"] is not None
        and correlations["label"] > VALID_CORRELATION_THRESHOLD
    )
    return {
        "label_correlation": correlations["label"],
        "signs_correlation": correlations["signs"],
        "label_valid": is_valid,
    }
