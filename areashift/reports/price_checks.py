"""Validate predicted risk against housing prices, which are not used to build the label."""

from pyspark.sql import DataFrame

from areashift.functions.sql import exprs_by_name, literal, aliased_exprs
from areashift.operators.correlation import pearson, spearman
from areashift.operators.joins import lookup
from areashift.operators.percentiles import exact_percentiles
from areashift.runtime import run_concurrently, materialize

# Model acceptance criteria against registry prices, in euros per square metre.
PRICE_CHECKS = {
    "pearson_ok": "pearson > 0.60D",
    "spearman_ok": "spearman > 0.55D",
    "high_ok": "high_mean > price_p75",
    "low_ok": "low_mean < price_p50",
    "gap_ok": "high_mean - low_mean > 1500",
}


def validate_against_prices(priced_df: DataFrame) -> DataFrame:
    """Return one row of correlations, band means and ``PRICE_CHECKS`` results for scored areas with a ``price_m2``."""
    pearson_corr, spearman_corr = run_concurrently(
        priced_df.sparkSession,
        lambda: pearson(priced_df, "probability", "price_m2"),
        lambda: spearman(priced_df, "area_id", "probability", "price_m2"),
    )
    agg_exprs = {
        "areas": "count(*)",
        "high_mean": "avg(price_m2) FILTER (WHERE risk_band = 'ALTO')",
        "low_mean": "avg(price_m2) FILTER (WHERE risk_band = 'BAJO')",
    }
    summary_df = exact_percentiles(
        priced_df, "price_m2", {"price_p50": 0.5, "price_p75": 0.75}, extra=agg_exprs
    )
    return summary_df.selectExpr(
        "areas",
        f"double({literal(pearson_corr)}) AS pearson",
        f"double({literal(spearman_corr)}) AS spearman",
        "price_p50",
        "price_p75",
        "high_mean",
        "low_mean",
    ).withColumns(
        exprs_by_name(
            **{
                name: f"coalesce({condition}, false)"
                for name, condition in PRICE_CHECKS.items()
            }
        )
    )


def validate_districts(scored_df: DataFrame, prices_df: DataFrame) -> DataFrame:
    """Return the mean probability and latest ``price_change`` per ``district``, with the correlation between them."""
    means_df = (
        scored_df.filter("district IS NOT NULL")
        .groupBy("district")
        .agg(*aliased_exprs(areas="count(*)", mean_probability="avg(probability)"))
    )
    districts_df = materialize(
        lookup(means_df, prices_df.select("district", "price_change"), ["district"])
    )
    correlation = pearson(districts_df, "mean_probability", "price_change")
    return districts_df.withColumns(
        exprs_by_name(correlation=f"double({literal(correlation)})")
    )
