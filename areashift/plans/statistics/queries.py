"""Summary statistics for the census, gold table, population and prices, plus feature correlations."""

from itertools import permutations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from areashift.areas import catalogue, demography, prices
from areashift.areas.enrichment import with_coordinates
from areashift.areas.gold import feature_names
from areashift.census.cleaning import COORDINATE_COLUMNS
from areashift.functions.bands import normalize_band
from areashift.functions.sql import literal
from areashift.operators import correlation
from areashift.operators.columns import numeric_columns, to_long, union_all
from areashift.operators.ordering import top_k
from areashift.operators.percentiles import approximate_quartiles
from areashift.operators.spatial import spatial_autocorrelation
from areashift.plans.study import Study

CENSUS_DIMENSIONS = ("fecha", "desc_distrito_local", "desc_division", "es_hosteleria")
HISTOGRAM_BINS = {"count_end": 20, "income_mean": 15, "surface_m2": 50}
BOX_FEATURES = (
    "income_mean",
    "count_end",
    "population",
    "pct_foreign",
    "slope",
    "centrality",
)
BOX_GROUPINGS = ("label", "risk_band", "income_band")
TOP_CORRELATIONS = 10
SPATIAL_FEATURES = (
    "annual_growth",
    "slope",
    "income_mean",
    "income_change",
    "pct_under_30",
    "label",
)
SPATIAL_NEIGHBOURS = 5


def approx_panel_quartiles(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the min, max and approximate quartiles of the panel's coordinates per year."""
    long_df = to_long(
        Study(spark, data_dir, warehouse_dir).panel,
        ["year"],
        COORDINATE_COLUMNS,
        "column_name",
    )
    return approximate_quartiles(long_df, "value", by=["year", "column_name"])


def correlation_matrix(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the Pearson correlation for every pair of numeric gold features."""
    gold = Study(spark, data_dir, warehouse_dir).trimmed_gold
    return correlation.correlation_matrix(gold, feature_names(gold))


def label_correlations(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the top 10 gold features by signed correlation with the label."""
    gold = Study(spark, data_dir, warehouse_dir).trimmed_gold
    correlations = correlation.correlations_with(
        gold, feature_names(gold), "label"
    ).filter("correlation IS NOT NULL")
    ranked = top_k(
        correlations, [desc(F.round("correlation", 9)), "feature"], TOP_CORRELATIONS
    )
    return ranked.select("position", "feature", "correlation")


def spatial_clustering(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Measure spatial autocorrelation of growth, income and the label using Moran's I over five nearest neighbours."""
    study = Study(spark, data_dir, warehouse_dir)
    points = with_coordinates(study.trimmed_gold, study.raw["area_coordinates"])
    return spatial_autocorrelation(
        points, "area_id", SPATIAL_FEATURES, SPATIAL_NEIGHBOURS
    )


def bivariate_fits(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the correlation, significance and linear fit of hospitality growth against every other feature."""
    study = Study(spark, data_dir, warehouse_dir)
    other_features = [name for name in study.feature_names if name != "annual_growth"]
    return correlation.bivariate_fits(
        study.enriched_gold, other_features, "annual_growth"
    )


def pairwise_fits(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the correlation, significance and linear fit for each ordered pair of numeric enriched gold columns."""
    enriched = Study(spark, data_dir, warehouse_dir).enriched_gold
    return correlation.fit_pairs(
        enriched, list(permutations(numeric_columns(enriched, exclude=["area_id"]), 2))
    )


def population_rollup(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Roll up population to area, district and city level, with foreign share, sex ratio and rank."""
    return demography.rollup_population(
        Study(spark, data_dir, warehouse_dir).population
    )


def price_summary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Summarize housing prices and year-over-year changes per district and overall, ranked by volatility."""
    return prices.summarize_prices(Study(spark, data_dir, warehouse_dir).prices)


def price_leader_histories(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the full price history of the five most expensive districts in the latest year."""
    return prices.get_top_district_histories(
        Study(spark, data_dir, warehouse_dir).prices
    )


def surface_extremes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the largest and smallest areas, and all districts ranked by total surface area."""
    return catalogue.rank_by_surface(Study(spark, data_dir, warehouse_dir).catalogue)
