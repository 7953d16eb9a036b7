"""Feature profiles of the areas in each risk band."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame

from areashift.functions.bands import RISK_BANDS
from areashift.operators.columns import to_long
from areashift.operators.correlation import correlations_with
from areashift.operators.distributions import box_stats
from areashift.runtime import small_table


def band_profiles(scored_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return box plot statistics for each risk band and feature, including empty bands.

    Each row also has the feature's correlation with predicted risk, computed over all areas.
    """
    group_keys = ["risk_band", "feature"]
    stats_df = box_stats(
        to_long(scored_df, ["risk_band"], features), "value", by=group_keys
    )
    corr_df = correlations_with(scored_df, features, "probability").toDF(
        "feature", "risk_correlation"
    )
    grid_df = small_table(
        scored_df.sparkSession,
        product(RISK_BANDS, features),
        "risk_band string, feature string",
    )
    return (
        grid_df.join(corr_df, "feature")
        .join(stats_df, group_keys, "left")
        .fillna(0, ["n", "outliers"])
        .select(*stats_df.columns, "risk_correlation")
    )
