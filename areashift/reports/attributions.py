"""Summaries of the feature contributions returned by ``ml.shapley.shapley_values``."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from areashift.functions.sql import aliased_exprs
from areashift.functions.text import title_label
from areashift.operators.correlation import correlations_with
from areashift.operators.ordering import collect_ranked_lists, top_k

FEATURE_ALIASES = {"count_end": "Venues (2026)"}
NUM_TOP_REASONS = 3


def rank_features(contributions: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's mean absolute contribution (``importance``) and its rank (``position``)."""
    importances = contributions.groupBy("feature").agg(
        *aliased_exprs(importance="avg(abs(contribution))")
    )
    return top_k(
        importances, [desc(F.round("importance", 12)), "feature"], len(features)
    )


def attribution_summary(
    contributions: DataFrame,
    labelled_df: DataFrame,
    features: Sequence[str],
    aliases: Mapping[str, str] = FEATURE_ALIASES,
) -> DataFrame:
    """Extend ``rank_features`` with each feature's display name and its correlation with the target label."""
    correlations = correlations_with(labelled_df, features, "label").withColumnRenamed(
        "correlation", "label_correlation"
    )
    return (
        rank_features(contributions, features)
        .join(correlations, "feature")
        .withColumn("feature_label", title_label("feature", aliases))
        .select(
            "feature", "feature_label", "position", "importance", "label_correlation"
        )
    )


def select_top_contributions(
    contributions: DataFrame, k: int = NUM_TOP_REASONS
) -> DataFrame:
    """Collect each area's top ``k`` features by absolute contribution into ``reasons`` and ``contributions`` arrays."""
    order_by = [desc(expr("round(abs(contribution), 9)")), "feature"]
    ranked = top_k(contributions, order_by, k, by=["area_id"])
    return collect_ranked_lists(
        ranked, "area_id", reasons="feature", contributions="contribution"
    )


def top_reasons(contributions: DataFrame, k: int = NUM_TOP_REASONS) -> DataFrame:
    """Return the features from ``select_top_contributions`` as columns ``reason_1`` to ``reason_<k>``."""
    reason_exprs = (f"get(reasons, {i}) AS reason_{i + 1}" for i in range(k))
    return select_top_contributions(contributions, k).selectExpr(
        "area_id", *reason_exprs
    )
