"""Feature encoding of the gold table for linear models."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from areashift.areas.geography import ZONES
from areashift.functions.sql import Scalar, exprs_by_name, literal, quoted
from areashift.operators.ordering import rank_values

SKEWED_FEATURES = (
    "count_end",
    "category_count",
    "population",
    "density_proxy",
    "income_mean",
)
QUINTILES = 5


def with_quantile_group(
    df: DataFrame, value_col: str, num_buckets: int, output_col: str
) -> DataFrame:
    """Add a quantile bucket from 1 to ``num_buckets``. Values equal to nine decimals share a bucket; nulls stay null."""
    ranked = rank_values(
        df.withColumns(exprs_by_name(_value=f"round({quoted(value_col)}, 9)")), "_value"
    )
    non_null_count = df.filter(f"{quoted(value_col)} IS NOT NULL").count()
    bucket_expr = f"int(1 + ({num_buckets} * rows_ahead) div {max(non_null_count, 1)})"
    return ranked.withColumns(exprs_by_name(**{output_col: bucket_expr})).drop(
        "_value", "rows_ahead", "rows_tied"
    )


def one_hot_expr(column: str, levels: Iterable[Scalar]) -> str:
    """Return a SQL expression that one-hot encodes the column as an array; all zeros for null or an unlisted value."""
    return (
        "array("
        + ", ".join(f"int({quoted(column)} <=> {literal(level)})" for level in levels)
        + ")"
    )


def encode_gold(gold: DataFrame) -> DataFrame:
    """Log-transform the skewed features, bucket income into quintiles, and one-hot encode quintile and zone."""
    return with_quantile_group(
        gold, "income_mean", QUINTILES, "income_quintile"
    ).selectExpr(
        "area_id",
        *(
            f"if({name} >= 0, log1p({name}), NULL) AS log_{name}"
            for name in SKEWED_FEATURES
        ),
        "income_quintile",
        f"{one_hot_expr('income_quintile', range(1, QUINTILES + 1))} AS income_onehot",
        f"{one_hot_expr('zone', ZONES)} AS zone_onehot",
    )
