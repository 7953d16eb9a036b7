"""Feature preprocessing: casting to double, imputing missing values and z-score standardization."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from areashift.functions.sql import (
    exprs_by_name,
    literal,
    format_literals,
    aliased_exprs,
    quoted,
)
from areashift.operators.columns import require_columns, to_long


def fill_missing_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Cast the feature columns to double, replacing null, NaN and unparseable values with 0; raise if a column is absent."""
    fill_exprs = {
        name: f"coalesce(nanvl(try_cast({quoted(name)} AS double), NULL), 0)"
        for name in features
    }
    return require_columns(df, features, "the feature table").withColumns(
        exprs_by_name(**fill_exprs)
    )


@dataclass(frozen=True)
class Scaler:
    """Each feature's mean and population standard deviation. Spark's ``StandardScaler`` uses the sample standard deviation."""

    features: list[str]
    means: list[float]
    deviations: list[float]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "Scaler":
        """Fit the scaler on imputed features. A constant feature gets a standard deviation of exactly 0."""
        stats_df = (
            to_long(df, [], features)
            .groupBy("feature")
            .agg(
                *aliased_exprs(
                    mean="avg(value)",
                    deviation="if(min(value) < max(value), stddev_pop(value), 0)",
                )
            )
        )
        stats_by_feature = {
            feature: (mean, stddev) for feature, mean, stddev in stats_df.collect()
        }
        means, stddevs = zip(
            *(stats_by_feature.get(name, (0.0, 0.0)) for name in features)
        )
        return cls(list(features), list(means), list(stddevs))

    def z(self) -> Column:
        """Return an array of z-scores for the imputed feature columns; 0 for a constant feature."""
        z_score_exprs = (
            (
                f"({quoted(name)} - {literal(mean)}) / {literal(stddev)}"
                if stddev
                else "0D"
            )
            for name, mean, stddev in zip(self.features, self.means, self.deviations)
        )
        return expr(f"array({', '.join(z_score_exprs)})")

    def to_long(self, df: DataFrame) -> DataFrame:
        """Return one row per area and feature, with its z-score and the feature's mean and standard deviation."""
        z_scores = df.withColumn("scores", self.z()).selectExpr(
            "area_id", "posexplode(scores) AS (slot, z)"
        )
        return z_scores.selectExpr(
            "area_id",
            f"array({format_literals(self.features)})[slot] AS feature",
            "z",
            f"array({format_literals(self.means)})[slot] AS feature_mean",
            f"array({format_literals(self.deviations)})[slot] AS feature_stddev",
        )
