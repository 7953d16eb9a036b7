"""A logistic model with fixed coefficients: an interpretable scorer that needs no training."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from areashift.functions.sql import exprs_by_name, literal, quoted
from areashift.operators.imputation import impute_median


@dataclass(frozen=True)
class LinearModel:
    intercept: float
    coefficients: Mapping[str, float]

    @property
    def features(self) -> list[str]:
        return list(self.coefficients)

    def prepare(self, df: DataFrame) -> DataFrame:
        """Impute missing values with each feature's median, or with 0 if the feature has no values."""
        return impute_median(df, self.features, fallback=0.0)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``probability``. The feature columns must have no missing values."""
        terms = (
            f"{literal(weight)} * {quoted(name)}"
            for name, weight in self.coefficients.items()
        )
        logit = " + ".join([literal(self.intercept), *terms])
        return df.withColumns(exprs_by_name(probability=f"1 / (1 + exp(-({logit})))"))


SUPPLIED_MODEL = LinearModel(
    intercept=-7.0,
    coefficients={
        "count_end": 0.002,
        "annual_growth": 6.0,
        "pct_under_30": 0.03,
        "income_mean": 0.08,
        "income_change": 0.4,
        "centrality": 1.0,
    },
)
