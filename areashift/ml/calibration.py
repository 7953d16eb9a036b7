"""Probability calibration with Platt scaling and isotonic regression."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr

from areashift.functions.sql import literal, quoted
from areashift.runtime import materialize


@dataclass(frozen=True)
class Sigmoid:
    """The calibration function ``1 / (1 + exp(-(slope * score + intercept)))``."""

    slope: float
    intercept: float

    def formula(self, score_expr: str) -> str:
        return f"1 / (1 + exp(-({literal(self.slope)} * ({score_expr}) + {literal(self.intercept)})))"

    def of(self, score_col: str) -> Column:
        return expr(self.formula(quoted(score_col)))

    def at(self, scores: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return 1 / (1 + np.exp(-(self.slope * scores + self.intercept)))


def fit_sigmoid(scored: DataFrame, score_col: str) -> Sigmoid:
    """Fit the sigmoid that minimizes log loss against smoothed labels (Platt scaling, 1999).

    Label smoothing keeps the coefficients finite when the scores separate the classes perfectly. To train a
    logistic regression on soft targets, each row is emitted once per class, weighted by ``target`` and ``1 - target``.
    """
    scores = materialize(
        scored.selectExpr("label", f"double({quoted(score_col)}) AS score")
    )
    negatives, positives, has_variance = scores.selectExpr(
        "count_if(label = 0)", "count_if(label = 1)", "min(score) < max(score)"
    ).first()
    negative_target = 1 / (negatives + 2)
    positive_target = (positives + 1) / (positives + 2)
    if not (has_variance and negatives and positives):
        mean = (
            (negatives * negative_target + positives * positive_target)
            / (negatives + positives)
            if negatives + positives
            else 0.5
        )
        return Sigmoid(0.0, math.log(mean / (1 - mean)))

    target = f"if(label = 1, {literal(positive_target)}, {literal(negative_target)})"
    weighted_df = scores.withColumn(
        "features", array_to_vector(array("score"))
    ).selectExpr(
        "features", f"stack(2, 1, {target}, 0, 1 - {target}) AS (side, weight)"
    )
    model = LogisticRegression(
        labelCol="side", weightCol="weight", maxIter=200, tol=1e-14
    ).fit(weighted_df)
    return Sigmoid(float(model.coefficients[0]), model.intercept)


def with_isotonic_calibration(
    scored: DataFrame, score_col: str, output_col: str = "calibrated"
) -> DataFrame:
    """Add the isotonic regression (non-decreasing least-squares fit) of the label on the score.

    Spark runs pool-adjacent-violators within each range partition of the score, and merges only the pooled results.
    """
    if scored.isEmpty():
        return scored.withColumn(output_col, expr("double(NULL)"))
    return (
        IsotonicRegression(featuresCol=score_col, predictionCol=output_col)
        .fit(scored)
        .transform(scored)
    )
