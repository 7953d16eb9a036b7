"""Rankings, metrics, calibration, scenarios and explanations, all from one reproducible set of scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from areashift.areas.prices import get_latest_prices, match_registry
from areashift.functions.bands import predict_label
from areashift.jobs.publishing import export_rankings
from areashift.ml import metrics, shapley
from areashift.ml.calibration import fit_sigmoid, with_isotonic_calibration
from areashift.ml.linear_model import SUPPLIED_MODEL
from areashift.operators.columns import to_long
from areashift.plans.study import Study
from areashift.reports import attributions, price_checks, scenarios
from areashift.runtime import materialize

DEPENDENCE_FEATURES = 6


def score_with_coefficients(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each area's probability and risk band from the supplied six-feature logistic model."""
    scored = Study(spark, data_dir, warehouse_dir).scored
    return scored.select("area_id", "area_name", "label", "probability", "risk_band")


def rank_areas(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    search: str = "al",
) -> DataFrame:
    """Rank areas by risk and export four CSV views: all, highest, lowest and name search results."""
    study = Study(spark, data_dir, warehouse_dir)
    return export_rankings(study.scored, study.warehouse, "ranking", search)


def score_scenarios(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rescore all areas under what-if changes in hospitality, income and young population."""
    rescored = scenarios.score_scenarios(
        Study(spark, data_dir, warehouse_dir).scored, SUPPLIED_MODEL
    )
    return rescored.select("area_id", "scenario", "probability", "delta", "direction")


def shapley_values(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Decompose each area's probability into exact Shapley values for the six features."""
    return _compute_contributions(Study(spark, data_dir, warehouse_dir)).drop(
        "probability"
    )


def attribution_summary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rank features by mean absolute contribution, export the ranking and write the data for dependence plots."""
    study = Study(spark, data_dir, warehouse_dir)
    contributions = _compute_contributions(study)
    summary = materialize(
        attributions.attribution_summary(
            contributions, study.scored, SUPPLIED_MODEL.features
        )
    )
    top_features = summary.filter(f"position <= {DEPENDENCE_FEATURES}").select(
        "feature"
    )
    dependence_df = contributions.join(broadcast(top_features), "feature").drop(
        "probability", "base_value"
    )
    study.warehouse.export("attribution_summary", summary.orderBy("position"))
    study.warehouse.write("attribution_pairs", dependence_df)
    return summary


def top_reasons(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return each prediction with its top three contributing features, and export the result as CSV."""
    study = Study(spark, data_dir, warehouse_dir)
    predictions = study.scored.select(
        "area_id",
        "area_name",
        predict_label("probability").alias("prediction"),
        "probability",
        "risk_band",
    )
    explanations = materialize(
        predictions.join(
            attributions.top_reasons(_compute_contributions(study)), "area_id"
        )
    )
    study.warehouse.export("predictions_with_reasons", explanations)
    return explanations


def calibrate_sigmoid(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Calibrate scores against the labels by fitting a sigmoid (Platt scaling)."""
    scores = _select_scores(Study(spark, data_dir, warehouse_dir))
    return scores.withColumn("calibrated", fit_sigmoid(scores, "score").of("score"))


def calibrate_isotonic(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Calibrate scores against the labels using isotonic regression."""
    return with_isotonic_calibration(
        _select_scores(Study(spark, data_dir, warehouse_dir)), "score"
    )


def reliability_bins(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare predicted probability with the observed positive rate per bin, before and after calibration."""
    scores = calibrate_sigmoid(spark, data_dir, warehouse_dir).withColumnsRenamed(
        {"score": "before", "calibrated": "after"}
    )
    return metrics.reliability_curve(
        to_long(scores, ["label"], ["before", "after"], "stage"), "value", by=["stage"]
    )


def roc_curve(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the full ROC curve and AUC for the model and for a raw venue count baseline."""
    scored = Study(spark, data_dir, warehouse_dir).scored
    return metrics.roc_curve(
        to_long(scored, ["label"], ["probability", "count_end"], "scorer"),
        "value",
        ["scorer"],
    )


def confusion_metrics(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the confusion matrix, precision, recall, F1 and accuracy at a threshold of 0.5."""
    return metrics.confusion(Study(spark, data_dir, warehouse_dir).scored)


def validate_against_prices(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate risk against registry prices using correlation and per-band means; export the risk-price pairs."""
    study = Study(spark, data_dir, warehouse_dir)
    matched = study.scored.join(
        match_registry(study.areas, study.raw["registry_prices"]), "area_id"
    )
    risk_price_df = materialize(
        matched.select("area_id", "area_name", "probability", "risk_band", "price_m2")
    )
    study.warehouse.export(
        "risk_and_price", risk_price_df.select("area_name", "probability", "price_m2")
    )
    return price_checks.validate_against_prices(risk_price_df)


def district_validation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare each district's mean risk with its observed price change, and export the result as CSV."""
    study = Study(spark, data_dir, warehouse_dir)
    scored = study.scored.join(study.areas.drop("area_name"), "area_id")
    districts = price_checks.validate_districts(scored, get_latest_prices(study.prices))
    study.warehouse.export("district_validation", districts)
    return districts


def _select_scores(study: Study) -> DataFrame:
    return study.scored.selectExpr("area_id", "label", "probability AS score")


def _compute_contributions(study: Study) -> DataFrame:
    return shapley.shapley_values(study.scored, SUPPLIED_MODEL, "exact")
