"""Queries for model inputs, individual classifiers, the risk model and its validation, and unsupervised models."""

from collections.abc import Callable

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession

from areashift.functions.bands import risk_band
from areashift.functions.sql import format_identifiers
from areashift.jobs import publishing, tuning
from areashift.jobs.lineage import REBALANCED_MODEL, has_current_model
from areashift.ml import classifiers, sampling, segmentation, validation
from areashift.ml.backtest import backtest
from areashift.ml.encoding import encode_gold
from areashift.ml.examples import Examples
from areashift.ml.risk_model import RiskModel
from areashift.ml.scaling import Scaler
from areashift.ml.svm import fit_svm
from areashift.operators import correlation
from areashift.operators.columns import numeric_columns
from areashift.operators.neighbours import RECALL
from areashift.plans.study import Study
from areashift.reports.band_profiles import band_profiles
from areashift.reports.scenarios import score_scenarios
from areashift.runtime import materialize

TOP_FEATURES = 12


def standardize_features(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the z-score for each area and feature, with the feature's mean and standard deviation."""
    study = Study(spark, data_dir, warehouse_dir)
    return _fit_scaler(study).to_long(study.model_table)


def encode_features(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Encode the gold table for linear models: log-transformed skewed features, income quintiles and one-hot categories."""
    return encode_gold(Study(spark, data_dir, warehouse_dir).gold)


def prune_correlated(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Identify features that can be dropped because their correlation with an earlier feature exceeds 0.9."""
    study = Study(spark, data_dir, warehouse_dir)
    return correlation.prune_correlated(study.model_table, study.feature_names)


def stratified_folds(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Assign areas to three shuffled, stratified folds and add balanced class weights."""
    areas = Study(spark, data_dir, warehouse_dir).trimmed_gold.select(
        "area_id", "label"
    )
    return sampling.with_folds(areas).withColumn(
        "weight", sampling.balanced_class_weight(sampling.count_labels(areas))
    )


def oversample_minority(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Generate synthetic samples between minority-class nearest neighbours to balance the classes (SMOTE)."""
    study = Study(spark, data_dir, warehouse_dir)
    return sampling.oversample(study.model_table, study.feature_names)


def fit_logistic(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fit the regularised logistic regression baseline to all areas and score them."""
    return _fit_and_score(
        Study(spark, data_dir, warehouse_dir),
        classifiers.fit_logistic,
        "logistic AS probability",
    )


def fit_kernel_svm(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fit an RBF-kernel support vector classifier and return each area's margin and probability."""
    return _fit_and_score(
        Study(spark, data_dir, warehouse_dir), fit_svm, "margin", "svm AS probability"
    )


def fit_forest(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fit a class-balanced random forest to all areas and score them."""
    return _fit_and_score(
        Study(spark, data_dir, warehouse_dir),
        classifiers.fit_forest,
        "forest AS probability",
    )


def fit_boosting(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fit gradient-boosted trees to all areas and score them."""
    return _fit_and_score(
        Study(spark, data_dir, warehouse_dir),
        classifiers.fit_boosting,
        "boosting AS probability",
    )


def forest_importance(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the top 12 features by random forest feature importance."""
    study = Study(spark, data_dir, warehouse_dir)
    return classifiers.top_features(
        spark,
        classifiers.fit_forest(_build_examples(study)),
        study.feature_names,
        TOP_FEATURES,
    )


def compare_models(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare cross-validated AUC, F1 and accuracy of the baseline, three candidates and their soft-voting ensemble."""
    study = Study(spark, data_dir, warehouse_dir)
    return validation.compare_models(study.model_table, study.feature_names)


def choose_threshold(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    precision: float = validation.ACCEPTANCE_THRESHOLDS["precision"],
    recall: float = validation.ACCEPTANCE_THRESHOLDS["recall"],
) -> DataFrame:
    """Tune the threshold out of fold if precision or recall is below target, and evaluate it on held-out areas."""
    study = Study(spark, data_dir, warehouse_dir)
    metric_targets = {"precision": precision, "recall": recall}
    df = study.model_table
    features = study.feature_names
    return tuning.tune_threshold(
        df, features, study.warehouse, validation.ACCEPTANCE_THRESHOLDS | metric_targets
    )


def train_rebalanced(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cross-validate the soft-voting ensemble with no rebalancing, class weights and oversampling; save the best."""
    study = Study(spark, data_dir, warehouse_dir)
    provenance = study.lineage.provenance(REBALANCED_MODEL)
    return tuning.train_rebalanced(
        study.model_table, study.feature_names, study.warehouse, provenance
    )


def reduce_features(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cross-validate the soft-voting ensemble on L1-selected features and on the top 15 features by importance."""
    study = Study(spark, data_dir, warehouse_dir)
    return tuning.compare_feature_selection(
        study.model_table, study.feature_names, study.warehouse
    )


def backtest_forecast(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Train on data available one year before the last census and evaluate predictions on the following year."""
    study = Study(spark, data_dir, warehouse_dir)
    return backtest(study.raw, study.calendar)


def similar_areas(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    recall: float = RECALL,
) -> DataFrame:
    """Find each area's five nearest neighbours by Euclidean distance over all z-scores; exact when recall is 1."""
    study = Study(spark, data_dir, warehouse_dir)
    return segmentation.find_similar_areas(
        study.model_table, study.feature_names, recall=recall
    )


def segment_areas(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cluster areas into high, medium and low growth segments, and profile each segment."""
    return segmentation.segment_areas(
        Study(spark, data_dir, warehouse_dir).trimmed_gold
    )


def _fit_scaler(study: Study) -> Scaler:
    return Scaler.fit(study.model_table, study.feature_names)


def _build_examples(study: Study) -> Examples:
    return Examples.of(study.model_table, _fit_scaler(study))


def _fit_and_score(
    study: Study, fit_fn: Callable[[Examples], Transformer], *output_exprs: str
) -> DataFrame:
    examples = _build_examples(study)
    return (
        fit_fn(examples)
        .transform(examples.rows)
        .selectExpr("area_id", "label", *output_exprs)
    )
