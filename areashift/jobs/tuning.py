"""Tuning jobs for a risk model that fails acceptance: threshold tuning, class rebalancing and feature selection."""

import statistics
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from areashift.functions.bands import DECISION_THRESHOLD
from areashift.jobs.lineage import REBALANCED_MODEL
from areashift.jobs.modelling import save_model
from areashift.ml import rebalancing, selection, thresholds, validation
from areashift.ml.classifiers import DEFAULT_HYPERPARAMETERS, Hyperparameters
from areashift.ml.metrics import area_under_roc, confusion
from areashift.ml.risk_model import RiskModel
from areashift.ml.sampling import FOLDS, with_split
from areashift.ml.validation import ACCEPTANCE_THRESHOLDS
from areashift.operators.columns import union_all
from areashift.runtime import run_concurrently, materialize, small_table
from areashift.sources import files
from areashift.sources.versions import Provenance
from areashift.sources.warehouse import Warehouse


def tune_threshold(
    df: DataFrame,
    features: Sequence[str],
    warehouse: Warehouse,
    acceptance_thresholds: Mapping[str, float] = ACCEPTANCE_THRESHOLDS,
    hyperparams: Hyperparameters = DEFAULT_HYPERPARAMETERS,
) -> DataFrame:
    """Select the decision threshold from out-of-fold training scores and evaluate it on the test split.

    Reports each candidate's precision, recall and F1, and which ``acceptance_thresholds`` the test split passes at
    the default and at the selected decision threshold.
    """
    df = materialize(with_split(df, seed=hyperparams.seed))
    train_df = df.filter("split = 'train'")
    test_df = df.filter("split = 'test'")
    scored_splits = run_concurrently(
        warehouse.spark,
        lambda: validation.score_risk_out_of_fold(
            train_df, features, recipe=hyperparams
        ),
        lambda: materialize(
            RiskModel.fit(train_df, features, hyperparams).score(test_df)
        ),
    )
    scored_df = union_all(scored_splits).select(
        "area_id", "label", "split", "fold", "probability"
    )
    candidates = thresholds.candidate_thresholds(
        scored_df.filter("split = 'train'"), acceptance_thresholds
    )
    best, selected = thresholds.choose(candidates)

    def check_acceptance(threshold: float) -> dict[str, bool]:
        metrics = confusion(
            scored_df.filter("split = 'test'"), threshold=threshold
        ).first()
        return {
            metric: (metrics[metric] or 0) > minimum
            for metric, minimum in acceptance_thresholds.items()
        }

    warehouse.report_rows("threshold_candidates", candidates)
    passed = {
        "passed_at_usual": check_acceptance(DECISION_THRESHOLD),
        "passed_at_chosen": check_acceptance(selected),
    }
    warehouse.report(
        "threshold",
        gates=dict(acceptance_thresholds),
        best_threshold=best,
        threshold=selected,
        **passed,
    )
    threshold_cols = {"best_threshold": lit(best), "threshold": lit(selected)}
    return validation.with_acceptance_metrics(
        scored_df.withColumns(threshold_cols), selected, acceptance_thresholds
    )


def train_rebalanced(
    df: DataFrame,
    features: Sequence[str],
    warehouse: Warehouse,
    provenance: Provenance | None = None,
    hyperparams: Hyperparameters = DEFAULT_HYPERPARAMETERS,
) -> DataFrame:
    """Cross-validate each rebalancing strategy, refit on all areas with the best one by F1, and save the model.

    The model is saved as ``REBALANCED_MODEL``, alongside the model used to publish scores. Reports per-fold metrics
    for each strategy.
    """
    scored_df = rebalancing.score_rebalancing_strategies(
        df, features, recipe=hyperparams
    )
    folds = _group_metrics_by_trial(
        confusion(scored_df, by=["remedy", "fold"]).fillna(0),
        "remedy",
        ["precision", "recall", "f1"],
    )
    mean_f1 = {
        strategy: _mean_over_folds(folds[strategy], "f1")
        for strategy in rebalancing.REBALANCING_STRATEGIES
    }
    best_strategy = max(mean_f1, key=lambda strategy: round(mean_f1[strategy] or 0, 9))
    model, _ = rebalancing.fit_with_rebalancing(
        df, features, best_strategy, hyperparams
    )
    save_model(model, warehouse, REBALANCED_MODEL, provenance or Provenance())
    warehouse.report("rebalancing", chosen=best_strategy, mean_f1=mean_f1, folds=folds)
    rows = (
        (strategy, f1, strategy == best_strategy) for strategy, f1 in mean_f1.items()
    )
    return scored_df.join(
        small_table(
            warehouse.spark, rows, "remedy string, mean_f1 double, chosen boolean"
        ),
        "remedy",
    )


def compare_feature_selection(
    df: DataFrame,
    features: Sequence[str],
    warehouse: Warehouse,
    hyperparams: Hyperparameters = DEFAULT_HYPERPARAMETERS,
) -> DataFrame:
    """Return each feature's score and selection flag per method, with the method's cross-validated AUC and F1.

    Writes each method's selected features to JSON, and reports the feature count, AUC and F1 for every fold.
    """
    spark = warehouse.spark
    trial_keys = ["method", "fold", "n_features"]
    selections, scored_df = run_concurrently(
        spark,
        lambda: selection.select_features(df, features, hyperparams),
        lambda: selection.score_selection_methods(df, features, recipe=hyperparams),
    )
    metrics_df = confusion(scored_df, by=trial_keys).join(
        area_under_roc(scored_df, "probability", by=trial_keys), trial_keys
    )
    metric_exprs = [
        "if(n_features > 0, auc, NULL) AS auc",
        "if(n_features > 0, coalesce(f1, 0), NULL) AS f1",
    ]
    folds = _group_metrics_by_trial(
        metrics_df.selectExpr(*trial_keys, *metric_exprs),
        "method",
        ["n_features", "auc", "f1"],
    )
    for method, result in selections.items():
        files.write_json(
            spark, warehouse.path(f"model/features_{method}.json"), result.selected
        )
    feature_counts = {
        method: len(result.selected) for method, result in selections.items()
    }
    warehouse.report("feature_selection", n_features=feature_counts, folds=folds)
    means = {
        method: (
            _mean_over_folds(folds[method], "auc"),
            _mean_over_folds(folds[method], "f1"),
        )
        for method in selections
    }
    return small_table(
        spark,
        (
            (
                method,
                name,
                result.scores[name],
                result.intercept,
                name in result.selected,
                *means[method],
            )
            for method, result in selections.items()
            for name in features
        ),
        """method string, feature string, score double, intercept double, selected boolean, mean_auc double,
           mean_f1 double""",
    )


def _group_metrics_by_trial(
    metrics_df: DataFrame, trial_col: str, metric_cols: Sequence[str]
) -> dict[str, list[dict]]:
    """Collect the per-fold metrics, grouped by the value of ``trial_col``."""
    folds = defaultdict(list)
    for name, *values in sorted(
        metrics_df.select(trial_col, "fold", *metric_cols).collect()
    ):
        folds[name].append(dict(zip(["fold", *metric_cols], values)))
    return folds


def _mean_over_folds(folds: Sequence[Mapping], metric: str) -> float | None:
    """Return the mean of ``metric`` across folds, or None if it is missing for any fold."""
    values = [fold[metric] for fold in folds if fold[metric] is not None]
    return statistics.fmean(values) if len(values) == FOLDS else None
