"""Tests for threshold tuning, class imbalance handling and feature selection on synthetic areas."""

from dataclasses import replace

import numpy as np
import pytest

from areashift.jobs import tuning
from areashift.ml import selection, thresholds
from areashift.ml.examples import Examples
from areashift.ml.risk_model import RiskModel
from areashift.ml.scaling import Scaler
from areashift.sources import files
from tests import brute_force
from tests.expected import assert_same_rows, read_csv
from tests.made_up import FAST_RECIPE
from tests.test_models import SqlExpressionModel

FEATURES = ["x", "y", "noise", "flat"]
SCHEMA = "area_id bigint, label int, x double, y double, noise double, flat double"
METRIC_THRESHOLDS = {"precision": 0.7, "recall": 0.7, "f1": 0.75}


@pytest.fixture(scope="module")
def planted():
    """Return synthetic labels (about 1/6 positive) and features, of which only ``x`` and ``y`` are informative."""
    rng = np.random.default_rng(1)
    values = rng.normal(size=(300, 4)) * [1, 1, 1, 0]
    return (values[:, 0] + values[:, 1] / 2 + rng.normal(size=300) / 3 > 1.1).astype(
        int
    ), values


@pytest.fixture(scope="module")
def areas(table, planted):
    labels, values = (array.tolist() for array in planted)
    return table(
        (
            (area_id, label, *row)
            for area_id, (label, row) in enumerate(zip(labels, values))
        ),
        SCHEMA,
    )


def compute_precision_recall_f1(labels, scores, threshold):
    true_pos = (labels * (scores >= threshold)).sum()
    predicted_pos = (scores >= threshold).sum()
    return (
        true_pos / max(predicted_pos, 1),
        true_pos / labels.sum(),
        2 * true_pos / (predicted_pos + labels.sum()),
    )


@pytest.mark.parametrize(
    ("labels", "scores", "expected"),
    [
        ([1, 1, 1, 1, 0], [0.9, 0.8, 0.6, 0.4, 0.1], (0.4, 0.5)),
        ([1, 1, 0, 1, 0], [0.9, 0.4, 0.3, 0.3, 0.1], (0.3, 0.3)),
        ([1, 0, 0, 1], [0.9, 0.4, 0.3, 0.2], (0.9, 0.9)),
        ([], [], (0.5, 0.5)),
    ],
    ids=[
        "the usual one passes",
        "another passes",
        "none passes and three tie",
        "no areas",
    ],
)
def test_chooses_expected_thresholds(table, labels, scores, expected):
    candidates = thresholds.candidate_thresholds(
        table(zip(labels, scores), "label int, probability double"), METRIC_THRESHOLDS
    )
    assert thresholds.choose(candidates) == expected


def test_threshold_is_tuned_only_on_out_of_fold_training_scores(
    areas, warehouse, monkeypatch
):
    def fake_fit(train_df, *_):
        """Return a stub risk model that scores its own training areas as -1 to expose leakage."""
        train_ids = ", ".join(
            str(row.area_id) for row in train_df.select("area_id").collect()
        )
        assert train_df.where("split = 'test'").isEmpty()
        return SqlExpressionModel(
            FEATURES, f"if(area_id IN ({train_ids}), -1, 0.55 / (1 + exp(-x - y / 2)))"
        )

    monkeypatch.setattr(RiskModel, "fit", fake_fit)
    result = (
        tuning.tune_threshold(areas, FEATURES, warehouse, METRIC_THRESHOLDS)
        .toArrow()
        .to_pandas()
    )
    train = result[result.split == "train"]
    test = result[result.split == "test"]
    assert (
        len(result) == 300
        and result.probability.min() > 0
        and test.fold.isna().all()
        and {*train.fold} == {*range(5)}
    )
    metrics = {
        t: compute_precision_recall_f1(train.label, train.probability, t)
        for t in {0.5, *train.probability}
    }
    best_threshold = max(
        metrics, key=lambda t: (min(metrics[t][:2]) > 0.7, metrics[t][2], t)
    )
    assert {*result.best_threshold, *result.threshold} == {best_threshold}
    assert result.iloc[0][
        ["test_precision", "test_recall", "test_f1"]
    ].tolist() == pytest.approx(
        compute_precision_recall_f1(test.label, test.probability, best_threshold)
    )
    assert (
        (result.outcome == "TP")
        == ((result.label == 1) & (result.probability >= best_threshold))
    ).all()
    candidate_rows = (
        read_csv(warehouse, "reports/threshold_candidates.csv").drop("passes").collect()
    )
    assert_same_rows(
        [map(float, row) for row in candidate_rows],
        [(t, *map(float, metrics[t])) for t in metrics],
    )
    report = warehouse.read_report("threshold")
    assert (
        not report["passed_at_usual"]["recall"]
        and all(report["passed_at_chosen"].values()) == result.accepted[0]
    )


def test_l1_weights_are_optimal_and_forest_selects_informative_features(areas, planted):
    examples, (labels, values) = (
        Examples.of(areas, Scaler.fit(areas, FEATURES)),
        planted,
    )
    l1_result = selection.select_by_l1(examples, FEATURES, replace(FAST_RECIPE, c=0.1))
    weights = np.array(list(l1_result.scores.values()))
    z = brute_force.z_scores(values)
    residuals = labels - 1 / (1 + np.exp(-z @ weights - l1_result.intercept))
    gradient = 0.1 * residuals @ z
    assert (
        l1_result.selected == ["x", "y"]
        and gradient[:2] == pytest.approx(1, abs=0.01)
        and (abs(gradient[2:]) < 1).all()
    )
    assert residuals.sum() == pytest.approx(0, abs=0.05)
    importance_result = selection.select_by_importance(
        examples, FEATURES, FAST_RECIPE, k=2
    )
    assert (
        importance_result.selected == ["x", "y"]
        and importance_result.scores["flat"] == 0
    )


def test_selections_are_cross_validated_and_empty_selection_has_null_mean_metrics(
    spark, areas, warehouse
):
    result = (
        tuning.compare_feature_selection(
            areas, FEATURES, warehouse, replace(FAST_RECIPE, c=0.005)
        )
        .toArrow()
        .to_pandas()
    )
    by_method = result.groupby("method").agg(
        {"selected": "sum", "score": "count", "intercept": "count", "mean_auc": "max"}
    )
    assert by_method.iloc[:, :3].to_numpy().tolist() == [
        [4, 0, 0],
        [0, 4, 4],
        [4, 4, 0],
    ]
    assert by_method.mean_auc["all"] > 0.9 and result[result.method == "l1"][
        ["mean_auc", "mean_f1"]
    ].isna().all(axis=None)
    folds = warehouse.read_report("feature_selection")["folds"]
    assert np.mean([fold["auc"] for fold in folds["top15"]]) == pytest.approx(
        by_method.mean_auc["top15"]
    )
    assert [fold["n_features"] for fold in folds["l1"]] == [0, 0, 0]
    assert (
        files.read_json(spark, warehouse.path("model/features_top15.json")) == FEATURES
    )
