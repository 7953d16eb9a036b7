"""Test models against exact solutions where available, and against held-out accuracy otherwise."""

import math
import time
from dataclasses import dataclass

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from areashift.errors import InputError
from areashift.ml import metrics, risk_model, validation
from areashift.ml.calibration import fit_sigmoid, with_isotonic_calibration
from areashift.ml.classifiers import fit_boosting, fit_forest, fit_logistic
from areashift.ml.examples import Examples
from areashift.ml.linear_model import LinearModel
from areashift.ml.risk_model import RiskModel
from areashift.ml.scaling import Scaler
from areashift.ml.segmentation import segment_areas
from areashift.ml.shapley import shapley_values
from tests import brute_force
from tests.expected import assert_same_rows, get_physical_plan
from tests.made_up import FAST_RECIPE

FEATURES = ["x", "y", "noise", "flat"]
SYNTHETIC_SCHEMA = (
    "area_id bigint, label int, x double, y double, noise double, flat double"
)


@dataclass(frozen=True)
class SqlExpressionModel:
    """Stub model that scores rows with a SQL expression."""

    features: list[str]
    text: str

    def score(self, table):
        return table.selectExpr("*", f"{self.text} AS probability")


def make_ring_rows(seed, count):
    """Generate rows labelled 1 outside a circle, so the classes are not linearly separable."""
    points = np.random.default_rng(seed).normal(size=(count, 3)).tolist()
    return [
        (n, int(math.hypot(x, y) > 1.5), 100 + 20 * x, y, noise, 7.0)
        for n, (x, y, noise) in enumerate(points)
    ]


@pytest.fixture(scope="module")
def ring(table):
    return table(make_ring_rows(1, 500), SYNTHETIC_SCHEMA)


@pytest.fixture(scope="module")
def ring_model(ring):
    return RiskModel.fit(ring, FEATURES, FAST_RECIPE)


def test_classifiers_score_without_python_udfs(ring):
    examples = Examples.of(ring, Scaler.fit(ring, FEATURES))
    for fit in (fit_forest, fit_boosting, fit_logistic):
        assert "Python" not in get_physical_plan(
            fit(examples, FAST_RECIPE).transform(examples.rows)
        )


def test_risk_model_is_accurate_and_calibrated_on_held_out_areas(table, ring_model):
    scored_pdf = (
        ring_model.score(table(make_ring_rows(2, 800), SYNTHETIC_SCHEMA))
        .toArrow()
        .to_pandas()
    )
    assert brute_force.auc(scored_pdf.label, scored_pdf.probability) > 0.97
    assert scored_pdf.probability.mean() == pytest.approx(
        scored_pdf.label.mean(), abs=0.03
    )


def test_training_does_not_depend_on_row_order_or_partitions(table, ring, ring_model):
    refit_model = RiskModel.fit(
        table(make_ring_rows(1, 500)[::-1], SYNTHETIC_SCHEMA).repartition(7),
        FEATURES,
        FAST_RECIPE,
    )
    assert_same_rows(refit_model.score(ring), ring_model.score(ring).collect())


def test_multi_partition_training_is_deterministic(table, ring, monkeypatch):
    monkeypatch.setattr("areashift.ml.examples.ROWS_PER_PARTITION", 130)
    assert (
        Examples.of(ring, Scaler.fit(ring, FEATURES))
        .rows.select(spark_partition_id())
        .distinct()
        .count()
        == 4
    )
    first, second = (
        RiskModel.fit(df, FEATURES, FAST_RECIPE) for df in (ring, ring.repartition(7))
    )
    assert_same_rows(first.score(ring), second.score(ring).collect())


def test_each_fold_is_scored_by_risk_model_trained_on_other_folds(ring, monkeypatch):
    train_ids_per_fold = []

    def fake_fit(train_df, features, recipe):
        """Return a stub model that is correct on held-out areas and wrong on training areas."""
        train_ids_per_fold.append([row.area_id for row in train_df.collect()])
        return SqlExpressionModel(
            features,
            f"if(area_id IN {tuple(row.area_id for row in train_df.collect())}, 1 - label, label)",
        )

    monkeypatch.setattr(RiskModel, "fit", fake_fit)
    assert validation.f1_per_fold(ring, FEATURES) == [1.0] * 5
    assert np.bincount(np.concatenate(train_ids_per_fold)).tolist() == [4] * 500


def test_loaded_model_selects_features_by_name(spark, ring, ring_model, tmp_path):
    ring_model.save(spark, str(tmp_path / "model"))
    loaded_model = RiskModel.load(spark, str(tmp_path / "model"))
    subset_df = ring.where("area_id < 9")
    reordered_df = loaded_model.score(
        subset_df.select(*reversed(subset_df.columns))
    ).select("area_id", "probability")
    assert_same_rows(
        reordered_df,
        ring_model.score(ring).select("area_id", "probability").collect()[:9],
    )
    with pytest.raises(InputError, match="noise"):
        loaded_model.score(ring.drop("noise"))


@pytest.mark.parametrize("labels", [[1], [0, 1], [0, 0, 0, 0]])
def test_tiny_training_set_yields_valid_probabilities(table, labels):
    df = table(
        [(n, label, float(n), None, math.nan, 1.0) for n, label in enumerate(labels)],
        SYNTHETIC_SCHEMA,
    )
    scored_rows = RiskModel.fit(df, FEATURES, FAST_RECIPE).score(df).collect()
    assert len(scored_rows) == len(labels) and all(
        0 < row.probability < 1 for row in scored_rows
    )


@pytest.mark.parametrize("label", [0, 1])
def test_logistic_trained_on_single_class_predicts_that_class(table, label):
    df = table(
        [(n, label, float(n), 0.0, 0.0, 1.0) for n in range(3)], SYNTHETIC_SCHEMA
    )
    examples = Examples.of(df, Scaler.fit(df, FEATURES))
    assert [
        row.logistic
        for row in fit_logistic(examples).transform(examples.rows).collect()
    ] == [label] * 3


def test_cross_validation_shows_linear_model_underfits(ring):
    rows = validation.compare_models(ring, FEATURES, recipe=FAST_RECIPE).collect()
    assert len(rows) == 15
    assert all(
        row.mean_value == pytest.approx(np.mean(row.fold_values))
        and len(row.fold_values) == 3
        for row in rows
    )
    aucs = {row.model: row.mean_value for row in rows if row.metric == "auc"}
    assert aucs.pop("logistic") < 0.65 < 0.8 < min(aucs.values())


def test_roc_and_confusion_matrix_handle_ties(table):
    scored_df = table(
        [(0, 0.2), (0, 0.5), (1, 0.5), (1, 0.9)], "label int, probability double"
    )
    assert_same_rows(metrics.area_under_roc(scored_df, "probability"), [(0.875,)])
    assert_same_rows(metrics.confusion(scored_df), [(2, 1, 0, 1, 2 / 3, 1, 0.8, 0.75)])
    single_class_df = scored_df.where("probability > 0.6")
    assert_same_rows(
        metrics.roc_curve(single_class_df, "probability"),
        [(1, 0.9, 1, 0, 1, None, None)],
    )


def test_reliability_bins_include_upper_edge(table):
    scored_df = table([(0, 0.0), (1, 0.2), (1, 0.6), (1, 1.0)], "label int, p double")
    assert_same_rows(
        metrics.reliability_curve(scored_df, "p"),
        [(1, 2, 0.1, 0.5), (3, 1, 0.6, 1), (5, 1, 1, 1)],
    )


def test_sigmoid_calibration_handles_separable_and_constant_scores(table):
    separable_fit = fit_sigmoid(
        table([(0, 0.1), (0, 0.1), (1, 0.9)], "label int, s double"), "s"
    )
    assert_same_rows(
        table([(0.1,), (0.9,)], "s double").select(F.round(separable_fit.of("s"), 6)),
        [(0.25,), (0.666667,)],
    )
    constant_fit = fit_sigmoid(
        table([(0, 0.1), (0, 0.1), (1, 0.1)], "label int, s double"), "s"
    )
    assert table([(0.1,)], "s double").select(constant_fit.of("s")).first()[
        0
    ] == pytest.approx((2 / 4 + 2 / 3) / 3)


def test_isotonic_fit_with_ties_over_many_partitions(table):
    rng = np.random.default_rng(3)
    scores = rng.integers(0, 60, 900) / 60
    labels = (rng.random(900) < scores).astype(int)
    df = table(
        zip(range(900), labels.tolist(), scores.tolist()), "id int, label int, s double"
    ).repartition(9)
    calibrated_df = with_isotonic_calibration(df, "s").select("id", "calibrated")
    assert_same_rows(calibrated_df, enumerate(brute_force.isotonic_fit(scores, labels)))


def test_extreme_logits_yield_valid_probabilities(table):
    scored_df = LinearModel(0.0, {"x": 1.0}).score(table([(1e6,), (-1e6,)], "x double"))
    assert_same_rows(scored_df, [(1e6, 1), (-1e6, 0)])


def test_exact_shapley_values_equal_mean_over_all_permutations(table):
    points = np.random.default_rng(4).normal(size=(6, 4))
    schema = "area_id int, a double, b double, c double, d double"
    df = table(((n, *point) for n, point in enumerate(points.tolist())), schema)
    shapley_df = shapley_values(
        df,
        SqlExpressionModel(list("abcd"), "a * b * c + greatest(a, c)"),
        "exact",
        background_areas=3,
    )

    def predict(z):
        return z[:, 0] * z[:, 1] * z[:, 2] + np.maximum(z[:, 0], z[:, 2])

    expected = [
        (n, feature, value)
        for n, point in enumerate(points)
        for feature, value in zip(
            "abcd", brute_force.shapley(predict, point, points[:3])
        )
    ]
    assert_same_rows(shapley_df.select("area_id", "feature", "contribution"), expected)


def test_sampled_shapley_values_are_exact_for_pairwise_interactions(table):
    features = [f"f{n}" for n in range(10)]
    df = table(
        [(0, *[0.0] * 10), (1, *[2.0] * 10)],
        "area_id int, " + ", ".join(f"{name} double" for name in features),
    )
    shapley_df = shapley_values(
        df,
        SqlExpressionModel(features, "f0 * f1 + 3 * f2"),
        "sampled",
        background_areas=1,
    ).where("area_id = 1")
    assert_same_rows(
        shapley_df.select("feature", "contribution"), zip(features, [2, 2, 6, *[0] * 7])
    )


def test_shapley_sampling_stops_per_area_at_error_tolerance(table):
    features = [f"f{n}" for n in range(6)]
    points = np.random.default_rng(5).uniform(size=(150, 6)) * [1, 1, 1, 1, 1, 0]
    points[50:100, :2] *= 3
    schema = ", ".join(["area_id int", *(f"{name} double" for name in features)])
    df = table(((n, *point) for n, point in enumerate(points.tolist())), schema)
    shapley_df = shapley_values(
        df,
        SqlExpressionModel(features, "f0 * f1 * f2 + 0.1 * f3 + f5"),
        "sampled",
        tolerance=0.01,
    )
    shapley_pdf = shapley_df.toArrow().to_pandas()
    contributions = shapley_pdf.pivot(
        index="area_id", columns="feature", values="contribution"
    ).to_numpy()
    areas_pdf = shapley_pdf.groupby("area_id").first()
    assert contributions.sum(axis=1) == pytest.approx(
        (areas_pdf.probability - areas_pdf.base_value).to_numpy(), abs=1e-9
    )
    assert (
        contributions[:, 4:] == pytest.approx(0, abs=1e-12)
        and (areas_pdf.error <= 0.01).all()
    )
    assert (
        areas_pdf.draws.min() == 10
        and areas_pdf.draws.max() > 30
        and areas_pdf.draws.mean() < 25
    )

    def predict(z):
        return z[:, 0] * z[:, 1] * z[:, 2] + 0.1 * z[:, 3]

    expected = [
        [*brute_force.shapley(predict, point[:4], points[:50, :4]), 0, 0]
        for point in points
    ]
    assert np.abs(contributions - expected).mean() < 0.01


def test_exact_shapley_method_stays_exact_for_many_features(table):
    features = [f"f{n}" for n in range(10)]
    df = table(
        [(0, *[0.0] * 10), (1, *[2.0] * 10)],
        "area_id int, " + ", ".join(f"{name} double" for name in features),
    )
    shapley_df = shapley_values(
        df, SqlExpressionModel(features, "f0 * f1 * f2"), "exact", background_areas=1
    ).where("area_id = 1")
    assert_same_rows(
        shapley_df.select("feature", "contribution"),
        zip(features, [8 / 3] * 3 + [0] * 7),
    )


def test_forest_importance_ranks_and_labels_top_features(sample):
    importance_pdf = (
        sample.run("forest_importance").toArrow().to_pandas().sort_values("position")
    )
    assert (
        importance_pdf.position.tolist() == list(range(1, 13))
        and importance_pdf.importance.is_monotonic_decreasing
    )
    assert 12 / 26 <= importance_pdf.importance.sum() <= 1
    assert (
        importance_pdf.set_index("feature").feature_label["annual_growth"]
        == "Annual growth"
    )


@pytest.mark.parametrize(
    ("growths", "segments"),
    [([0.0] * 50 + [1e-3, 900.0], 3), ([0.0, 0.0, 1.0], 2), ([0.0], 1)],
)
def test_few_distinct_points_yield_one_segment_each(table, growths, segments):
    df = table(
        [(n, 0, growth, 0.0, None, 30.0) for n, growth in enumerate(growths)],
        "area_id int, label int, annual_growth double, acceleration double, income_change double, income_mean double",
    )
    assert len({row.segment for row in segment_areas(df).collect()}) == segments


def test_incremental_shapley_matches_full_scoring(spark, ring, ring_model, tmp_path):
    ring_model.save(spark, str(tmp_path))
    model = RiskModel.load(spark, str(tmp_path))
    score_calls = []

    @dataclass(frozen=True)
    class SpyRiskModel(RiskModel):
        def score(self, table):
            score_calls.append(table)
            return super().score(table)

    def explain(model):
        shapley_df = shapley_values(
            ring, model, "sampled", background_areas=14, order_pairs=14, tolerance=0.01
        )
        return (
            shapley_df.toArrow()
            .to_pandas()
            .sort_values(["area_id", "feature"], ignore_index=True)
        )

    incremental_pdf = explain(SpyRiskModel(**vars(model)))
    full_pdf = explain(RiskModel(model.scaler, model.members))
    assert len(score_calls) == 1
    assert incremental_pdf.draws.nunique() > 1 and incremental_pdf.draws.equals(
        full_pdf.draws
    )
    assert np.allclose(
        incremental_pdf.contribution, full_pdf.contribution, rtol=0, atol=1e-9
    )


def test_ensembles_exceeding_cache_limit_train_sequentially_with_same_result(
    spark, ring, ring_model, monkeypatch
):
    active_fits, concurrency_levels = [], []

    def spy_fit_boosting(examples, recipe):
        active_fits.append(examples)
        concurrency_levels.append(len(active_fits))
        time.sleep(0.5)
        model = fit_boosting(examples, recipe)
        active_fits.pop()
        return model

    # Each of the three folds trains an ensemble on 333 areas, so the cache limit allows only one at a time.
    cache_limit_per_core = 500 // spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        risk_model, "CACHED_EXAMPLES_PER_CORE", cache_limit_per_core, raising=False
    )
    monkeypatch.setattr(risk_model, "fit_boosting", spy_fit_boosting)
    model = RiskModel.fit(ring, FEATURES, FAST_RECIPE)
    assert concurrency_levels == [1, 1, 1]
    assert_same_rows(model.score(ring), ring_model.score(ring).collect())
