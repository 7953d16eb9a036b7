"""Tests for the attention classifier's gradients, held-out accuracy and attention weights."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import collect_set

from areashift.llm import attention_classifier as network
from areashift.llm import queries
from areashift.llm.attention_classifier import (
    AttentionModel,
    TrainingConfig,
    fit_attention_model,
)
from tests.expected import assert_same_rows
from tests.llm.brute_force import words_of
from tests.llm.made_up import make_edge_case_documents, make_unique_text

FAST_TRAINING_CONFIG = TrainingConfig(passage_words=20, steps=300)


@pytest.fixture(scope="module")
def spoilt(table):
    """Labeled documents of 12 passages each. Every second document has one passage corrupted by uppercasing."""
    rows = []
    for doc_id in range(300):
        passages = [make_unique_text(100 * doc_id + i, 20) for i in range(12)]
        bad_index = random.Random(doc_id).randrange(12)
        if doc_id % 2:
            passages[bad_index] = passages[bad_index].upper()
        rows.append((doc_id, " ".join(passages), 1 - doc_id % 2, bad_index))
    return table(rows, "doc_id long, text string, quality int, bad int")


@pytest.fixture(scope="module")
def model(spoilt):
    return fit_attention_model(
        spoilt, spoilt.filter("doc_id < 200"), training=FAST_TRAINING_CONFIG
    )


def reference_passage_features(text, passage_words):
    """Yield each passage's feature vector, computed directly from the feature definitions."""
    words = words_of(text)
    trigram_counts = Counter(
        words[start : start + 3] for start in range(len(words) - 2)
    )
    repeat_starts = [
        start
        for start in range(len(words) - 2)
        if trigram_counts[words[start : start + 3]] > 1
    ]
    repeated_positions = {
        start + offset for start in repeat_starts for offset in range(3)
    }
    passages = [[] for _ in range(max(math.ceil(len(words) / passage_words), 1))]
    for pos in range(len(words)):
        passages[pos * len(passages) // len(words)].append(pos)
    for positions in passages:
        byte_counts = Counter("".join(f"{words[pos]} " for pos in positions).encode())
        num_words, num_bytes = max(len(positions), 1), max(byte_counts.total(), 1)
        yield [
            *(math.sqrt(byte_counts[byte] / num_bytes) for byte in range(256)),
            math.log(num_words),
            math.log(num_bytes / num_words),
            len({words[pos] for pos in positions}) / num_words,
            sum(pos > 0 and words[pos] == words[pos - 1] for pos in positions)
            / num_words,
            len(repeated_positions.intersection(positions)) / num_words,
        ]


def reference_score(text, model):
    """Return the expected score and attention weights, computed one passage at a time."""

    def apply_layer(name, inputs):
        return inputs @ model.layers[name] + model.layers[f"{name}_bias"]

    scaled = [
        (features - model.centre) / model.deviation
        for features in reference_passage_features(text, model.passage_words)
    ]
    embeddings = [np.tanh(apply_layer("encoder", features)) for features in scaled]
    gated = [
        np.tanh(apply_layer("content", x)) / (1 + np.exp(-apply_layer("gate", x)))
        for x in embeddings
    ]
    weights = np.exp([values @ model.layers["focus"] for values in gated])
    (logit,) = apply_layer("output", np.average(embeddings, axis=0, weights=weights))
    return 1 / (1 + math.exp(-logit)), weights / weights.sum()


def test_scores_and_attention_match_brute_force(clashing, spoilt, model):
    for row in model.score(
        clashing.select("text").union(spoilt.filter("doc_id >= 290").select("text"))
    ).collect():
        score, attention = reference_score(row.text, model)
        assert row.score == pytest.approx(score) and row.attention == pytest.approx(
            attention
        )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    layers = {
        name: rng.normal(0, 0.3, layer.shape)
        for name, layer in network.init_layers(rng, 4, 3).items()
    }
    features = rng.normal(0, 0.2, (8, network.NUM_FEATURES))
    counts = np.array([1, 4, 3])
    targets = np.array([1, 0, 0.5])

    def compute_loss(overrides):
        score = network.forward(layers | overrides, features, counts)["score"]
        return -np.mean(targets * np.log(score) + (1 - targets) * np.log(1 - score))

    gradients = network.compute_gradients(layers, features, counts, targets)
    for name, layer in layers.items():
        step = 1e-6 * rng.normal(size=layer.shape)
        central_diff = (
            compute_loss({name: layer + step}) - compute_loss({name: layer - step})
        ) / 2
        assert (gradients[name] * step).sum() == pytest.approx(
            central_diff, rel=1e-4, abs=1e-15
        )


def test_attention_peaks_on_corrupted_passage(spoilt, model):
    held_out_rows = model.score(spoilt.filter("doc_id >= 200")).collect()
    assert np.mean([(row.score >= 0.5) == row.quality for row in held_out_rows]) >= 0.97
    assert (
        np.mean(
            [
                np.argmax(row.attention) == row.bad
                for row in held_out_rows
                if not row.quality
            ]
        )
        >= 0.95
    )
    assert all(sum(row.attention) == pytest.approx(1) for row in held_out_rows)


def test_refitted_and_reloaded_models_reproduce_scores(spark, spoilt, model, tmp_path):
    model.save(spark, str(tmp_path / "model.json"))
    refitted = fit_attention_model(
        spoilt.repartition(5),
        spoilt.filter("doc_id < 200"),
        training=FAST_TRAINING_CONFIG,
    )
    for other_model in (
        refitted,
        AttentionModel.load(spark, str(tmp_path / "model.json")),
    ):
        assert_same_rows(other_model.score(spoilt), model.score(spoilt).collect())


def test_sampling_respects_limits_without_splitting_documents(spoilt):
    assert (
        network.sample_examples(
            spoilt.union(spoilt), spoilt, "quality", TrainingConfig(max_documents=7)
        ).count()
        == 7
    )
    bags = [(np.zeros((size, 1)), 1.0) for size in (4, 9, 5, 2, 1)]
    assert [len(passages) for passages, _ in network.take_within_budget(bags, 10)] == [
        4,
        5,
        1,
    ]


def test_query_is_accurate_without_label_leakage(spark, sample_corpus, write_corpus):
    labels = dict(
        spark.read.parquet(f"{sample_corpus.folder}/labels.parquet")
        .select("doc_id", "quality")
        .collect()
    )
    scored_rows = queries.quality_scores(spark, sample_corpus.folder).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored_rows
    )
    held_out_rows = [
        row for row in scored_rows if row.held_out and row.doc_id in labels
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in held_out_rows
                    if labels[row.doc_id] == label
                ]
            )
            >= 0.9
        )

    flipped_labels = labels | {
        row.doc_id: 1 - labels[row.doc_id] for row in held_out_rows
    }
    assert_same_rows(
        queries.quality_scores(
            spark, write_corpus(sample_corpus.rows, flipped_labels.items()).folder
        ),
        scored_rows,
    )


def test_scores_all_edge_case_rows(spark, odd_corpus, empty_corpus):
    scored_rows = queries.quality_scores(spark, odd_corpus.folder).collect()
    assert len(scored_rows) == len(make_edge_case_documents())
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )
    assert queries.quality_scores(spark, empty_corpus.folder).isEmpty()


def test_scores_are_neutral_without_labels(table, clashing, assert_passed_through):
    scored_df = fit_attention_model(
        clashing, table([], "doc_id long, quality int")
    ).score(clashing)
    assert scored_df.select(collect_set("score")).first()[0] == [0.5]
    assert_passed_through(scored_df, "score", "attention")
