"""Tests for fast similarity sketches and near-duplicate clustering. All texts are synthetic."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from areashift.llm import minhash, queries
from areashift.llm.fast_sketch import (
    fill_bins,
    estimate_jaccard,
    compute_sketch,
    underestimate_bound,
)
from areashift.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from areashift.llm.shingle_prefixes import assign_prefix_buckets
from tests.expected import assert_same_rows
from tests.llm.brute_force import jaccard_groups, shingle_set
from tests.llm.made_up import make_edge_case_documents, make_unique_text

RESULT_COLUMNS = ["doc_id", "n_shingles", "component_id", "kept"]


def mutate_text(text, num_edits, rng):
    words = text.split()
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"edit{rng.randrange(40)}"
    return " ".join(words)


def random_hashes(seed, count):
    return np.random.default_rng(seed).integers(0, 2**64, count, np.uint64)


@pytest.fixture
def shipped(monkeypatch):
    """Record the number of texts sent to each round of exact verification."""
    counts, original_confirm = [], minhash._confirm

    def confirm_spy(members_df, *args):
        counts.append(members_df.selectExpr("coalesce(sum(size(tiles)), 0)").first()[0])
        return original_confirm(members_df, *args)

    monkeypatch.setattr(minhash, "_confirm", confirm_spy)
    return counts


@pytest.mark.parametrize("size", [1, 2, 7, 300, 5000])
def test_all_bins_are_filled_and_union_sketch_is_elementwise_min(size):
    hashes = random_hashes(size, 2 * size)
    half_sketches, (union_sketch,) = fill_bins(
        hashes, np.array([size, size]), 64
    ), fill_bins(hashes, np.array([2 * size]), 64)
    assert (half_sketches < np.iinfo(np.int64).max).all() and (
        half_sketches.min(axis=0) == union_sketch
    ).all()


@pytest.mark.parametrize("union", [10, 100, 2000])
def test_estimate_is_unbiased_with_low_variance_and_lsh_finds_all_pairs(union):
    num_pairs, config = 1000, MinHashConfig()
    num_bins = config.bands * config.band_bins
    size = union * 9 // 10
    hashes = random_hashes(union, num_pairs * union).reshape(num_pairs, union)
    left, right = (
        fill_bins(part.ravel(), np.full(num_pairs, size), num_bins)
        for part in (hashes[:, :size], hashes[:, -size:])
    )
    estimates = (left == right).mean(axis=1)
    assert (
        estimates.mean() == pytest.approx(0.8, abs=0.004)
        and estimates.var() < 1.15 * 0.8 * 0.2 / num_bins
    )
    assert (estimates <= 0.65).mean() <= underestimate_bound(0.8, 0.65, num_bins) < 0.05
    assert (left == right).reshape(num_pairs, config.bands, -1).all(axis=2).any(
        axis=1
    ).all() and config.miss_rate < 1e-5


def test_sketches_estimate_jaccard_similarity(table):
    words = make_unique_text(1, 604).split()
    pairs = [
        (" ".join(words[:404]), " ".join(words[200:])),
        ("One", "one"),
        ("one", "two"),
        (None, ""),
        ("a", None),
    ]
    sketches_df = table(pairs, "one string, other string").select(
        compute_sketch("one").alias("a"), compute_sketch("other").alias("b")
    )
    first, *rest = (
        row[0] for row in sketches_df.select(estimate_jaccard("a", "b")).collect()
    )
    assert first == pytest.approx(1 / 3, abs=0.08) and rest == [1, 0, 0, 0]


def test_query_matches_brute_force(spark, corpus):
    assert_same_rows(
        queries.similar_document_groups(spark, corpus.folder),
        jaccard_groups(corpus.rows, 2),
    )


@pytest.mark.parametrize("direct_blocks", [16, 1], ids=["met at once", "gathered anew"])
def test_clusters_near_threshold_match_brute_force_with_small_blocks(
    table, direct_blocks
):
    rng = random.Random(1)
    texts = [make_unique_text(2, 100)]
    for _ in range(250):
        texts.append(mutate_text(rng.choice(texts[:12]), rng.randrange(3, 9), rng))
    texts += [
        "a b c d e",
        "a b c d e f",
        "g h i j",
        "g h i j k",
        "x y x",
        "y x y x",
        "x",
        "X",
        "",
        None,
        " ",
    ]
    docs = list(enumerate(rng.sample(texts, len(texts))))
    expected = jaccard_groups(docs, 2)
    assert 30 < sum(is_kept for *_, is_kept in expected) < 200
    config = MinHashConfig(shingle_words=2, block_texts=30, direct_blocks=direct_blocks)
    clusters_df = cluster_near_duplicates(
        table(docs, "doc_id long, text string"), config
    )
    assert_same_rows(clusters_df.select(*RESULT_COLUMNS), expected)


def test_large_cluster_sends_each_text_to_verification_about_once(table, shipped):
    rng = random.Random(2)
    original = make_unique_text(3, 200)
    docs_df = table(
        enumerate(mutate_text(original, 2, rng) for _ in range(1000)),
        "doc_id long, text string",
    )
    clusters_df = cluster_near_duplicates(
        docs_df, MinHashConfig(shingle_words=2, block_texts=50)
    )
    assert_same_rows(clusters_df.groupBy("component_id").count(), [(0, 1000)])
    assert sum(shipped) < 1100


def test_templated_pages_are_compared_only_with_their_near_duplicates(table, shipped):
    rng = random.Random(3)
    template = make_unique_text(4, 100)
    pages = [f"{template} {make_unique_text(100 + i, 14)}" for i in range(700)]
    docs = list(
        enumerate(
            pages
            + [mutate_text(page, rng.randrange(1, 9), rng) for page in pages[:100] * 2]
        )
    )
    expected = jaccard_groups(docs, 2)
    assert 700 < sum(is_kept for *_, is_kept in expected) < 800
    clusters_df = cluster_near_duplicates(
        table(docs, "doc_id long, text string"),
        MinHashConfig(shingle_words=2, block_texts=30),
    )
    assert_same_rows(clusters_df.select(*RESULT_COLUMNS), expected)
    assert sum(shipped) < 2 * len(docs)


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_similar_texts_of_any_length_share_a_prefix_bucket(table, percent):
    rng = random.Random(percent)
    words = make_unique_text(5, 16).split()
    texts = [
        None,
        "",
        *(
            " ".join(rng.choices(words, range(1, 17), k=rng.randrange(1, 30)))
            for _ in range(400)
        ),
    ]
    shingles = [shingle_set(text, 1) for text in texts]
    buckets = defaultdict(set)
    for node, bucket in assign_prefix_buckets(
        table(enumerate(texts), "node long, text string"), 1, percent
    ).collect():
        buckets[node].add(bucket)
    pairs = combinations(range(2, len(texts)), 2)
    similar_pairs = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b])
        >= percent * len(shingles[a] | shingles[b])
    ]
    assert (
        similar_pairs
        and all(buckets[a] & buckets[b] for a, b in similar_pairs)
        and not buckets[0] | buckets[1]
    )


def test_keeps_one_row_per_cluster_and_preserves_extra_columns(
    clashing, assert_passed_through
):
    deduped_df = drop_near_duplicates(clashing)
    assert_same_rows(
        deduped_df.select("doc_id"),
        {
            (component_id,)
            for _, _, component_id, _ in jaccard_groups(make_edge_case_documents(), 5)
        },
    )
    assert_passed_through(deduped_df)
    assert_passed_through(
        cluster_near_duplicates(clashing), "n_shingles", "component_id", "kept"
    )
