"""Tests for source mixing: targets against a brute-force reference, blocks, shards and permutations."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from areashift.llm import queries
from areashift.llm.mixing import mix_sources, permute, with_word_counts, with_targets
from tests.expected import assert_same_rows
from tests.llm.brute_force import mix_targets, words_of

WEIGHTS = {"big": 1, "mid": 2, None: 4}


@pytest.fixture(scope="module")
def numbered(table):
    """Documents with globally unique words, so each word can be traced back to its document and position."""
    sources = ["big"] * 150 + ["mid"] * 60 + [None] * 12 + ["unwanted"] * 5
    texts = (
        "\n".join(f"{doc_id}.{pos}" for pos in range(doc_id % 47))
        for doc_id in range(len(sources))
    )
    return with_word_counts(
        table(
            zip(range(len(sources)), texts, sources),
            "doc_id long, text string, source string",
        )
    )


@pytest.fixture(scope="module")
def mix(numbered):
    return mix_sources(numbered, WEIGHTS, block_words=8, shard_blocks=16)


def test_query_meets_source_targets(spark, corpus):
    source_sizes = Counter()
    for row in corpus.rows:
        source_sizes[row[3]] += len(words_of(row[1]))
    targets = mix_targets(source_sizes)
    actual = queries.source_mix(spark, corpus.folder).collect()
    expected = [
        (row[0], len(words_of(row[1])), source_sizes[row[3]], targets[row[3]])
        for row in corpus.rows
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    assert all(0 <= row.taken <= 3 * row.size for row in actual)
    for source, target in targets.items():
        assert (
            abs(sum(row.taken for row in actual if row.source == source) - target)
            <= 0.5
        )


def test_redistributed_excess_respects_other_source_caps(table):
    def compute_capped_targets(weights, caps, total):
        sources_df = table(
            zip(range(len(caps)), weights, caps),
            "source_no long, weight long, cap long",
        )
        return [row.target for row in sorted(with_targets(sources_df, total).collect())]

    assert compute_capped_targets([5, 2, 1, 0], [10, 40, 300, 300], 100) == [
        10,
        40,
        50,
        0,
    ]
    assert compute_capped_targets([1, 1], [10, 20], 100) == [10, 20]


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_different_keys_produce_different_permutations(size):
    first, second = (
        permute(np.arange(size + 1), np.full(size + 1, size), np.full(size + 1, key))
        for key in (-1, 2)
    )
    assert (
        sorted(first) == sorted(second) == list(range(size + 1)) and first[-1] == size
    )
    assert size < 16 or (first != second).mean() > 0.7


def test_blocks_excerpts_and_usage_have_consistent_word_counts(mix):
    blocks = mix.blocks().collect()
    word_counts = Counter(
        word for block in blocks for text in block.texts for word in words_of(text)
    )
    assert word_counts == Counter(
        word for row in mix.excerpts().collect() for word in words_of(row.text)
    )
    usage_by_doc = Counter(
        {str(row.doc_id): row.taken for row in mix.usage().collect()}
    )
    assert (
        Counter(word.split(".")[0] for word in word_counts.elements()) == usage_by_doc
    )

    # Each epoch completes before the next begins, and only its last block may be partial.
    for source, repeat_counts in {"big": {1}, "mid": {2, 3}, None: {3}}.items():
        source_blocks = [block for block in blocks if block.source == source]
        assert {
            word_counts[word]
            for block in source_blocks
            for word in words_of(" ".join(block.texts))
        } == repeat_counts
        assert sum(
            len(words_of(" ".join(block.texts))) != 8 for block in source_blocks
        ) <= max(repeat_counts)
    assert not any(block.source == "unwanted" for block in blocks)


def test_shard_source_counts_follow_multinomial_distribution(mix):
    slots = mix.pieces.select("shard", "slot", "source_no").distinct().collect()
    shard_sizes = Counter(slot.shard for slot in slots)
    assert sorted((slot.shard, slot.slot) for slot in slots) == [
        (s, n) for s in sorted(shard_sizes) for n in range(shard_sizes[s])
    ]
    full_shards = range(len(shard_sizes) - 1)
    assert (
        all(shard_sizes[shard] == 16 for shard in full_shards)
        and shard_sizes[len(full_shards)] <= 16
    )
    source_fraction = np.mean([slot.source_no == 0 for slot in slots])
    counts = [
        sum(slot.shard == shard and slot.source_no == 0 for slot in slots)
        for shard in full_shards
    ]
    assert np.var(counts) == pytest.approx(
        16 * source_fraction * (1 - source_fraction), rel=0.6
    )


def test_balances_shards_and_meets_targets_with_high_source_cardinality(spark):
    docs_df = spark.range(160_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, NULL, id) AS source", "1 + id % 7 AS size"
    )
    large_mix = mix_sources(docs_df, queries.cycled_weights)
    *full_sizes, last_size = (
        n
        for _, n in sorted(
            large_mix.pieces.groupBy("shard").agg(count_distinct("slot")).collect()
        )
    )
    assert set(full_sizes) == {128} and last_size <= 128
    usage_df = (
        large_mix.usage().groupBy("source", "target").agg(F.sum("taken").alias("taken"))
    )
    num_sources, max_error = usage_df.selectExpr(
        "count(*)", "max(abs(taken - target))"
    ).first()
    assert num_sources > 100_000 and max_error <= 0.5


def test_mix_depends_on_seed_but_not_partitioning(numbered, mix):
    baseline_usage = sorted(mix.usage().collect())
    for seed in (0, 1):
        other_mix = mix_sources(
            numbered.repartition(5), WEIGHTS, block_words=8, shard_blocks=16, seed=seed
        )
        assert (sorted(other_mix.usage().collect()) == baseline_usage) == (seed == 0)


def test_preserves_extra_columns(clashing, assert_passed_through):
    mixed = mix_sources(with_word_counts(clashing), queries.cycled_weights)
    assert_passed_through(mixed.usage(), "size", "taken")
    assert_passed_through(mixed.excerpts(), "size")
