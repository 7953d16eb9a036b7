"""Tests that recompression assigns the same symbols to identical passages and matches brute-force deduplication."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from areashift.llm import queries, recompression, repeats
from areashift.llm.arrays import mix64
from areashift.llm.recompression import Symbols, remove_repeated_words
from areashift.llm.repeats import TaskLimits
from tests.expected import assert_same_rows
from tests.llm.brute_force import sha256, remove_repeated_spans, words_of
from tests.llm.made_up import make_repetitive_documents, make_unique_text

WORDS_STRATEGY = st.lists(st.integers(1, 4), max_size=40)


def interior_symbols(prefix, passage, suffix):
    steps = [Symbols.of_words(mix64(np.array([*prefix, *passage, *suffix], np.uint64)))]
    for side_bit in range(4):
        steps.append(steps[-1].name_runs())
        steps.append(steps[-1].name_pairs(side_bit))
    return {
        (step, (int(symbol_id), int(signature)), start - len(prefix), end - len(prefix))
        for step, symbols in enumerate(steps)
        for symbol_id, signature, start, end, context_start, context_end in zip(
            *symbols
        )
        if len(prefix) <= context_start and context_end <= len(prefix) + len(passage)
    }


@settings(database=None, deadline=None)
@given(WORDS_STRATEGY, WORDS_STRATEGY, WORDS_STRATEGY)
def test_interior_symbols_are_independent_of_context(prefix, passage, suffix):
    assert interior_symbols(prefix, passage, suffix) == interior_symbols(
        [], passage, []
    )


def test_run_and_pair_compression_produce_long_symbols():
    spans = {
        (start, end)
        for _, _, start, end in interior_symbols(
            [], [1, 2, 2, 2, 2, 2, *range(3, 200)], []
        )
    }
    assert (1, 6) in spans and max(
        end - start for start, end in spans if start > 6
    ) >= 6


def anchors_after_rounds(texts, window, rounds, mask_fn):
    """Map each remaining window's ``(doc_id, start)`` to its anchor. ``mask_fn`` selects the shared anchors in each round."""
    zeros = np.zeros(len(texts), np.int64)
    segments = pa.table(
        {"_id": np.arange(len(texts)), "_tie": zeros, "start": zeros, "text": texts}
    )
    state = recompression._RoundState(segments, window, 1)
    for round_num in range(2, rounds + 1):
        shared_anchors = state.anchors.take(mask_fn(len(state.anchors.names)))
        state = recompression._RoundState(
            recompression._build_next_round_segments(
                0, state, shared_anchors, None, rounds
            ),
            window,
            round_num,
        )
    windows = state.anchors.one_per_window()
    locations = state.locate(windows.first, windows.first)
    return dict(
        zip(
            zip(locations["_id"].tolist(), locations["start"].tolist()),
            windows.names.tolist(),
        )
    )


@pytest.mark.parametrize("window", [3, 9, 20, 40])
def test_pruning_windows_does_not_change_remaining_anchors(window):
    texts = [
        make_unique_text(1, 900),
        *(
            text
            for _, text in make_repetitive_documents(
                window, 20, ["a ", "bb ", "c "], 200
            )
        ),
    ]
    rng = np.random.default_rng(window)
    all_anchors = anchors_after_rounds(
        texts, window, 4, lambda size: np.ones(size, bool)
    )
    sampled_anchors = anchors_after_rounds(
        texts, window, 4, lambda size: rng.random(size) < 0.7
    )
    assert len(all_anchors) == sum(
        max(len(text.split()) - window + 1, 0) for text in texts
    )
    assert (
        100 < len(sampled_anchors) < len(all_anchors)
        and sampled_anchors.items() <= all_anchors.items()
    )


def test_each_round_recompresses_previous_level_once(monkeypatch):
    calls = []
    original_recompress = Symbols.recompress
    monkeypatch.setattr(
        Symbols,
        "recompress",
        lambda self, n: calls.append((n, len(self.names)))
        or original_recompress(self, n),
    )
    anchors_after_rounds(
        [make_unique_text(1, 900)], 20, 4, lambda size: np.ones(size, bool)
    )
    round_nums, sizes = zip(*calls)
    assert round_nums == (1, 2, 3, 4) and sizes[0] == 900 and (np.diff(sizes) < 0).all()


def test_hot_anchor_is_salted_across_partitions(table):
    num_blocks, threshold = 900, 4
    blocks_by_key = {
        1: range(num_blocks),
        2: [5],
        3: [5, 6],
        4: range(threshold),
        5: range(threshold + 1),
        6: [*range(0, 90, 15), 1],
    }
    counts_df = table(
        [(block, key, 1) for key in blocks_by_key for block in blocks_by_key[key]],
        "home long, name long, n long",
    )
    salted_df = repeats.split_frequent_keys(counts_df, num_blocks, threshold)
    totals_df = salted_df.selectExpr(
        "home", "name", "sum(n) OVER (PARTITION BY name, part) AS total"
    )
    expected = [
        (block, key, len(blocks) > 1, len(blocks) > threshold)
        for key, blocks in blocks_by_key.items()
        for block in blocks
    ]
    assert_same_rows(
        totals_df.selectExpr("home", "name", "total > 1", f"total > {threshold}"),
        expected,
    )
    assert (
        max(row["count"] for row in salted_df.groupBy("name", "part").count().collect())
        == 15
    )


def test_query_matches_brute_force(spark, corpus):
    expected = [
        (
            doc_id,
            num_words,
            num_words - len(kept_words),
            sha256(" ".join(kept_words).encode()),
        )
        for doc_id, num_words, _, kept_words in remove_repeated_spans(
            corpus.rows, words_of, 20
        )
    ]
    assert_same_rows(queries.repeated_words_removed(spark, corpus.folder), expected)


@pytest.mark.parametrize(
    ("window", "rounds", "crowd"), [(2, 1, 50), (11, 2, 10_000), (20, 4, 6)]
)
def test_result_is_independent_of_rounds_and_task_limits(table, window, rounds, crowd):
    docs = make_repetitive_documents(window, 60, ["a ", "bb\n", "A\t "], 150)
    limits = TaskLimits(block_bytes=3000, stretch_windows=40, crowd=crowd)
    result_df = remove_repeated_words(
        table(docs, "doc_id long, text string"), window, rounds, limits
    )
    expected = [
        (doc_id, spans, " ".join(kept_words))
        for doc_id, _, spans, kept_words in remove_repeated_spans(
            docs, words_of, window
        )
    ]
    assert_same_rows(result_df.select("doc_id", "removed", "kept"), expected)


def test_matching_requires_identical_words_and_ignores_whitespace(table):
    words = make_unique_text(1, 20).split()
    docs = [
        (1, " ".join(words)),
        (2, " ".join([*words[:19], "other"])),
        (3, "x  " + "\n".join(words) + "\ty"),
    ]
    result_df = remove_repeated_words(
        table(docs, "doc_id long, text string"), rounds=1
    ).select("doc_id", "kept")
    assert dict(result_df.collect()) == dict(docs) | {3: "x y"}


def test_preserves_extra_columns(clashing, assert_passed_through):
    assert_passed_through(
        remove_repeated_words(clashing, rounds=1), "n_words", "removed", "kept"
    )


def test_frequent_duplicates_are_reduced_before_global_comparison(table, monkeypatch):
    candidate_counts = []
    original_settle = recompression._settle_frequent

    def settle_spy(candidates_df, crowd):
        remaining_df = original_settle(candidates_df, crowd)
        candidate_counts.extend(
            df.filter("text = binary('the same words')").count()
            for df in (candidates_df, remaining_df)
        )
        return remaining_df

    monkeypatch.setattr(recompression, "_settle_frequent", settle_spy)
    docs = [
        (doc_id, f"{make_unique_text(doc_id, 20)} the same words")
        for doc_id in range(600)
    ]
    result_df = remove_repeated_words(
        table(docs, "doc_id long, text string"),
        3,
        1,
        TaskLimits(block_bytes=640, crowd=5),
    )
    expected = [
        (doc_id, spans)
        for doc_id, _, spans, _ in remove_repeated_spans(docs, words_of, 3)
    ]
    assert_same_rows(result_df.select("doc_id", "removed"), expected)
    assert candidate_counts[0] > 100 and candidate_counts[1] < 25
