"""Tests comparing front-coded run merging and repeated byte removal with a brute-force reference."""

from itertools import accumulate, pairwise
from os.path import commonprefix

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from areashift.llm import queries, run_exchange, sorted_runs, suffix_dedup
from areashift.llm.repeats import TaskLimits
from areashift.llm.suffix_dedup import (
    with_repeated_byte_spans,
    remaining_text,
    remove_repeated_bytes,
)
from tests.expected import assert_same_rows
from tests.llm.brute_force import bytes_of, sha256, remove_repeated_spans
from tests.llm.made_up import make_repetitive_documents, make_unique_text

BYTE_STRINGS_STRATEGY = st.lists(
    st.sampled_from([b"\x00", b"a", b"\xff"]), max_size=6
).map(b"".join)


def merge(runs):
    strings = [string for run in runs for string in run]
    input_lcps = [
        int(lcp) for run in runs for lcp in sorted_runs.compute_lcp_array(run)
    ]
    tails = [string[lcp:] for string, lcp in zip(strings, input_lcps)]
    assert sorted_runs.front_decode(input_lcps, tails) == strings
    order, merged_lcps = sorted_runs.merge_runs(
        input_lcps, tails, [0, *accumulate(map(len, runs))]
    )
    return [strings[index] for index in order], merged_lcps


@settings(database=None, deadline=None)
@given(st.lists(st.lists(BYTE_STRINGS_STRATEGY, min_size=1).map(sorted), max_size=9))
def test_merge_returns_sorted_strings_and_lcp_array(runs):
    merged, merged_lcps = merge(runs)
    assert merged == sorted(string for run in runs for string in run)
    assert merged_lcps == [len(commonprefix(pair)) for pair in pairwise([b"", *merged])]


def test_merge_does_not_recompare_known_prefixes(monkeypatch):
    match_lengths = []
    original_common_prefix = sorted_runs.common_prefix
    monkeypatch.setattr(
        sorted_runs,
        "common_prefix",
        lambda *pair: match_lengths.append(original_common_prefix(*pair))
        or match_lengths[-1],
    )
    runs = [
        [b"x" * 90 + b"%04d" % i for i in range(start, 800, 8)] for start in range(8)
    ]
    _, merged_lcps = merge(runs)
    input_lcp_total = sum(sorted_runs.compute_lcp_array(run).sum() for run in runs)
    assert sum(match_lengths) == sum(merged_lcps) - input_lcp_total < 2 * 800


def test_query_matches_brute_force(spark, corpus):
    expected = [
        (doc_id, size, size - len(remaining), len(spans), sha256(bytes(remaining)))
        for doc_id, size, spans, remaining in remove_repeated_spans(
            corpus.rows, bytes_of, 100
        )
    ]
    assert_same_rows(queries.repeated_bytes_removed(spark, corpus.folder), expected)


@pytest.mark.parametrize(("min_bytes", "crowd"), [(3, 50), (14, 10_000), (31, 6)])
def test_small_task_limits_do_not_change_results(table, min_bytes, crowd):
    docs = make_repetitive_documents(min_bytes, 60, ["a", "b", "\x00", "é"], 150)
    limits = TaskLimits(block_bytes=1500, stretch_windows=40, crowd=crowd)
    result_df = remove_repeated_bytes(
        table(docs, "doc_id long, text string"), min_bytes, limits
    )
    expected = [
        (doc_id, spans, bytes(remaining))
        for doc_id, _, spans, remaining in remove_repeated_spans(
            docs, bytes_of, min_bytes
        )
    ]
    assert_same_rows(result_df.select("doc_id", "removed", "kept"), expected)


@pytest.mark.parametrize(
    ("ranges", "widths"),
    [
        (1, [1]),
        (256, [1]),
        (257, [17, 1]),
        (65_536, [256, 1]),
        (8_000_000, [40_000, 200, 1]),
    ],
)
def test_uses_fewest_merge_levels_allowed_by_fan_out(ranges, widths):
    assert run_exchange.compute_zone_widths(ranges, 256) == widths


@pytest.mark.parametrize(("min_bytes", "crowd"), [(14, 10_000), (6, 30)])
def test_multilevel_merge_matches_brute_force_without_fragmenting_runs(
    table, monkeypatch, min_bytes, crowd
):
    level_stats = []
    original_merge_and_cut = run_exchange._merge_and_cut

    def spy_merge_and_cut(*args):
        segments_df = original_merge_and_cut(*args)
        level_stats.append(
            segments_df.selectExpr("sum(size(suffixes))", "avg(size(suffixes))").first()
        )
        return segments_df

    monkeypatch.setattr(run_exchange, "_merge_and_cut", spy_merge_and_cut)
    docs = make_repetitive_documents(min_bytes, 60, ["a", "b", "\x00", "é"], 150)
    limits = TaskLimits(block_bytes=2000, stretch_windows=40, crowd=crowd, fan_out=5)
    result_df = remove_repeated_bytes(
        table(docs, "doc_id long, text string"), min_bytes, limits
    )
    expected = [
        (doc_id, spans, bytes(remaining))
        for doc_id, _, spans, remaining in remove_repeated_spans(
            docs, bytes_of, min_bytes
        )
    ]
    assert_same_rows(result_df.select("doc_id", "removed", "kept"), expected)
    suffix_counts, avg_segment_sizes = zip(*level_stats)
    assert (
        len(level_stats) >= 2
        and len(set(suffix_counts)) == 1
        and min(avg_segment_sizes) > 4
    )


def test_all_repeats_come_from_merge_when_there_are_no_hot_keys(table, monkeypatch):
    docs_df = table(
        [(1, make_unique_text(1, 200)), (2, make_unique_text(1, 200))],
        "doc_id long, text string",
    )
    assert not suffix_dedup.find_repeated_spans(docs_df).isEmpty()
    monkeypatch.setattr(
        suffix_dedup,
        "exchange_runs",
        lambda *args: run_exchange.exchange_runs(*args).limit(0),
    )
    assert suffix_dedup.find_repeated_spans(docs_df).isEmpty()


def test_length_threshold_is_exact_and_split_characters_are_fully_removed(table):
    passage = make_unique_text(1, 40).encode("ascii", "ignore").decode()[:99]
    docs = [
        (1, f"<{passage}é"),
        (2, f"[{passage}]"),
        (3, f"({passage}è!"),
        (4, passage[:50]),
        (5, passage[50:] + "é"),
    ]
    result_df = with_repeated_byte_spans(
        table(docs, "doc_id long, text string")
    ).select("doc_id", remaining_text())
    assert dict(result_df.collect()) == dict(docs) | {3: "(!"}


def test_texts_with_same_doc_id_keep_one_copy_of_repeated_passage(table):
    passage = make_unique_text(1, 40)
    result_df = remove_repeated_bytes(
        table([(1, f"a{passage}"), (1, f"b{passage}")], "doc_id long, text string")
    )
    assert sorted(len(row.kept) for row in result_df.collect()) == [
        1,
        1 + len(passage.encode()),
    ]


def test_other_columns_pass_through(clashing, assert_passed_through):
    assert_passed_through(remove_repeated_bytes(clashing), "removed", "kept")


def test_duplicates_in_every_block_are_spread_across_ranges(table, monkeypatch):
    range_sizes = []

    def spy_exchange_runs(*args):
        segments_df = run_exchange.exchange_runs(*args)
        range_sizes.extend(
            size
            for _, size in segments_df.groupBy("range")
            .agg(expr("sum(size(suffixes))"))
            .collect()
        )
        return segments_df

    monkeypatch.setattr(suffix_dedup, "exchange_runs", spy_exchange_runs)
    docs = [
        (doc_id, f"{doc_id:04}{make_unique_text(doc_id, 20)} the same words")
        for doc_id in range(600)
    ]
    result_df = remove_repeated_bytes(
        table(docs, "doc_id long, text string"),
        15,
        TaskLimits(block_bytes=640, crowd=20),
    )
    expected = [
        (doc_id, spans)
        for doc_id, _, spans, _ in remove_repeated_spans(docs, bytes_of, 15)
    ]
    assert_same_rows(result_df.select("doc_id", "removed"), expected)
    assert max(range_sizes) <= 10 + 20
