"""Tests for periodic run detection against a brute-force search over all periods. All texts are synthetic."""

import os
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, strategies

from areashift.llm.periodic_runs import (
    find_runs,
    build_lcp_array,
    longest_run,
    build_suffix_array,
)
from tests.expected import assert_same_rows, get_physical_plan
from tests.llm.brute_force import collapsed, periodic_runs, words_of
from tests.llm.made_up import make_repetitive_documents


def assert_equals_brute_force(docs_df, min_words):
    rows = find_runs(docs_df, min_words).collect()
    assert len(rows) == docs_df.count()
    for row in rows:
        words = words_of(row.text)
        runs = periodic_runs(words, min_words)
        assert (row.n_words, list(map(tuple, row.runs)), row.collapsed) == (
            len(words),
            runs,
            collapsed(words, runs),
        )


@given(strategies.lists(strategies.integers(0, 2), max_size=60))
def test_suffix_and_lcp_arrays_match_naive_sort(symbols):
    text = [-1, *symbols, -2]
    suffix_array, ranks = build_suffix_array(np.array(text))
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    expected_lcp = [
        len(os.path.commonprefix([text[i:], text[j:]]))
        for i, j in pairwise(suffix_array)
    ]
    assert build_lcp_array(np.array(text), suffix_array, ranks).tolist() == [
        0,
        *expected_lcp,
    ]


def test_corpus_runs_match_brute_force(spark, corpus):
    assert_equals_brute_force(
        spark.read.parquet(f"{corpus.folder}/documents.parquet"), 12
    )


def test_all_short_texts_over_two_word_vocabulary_match_brute_force(table):
    texts = (
        " ".join(words)
        for length in range(12)
        for words in product("ab", repeat=length)
    )
    assert_equals_brute_force(table(zip(texts), "text string"), 2)


@pytest.mark.parametrize("min_words", [2, 12])
def test_nested_and_overlapping_runs_match_brute_force(table, min_words):
    fibonacci = ["a ", "a b "]
    while len(fibonacci[-1]) < 5000:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    docs = [
        *make_repetitive_documents(1, 60, ["a ", "A\n", "b c\t"], 200),
        (None, fibonacci[-1]),
        (None, ("x " * 13 + "y ") * 9),
    ]
    assert_equals_brute_force(table(docs, "doc_id long, text string"), min_words)


def test_word_repeated_500k_times_is_a_single_run(spark):
    docs_df = spark.sql("SELECT 'so ' || repeat('on ', 500000) || 'end' AS text")
    assert_same_rows(
        find_runs(docs_df).select("runs", "collapsed"),
        [([(1, 500_000, 1)], "so on end")],
    )


def test_longest_run_returns_first_on_tie(table):
    docs_df = table(
        [(1, "a a x b c b c y d d d d"), (2, "a b"), (3, None)],
        "doc_id long, text string",
    )
    assert dict(find_runs(docs_df, 2).select("doc_id", longest_run()).collect()) == {
        1: (3, 4, 2),
        2: None,
        3: None,
    }


def test_preserves_extra_columns_without_a_shuffle(clashing, assert_passed_through):
    result_df = find_runs(
        clashing.withColumn("RUNS", clashing["host"]).withColumn(
            "found", clashing["host"]
        )
    )
    assert_passed_through(result_df, "n_words", "runs", "collapsed")
    assert "Exchange" not in get_physical_plan(result_df)
