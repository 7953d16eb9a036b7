"""Tests for phrase counts and collocations against SQL and brute-force references. All texts are synthetic."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from areashift.llm import phrase_trees, queries
from areashift.llm.collocations import (
    mine_collocations,
    score_phrases,
    get_top_collocations,
)
from areashift.llm.phrase_trees import shuffle_suffix_batches, count_phrases
from tests.expected import assert_same_rows, assert_same_table
from tests.llm import brute_force
from tests.llm.made_up import make_edge_case_documents, make_unique_text

COLUMNS = [
    "lang",
    "phrase",
    "occurrences",
    "score",
    "cut",
    "left_count",
    "right_count",
    "lang_words",
]
COUNTS_SCHEMA = "lang string, phrase string, size long, occurrences long"


@pytest.fixture(scope="module")
def chatter():
    """Skewed ``(text, lang)`` rows in which one word, one bigram and one whole line are very frequent."""
    rng = random.Random(3)
    fragments = [
        "the ",
        "of The\t",
        "rights reserved by us\n",
        ", ",
        "É!",
        *(word + " " for word in make_unique_text(1, 60).split()),
    ]
    weights = [40, 20, 15, 8, 3, *[1] * 60]
    languages = ["en", "en", "en", None, "und", "", "two words"]
    return [
        (
            "".join(rng.choices(fragments, weights, k=rng.randrange(120))),
            rng.choice(languages),
        )
        for _ in range(150)
    ]


def expected_frequent_phrases(docs, max_words, min_count):
    counts = brute_force.phrase_counts(docs, max_words).items()
    return [
        (lang, " ".join(words), len(words), n)
        for (lang, words), n in counts
        if n >= min_count or not words
    ]


def test_query_matches_reference_sql(spark, corpus):
    conn = duckdb.connect()
    conn.register("documents", pq.read_table(f"{corpus.folder}/documents.parquet"))
    expected = pa.table(conn.sql(queries.TOP_COLLOCATIONS_SQL))
    assert expected.num_rows or not corpus.rows
    assert_same_table(queries.top_collocations(spark, corpus.folder), expected)


@pytest.mark.parametrize(
    ("max_words", "group_bytes"), [(4, 1 << 26), (4, 8000), (2, 3000)]
)
def test_counts_are_independent_of_memory_budget(
    table, chatter, max_words, group_bytes
):
    docs_df = table(chatter, "text string, lang string")
    assert_same_rows(
        count_phrases(docs_df, max_words, 3, group_bytes),
        expected_frequent_phrases(chatter, max_words, 3),
    )


def test_counts_are_exact_with_low_slot_limit(table, chatter, monkeypatch):
    monkeypatch.setattr(phrase_trees, "MAX_SLOTS", 100)
    assert_same_rows(
        count_phrases(table(chatter, "text string, lang string"), 3, 3, 8000),
        expected_frequent_phrases(chatter, 3, 3),
    )


def test_groups_fill_memory_budget_and_split_hot_keys(table, chatter):
    batches = (
        shuffle_suffix_batches(table(chatter, "text string, lang string"), 4, 20_000)
        .toArrow()
        .to_pandas()
    )
    batches["load"] = [
        len(words) + 31 * int(lengths.sum())
        for words, lengths in zip(batches.words, batches.lengths)
    ]
    bytes_per_group = batches.groupby("group").load.sum()
    assert 15_000 < bytes_per_group.max() <= 20_000
    assert (
        batches[[words.startswith(b"the ") for words in batches.words]].group.nunique()
        > 10
    )


def test_collocations_and_ranks_match_brute_force(table, chatter):
    expected = brute_force.collocations(brute_force.phrase_counts(chatter, 4), 2)
    result_df = mine_collocations(
        table(chatter, "text string, lang string"), min_count=2
    )
    assert_same_rows(result_df.select(*COLUMNS), expected)
    english_rows = sorted(
        (row for row in expected if row[0] == "en"),
        key=lambda row: (-row[3], -row[2], row[1].encode()),
    )
    ranked_df = (
        get_top_collocations(result_df, 40)
        .where("lang = 'en'")
        .select("rank", "phrase")
    )
    assert_same_rows(
        ranked_df, enumerate((row[1] for row in english_rows[:40]), start=1)
    )
    assert {"reserved by", "reserved by us"}.isdisjoint(row[1] for row in english_rows)


def test_scoring_avoids_int64_overflow_and_breaks_ties_by_first_split(table):
    large_count = 2**62
    words = [
        ("", 0, 2 * large_count - 1),
        ("a", 1, large_count + 1),
        ("b", 1, large_count),
        ("c", 1, large_count + 2),
    ]
    phrases = [
        ("a b", 2, large_count),
        ("b c", 2, large_count),
        ("a b c", 3, large_count),
    ]
    scored_df = score_phrases(
        table([("en", *row) for row in words + phrases], COUNTS_SCHEMA)
    ).select(*COLUMNS)
    assert_same_rows(
        scored_df,
        [
            (
                "en",
                "a b c",
                large_count,
                999_999,
                1,
                large_count + 1,
                large_count,
                2 * large_count - 1,
            )
        ],
    )


def test_counts_edge_case_rows_and_ignores_extra_columns(clashing):
    docs = [(text, lang) for _, text, lang, *_ in make_edge_case_documents()]
    assert_same_rows(
        count_phrases(clashing.withColumn("lang_hash", clashing["host"]), 4, 2),
        expected_frequent_phrases(docs, 4, 2),
    )
