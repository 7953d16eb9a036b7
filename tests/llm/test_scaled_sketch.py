"""Tests for scaled sketches: shingle overlap estimation, merging and downsampling."""

import pytest
from pyspark.sql import functions as F

from areashift.llm import scaled_sketch as sketches
from areashift.llm.queries import read_documents
from tests.llm.brute_force import words_of
from tests.llm.made_up import make_repetitive_documents, make_unique_text


def shingles(text):
    words = words_of(text)
    return {
        words[start : start + 5] for start in range(max(len(words) - 4, bool(words)))
    }


def test_sketch_contains_all_shingle_hashes_below_threshold(spark, corpus):
    docs_df = read_documents(spark, corpus.folder)
    sketches_df = docs_df.select(
        "text",
        sketches.compute_sketch(scale=1).alias("full"),
        sketches.compute_sketch(),
    )
    rows = sketches_df.select(
        "*", sketches.downsample_sketch("full", 8), sketches.sketch_to_hex("full")
    ).collect()
    assert len(rows) == len(corpus.rows)
    for text, full, scaled, downsampled, hex_sketch in rows:
        assert full == sorted(set(full)) and len(full) == len(shingles(text))
        assert scaled == downsampled == [value for value in full if value < 2**60]
        assert hex_sketch == "".join(f"{value:016x}" for value in full)
    assert len({value for row in rows for value in row.full}) == len(
        set().union(*(shingles(row.text) for row in rows))
    )


def test_estimates_containment_for_texts_of_very_different_lengths(table):
    quote = make_unique_text(1, 1500)
    unrelated = make_unique_text(2, 1500)
    book = f"{make_unique_text(3, 50_000)} {quote} {make_unique_text(4, 50_000)}"
    pairs = [
        (quote, book),
        (f"{quote} {unrelated}", book),
        (unrelated, book),
        (book, quote),
        (None, ""),
        (None, book),
    ]
    sketches_df = table(pairs, "a string, b string").select(
        *(sketches.compute_sketch(name).alias(name) for name in "ab")
    )
    containment, jaccard = zip(
        *sketches_df.select(
            sketches.containment("a", "b"), sketches.jaccard_similarity("a", "b")
        ).collect()
    )
    assert containment == (
        1,
        pytest.approx(0.5, abs=0.08),
        0,
        pytest.approx(0.015, abs=0.004),
        None,
        None,
    )
    assert jaccard[0] == containment[3] and jaccard[4:] == (None, 0)


def test_short_texts_match_iff_their_words_are_equal(table):
    texts = [
        None,
        " ",
        "a b",
        "a\tb",
        "b a",
        *(make_unique_text(seed, 1 + seed % 5) for seed in range(40)),
    ]
    pairs_df = table(
        [(left, right) for left in texts for right in texts], "a string, b string"
    )
    for left, right, containment in pairs_df.select(
        "*", sketches.fingerprint_containment(*map(sketches.fingerprint, "ab"))
    ).collect():
        assert containment == (words_of(left) == words_of(right))


def test_fingerprint_containment_is_exact_at_scale_one(table):
    texts = [
        text
        for _, text in make_repetitive_documents(1, 25, ["a ", "b ", "c\n"], 30)
        if text
    ]
    pairs_df = table(
        [(left, right) for left in texts for right in texts], "a string, b string"
    )
    fingerprints = (sketches.fingerprint(name, scale=1) for name in "ab")
    for left, right, containment in pairs_df.select(
        "*", sketches.fingerprint_containment(*fingerprints)
    ).collect():
        assert containment == len(shingles(left) & shingles(right)) / len(
            shingles(left)
        )


def test_sketches_merge_by_union(table):
    words = make_unique_text(1, 600).split()
    halves = [" ".join(words[:304]), " ".join(words[300:])]
    texts_df = table([(*halves, " ".join(words))], "a string, b string, c string")
    sketches_df = texts_df.select(
        *(sketches.compute_sketch(name).alias(name) for name in "abc")
    )
    merged, expected = sketches_df.select(sketches.merge("a", "b"), "c").first()
    hashes_df = sketches.merge_document_sketches(
        table([("x", half) for half in halves * 2], "site string, text string"),
        ["site"],
    )
    assert merged == expected == sorted(row.shingle_hash for row in hashes_df.collect())


def test_containment_in_a_corpus(table, clashing, assert_passed_through):
    result_df = sketches.with_corpus_containment(
        clashing, table([(make_unique_text(2, 400),), (None,)], "text string")
    )
    containment = dict(result_df.select("doc_id", F.round("contained", 1)).collect())
    assert (containment[13], containment[14], containment[20], containment[7]) == (
        1,
        1,
        0,
        None,
    )
    assert_passed_through(result_df, "contained")
