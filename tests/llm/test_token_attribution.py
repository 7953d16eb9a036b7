"""Tests comparing per-section token counts with a character-level reference based on the tokenizer's offsets."""

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from areashift.errors import InputError
from areashift.llm import queries
from areashift.llm.token_attribution import (
    ATTRIBUTION_RULES,
    SECTIONS_TYPE,
    attribute_tokens,
    concat_fields,
    paragraph_sections,
)
from areashift.llm.tokenization import (
    OffsetEncoder,
    get_vocabulary_path,
    read_vocabulary,
)
from tests.expected import assert_same_rows
from tests.llm.made_up import make_unique_text


@pytest.fixture(scope="module")
def encoder(spark):
    return OffsetEncoder(
        read_vocabulary(spark, get_vocabulary_path(queries.COUNTING_VOCABULARY))
    )


def reference_token_counts(encoder, text, spans, rule):
    """Return the token total and counts by index into the disjoint ``spans``; key None counts tokens outside them."""
    span_ids = [None] * len(text)
    for index, (start, end) in enumerate(spans):
        span_ids[start:end] = [index] * (end - start)
    offsets = encoder.tokenizer.encode(text, add_special_tokens=False).offsets
    counts = Counter()
    for start, end in offsets:
        overlaps = [
            (span_id, len(list(run))) for span_id, run in groupby(span_ids[start:end])
        ]
        if rule == "shared":
            for span_id, length in overlaps:
                counts[span_id] += length / (end - start)
        else:
            counts[
                (
                    overlaps[0]
                    if rule == "start"
                    else max(overlaps, key=lambda overlap: overlap[1])
                )[0]
            ] += 1
    return len(offsets), counts


def test_query_matches_brute_force(spark, corpus, encoder):
    expected = []
    for doc_id, text in ((row[0], row[1] or "") for row in corpus.rows):
        starts = [
            offset
            for offset, (prev_char, char) in enumerate(zip("\n" + text, text))
            if prev_char == "\n" != char
        ]
        spans = list(zip(starts, [*starts[1:], len(text)]))
        total, counts = reference_token_counts(encoder, text, spans, "largest")
        rows = [
            (n, "body" if n else "lead", *span, float(counts[n]))
            for n, span in enumerate(spans)
        ] or [(None,) * 5]
        expected += [(doc_id, total, float(counts[None]), *row) for row in rows]
    assert_same_rows(
        queries.paragraph_token_counts(spark, corpus.folder).drop("crossing"), expected
    )


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_each_rule_attributes_tokens_crossing_section_boundaries(table, encoder, rule):
    rng, docs = random.Random(0), []
    for seed in range(30):
        text = f"{make_unique_text(seed, 10)} international \U0001f642 <|endoftext|> understanding"
        boundaries = sorted(rng.sample(range(len(text) + 1), 24))
        docs.append(
            (
                text,
                [
                    ("part", *span)
                    for span in rng.sample(list(zip(boundaries, boundaries[1:])), 16)
                ],
            )
        )
    result_df = attribute_tokens(
        table(docs, f"text string, parts {SECTIONS_TYPE}"), col("parts"), encoder, rule
    )
    for row in result_df.collect():
        total, counts = reference_token_counts(
            encoder, row.text, [part[1:] for part in row.parts], rule
        )
        actual = [
            row.doc_tokens,
            row.outside_tokens,
            *(section.tokens for section in row.sections),
        ]
        assert actual == pytest.approx(
            [total, counts[None], *(counts[index] for index in range(16))]
        )


def test_token_spanning_fields_is_split_proportionally(table, encoder):
    concatenated_df = concat_fields(
        table([("inter", None, "national law")], "a string, b string, c string"),
        "abc",
        separator="",
    )
    sections = (
        attribute_tokens(concatenated_df, col("sections"), encoder, "shared")
        .first()
        .sections
    )
    assert_same_rows(
        sections,
        [("a", 0, 5, 5 / 13, 1), ("b", 5, 5, 0.0, 0), ("c", 5, 17, 1 + 8 / 13, 1)],
    )


def test_malformed_sections_have_defined_counts(table, encoder):
    malformed = [
        ("late", 3, 99),
        ("early", -4, 7),
        ("inner", 1, 2),
        ("open", None, 5),
        ("backwards", 9, 2),
        None,
    ]
    docs_df = table(
        [("one two three four", malformed), ("one two", None), (None, malformed)],
        f"text string, s {SECTIONS_TYPE}",
    )
    result_df = attribute_tokens(docs_df, col("s"), encoder).select(
        "doc_tokens", "outside_tokens", "sections.tokens"
    )
    assert [tuple(row) for row in result_df.collect()] == [
        (4, 0, [2, 2, 0, 0, 0, 0]),
        (2, 2, []),
        (0, 0, [0] * 6),
    ]


@pytest.mark.parametrize("unit", ["ab", " "])
def test_long_unbroken_run_is_encoded_without_splitting(encoder, unit):
    text = f"a <|endoftext|> {unit * 200_000} end"
    starts, ends = encoder.spans(text)
    assert (
        list(zip(starts.tolist(), ends.tolist()))
        == encoder.tokenizer.encode(text).offsets
    )


def test_rejects_tokenizer_that_modifies_text(spark):
    with pytest.raises(InputError, match="byte-level"):
        OffsetEncoder(queries.load_packing_encoder(spark).definition)


def test_other_columns_pass_through(clashing, encoder, assert_passed_through):
    assert_passed_through(
        attribute_tokens(clashing, paragraph_sections(), encoder), "sections"
    )
