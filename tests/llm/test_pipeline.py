"""Tests that each corpus pipeline stage correctly processes the previous stage's output."""

from collections import Counter

import pytest

import corpus_pipeline
from areashift.llm import queries
from areashift.llm.tables import stored
from tests.expected import assert_same_rows
from tests.llm import brute_force
from tests.llm.brute_force import words_of


def test_chained_stages_match_brute_force(spark, sample_corpus):
    docs_df = queries.read_documents(spark, sample_corpus.folder)
    input_dtypes, stage_outputs = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = stored(stage(spark, docs_df, sample_corpus.folder))
        stage_outputs.append(docs_df.collect())
    filtered, near_deduped, span_deduped, mixed, packed = stage_outputs

    metrics = (
        (row, brute_force.compute_quality_metrics(row[1])) for row in sample_corpus.rows
    )
    assert_same_rows(
        filtered,
        [
            row
            for row, (num_words, *_, num_repeated) in metrics
            if num_words >= max(50, 2 * num_repeated)
        ],
    )

    fingerprints = {row: brute_force.compute_simhash(row.text) for row in filtered}
    clusters = brute_force.linked_groups(fingerprints.values())
    assert_same_rows(
        near_deduped,
        [
            min(row for row, simhash in fingerprints.items() if simhash in cluster)
            for cluster in clusters
        ],
    )

    span_results = brute_force.remove_repeated_spans(
        near_deduped, brute_force.bytes_of, 100
    )
    texts = [
        (doc_id, bytes(kept_bytes).decode(errors="ignore"))
        for doc_id, _, _, kept_bytes in span_results
    ]
    assert_same_rows(
        [row[:2] for row in span_deduped], [row for row in texts if words_of(row[1])]
    )

    source_sizes, sampled_sizes = (
        Counter(row.source for row in rows for _ in words_of(row.text))
        for rows in (span_deduped, mixed)
    )
    assert sampled_sizes == {
        source: round(target)
        for source, target in brute_force.mix_targets(source_sizes).items()
    }
    text_by_id = dict(texts)
    assert all(
        row.text in text_by_id[row.doc_id] and row.n_chars == len(row.text)
        for row in span_deduped + mixed
    )

    encodings = queries.load_packing_encoder(spark).tokenizer.encode_batch(
        [row.text for row in mixed]
    )
    expected = [
        (row.doc_id, len(encoding) + 1) for row, encoding in zip(mixed, encodings)
    ]
    assert_same_rows(
        [(piece.doc_id, piece.doc_tokens) for piece in packed if piece.start == 0],
        expected,
    )
    assert sum(piece.length for piece in packed) == sum(
        num_tokens for _, num_tokens in expected
    )
    assert_same_rows(corpus_pipeline.run(spark, sample_corpus.folder), packed)


def test_empty_corpus_produces_no_sequences(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus.folder).collect() == []


def passing_the_rules(docs):
    metrics = ((doc, brute_force.compute_quality_metrics(doc[1])) for doc in docs)
    return [
        doc
        for doc, (num_words, *_, num_repeated) in metrics
        if num_words >= max(50, 2 * num_repeated)
    ]


def first_of_near_copies(docs):
    fingerprints = {
        doc: brute_force.compute_simhash(doc[1])
        for doc in sorted(docs, key=lambda doc: (doc[0] is None, doc[0]))
    }
    return [
        next(doc for doc in fingerprints if fingerprints[doc] in cluster)
        for cluster in brute_force.linked_groups(fingerprints.values())
    ]


def without_repeated_passages(docs):
    for (_, text), (doc_id, _, spans, kept_bytes) in zip(
        docs, brute_force.remove_repeated_spans(docs, brute_force.bytes_of, 100)
    ):
        if not spans:
            yield doc_id, text
        elif words_of(remaining_text := bytes(kept_bytes).decode(errors="ignore")):
            yield doc_id, remaining_text


REFERENCE_BY_STAGE = {
    "quality_rules": passing_the_rules,
    "simhash_near_dedup": first_of_near_copies,
    "suffix_array_dedup": without_repeated_passages,
}


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_case_rows_and_extra_columns(
    spark, clashing, odd_corpus, assert_passed_through, name
):
    result_df = dict(corpus_pipeline.STAGES)[name](spark, clashing, odd_corpus.folder)
    if name == "packing":
        assert result_df.filter("start = 0").count() == clashing.count()
    else:
        assert result_df.dtypes == clashing.dtypes
        assert_passed_through(result_df)
    if name == "mix_sources":
        source_sizes = Counter(
            source for _, text, _, source, _ in odd_corpus.rows for _ in words_of(text)
        )
        sampled_sizes = Counter(
            row.source
            for row in result_df.select("source", "text").collect()
            for _ in words_of(row.text)
        )
        assert sampled_sizes == pytest.approx(
            brute_force.mix_targets(source_sizes), abs=0.5
        )
    elif name in REFERENCE_BY_STAGE:
        expected = REFERENCE_BY_STAGE[name]([row[:2] for row in odd_corpus.rows])
        assert_same_rows(result_df.select("doc_id", "text"), list(expected))
