"""Tests that sequence packing preserves every document's token IDs, fills sequences and balances training steps."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from areashift.llm import queries, tokenization
from areashift.llm.packing import (
    PackingConfig,
    plan_packing,
    assemble_sequences,
    pack_documents,
)
from tests.expected import assert_same_rows
from tests.llm.made_up import make_edge_case_documents, make_unique_text


@pytest.fixture(scope="module")
def encoder(spark):
    return queries.load_packing_encoder(spark)


def encode_token_ids(encoder, text):
    return [*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def assert_contiguous_length(pieces):
    """Assert that the ``(start, length)`` pieces are non-empty and contiguous from 0, and return their total length."""
    end = 0
    for start, length in sorted(pieces):
        assert start == end and length > 0
        end += length
    return end


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 150), max_size=80))
def test_packs_all_tokens_with_at_most_one_underfilled_sequence(lengths):
    rows = list(
        plan_packing(lengths, PackingConfig(tiers=(4, 16, 64), ranks=2, max_padding=1))
    )
    rows_by_doc = group_rows(rows, lambda row: row[1])
    assert [
        assert_contiguous_length((row[2], row[0]) for row in rows_by_doc[i])
        for i in range(len(lengths))
    ] == lengths
    sequences = group_rows(rows, lambda row: (row[3], row[5]))
    paddings = [
        (tier, tier - assert_contiguous_length((row[4], row[0]) for row in pieces))
        for (_, tier), pieces in sequences.items()
    ]
    assert (
        all(padding >= 0 for _, padding in paddings)
        and sum(padding > (tier == 64) for tier, padding in paddings) <= 1
    )


def test_short_documents_fill_longer_tiers_and_steps_are_balanced():
    rng, config = random.Random(0), PackingConfig()
    lengths = [int(rng.lognormvariate(4.5, 1.2)) + 1 for _ in range(20_000)]
    rows = list(plan_packing(lengths, config))
    assert {row[5] for row in rows} == set(config.tiers)
    assert any(row[5] == 2048 and lengths[row[1]] <= 128 for row in rows)
    assert len(rows) < 1.1 * len(lengths)

    steps = list(group_rows(rows, lambda row: row[6]).values())[:-1]
    assert all(len({row[5] for row in step}) == 1 for step in steps)
    assert all(
        len({row[3] for row in step}) == config.step_size(step[0][5]) for step in steps
    )
    rank_costs = [
        np.bincount([row[7] for row in step], [row[0] ** 2 for row in step])
        for step in steps
    ]
    assert sum(costs.max() for costs in rank_costs) < 1.03 * sum(
        costs.mean() for costs in rank_costs
    )


def test_cached_word_encoding_matches_full_text_tokenization(encoder, monkeypatch):
    texts = [row[1] for row in make_edge_case_documents()]
    texts += [
        "e ́ ΟΔΟΣ Σ it 's a<|endoftext|>b İ\x85x 12 3",
        "a~ ~ ~~",
        "it's... e.g., é! x?'d 1.",
    ]
    expected = [encode_token_ids(encoder, text)[:-1] for text in texts]
    for cache_bytes in (0, 1 << 30):
        monkeypatch.setattr(tokenization, "MAX_REMEMBERED_BYTES", cache_bytes)
        word_encoder = tokenization.WordEncoder(encoder.definition)
        word_encoder.encode(pa.array(texts[:8]))
        token_ids, counts = word_encoder.encode(pa.array(texts))
        assert [
            ids.tolist() for ids in np.split(token_ids, np.cumsum(counts)[:-1])
        ] == expected


def test_query_packs_every_token_exactly_once(spark, corpus, encoder):
    pieces = queries.packed_sequences(spark, corpus.folder).collect()
    token_ids = {
        row[0]: np.array(encode_token_ids(encoder, row[1]), "<u4")
        for row in corpus.rows
    }
    coverage = {doc_id: np.zeros(len(ids)) for doc_id, ids in token_ids.items()}
    for piece in pieces:
        span = slice(piece.start, piece.start + piece.length)
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(token_ids[piece.doc_id][span]),
            len(token_ids[piece.doc_id]),
        )
        coverage[piece.doc_id][span] += 1
    assert all(
        (coverage[doc_id] == num_rows).all()
        for doc_id, num_rows in Counter(row[0] for row in corpus.rows).items()
    )

    sequences = group_rows(pieces, lambda piece: (piece.sequence_id, piece.tier))
    paddings = [
        tier - assert_contiguous_length((p.offset, p.length) for p in seq_pieces)
        for (_, tier), seq_pieces in sequences.items()
    ]
    assert min(paddings, default=0) >= 0 and sum(paddings) < 2048 + 0.002 * sum(
        piece.length for piece in pieces
    )


def test_documents_round_trip_regardless_of_partitioning(clashing, encoder):
    config = PackingConfig(tiers=(32, 128), ranks=2, pool_bytes=60_000)
    packed_df = pack_documents(clashing, encoder, 1, config)
    pieces = packed_df.orderBy("start").collect()
    assert_same_rows(
        pack_documents(clashing.repartition(7), encoder, 1, config), pieces
    )

    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, pad_id=0).collect()
    }
    assert all(
        row.input_ids[sum(row.lengths) :] == [0] * (row.tier - sum(row.lengths))
        for row in sequences.values()
    )
    restored = [
        (
            doc_id,
            [
                token
                for p in doc_pieces
                for token in sequences[p.sequence_id].input_ids[
                    p.offset : p.offset + p.length
                ]
            ],
        )
        for (doc_id, _), doc_pieces in group_rows(
            pieces, lambda piece: (piece.doc_id, piece.row_id)
        ).items()
    ]
    assert_same_rows(
        restored,
        [
            (row[0], encode_token_ids(encoder, row[1]))
            for row in make_edge_case_documents()
        ],
    )


def test_duplicate_rows_are_packed_in_bounded_partitions(table, encoder):
    docs_df = table([(1, make_unique_text(0, 30))] * 200, "doc_id long, text string")
    pieces = pack_documents(
        docs_df, encoder, 1, PackingConfig(pool_bytes=2000)
    ).collect()
    partition_sizes = Counter(
        row_id >> 32 for row_id in {piece.row_id for piece in pieces}
    )
    assert partition_sizes.total() == 200 and max(partition_sizes.values()) <= 20
