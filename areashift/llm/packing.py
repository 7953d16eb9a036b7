"""Pack documents into training sequences of several lengths (Yao et al., "Hierarchical Balance Packing", 2025).

Documents are shuffled into fixed-size pools, which are tokenized and packed independently. Within a pool, each
document, or its remainder after full context windows, is assigned to the shortest tier that fits it. Starting from
the longest tier, pieces are bin-packed by best fit, gaps are filled from the shorter tiers, and the sequences are
grouped into training steps with equal token counts and similar attention cost.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, collect_list, sort_array, struct

from areashift.functions.sql import aliased_exprs
from areashift.llm import arrays
from areashift.llm.tables import (
    repartition_round_robin,
    select_with_doc_key,
    compute_num_partitions,
    total_text_bytes,
)
from areashift.llm.tokenization import TextEncoder

PIECE_SCHEMA = (
    "doc_id long, row_id long, start long, length long, doc_tokens long, token_ids binary, "
    "sequence_id long, offset long, tier long, step_id long, rank long"
)


@dataclass(frozen=True)
class PackingConfig:
    """Context lengths, number of data-parallel ranks per step, and pool size.

    In each step, every rank gets sequences of a single tier that add up to the longest context length. Shorter tiers
    are filled exactly so that they can be stacked. The longest tier may leave up to ``max_padding`` tokens of padding
    to avoid splitting a document.
    """

    tiers: tuple[int, ...] = (128, 512, 2048)
    ranks: int = 8
    max_padding: int = 4
    pool_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        if list(self.tiers) != sorted(set(self.tiers)) or any(
            self.tiers[-1] % tier for tier in self.tiers
        ):
            raise ValueError("the tiers must ascend and divide the longest")

    def step_size(self, tier: int) -> int:
        return self.ranks * self.tiers[-1] // tier


class Piece(NamedTuple):
    length: int
    document: int
    start: int

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        return self._replace(length=length), Piece(
            self.length - length, self.document, self.start + length
        )


def pack_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    end_id: int,
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Return one row per document piece, with its placement and its ``token_ids`` as little-endian 32-bit integers.

    Each document is encoded as its token ids followed by ``end_id``; a null or empty text yields only ``end_id``, and
    a long one is split. Each token belongs to exactly one piece. Every row is packed, even with a null or duplicate
    ``doc_id``, and ``row_id`` identifies the rows. Other columns are ignored. The result does not depend on the
    input partitioning.
    """
    broadcast_encoder = encoder.broadcast(docs.sparkSession)
    texts = select_with_doc_key(
        docs, *aliased_exprs(doc_id="bigint(doc_id)", text="coalesce(string(text), '')")
    )
    num_pools = compute_num_partitions(total_text_bytes(texts), config.pool_bytes)

    def pack_pool(key: tuple, rows: pa.Table) -> pa.Table:
        pool, overflow, _ = (scalar.as_py() for scalar in key)
        rows = rows.sort_by([("_id", "ascending"), ("_tie", "ascending")])
        ids, counts = broadcast_encoder.value.encode(rows["text"].combine_chunks())
        ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4", copy=False)
        counts = counts + 1
        length, row, start, sequence, offset, tier, step, rank = np.array(
            list(plan_packing(counts.tolist(), config))
        ).T
        token_start = arrays.lengths_to_offsets(counts)[row] + start
        token_ids = pa.array(
            arrays.slice_bytes(
                ids.tobytes(), 4 * token_start, 4 * (token_start + length)
            ),
            pa.binary(),
        )
        base_id = (overflow * num_pools + pool) << 32
        doc_columns = {
            "doc_id": rows["doc_id"].take(row),
            "row_id": base_id + row,
            "start": start,
            "length": length,
        }
        placement_columns = {
            "sequence_id": base_id + sequence,
            "offset": offset,
            "tier": tier,
            "step_id": base_id + step,
            "rank": rank,
        }
        return pa.table(
            doc_columns
            | {"doc_tokens": counts[row], "token_ids": token_ids}
            | placement_columns
        )

    # Duplicate rows hash to the same pool and can skew it, so an oversized pool is packed in several parts.
    running_bytes_expr = "sum(octet_length(text) + 64) OVER (PARTITION BY pool, task ORDER BY _id, _tie ROWS UNBOUNDED PRECEDING)"
    return (
        repartition_round_robin(
            texts.selectExpr("*", f"pmod(_tie, {num_pools}) AS pool"), "pool", num_pools
        )
        .selectExpr(
            "*", f"{running_bytes_expr} DIV {2 * config.pool_bytes} AS overflow"
        )
        .groupBy("pool", "overflow", "task")
        .applyInArrow(pack_pool, PIECE_SCHEMA)
    )


def assemble_sequences(pieces: DataFrame, pad_id: int) -> DataFrame:
    """Return one row per sequence, with ``input_ids`` padded to its tier and piece ``lengths`` for attention masking."""

    @arrow_udf("array<int>")
    def unpack_token_ids(packed: pa.Array) -> pa.Array:
        data, offsets = arrays.flatten_bytes(packed)
        return arrays.make_list_array(np.frombuffer(data, "<i4"), np.diff(offsets) // 4)

    parts = sort_array(
        collect_list(
            struct("offset", "length", unpack_token_ids("token_ids").alias("ids"))
        )
    )
    group_keys = ["sequence_id", "tier", "step_id", "rank"]
    padded_ids_expr = (
        f"concat(flatten(parts.ids), array_repeat({pad_id}, int(tier - used)))"
    )
    sequences = pieces.groupBy(*group_keys).agg(
        parts.alias("parts"), F.sum("length").alias("used")
    )
    return sequences.select(
        *group_keys, *aliased_exprs(input_ids=padded_ids_expr, lengths="parts.length")
    )


def plan_packing(
    lengths: list[int], config: PackingConfig
) -> Iterator[tuple[int, ...]]:
    """Given document lengths, yield the fields of each ``Piece`` followed by its sequence, offset, tier, step and rank."""
    sequence_id = 0
    for step, (tier, sequences) in enumerate(_iter_steps(lengths, config)):
        for index, sequence in enumerate(sequences):
            # Assign sequences by descending cost in snake order to balance the load across ranks.
            round_index, position = divmod(index, config.ranks)
            rank = config.ranks - 1 - position if round_index % 2 else position
            offset = 0
            for piece in sequence:
                yield *piece, sequence_id, offset, tier, step, rank
                offset += piece.length
            sequence_id += 1


def _iter_steps(
    lengths: list[int], config: PackingConfig
) -> Iterator[tuple[int, list[list[Piece]]]]:
    longest_tier = config.tiers[-1]
    unassigned = sorted(
        Piece(min(longest_tier, length - start), document, start)
        for document, length in enumerate(lengths)
        for start in range(0, length, longest_tier)
    )
    for tier, shorter_tier in reversed(list(zip(config.tiers, [0, *config.tiers]))):
        step_size = config.step_size(tier)
        sequences = _pack_tier(
            unassigned,
            tier,
            shorter_tier,
            step_size,
            config.max_padding if tier == longest_tier else 0,
        )
        sequences.sort(key=lambda sequence: -sum(piece.length**2 for piece in sequence))
        for step_start in range(0, len(sequences), step_size):
            yield tier, sequences[step_start : step_start + step_size]


def _pack_tier(
    unassigned: list[Piece],
    tier: int,
    shorter_tier: int,
    step_size: int,
    max_padding: int,
) -> list[list[Piece]]:
    """Remove and pack this tier's pieces from the sorted ``unassigned`` list, plus shorter ones to fill its steps."""
    sequences, gaps = [], []
    while unassigned and unassigned[-1].length > shorter_tier:
        piece = unassigned.pop()
        best_fit = bisect_left(gaps, (piece.length,))
        gap, index = (
            gaps.pop(best_fit) if best_fit < len(gaps) else (tier, len(sequences))
        )
        if index == len(sequences):
            sequences.append([])
        sequences[index].append(piece)
        insort(gaps, (gap - piece.length, index))
    sequences = [sequences[index] for _, index in gaps] + [
        [] for _ in range(-len(gaps) % step_size)
    ]

    # Fill the largest gaps with whole pieces first. Close the remaining gaps by splitting a short piece and,
    # once no unassigned pieces are left, by taking pieces from the emptiest sequences.
    for sequence in reversed(sequences):
        _fill_sequence(sequence, unassigned, tier)
        sequence.sort()
    packed = []
    while sequences:
        packed.append(sequence := sequences.pop(0))
        for donor in chain([unassigned], reversed(sequences)):
            gap = _fill_sequence(sequence, donor, tier)
            if donor and gap > max_padding:
                head, donor[0] = donor[0].cut(gap)
                sequence.append(head)
            if donor:
                break
    return [sequence for sequence in packed if sequence]


def _fill_sequence(sequence: list[Piece], candidates: list[Piece], tier: int) -> int:
    """Move the largest pieces that fit from the sorted ``candidates`` to ``sequence``, and return the remaining gap."""
    gap = tier - sum(piece.length for piece in sequence)
    while num_fitting := bisect_left(candidates, (gap + 1,)):
        sequence.append(candidates.pop(num_fitting - 1))
        gap -= sequence[-1].length
    return gap
