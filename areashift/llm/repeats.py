"""Shared utilities for finding repeated byte and word windows.

Texts are split into overlapping *segments* and hash-partitioned into *blocks* of a few megabytes. Each window
selects an *anchor* within itself based only on its content, so identical windows select identical anchors. A window
whose anchor is unique in the corpus therefore has no duplicate, and counting anchors rules out most of the corpus.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from areashift.llm.arrays import (
    byte_lengths,
    factorize,
    merge_spans,
    lengths_to_offsets,
    concat_ranges,
    iter_batch_slices,
    make_struct_array,
)
from areashift.llm.tables import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    repartition_round_robin,
    select_with_doc_key,
    compute_num_partitions,
    stored,
    total_text_bytes,
)

SPAN_SCHEMA = f"{DOC_KEY_SCHEMA}, start long, end long"
SPANS_TYPE = "array<struct<start long, end long>>"


@dataclass(frozen=True)
class TaskLimits:
    """Limits on how much data a task holds at once. They do not affect results.

    An anchor with more than ``crowd`` occurrences is a hot key (flagged ``crowded``). Its windows are shuffled
    individually by their full content, so a phrase found in a third of all documents does not skew a single task.
    Each merge sort level splits a run into at most ``fan_out`` parts.
    """

    block_bytes: int = 4 << 20
    stretch_windows: int = 1 << 16
    crowd: int = 4096
    fan_out: int = 256


class Anchors(NamedTuple):
    """Anchor occurrences, each with its hash, its position, and the first and last window that select it."""

    names: np.ndarray
    places: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> "Anchors":
        return Anchors(*(values[indexer] for values in self))

    def window_counts(self) -> np.ndarray:
        return self.last - self.first + 1

    def one_per_window(self) -> "Anchors":
        """Explode into one anchor per window, positioned at the window's start."""
        starts = concat_ranges(self.first, self.window_counts())
        return Anchors(
            np.repeat(self.names, self.window_counts()), starts, starts, starts
        )


class TextSegments:
    """Concatenated segments, so that a single index addresses a byte or word in any of them."""

    def __init__(self, rows: pa.Table, bounds: np.ndarray, window: int) -> None:
        self.ids, self.ties, self.starts = (
            rows[name].to_numpy() for name in [*DOC_KEY, "start"]
        )
        self.bounds = bounds
        self.window = window

    def content(self, starts: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
        raise NotImplementedError

    def owners(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def clip(self, anchors: Anchors) -> Anchors:
        """Drop windows that cross a segment boundary."""
        segment_indices = self.owners(anchors.places)
        first = np.maximum(anchors.first, self.bounds[segment_indices])
        last = np.minimum(anchors.last, self.bounds[segment_indices + 1] - self.window)
        return anchors._replace(first=first, last=last).take(first <= last)

    def locate(self, starts: np.ndarray, ends: np.ndarray) -> dict[str, np.ndarray]:
        """Convert ranges to document-relative spans with the columns of ``SPAN_SCHEMA``."""
        segment_indices = self.owners(starts)
        shift = self.starts[segment_indices] - self.bounds[segment_indices]
        return {
            "_id": self.ids[segment_indices],
            "_tie": self.ties[segment_indices],
            "start": starts + shift,
            "end": ends + shift,
        }

    def cover(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the fewest ranges that contain exactly the given runs of windows."""
        starts, stops = merge_spans(first, last + 1)
        return starts, stops + self.window - 1

    def order(self, positions: np.ndarray) -> np.ndarray:
        return (corpus_order_keys(self.ids, self.ties, self.starts) - self.bounds[:-1])[
            self.owners(positions)
        ] + positions

    def copies(self, anchors: Anchors) -> np.ndarray:
        """Flag occurrences whose windows duplicate an earlier local occurrence and so need not be shuffled."""
        content_ids = factorize(self.content(anchors.first, anchors.last + self.window))
        return has_earlier_occurrence(content_ids, self.order(anchors.first))


def corpus_order_keys(
    ids: np.ndarray, tiebreakers: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return an integer sort key per position that orders by document, then by start."""
    _, doc_ranks = np.unique(
        _ranks(ids) * len(ids) + _ranks(tiebreakers), return_inverse=True
    )
    return (doc_ranks << 32) + starts


def _ranks(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1]


def has_earlier_occurrence(group_ids: np.ndarray, sort_keys: np.ndarray) -> np.ndarray:
    """Flag items that sort after another item in their group; ``group_ids`` are codes as returned by ``factorize``."""
    min_keys = np.full(len(group_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_keys, group_ids, sort_keys)
    return sort_keys > min_keys[group_ids]


def partition_segments(
    docs: DataFrame,
    load_segments: Callable[[pa.Table], TextSegments],
    limits: TaskLimits,
) -> tuple[DataFrame, int]:
    """Return segments that contain each window exactly once, each assigned a ``block``, and the number of blocks."""

    def split_into_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sort_keys = corpus_order_keys(
                *(batch[name].to_numpy() for name in [*DOC_KEY, "start"])
            )
            distinct_indices = np.sort(np.unique(sort_keys, return_index=True)[1])
            for batch_slice in iter_batch_slices(
                byte_lengths(batch["text"])[distinct_indices]
            ):
                texts = load_segments(
                    pa.table(batch.take(distinct_indices[batch_slice]))
                )
                window_counts = np.maximum(np.diff(texts.bounds) - texts.window + 1, 0)
                segment_counts = -(-window_counts // limits.stretch_windows)
                doc_indices = np.repeat(np.arange(len(segment_counts)), segment_counts)
                starts = (
                    texts.bounds[doc_indices]
                    + concat_ranges(np.zeros_like(segment_counts), segment_counts)
                    * limits.stretch_windows
                )
                ends = np.minimum(
                    starts + limits.stretch_windows + texts.window - 1,
                    texts.bounds[doc_indices + 1],
                )
                yield pa.record_batch(
                    texts.locate(starts, ends) | {"text": texts.content(starts, ends)}
                )

    texts = select_with_doc_key(
        docs, expr("0L AS start"), expr("binary(string(text)) AS text")
    )
    num_blocks = compute_num_partitions(total_text_bytes(texts), limits.block_bytes)
    segments = texts.mapInArrow(split_into_segments, f"{SPAN_SCHEMA}, text binary")
    return (
        segments.withColumn(
            "block", pmod(xxhash64(*DOC_KEY, "start"), lit(num_blocks))
        ),
        num_blocks,
    )


def process_shared_anchors(
    segments: DataFrame,
    num_blocks: int,
    find_anchors: Callable[[pa.Table], tuple[TextSegments, Anchors]],
    build_output: Callable[[int, TextSegments, Anchors, np.ndarray], pa.Table],
    schema: str,
    limits: TaskLimits,
) -> DataFrame:
    """Count anchors across the corpus and materialize ``build_output`` for those that occur more than once.

    ``build_output`` receives a block's id, its segments, its shared anchors and a mask of the hot ones. Counts are
    pre-aggregated to one row per block and anchor hash. Hash collisions only produce extra candidates.
    """

    def count_anchors(key: tuple, rows: pa.Table) -> pa.Table:
        anchor_hashes, counts = np.unique(
            find_anchors(rows)[1].names.view(np.int64), return_counts=True
        )
        return pa.table(
            {
                "home": pa.repeat(key[0], len(anchor_hashes)),
                "name": anchor_hashes,
                "n": counts,
            }
        )

    def process_block(key: tuple, rows: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        texts, anchors = find_anchors(rows)
        match_indices = (
            pc.index_in(anchors.names.view(np.int64), shared_anchors["name"])
            .fill_null(-1)
            .to_numpy()
        )
        is_hot = shared_anchors["crowded"].to_numpy()[match_indices[match_indices >= 0]]
        return build_output(
            key[0].as_py(), texts, anchors.take(match_indices >= 0), is_hot
        )

    segments_by_block = repartition_round_robin(segments, "block", num_blocks).groupBy(
        col("block"), col("task")
    )
    anchor_counts = segments_by_block.applyInArrow(
        count_anchors, "home long, name long, n long"
    )
    shared_anchors = (
        split_frequent_keys(anchor_counts, num_blocks, limits.crowd)
        .selectExpr("home", "name", "sum(n) OVER (PARTITION BY name, part) AS total")
        .filter("total > 1")
        .selectExpr("home", "name", f"total > {limits.crowd} AS crowded")
    )
    anchors_by_block = repartition_round_robin(
        shared_anchors, "home", num_blocks
    ).groupBy(col("home"), col("task"))
    return stored(
        segments_by_block.cogroup(anchors_by_block).applyInArrow(process_block, schema)
    )


def split_frequent_keys(
    key_counts: DataFrame, num_blocks: int, hot_threshold: int
) -> DataFrame:
    """Add a ``part`` column that spreads hot keys, given each ``home`` block's count ``n`` of a ``name``.

    Summing ``n`` by ``name`` and ``part`` identifies the same shared and hot keys as the global total would.
    Counts are first summed within salted buckets of blocks. A bucket that exceeds ``hot_threshold`` on its own does
    not need the global total, so its rows carry the subtotal and get separate parts, except for one that passes it
    on to the other buckets. Neither stage collects much more than ``sqrt(num_blocks * hot_threshold)`` rows per
    key. Up to ``hot_threshold`` blocks form a single bucket and skip the first stage.
    """
    num_salts = math.ceil(math.sqrt(num_blocks / hot_threshold))
    if num_salts == 1:
        return key_counts.withColumn("part", lit(-1))
    salted_window = f"OVER (PARTITION BY name, home % {num_salts})"
    return key_counts.selectExpr(
        "*",
        f"sum(n) {salted_window} AS subtotal",
        f"min(home) {salted_window} AS speaker",
    ).selectExpr(
        "home",
        "name",
        f"if(subtotal > {hot_threshold}, subtotal, n) AS n",
        f"if(subtotal > {hot_threshold} AND home != speaker, home, -1) AS part",
    )


def collect_spans_by_document(spans: DataFrame) -> DataFrame:
    """Collect each document's spans into a ``removed`` array, whose size is bounded by the document's window count."""
    return stored(
        spans.groupBy(*DOC_KEY).agg(expr("collect_set(struct(start, end)) AS removed"))
    )


def merge_span_lists(
    spans: pa.ListArray, doc_lengths: np.ndarray
) -> tuple[np.ndarray, pa.StructArray]:
    """Merge each document's spans into maximal spans; return their document indices and the spans, in order."""
    doc_offsets = lengths_to_offsets(doc_lengths + 1)
    shift = np.repeat(
        doc_offsets[:-1], pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    starts, ends = merge_spans(
        *(bound.to_numpy() + shift for bound in spans.flatten().flatten())
    )
    doc_indices = np.searchsorted(doc_offsets, starts, "right") - 1
    return doc_indices, make_struct_array(
        start=starts - doc_offsets[doc_indices], end=ends - doc_offsets[doc_indices]
    )
