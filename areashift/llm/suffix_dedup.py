"""Deduplicate byte substrings using a suffix array built by a distributed merge sort.

1. Each window of ``min_bytes`` selects the suffix starting at its minimizer. That suffix represents all windows
   that select it: it is truncated where they end and stores their preceding bytes (left context) as ``lead``.
2. Suffixes whose first bytes are unique in the corpus cannot match, so they are dropped before the exchange.
3. Each block sorts its remaining suffixes into front-coded runs.
4. ``run_exchange`` range-partitions the runs, level by level. A loser tree merges each range's slices into its
   part of the suffix array and longest common prefix (LCP) array, which identify the duplicate windows.

Minimizer sampling is lossless because equal windows select equal suffixes, and all matches compare actual bytes.
The sort follows Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020).
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from areashift.llm import arrays, repeats
from areashift.llm.repeats import (
    SPAN_SCHEMA,
    SPANS_TYPE,
    Anchors,
    TaskLimits,
    TextSegments,
)
from areashift.llm.run_exchange import (
    SAMPLES_FIELD,
    SUFFIXES_FIELD,
    exchange_runs,
    merge_run_slices,
)
from areashift.llm.sorted_runs import compute_lcp_array
from areashift.llm.tables import join_document_results, compute_num_partitions

SAMPLES_PER_RANGE = 256

_RUN_SCHEMA = f"crowded boolean, {SAMPLES_FIELD}, {SUFFIXES_FIELD}, settled array<struct<{SPAN_SCHEMA}>>"
_BLOCK_BYTES_PER_SUFFIX = 64
_SCAN_WINDOWS = 1 << 15


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 100, limits: TaskLimits = TaskLimits()
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that also starts earlier in the corpus.

    Adds or replaces ``removed``, the maximal removed spans of the UTF-8 text, and ``kept``, the remaining bytes.
    Matches may overlap, never cross document boundaries, and are evaluated against the original input.
    Null text is treated as empty. All rows are preserved: null ids sort last, and duplicate rows count as one
    document and get the same result. Texts are searched in full regardless of length.
    """
    docs_with_spans = with_repeated_byte_spans(docs, min_bytes, limits)
    remove_spans_udf = arrays.batched_text_udf(
        _remove_spans, f"removed {SPANS_TYPE}, kept binary"
    )
    result = docs_with_spans.withColumn(
        "removed", remove_spans_udf(col("text").cast("string"), "removed")
    )
    return result.withColumns(
        {"kept": col("removed.kept"), "removed": col("removed.removed")}
    )


def with_repeated_byte_spans(
    docs: DataFrame, min_bytes: int = 100, limits: TaskLimits = TaskLimits()
) -> DataFrame:
    """Add only the ``removed`` column of possibly overlapping spans; null for documents with no repeats."""
    return join_document_results(
        docs,
        repeats.collect_spans_by_document(find_repeated_spans(docs, min_bytes, limits)),
    )


def remaining_text(text: str = "text", removed: str = "removed") -> Column:
    """Return the text without its ``removed`` spans. Partially removed characters are dropped entirely."""

    def decode_remaining(texts: pa.Array, spans: pa.ListArray) -> pa.Array:
        chunks_per_text = _iter_remaining_chunks(
            texts, *repeats.merge_span_lists(spans, arrays.byte_lengths(texts))
        )
        return pa.array(
            [
                "".join(chunk.decode(errors="ignore") for chunk in chunks)
                for chunks in chunks_per_text
            ],
            pa.string(),
        )

    return arrays.batched_text_udf(decode_remaining, "string")(
        col(text).cast("string"), removed
    )


def find_repeated_spans(
    docs: DataFrame, min_bytes: int = 100, limits: TaskLimits = TaskLimits()
) -> DataFrame:
    """Return possibly overlapping spans whose union covers exactly the substrings with an earlier occurrence."""
    if min_bytes < 2:
        raise ValueError("a repeat has at least two bytes")
    suffixes_per_run = compute_num_partitions(
        limits.block_bytes, _BLOCK_BYTES_PER_SUFFIX
    )
    sample_step = compute_num_partitions(suffixes_per_run, SAMPLES_PER_RANGE)
    schema = to_arrow_schema(StructType.fromDDL(_RUN_SCHEMA))

    def find_anchors(rows: pa.Table) -> tuple[_ByteSegments, Anchors]:
        texts = _ByteSegments(rows, min_bytes)
        return texts, texts.minimizers()

    def sort_block(
        block_id: int, texts: _ByteSegments, anchors: Anchors, hot_mask: np.ndarray
    ) -> pa.Table:
        runs = _build_sorted_runs(
            texts,
            anchors,
            hot_mask,
            suffixes_per_run,
            slice(block_id % sample_step, None, sample_step),
        )
        return pa.concat_tables(
            [schema.empty_table(), *runs], promote_options="default"
        )

    segments, blocks = repeats.partition_segments(
        docs, partial(_ByteSegments, window=min_bytes), limits
    )
    runs = repeats.process_shared_anchors(
        segments, blocks, find_anchors, sort_block, _RUN_SCHEMA, limits
    )
    run_slices = exchange_runs(runs, suffixes_per_run // sample_step, limits.fan_out)
    merged = run_slices.groupBy("range", "task").applyInArrow(
        lambda rows: _merge_range(rows, min_bytes), SPAN_SCHEMA
    )
    return merged.unionByName(runs.select(inline("settled")))


def _anchor_length(window: int) -> int:
    """Return how many leading bytes of a suffix are contained in every window that selects it."""
    return max(window // 3, 1)


class _ByteSegments(TextSegments):
    def __init__(self, rows: pa.Table, window: int) -> None:
        self.data, bounds = arrays.flatten_bytes(rows["text"].combine_chunks())
        super().__init__(rows, bounds, window)

    def content(self, starts: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
        return pa.array(arrays.slice_bytes(self.data, starts, ends), pa.binary())

    def minimizers(self) -> Anchors:
        """Select each window's leftmost position with the lowest hash of up to eight bytes, among those where an anchor fits."""
        anchor_length = _anchor_length(self.window)
        num_candidates = self.window - anchor_length + 1
        num_windows = max(len(self.data) - self.window + 1, 0)
        ngrams = arrays.uint64_windows(self.data)
        minimizer_positions = np.empty(num_windows, np.uint32)
        for start in range(0, num_windows, _SCAN_WINDOWS):
            stop = min(start + _SCAN_WINDOWS, num_windows) + num_candidates - 1
            ngram_hashes = (
                ngrams[start:stop] << max(64 - 8 * anchor_length, 0)
            ) * 0x9E3779B97F4A7C15
            minima = _sliding_minimum(
                ngram_hashes >> 32 << 32 | np.arange(start, stop, dtype=np.uint64),
                num_candidates,
            )
            minimizer_positions[start : start + len(minima)] = minima.astype(np.uint32)
        first_windows, last_windows = arrays.run_bounds(minimizer_positions)
        positions = minimizer_positions[first_windows].astype(np.int64)
        anchor_hashes = np.zeros(len(positions), np.uint64)
        for offset in range(0, anchor_length, 8):
            anchor_hashes = arrays.hash_pairs(
                anchor_hashes,
                ngrams[positions + offset] << max(64 - 8 * (anchor_length - offset), 0),
            )
        return self.clip(Anchors(anchor_hashes, positions, first_windows, last_windows))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


class _Sorted(NamedTuple):
    """Sorted suffixes of one block, with their bytes (``strings``) and left contexts (``leads``)."""

    suffixes: Anchors
    strings: np.ndarray
    leads: np.ndarray

    @classmethod
    def of(cls, texts: _ByteSegments, suffixes: Anchors) -> "_Sorted":
        strings = texts.content(suffixes.places, suffixes.last + texts.window)
        sort_keys = pa.record_batch(
            {"string": strings, "lead": texts.content(suffixes.first, suffixes.places)}
        )
        order = pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        ).to_numpy()
        return cls(
            suffixes,
            *(column.to_numpy(zero_copy_only=False) for column in sort_keys.columns),
        ).take(order)

    def take(self, selection: np.ndarray) -> "_Sorted":
        return _Sorted(
            self.suffixes.take(selection),
            self.strings[selection],
            self.leads[selection],
        )

    def intervals(self) -> np.ndarray:
        """Assign an id to each interval in which the LCP spans the whole suffix and the left contexts also match."""
        lengths = np.fromiter(map(len, self.strings), np.int32, len(self.strings))
        is_interval_start = compute_lcp_array(self.strings) < lengths
        is_interval_start[1:] |= self.leads[1:] != self.leads[:-1]
        return np.cumsum(is_interval_start) - 1


def _build_sorted_runs(
    texts: _ByteSegments,
    anchors: Anchors,
    hot_mask: np.ndarray,
    suffixes_per_run: int,
    sample_slice: slice,
) -> list[pa.Table]:
    """Build a block's sorted runs. Hot suffixes are deduplicated within each run so only the earliest is shuffled."""
    rows = []

    def deduplicate(suffixes: Anchors) -> _Sorted:
        sorted_suffixes = _Sorted.of(texts, suffixes)
        is_duplicate = repeats.has_earlier_occurrence(
            sorted_suffixes.intervals(), texts.order(sorted_suffixes.suffixes.places)
        )
        duplicates = sorted_suffixes.suffixes.take(is_duplicate)
        rows.append(
            _to_single_row_table(
                settled=arrays.make_struct_array(
                    **texts.locate(*texts.cover(duplicates.first, duplicates.last))
                )
            )
        )
        return sorted_suffixes.take(~is_duplicate)

    def encode_run(sorted_suffixes: _Sorted, is_hot: bool) -> pa.Table:
        suffixes, strings, left_contexts = sorted_suffixes
        lcp = compute_lcp_array(strings)
        locations = texts.locate(suffixes.places, suffixes.places)
        del locations["end"]
        front_coded = arrays.make_struct_array(
            shared=lcp,
            tail=texts.content(suffixes.places + lcp, suffixes.last + texts.window),
            lead=pa.array(left_contexts, pa.binary()),
            **locations,
        )
        # A splitter must not separate suffixes that may contain equal windows.
        sample_length = texts.window if is_hot else _anchor_length(texts.window)
        samples = arrays.make_struct_array(
            sample=pa.array(
                [string[:sample_length] for string in strings[sample_slice]],
                pa.binary(),
            ),
            **{name: values[sample_slice] for name, values in locations.items()},
        )
        return _to_single_row_table(
            samples=samples, suffixes=front_coded
        ).append_column("crowded", [[is_hot]])

    regular_anchors = anchors.take(~hot_mask)
    hot_anchors = anchors.take(hot_mask)
    for start in range(0, len(regular_anchors.names), suffixes_per_run):
        rows.append(
            encode_run(
                _Sorted.of(
                    texts, regular_anchors.take(slice(start, start + suffixes_per_run))
                ),
                False,
            )
        )
    for start in range(0, len(hot_anchors.names), suffixes_per_run):
        distinct = deduplicate(
            hot_anchors.take(slice(start, start + suffixes_per_run))
        ).suffixes
        for batch_slice in arrays.iter_batch_slices(
            distinct.window_counts(), suffixes_per_run
        ):
            rows.append(
                encode_run(
                    deduplicate(distinct.take(batch_slice).one_per_window()), True
                )
            )
    return rows


def _to_single_row_table(**columns: pa.Array) -> pa.Table:
    return pa.table(
        {
            name: arrays.make_list_array(values, [len(values)])
            for name, values in columns.items()
        }
    )


def _merge_range(run_slices: pa.Table, window: int) -> pa.Table:
    """Merge one range and return, per suffix, the span of its windows that have an earlier occurrence."""
    runs = run_slices["suffixes"].combine_chunks()
    prefix_lengths, tails, *fields = runs.flatten().flatten()
    order, lcp = merge_run_slices(runs)
    lengths = (prefix_lengths.to_numpy() + arrays.byte_lengths(tails))[order]
    left_contexts, ids, tiebreakers, starts = (
        field.to_numpy(zero_copy_only=False)[order] for field in fields
    )
    min_offsets, max_offsets = _find_repeat_offsets(
        lcp,
        lengths,
        left_contexts,
        repeats.corpus_order_keys(ids, tiebreakers, starts),
        window,
    )
    spans = pa.table(
        {
            "_id": ids,
            "_tie": tiebreakers,
            "start": starts - max_offsets,
            "end": starts - min_offsets + window,
        }
    )
    return spans.filter(max_offsets >= 0)


def _find_repeat_offsets(
    lcp: np.ndarray,
    lengths: np.ndarray,
    left_contexts: np.ndarray,
    order: np.ndarray,
    window: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum byte offset at which a repeated window starts before each suffix; -1 if none.

    Two windows at the same offset are equal if their suffixes fall in the same LCP interval and their preceding
    bytes match. The latter is also an LCP interval check once the left contexts are reversed and sorted.
    """
    reversed_contexts = pa.array(
        [context[::-1] for context in left_contexts], pa.binary()
    )
    context_order = pc.sort_indices(reversed_contexts).to_numpy()
    context_lcp = compute_lcp_array(
        reversed_contexts.to_numpy(zero_copy_only=False)[context_order]
    )
    context_ranks = np.argsort(context_order)
    context_lengths = arrays.byte_lengths(reversed_contexts)
    min_offsets, max_offsets = np.full((2, len(order)), -1)
    for offset in range(context_lengths.max() + 1):
        candidates = np.flatnonzero(
            (offset <= context_lengths) & (window - offset <= lengths)
        )
        suffix_groups = np.cumsum(lcp < window - offset)[candidates]
        context_groups = np.cumsum(context_lcp < offset)[context_ranks[candidates]]
        duplicates = candidates[
            repeats.has_earlier_occurrence(
                arrays.factorize(suffix_groups << 32 | context_groups),
                order[candidates],
            )
        ]
        min_offsets[duplicates[max_offsets[duplicates] < 0]] = offset
        max_offsets[duplicates] = offset
    return min_offsets, max_offsets


def _iter_remaining_chunks(
    texts: pa.Array, text_indices: np.ndarray, spans: pa.StructArray
) -> Iterator[list[bytes]]:
    """Yield, for each text, the byte chunks before, between and after its maximal spans."""
    data, bounds = arrays.flatten_bytes(texts)
    starts, ends = (
        endpoints.to_numpy() + bounds[text_indices] for endpoints in spans.flatten()
    )
    chunks = arrays.slice_bytes(
        data, np.sort(np.r_[bounds[:-1], ends]), np.sort(np.r_[starts, bounds[1:]])
    )
    chunk_offsets = arrays.lengths_to_offsets(
        np.bincount(text_indices, minlength=len(texts)) + 1
    ).tolist()
    return (chunks[start:stop] for start, stop in zip(chunk_offsets, chunk_offsets[1:]))


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    text_indices, merged = repeats.merge_span_lists(spans, arrays.byte_lengths(texts))
    return arrays.make_struct_array(
        removed=arrays.make_list_array(
            merged, np.bincount(text_indices, minlength=len(texts))
        ),
        kept=pa.array(
            [
                b"".join(chunks)
                for chunks in _iter_remaining_chunks(texts, text_indices, merged)
            ],
            pa.binary(),
        ),
    )
