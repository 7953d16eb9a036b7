"""Remove repeated word sequences using recompression (Jeż, "Recompression", 2016).

Each round replaces every run of one symbol with a new symbol, then does the same for every left-right pair.
A symbol's name is a hash of its parts and its side is one bit of that hash, so all tasks derive the same names
without a shared dictionary, and identical passages get the same symbols except at their boundaries.

After each round, every window is anchored at its longest interior symbol. From the second round on, when chance
matches are rare, Spark counts these anchors across the corpus. Only windows with a shared anchor enter the next
round, which resumes from their symbols. The symbols of the whole corpus would be larger than its text, so the
first count recomputes them instead of storing them. Finally, candidate windows are shuffled by symbol and
verified word by word.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from areashift.functions.sql import aliased_exprs
from areashift.llm import arrays, repeats
from areashift.llm.arrays import TokenizedTexts
from areashift.llm.repeats import (
    SPAN_SCHEMA,
    SPANS_TYPE,
    Anchors,
    TaskLimits,
    TextSegments,
)
from areashift.llm.tables import (
    DOC_KEY,
    join_document_results,
    repartition_round_robin,
    compute_num_partitions,
    total_text_bytes,
)
from areashift.operators.joins import broadcast_if_small, lookup
from areashift.runtime import materialize

# Storage format of a segment's symbols and anchors between rounds. Positions are relative to its first word.
_SYMBOL_RECORD = np.dtype([("name", "<u8"), ("signature", "<u8"), ("places", "<i4", 4)])
_ANCHOR_RECORD = np.dtype([("name", "<u8"), ("windows", "<i4")])
_WORD_INDEX_SENTINEL = 1 << 30
_FIRST_COUNTED_ROUND = 2


class Symbols(NamedTuple):
    """A sequence of symbols, each with the word range it covers and the wider context that determines it.

    Any text with the same words from ``context_starts`` to ``context_ends`` has the same symbol there. A signature
    hashes a symbol together with the neighbours inspected to form it, so chance matches are rare.
    """

    names: np.ndarray
    signatures: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    context_starts: np.ndarray
    context_ends: np.ndarray

    @classmethod
    def of_words(cls, word_hashes: np.ndarray) -> "Symbols":
        positions = np.arange(len(word_hashes), dtype=np.int32)
        return cls(
            word_hashes, word_hashes, positions, positions + 1, positions, positions + 1
        )

    def take(self, indexer: np.ndarray | slice) -> "Symbols":
        return Symbols(*(values[indexer] for values in self))

    def recompress(self, number: int) -> "Symbols":
        """Apply recompression round ``number`` (1-based) and return the resulting sequence."""
        return self.name_runs().name_pairs(side_bit=(number - 1) % 64)

    def name_runs(self) -> "Symbols":
        first, last = arrays.run_bounds(self.names)
        return self._group(
            first, last, (last - first).astype(np.uint64), first - 1, last + 1
        )

    def name_pairs(self, side_bit: int) -> "Symbols":
        is_left = (self.names >> side_bit & 1).astype(bool)
        boundaries = np.flatnonzero(~(np.r_[False, is_left] & np.r_[~is_left, False]))
        first, last = boundaries[:-1], boundaries[1:] - 1
        # Pairing inspects the successor of a left symbol and the predecessor of a right one, so both count as context.
        return self._group(
            first, last, self.names[last], first - ~is_left[first], last + is_left[last]
        )

    def interior(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each word range, return the range of symbols whose context it contains. Context bounds are sorted."""
        first = np.searchsorted(self.context_starts, starts)
        return first, np.maximum(
            np.searchsorted(self.context_ends, ends, "right"), first
        )

    def _group(
        self,
        first: np.ndarray,
        last: np.ndarray,
        tail_keys: np.ndarray,
        context_first: np.ndarray,
        context_last: np.ndarray,
    ) -> "Symbols":
        """Merge each group into one symbol, hashed from its first symbol and tail key, given its context symbols."""
        names = self.names[first]
        merged_indices = np.flatnonzero(last > first)
        names[merged_indices] = arrays.hash_pairs(
            names[merged_indices], tail_keys[merged_indices]
        )
        padded_signatures = np.pad(self.signatures, 1)
        signatures = arrays.hash_pairs(
            arrays.hash_pairs(padded_signatures[context_first + 1], names),
            padded_signatures[context_last + 1],
        )
        context_starts = np.pad(self.context_starts, (1, 0), constant_values=-1)[
            context_first + 1
        ]
        context_ends = np.pad(
            self.context_ends, (0, 1), constant_values=_WORD_INDEX_SENTINEL
        )[context_last]
        return Symbols(
            names,
            signatures,
            self.starts[first],
            self.ends[last],
            context_starts,
            context_ends,
        )


def remove_repeated_words(
    docs: DataFrame,
    window: int = 20,
    rounds: int = 3,
    limits: TaskLimits = TaskLimits(),
) -> DataFrame:
    """Remove every word in a sequence of ``window`` words that also starts at an earlier position in the corpus.

    Adds or replaces the columns ``n_words``, ``removed`` (the maximal removed word spans) and ``kept`` (the
    remaining words joined by single spaces). Windows may overlap, never cross documents, and are matched against
    the original input. ``rounds`` affects only performance. Null text has no words. All rows are preserved: null
    ids sort last, and duplicate rows are treated as the same document and get the same result. Long texts are
    not truncated.
    """
    docs_with_spans = join_document_results(
        docs,
        repeats.collect_spans_by_document(
            find_repeated_spans(docs, window, rounds, limits)
        ),
    )
    remove_spans_udf = arrays.batched_text_udf(
        _remove_spans, f"n_words long, removed {SPANS_TYPE}, kept string"
    )
    result = docs_with_spans.withColumn(
        "removed", remove_spans_udf(col("text").cast("string"), "removed")
    )
    return result.withColumns(
        {name: col("removed")[name] for name in ("n_words", "kept", "removed")}
    )


def find_repeated_spans(
    docs: DataFrame,
    window: int = 20,
    rounds: int = 3,
    limits: TaskLimits = TaskLimits(),
) -> DataFrame:
    """Return possibly overlapping word spans that together cover exactly the windows with an earlier occurrence."""
    if window < 2 or rounds < 1:
        raise ValueError(
            "a repeat has at least two words, and finding it takes at least one round"
        )

    def run_round(segments: DataFrame, number: int) -> DataFrame:
        def find_anchors(rows: pa.Table) -> tuple[_RoundState, Anchors]:
            state = _RoundState(rows, window, number)
            return state, state.anchors

        if number == rounds:
            build_output = _build_candidates
            extra_schema = "symbol long"
        else:
            build_output = partial(_build_next_round_segments, rounds=rounds)
            extra_schema = "block long, symbols binary, anchors binary"
        schema = f"{SPAN_SCHEMA}, text binary, {extra_schema}"
        return repeats.process_shared_anchors(
            segments, num_blocks, find_anchors, build_output, schema, limits
        )

    candidates, num_blocks = repeats.partition_segments(
        docs, partial(_WordSegments, window=window), limits
    )
    for number in range(min(_FIRST_COUNTED_ROUND, rounds), rounds + 1):
        candidates = run_round(candidates, number)

    num_buckets = compute_num_partitions(
        total_text_bytes(candidates), limits.block_bytes
    )
    candidates = _settle_frequent(candidates, limits.crowd)
    bucket_expr = f"pmod(coalesce(symbol, xxhash64(text)), {num_buckets}) AS meeting"
    verified = (
        repartition_round_robin(
            candidates.filter("text IS NOT NULL").selectExpr(
                *DOC_KEY, "start", "text", bucket_expr
            ),
            "meeting",
            num_buckets,
        )
        .groupBy("meeting", "task")
        .applyInArrow(
            lambda rows: _verify_candidates(_WordSegments(rows, window)), SPAN_SCHEMA
        )
    )
    return verified.unionByName(
        candidates.filter("text IS NULL").select(*verified.columns)
    )


class _WordSegments(TextSegments):
    def __init__(self, rows: pa.Table, window: int) -> None:
        self.words = TokenizedTexts(rows["text"].combine_chunks())
        super().__init__(rows, self.words.bounds, window)

    def content(self, starts: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
        return pa.array(self.words.phrases(starts, ends), pa.binary())

    def table(
        self, starts: np.ndarray, ends: np.ndarray, **extra_columns: pa.Array
    ) -> pa.Table:
        return pa.table(
            self.locate(starts, ends)
            | {"text": self.content(starts, ends)}
            | extra_columns
        )

    def with_longest_symbols(self, anchors: Anchors, symbols: Symbols) -> Anchors:
        """Re-anchor each window at its longest interior symbol, keeping the previous anchor if it has none."""
        windows = arrays.concat_ranges(anchors.first, anchors.window_counts())
        scores = self._best_merits(symbols)[windows]
        fallback_indices = len(symbols.names) + np.repeat(
            np.arange(len(anchors.names)), anchors.window_counts()
        )
        selected_indices = np.where(
            scores > 0, scores.astype(np.uint32), fallback_indices
        )
        first, last = arrays.run_bounds(
            selected_indices << 32 | windows - np.arange(len(windows))
        )
        anchor_hashes = np.concatenate([symbols.signatures, anchors.names])[
            selected_indices[first]
        ]
        return Anchors(anchor_hashes, windows[first], windows[first], windows[last])

    def _best_merits(self, symbols: Symbols) -> np.ndarray:
        """Return each window's top interior symbol score (bit-packed byte length, hash and index), or 0 if none."""
        offsets = arrays.lengths_to_offsets(arrays.byte_lengths(self.words.values) + 1)
        lengths = np.minimum(
            offsets[symbols.ends] - offsets[symbols.starts], 255
        ).astype(np.uint64)
        scores = (
            lengths << 56
            | symbols.names >> 40 << 32
            | np.arange(len(lengths), dtype=np.uint64)
        )
        context_widths = np.where(
            symbols.context_starts >= 0,
            symbols.context_ends - symbols.context_starts,
            0,
        )

        # Dynamic programming: the context of a range's best symbol omits its last word, omits its first, or spans it.
        best_scores = np.zeros(len(self.words) + 1, np.uint64)
        for width in range(1, self.window + 1):
            best_scores = np.maximum(best_scores[:-1], best_scores[1:])
            matching_indices = np.flatnonzero(context_widths == width)
            np.maximum.at(
                best_scores,
                symbols.context_starts[matching_indices],
                scores[matching_indices],
            )
        return best_scores


class _RoundState(_WordSegments):
    """Segments with their ``symbols`` and window ``anchors`` in round ``number``."""

    def __init__(self, rows: pa.Table, window: int, number: int) -> None:
        super().__init__(rows, window)
        self.number = number
        self.symbols, self.anchors = (
            self._from_records(rows)
            if "symbols" in rows.column_names
            else self._from_words()
        )

    def _from_words(self) -> tuple[Symbols, Anchors]:
        word_hashes = self.words.hashes()
        starts = self.words.window_starts(self.window)
        symbols = Symbols.of_words(word_hashes)
        anchors = Anchors(word_hashes[starts], starts, starts, starts)
        for number in range(1, self.number + 1):
            symbols = symbols.recompress(number)
            anchors = self.with_longest_symbols(anchors, symbols)
        return symbols, anchors

    def _from_records(self, rows: pa.Table) -> tuple[Symbols, Anchors]:
        symbols, counts = _unpack_records(rows["symbols"], _SYMBOL_RECORD)
        positions = symbols["places"].T + np.repeat(self.bounds[:-1], counts)
        anchors, _ = _unpack_records(rows["anchors"], _ANCHOR_RECORD)
        windows = self.words.window_starts(self.window)
        offsets = arrays.lengths_to_offsets(anchors["windows"])
        first = windows[offsets[:-1]]
        last = windows[offsets[1:] - 1]
        return Symbols(symbols["name"], symbols["signature"], *positions), Anchors(
            anchors["name"], first, first, last
        )


def _pack_records(
    record_dtype: np.dtype, counts: np.ndarray, **fields: np.ndarray
) -> pa.BinaryArray:
    """Serialize records into one binary value per segment, with ``counts`` records in each."""
    records = np.empty(counts.sum(), record_dtype)
    offsets = arrays.lengths_to_offsets(counts) * record_dtype.itemsize
    for name, values in fields.items():
        records[name] = values
    return pa.array(
        arrays.slice_bytes(records.tobytes(), offsets[:-1], offsets[1:]), pa.binary()
    )


def _unpack_records(
    values: pa.ChunkedArray, record_dtype: np.dtype
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    data, offsets = arrays.flatten_bytes(values.combine_chunks())
    records = np.frombuffer(data, record_dtype)
    return {name: records[name].copy() for name in record_dtype.names}, np.diff(
        offsets
    ) // record_dtype.itemsize


def _build_next_round_segments(
    block: int, level: _RoundState, shared: Anchors, crowded: np.ndarray, rounds: int
) -> pa.Table:
    """Return the segments covering the windows with a shared anchor, recompressed for the next round."""
    starts, ends = level.cover(shared.first, shared.last)
    first, stop = arrays.merge_spans(*level.symbols.interior(starts, ends))
    symbols = level.symbols.take(arrays.concat_ranges(first, stop - first)).recompress(
        level.number + 1
    )
    anchors = level.with_longest_symbols(shared, symbols)
    anchors_per_segment = np.diff(
        np.searchsorted(anchors.first, starts), append=len(anchors.first)
    )

    # The last round only counts anchors, so its symbols do not need to be stored.
    first, stop = symbols.interior(starts, ends)
    counts = stop - first if level.number + 1 < rounds else np.zeros_like(first)
    names, signatures, *positions = symbols.take(arrays.concat_ranges(first, counts))
    positions = (np.array(positions) - np.repeat(starts, counts)).T
    return level.table(
        starts,
        ends,
        block=np.full(len(starts), block),
        symbols=_pack_records(
            _SYMBOL_RECORD, counts, name=names, signature=signatures, places=positions
        ),
        anchors=_pack_records(
            _ANCHOR_RECORD,
            anchors_per_segment,
            name=anchors.names,
            windows=anchors.window_counts(),
        ),
    )


def _build_candidates(
    block: int, texts: _WordSegments, shared: Anchors, crowded: np.ndarray
) -> pa.Table:
    """Return the words around each shared ``symbol``, or individual windows with a null symbol for hot anchors.

    Duplicates with an earlier occurrence in this block are resolved locally and returned with null text.
    """

    def build_resolved_spans(duplicates: Anchors) -> pa.Table:
        return pa.table(texts.locate(*texts.cover(duplicates.first, duplicates.last)))

    is_duplicate = texts.copies(shared)
    regular_anchors = shared.take(~is_duplicate & ~crowded)
    hot_anchors = shared.take(~is_duplicate & crowded)
    tables = [
        texts.table(
            regular_anchors.first,
            regular_anchors.last + texts.window,
            symbol=regular_anchors.names.view(np.int64),
        )
    ]
    tables.append(build_resolved_spans(shared.take(is_duplicate)))
    for batch_slice in arrays.iter_batch_slices(
        hot_anchors.window_counts() * texts.window
    ):
        windows = hot_anchors.take(batch_slice).one_per_window()
        is_duplicate = texts.copies(windows)
        starts = windows.first[~is_duplicate]
        tables += [
            texts.table(starts, starts + texts.window),
            build_resolved_spans(windows.take(is_duplicate)),
        ]
    return pa.concat_tables(tables, promote_options="default")


def _settle_frequent(candidates: DataFrame, crowd: int) -> DataFrame:
    """Reduce skew by resolving hot windows that follow a sampled occurrence; about ``crowd`` of each still shuffle."""
    position_expr = "struct(_id, _tie, start)"
    sample = candidates.filter(
        f"symbol IS NULL AND text IS NOT NULL AND pmod(xxhash64({position_expr}), {crowd}) = 0"
    )
    hot_windows = materialize(
        sample.groupBy("text")
        .agg(*aliased_exprs(seen=f"min({position_expr})", n="count(*)"))
        .filter("n > 2")
    )
    if hot_windows.isEmpty():
        return candidates
    joined = lookup(candidates, broadcast_if_small(hot_windows), ["text"])
    return joined.withColumn("text", expr(f"if({position_expr} > seen, NULL, text)"))


def _verify_candidates(texts: _WordSegments) -> pa.Table:
    """Return the spans of the windows that match an earlier window word for word."""
    starts = texts.words.window_starts(texts.window)
    windows = sliding_window_view(texts.words.ids, texts.window)[starts]
    window_keys = pa.Array.from_buffers(
        pa.binary(windows[0].nbytes), len(starts), [None, pa.py_buffer(windows)]
    )
    duplicate_starts = starts[
        repeats.has_earlier_occurrence(
            arrays.factorize(window_keys), texts.order(starts)
        )
    ]
    return pa.table(texts.locate(*texts.cover(duplicate_starts, duplicate_starts)))


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    words = TokenizedTexts(texts)
    doc_indices, merged_spans = repeats.merge_span_lists(spans, words.counts)
    starts, ends = (bound.to_numpy() for bound in merged_spans.flatten())
    keep_mask = np.ones(len(words), bool)
    keep_mask[
        arrays.concat_ranges(starts + words.bounds[doc_indices], ends - starts)
    ] = False
    kept_words = arrays.make_list_array(
        words.values.filter(keep_mask).cast(pa.binary()), words.per_text(keep_mask)
    )
    return arrays.make_struct_array(
        n_words=words.counts,
        removed=arrays.make_list_array(
            merged_spans, np.bincount(doc_indices, minlength=len(texts))
        ),
        kept=pc.binary_join(kept_words, b" ").view(pa.string()),
    )
