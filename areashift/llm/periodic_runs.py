"""Detect periodic runs of words, such as repetition loops in generated text, using an enhanced suffix array.

A run ends in a *branching square*: two equal blocks, after which the next word breaks the period. The suffixes
starting at the two blocks share a prefix of exactly one block, so they lie in different children of the LCP interval
of that depth. Each interval therefore looks up the suffixes of its smaller child, shifted by the depth, in the inverse
suffix array (Stoye and Gusfield, 2002; Abouelhoda, Kurtz and Ohlebusch, 2004). The squares are then rotated left as
far as possible, and squares of the same run are merged. Intervals are pairs of array indices; no tree is built.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, array_position, col, get

from areashift.llm import arrays
from areashift.llm.tables import unpack_row, pack_row

_RESULT_TYPES = {
    "n_words": "long",
    "runs": "array<struct<start: long, length: long, period: long>>",
    "collapsed": "binary",
}
# Limits how many lookups or comparisons are held in memory at once.
_MAX_COMPARISONS_PER_BATCH = 1 << 20


def find_runs(docs: DataFrame, min_words: int = 12) -> DataFrame:
    """Add ``n_words``, the ``runs`` in each full text, and ``collapsed``, the text with each run reduced to one period.

    A run spans at least ``min_words`` words and two periods, and cannot be extended in either direction. It has a
    ``start`` (zero-based word index), a ``length`` and its smallest ``period``. Runs may overlap or nest, and are
    sorted by start, then period. ``collapsed`` drops every word that follows the first period of a run containing it,
    and joins the remaining words with single spaces.

    A null text, or one without words, has no runs and collapses to ''. Rows are processed independently, without a
    shuffle, so ids and duplicate rows do not matter. Existing columns with these names are replaced. A text of ``n``
    words takes about ``n log n`` steps regardless of its content, and about 200 bytes of task memory per word.
    """
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _RESULT_TYPES.items()
    )
    runs_udf = arrays.batched_text_udf(
        lambda texts: _compute_runs(texts, min_words), schema
    )
    results = docs.select(
        pack_row(), runs_udf(col("text").cast("string")).alias("found")
    ).select("_row", "found.*")
    return unpack_row(
        results.withColumn("collapsed", col("collapsed").cast("string")), *_RESULT_TYPES
    )


def longest_run(runs_col: str = "runs") -> Column:
    """Return a text's longest run, taking the first on a tie, or null if it has no runs."""
    lengths = col(runs_col)["length"]
    return get(runs_col, (array_position(lengths, array_max(lengths)) - 1).cast("int"))


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and its inverse by prefix doubling. The last symbol must be unique.

    Each round sorts only the suffixes that are still tied.
    """
    suffixes = np.arange(len(symbols))
    ranks = np.empty(len(symbols), np.int64)
    tied = np.arange(len(symbols))
    keys = symbols
    depth = 1
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = suffixes[tied[order]]
        first, last = arrays.run_bounds(keys[order])
        sizes = last - first + 1
        ranks[suffixes[tied]] = np.repeat(tied[first], sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
        keys = ranks[suffixes[tied]] * len(symbols) + ranks[suffixes[tied] + depth]
        depth *= 2
    return suffixes, ranks


def build_lcp_array(
    symbols: np.ndarray, suffixes: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and its predecessor in the array; 0 for the first.

    If both suffixes are preceded by the same symbol, the value follows from the previous text position. Only the
    irreducible values need comparisons, at most ``n log n`` in total (Karkkainen, Manzini and Puglisi, 2009).
    """
    positions = np.arange(len(symbols))
    predecessors = suffixes[ranks - 1]
    irreducible = np.flatnonzero(
        (symbols[positions - 1] != symbols[predecessors - 1]) & (ranks > 0)
    )
    ends = positions.copy()
    ends[irreducible] += _longest_common_extension(
        symbols, irreducible, predecessors[irreducible], 1
    )
    return (np.maximum.accumulate(ends) - positions)[suffixes]


def _compute_runs(texts: pa.Array, min_words: int) -> pa.StructArray:
    words = arrays.TokenizedTexts(texts)
    # Give each text a disjoint alphabet and surround it with unique separators, so matches never cross texts.
    separators = words.bounds + np.arange(len(texts) + 1)
    symbols = np.empty(len(words) + len(separators), np.int64)
    symbols[separators] = -1 - np.arange(len(separators))
    symbols[np.arange(len(words)) + words.owners + 1] = (
        words.owners * len(words) + words.ids
    )

    runs = _merge_into_runs(
        symbols,
        np.concatenate([np.empty((0, 2), np.int64), *_find_branching_squares(symbols)]),
    )
    runs = runs[runs[:, 1] >= min_words]
    positions, lengths, periods = runs[np.lexsort((runs[:, 2], runs[:, 0]))].T
    text_indices = np.searchsorted(separators, positions) - 1
    starts = positions - text_indices - 1

    drop_starts, drop_ends = arrays.merge_spans(starts + periods, starts + lengths)
    keep_mask = np.ones(len(words), bool)
    keep_mask[arrays.concat_ranges(drop_starts, drop_ends - drop_starts)] = False
    remaining_words = arrays.make_list_array(
        words.values.filter(keep_mask).cast(pa.binary()), words.per_text(keep_mask)
    )
    run_structs = arrays.make_struct_array(
        start=starts - words.bounds[text_indices], length=lengths, period=periods
    )
    return arrays.make_struct_array(
        n_words=words.counts,
        runs=arrays.make_list_array(
            run_structs, np.bincount(text_indices, minlength=len(texts))
        ),
        collapsed=pc.binary_join(remaining_words, b" "),
    )


def _find_branching_squares(symbols: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the end and period of every square that the next symbol does not extend.

    An LCP interval merges its children one at a time, so each positive LCP value separates the children merged so
    far from the next one. Only the smaller of the two sides is scanned.
    """
    suffixes, ranks = build_suffix_array(symbols)
    lcp = np.append(build_lcp_array(symbols, suffixes, ranks), 0)
    splits = np.flatnonzero(lcp)
    depths = lcp[splits]
    starts = _find_previous_smaller(lcp, splits, depths)
    stops = len(symbols) - _find_previous_smaller(
        lcp[::-1], len(symbols) - splits, depths + 1
    )
    is_left_smaller = splits - starts < stops - splits
    small_start, small_stop, large_start, large_stop = np.where(
        is_left_smaller,
        [starts, splits, splits, stops],
        [splits, stops, starts, splits],
    )
    sizes = small_stop - small_start
    for batch in arrays.iter_batch_slices(sizes, _MAX_COMPARISONS_PER_BATCH):
        positions = suffixes[arrays.concat_ranges(small_start[batch], sizes[batch])]
        depth, start, stop = (
            np.repeat(values[batch], sizes[batch])
            for values in (depths, large_start, large_stop)
        )
        for shifted in (positions + depth, positions - depth):
            rank = ranks.take(shifted, mode="clip")
            matches = np.flatnonzero((start <= rank) & (rank < stop))
            yield np.column_stack(
                [
                    np.maximum(positions, shifted)[matches] + depth[matches],
                    depth[matches],
                ]
            )


def _merge_into_runs(symbols: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Return the start, length and smallest period of the runs that end in the branching ``squares``.

    Among squares with the same end, the shortest is rotated left. Longer squares that fit inside its run have a
    multiple of its period and are merged into it. The rest, a logarithmic number of runs, go to later iterations.
    """
    ends, periods = squares[np.lexsort((squares[:, 1], squares[:, 0]))].T
    runs = [np.empty((0, 3), np.int64)]
    while len(ends):
        first, last = arrays.run_bounds(ends)
        end, period = ends[first], periods[first]
        length = 2 * period + _longest_common_extension(
            symbols, end - 2 * period - 1, end - period - 1, -1
        )
        runs.append(np.column_stack([end - length, length, period]))
        exceeds_run = 2 * periods > np.repeat(length, last - first + 1)
        ends = ends[exceeds_run]
        periods = periods[exceeds_run]
    return np.concatenate(runs)


def _longest_common_extension(
    symbols: np.ndarray,
    positions_a: np.ndarray,
    positions_b: np.ndarray,
    direction: int,
) -> np.ndarray:
    """Return the match length in ``direction`` for each pair of distinct positions. Both end symbols must be unique."""
    lengths = np.zeros(len(positions_a), np.int64)
    active, width = np.flatnonzero(symbols[positions_a] == symbols[positions_b]), 1
    while len(active):
        width = max(1, min(2 * width, _MAX_COMPARISONS_PER_BATCH // len(active)))
        offsets = direction * (lengths[active, np.newaxis] + np.arange(width))
        window_a, window_b = (
            symbols.take(positions[active, np.newaxis] + offsets, mode="clip")
            for positions in (positions_a, positions_b)
        )
        num_matched = np.logical_and.accumulate(window_a == window_b, axis=1).sum(
            axis=1
        )
        lengths[active] += num_matched
        active = active[num_matched == width]
    return lengths


def _find_previous_smaller(
    values: np.ndarray, stops: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """For each stop and threshold, return the last index before the stop whose value is below the threshold.

    The first value must be below every threshold. Queries not answered by the adjacent element recurse on pairwise
    minima, so each search takes logarithmic time.
    """
    indices = stops - 1
    unresolved = np.flatnonzero(values[indices] >= thresholds)
    if len(unresolved):
        pair_indices = _find_previous_smaller(
            np.minimum(values[:-1:2], values[1::2]),
            stops[unresolved] // 2,
            thresholds[unresolved],
        )
        indices[unresolved] = 2 * pair_indices + (
            values[2 * pair_indices + 1] < thresholds[unresolved]
        )
    return indices
