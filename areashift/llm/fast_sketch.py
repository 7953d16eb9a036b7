"""Fast similarity sketches of a text's word shingles (Dahlgaard, Knudsen and Thorup, 2017).

A sketch has ``t`` bins, each of which keeps its minimum value. In each round, every shingle is hashed into one bin
with a value greater than any from earlier rounds. A sketch is complete as soon as all its bins are filled. After
``t`` rounds, round ``t + j`` assigns all shingles to bin ``j``, so even a single shingle fills every bin.

This takes about ``n + t log t`` hashes instead of ``n * t``. The probability that two sketches match in a bin equals
the Jaccard similarity of their sets, and the number of matches obeys the same Chernoff bounds as independent samples.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, greatest, lit, zip_with

from areashift.functions.sql import ColumnOrName
from areashift.llm import arrays

MAX_BINS = 1 << 14
_EMPTY_BIN = np.iinfo(np.int64).max
# Number of low bits of a bin value that hold the hash. The higher bits hold the round number.
_VALUE_BITS = 40


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingles of each text in a batch, stored contiguously by text. ASCII letters are lowercased.

    Two shingles have the same value in ``ids`` if and only if they are equal. ``starts`` are indices into ``words``.
    """

    words: arrays.TokenizedTexts
    width: int
    owners: np.ndarray
    starts: np.ndarray
    ids: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        words = arrays.TokenizedTexts(pc.ascii_lower(texts))
        starts, ends = words.shingles(width)
        ids = words.ids[starts].astype(np.int64)
        for step in range(1, width):
            next_ids = np.where(
                starts + step < ends,
                words.ids.take(starts + step, mode="clip"),
                len(words),
            )
            ids = arrays.factorize(ids * (len(words) + 1) + next_ids)
        text_indices = words.owners[starts]
        # Codes are assigned in order of first appearance, so each new (text, shingle) pair raises the running maximum.
        running_max = np.maximum.accumulate(
            arrays.factorize(text_indices * len(words) + ids)
        )
        distinct_idx, _ = arrays.run_bounds(running_max)
        return cls(
            words,
            width,
            text_indices[distinct_idx],
            starts[distinct_idx],
            ids[distinct_idx],
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.bincount(self.owners, minlength=len(self.words.counts))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each shingle, stable across tasks."""
        word_hashes = self.words.hashes()
        text_ends = self.words.bounds[1:][self.owners]
        hashes = np.zeros(len(self.starts), np.uint64)
        for step in range(self.width):
            positions = self.starts + step
            hashes = arrays.hash_pairs(
                hashes,
                word_hashes.take(positions, mode="clip") * (positions < text_ends),
            )
        return hashes


def fill_bins(
    hashes: np.ndarray, sizes: np.ndarray, num_bins: int, seed: int = 0
) -> np.ndarray:
    """Return one sketch of ``num_bins`` values per set, given the concatenated hashes and the size of each set.

    Later rounds never overwrite earlier ones, so incomplete sketches can be processed several rounds at a time.
    """
    if not 1 <= num_bins <= MAX_BINS:
        raise ValueError(f"a sketch has 1 to {MAX_BINS} bins")
    sketches = np.full((len(sizes), num_bins), _EMPTY_BIN)
    offsets = arrays.lengths_to_offsets(sizes)
    round_keys = arrays.hash_pairs(
        np.full(2 * num_bins, seed, np.uint64),
        np.arange(1, 2 * num_bins + 1, dtype=np.uint64),
    )
    pending, rounds_done = np.flatnonzero(sizes), 0
    while len(pending):
        rounds = np.arange(
            rounds_done, min(rounds_done + 1 + rounds_done // 3, 2 * num_bins)
        )[:, np.newaxis]
        round_hashes = arrays.mix64(
            hashes[arrays.concat_ranges(offsets[pending], sizes[pending])]
            ^ round_keys[rounds]
        )
        bin_idx = np.where(
            rounds < num_bins,
            ((round_hashes >> 32) * num_bins >> 32).view(np.int64),
            rounds - num_bins,
        )
        values = rounds << _VALUE_BITS | (round_hashes & (1 << _VALUE_BITS) - 1).view(
            np.int64
        )
        np.minimum.at(
            sketches.ravel(),
            (np.repeat(pending * num_bins, sizes[pending]) + bin_idx).ravel(),
            values.ravel(),
        )
        pending = pending[sketches[pending].max(axis=1) == _EMPTY_BIN]
        rounds_done = rounds_done + len(rounds)
    return sketches


def compute_sketch(
    text_col: str = "text", num_bins: int = 252, shingle_words: int = 5, seed: int = 0
) -> Column:
    """Return the similarity sketch of each full text.

    A text shorter than ``shingle_words`` is treated as one shingle. A text with no words yields an empty array.
    """

    def sketch_batch(texts: pa.Array) -> pa.Array:
        sets = ShingleSets.of(texts, shingle_words)
        has_words = sets.sizes > 0
        return arrays.make_list_array(
            fill_bins(sets.hashes(), sets.sizes[has_words], num_bins, seed).ravel(),
            has_words * num_bins,
        )

    return arrays.batched_text_udf(sketch_batch, "array<long>")(
        col(text_col).cast("string")
    )


def estimate_jaccard(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the fraction of matching bins, an unbiased Jaccard similarity estimate, or 0 if either sketch is empty."""
    matches = F.filter(
        zip_with(left, right, lambda x, y: x == y), lambda is_match: is_match
    )
    return array_size(matches) / greatest(array_size(left), lit(1))


def underestimate_bound(jaccard: float, estimate: float, num_bins: int) -> float:
    """Return the Chernoff bound on the probability that ``jaccard`` is underestimated as ``estimate`` or less."""
    ratio = estimate / jaccard
    return (math.exp(ratio - 1) / ratio**ratio) ** (num_bins * jaccard)
