"""FracMinHash document sketches, which keep the shingle hashes in a fixed fraction of the range (Irber et al., 2022).

Sketch size grows with document length, and every document samples the same shingles. This supports containment
queries (such as finding a paragraph in a book), merging by set union, and downsampling to a coarser scale.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_size,
    array_union,
    coalesce,
    col,
    explode,
    lit,
    lower,
    lpad,
    sort_array,
    transform,
    try_divide,
)

from areashift.functions.sql import ColumnOrName, aliased_exprs
from areashift.llm import arrays
from areashift.llm.tables import DOC_KEY, join_document_results, select_with_doc_key
from areashift.operators.joins import lookup

_HASH_RANGE = 2**63


def compute_sketch(
    text: str = "text", scale: int = 8, shingle_words: int = 5
) -> Column:
    """Return a text's sorted, distinct word shingle hashes that fall in the lowest ``1 / scale`` of the hash range.

    A text shorter than ``shingle_words`` is a single shingle. Null texts and texts without words have an empty sketch,
    and very short texts may too. Long texts are not truncated. The sketch depends only on the words in its own row.
    """
    return _build_sketch_column(
        text, _max_hash_for_scale(scale), shingle_words, mark_unsampled=False
    )


def fingerprint(text: str = "text", scale: int = 8, shingle_words: int = 5) -> Column:
    """Like ``compute_sketch``, but fall back to one negative hash of all the words if no shingle is sampled.

    Only a text without words has an empty fingerprint, and unsampled texts match only if their words are identical.
    """
    return _build_sketch_column(
        text, _max_hash_for_scale(scale), shingle_words, mark_unsampled=True
    )


def fingerprint_containment(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return the ``containment`` of two fingerprints; a text without words matches only other texts without words."""
    return coalesce(containment(part, whole), (array_size(whole) == 0).cast("double"))


def downsample_sketch(hashes: ColumnOrName, scale: int) -> Column:
    """Downsample a sketch to a larger ``scale``, as if it had been computed at that scale."""
    return F.filter(hashes, lambda value: value <= _max_hash_for_scale(scale))


def merge(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the sorted union of two sketches, which is the sketch of both texts' shingles."""
    return sort_array(array_union(left, right))


def containment(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Estimate the fraction of the shingles of ``part`` that occur in ``whole``; null if ``part`` is empty."""
    return try_divide(array_size(array_intersect(part, whole)), array_size(part))


def jaccard_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Estimate the Jaccard similarity; null if both sketches are empty, since there is nothing to compare."""
    return try_divide(
        array_size(array_intersect(left, right)), array_size(array_union(left, right))
    )


def sketch_to_hex(hashes: ColumnOrName) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return lower(
        array_join(transform(hashes, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def merge_document_sketches(
    docs: DataFrame, by: Sequence[str] = (), scale: int = 8, shingle_words: int = 5
) -> DataFrame:
    """Merge the sketches of each document group, returning one row per ``shingle_hash`` so groups can be any size."""
    return docs.select(
        *by, explode(compute_sketch("text", scale, shingle_words)).alias("shingle_hash")
    ).distinct()


def with_corpus_containment(
    docs: DataFrame, corpus: DataFrame, scale: int = 8, shingle_words: int = 5
) -> DataFrame:
    """Add ``contained``: the estimated fraction of each document's shingles that occur anywhere in ``corpus``.

    The value is null for an empty sketch. An existing column of that name is replaced. Null and duplicate ids
    do not affect the result.
    """
    corpus_hashes = merge_document_sketches(
        corpus, (), scale, shingle_words
    ).withColumn("known", lit(1.0))
    doc_hashes = lookup(
        merge_document_sketches(
            select_with_doc_key(docs, "text"), DOC_KEY, scale, shingle_words
        ),
        corpus_hashes,
        ["shingle_hash"],
    )
    return join_document_results(
        docs,
        doc_hashes.groupBy(*DOC_KEY).agg(
            *aliased_exprs(contained="avg(coalesce(known, 0))")
        ),
    )


def _build_sketch_column(
    text: str, max_hash: int, shingle_words: int, mark_unsampled: bool
) -> Column:
    def compute_sketches(texts: pa.Array) -> pa.Array:
        words = arrays.TokenizedTexts(texts)
        starts, ends = words.shingles(shingle_words)
        word_hashes = words.hashes()
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(shingle_words):
            in_bounds = starts + offset < ends
            hashes = arrays.hash_pairs(
                hashes, word_hashes[np.minimum(starts + offset, ends - 1)] * in_bounds
            )
        hashes = (hashes >> 1).astype(np.int64)
        text_indices = words.owners[starts[hashes <= max_hash]]
        hashes = hashes[hashes <= max_hash]
        if mark_unsampled:
            unsampled = np.setdiff1d(np.flatnonzero(words.counts), text_indices)
            text_indices = np.append(text_indices, unsampled)
            hashes = np.append(hashes, _hash_full_texts(words, word_hashes, unsampled))
        order = np.lexsort((hashes, text_indices))
        distinct_indices = order[
            np.union1d(
                arrays.run_bounds(hashes[order])[0],
                arrays.run_bounds(text_indices[order])[0],
            )
        ]
        return arrays.make_list_array(
            hashes[distinct_indices],
            np.bincount(text_indices[distinct_indices], minlength=len(texts)),
        )

    return arrays.batched_text_udf(compute_sketches, "array<long>")(
        col(text).cast("string")
    )


def _hash_full_texts(
    words: arrays.TokenizedTexts, word_hashes: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return a negative hash of the full word sequence of each text in ``text_indices``."""
    word_counts = words.counts[text_indices]
    positions = arrays.concat_ranges(np.zeros_like(word_counts), word_counts).astype(
        np.uint64
    )
    positional_hashes = arrays.hash_pairs(
        word_hashes[arrays.concat_ranges(words.bounds[text_indices], word_counts)],
        positions,
    )
    return (
        np.add.reduceat(positional_hashes, arrays.lengths_to_offsets(word_counts)[:-1])
        | 1 << 63
    ).view(np.int64)


def _max_hash_for_scale(scale: int) -> int:
    if scale < 1:
        raise ValueError("the scale is at least 1")
    return _HASH_RANGE // scale - 1
