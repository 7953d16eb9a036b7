"""Helpers for the NumPy and Arrow work inside tasks: texts as flat arrays of bytes or words."""

from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 1 << 20
_TYPICAL_WORD_BYTES = 32


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several consecutive pieces starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_bounds(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and the last index of each run of equal values."""
    changes = np.ones(len(values) + 1, bool)
    changes[1:-1] = values[1:] != values[:-1]
    edges = np.flatnonzero(changes)
    return edges[:-1], edges[1:] - 1


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open spans, as sorted spans that neither overlap nor touch."""
    starts, ends = np.sort(starts), np.sort(ends)
    apart = np.ones(len(starts) + 1, bool)
    apart[1:-1] = starts[1:] > ends[:-1]
    return starts[apart[:-1]], ends[apart[1:]]


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Numbers below ``len(values)`` that are equal exactly where the values are."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """A bijection of unsigned 64-bit integers that spreads every bit over all: the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ordered pair."""
    return mix64(first * 0x9E3779B97F4A7C15 + second)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def flatten_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """The texts one after the other, a null as empty, and their offsets."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(
        texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
    )
    return (
        texts.buffers()[2][offsets[0] : offsets[-1]].to_pybytes(),
        offsets - offsets[0],
    )


def strings(texts: pa.Array) -> list[str]:
    """A null as empty, and bytes that are no UTF-8 as the replacement character."""
    raw = texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    return [text.decode(errors="replace") for text in raw]


def uint64_windows(data: bytes) -> np.ndarray:
    """For every place, the next eight bytes as one integer whose highest bits are the last of them."""
    return np.ndarray(len(data), "<u8", data + bytes(7), strides=(1,))


def slice_bytes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    return [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]


def make_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def iter_batch_slices(sizes: np.ndarray, budget: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive slices of items, each within ``budget`` but for its last item."""
    firsts, _ = run_bounds(lengths_to_offsets(sizes)[:-1] // budget)
    return (
        slice(start, stop) for start, stop in pairwise([*firsts.tolist(), len(sizes)])
    )


def batched_text_udf(
    function: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """An Arrow UDF of a text column and any others that takes about a megabyte of text at a time."""

    def in_slices(*columns: pa.Array) -> pa.Array:
        parts = iter_batch_slices(byte_lengths(columns[0]))
        return pa.concat_arrays(
            [function(*(column[part] for column in columns)) for part in parts]
        )

    return arrow_udf(in_slices, result_type)


class TokenizedTexts:
    """The words of several texts in one array. A word is a run of anything but ASCII white space."""

    def __init__(self, texts: pa.Array) -> None:
        split = pc.ascii_split_whitespace(
            texts.cast(pa.large_binary()).view(pa.large_string())
        )
        filled = pc.greater(pc.binary_length(split.flatten()), 0)
        self.values = split.flatten().filter(filled).view(pa.large_binary())
        self.owners = pc.list_parent_indices(split).filter(filled).to_numpy()
        self.bounds = np.searchsorted(self.owners, np.arange(len(texts) + 1))
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.values)

    @cached_property
    def encoded(self) -> pa.DictionaryArray:
        return self.values.dictionary_encode()

    @property
    def ids(self) -> np.ndarray:
        """Numbers that are equal exactly where the words are. They mean nothing in another array."""
        return self.encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word that is the same in every task. Usual words are read eight bytes at a time."""
        data, offsets = flatten_bytes(self.values)
        chunks = uint64_windows(data)
        lengths = np.diff(offsets)
        hashes = lengths.astype(np.uint64)
        long = np.flatnonzero(lengths > _TYPICAL_WORD_BYTES)
        unread = np.flatnonzero(lengths <= _TYPICAL_WORD_BYTES)
        hashes[long] = [
            xxhash.xxh64_intdigest(word)
            for word in slice_bytes(data, offsets[long], offsets[long + 1])
        ]
        for at in range(0, _TYPICAL_WORD_BYTES, 8):
            unread = unread[lengths[unread] > at]
            surplus_bits = 8 * np.maximum(at + 8 - lengths[unread], 0).astype(np.uint64)
            hashes[unread] = hash_pairs(
                hashes[unread], chunks[offsets[unread] + at] << surplus_bits
            )
        return hashes

    @cached_property
    def spaced(self) -> tuple[bytes, np.ndarray]:
        """All words with one space after each, and their offsets."""
        nothing, space = (pa.scalar(text, pa.large_binary()) for text in (b"", b" "))
        return flatten_bytes(pc.binary_join_element_wise(self.values, nothing, space))

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Non-empty ranges of words, each joined by single spaces."""
        data, offsets = self.spaced
        return slice_bytes(data, offsets[starts], offsets[ends] - 1)

    def window_starts(self, width: int) -> np.ndarray:
        """The first word of every ``width`` consecutive words of one text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The start and end of every window; a text with too few words, but not none, is one shingle."""
        starts = concat_ranges(
            self.bounds[:-1], np.maximum(self.counts - width + 1, self.counts > 0)
        )
        return starts, np.minimum(starts + width, self.bounds[1:][self.owners[starts]])

    def in_repeated_window(self, width: int) -> np.ndarray:
        """Whether each word lies in a window that its own text holds twice or more."""
        starts = self.window_starts(width)
        window = self.owners[starts]
        for step in range(width):
            window = factorize(window * len(self) + self.ids[starts + step])
            again = np.bincount(window)[window] > 1
            starts, window = starts[again], window[again]
        covered = np.zeros(len(self), bool)
        for step in range(width):
            covered[starts + step] = True
        return covered

    def per_text(self, amounts: np.ndarray) -> np.ndarray:
        """The sum of an integer per word, for each text."""
        return np.diff(lengths_to_offsets(amounts)[self.bounds])
