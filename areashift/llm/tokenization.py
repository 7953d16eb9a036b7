"""Tokenizers that are broadcast to executors as a vocabulary definition and initialized once per Python worker."""

import json
import os
import pickle
import re
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from areashift.errors import InputError
from areashift.llm import arrays
from areashift.sources import files

MAX_VOCABULARY_CHARS = 64 << 20
MAX_REMEMBERED_BYTES = 48 << 20
_BYTES_PER_CALL = 1 << 15
_WORDS_PER_LINE = 100
_SEPARATOR = "~"
_TRAILING_PUNCTUATION_PATTERN = r"([A-Za-z])([!#$%&()*+,./:;?-]+)$"

# Pre-tokenization pattern that a byte-level BPE tokenizer applies before merging.
_BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_LONG_RUN_CHARS = 2000
_LONG_RUN_PATTERN = re.compile(rf"\S{{{_LONG_RUN_CHARS}}}|\s{{{_LONG_RUN_CHARS}}}")


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the local ``TOKENIZER_DIR``."""
    if folder is None and "TOKENIZER_DIR" not in os.environ:
        raise InputError("set TOKENIZER_DIR to the folder with the vocabulary files")
    return (
        f"{folder or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"
    )


def read_vocabulary(spark: SparkSession, path: str) -> str:
    """Read a tokenizer definition in the ``tokenizers`` JSON format and check that it is small enough to broadcast."""
    definition = json.dumps(
        files.read_json(spark, path) | {"truncation": None, "padding": None}
    )
    if len(definition) > MAX_VOCABULARY_CHARS:
        raise InputError(f"{path} is too large for a vocabulary")
    return definition


class _PickleByValue:
    """Wrapper that unpickles as the wrapped object, even where this package is not installed."""

    def __init__(self, content: object) -> None:
        self.pickled = cloudpickle.dumps(content)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)


class TextEncoder:
    """Encode whole texts into token ids with any tokenizer."""

    def __init__(self, definition: str) -> None:
        self.definition = definition

    def broadcast(self, spark: SparkSession) -> Broadcast:
        """Broadcast a fresh copy of this encoder, which each Python worker reuses across tasks."""
        return spark.sparkContext.broadcast(_PickleByValue(type(self)(self.definition)))

    @cached_property
    def tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(self.definition)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        ids, counts = [np.empty(0, np.uint32)], []
        for batch_slice in arrays.iter_batch_slices(
            arrays.byte_lengths(texts), _BYTES_PER_CALL
        ):
            encodings = self.tokenizer.encode_batch_fast(
                arrays.strings(texts[batch_slice]), add_special_tokens=False
            )
            ids_per_text = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(ids_per_text), np.uint32))
            counts += map(len, ids_per_text)
        return np.concatenate(ids), np.array(counts, np.int64)


class WordEncoder(TextEncoder):
    """Produce the same ids as ``TextEncoder`` several times faster, for tokenizers that encode words independently.

    The tokenizer must drop whitespace, never merge across it, and never merge a letter with trailing punctuation.
    Words are encoded on a cache miss. The ids of the first words seen, which include the frequent ones, are cached
    up to ``MAX_REMEMBERED_BYTES``.
    """

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        self._known = (
            pa.array([], pa.large_binary()),
            np.empty(0, np.uint32),
            np.empty(0, np.int32),
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        batch_slices = arrays.iter_batch_slices(
            arrays.byte_lengths(texts), 4 * arrays.SLICE_BYTES
        )
        ids, counts = zip(
            *(
                self._encode_words(arrays.TokenizedTexts(texts[batch_slice]))
                for batch_slice in batch_slices
            )
        )
        # Arrow's allocator would otherwise retain the hash tables' memory for the lifetime of the worker.
        pa.default_memory_pool().release_unused()
        return np.concatenate(ids), np.concatenate(counts)

    def _encode_words(
        self, words: arrays.TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray]:
        punctuation_split = pc.replace_substring_regex(
            words.encoded.dictionary, _TRAILING_PUNCTUATION_PATTERN, r"\1 \2"
        )
        ids, counts = self._recall(arrays.TokenizedTexts(punctuation_split))
        return _gather_token_ids(words, ids, arrays.lengths_to_offsets(counts), counts)

    def _recall(self, words: arrays.TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        cached_words, ids, counts = self._known
        distinct_words = words.encoded.dictionary
        hit_indices = pc.index_in(cached_words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[hit_indices.drop_null().to_numpy()] = np.flatnonzero(
            hit_indices.is_valid()
        )
        miss_indices = np.flatnonzero(cache_indices < 0)
        cache_indices[miss_indices] = len(cached_words) + np.arange(len(miss_indices))

        new_ids, new_counts = self._encode_new(distinct_words.take(miss_indices))
        cached_words = pa.concat_arrays(
            [cached_words, distinct_words.take(miss_indices)]
        )
        ids = np.concatenate([ids, new_ids])
        counts = np.concatenate([counts, new_counts], dtype=np.int32)
        if cached_words.nbytes + ids.nbytes + counts.nbytes <= MAX_REMEMBERED_BYTES:
            self._known = (cached_words, ids, counts)
        return _gather_token_ids(
            words,
            ids,
            arrays.lengths_to_offsets(counts)[cache_indices],
            counts[cache_indices],
        )

    def _encode_new(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode uncached words in separator-delimited batches to amortize the tokenizer's per-text overhead.

        If the words in a batch produce the separator's id themselves, that batch is encoded word by word.
        """
        separator_ids = self.tokenizer.encode(_SEPARATOR, add_special_tokens=False).ids
        word_strings, results = arrays.strings(words), [super().encode(words[:0])]
        for start in range(0, len(words), _WORDS_PER_LINE):
            batch = word_strings[start : start + _WORDS_PER_LINE]
            text = f" {_SEPARATOR} ".join([*batch, ""])
            ids = np.array(
                self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                    0
                ].ids,
                np.uint32,
            )
            separator_positions = (
                np.flatnonzero(ids == separator_ids) if len(separator_ids) == 1 else []
            )
            if len(separator_positions) == len(batch):
                results.append(
                    (
                        np.delete(ids, separator_positions),
                        np.diff(separator_positions, prepend=-1) - 1,
                    )
                )
            else:
                results.append(super().encode(words[start : start + len(batch)]))
        return tuple(map(np.concatenate, zip(*results)))


def _gather_token_ids(
    words: arrays.TokenizedTexts,
    ids: np.ndarray,
    starts: np.ndarray,
    counts: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return the concatenated token ids and per-text counts, given each distinct word's start and count in ``ids``."""
    lengths = counts[words.ids]
    return ids[arrays.concat_ranges(starts[words.ids], lengths)], words.per_text(
        lengths
    )


class OffsetEncoder(TextEncoder):
    """Compute token character offsets for a byte-level BPE tokenizer. Special tokens are treated as plain text."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        has_supported_options = pre_tokenizer.get("use_regex", True) and not (
            pre_tokenizer.get("add_prefix_space") or config["normalizer"]
        )
        if pre_tokenizer.get("type") != "ByteLevel" or not has_supported_options:
            raise InputError(
                "offsets need a byte-level BPE tokenizer that leaves the text as it is"
            )
        super().__init__(json.dumps(config | {"added_tokens": []}))

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        """Map token bytes to ranks. The file stores printable bytes as is and the rest as code points from 256 up."""
        printable_bytes = [byte for byte in range(33, 256) if chr(byte).isprintable()]
        remapped_bytes = [byte for byte in range(256) if byte not in printable_bytes]
        byte_decoder = dict(enumerate(remapped_bytes, 256))
        vocabulary = json.loads(self.definition)["model"]["vocab"]
        return {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in vocabulary.items()
        }

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks",
            pat_str=_BYTE_LEVEL_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        lengths = np.zeros(max(self._ranks.values()) + 1, np.int64)
        lengths[list(self._ranks.values())] = list(map(len, self._ranks))
        return lengths

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's half-open span in code points. Tokens that split a character share its span."""
        # tiktoken is faster but takes quadratic time on very long unbroken runs; both libraries return the same ids.
        if any(
            _LONG_RUN_PATTERN.match(text, start)
            for start in range(0, len(text), _LONG_RUN_CHARS)
        ):
            ids = np.array(
                self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                    0
                ].ids
            )
        else:
            ids = self._merger.encode_to_numpy(text, disallowed_special=())
        byte_offsets = arrays.lengths_to_offsets(self._token_bytes[ids])
        cumulative_chars = np.cumsum(
            np.frombuffer(text.encode(), np.uint8) >> 6 != 0b10
        )
        return (
            cumulative_chars[byte_offsets[:-1]] - 1,
            cumulative_chars[byte_offsets[1:] - 1],
        )
