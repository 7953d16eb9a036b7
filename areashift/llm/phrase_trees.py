"""Count all frequent phrases with a vertically partitioned suffix tree (ERA; Mansour et al., 2011).

Even when truncated to a few words, the suffix tree of a corpus is far too large for one task, so it is partitioned
by prefix. Passes over the corpus measure the memory needed by the suffixes under each prefix, and prefixes over
the budget are extended by one word until all fit. The prefixes are then bin-packed into groups. Each group builds
its subtrees independently, and a phrase's count is the sum of the leaf counts below its node.

The vocabulary is too large to enumerate, so prefixes are hashed into *slots*, the unit of sizing and routing.
Nodes above the prefixes form the *trunk*. Their counts are split across groups and summed by Spark.
If the budget is exceeded even with ``MAX_SLOTS``, the trunk grows: Spark aggregates more, and counts stay exact.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from areashift.functions.sql import literal, aliased_exprs
from areashift.llm import arrays
from areashift.llm.tables import (
    repartition_round_robin,
    compute_num_partitions,
    stored,
    total_text_bytes,
)

UNKNOWN_LANGUAGE = "und"
# Characters that split a text into segments. Phrases never cross a segment boundary.
SEGMENT_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
GROUP_BYTES = 48 << 20
# Caps the routing table, which is sent to every task, at 16 MB per word of phrase length.
MAX_SLOTS = 1 << 22

# Memory overhead per suffix word while building a subtree, excluding the word's own bytes.
_BYTES_PER_WORD = 32
_TYPICAL_WORD_BYTES = 8
_SLOTS_PER_GROUP = 8
_EXTENDED = -1
_SLICE_BYTES = 3 << 20
_DELIMITER_TRANSLATION = bytes.maketrans(
    SEGMENT_DELIMITERS, b"\n" * len(SEGMENT_DELIMITERS)
)
_BUNDLE_SCHEMA = (
    "group long, trunk_words long, langs array<string>, per_lang array<long>,"
    " words binary, lengths array<byte>, weights array<int>"
)
_NODE_COLUMNS = ["lang", "phrase", "size", "total"]


def count_phrases(
    docs: DataFrame,
    max_words: int = 4,
    min_count: int = 30,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Return, per ``lang``, each ``phrase`` of ``size`` 1 to ``max_words`` with at least ``min_count`` ``occurrences``.

    ASCII letters are lowercased. Texts are split into segments at ``SEGMENT_DELIMITERS`` and into words at spaces
    and tabs. Phrases stay within a segment, may overlap, and are joined by single spaces. Each language with at
    least one word also gets an empty-phrase row holding its total word count. ``group_bytes`` limits task memory
    and does not affect the result.

    Null text is treated as empty and a null language as 'und'. Long texts are not truncated, and duplicate rows
    are counted each time they occur. No other columns are read or returned.
    """
    if not 1 <= max_words <= 127 or min_count < 1 or group_bytes < 1:
        raise ValueError(
            "phrases have 1 to 127 words, and both the count and the budget are positive"
        )
    suffix_batches = shuffle_suffix_batches(docs, max_words, group_bytes)
    nodes = suffix_batches.groupBy("task", "group").applyInArrow(
        lambda group: pa.concat_tables(_build_subtrees(group, min_count)),
        "lang string, phrase binary, size long, total long",
    )
    counts = nodes.groupBy("lang", *aliased_exprs(phrase="string(phrase)"), "size").agg(
        *aliased_exprs(occurrences="sum(total)")
    )
    return stored(counts.filter(f"occurrences >= {min_count} OR size = 0"))


def shuffle_suffix_batches(
    docs: DataFrame, max_words: int, group_bytes: int
) -> DataFrame:
    """Batch all truncated suffixes and shuffle them by ``group``; their first ``trunk_words`` words lie in the trunk."""
    texts = docs.selectExpr(
        "string(text) AS text",
        f"coalesce(string(lang), {literal(UNKNOWN_LANGUAGE)}) AS lang",
    )
    texts = texts.withColumn("lang_hash", xxhash64("lang"))
    prefixes, trunk_bytes = _compute_partition_prefixes(texts, max_words, group_bytes)

    def build_suffix_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            suffixes.bundles(*prefixes.route(suffixes)[:2])
            for suffixes in _Suffixes.of(batches, max_words)
        )

    # A suffix that ends within the trunk is a complete leaf, so its duplicates can be salted across groups.
    num_trunk_groups = compute_num_partitions(trunk_bytes, group_bytes)
    salt_expr = "xxhash64(words, spark_partition_id())"
    group_expr = f"if(group = {_EXTENDED}, {prefixes.groups} + pmod({salt_expr}, {num_trunk_groups}), group)"
    suffix_batches = texts.mapInArrow(build_suffix_batches, _BUNDLE_SCHEMA).withColumn(
        "group", expr(group_expr)
    )
    return repartition_round_robin(
        suffix_batches, "group", prefixes.groups + num_trunk_groups
    )


class _Suffixes:
    """The suffixes of a few megabytes of text, one per word, truncated at ``max_words`` or the end of the segment."""

    def __init__(self, texts: pa.RecordBatch, max_words: int) -> None:
        data, offsets = arrays.flatten_bytes(texts["text"])
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(data.lower().translate(_DELIMITER_TRANSLATION)),
        ]
        segments = pc.split_pattern(
            pa.Array.from_buffers(pa.large_binary(), len(texts), buffers), "\n"
        )
        self.texts = texts
        self.words = arrays.TokenizedTexts(segments.flatten())
        self.rows = pc.list_parent_indices(segments).to_numpy()[self.words.owners]
        self.lengths = np.minimum(
            self.words.bounds[1:][self.words.owners] - np.arange(len(self.words)),
            max_words,
        )

    @classmethod
    def of(
        cls, batches: Iterator[pa.RecordBatch], max_words: int
    ) -> Iterator["_Suffixes"]:
        for batch in batches:
            for batch_slice in arrays.iter_batch_slices(
                arrays.byte_lengths(batch["text"]), _SLICE_BYTES
            ):
                if len((suffixes := cls(batch[batch_slice], max_words)).words):
                    yield suffixes

    def loads(self) -> np.ndarray:
        """Return the memory, in bytes, that each suffix needs in its subtree."""
        offsets = arrays.lengths_to_offsets(
            arrays.byte_lengths(self.words.values) + _BYTES_PER_WORD
        )
        return offsets[np.arange(len(self.words)) + self.lengths] - offsets[:-1]

    def bundles(self, groups: np.ndarray, trunk_words: np.ndarray) -> pa.RecordBatch:
        """Return one row per group and trunk depth with its distinct suffixes and their counts, grouped by language."""
        num_words = len(self.words)
        word_ids = self.words.ids
        leaf_ids = lang_ids = arrays.factorize(self.texts["lang"])[self.rows]
        for depth in range(self.lengths.max()):
            leaf_ids = arrays.factorize(
                leaf_ids * (num_words + 1)
                + np.where(self.lengths > depth, np.roll(word_ids, -depth), num_words)
            )
        weights = np.bincount(leaf_ids).astype(np.int32)
        starts = np.empty(len(weights), np.int64)
        starts[leaf_ids] = np.arange(num_words)

        # Keep suffixes with the same first word adjacent to improve shuffle compression.
        batch_ids = arrays.factorize(groups[starts] << 8 | trunk_words[starts])
        batch_lang_keys = batch_ids * len(self.texts) + lang_ids[starts]
        order = np.argsort(batch_lang_keys * num_words + word_ids[starts])
        starts, lengths = starts[order], self.lengths[starts[order]]
        (first, last), (lang_first, lang_last) = arrays.run_bounds(
            batch_ids[order]
        ), arrays.run_bounds(batch_lang_keys[order])
        langs_per_batch = np.bincount(batch_ids[order[lang_first]])
        return pa.record_batch(
            {
                "group": groups[starts[first]],
                "trunk_words": trunk_words[starts[first]],
                "langs": arrays.make_list_array(
                    self.texts["lang"].take(self.rows[starts[lang_first]]),
                    langs_per_batch,
                ),
                "per_lang": arrays.make_list_array(
                    lang_last - lang_first + 1, langs_per_batch
                ),
                "words": _join_word_ranges(
                    self.words, starts, lengths, np.add.reduceat(lengths, first)
                ),
                "lengths": arrays.make_list_array(
                    lengths.astype(np.int8), last - first + 1
                ),
                "weights": arrays.make_list_array(weights[order], last - first + 1),
            }
        )


@dataclass(frozen=True)
class _Prefixes:
    """Routing table with ``width`` slots per prefix length; ``routes`` maps each to a group or to ``_EXTENDED``."""

    width: int
    routes: Sequence[np.ndarray] = ()
    groups: int = 0

    def route(self, suffixes: _Suffixes) -> tuple[np.ndarray, ...]:
        """Return each suffix's group and trunk depth, then the indices and slots of those needing a longer prefix."""
        word_hashes = suffixes.words.hashes()
        prefix_hashes = (
            suffixes.texts["lang_hash"].to_numpy().view(np.uint64)[suffixes.rows]
        )
        groups = np.empty(len(word_hashes), np.int64)
        trunk_words = np.zeros(len(word_hashes), np.int64)
        pending = np.arange(len(word_hashes))
        prefix_hashes = arrays.hash_pairs(prefix_hashes, word_hashes)
        for length, routes in enumerate(self.routes, start=1):
            groups[pending] = routes[prefix_hashes % self.width]
            is_extended = groups[pending] == _EXTENDED
            trunk_words[pending[is_extended]] = length
            needs_longer_prefix = is_extended & (suffixes.lengths[pending] > length)
            pending = pending[needs_longer_prefix]
            prefix_hashes = arrays.hash_pairs(
                prefix_hashes[needs_longer_prefix], word_hashes[pending + length]
            )
        return groups, trunk_words, pending, (prefix_hashes % self.width).view(np.int64)

    def measure(self, texts: DataFrame, max_words: int) -> np.ndarray:
        """Compute the memory load of each slot at the next prefix length in one pass over the texts."""

        def sum_slot_loads(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(self.width, np.int64)
            for suffixes in _Suffixes.of(batches, max_words):
                *_, pending, slots = self.route(suffixes)
                np.add.at(totals, slots, suffixes.loads()[pending])
            yield pa.record_batch(
                {"slot": np.flatnonzero(totals), "load": totals[totals > 0]}
            )

        slot_totals = (
            texts.mapInArrow(sum_slot_loads, "slot long, load long")
            .groupBy("slot")
            .agg(*aliased_exprs(load="sum(load)"))
            .toArrow()
        )
        loads = np.zeros(self.width, np.int64)
        loads[slot_totals["slot"].to_numpy()] = slot_totals["load"].to_numpy()
        return loads

    def longer(self, loads: np.ndarray, group_bytes: int) -> "_Prefixes":
        """Add routes by bin-packing the measured slots: each group takes the largest that fit, then the smallest."""
        routes = np.full(self.width, _EXTENDED, np.int32)
        packable_slots = np.flatnonzero(loads <= group_bytes)
        packable_slots = packable_slots[np.argsort(loads[packable_slots])]
        cum_loads = arrays.lengths_to_offsets(loads[packable_slots])
        low = 0
        high = len(packable_slots)
        group = self.groups
        while low < high:
            large_start = max(
                np.searchsorted(cum_loads, cum_loads[high] - group_bytes), low
            )
            free_bytes = group_bytes - (cum_loads[high] - cum_loads[large_start])
            small_end = min(
                np.searchsorted(cum_loads, cum_loads[low] + free_bytes, "right") - 1,
                large_start,
            )
            routes[packable_slots[low:small_end]] = routes[
                packable_slots[large_start:high]
            ] = group
            low = small_end
            high = large_start
            group = group + 1
        return _Prefixes(self.width, [*self.routes, routes], group)


def _compute_partition_prefixes(
    texts: DataFrame, max_words: int, group_bytes: int
) -> tuple[_Prefixes, int]:
    """Return the prefix routing table and the memory load of the suffixes that end within the trunk."""
    estimated_bytes = (
        total_text_bytes(texts)
        * max_words
        * (1 + _BYTES_PER_WORD // _TYPICAL_WORD_BYTES)
    )
    prefixes = _Prefixes(
        min(
            _SLOTS_PER_GROUP * compute_num_partitions(estimated_bytes, group_bytes),
            MAX_SLOTS,
        )
    )
    loads = prefixes.measure(texts, max_words)
    unassigned_bytes = loads.sum()
    while True:
        prefixes = prefixes.longer(loads, group_bytes)
        unassigned_bytes = unassigned_bytes - loads[loads <= group_bytes].sum()
        if loads.max() <= group_bytes or len(prefixes.routes) == max_words:
            return prefixes, int(unassigned_bytes)
        loads = prefixes.measure(texts, max_words)


def _build_subtrees(suffix_batches: pa.Table, min_count: int) -> Iterator[pa.Table]:
    """Yield one group's subtree nodes with their total leaf counts, breadth-first from each language's root.

    A node's leaves are contiguous, and sorting them by their next word gives its children. Nodes below the trunk
    have all their leaves in this group, so those under ``min_count`` can safely be pruned.
    """
    words = arrays.TokenizedTexts(suffix_batches["words"].combine_chunks())
    langs = suffix_batches["langs"].combine_chunks()
    langs, trunk_words = (
        langs.flatten(),
        suffix_batches["trunk_words"].take(pc.list_parent_indices(langs)).to_numpy(),
    )
    sizes, lengths, weights = (
        pc.list_flatten(suffix_batches[name]).to_numpy()
        for name in ("per_lang", "lengths", "weights")
    )
    lang_indices = np.repeat(np.arange(len(langs)), sizes)
    starts = arrays.lengths_to_offsets(lengths)[:-1]

    leaves = np.arange(len(lengths))
    path_keys = arrays.factorize(langs)[lang_indices]
    depth = 0
    while len(leaves):
        order = np.argsort(path_keys)
        leaves = leaves[order]
        first, last = arrays.run_bounds(path_keys[order])
        totals = np.add.reduceat(weights[leaves], first, dtype=np.int64)
        keep_mask = (totals >= min_count) | (
            trunk_words[lang_indices[leaves[first]]] >= depth
        )
        first_leaves = leaves[first[keep_mask]]
        sizes = np.full(keep_mask.sum(), depth)
        phrases = _join_word_ranges(words, starts[first_leaves], sizes, sizes)
        yield pa.table(
            [langs.take(lang_indices[first_leaves]), phrases, sizes, totals[keep_mask]],
            _NODE_COLUMNS,
        )

        node_ids = np.repeat(np.arange(len(first)), last - first + 1)
        expand_mask = keep_mask[node_ids] & (lengths[leaves] > depth)
        leaves = leaves[expand_mask]
        path_keys = node_ids[expand_mask] * len(leaves) + arrays.factorize(
            words.values.take(starts[leaves] + depth)
        )
        depth += 1


def _join_word_ranges(
    words: arrays.TokenizedTexts,
    starts: np.ndarray,
    lengths: np.ndarray,
    words_per_row: np.ndarray,
) -> pa.Array:
    """Concatenate the word ranges and join them with single spaces into rows of ``words_per_row`` words."""
    selected_words = words.values.take(arrays.concat_ranges(starts, lengths)).cast(
        pa.binary()
    )
    return pc.binary_join(arrays.make_list_array(selected_words, words_per_row), b" ")
