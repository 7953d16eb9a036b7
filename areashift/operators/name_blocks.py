"""Exact top-k similarity search of names against a catalogue, without an index and scoring only a few pairs.

Signatures cannot prune entries without a threshold, and for few names they cost more than they save. In those cases,
names are compared with their group's entries in blocks. Each task takes one block of each and returns the best
entries per name. The longest common subsequence (LCS) gives an upper bound on the similarity, and is computed for a
whole block with a bit-parallel algorithm (Crochemore et al., 2001). Entries are scored in descending order of that
bound until none of the rest can enter the top k.

With a threshold, a prefilter first prunes most entries using the characters that occur in only one of the two strings.
"""

import math
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit

from areashift.functions.sql import exprs_by_name, aliased_exprs
from areashift.operators.columns import drop_null_rows
from areashift.operators.joins import lookup
from areashift.runtime import materialize

BLOCK_NAMES = 4096
BLOCK_ENTRIES = 16_384
# Each entry uses the narrowest integer type with one bit per character, since narrower types are faster.
_BIT_WIDTHS = (16, 32, 64)
_CACHE_SIZE = 256
# Below this threshold, the character prefilter prunes too few entries to be worth its cost.
PREFILTER_MIN_THRESHOLD = 0.7
_NUM_CODE_POINTS = 0x110000


def ratio(name: str, entry: str) -> float:
    """Return the Ratcliff/Obershelp similarity. It is not symmetric, so pass the query name first."""
    return SequenceMatcher(None, name, entry, autojunk=False).ratio()


def best_matches_per_block(
    names: DataFrame,
    catalogue: DataFrame,
    blocking_keys: Sequence[str] = (),
    block_names: int = BLOCK_NAMES,
    block_entries: int = BLOCK_ENTRIES,
    k: int = 1,
    above: float = -math.inf,
) -> DataFrame:
    """Return the best ``code``, ``matched_name`` and ``similarity`` per distinct ``name`` and block of its group.

    Each name has up to ``k`` matches per block, all with similarity strictly greater than ``above``. Ties are broken
    by code, then by name, both descending. Rows with a null name, code or blocking key are ignored.
    """
    group_keys = [*blocking_keys, "_all"]
    queries_df, entries_df = (
        materialize(
            drop_null_rows(df, columns)
            .select(*columns)
            .distinct()
            .withColumn("_all", lit(0))
        )
        for df, columns in (
            (names, [*blocking_keys, "name"]),
            (catalogue, [*blocking_keys, "name", "code"]),
        )
    )
    query_block_counts_df = queries_df.groupBy(*group_keys).agg(
        *aliased_exprs(_rows=f"ceil(count(*) / {block_names})")
    )
    block_counts_df = query_block_counts_df.join(
        entries_df.groupBy(*group_keys).agg(
            *aliased_exprs(_columns=f"ceil(count(*) / {block_entries})")
        ),
        group_keys,
    )
    # Tiles are CPU-heavy relative to their size, so set the partition count explicitly instead of sizing by bytes.
    num_partitions = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def group_by_tile(
        df: DataFrame, block_column: str, other_block_column: str
    ) -> GroupedData:
        tile_exprs = [
            f"pmod(xxhash64(*), {block_column}s) AS {block_column}",
            f"explode(sequence(0L, {other_block_column}s - 1)) AS {other_block_column}",
        ]
        tiled_df = lookup(df, block_counts_df, group_keys, "inner").selectExpr(
            "* EXCEPT (_all, _rows, _columns)", *tile_exprs
        )
        # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
        return (
            tiled_df.toDF(*tiled_df.columns)
            .repartition(num_partitions, *blocking_keys, "_row", "_column")
            .groupBy(*blocking_keys, "_row", "_column")
        )

    def search_tile(queries: pa.Table, entries: pa.Table) -> pa.Table:
        queries = queries.select([*blocking_keys, "name"]).slice(
            0, None if len(entries) else 0
        )
        entries = entries.sort_by([("code", "descending"), ("name", "descending")])
        top_matches = find_top_k_entries(
            queries["name"].to_pylist(), entries["name"].to_pylist(), k, above
        )
        results = [
            (query_idx, *match)
            for query_idx, matches in enumerate(top_matches)
            for match in matches
        ]
        matched_entries = entries.take(
            pa.array([entry_idx for _, entry_idx, _ in results], pa.int64())
        )
        columns = [
            matched_entries["code"],
            matched_entries["name"],
            pa.array([score for *_, score in results], pa.float64()),
        ]
        return pa.table(
            [
                *queries.take(
                    pa.array([query_idx for query_idx, *_ in results], pa.int64())
                ).columns,
                *columns,
            ],
            schema.names,
        )

    schema = (
        entries_df.drop("_all")
        .withColumns(exprs_by_name(matched_name="name", similarity="0D"))
        .schema.toNullable()
    )
    return (
        group_by_tile(queries_df, "_row", "_column")
        .cogroup(group_by_tile(entries_df, "_column", "_row"))
        .applyInArrow(search_tile, schema)
    )


def find_best_entries(
    names: Sequence[str], entries: Sequence[str]
) -> Iterator[tuple[int, float]]:
    """Yield the index and similarity of each name's best entry, breaking ties by the lowest index."""
    return (matches[0] for matches in find_top_k_entries(names, entries, 1))


def find_top_k_entries(
    names: Sequence[str], entries: Sequence[str], k: int, above: float = -math.inf
) -> Iterator[list[tuple[int, float]]]:
    """Yield each name's top ``k`` (index, similarity) pairs that exceed ``above``, breaking ties by lowest index."""
    if above >= PREFILTER_MIN_THRESHOLD:
        candidate_bounds = prefilter_candidates(names, entries, above)
    else:
        candidate_bounds = zip(
            repeat(np.arange(len(entries))), similarity_bounds(names, entries)
        )
    for name, (entry_indices, bounds) in zip(names, candidate_bounds):
        candidates, top_matches = np.flatnonzero(bounds > above), []
        if len(candidates) > k:
            top_bound_indices = entry_indices[
                candidates[np.argpartition(-bounds[candidates], k)[:k]]
            ]
            candidates = candidates[
                bounds[candidates]
                >= min(
                    ratio(name, entries[entry_idx]) for entry_idx in top_bound_indices
                )
            ]
        for candidate in candidates[np.argsort(-bounds[candidates], kind="stable")]:
            entry_idx = int(entry_indices[candidate])
            if (
                len(top_matches) == k
                and (bounds[candidate], -entry_idx) < top_matches[-1]
            ):
                break
            top_matches = sorted(
                [*top_matches, (ratio(name, entries[entry_idx]), -entry_idx)],
                reverse=True,
            )[:k]
        yield [
            (-negated_idx, score) for score, negated_idx in top_matches if score > above
        ]


def prefilter_candidates(
    names: Sequence[str], entries: Sequence[str], above: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per name, the indices and upper bounds of entries whose characters allow a ``ratio`` over ``above``.

    Each bit that differs between two masks from ``build_character_bitmasks`` implies an unmatched character, and the
    ratio is the fraction of both strings' characters that match. The bounds are the same as in ``similarity_bounds``.
    """
    lengths = np.fromiter(map(len, entries), np.int64)
    bitmasks = build_character_bitmasks([*names, *entries])
    entry_masks = bitmasks[len(names) :]
    width = _BIT_WIDTHS[-1]
    code_points = np.array(entries, f"U{width}").view(np.uint32)

    @lru_cache(_CACHE_SIZE)
    def get_max_unmatched(length: int) -> np.ndarray:
        return (
            np.floor((1 - above) * (lengths + length) + 1e-6)
            .clip(0, width)
            .astype(np.uint8)
        )

    @lru_cache(_CACHE_SIZE)
    def get_position_masks(char: str) -> np.ndarray:
        return np.packbits(code_points == ord(char), bitorder="little").view("<u8")

    for name, name_mask in zip(names, bitmasks):
        entry_indices = np.flatnonzero(
            np.bitwise_count(entry_masks ^ name_mask) <= get_max_unmatched(len(name))
        )
        candidate_lengths = lengths[entry_indices]
        unmatched = np.full(len(entry_indices), 2**width - 1, np.uint64)
        for char in name:
            match_bits = unmatched & get_position_masks(char).take(entry_indices)
            unmatched = (unmatched + match_bits) | (unmatched ^ match_bits)
        lcs_lengths = np.minimum(
            width
            - np.bitwise_count(unmatched)
            + np.maximum(candidate_lengths - width, 0),
            len(name),
        )
        yield entry_indices, (
            2 * lcs_lengths / (candidate_lengths + len(name))
            if name
            else (candidate_lengths == 0).astype(float)
        )


def build_character_bitmasks(texts: Sequence[str]) -> np.ndarray:
    """Encode each text as a 64-bit mask of its characters, treating each repeat of a character as a separate token.

    There can be more tokens than bits, so the least frequent tokens share bits.
    """
    lengths = np.fromiter(map(len, texts), np.int64)
    code_points = np.frombuffer(
        "".join(texts).encode("utf-32-le", "surrogatepass"), "<u4"
    )
    keys = np.sort(
        np.repeat(np.arange(len(texts)), lengths) * _NUM_CODE_POINTS + code_points
    )
    text_indices, code_points = np.divmod(keys, _NUM_CODE_POINTS)
    occurrence_indices = np.arange(len(keys)) - keys.searchsorted(keys)
    _, token_ids, counts = np.unique(
        occurrence_indices * _NUM_CODE_POINTS + code_points,
        return_inverse=True,
        return_counts=True,
    )
    ranks = np.argsort(np.argsort(-counts, kind="stable"))
    half_width = _BIT_WIDTHS[-1] // 2
    bit_positions = np.where(
        ranks < half_width, ranks, half_width + ranks % half_width
    ).astype(np.uint64)
    bitmasks = np.zeros(len(texts), np.uint64)
    np.bitwise_or.at(bitmasks, text_indices, np.uint64(1) << bit_positions[token_ids])
    return bitmasks


def similarity_bounds(
    names: Sequence[str], entries: Sequence[str]
) -> Iterator[np.ndarray]:
    """Yield upper bounds on each name's ``ratio`` to every entry. Characters past an entry's 64th count as matched."""
    lengths = np.fromiter(map(len, entries), np.int64)
    widths = np.array(_BIT_WIDTHS).take(
        np.searchsorted(_BIT_WIDTHS, lengths), mode="clip"
    )
    texts = np.array(entries, f"U{_BIT_WIDTHS[-1]}")
    inverse_order = np.argsort(np.argsort(widths, kind="stable"))
    lcs_iterators = [
        compute_lcs_lengths(names, texts[widths == width], width)
        for width in _BIT_WIDTHS
        if width in widths
    ]
    excess_lengths = np.maximum(lengths - widths, 0)
    has_truncated_entries = excess_lengths.any()

    @lru_cache(_CACHE_SIZE)
    def get_mean_lengths(length: int) -> np.ndarray:
        return (lengths + length) / 2

    for name, *lcs_by_width in zip(names, *lcs_iterators):
        if not name or not lcs_by_width:
            yield (lengths == 0).astype(float)
            continue
        lcs_lengths = np.concatenate(lcs_by_width).take(inverse_order)
        if has_truncated_entries:
            lcs_lengths = np.minimum(lcs_lengths + excess_lengths, len(name))
        yield lcs_lengths / get_mean_lengths(len(name))


def compute_lcs_lengths(
    names: Sequence[str], entries: np.ndarray, width: int
) -> Iterator[np.ndarray]:
    """Yield each name's LCS length with the first ``width`` characters of every entry, using one bit per character."""
    code_points = entries.astype(f"U{width}").view(np.uint32)
    mask_dtype = np.dtype(f"<u{width // 8}")
    unmatched, match_bits, sum_bits = np.empty((3, len(entries)), mask_dtype)

    @lru_cache(_CACHE_SIZE)
    def get_position_masks(char: str) -> np.ndarray:
        return np.packbits(code_points == ord(char), bitorder="little").view(mask_dtype)

    for name in names:
        unmatched.fill(2**width - 1)
        for char in name:
            np.bitwise_and(unmatched, get_position_masks(char), match_bits)
            np.add(unmatched, match_bits, sum_bits)
            unmatched ^= match_bits
            unmatched |= sum_bits
        yield width - np.bitwise_count(unmatched)
