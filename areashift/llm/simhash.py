"""Near-duplicate detection using SimHash fingerprints and pivot distance tables.

Hamming distances to a few dozen pivot fingerprints are precomputed for every distinct fingerprint. By the triangle
inequality, the difference between two fingerprints' distances to any pivot is a lower bound on their own distance.
Each task sweeps along the first pivot distance, prunes pairs by the largest difference, and checks the rest exactly.

Pivot distances alone cannot partition the work, since random fingerprints are all about equally far from a pivot.
The data is partitioned into *cells* instead: fingerprints within ``d`` bits match on one of ``d + 1`` bands, and
oversized cells are split recursively on their remaining bits. No link is missed and no cell exceeds ``max_cell``.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from areashift.functions.sql import aliased_exprs
from areashift.llm import arrays
from areashift.llm.components import find_connected_components
from areashift.llm.tables import (
    DOC_KEY,
    join_document_results,
    select_with_doc_key,
    compute_num_partitions,
    select_one_row_per_document,
    salted_lookup,
)
from areashift.operators.columns import union_all
from areashift.operators.joins import lookup
from areashift.runtime import materialize

SHINGLE_SEED = 42
ROWS_PER_SCAN = 100_000


def simhash(text: str = "text", shingle_words: int = 3) -> Column:
    """Compute a signed 64-bit SimHash: a bit is set if it is set in over half of the text's XXH64 shingle hashes.

    ASCII letters are lowercased, and every occurrence of a shingle counts. A text shorter than ``shingle_words``
    is a single shingle. Null texts and texts without words hash to 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        words = arrays.TokenizedTexts(texts)
        starts, ends = words.shingles(shingle_words)
        data, offsets = words.spaced
        shingles = arrays.slice_bytes(data.lower(), offsets[starts], offsets[ends] - 1)
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)),
            np.uint64,
            len(shingles),
        )
        first, last = arrays.run_bounds(words.owners[starts])
        text_indices = words.owners[starts[first]]
        shingle_counts = (last - first + 1).astype(np.uint64)
        result = np.zeros(len(texts), np.uint64)
        for bit in range(64):
            result[text_indices] |= (
                2 * np.add.reduceat(hashes >> bit & 1, first) > shingle_counts
            ).astype(np.uint64) << bit
        return pa.array(result.view(np.int64))

    return arrays.batched_text_udf(compute_fingerprints, "long")(
        col(text).cast("string")
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    pivots: int = 32,
    max_cell: int = 1024,
) -> DataFrame:
    """Add each document's ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. Texts that are null or have no words
    share the fingerprint 0 and are linked like any other. Long texts are not truncated. All rows are kept, including
    duplicates. Sharing an id does not link documents, and ``component_id`` is null only if every id in the group is
    null. Existing columns with these names are replaced.
    """
    members = _assign_groups(docs, shingle_words, max_distance, pivots, max_cell)
    return join_document_results(
        docs,
        members.selectExpr(*DOC_KEY, "fingerprint", "leader.doc_id AS component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    pivots: int = 32,
    max_cell: int = 1024,
) -> DataFrame:
    """Keep one unchanged row for the first document in each group found by ``group_near_duplicates``."""
    members = _assign_groups(docs, shingle_words, max_distance, pivots, max_cell)
    return select_one_row_per_document(
        docs, members.filter("_id = leader._id AND _tie = leader._tie").select(*DOC_KEY)
    )


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, pivots: int, max_cell: int
) -> DataFrame:
    """Return each document's fingerprint and group ``leader``. Fingerprints are deduplicated before the search."""
    doc_fingerprints = materialize(
        select_with_doc_key(
            docs, "doc_id", simhash("text", shingle_words).alias("fingerprint")
        ).distinct()
    )
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min(struct(*DOC_KEY, "doc_id")).alias("earliest")
        )
    )
    components = find_connected_components(
        link_fingerprints(distinct_fingerprints, max_distance, pivots, max_cell)
    )
    with_roots = distinct_fingerprints.join(
        components.withColumnRenamed("node", "fingerprint").hint("merge"),
        "fingerprint",
        "left",
    )
    with_roots = materialize(
        with_roots.withColumn("root", coalesce("root", "fingerprint"))
    )
    groups = with_roots.groupBy("root").agg(*aliased_exprs(leader="min(earliest)"))
    leaders = salted_lookup(with_roots, groups, "root", salt="fingerprint").select(
        "fingerprint", "leader"
    )
    return salted_lookup(doc_fingerprints, leaders, "fingerprint", salt="_tie")


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = 3,
    pivots: int = 32,
    max_cell: int = 1024,
) -> DataFrame:
    """Return (``node``, ``root``) edges between distinct fingerprints, with the same connectivity as all close pairs."""
    if not 0 <= max_distance < 64 or max_cell < 2**max_distance or pivots < 1:
        raise ValueError(
            "the search needs a pivot, a distance below 64 and cells of 2 ** max_distance or more"
        )
    pivot_fingerprints = arrays.mix64(np.arange(1, pivots + 1, dtype=np.uint64))

    @arrow_udf("binary")
    def compute_pivot_distances(batch: pa.Array) -> pa.Array:
        distances = np.bitwise_count(
            batch.to_numpy().view(np.uint64)[:, None] ^ pivot_fingerprints
        )
        rows = pa.Array.from_buffers(
            pa.binary(pivots), len(distances), [None, pa.py_buffer(distances)]
        )
        return rows.cast(pa.binary())

    pivot_distances = materialize(
        fingerprints.select(
            "fingerprint", compute_pivot_distances("fingerprint").alias("distances")
        )
    )
    cells, num_rows = _partition_into_cells(pivot_distances, max_distance + 1, max_cell)
    bucketed_cells = cells.withColumn(
        "sweep",
        pmod(
            xxhash64("mask", "bits"),
            lit(compute_num_partitions(num_rows, ROWS_PER_SCAN)),
        ),
    )
    return bucketed_cells.groupBy("sweep").applyInArrow(
        lambda table: _link_close_pairs(table, max_distance), "node long, root long"
    )


def _partition_into_cells(
    pivot_distances: DataFrame, num_bands: int, max_cell: int
) -> tuple[DataFrame, int]:
    """Return each row once per cell it belongs to, keyed by ``mask`` and the masked ``bits``, plus the total row count."""

    @arrow_udf("array<long>")
    def extend_masks(masks: pa.Array) -> pa.Array:
        distinct_masks, inverse = np.unique(
            masks.to_numpy().view(np.uint64), return_inverse=True
        )
        extended_masks = np.array(
            [_extend_mask_with_bands(int(mask), num_bands) for mask in distinct_masks],
            np.uint64,
        )
        return arrays.make_list_array(
            extended_masks[inverse].ravel().view(np.int64),
            np.full(len(masks), num_bands),
        )

    final_cells, total_rows = [], 0
    initial_masks = np.array(_extend_mask_with_bands(0, num_bands), np.uint64).view(
        np.int64
    )
    cells = pivot_distances.withColumn("mask", explode(lit(initial_masks)))
    while True:
        cells = cells.withColumn("bits", expr("fingerprint & mask"))
        cell_sizes = materialize(
            cells.groupBy("mask", "bits")
            .agg(*aliased_exprs(size="count(*)"))
            .filter("size > 1")
        )
        rows_within_limit, largest_size = cell_sizes.selectExpr(
            f"sum(if(size <= {max_cell}, size, 0))", "max(size)"
        ).first()
        total_rows += rows_within_limit or 0
        final_cells.append(
            lookup(
                cells,
                cell_sizes.filter(f"size <= {max_cell}"),
                ["mask", "bits"],
                "left_semi",
            )
        )
        if (largest_size or 0) <= max_cell:
            return union_all(final_cells), total_rows
        oversized_cells = lookup(
            cells,
            cell_sizes.filter(f"size > {max_cell}"),
            ["mask", "bits"],
            "left_semi",
        )
        cells = materialize(
            oversized_cells.withColumn("mask", extend_masks("mask")).withColumn(
                "mask", explode("mask")
            )
        )


def _extend_mask_with_bands(mask: int, num_bands: int) -> list[int]:
    """Split the unset bits of ``mask`` into disjoint bands and return ``mask`` combined with each band."""
    unset_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    return [mask | sum(unset_bits[band::num_bands]) for band in range(num_bands)]


def _link_close_pairs(cells: pa.Table, max_distance: int) -> pa.Table:
    """Find the close pairs within each cell and reduce them to at most one edge per fingerprint with union-find."""
    pivot_distances = np.frombuffer(
        arrays.flatten_bytes(cells["distances"].combine_chunks())[0], np.int8
    ).reshape(len(cells), -1)
    mask_codes, bit_codes = (
        arrays.factorize(cells[name].to_numpy()) for name in ("mask", "bits")
    )
    sort_keys = (
        arrays.factorize(mask_codes << 32 | bit_codes) * 256 + pivot_distances[:, 0]
    )
    order = np.argsort(sort_keys)
    sort_keys = sort_keys[order]
    pivot_distances = pivot_distances[order]
    fingerprints = cells["fingerprint"].to_numpy()[order]
    window_ends = np.searchsorted(sort_keys, sort_keys + max_distance, "right")
    distinct_fingerprints, nodes = np.unique(fingerprints, return_inverse=True)
    parents = np.arange(len(distinct_fingerprints))

    rows, offset = np.arange(len(sort_keys)), 1
    while len(rows := rows[rows + offset < window_ends[rows]]):
        candidates = rows[
            np.abs(pivot_distances[rows] - pivot_distances[rows + offset]).max(axis=1)
            <= max_distance
        ]
        hamming_distances = np.bitwise_count(
            (fingerprints[candidates] ^ fingerprints[candidates + offset]).view(
                np.uint64
            )
        )
        matches = candidates[hamming_distances <= max_distance]
        _union_sets(parents, nodes[matches], nodes[matches + offset])
        offset += 1
    roots = distinct_fingerprints[
        _find_roots(parents, np.arange(len(distinct_fingerprints)))
    ]
    return pa.table({"node": distinct_fingerprints, "root": roots}).filter(
        distinct_fingerprints != roots
    )


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parents[nodes]
    while ((ancestors := parents[roots]) != roots).any():
        parents[nodes] = roots = ancestors
    return roots


def _union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        disjoint = left != right
        left, right = (
            np.maximum(left, right)[disjoint],
            np.minimum(left, right)[disjoint],
        )
        parents[left] = right
