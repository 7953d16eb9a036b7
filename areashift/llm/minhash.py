"""Near-duplicate detection by Jaccard similarity of word shingles: fast sketches, LSH banding and exact verification.

Exact duplicates are removed first. Texts whose sketches match on a whole band share a *bucket*. Overlapping buckets
are merged into a *candidate group* around their most central text, so a text is usually shuffled only once, no
matter how many bands it shares. Within a group, candidate pairs are verified against the full shingle sets.

A large group is split into blocks, and its most central text (the *anchor*) is replicated to each block. This
connects a large cluster of near-duplicates at linear cost. Only members left outside the anchor's component are then
compared with the other blocks, so no candidate pair is skipped, no task holds more than two blocks, and each task
emits at most one edge per text.

That step would be quadratic when many members remain outside, as with pages generated from one template. Such groups
are first regrouped by their rarest shingles (prefix filtering), which loses no edges; see ``shingle_prefixes``.
"""

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    monotonically_increasing_id,
    struct,
)

from areashift.functions.sql import exprs_by_name, aliased_exprs
from areashift.llm import arrays
from areashift.llm.components import find_connected_components
from areashift.llm.fast_sketch import ShingleSets, fill_bins
from areashift.llm.shingle_prefixes import assign_prefix_buckets
from areashift.llm.tables import (
    DOC_KEY,
    join_document_results,
    select_with_doc_key,
    select_one_row_per_document,
    salted_lookup,
    stored,
)
from areashift.operators.columns import union_all
from areashift.operators.joins import lookup
from areashift.operators.ordering import keep_first

# Shingles that occur in at least this many texts of a tile are counted by matrix multiplication, in column batches.
_COMMON_SHINGLE_THRESHOLD = 24
_COLUMN_BATCH_SIZE = 2048
_BIN_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and candidate search settings. The block size never affects the result.

    If the members outside the anchor's component fill at most ``direct_blocks`` blocks, they are compared directly
    with the rest of their candidate group; otherwise the group is regrouped by prefix filtering first.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 42
    band_bins: int = 6
    seed: int = 0
    block_bytes: int = 2 << 20
    block_texts: int = 1024
    direct_blocks: int = 16

    def __post_init__(self) -> None:
        sizes = (
            self.shingle_words,
            self.bands,
            self.band_bins,
            self.block_bytes,
            self.block_texts,
        )
        if min(sizes) < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "all sizes are positive, and the similarity is a percentage above 0"
            )

    @property
    def miss_rate(self) -> float:
        """Approximate false negative rate for a pair exactly at the threshold; three in a million by default."""
        return (1 - (self.min_percent / 100) ** self.band_bins) ** self.bands


def cluster_near_duplicates(
    docs: DataFrame, search: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the smallest id in the cluster) and ``kept`` (true for that id).

    ASCII letters are lowercased, and a text shorter than one shingle counts as a single shingle. A null text, or one
    without words, has no shingles and matches nothing. Long texts are not truncated. All rows are preserved, including
    duplicates. Rows are never matched by id, and ``component_id`` is null only if the cluster has no non-null id.
    Existing columns with these names are replaced.
    """
    result_columns = aliased_exprs(
        component_id="leader.doc_id", kept="doc_id <=> leader.doc_id"
    )
    return join_document_results(
        docs,
        _assign_clusters(docs, search).select(*DOC_KEY, "n_shingles", *result_columns),
    )


def drop_near_duplicates(
    docs: DataFrame, search: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return one unchanged row for the first document of each cluster found by ``cluster_near_duplicates``."""
    return select_one_row_per_document(
        docs,
        _assign_clusters(docs, search)
        .filter("_id = leader._id AND _tie = leader._tie")
        .select(*DOC_KEY),
    )


def _assign_clusters(docs: DataFrame, search: MinHashConfig) -> DataFrame:
    """Return each document with its cluster's representative in ``leader``."""
    schema = "digest binary, n_shingles long, bytes long, buckets array<long>"
    signature_udf = arrays.batched_text_udf(
        lambda texts: _compute_signatures(texts, search), schema
    )
    signatures = select_with_doc_key(
        docs, "doc_id", signature_udf(col("text").cast("string")).alias("found")
    )
    rows = stored(signatures.select(*DOC_KEY, "doc_id", "found.*")).withColumn(
        "own", struct(*DOC_KEY, "doc_id")
    )
    deduplicated = keep_first(rows.filter("n_shingles > 0"), ["digest"], DOC_KEY)
    nodes = stored(deduplicated.withColumn("node", monotonically_increasing_id()))

    nodes_with_roots = stored(
        _with_roots(
            nodes.select("node", "digest", "own"), _find_components(docs, nodes, search)
        )
    )
    clusters = nodes_with_roots.groupBy("root").agg(*aliased_exprs(leader="min(own)"))
    leaders = salted_lookup(nodes_with_roots, clusters, "root", salt="node").select(
        "digest", "leader"
    )
    clustered = salted_lookup(
        rows.drop("bytes", "buckets").distinct(),
        leaders,
        "digest",
        salt="own",
        counted=rows,
    )
    return clustered.withColumn("leader", coalesce("leader", "own"))


def _compute_signatures(texts: pa.Array, search: MinHashConfig) -> pa.StructArray:
    """Compute each text's word digest, distinct shingle count, byte length and one LSH bucket per band."""
    shingle_sets = ShingleSets.of(texts, search.shingle_words)
    hashes = shingle_sets.hashes()
    sizes = shingle_sets.sizes
    num_bins = search.bands * search.band_bins
    offsets = arrays.lengths_to_offsets(sizes)
    buckets = np.tile(np.arange(search.bands, dtype=np.uint64), (len(texts), 1))
    for batch in arrays.iter_batch_slices(
        np.full(len(texts), num_bins), _BIN_BATCH_SIZE
    ):
        sketches = fill_bins(
            hashes[offsets[batch.start] : offsets[batch.stop]],
            sizes[batch],
            num_bins,
            search.seed,
        )
        for bin_index in range(search.band_bins):
            buckets[batch] = arrays.hash_pairs(
                buckets[batch],
                sketches.view(np.uint64)[:, bin_index :: search.band_bins],
            )
    data, word_offsets = shingle_sets.words.spaced
    normalized_texts = arrays.slice_bytes(
        data,
        word_offsets[shingle_sets.words.bounds[:-1]],
        word_offsets[shingle_sets.words.bounds[1:]],
    )
    return arrays.make_struct_array(
        digest=pa.array(
            [
                hashlib.blake2b(text, digest_size=16).digest()
                for text in normalized_texts
            ],
            pa.binary(),
        ),
        n_shingles=sizes,
        bytes=arrays.byte_lengths(texts),
        buckets=arrays.make_list_array(
            buckets.ravel().view(np.int64), np.full(len(texts), search.bands)
        ),
    )


def _find_components(
    docs: DataFrame, nodes: DataFrame, search: MinHashConfig
) -> DataFrame:
    """Return the component ``root`` of every ``node`` that is connected to a node with a smaller id."""
    weight_expr = f"least(greatest(bytes / {search.block_bytes}, 1 / {search.block_texts}), 1) AS weight"

    def build_weighted_groups(buckets: DataFrame) -> DataFrame:
        return stored(
            _build_candidate_groups(buckets).join(
                nodes.selectExpr("node", weight_expr).hint("merge"), "node"
            )
        )

    members = build_weighted_groups(
        nodes.select("node", explode("buckets").alias("bucket"))
    )
    candidate_keys = nodes.select(*DOC_KEY, "node").join(
        members.hint("merge"), "node", "left_semi"
    )
    unique_docs = keep_first(
        select_with_doc_key(docs, col("text").cast("string")), DOC_KEY, DOC_KEY
    )
    texts = stored(
        unique_docs.join(candidate_keys.hint("merge"), DOC_KEY).select("node", "text")
    )

    roots, unresolved = _link_within_blocks(members, texts, search)
    if unresolved.isEmpty():
        return roots
    needs_regrouping = col("outside") > search.direct_blocks
    edges = [
        roots,
        _confirm(
            _build_comparison_tiles(unresolved.filter(~needs_regrouping)), texts, search
        ),
    ]
    if num_direct_tiles := _count_tiles(
        unresolved := unresolved.filter(needs_regrouping)
    ):
        unresolved_texts = texts.join(unresolved.hint("merge"), "node", "left_semi")
        regrouped = build_weighted_groups(
            stored(
                assign_prefix_buckets(
                    unresolved_texts, search.shingle_words, search.min_percent
                )
            )
        )
        prefix_roots, prefix_unresolved = _link_within_blocks(regrouped, texts, search)
        remaining = (
            prefix_unresolved
            if _count_tiles(prefix_unresolved) < num_direct_tiles
            else unresolved
        )
        edges += [
            prefix_roots,
            _confirm(_build_comparison_tiles(remaining), texts, search),
        ]
    return find_connected_components(union_all(edges))


def _link_within_blocks(
    members: DataFrame, texts: DataFrame, search: MinHashConfig
) -> tuple[DataFrame, DataFrame]:
    """Compare texts within each block, and return the component roots and the members of still unresolved groups."""
    group_layout = members.groupBy("centre").agg(
        *aliased_exprs(blocks="ceil(sum(weight))", anchor="max(standing).node")
    )
    members = stored(
        salted_lookup(members.drop("standing"), group_layout, "centre", salt="node")
    )
    blocks_expr = "if(node = anchor, sequence(0L, blocks - 1), array(pmod(xxhash64(node), blocks)))"
    roots = find_connected_components(
        _confirm(members.withColumns(exprs_by_name(tiles=blocks_expr)), texts, search)
    )
    return roots, stored(_find_unresolved_groups(members.filter("blocks > 1"), roots))


def _build_candidate_groups(node_buckets: DataFrame) -> DataFrame:
    """Assign each ``node`` that shares a ``bucket`` to the group ``centre`` of each of its shared buckets.

    A node's ``standing`` is the total size of its shared buckets. A bucket's centre is the node with the highest
    standing that shares a bucket with one of its members. Two nodes in the same bucket therefore always have a centre
    in common, while random collisions cannot chain into one giant group.
    """
    bucket_sizes = (
        node_buckets.groupBy("bucket")
        .agg(*aliased_exprs(size="count(*)"))
        .filter("size > 1")
    )
    shared_buckets = stored(
        lookup(
            node_buckets, stored(bucket_sizes).hint("merge"), ["bucket"], "inner"
        ).selectExpr(
            "bucket",
            "node",
            "struct(sum(size) OVER (PARTITION BY node) AS company, node) AS standing",
        )
    )

    def propagate_bucket_max(proposals: DataFrame) -> DataFrame:
        bucket_max = proposals.groupBy("bucket").agg(
            *aliased_exprs(highest="max(proposal)")
        )
        return salted_lookup(shared_buckets, bucket_max, "bucket", salt="node")

    one_hop = propagate_bucket_max(
        shared_buckets.selectExpr("bucket", "standing AS proposal")
    )
    two_hop = propagate_bucket_max(
        one_hop.selectExpr(
            "bucket", "max(highest) OVER (PARTITION BY node) AS proposal"
        )
    )
    return two_hop.selectExpr("highest.node AS centre", "node", "standing").distinct()


def _find_unresolved_groups(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return all members of the groups that have a member outside the ``core``, which is the anchor's component.

    Each row has its ``root`` and the number of blocks needed for the members ``outside`` and ``inside`` the core.
    """
    members_with_roots = stored(_with_roots(members, roots))
    cores = members_with_roots.filter("node = anchor").selectExpr(
        "centre", "root AS core"
    )
    component_weights = members_with_roots.groupBy("centre", "root").agg(
        *aliased_exprs(weight="sum(weight)")
    )
    block_counts = (
        salted_lookup(
            component_weights, cores, "centre", salt="root", counted=members_with_roots
        )
        .groupBy("centre", "core")
        .agg(
            *aliased_exprs(
                outside="ceil(sum(if(root = core, 0, weight)))",
                inside="ceil(sum(if(root = core, weight, 0)))",
            )
        )
    )
    return salted_lookup(
        members_with_roots, block_counts, "centre", salt="node"
    ).filter("outside > 0")


def _build_comparison_tiles(unresolved: DataFrame) -> DataFrame:
    """Assign the ``tiles`` in which members outside the core are compared with the rest of their group.

    Members are hashed into new blocks, with the non-core blocks numbered first. A tile is a pair of blocks, at least
    one of which is non-core.
    """
    block_expr = "if(root = core, outside + pmod(xxhash64(node), inside), pmod(xxhash64(node), outside))"
    other_blocks_expr = (
        "array_remove(sequence(0L, outside - 1 + if(root = core, 0, inside)), block)"
    )
    tiles_expr = f"transform({other_blocks_expr}, other -> least(block, other) * (outside + inside) + greatest(block, other))"
    return unresolved.withColumns(exprs_by_name(block=block_expr)).selectExpr(
        "centre", "node", f"{tiles_expr} AS tiles"
    )


def _count_tiles(unresolved: DataFrame) -> int:
    tile_count_expr = "outside * inside + outside * (outside - 1) DIV 2"
    return (
        unresolved.filter("node = anchor")
        .selectExpr(f"coalesce(sum({tile_count_expr}), 0)")
        .first()[0]
    )


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots.hint("merge"), "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _confirm(members: DataFrame, texts: DataFrame, search: MinHashConfig) -> DataFrame:
    """Verify each tile's pairs by exact Jaccard similarity, and return its components as ``node`` to ``root`` edges."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        shingle_sets = ShingleSets.of(
            tile["text"].combine_chunks(), search.shingle_words
        )
        # 100 * intersection >= percent * (size_a + size_b - intersection), with the intersection moved to one side.
        scaled_sizes = search.min_percent * shingle_sets.sizes
        adjacency = (100 + search.min_percent) * _count_shared_shingles(
            shingle_sets
        ) >= scaled_sizes[:, np.newaxis] + scaled_sizes
        nodes = tile["node"].to_numpy()
        roots = nodes[_label_components(adjacency)]
        return pa.table({"node": nodes, "root": roots}).filter(nodes != roots)

    tile_texts = members.join(texts.hint("merge"), "node").selectExpr(
        "centre", "explode(tiles) AS tile", "node", "text"
    )
    return tile_texts.groupBy("centre", "tile").applyInArrow(
        find_tile_edges, "node long, root long"
    )


def _count_shared_shingles(shingle_sets: ShingleSets) -> np.ndarray:
    """Return the exact intersection size of every pair of different sets, using an inverted index of the shingles."""
    num_sets = len(shingle_sets.sizes)
    doc_freq = np.bincount(shingle_sets.ids)[shingle_sets.ids]
    intersections = np.zeros((num_sets, num_sets), np.int64)

    rare_indices = np.flatnonzero(
        (doc_freq > 1) & (doc_freq < _COMMON_SHINGLE_THRESHOLD)
    )
    rare_indices = rare_indices[np.argsort(shingle_sets.ids[rare_indices])]
    shingle_ids = np.append(shingle_sets.ids[rare_indices], -1)
    set_ids = shingle_sets.owners[rare_indices]
    active = np.arange(len(rare_indices))
    offset = 1
    while len(active := active[shingle_ids[active] == shingle_ids[active + offset]]):
        np.add.at(
            intersections.ravel(),
            set_ids[active] * num_sets + set_ids[active + offset],
            1,
        )
        offset += 1
    intersections += intersections.T

    set_ids = shingle_sets.owners[doc_freq >= _COMMON_SHINGLE_THRESHOLD]
    columns = arrays.factorize(shingle_sets.ids[doc_freq >= _COMMON_SHINGLE_THRESHOLD])
    for batch_start in range(0, columns.max(initial=-1) + 1, _COLUMN_BATCH_SIZE):
        batch = np.flatnonzero(
            (batch_start <= columns) & (columns < batch_start + _COLUMN_BATCH_SIZE)
        )
        incidence = np.zeros(
            (num_sets, columns[batch].max() + 1 - batch_start), np.float32
        )
        incidence[set_ids[batch], columns[batch] - batch_start] = 1
        intersections += (incidence @ incidence.T).astype(np.int32)
    return intersections


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the smallest index in its connected component."""
    labels = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    for root in np.flatnonzero(unvisited):
        frontier = (
            np.flatnonzero(adjacency[root] & unvisited) if unvisited[root] else []
        )
        while len(frontier):
            labels[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return labels
