"""A distributed index for nearest-neighbour search: a hierarchical k-means tree stored in DataFrames.

Cells with too many targets for one task are split level by level, around pivots fitted to a sample of the cell,
until all fit. Neither pivots nor cells are collected to the driver. Rows traverse the tree by being cogrouped, in
chunks, with the children of their cell, so even a hot cell is spread over many tasks.

A query first searches its *home* cell to get a search radius. Exact search then visits every cell whose lower bound
is within that radius. The *detour* of a target is the sum of the squared bounds on the path to it; approximate
search prunes paths whose detour exceeds the *allowance*, a fraction of the squared radius.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from areashift.functions.sql import (
    exprs_by_name,
    format_identifiers,
    literal,
    aliased_exprs,
)
from areashift.operators import pivots
from areashift.operators.columns import union_all
from areashift.operators.joins import lookup
from areashift.operators.ordering import top_k
from areashift.runtime import materialize, materialize_as_parquet

CELL_ROWS = 32_768
MAX_CHILDREN = 64
SAMPLE_ROWS = 1000
CHUNK_ROWS = 32_768
# A row may fan out to every child during traversal, so traversal uses smaller chunks.
DESCENT_ROWS = 4096


@dataclass(frozen=True)
class CellTree:
    """A k-means tree: ``targets`` with their leaf ``_cell``, and the ``children`` of the cells split at each level."""

    targets: DataFrame
    children: list[DataFrame]

    @classmethod
    def of(cls, targets: DataFrame, cell_rows: int = CELL_ROWS) -> "CellTree":
        """Build the index from distinct rows with a ``vector`` column. Only a few rows may share the same vector."""
        row_hash = f"xxhash64({format_identifiers(targets.drop('vector').columns)})"
        pending_df = materialize(
            targets.selectExpr("*", f"{row_hash} AS _lot", "'' AS _cell")
        )
        row_count = pending_df.count()
        if row_count <= cell_rows:
            return cls(pending_df, [])
        pending_df = pending_df.withColumn("_size", lit(row_count))
        leaf_dfs = []
        levels = []
        while True:
            assigned_df, children = _split_cells(pending_df, cell_rows)
            levels.append(children)
            cells_df = children.selectExpr("_child AS _cell", "_size", "_final")
            leaf_dfs.append(
                lookup(assigned_df, cells_df.filter("_final"), ["_cell"], "left_semi")
            )
            if cells_df.filter("NOT _final").isEmpty():
                return cls(union_all(leaf_dfs), levels)
            pending_df = lookup(
                assigned_df,
                cells_df.filter("NOT _final").drop("_final"),
                ["_cell"],
                "inner",
            )

    def search(
        self, queries: DataFrame, k: int, allowance: float = math.inf
    ) -> DataFrame:
        """Return candidate query-target pairs, including each query's ``k`` nearest if ``allowance`` is infinite.

        The result has the non-vector columns of both sides, ``distance``, and ``_needed``, the allowance required
        to find the pair.
        """
        key_columns = queries.drop("vector").columns
        home_cells_df = self._descend(
            queries, lambda rows, children: _route_to_nearest_child(rows, children, k)
        )
        initial_bounds = exprs_by_name(
            _radius=literal(math.inf), _detour="0D", _allowed=literal(math.inf)
        )
        home_pairs_df = self._pairs(home_cells_df.withColumns(initial_bounds), k)
        if not self.children:
            return home_pairs_df
        home_pairs_df = materialize_as_parquet(home_pairs_df)
        radii_df = home_pairs_df.groupBy(*key_columns).agg(
            *aliased_exprs(
                _radius=f"if(count(*) < {k}, double('inf'), pow(max(distance), 2))"
            )
        )
        bounded_df = (
            home_cells_df.withColumnRenamed("_cell", "_home")
            .join(radii_df, key_columns)
            .withColumns(
                exprs_by_name(
                    _detour="0D",
                    _allowed=f"nanvl({literal(allowance)} * _radius, double('inf'))",
                )
            )
        )
        return home_pairs_df.unionByName(
            self._pairs(
                self._descend(
                    materialize_as_parquet(bounded_df), _route_within_radius
                ).drop("_home"),
                k,
            )
        )

    def _descend(
        self, queries: DataFrame, route_fn: Callable[[pa.Table, pa.Table], pa.Table]
    ) -> DataFrame:
        """Traverse the tree with ``route_fn`` and return one row per query and leaf ``_cell`` reached."""
        active_df = queries.withColumn("_cell", lit(""))
        leaf_dfs = []
        for children in self.children:
            schema = (
                StructType([*active_df.drop("_cell").schema])
                .add("_cell", "string")
                .add("_final", "boolean")
            )
            routed_df = materialize_as_parquet(
                _cogroup_by_cell(active_df, children, route_fn, schema, DESCENT_ROWS)
            )
            leaf_dfs.append(routed_df.filter("_final").drop("_final"))
            active_df = routed_df.filter("NOT _final").drop("_final")
        return union_all(leaf_dfs or [active_df])

    def _pairs(self, routed_df: DataFrame, k: int) -> DataFrame:
        query_helper_columns = ["_cell", "_radius", "_detour", "_allowed"]
        target_helper_columns = ["_cell", "_lot"]

        def search_cell(queries: pa.Table, targets: pa.Table) -> pa.Table:
            targets = targets.sort_by("_lot")
            radii, detours, max_detours = (
                queries[name].to_numpy() for name in query_helper_columns[1:]
            )
            tile = pivots.Tile.of(to_vector_matrix(targets))
            query_idx, target_idx, distances, bounds = tile.search(
                to_vector_matrix(queries), k, radii, max_detours - detours
            )
            required_allowance = np.divide(
                detours[query_idx] + bounds,
                radii[query_idx],
                out=np.zeros(len(query_idx)),
                where=radii[query_idx] > 0,
            )
            pairs = build_pair_table(
                queries.drop_columns(query_helper_columns),
                query_idx,
                targets.drop_columns(target_helper_columns),
                target_idx,
                distances,
            )
            return pairs.append_column("_needed", pa.array(required_allowance))

        schema = pair_schema(
            routed_df.drop(*query_helper_columns),
            self.targets.drop(*target_helper_columns),
        ).add("_needed", "double")
        return _cogroup_by_cell(
            routed_df, self.targets, search_cell, schema, CHUNK_ROWS
        )


def to_vector_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.asarray(pc.list_flatten(rows["vector"])).reshape(len(rows), -1)


def pair_schema(queries: DataFrame, targets: DataFrame) -> StructType:
    return StructType(
        [*queries.drop("vector").schema, *targets.drop("vector").schema]
    ).add("distance", "double")


def build_pair_table(
    queries: pa.Table,
    rows: np.ndarray,
    targets: pa.Table,
    partners: np.ndarray,
    distances: np.ndarray,
) -> pa.Table:
    """Build a table matching ``pair_schema`` from query indices ``rows`` and target indices ``partners``."""
    left = queries.drop_columns("vector").take(rows)
    right = targets.drop_columns("vector").take(partners)
    return pa.table(
        [*left.columns, *right.columns, distances],
        [*left.column_names, *right.column_names, "distance"],
    )


def _split_cells(targets: DataFrame, cell_rows: int) -> tuple[DataFrame, DataFrame]:
    """Split each cell with k-means. ``targets`` must include the ``_size`` of their current cell.

    Return the targets assigned to their new cells, and one row per new ``_child`` with its parent ``_cell``.
    """

    def fit_centroids(sample: pa.Table) -> pa.Table:
        num_clusters = min(
            math.ceil(2 * sample["_size"][0].as_py() / cell_rows), MAX_CHILDREN
        )
        cell_id = sample["_cell"][0].as_py()
        centroids = pivots.k_means(
            to_vector_matrix(sample.sort_by("_lot")), num_clusters
        ).tolist()
        child_ids = [f"{cell_id}/{i}" for i in range(len(centroids))]
        return pa.table(
            {
                "_cell": [cell_id] * len(centroids),
                "_child": child_ids,
                "vector": centroids,
            }
        )

    def assign_clusters(rows: pa.Table, children: pa.Table) -> pa.Table:
        children = children.sort_by("_child")
        points = to_vector_matrix(rows)
        centroids = to_vector_matrix(children)
        nearest_idx = pivots.nearest_pivot(points, centroids)
        distances = pa.array(np.linalg.norm(points - centroids[nearest_idx], axis=1))
        return rows.append_column(
            "_child", children["_child"].take(nearest_idx)
        ).append_column("_reach", distances)

    sample_df = top_k(targets, ["_lot"], SAMPLE_ROWS, by=["_cell"], position="_drawn")
    centroids_df = materialize_as_parquet(
        sample_df.groupBy("_cell").applyInArrow(
            fit_centroids, "_cell string, _child string, vector array<double>"
        )
    )
    schema = (
        StructType([*targets.drop("_size").schema])
        .add("_child", "string")
        .add("_reach", "double")
    )
    assigned_df = materialize_as_parquet(
        _cogroup_by_cell(
            targets.drop("_size"), centroids_df, assign_clusters, schema, CHUNK_ROWS
        )
    )
    child_stats_df = assigned_df.groupBy("_child").agg(
        *aliased_exprs(_size="count(*)", _reach="max(_reach)")
    )
    # A cell with a single child holds points that no pivot can separate, so that child is a leaf.
    is_leaf_expr = (
        f"_size <= {cell_rows} OR count(*) OVER (PARTITION BY _cell) = 1 AS _final"
    )
    children = materialize_as_parquet(
        centroids_df.join(child_stats_df, "_child").selectExpr("*", is_leaf_expr)
    )
    return (
        assigned_df.drop("_cell", "_reach").withColumnRenamed("_child", "_cell"),
        children,
    )


def _cogroup_by_cell(
    rows: DataFrame,
    cell_data_df: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
    chunk_rows: int,
) -> DataFrame:
    """Apply ``func`` to each chunk of a ``_cell``'s rows, together with all of that cell's ``cell_data_df`` rows."""
    chunk_counts_df = rows.groupBy("_cell").agg(
        *aliased_exprs(_chunks=f"ceil(count(*) / {chunk_rows})")
    )

    def group_by_chunk(df: DataFrame, chunk_expr: str) -> GroupedData:
        # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
        chunked_df = lookup(df, chunk_counts_df, ["_cell"], "inner").selectExpr(
            "* EXCEPT (_chunks)", f"{chunk_expr} AS _chunk"
        )
        return chunked_df.toDF(*chunked_df.columns).groupBy("_cell", "_chunk")

    grouped_rows = group_by_chunk(
        rows,
        f"pmod(xxhash64({format_identifiers(rows.drop('vector').columns)}), _chunks)",
    )
    cogrouped = grouped_rows.cogroup(
        group_by_chunk(cell_data_df, "explode(sequence(0L, _chunks - 1))")
    )
    return cogrouped.applyInArrow(
        lambda left, right: func(
            left.drop_columns("_chunk"), right.drop_columns("_chunk")
        ),
        schema,
    )


def _child_distance_bounds(
    rows: pa.Table, children: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    boundary_offsets = np.zeros((len(children), len(children)))
    return pivots.VoronoiCells(
        to_vector_matrix(children), children["_reach"].to_numpy(), boundary_offsets
    ).bounds(to_vector_matrix(rows))


def _route_to_nearest_child(rows: pa.Table, children: pa.Table, k: int) -> pa.Table:
    """Route each row to the nearest child with at least ``k`` targets, or with the most targets if none has ``k``."""
    children = children.sort_by("_child")
    sizes, (squared_distances, _) = children[
        "_size"
    ].to_numpy(), _child_distance_bounds(rows, children)
    return _assign_to_children(
        rows,
        children,
        np.where(sizes >= min(k, sizes.max()), squared_distances, np.inf).argmin(
            axis=1
        ),
    )


def _route_within_radius(rows: pa.Table, children: pa.Table) -> pa.Table:
    """Route each row to every child within its search radius and allowed detour, excluding its home cell."""
    children = children.sort_by("_child")
    _, bounds = _child_distance_bounds(rows, children)
    radii, detours, max_detours = (
        rows[name].to_numpy()[:, np.newaxis]
        for name in ("_radius", "_detour", "_allowed")
    )
    row_idx, child_idx = np.nonzero(
        (bounds <= radii * pivots.TOLERANCE_FACTOR) & (detours + bounds <= max_detours)
    )
    updated_detours = pa.array((detours + bounds)[row_idx, child_idx])
    routed = _assign_to_children(
        rows.take(row_idx).set_column(
            rows.column_names.index("_detour"), "_detour", updated_detours
        ),
        children,
        child_idx,
    )
    return routed.filter(pc.not_equal(routed["_cell"], routed["_home"]))


def _assign_to_children(
    rows: pa.Table, children: pa.Table, chosen: np.ndarray
) -> pa.Table:
    assigned = rows.drop_columns("_cell").append_column(
        "_cell", children["_child"].take(chosen)
    )
    return assigned.append_column("_final", children["_final"].take(chosen))
