"""Exact and approximate nearest-neighbour joins by Euclidean distance, using the index in ``cell_tree``."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from areashift.operators.cell_tree import (
    CELL_ROWS,
    CellTree,
    pair_schema,
    build_pair_table,
    to_vector_matrix,
)
from areashift.operators.ordering import top_k
from areashift.operators.pivots import TOLERANCE_FACTOR, Tile
from areashift.runtime import materialize

MAX_BROADCAST_TARGETS = 4096
RECALL = 0.95
CALIBRATION_POINTS = 1000


def nearest_neighbours(
    points: DataFrame,
    k: int,
    of: DataFrame | None = None,
    max_shipped: int = MAX_BROADCAST_TARGETS,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Return the ``k`` nearest other points for every point, or only for the query points in ``of``.

    ``points`` must have a unique ``id`` and a ``vector``. If there are fewer than ``k`` other points, all are returned.
    The result has ``id``, ``neighbour_id``, their exact ``distance`` and a 1-based ``position``, with ties broken by
    the lowest ``neighbour_id``.
    """
    points = materialize(points.select("id", "vector"))
    queries = points if of is None else of.select("id", "vector")
    targets = points.withColumnRenamed("id", "neighbour_id")
    return _top_k_excluding_self(
        neighbour_candidates(
            queries, targets, "neighbour_id", k + 1, max_shipped, cell_rows
        ),
        k,
    )


def approximate_neighbours(
    points: DataFrame, k: int, recall: float = RECALL, cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Like ``nearest_neighbours``, but only guarantees roughly a ``recall`` fraction of the true neighbours.

    Missed neighbours are replaced by slightly more distant points. The search limit is calibrated on the data: a
    sample of ``CALIBRATION_POINTS`` is searched exactly, and the limit that achieves the target recall on it is applied
    to all points. The recall therefore holds for any data size and dimensionality, while the cost depends on the data.
    A recall of 1 gives an exact search.
    """
    if not 0 < recall <= 1:
        raise ValueError("the recall must be above 0 and at most 1")
    points = materialize(points.select("id", "vector"))
    targets = _limit_duplicate_vectors(
        points.withColumnRenamed("id", "neighbour_id"), "neighbour_id", k + 1
    )
    tree = CellTree.of(targets, cell_rows)
    search_limit = np.inf
    if recall < 1 and tree.children:
        sample = materialize(
            points.orderBy(xxhash64(lit("calibration"), "id")).limit(CALIBRATION_POINTS)
        )
        required_limits = (
            _top_k_excluding_self(tree.search(sample, k + 1), k)
            .select("_needed")
            .toArrow()["_needed"]
        )
        search_limit = (
            float(np.quantile(required_limits, recall, method="higher"))
            * TOLERANCE_FACTOR
        )
    return _top_k_excluding_self(
        tree.search(points, k + 1, search_limit).drop("_needed"), k
    )


def neighbour_candidates(
    queries: DataFrame,
    targets: DataFrame,
    target_id: str,
    k: int,
    max_shipped: int = MAX_BROADCAST_TARGETS,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Return a small superset of each query's ``k`` nearest targets, for the caller to rank.

    Args:
        queries: Distinct rows with a ``vector`` of finite doubles.
        targets: Same requirements as ``queries``; column names other than ``vector`` must not overlap.
        target_id: The target ID column. Among targets with the same vector, only the ``k`` lowest IDs are considered.
        k: Number of neighbours to find.
        max_shipped: Maximum number of targets to broadcast to every task. Does not affect which are nearest.
        cell_rows: Maximum number of targets per task when they are not broadcast.

    Returns:
        The columns of both sides without the vectors, and ``distance``.
    """
    targets = _limit_duplicate_vectors(targets, target_id, k)
    broadcast_targets = (
        targets.orderBy(xxhash64(target_id)).limit(max_shipped + 1).toArrow()
    )
    if broadcast_targets.num_rows > max_shipped:
        return (
            CellTree.of(targets, cell_rows)
            .search(materialize(queries), k)
            .drop("_needed")
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = (
            Tile.of(to_vector_matrix(broadcast_targets))
            if len(broadcast_targets)
            else None
        )
        for batch in batches:
            if tile and len(batch):
                unbounded = np.full(len(batch), np.inf)
                query_idx, target_idx, distances, _ = tile.search(
                    to_vector_matrix(batch), k, unbounded, unbounded
                )
                yield from build_pair_table(
                    pa.table(batch), query_idx, broadcast_targets, target_idx, distances
                ).to_batches()

    return queries.mapInArrow(search_partition, pair_schema(queries, targets))


def _top_k_excluding_self(pairs: DataFrame, k: int) -> DataFrame:
    return top_k(
        pairs.filter("id != neighbour_id"), ["distance", "neighbour_id"], k, by=["id"]
    )


def _limit_duplicate_vectors(targets: DataFrame, target_id: str, k: int) -> DataFrame:
    return top_k(targets, [target_id], k, by=["vector"], position="_copy").drop("_copy")
