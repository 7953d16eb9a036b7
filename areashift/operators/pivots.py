"""Per-task routines for nearest-neighbour search: pivot fitting, Voronoi cell distance bounds and tile search."""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

LLOYD_STEPS = 5
SAMPLES_PER_PIVOT = 16
BLOCK_ROWS = 256
QUERY_BATCH_SIZE = 8192
# Upper bound on the relative rounding error of a squared distance computed by matrix multiplication.
MATMUL_ERROR_BOUND = 1e-13
# A cell is searched if its lower bound exceeds the radius by no more than this factor.
TOLERANCE_FACTOR = 1 + 1e-9


@dataclass(frozen=True)
class VoronoiCells:
    """The Voronoi cells of ``pivots``; ``reach`` is the distance from each pivot to its cell's farthest member.

    ``margins[i, j]`` is the minimum, over the members of cell ``j``, of the squared distance to pivot ``i`` minus the
    squared distance to pivot ``j``.
    """

    pivots: np.ndarray
    reach: np.ndarray
    margins: np.ndarray

    def bounds(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return, per point and cell, the squared distance to the pivot and a lower bound on that to any member.

        The larger of two bounds is used: the gap to the cell's projection onto the line from its pivot to the point's
        nearest pivot, and the gap to the cell's bounding ball.
        """
        sq_dists, error = squared_distances(points, self.pivots)
        nearest_cell = sq_dists.argmin(axis=1)
        plane_gap = (
            sq_dists
            - (sq_dists.min(axis=1, keepdims=True) + 8 * error)
            + self.margins[nearest_cell]
        )
        ball_gap = np.sqrt(np.maximum(sq_dists - error, 0)) - self.reach
        return (
            sq_dists,
            np.maximum(
                np.maximum(plane_gap * self._inverse_spans[nearest_cell], ball_gap), 0
            )
            ** 2,
        )

    @cached_property
    def _inverse_spans(self) -> np.ndarray:
        sq_dists, error = squared_distances(self.pivots, self.pivots)
        spans = 2 * np.sqrt(sq_dists + error)
        return np.divide(1, spans, out=np.zeros_like(spans), where=spans > 0)


@dataclass(frozen=True)
class Tile:
    """An in-memory index of one task's targets, partitioned into small Voronoi cells called ``leaves``.

    ``order`` holds the target indices sorted by leaf, and ``offsets`` marks where each leaf starts in it.
    """

    targets: np.ndarray
    leaves: VoronoiCells
    order: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, targets: np.ndarray) -> "Tile":
        """Build the index. ``targets`` must be in random order."""
        num_pivots = math.ceil(2 * math.sqrt(len(targets)))
        pivots = k_means(targets[: num_pivots * SAMPLES_PER_PIVOT], num_pivots)
        non_empty, labels, sizes = np.unique(
            nearest_pivot(targets, pivots), return_inverse=True, return_counts=True
        )
        pivots = pivots[non_empty]
        order = np.argsort(labels, kind="stable")
        offsets = np.cumsum([0, *sizes])
        cell_radii = np.empty(len(non_empty))
        margins = np.empty((len(non_empty), len(non_empty)))
        for leaf, members in enumerate(np.split(targets[order], offsets[1:-1])):
            sq_dists, error = squared_distances(members, pivots)
            cell_radii[leaf] = np.linalg.norm(members - pivots[leaf], axis=1).max()
            margins[:, leaf] = (sq_dists - (sq_dists[:, [leaf]] + 2 * error)).min(
                axis=0
            )
        return cls(targets, VoronoiCells(pivots, cell_radii, margins), order, offsets)

    def search(
        self, points: np.ndarray, k: int, sq_radii: np.ndarray, max_bounds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Find each point's ``k`` nearest targets within its squared radius, including ties up to rounding error.

        A leaf is pruned if its lower bound exceeds the point's ``max_bounds`` entry or its current k-th distance.
        Returns the point indices, target indices, distances, and the lower bound of each target's leaf.
        """
        results = []
        for start in range(0, len(points), QUERY_BATCH_SIZE):
            batch = slice(start, start + QUERY_BATCH_SIZE)
            rows, target_idx, bounds = self._search(
                points[batch], k, sq_radii[batch], max_bounds[batch]
            )
            distances = np.linalg.norm(
                points[start + rows] - self.targets[target_idx], axis=1
            )
            results.append((start + rows, target_idx, distances, bounds))
        return tuple(map(np.concatenate, zip(*results)))

    def _search(
        self, points: np.ndarray, k: int, sq_radii: np.ndarray, max_bounds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        bounds = np.empty((len(self.offsets) - 1, len(points)))
        nearest_leaf = np.empty(len(points), int)
        for start in range(0, len(points), BLOCK_ROWS):
            sq_dists, block_bounds = self.leaves.bounds(
                points[start : start + BLOCK_ROWS]
            )
            (
                bounds[:, start : start + BLOCK_ROWS],
                nearest_leaf[start : start + BLOCK_ROWS],
            ) = block_bounds.T, sq_dists.argmin(axis=1)
        left, right, error = _distance_factors(points, self.targets[self.order])
        best_sq_dists = np.repeat(sq_radii[:, np.newaxis], k, axis=1)
        limits = sq_radii * TOLERANCE_FACTOR + 2 * error
        results = [(np.empty(0, int), np.empty(0, int), np.empty(0), np.empty(0))]
        # Search the nearest leaf first, since it shrinks the radius the most.
        is_nearest = nearest_leaf == np.arange(len(bounds))[:, np.newaxis]
        for pass_mask in (is_nearest, ~is_nearest):
            for leaf, point_mask in enumerate(pass_mask & (bounds <= max_bounds)):
                rows = np.flatnonzero(point_mask & (bounds[leaf] <= limits))
                sq_dists = (
                    right[self.offsets[leaf] : self.offsets[leaf + 1]] @ left[rows].T
                )
                hits = np.flatnonzero(sq_dists.min(axis=0) <= limits[rows])
                if len(hits):
                    rows, sq_dists = rows[hits], sq_dists[:, hits].T
                    best_sq_dists[rows] = np.partition(
                        np.hstack([best_sq_dists[rows], sq_dists]), k - 1, axis=1
                    )[:, :k]
                    limits[rows] = (
                        np.maximum(best_sq_dists[rows, -1], 0) * TOLERANCE_FACTOR
                        + 2 * error[rows]
                    )
                    row, col = np.nonzero(sq_dists <= limits[rows, np.newaxis])
                    results.append(
                        (
                            rows[row],
                            self.offsets[leaf] + col,
                            sq_dists[row, col],
                            bounds[leaf, rows[row]],
                        )
                    )
        rows, positions, sq_dists, leaf_bounds = map(np.concatenate, zip(*results))
        within_limit = sq_dists <= limits[rows]
        return (
            rows[within_limit],
            self.order[positions[within_limit]],
            leaf_bounds[within_limit],
        )


def k_means(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Fit up to ``num_pivots`` pivots to a randomly ordered sample. A few Lloyd iterations balance the cells."""
    pivots = sample[
        np.sort(np.unique(sample, axis=0, return_index=True)[1])[:num_pivots]
    ]
    for _ in range(LLOYD_STEPS):
        _, labels, sizes = np.unique(
            nearest_pivot(sample, pivots), return_inverse=True, return_counts=True
        )
        pivots = np.column_stack(
            [np.bincount(labels, coords) / sizes for coords in sample.T]
        )
    return pivots


def nearest_pivot(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    blocks = np.array_split(points, math.ceil(len(points) / BLOCK_ROWS))
    return np.concatenate(
        [squared_distances(block, pivots)[0].argmin(axis=1) for block in blocks]
    )


def squared_distances(
    points: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise squared distances from one matrix product, and a column of per-point rounding error bounds."""
    left, right, error = _distance_factors(points, targets)
    return left @ right.T, error[:, np.newaxis]


def _distance_factors(
    points: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return two matrices whose row dot products are squared distances, and per-point rounding error bounds.

    The origin is moved to the first target to preserve precision for small distances.
    """
    points = points - targets[0]
    targets = targets - targets[0]
    point_sq_norms = (points**2).sum(axis=1)
    target_sq_norms = (targets**2).sum(axis=1)
    left = np.column_stack([-2 * points, point_sq_norms, np.ones(len(points))])
    return (
        left,
        np.column_stack([targets, np.ones(len(targets)), target_sq_norms]),
        MATMUL_ERROR_BOUND * (point_sq_norms + target_sq_norms.max()),
    )
