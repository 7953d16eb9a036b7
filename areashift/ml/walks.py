"""Incremental scoring of the risk model along a feature permutation.

A *walk* starts from a background area and replaces its feature values with the target area's, one at a time.
Consecutive steps differ in a single feature, so scoring each from scratch would repeat nearly all the work. The RBF
kernel is a product over the features, so each step updates one factor. A tree's exit leaf is found by intersecting
per-feature leaf bitmasks, so each step re-evaluates only the trees that split on its feature (QuickScorer; Lucchese
et al., 2015). The scores match the model's own; no approximation is involved.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.ml import Model

from areashift.ml.calibration import Sigmoid
from areashift.ml.risk_model import RiskModel
from areashift.ml.scaling import Scaler
from areashift.ml.svm import MARGIN_DECIMALS, KernelSvmModel

# A tree's leaves must fit in a 64-bit mask.
MAX_TREE_DEPTH = 6
_TREE_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


@dataclass(frozen=True)
class Trees:
    """A bitmask representation of the trees of several ensembles.

    Attributes:
        bounds: The offsets that delimit each ensemble's trees.
        values: The weighted leaf values, indexed by tree and leaf.
        users: Per feature, the indices of the trees that split on it.
        cuts: Per feature, the sorted split thresholds.
        admits: Per feature, bitmasks of the reachable leaves, indexed by tree in ``users`` and bin between ``cuts``.
    """

    bounds: list[int]
    values: np.ndarray
    users: list[np.ndarray]
    cuts: list[np.ndarray]
    admits: list[np.ndarray]

    @classmethod
    def of(cls, ensembles: Sequence[Model], num_features: int) -> "Trees":
        trees, offsets, unbounded_box = (
            [],
            [0],
            np.tile([[-np.inf], [np.inf]], num_features),
        )
        for ensemble in ensembles:
            nodes = iter(_TREE_NODE_PATTERN.findall(ensemble.toDebugString))
            trees += [
                list(_parse_tree_leaves(nodes, unbounded_box, weight))
                for weight in ensemble.treeWeights
            ]
            offsets.append(len(trees))
        max_leaves = max(map(len, trees))
        leaf_values = np.zeros((len(trees), max_leaves))
        boxes = np.tile(unbounded_box, (len(trees), max_leaves, 1, 1))
        for i, leaves in enumerate(trees):
            leaf_values[i, : len(leaves)], boxes[i, : len(leaves)] = zip(*leaves)
        mask_dtype = np.min_scalar_type(2**max_leaves - 1)
        leaf_bits = np.array(
            [
                [(leaf < len(leaves)) << leaf for leaf in range(max_leaves)]
                for leaves in trees
            ],
            mask_dtype,
        )

        tree_indices, thresholds, leaf_masks = [], [], []
        for feature_bounds in boxes.transpose(3, 0, 1, 2):
            tree_indices.append(
                np.flatnonzero(np.isfinite(feature_bounds).any(axis=(1, 2)))
            )
            thresholds.append(np.unique(feature_bounds[np.isfinite(feature_bounds)]))
            leaf_bounds = feature_bounds[tree_indices[-1], :, :, None]
            upper_edges = np.append(thresholds[-1], np.inf)
            reachable = (leaf_bounds[:, :, 0] < upper_edges) & (
                upper_edges <= leaf_bounds[:, :, 1]
            )
            leaf_masks.append(
                (reachable * leaf_bits[tree_indices[-1], :, None]).sum(
                    axis=1, dtype=mask_dtype
                )
            )
        return cls(offsets, leaf_values, tree_indices, thresholds, leaf_masks)

    def prepare(self, z: np.ndarray) -> list[np.ndarray]:
        """Return, per feature, each area's bitmask of reachable leaves in the trees that split on that feature."""
        return [
            leaf_masks.take(thresholds.searchsorted(feature_values), axis=1)
            for leaf_masks, thresholds, feature_values in zip(
                self.admits, self.cuts, z.T
            )
        ]

    def walk(
        self,
        area_masks: list[np.ndarray],
        background_masks: list[np.ndarray],
        order: np.ndarray,
    ) -> np.ndarray:
        """Return the sums of the weighted leaf values, indexed by step, ensemble and area."""
        (num_trees, max_leaves), num_areas = self.values.shape, area_masks[0].shape[1]
        suffix_masks = np.full(
            (len(order) + 1, num_trees, 1), 2**max_leaves - 1, area_masks[0].dtype
        )
        prefix_masks = suffix_masks[0].repeat(num_areas, axis=1)
        for step, feature in enumerate(order):
            suffix_masks[: step + 1, self.users[feature]] &= background_masks[feature]

        def get_leaf_values(
            tree_indices: np.ndarray, leaf_masks: np.ndarray
        ) -> np.ndarray:
            return self.values.take(
                np.bitwise_count(~leaf_masks & (leaf_masks - 1))
                + max_leaves * tree_indices[:, None]
            )

        leaf_values = get_leaf_values(np.arange(num_trees), suffix_masks[0]).repeat(
            num_areas, axis=1
        )
        ensemble_sums = [
            [
                leaf_values[start:stop].sum(axis=0)
                for start, stop in pairwise(self.bounds)
            ]
        ]
        for step, feature in enumerate(order, 1):
            tree_indices = self.users[feature]
            prefix_masks[tree_indices] = updated_masks = (
                prefix_masks[tree_indices] & area_masks[feature]
            )
            leaf_values[tree_indices] = get_leaf_values(
                tree_indices, updated_masks & suffix_masks[step, tree_indices]
            )
            ensemble_sums.append(
                [
                    leaf_values[start:stop].sum(axis=0)
                    for start, stop in pairwise(self.bounds)
                ]
            )
        return np.array(ensemble_sums)


@dataclass(frozen=True)
class Machine:
    """The parameters of a ``KernelSvmModel``, extracted for incremental scoring."""

    gamma: float
    landmarks: np.ndarray
    weights: np.ndarray
    intercept: float
    sigmoid: Sigmoid

    @classmethod
    def of(cls, svm: KernelSvmModel) -> "Machine":
        params = (
            np.array(svm.getOrDefault(name))
            for name in ("gamma", "landmarks", "weights", "intercept")
        )
        return cls(*params, Sigmoid(*svm.getOrDefault("sigmoid")))

    def prepare(self, z: np.ndarray) -> np.ndarray:
        """Return the kernel factors, indexed by feature, area and landmark."""
        factors = np.subtract(z.T[:, :, None], self.landmarks.T[:, None, :], order="C")
        factors *= factors
        factors *= -self.gamma
        return np.exp(factors, out=factors)

    def walk(
        self,
        area_factors: np.ndarray,
        background_factors: np.ndarray,
        order: np.ndarray,
    ) -> np.ndarray:
        """Return the SVM probabilities, indexed by step and area."""
        suffix_products = np.vstack(
            [self.weights, background_factors[order[::-1], 0]]
        ).cumprod(axis=0)[::-1]
        prefix_product = np.ones(area_factors.shape[1:])
        weighted_sums = [prefix_product @ suffix_products[0]]
        for step, feature in enumerate(order, 1):
            prefix_product *= area_factors[feature]
            weighted_sums.append(prefix_product @ suffix_products[step])
        return self.sigmoid.at(
            np.round(np.array(weighted_sums) + self.intercept, MARGIN_DECIMALS)
        )


@dataclass(frozen=True)
class WalkScorer:
    """An executor-side risk model scorer. ``parts`` holds the trees of all members, followed by each member's SVM."""

    scaler: Scaler
    parts: list[Trees | Machine]
    calibrations: list[Sigmoid]

    @classmethod
    def of(cls, model: object) -> "WalkScorer | None":
        """Build a scorer, or return None unless ``model`` is a risk model with known calibrations and shallow trees."""
        if not (isinstance(model, RiskModel) and model.calibrations):
            return None
        ensembles = [
            stage
            for member in model.members
            for stage in member.stages
            if hasattr(stage, "treeWeights")
        ]
        if any(ensemble.getMaxDepth() > MAX_TREE_DEPTH for ensemble in ensembles):
            return None
        svms = (Machine.of(member.stages[0]) for member in model.members)
        return cls(
            model.scaler,
            [Trees.of(ensembles, len(model.features)), *svms],
            model.calibrations,
        )

    def prepare(self, values: np.ndarray) -> list:
        """Standardise a feature matrix with one row per area, and precompute the state reused by every walk."""
        centred = np.where(np.isnan(values), 0, values) - self.scaler.means
        stddevs = np.array(self.scaler.deviations)
        z = np.divide(centred, stddevs, out=np.zeros_like(centred), where=stddevs > 0)
        return [part.prepare(z.astype(np.float32).astype(float)) for part in self.parts]

    def walk(
        self, area_state: list, background_state: list, order: np.ndarray
    ) -> np.ndarray:
        """Return probabilities by step and area. Step k uses the area's values for the first k features in ``order``."""
        ensemble_sums, *svm_probs = (
            part.walk(*states, order)
            for part, *states in zip(self.parts, area_state, background_state)
        )
        forest_probs = (ensemble_sums / np.diff(self.parts[0].bounds)[:, None])[
            :, 0::2
        ].clip(0, 1)
        soft_votes = (
            np.stack(svm_probs, axis=1)
            + forest_probs
            + Sigmoid(2, 0).at(ensemble_sums[:, 1::2])
        ) / 3
        return np.mean(
            [
                sigmoid.at(soft_votes[:, i])
                for i, sigmoid in enumerate(self.calibrations)
            ],
            axis=0,
        )


def _parse_tree_leaves(
    nodes: Iterator[tuple[str, ...]], box: np.ndarray, weight: float
) -> Iterator[tuple[float, np.ndarray]]:
    """Consume one tree from ``nodes`` and yield the weighted value and bounding box of each leaf.

    A box holds each feature's exclusive lower bound and inclusive upper bound.
    """
    feature, threshold, prediction = next(nodes)
    if prediction:
        yield weight * float(prediction), box
        return
    left = box.copy()
    right = box.copy()
    feature_idx = int(feature)
    left[1, feature_idx], right[0, feature_idx] = min(
        box[1, feature_idx], float(threshold)
    ), max(box[0, feature_idx], float(threshold))
    yield from _parse_tree_leaves(nodes, left, weight)
    yield from _parse_tree_leaves(nodes, right, weight)
