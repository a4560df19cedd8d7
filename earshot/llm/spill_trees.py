"""A forest of random-projection trees whose splits overlap.

Each level of a tree projects unit vectors onto a random direction, and each node splits near the median
of its own vectors. A vector's *primary leaf* is the one reached by following its side of every split. A
vector near a split also *spills* to the other side, where its neighbours may be (Liu et al., "An
Investigation of Practical Approximate Nearest Neighbor Algorithms", 2004).
"""

import math
from dataclasses import dataclass

import numpy as np

# Deeper nodes share the sample of their ancestor at this level.
_FITTED_LEVELS = 6
_MAX_SPILLED_SHARE = 0.25
# Candidate offsets from the median, in margins. Splitting through a near-duplicate cluster would double its rows.
_SPLIT_OFFSETS = (0, 2, -2, 4, -4, 6, -6)


def _find_best_split(projections: np.ndarray, margin: float) -> float:
    """Return a threshold with low spill and imbalance, or infinity to leave a dense node unsplit."""
    candidates = np.median(projections) + margin * np.array(_SPLIT_OFFSETS)
    offsets = projections - candidates[:, None]
    spill_rate = (abs(offsets) < margin).mean(axis=1)
    imbalance = abs((offsets >= 0).mean(axis=1) - 0.5)
    best = np.argmin(spill_rate + imbalance**2)
    return candidates[best] if spill_rate[best] <= _MAX_SPILLED_SHARE else np.inf


@dataclass(frozen=True)
class Tree:
    """A spill tree: a direction per level, a threshold per level and fitted node, and the overlap half-width."""

    directions: np.ndarray
    cuts: np.ndarray
    margin: float

    @classmethod
    def grow(
        cls, sample: np.ndarray, depth: int, margin: float, rng: np.random.Generator
    ) -> "Tree":
        """Fit a tree by recursively splitting a sample."""
        directions = rng.normal(size=(depth, sample.shape[1]))
        directions /= np.linalg.norm(directions, axis=1, keepdims=True)
        thresholds = np.full((depth, 2**_FITTED_LEVELS), np.inf)
        nodes = np.zeros(len(sample), np.int64)
        for level, projections in enumerate(directions @ sample.T):
            for node in np.unique(nodes):
                thresholds[level, node] = _find_best_split(
                    projections[nodes == node], margin
                )
            if level < _FITTED_LEVELS:
                nodes = 2 * nodes + (projections >= thresholds[level, nodes])
        return cls(directions, thresholds, margin)

    def route(self, vectors: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices into ``vectors`` and the leaves they reach: primary leaves first, then spills."""
        rows = np.arange(len(vectors))
        nodes = np.zeros(len(vectors), np.int64)
        for level, projections in enumerate(self.directions[:depth] @ vectors.T):
            offsets = (
                projections[rows]
                - self.cuts[level, nodes >> max(level - _FITTED_LEVELS, 0)]
            )
            nodes = 2 * nodes + (offsets >= 0)
            is_spilled = abs(offsets) < self.margin
            rows = np.concatenate([rows, rows[is_spilled]])
            nodes = np.concatenate([nodes, nodes[is_spilled] ^ 1])
        return rows, nodes


@dataclass(frozen=True)
class Forest:
    """A set of spill trees, with the number needed at each depth to reach the target recall."""

    trees: list[Tree]
    trees_needed: list[int]

    @classmethod
    def grow(
        cls,
        sample: np.ndarray,
        depth: int,
        cosine: float,
        spill: float,
        miss_rate: float,
        seed: int,
    ) -> "Forest":
        """Fit enough trees to miss about ``miss_rate`` of the pairs whose similarity is exactly ``cosine``.

        Single-tree recall is estimated on the sample using synthetic neighbours. The overlap on each
        side of a split is ``spill`` times the typical distance between such a pair's projections.
        """
        rng = np.random.default_rng(seed)
        std_dev = math.sqrt((2 - 2 * cosine) / sample.shape[1])
        trees = [Tree.grow(sample, depth, spill * std_dev, rng)]
        neighbours = cosine * sample + rng.normal(
            scale=std_dev * math.sqrt((1 + cosine) / 2), size=sample.shape
        )
        trees_needed = [1]
        for levels in range(1, depth + 1):
            sample_leaves = trees[0].route(sample, levels)[1]
            rows, neighbour_leaves = trees[0].route(neighbours, levels)
            recall = ((sample_leaves[rows] == neighbour_leaves).sum() + 1) / (
                len(sample) + 2
            )
            trees_needed.append(math.ceil(math.log(miss_rate) / math.log(1 - recall)))
        trees += [
            Tree.grow(sample, depth, spill * std_dev, rng)
            for _ in range(1, max(trees_needed))
        ]
        return cls(trees, trees_needed)

    def route(
        self, vectors: np.ndarray, depth: int
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each vector's primary leaf per tree and all its leaves. Tree ``t``'s ids start at ``t << depth``."""
        routes = [
            tree.route(vectors, depth)
            for tree in self.trees[: self.trees_needed[depth]]
        ]
        rows = np.concatenate([rows for rows, _ in routes])
        leaves = [
            (tree_index << depth) + nodes
            for tree_index, (_, nodes) in enumerate(routes)
        ]
        leaves_by_row = np.concatenate(leaves)[np.argsort(rows, kind="stable")]
        primary_leaves = np.column_stack(
            [tree_leaves[: len(vectors)] for tree_leaves in leaves]
        )
        return primary_leaves, np.split(
            leaves_by_row, np.cumsum(np.bincount(rows))[:-1]
        )
