"""Array-backed decision trees with vectorized prediction."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Takes a feature index and a threshold, and returns a newly allocated mask of the rows above the threshold.
SplitPredicate = Callable[[int, float], np.ndarray]

# Chunk size for leaf value lookups, small enough to stay in the CPU cache.
_LOOKUP_ROWS = 2**14


@dataclass(frozen=True)
class Tree:
    """A tree stored as node-indexed arrays. Node k routes a row to 2k if its feature <= threshold, else to 2k + 1."""

    features: np.ndarray
    cuts: np.ndarray
    values: np.ndarray
    gains: np.ndarray

    @classmethod
    def stump(cls, max_depth: int) -> Tree:
        """Create a single-leaf tree preallocated for ``max_depth`` levels. Leaves have feature index -1."""
        size = 2 ** (max_depth + 1)
        return cls(np.full(size, -1), np.zeros(size), np.zeros(size), np.zeros(size))

    def top(self, depth: int) -> Tree:
        """Return a tree containing only the splits of the first ``depth`` levels."""
        truncated, end = Tree.stump(depth), 2**depth
        truncated.features[:end], truncated.cuts[:end] = (
            self.features[:end],
            self.cuts[:end],
        )
        return truncated

    def leaves(self) -> list[int]:
        """Return the leaf node IDs in ascending order."""
        features, reachable = self.features.tolist(), [1]
        for node in reachable:
            reachable += [2 * node, 2 * node + 1] if features[node] >= 0 else []
        return [node for node in reachable if features[node] < 0]

    def leaves_from_left(self) -> list[int]:
        """Return the leaf node IDs from left to right, regardless of depth."""
        n_levels = len(self.features).bit_length()
        return sorted(
            self.leaves(), key=lambda leaf: leaf << (n_levels - leaf.bit_length())
        )

    def route(self, predicate: SplitPredicate) -> np.ndarray | int:
        """Return each row's leaf index in :meth:`leaves_from_left`, or a scalar 0 if the tree has no splits."""
        dtype = np.int8 if len(self.features) <= 256 else np.int32
        return _route_to_leaves(
            1, self.features.tolist(), self.cuts.tolist(), predicate, dtype
        )[0]

    def rows_in(
        self, nodes: Sequence[int], predicate: SplitPredicate, row_mask: np.ndarray
    ) -> list[np.ndarray]:
        """Return, for each given node, the indices of the rows selected by ``row_mask`` that reach it."""
        masks = {1: row_mask}
        for node in sorted(
            {node >> shift for node in nodes for shift in range(1, node.bit_length())}
        ):
            masks[2 * node + 1] = masks[node] & predicate(
                self.features[node], self.cuts[node]
            )
            masks[2 * node] = masks[node] ^ masks[2 * node + 1]
        return [np.flatnonzero(masks[node]) for node in nodes]

    def add_outputs(self, margins: np.ndarray, predicate: SplitPredicate) -> None:
        """Add each row's leaf value to its margin, in place."""
        values = self.values[self.leaves_from_left()]
        leaf_indices = self.route(predicate)
        if len(values) == 1:
            margins += values
            return
        for start in range(0, len(margins), _LOOKUP_ROWS):
            chunk = slice(start, start + _LOOKUP_ROWS)
            margins[chunk] += values.take(leaf_indices[chunk], mode="wrap")


@dataclass(frozen=True)
class Ensemble:
    """An ensemble of trees whose leaf values sum to a row's margin, the log-odds of class 1."""

    trees: list[Tree]

    @property
    def getNumTrees(self) -> int:
        """The number of trees, named to match the MLlib API."""
        return len(self.trees)

    def margins(
        self, inputs: pa.Array, start: int, base_margin: np.ndarray | float = 0.0
    ) -> Iterator[np.ndarray]:
        """Yield cumulative margins, including ``base_margin``, after each round from ``start + 1`` to the last."""
        columns = to_feature_matrix(inputs)
        margins = np.zeros(len(inputs)) + base_margin
        for tree_index, tree in enumerate(self.trees):
            tree.add_outputs(
                margins, lambda feature, threshold: columns[feature] > threshold
            )
            if tree_index >= start:
                yield margins.copy()


def to_feature_matrix(inputs: pa.Array) -> np.ndarray:
    """Convert an Arrow array of feature vectors to a matrix of shape ``(n_features, n_rows)``."""
    return np.ascontiguousarray(inputs.flatten().to_numpy().reshape(len(inputs), -1).T)


def _route_to_leaves(
    node: int,
    features: Sequence[int],
    thresholds: Sequence[float],
    predicate: SplitPredicate,
    dtype: type,
) -> tuple[np.ndarray | int, int]:
    """Return each row's left-to-right leaf index in the subtree rooted at ``node``, and the subtree's leaf count."""
    if features[node] < 0:
        return 0, 1
    left, n_left = _route_to_leaves(2 * node, features, thresholds, predicate, dtype)
    right, n_right = _route_to_leaves(
        2 * node + 1, features, thresholds, predicate, dtype
    )
    leaf_indices = (
        predicate(features[node], thresholds[node])
        .view(np.int8)
        .astype(dtype, copy=False)
    )
    if n_left + n_right > 2:
        right -= left
        right += n_left
        leaf_indices *= right
        leaf_indices += left
    return leaf_indices, n_left + n_right
