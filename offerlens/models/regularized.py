"""Second-order boosting with leaf regularization (Chen and Guestrin 2016), which plain gradient boosting lacks.

Each pass over the data is one Spark job that sums gradients and Hessians per node, feature and bin. A tree
needs one pass per level, so training is pipelined: ``max_depth`` trees grow concurrently, each one level behind
the previous one. A tree's upper splits are therefore chosen on gradients that are stale by a tree or two. Its
final pass, however, runs after all earlier trees are complete: every sum, gain and leaf value comes from that
pass, and splits that no longer meet the constraints are pruned. This costs one pass per tree, not one per level.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import closing
from dataclasses import dataclass, replace
from typing import ClassVar

import numpy as np
from pyspark.sql import DataFrame

from offerlens.models.binned import BinnedRows, row_sample_mask, tree_random
from offerlens.models.classifiers import NodeTableClassifier
from offerlens.models.examples import limit_examples, input_table
from offerlens.models.trees import Tree
from offerlens.operators.distributions import compute_column_quantiles
from offerlens.operators.labels import ClassCounts
from offerlens.operators.sampling import SEED


@dataclass(frozen=True)
class RegularizedTrees:
    """Trainer for boosted trees with log-loss and L1 and L2 regularization of the leaf values.

    A split requires a gain of at least ``min_gain`` and a Hessian sum of at least ``min_leaf_weight`` in each child.
    Rows and features are subsampled per tree. See :class:`BoostedTrees` for the remaining hyperparameters.
    """

    family: ClassVar[str] = "trees"

    n_trees: int = 400
    max_depth: int = 3
    learning_rate: float = 0.05
    row_share: float = 0.75
    feature_share: float = 0.85
    l1: float = 1.5
    l2: float = 1.0
    min_gain: float = 0.1
    min_leaf_weight: float = 5.0
    max_bins: int = 32
    positive_weight: float | None = None
    seed: int = SEED
    max_fit_rows: int | None = None
    rows_per_task: int = 200_000

    def __post_init__(self) -> None:
        if not 2 <= self.max_bins <= 256:
            raise ValueError(f"max_bins lies from 2 to 256, got {self.max_bins}")

    def for_classes(self, counts: ClassCounts) -> RegularizedTrees:
        """Return a trainer that uses the full training set's positive class weight for every fold."""
        counts.require_both()
        return (
            self
            if self.positive_weight
            else replace(self, positive_weight=counts.negative / counts.positive)
        )

    def fit(self, examples: DataFrame) -> NodeTableClassifier:
        """Fit the trees, checkpointing margins to the shared directory during training."""
        counts = ClassCounts.count(examples, "label")
        trainer = self.for_classes(counts)
        train_df, n_rows = limit_examples(
            examples, counts.total, self.max_fit_rows, self.seed
        )
        edges = _bin_edges(train_df, self.max_bins)
        nodes = []
        active_trees = {}
        with closing(BinnedRows(train_df, n_rows, edges, trainer)) as binned:
            for iteration in range(1, self.n_trees + self.max_depth):
                if iteration <= self.n_trees:
                    active_trees[iteration] = Tree.stump(self.max_depth)
                for tree_id, histograms in binned.histograms(active_trees).items():
                    leaf_sums = self._deepen(tree_id, active_trees[tree_id], histograms)
                    if tree_id == iteration + 1 - self.max_depth:
                        nodes += self._finish(
                            tree_id, active_trees[tree_id], leaf_sums, edges
                        )
                        binned.add(active_trees.pop(tree_id))
        return NodeTableClassifier(nodes)

    def draws_row(self, tree_id: int, key_hashes: np.ndarray) -> np.ndarray:
        """Return a tree's row sampling mask, which depends only on the seed, tree ID and row key hashes."""
        return row_sample_mask(self, tree_id, key_hashes)

    def terms(self, label: int, scores: np.ndarray, weight: float) -> list[np.ndarray]:
        """Compute each row's gradient and Hessian."""
        return [(scores - label) * weight, (1 - scores) * scores * weight]

    def _deepen(self, tree_id: int, tree: Tree, histograms: np.ndarray) -> np.ndarray:
        """Apply each leaf's best valid split, if any. Return per-node gradient and Hessian sums, set for leaves only."""
        n_features = histograms.shape[2]
        shuffled_features = tree_random(self.seed, tree_id, 1).permutation(n_features)
        sums = np.zeros((2, len(tree.features)))
        for leaf, left_sums in zip(
            tree.leaves(), histograms.cumsum(axis=-1).swapaxes(0, 1)
        ):
            gains = self._gain(left_sums, left_sums[..., -1:] - left_sums)
            gains[
                shuffled_features[max(round(self.feature_share * n_features), 1) :]
            ] = -np.inf
            feature, split_bin = np.unravel_index(gains.argmax(), gains.shape)
            if gains[feature, split_bin] >= self.min_gain:
                tree.features[leaf], tree.cuts[leaf] = feature, split_bin
                sums[:, 2 * leaf] = left_sums[:, feature, split_bin]
                sums[:, 2 * leaf + 1] = (
                    left_sums[:, feature, -1] - left_sums[:, feature, split_bin]
                )
            else:
                sums[:, leaf] = left_sums[:, feature, -1]
        return sums

    def _finish(
        self, tree_id: int, tree: Tree, sums: np.ndarray, edges: Sequence[np.ndarray]
    ) -> list[tuple]:
        """Prune a tree using its final sums, set its leaf values, and return its node table rows."""
        for node in reversed(np.flatnonzero(tree.features >= 0)):
            sums[:, node] = sums[:, 2 * node] + sums[:, 2 * node + 1]
        nodes, queue = [], [1]
        for node in queue:
            gradient, hessian = sums[:, node].tolist()
            feature = int(tree.features[node])
            gain = (
                float(self._gain(sums[:, 2 * node], sums[:, 2 * node + 1]))
                if feature >= 0
                else -np.inf
            )
            if gain >= self.min_gain:
                threshold = edges[feature][int(tree.cuts[node])]
                nodes.append(
                    (tree_id, node, feature, threshold, gradient, hessian, gain, None)
                )
                queue += [2 * node, 2 * node + 1]
            else:
                value = -self.learning_rate * float(
                    self._shrunk(gradient) / self._damped(hessian)
                )
                tree.features[node], tree.values[node] = -1, value
                nodes.append(
                    (tree_id, node, None, None, gradient, hessian, None, value)
                )
        return nodes

    def _gain(self, left_sums: np.ndarray, right_sums: np.ndarray) -> np.ndarray:
        """Compute split gains from gradient and Hessian sums; ``-inf`` where a child's Hessian sum is too small."""
        node_sums = left_sums, right_sums, left_sums + right_sums
        scores = [
            self._shrunk(gradient) ** 2 / self._damped(hessian)
            for gradient, hessian in node_sums
        ]
        min_hessian = np.minimum(left_sums[1], right_sums[1])
        return np.where(
            (min_hessian >= self.min_leaf_weight) & (min_hessian > 0),
            scores[0] + scores[1] - scores[2],
            -np.inf,
        )

    def _shrunk(self, gradient: np.ndarray) -> np.ndarray:
        return np.sign(gradient) * np.maximum(np.abs(gradient) - self.l1, 0)

    def _damped(self, hessian: np.ndarray) -> np.ndarray:
        return np.maximum(hessian + self.l2, 1e-12)


def _bin_edges(examples: DataFrame, max_bins: int) -> list[np.ndarray]:
    """Return each feature's upper bin edges, except the last bin's, as distinct exact quantiles from the minimum up."""
    df = input_table(examples)
    probs = [i / (max_bins - 1) for i in range(max_bins - 1)]
    quantiles = compute_column_quantiles(
        df, [(name, prob) for name in df.columns for prob in probs]
    )
    return [np.unique([quantiles[name, prob] for prob in probs]) for name in df.columns]
