"""Gradient boosting with log-loss (Friedman 2001), using the first tree and step sizes of MLlib's ``GBTClassifier``.

Growing a tree normally takes one pass over the data per level. To avoid most of these, upcoming trees are grown
speculatively as drafts in the same passes, using the current residuals. When boosting reaches a tree, one pass
computes the true histograms for every node of its draft. Splits that are still optimal are kept and only the rest
are regrown: a further pass aggregates just the smaller child of each new split, and its sibling is derived by
histogram subtraction. Because all sums are exact, the trees are identical to those from level-wise growth.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, replace
from functools import partial
from typing import ClassVar

import numpy as np
from pyspark.sql import DataFrame

from offerlens.functions import named
from offerlens.models.binned import BinnedRows, bundled, tree_random
from offerlens.models.classifiers import TreeClassifier
from offerlens.models.examples import (
    limit_examples,
    class_sizes,
    input_table,
    get_or_compute,
)
from offerlens.models.trees import Ensemble, Tree
from offerlens.operators.distributions import COLUMN_KEY, compute_distribution
from offerlens.operators.labels import ClassCounts
from offerlens.operators.ordering import with_running_totals
from offerlens.operators.sampling import SEED

# Variance reductions below this are floating-point noise.
_LEAST_GAIN = 1e-15


@dataclass(frozen=True)
class BoostedTrees:
    """Trainer for gradient-boosted trees with log-loss.

    ``min_leaf`` is a row count. ``row_share`` is sampled per tree and ``feature_share`` per split. Positive
    rows are weighted by ``positive_weight``, which defaults to the negative-to-positive ratio of the training rows.
    ``min_gain`` is the minimum reduction in a node's residual variance required to split it. Leaf values
    are not regularised; see :mod:`offerlens.models.regularized` for that.

    Training uses all rows unless ``max_fit_rows`` limits it to a stratified sample. ``rows_per_task`` is
    the number of rows that justifies another task. The same data and settings produce the same trees on any
    cluster, even after an executor is lost.
    """

    family: ClassVar[str] = "trees"

    n_trees: int = 400
    max_depth: int = 3
    learning_rate: float = 0.05
    row_share: float = 0.75
    feature_share: float = 0.85
    min_leaf: int = 5
    min_gain: float = 0.0
    max_bins: int = 32
    positive_weight: float | None = None
    seed: int = SEED
    max_fit_rows: int | None = None
    rows_per_task: int = 200_000

    def for_classes(self, class_counts: ClassCounts) -> BoostedTrees:
        """Return a trainer with ``positive_weight`` resolved, so every fold uses the full training set's weight."""
        class_counts.require_both()
        return (
            self
            if self.positive_weight
            else replace(
                self, positive_weight=class_counts.negative / class_counts.positive
            )
        )

    def fit(self, examples: DataFrame) -> TreeClassifier:
        """Fit the trees, periodically checkpointing the margins to the shared folder."""
        return TreeClassifier(Ensemble(list(self.grow(examples))))

    def grow(self, examples: DataFrame) -> Iterator[Tree]:
        """Lazily grow and yield the trees of :meth:`fit`. Close the iterator to stop early."""
        self._check_settings()
        class_counts = class_sizes(examples)
        trainer = self.for_classes(class_counts)
        df, n_rows = limit_examples(
            examples, class_counts.total, self.max_fit_rows, self.seed
        )
        edges = get_or_compute(
            df, ("edges", self.max_bins), partial(_bin_edges, df, n_rows, self.max_bins)
        )
        drafts = {}
        with closing(BinnedRows(df, n_rows, edges, trainer)) as binned:
            for tree_no in range(1, self.n_trees + 1):
                tree = trainer._complete(tree_no, drafts, binned)
                yield _bins_to_thresholds(tree, edges)
                if tree_no < self.n_trees:
                    binned.add(tree)

    def terms(self, label: int, scores: np.ndarray, weight: float) -> list[np.ndarray]:
        """Return each row's weighted residual."""
        return [(label - scores) * weight]

    def _check_settings(self) -> None:
        for name in ("learning_rate", "row_share", "feature_share"):
            if not 0 < getattr(self, name) <= 1:
                raise ValueError(
                    f"{name} lies above 0 and at most at 1, got {getattr(self, name)}"
                )
        for name, minimum in {
            "n_trees": 1,
            "max_depth": 0,
            "min_leaf": 1,
            "min_gain": 0,
        }.items():
            if getattr(self, name) < minimum:
                raise ValueError(
                    f"{name} is at least {minimum}, got {getattr(self, name)}"
                )
        if not 2 <= self.max_bins <= 2**16:
            raise ValueError(f"max_bins lies from 2 to {2**16}, got {self.max_bins}")

    def _complete(
        self, tree_no: int, drafts: dict[int, Tree], binned: BinnedRows
    ) -> Tree:
        """Grow a tree from its draft. The first pass also updates the later drafts that fit in the same bundle."""
        depths = dict(
            zip(
                range(tree_no, self.n_trees + 1),
                reversed(range(max(self.max_depth, 1))),
            )
        )
        truncated = {
            i: drafts.get(i, Tree.stump(depth)).top(depth)
            for i, depth in depths.items()
        }
        tree_hists = {
            i: _node_histograms(truncated[i], hist)
            for i, hist in binned.histograms(bundled(truncated)[0]).items()
        }
        node_hists = tree_hists.pop(tree_no)
        drafts.clear()
        drafts |= {
            i: self._revise(i, truncated[i], hists)[0]
            for i, hists in tree_hists.items()
        }

        tree, pending_leaves = self._revise(tree_no, truncated[tree_no], node_hists)
        while pending_leaves:
            leaves, pending_leaves = pending_leaves, []
            for leaf, hist in zip(
                leaves,
                binned.histograms({tree_no: tree}, leaves)[tree_no].swapaxes(0, 1),
            ):
                node_hists[leaf], node_hists[leaf ^ 1] = (
                    hist,
                    node_hists[leaf // 2] - hist,
                )
                for node in (leaf, leaf ^ 1):
                    pending_leaves += self._split(
                        tree_no, tree, node, node_hists[node]
                    )[:1]
        return tree

    def _revise(
        self, tree_no: int, draft: Tree, node_hists: Mapping[int, np.ndarray]
    ) -> tuple[Tree, list[int]]:
        """Return the best tree derivable from a draft's node histograms, and the smaller child of each new split."""
        tree = Tree.stump(self.max_depth)
        queue = [1]
        pending_leaves = []
        for node in queue:
            children = self._split(tree_no, tree, node, node_hists[node])
            if (draft.features[node], draft.cuts[node]) == (
                tree.features[node],
                tree.cuts[node],
            ):
                queue += children
            else:
                pending_leaves += children[:1]
        return tree, pending_leaves

    def _split(
        self, tree_no: int, tree: Tree, node: int, histogram: np.ndarray
    ) -> list[int]:
        """Apply a node's highest-gain split, if any. Return the children that can split further, smaller first."""
        residuals, positives, negatives = histogram.cumsum(axis=-1)
        # The first tree fits labels encoded as -1 and 1, later trees fit the gradient; both predict half the log-odds.
        scale, step = (2, 2) if tree_no == 1 else (4, 2 * self.learning_rate)
        left = np.array(
            [
                scale * residuals,
                self.positive_weight * positives + negatives,
                positives + negatives,
            ]
        )
        right = left[..., -1:] - left
        if node == 1:
            tree.values[1] = step * left[0, 0, -1] / (left[1, 0, -1] or 1)
        gains = self._gains(tree_no, node, left, right)
        feature, cut = divmod(int(gains.argmax()), gains.shape[1])
        if (
            not self.max_depth
            or gains[feature, cut] < max(self.min_gain, _LEAST_GAIN) * left[1, 0, -1]
        ):
            return []
        tree.features[node], tree.cuts[node], tree.gains[node] = (
            feature,
            cut,
            gains[feature, cut],
        )
        child_stats = {
            2 * node: left[:, feature, cut],
            2 * node + 1: right[:, feature, cut],
        }
        for child, (residual, weight, _) in child_stats.items():
            tree.values[child] = step * residual / weight
        return (
            sorted(child_stats, key=lambda child: child_stats[child][2])
            if node.bit_length() < self.max_depth
            else []
        )

    def _gains(
        self, tree_no: int, node: int, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Compute the reduction in weighted squared error for each feature and split point.

        ``left`` and ``right`` hold each child's residual sums, weight sums and row counts.
        """
        with np.errstate(divide="ignore", invalid="ignore"):
            gains = (
                (left[0] / left[1] - right[0] / right[1]) ** 2
                * (left[1] * right[1])
                / left[1, 0, -1]
            )
        gains[np.minimum(left[2], right[2]) < self.min_leaf] = -np.inf
        feature_order = tree_random(self.seed, tree_no, node).permutation(len(gains))
        gains[feature_order[math.ceil(self.feature_share * len(gains)) :]] = -np.inf
        return gains


def _node_histograms(tree: Tree, histograms: np.ndarray) -> dict[int, np.ndarray]:
    """Compute every node's histogram by summing the leaf histograms bottom-up."""
    node_hists = dict(zip(tree.leaves(), histograms.swapaxes(0, 1), strict=True))
    for node in reversed(np.flatnonzero(tree.features >= 0).tolist()):
        node_hists[node] = node_hists[2 * node] + node_hists[2 * node + 1]
    return node_hists


def _bin_edges(rows: DataFrame, n_rows: int, max_bins: int) -> list[np.ndarray]:
    """Compute each feature's bin edges as midpoints between consecutive distinct values.

    Features with at most ``max_bins`` distinct values use every midpoint; others use those nearest their quantiles.
    """
    features_df = input_table(rows)
    counts_df = compute_distribution(features_df, features_df.columns).select(
        "*", *named(one="1", half="value / 2")
    )
    cumulative_df = with_running_totals(
        counts_df, ["value"], ["n", "one", "half"], COLUMN_KEY, with_next=True
    )
    current_bin, next_bin = (
        f"(2 * cum_n {offset}) * {max_bins} DIV (2 * all_n)"
        for offset in ("- n", "+ next_n")
    )
    boundaries_df = cumulative_df.filter(
        f"all_one <= {max_bins} OR next_n IS NULL OR {next_bin} > {current_bin}"
    )
    midpoint = "IF(half + next_half < 2 * next_half, half + next_half, value)"
    edges = {name: [] for name in features_df.columns}
    for name, edge in (
        boundaries_df.filter(f"all_n = {n_rows}")
        .selectExpr(*COLUMN_KEY, midpoint)
        .collect()
    ):
        edges[name].append(edge)
    if not all(edges.values()):
        raise ValueError(
            "boosted trees need finite inputs, found null, NaN or infinite ones"
        )
    return [np.sort(feature_edges)[:-1] for feature_edges in edges.values()]


def _bins_to_thresholds(tree: Tree, edges: Sequence[np.ndarray]) -> Tree:
    thresholds = [
        edges[feature][int(cut)] if feature >= 0 else 0.0
        for feature, cut in zip(tree.features, tree.cuts)
    ]
    return replace(tree, cuts=np.array(thresholds))
