"""Early stopping of boosted trees on validation ROC-AUC.

Trees are trained and evaluated in blocks until the stopping criterion is met. Validation margins are
checkpointed at scheduled tree counts, so later blocks do not have to reapply the earlier trees.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from offerlens.functions import named
from offerlens.models.classifiers import TreeClassifier
from offerlens.models.examples import INPUTS, KEY
from offerlens.models.ranking import (
    RUN,
    SLICE,
    coalesce_batches,
    merge_runs,
    build_sorted_runs,
)
from offerlens.models.trainers import BoostedTrees
from offerlens.models.trees import Ensemble
from offerlens.operators.labels import ClassCounts
from offerlens.operators.sampling import SEED, stratified_split
from offerlens.sources.shipping import ship_library
from offerlens.sources.tables import create_local_table
from offerlens.sources.workspace import materialize

PATIENCE = 30
VALIDATION_SHARE = 0.2

# Default hyperparameters for early stopping; ``n_trees`` is the maximum number of rounds.
STOPPING_TREES = BoostedTrees(
    n_trees=500, max_depth=4, row_share=0.8, feature_share=0.8, min_leaf=3
)

# Round of the first margin checkpoint, as a multiple of the patience. Affects only performance, never results.
FIRST_HORIZON = 4

# Target rows per slice when ranking a round's scores, and rows sampled per slice to estimate the cut points.
_SLICE_ROWS = 200_000
_PROBES_PER_SLICE = 50

# Checkpointed margin column. Its metadata records how many trees the margin includes.
_STORED = "_stored_margin"


@dataclass(frozen=True)
class TrainingHistory:
    """The validation ROC-AUC of each round until training stopped, and the best round."""

    aucs: list[float]
    best_round: int
    max_rounds: int

    @property
    def best_auc(self) -> float:
        """The validation ROC-AUC at the best round."""
        return self.aucs[self.best_round - 1]

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the history as a DataFrame with one row per round."""
        rounds_saved = self.max_rounds - self.best_round
        rows = [
            (n, auc, n == self.best_round, self.max_rounds, rounds_saved)
            for n, auc in enumerate(self.aucs, 1)
        ]
        schema = {"round_no": "int", "validation_auc": "double", "is_best": "boolean"}
        return create_local_table(
            spark, rows, schema | {"max_rounds": "int", "rounds_saved": "int"}
        )


def hold_out(
    examples: DataFrame, share: float = VALIDATION_SHARE, seed: int = SEED
) -> tuple[DataFrame, DataFrame]:
    """Split examples into stratified training and validation sets, with ``share`` as the validation fraction."""
    split_df = stratified_split(examples, KEY, "label", {"validation": share}, seed)
    return split_df.filter("split = 'train'").drop("split"), split_df.filter(
        "split = 'validation'"
    ).drop("split")


def fit_with_early_stopping(
    trainer: BoostedTrees,
    examples: DataFrame,
    validation: DataFrame,
    patience: int = PATIENCE,
) -> tuple[TreeClassifier, TrainingHistory]:
    """Fit boosted trees and return the classifier truncated to the best round, with its training history.

    Boosting stops after ``patience`` consecutive rounds without a higher validation ROC-AUC, or at ``trainer.n_trees``.
    """
    if patience < 1:
        raise ValueError(f"patience must be at least one round, got {patience}")
    validation = materialize(validation.select("label", INPUTS))
    ClassCounts.count(validation, "label").require_both()
    checkpoint_rounds = set(
        tree_count_schedule(FIRST_HORIZON * patience, trainer.n_trees)
    )
    classifier = TreeClassifier(Ensemble([]))
    aucs = []
    with closing(trainer.grow(examples)) as tree_iter:
        while len(aucs) < min(best_round(aucs, patience) + patience, trainer.n_trees):
            if len(aucs) in checkpoint_rounds:
                validation = _with_stored_margin(classifier, validation)
            classifier = TreeClassifier(
                Ensemble([*classifier.model.trees, *islice(tree_iter, patience)])
            )
            aucs += auc_by_round(
                classifier, validation, len(aucs), classifier.model.getNumTrees
            )
    best = best_round(aucs, patience)
    return classifier.first_trees(examples.sparkSession, best), TrainingHistory(
        aucs[: best + patience], best, trainer.n_trees
    )


def tree_count_schedule(n_trees: int, max_trees: int) -> Iterator[int]:
    """Yield doubling tree counts, ending with ``max_trees``."""
    while 2 * n_trees <= max_trees:
        yield n_trees
        n_trees *= 2
    yield max_trees


def best_round(aucs: Sequence[float], patience: int) -> int:
    """Return the last round (1-based) to improve ROC-AUC before ``patience`` consecutive rounds without improvement."""
    best = 1
    for round_no, auc in enumerate(aucs, 1):
        if round_no > best + patience:
            break
        if auc > aucs[best - 1]:
            best = round_no
    return best


def auc_by_round(
    classifier: TreeClassifier, validation: DataFrame, start: int, end: int
) -> list[float]:
    """Compute the exact ROC-AUC after each boosting round from ``start + 1`` through ``end``.

    Scores are shuffled as sorted runs rather than individual rows. Concordant pairs are counted within each slice
    of a round's scores, and derived from class counts across slices. Cut points affect only load balancing.
    """
    n_slices = validation.count() // _SLICE_ROWS + 1
    cuts = np.empty((end - start, 0))
    if n_slices > 1:
        sample = classifier.with_margins(
            validation.limit(_PROBES_PER_SLICE * n_slices), start, end
        ).select("margins")
        cuts = np.quantile(
            [row.margins for row in sample.collect()],
            np.arange(1, n_slices) / n_slices,
            axis=0,
        ).T
    ship_library(validation.sparkSession)
    n_stored = (
        validation.schema[_STORED].metadata["n_trees"]
        if _STORED in validation.columns
        else 0
    )
    df = validation.selectExpr(
        "label", INPUTS, _STORED if n_stored else f"0D AS {_STORED}"
    )
    remaining_trees = Ensemble(classifier.model.trees[n_stored:end])
    runs = df.mapInArrow(
        partial(_runs_by_round, remaining_trees, start - n_stored, cuts), RUN
    ).groupBy(*SLICE)
    slices = runs.applyInArrow(
        _count_concordant_pairs,
        "series long, slice_no long, pos double, neg double, wins double",
    )
    positives_above = "sum(pos) OVER (PARTITION BY series ORDER BY slice_no DESC) - pos"
    by_round = slices.select("*", *named(above=positives_above)).groupBy("series")
    aucs = by_round.agg(
        *named(auc="try_divide(sum(wins + above * neg), sum(pos) * sum(neg))")
    )
    return [auc for _, auc in sorted(aucs.collect())]


def _with_stored_margin(classifier: TreeClassifier, validation: DataFrame) -> DataFrame:
    n_trees = classifier.model.getNumTrees
    df = classifier.with_margins(validation, n_trees - 1, n_trees)
    return materialize(
        df.select(
            "label", INPUTS, df.margins[0].alias(_STORED, metadata={"n_trees": n_trees})
        )
    )


def _runs_by_round(
    model: Ensemble, start: int, cuts: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for labels, inputs, base_margins in coalesce_batches(batches):
        yield from build_sorted_runs(
            cuts,
            labels.to_numpy(),
            model.margins(inputs, start, base_margins.to_numpy()),
        )


def _count_concordant_pairs(runs: pa.Table) -> pa.Table:
    """Count a slice's positives, negatives and pairs in which the positive scores higher; ties count as 0.5."""
    _, negatives, positives = merge_runs(runs)
    positives_above = positives.sum() - positives.cumsum() + positives / 2
    counts = {
        "pos": positives.sum(),
        "neg": negatives.sum(),
        "wins": negatives @ positives_above,
    }
    return pa.Table.from_pylist(
        [{name: runs[name][0].as_py() for name in SLICE} | counts]
    )
