"""Stratified cross-validation of one or more trainers on the same folds."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame

from offerlens.concurrency import MAX_CONCURRENT_ACTIONS, run_concurrently
from offerlens.functions import named
from offerlens.models.classifiers import Classifier, MllibClassifier
from offerlens.models.examples import KEY, class_sizes, get_or_compute, enable_fit_cache
from offerlens.models.ranking import compress_scores
from offerlens.models.trainers import MllibEstimatorAdapter, Trainer
from offerlens.operators.metrics import evaluate
from offerlens.operators.reshaping import union_all
from offerlens.operators.sampling import SEED, stratified_folds
from offerlens.sources.tables import create_local_table
from offerlens.sources.workspace import materialize

Candidate = Trainer | MllibEstimatorAdapter

_FIT_KEY_SCHEMA = {"candidate_id": "int", "fold": "int", "split": "string"}
_METRIC_SCHEMA = {
    "n_rows": "bigint",
    "n_positive": "bigint",
    "roc_auc": "double",
    "avg_precision": "double",
}

# Models are scored and released in batches of roughly this size to bound memory use and query plan size.
_FITS_PER_BATCH = 4 * MAX_CONCURRENT_ACTIONS


def cross_validate(
    candidates: Sequence[Candidate],
    examples: DataFrame,
    n_folds: int = 5,
    *,
    shuffle: bool = True,
    score_train: bool = False,
    seed: int = SEED,
) -> DataFrame:
    """Fit each candidate once per fold, running fits concurrently, and compute exact metrics.

    Returns row count, positive count, ROC-AUC and average precision per ``candidate_id`` (its index in
    ``candidates``), ``fold`` and ``split``: ``validation`` for the held-out fold and, with ``score_train``,
    ``train`` for the rest. MLlib's ``CrossValidator`` neither stratifies nor reports training scores.
    """
    counts = class_sizes(examples)
    folded = _with_cached_folds(examples, n_folds, shuffle, seed)
    indexed_candidates = [
        (i, candidate.for_classes(counts)) for i, candidate in enumerate(candidates)
    ]
    split_ops = (
        {"train": "!=", "validation": "="} if score_train else {"validation": "="}
    )
    rows = []
    for batch in batched(indexed_candidates, max(_FITS_PER_BATCH // n_folds, 1)):
        fit_keys = [
            (i, fold, split)
            for i, _ in batch
            for fold in range(n_folds)
            for split in split_ops
        ]
        series = [
            f"IF(fold {split_ops[split]} {fold}, score_{i}_{fold}, NULL)"
            for i, fold, split in fit_keys
        ]
        scores = compress_scores(
            _fold_scores(dict(batch), folded, n_folds, score_train), series
        )
        metrics = evaluate(materialize(scores), ["series"], copies="copies").select(
            "series", *_METRIC_SCHEMA
        )
        metrics_by_id = {row.series: row[1:] for row in metrics.collect()}
        rows += [
            (*key, *metrics_by_id.get(series_id, (0, 0, None, None)))
            for series_id, key in enumerate(fit_keys)
        ]
    return create_local_table(
        examples.sparkSession, rows, _FIT_KEY_SCHEMA | _METRIC_SCHEMA
    )


def fold_report(trainer: Trainer, examples: DataFrame, n_folds: int = 5) -> DataFrame:
    """Return metrics for each held-out fold, with their mean and population standard deviation across folds."""
    fold_metrics = cross_validate([trainer], examples, n_folds)
    summary_exprs = {
        f"{stat}_{suffix}": f"{function}({metric}) OVER (PARTITION BY candidate_id)"
        for suffix, metric in (("auc", "roc_auc"), ("ap", "avg_precision"))
        for stat, function in (("mean", "avg"), ("std", "stddev_pop"))
    }
    return fold_metrics.select("fold", *_METRIC_SCHEMA, *named(**summary_exprs))


def score_fold(
    candidate: Candidate, folded: DataFrame, fold: int, score_train: bool = False
) -> DataFrame:
    """Fit on the other folds and score the held-out fold, or all rows if ``score_train`` is set.

    Returns ``key, fold, split, label, score``.
    """
    classifier = _fit_excluding_fold(candidate, folded, fold)
    df = folded if score_train else folded.filter(f"fold = {fold}")
    split_columns = named(
        fold=str(fold), split=f"IF(fold = {fold}, 'validation', 'train')"
    )
    return classifier.with_score(df).select(KEY, *split_columns, "label", "score")


def out_of_fold_scores(
    trainers: Mapping[str, Trainer], examples: DataFrame, n_folds: int = 5
) -> DataFrame:
    """Return ``key, label, fold`` and an out-of-fold score column named after each trainer."""
    counts = class_sizes(examples)
    folded = _with_cached_folds(examples, n_folds)
    fit_tasks = {
        (name, fold): partial(
            _fit_excluding_fold, trainer.for_classes(counts), folded, fold
        )
        for fold in range(n_folds)
        for name, trainer in trainers.items()
    }
    fold_dfs = [folded.filter(f"fold = {fold}") for fold in range(n_folds)]
    for (name, fold), classifier in zip(
        fit_tasks, run_concurrently(examples.sparkSession, fit_tasks.values())
    ):
        fold_dfs[fold] = classifier.with_score(fold_dfs[fold], name)
    return materialize(union_all(fold_dfs).select(KEY, "label", "fold", *trainers))


def _with_cached_folds(
    examples: DataFrame, n_folds: int, shuffle: bool = True, seed: int = SEED
) -> DataFrame:
    """Add a ``fold`` column. If ``examples`` has a fit cache, cross-validation runs reuse the folds and their bins."""
    assign_folds = partial(
        stratified_folds, examples, KEY, "label", n_folds, shuffle, seed
    )
    return get_or_compute(
        examples,
        ("folds", n_folds, shuffle, seed),
        lambda: enable_fit_cache(assign_folds()),
    )


def _fit_excluding_fold(
    candidate: Candidate, folded: DataFrame, fold: int
) -> Classifier | MllibClassifier:
    return candidate.fit(
        get_or_compute(
            folded,
            ("without", fold),
            lambda: enable_fit_cache(folded.filter(f"fold != {fold}")),
        )
    )


def _fold_scores(
    candidates: Mapping[int, Candidate],
    folded: DataFrame,
    n_folds: int,
    score_train: bool,
) -> DataFrame:
    """Return ``label, fold`` and each fit's ``score_<candidate>_<fold>``, reading each row once to score it."""
    columns = {
        (i, fold): f"score_{i}_{fold}" for i in candidates for fold in range(n_folds)
    }
    fit_tasks = [
        partial(_fit_excluding_fold, candidates[i], folded, fold) for i, fold in columns
    ]
    dfs = (
        [folded]
        if score_train
        else [folded.filter(f"fold = {fold}") for fold in range(n_folds)]
    )
    for ((_, fold), name), classifier in zip(
        columns.items(), run_concurrently(folded.sparkSession, fit_tasks)
    ):
        df_index = 0 if score_train else fold
        dfs[df_index] = classifier.with_score(dfs[df_index], name)

    def align_schema(df: DataFrame) -> DataFrame:
        score_exprs = {
            name: name if name in df.columns else "double(NULL)"
            for name in columns.values()
        }
        return df.select("label", "fold", *named(**score_exprs))

    return materialize(union_all(map(align_schema, dfs)))
