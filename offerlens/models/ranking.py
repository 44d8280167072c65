"""Exact ranking of multiple score series over the same rows, such as the fits of a hyperparameter search.

Scores are shuffled as sorted runs rather than individual rows. Each series is range-partitioned into slices of
similar size, and a task merges the runs of one slice at a time. Cut points affect only load balancing, never results.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from offerlens.sources.shipping import ship_library

SLICE = ("series", "slice_no")
RUN = "series long, slice_no long, label long, scores binary, copies binary"

# Longer runs mean fewer shuffle records and faster merges.
_SORTED_ROWS = 50_000
# Target rows per slice, and the number of rows sampled per slice to estimate the cut points.
_SLICE_ROWS = 400_000
_PROBES_PER_SLICE = 20


def compress_scores(rows: DataFrame, series: Sequence[str]) -> DataFrame:
    """Compress scores to ``series, label, score, copies``, preserving class counts, ROC-AUC and average precision.

    ``series`` holds SQL score expressions, indexed from 0. Null, NaN and infinite scores are dropped. Negatives with
    no positive ranked between them are equivalent for both metrics, so they are collapsed into one weighted row.
    """
    ship_library(rows.sparkSession)
    scores = rows.selectExpr(
        "label", *(f"double({score}) AS score_{i}" for i, score in enumerate(series))
    )
    samples = (
        scores.drop("label").sample(_PROBES_PER_SLICE / _SLICE_ROWS, seed=0).collect()
    )
    by_series = np.array(samples, float).reshape(-1, len(series)).T
    cuts = [
        np.sort(sample[np.isfinite(sample)])[_PROBES_PER_SLICE::_PROBES_PER_SLICE]
        for sample in by_series
    ]
    runs = scores.mapInArrow(partial(_runs_by_column, cuts), RUN).groupBy(*SLICE)
    return runs.applyInArrow(
        _compress_slice, "series long, label long, score double, copies long"
    )


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
    """Combine Arrow batches into chunks large enough to sort efficiently, and yield each chunk's columns."""
    batches = (batch for batch in batches if len(batch))
    for first_batch in batches:
        buffered, n_rows = [first_batch], len(first_batch)
        while n_rows < _SORTED_ROWS and (batch := next(batches, None)) is not None:
            buffered.append(batch)
            n_rows += len(batch)
        yield [
            column.combine_chunks()
            for column in pa.Table.from_batches(buffered).columns
        ]


def build_sorted_runs(
    cuts: Sequence[np.ndarray], labels: np.ndarray, series: Iterable[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Yield sorted runs of distinct finite scores and their row counts, per series, slice and class."""
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    for series_id, values in enumerate(series):
        for label, class_scores in enumerate(map(values.take, class_indices)):
            scores, counts = np.unique(
                class_scores[np.isfinite(class_scores)], return_counts=True
            )
            bounds = np.concatenate(
                [[0], np.searchsorted(scores, cuts[series_id]), [len(scores)]]
            )
            if len(nonempty_slices := np.flatnonzero(np.diff(bounds))):
                runs = {
                    "scores": _serialize_runs(scores, bounds),
                    "copies": _serialize_runs(counts.astype(np.int32), bounds),
                }
                keys = {
                    "series": np.full_like(nonempty_slices, series_id),
                    "slice_no": nonempty_slices,
                }
                yield pa.record_batch(
                    keys | {"label": np.full_like(nonempty_slices, label)} | runs
                )


def merge_runs(runs: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge a slice's runs into ascending buckets, and return their scores, negative counts and positive counts.

    Each distinct positive-class score gets a bucket. The negatives between two such scores share one bucket,
    represented by one of their scores. Buckets may be empty.
    """
    labels = runs["label"].to_pylist()

    def deserialize_by_class(column: str, dtype: type) -> list[np.ndarray]:
        buffers = list(zip(labels, runs[column].to_pylist()))
        return [
            np.frombuffer(
                b"".join(buf for run_label, buf in buffers if run_label == label), dtype
            )
            for label in (0, 1)
        ]

    (neg_scores, pos_scores), counts = deserialize_by_class(
        "scores", np.float64
    ), deserialize_by_class("copies", np.int32)
    thresholds, pos_ranks = np.unique(pos_scores, return_inverse=True)
    neg_ranks = np.searchsorted(thresholds, neg_scores)
    bucket_ids = (
        2 * neg_ranks + (np.append(thresholds, np.inf)[neg_ranks] == neg_scores),
        2 * pos_ranks + 1,
    )
    scores = np.zeros(2 * len(thresholds) + 1)
    scores[bucket_ids[0]], scores[1::2] = neg_scores, thresholds
    return scores, *(
        np.bincount(ids, weights, len(scores)).astype(float)
        for ids, weights in zip(bucket_ids, counts)
    )


def _serialize_runs(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Serialize the values between consecutive distinct bounds into one binary element each."""
    offsets = (np.unique(bounds) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(values)],
    )


def _runs_by_column(
    cuts: Sequence[np.ndarray], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for columns in coalesce_batches(batches):
        values = (column.to_numpy(zero_copy_only=False) for column in columns)
        yield from build_sorted_runs(cuts, next(values), values)


def _compress_slice(runs: pa.Table) -> pa.Table:
    scores, *class_counts = merge_runs(runs)
    counts = np.array(class_counts, np.int64)
    labels, buckets = np.nonzero(counts)
    series = np.full_like(buckets, runs["series"][0].as_py())
    return pa.table(
        {
            "series": series,
            "label": labels,
            "score": scores[buckets],
            "copies": counts[labels, buckets],
        }
    )
