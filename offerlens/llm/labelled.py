"""Size-limited stratified sampling of labelled documents for classifier training."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, lit, octet_length, xxhash64

from offerlens.functions import constant
from offerlens.llm.corpus import texts
from offerlens.llm.scratch import scratch
from offerlens.llm.tasks import map_partitions


@dataclass(frozen=True)
class LabelledSample:
    """Untruncated sample texts, their 0/1 labels, and the per-label document counts before sampling."""

    texts: list[str]
    labels: np.ndarray
    totals: tuple[int, int]

    @property
    def has_both_labels(self) -> bool:
        """Whether the sample contains both positive and negative examples."""
        return 0 < self.labels.sum() < len(self.labels)

    @property
    def base_rate(self) -> float:
        """The fraction of all labelled documents with label 1, or 0 if there are none."""
        return self.totals[1] / max(sum(self.totals), 1)

    @property
    def log_odds_shift(self) -> float:
        """The shift in the log-odds of label 1 caused by sampling. Add it during fitting to keep scores calibrated."""
        n_positives = int(self.labels.sum())
        return math.log(n_positives / self.totals[1]) - math.log(
            (len(self.labels) - n_positives) / self.totals[0]
        )


def in_fold(fold: int, n_folds: int) -> Column:
    """Test whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def fit_on_sample[Model](
    docs_df: DataFrame,
    labels_df: DataFrame,
    train_fn: Callable[[LabelledSample], Model],
    max_documents: int,
    max_bytes: int,
    seed: int,
) -> Model:
    """Train a model on a hash-based sample, giving each label half of ``max_documents`` and ``max_bytes``.

    ``labels_df`` has columns ``doc_id, label``. Labels that are not 0 or 1 or match no document are ignored, and
    conflicting labels resolve to 1. Documents are deduplicated by id, keeping the lexicographically greatest text.
    Texts that exceed the remaining byte budget are skipped, never truncated. The sample is independent of input
    partitioning. Training runs in an executor task so that only the model is returned to the driver.
    """
    valid_labels_df = (
        labels_df.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max(col("label").cast("int")).alias("label"))
    )
    doc_sizes_df = (
        texts(docs_df)
        .groupBy("doc_id")
        .agg(F.max(octet_length("text")).alias("n_bytes"))
    )
    sampled_labels = {}
    with scratch(docs_df.sparkSession) as store:
        labelled_df = store(doc_sizes_df.join(valid_labels_df, "doc_id"))
        label_counts = tuple(
            labelled_df.selectExpr("count_if(label = 0)", "count_if(label = 1)").first()
        )
        for label in (0, 1):
            remaining_bytes = max_bytes // 2
            hash_ordered_df = labelled_df.filter(col("label") == label).orderBy(
                xxhash64("doc_id", lit(seed)), "doc_id"
            )
            for row in hash_ordered_df.take(max_documents // 2):
                if row.n_bytes <= remaining_bytes:
                    sampled_labels[row.doc_id] = label
                    remaining_bytes -= row.n_bytes

    def fit(rows: Iterable[tuple[int, str]]) -> Model:
        texts_by_id = dict(sorted(rows))
        return train_fn(
            LabelledSample(
                list(texts_by_id.values()),
                np.array([sampled_labels[doc_id] for doc_id in texts_by_id], np.int64),
                label_counts,
            )
        )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        yield [
            [
                pickle.dumps(
                    fit(
                        tuple(row.values())
                        for batch in batches
                        for row in batch.to_pylist()
                    )
                )
            ]
        ]

    if not sampled_labels:
        return fit([])
    sampled_ids_df = docs_df.sparkSession.sql(
        f"SELECT explode({constant(list(sampled_labels), 'array<long>')}) AS doc_id"
    )
    sample_df = (
        texts(docs_df)
        .join(broadcast(sampled_ids_df), "doc_id")
        .groupBy("doc_id")
        .agg(F.max("text"))
    )
    [model_row] = map_partitions(
        sample_df.repartition(1), fit_partition, "model binary"
    ).collect()
    return pickle.loads(model_row.model)
