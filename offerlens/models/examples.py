"""Prepare examples for trainers and classifiers, with all features assembled into one array column."""

from __future__ import annotations

import math
import threading
import weakref
from collections.abc import Callable, Hashable, Sequence
from typing import Any

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from offerlens.functions import array, quote
from offerlens.operators.labels import ClassCounts, filter_labelled
from offerlens.operators.sampling import stratified_split
from offerlens.session import get_shuffle_partitions
from offerlens.sources.workspace import materialize

KEY, INPUTS = "key", "inputs"

# Partitions should amortise scheduling overhead yet fit in memory. Fitted models do not depend on this partitioning.
MIN_ROWS_PER_TASK = 30_000
MAX_ROWS_PER_TASK = 500_000

_fit_cache = weakref.WeakKeyDictionary()


def with_inputs(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the ``inputs`` array column, with feature values in the given order."""
    feature_array = expr(array(f"double({quote(name)})" for name in features))
    return df.select("*", feature_array.alias(INPUTS, metadata={"size": len(features)}))


def input_size(df: DataFrame) -> int:
    """Return the feature count that :func:`with_inputs` stores in the column metadata."""
    return df.schema[INPUTS].metadata["size"]


def input_table(df: DataFrame) -> DataFrame:
    """Expand the ``inputs`` array into one column per feature, dropping all other columns."""
    return df.selectExpr(*(f"{INPUTS}[{i}] AS x{i}" for i in range(input_size(df))))


def with_vector(df: DataFrame) -> DataFrame:
    """Add the inputs as the vector column that MLlib expects."""
    return df.withColumn("features", array_to_vector(INPUTS))


def training_examples(
    df: DataFrame, features: Sequence[str], key_col: str, label_col: str
) -> DataFrame:
    """Materialize the labelled rows as ``(key, label, inputs)`` for reuse by subsequent fits."""
    n_rows = ClassCounts.count(df, label_col).require_both().total
    parallelism = min(
        math.ceil(n_rows / MIN_ROWS_PER_TASK), get_shuffle_partitions(df.sparkSession)
    )
    n_partitions = max(parallelism, math.ceil(n_rows / MAX_ROWS_PER_TASK))
    examples = (
        with_inputs(filter_labelled(df, label_col), features)
        .select(key_col, label_col, INPUTS)
        .toDF(KEY, "label", INPUTS)
    )
    return materialize(examples.repartition(n_partitions, KEY))


def partition_for_fit(
    examples: DataFrame,
    n_rows: int,
    max_rows: int | None,
    rows_per_task: int,
    seed: int,
) -> DataFrame:
    """Partition and sort examples by key, first taking a stratified sample of ``max_rows`` if ``n_rows`` exceeds it."""
    if max_rows is not None and n_rows > max_rows:
        # Subtract half a row because the split rounds its size up to a whole number of rows.
        examples = stratified_split(
            examples, KEY, "label", {"fit": (max_rows - 0.5) / n_rows}, seed
        )
        examples = examples.filter("split = 'fit'")
        n_rows = max_rows
    partitioned_df = examples.select(KEY, "label", INPUTS).repartition(
        math.ceil(n_rows / rows_per_task), KEY
    )
    return partitioned_df.sortWithinPartitions(KEY)


def limit_examples(
    examples: DataFrame, n_rows: int, max_rows: int | None, seed: int
) -> tuple[DataFrame, int]:
    """Return the training examples and their row count, downsampled to ``max_rows`` if it is set and exceeded."""
    if max_rows is None or n_rows <= max_rows:
        return examples, n_rows
    return (
        partition_for_fit(examples, n_rows, max_rows, MAX_ROWS_PER_TASK, seed),
        max_rows,
    )


def enable_fit_cache(examples: DataFrame) -> DataFrame:
    """Cache :func:`get_or_compute` results across fits on this DataFrame instance. Its rows must not change."""
    _fit_cache.setdefault(examples, {})
    return examples


def class_sizes(examples: DataFrame) -> ClassCounts:
    """Return the row count per class, cached if :func:`enable_fit_cache` was called on ``examples``."""
    return get_or_compute(
        examples, "sizes", lambda: ClassCounts.count(examples, "label")
    )


def get_or_compute(
    examples: DataFrame, cache_key: Hashable, compute: Callable[[], Any]
) -> Any:
    """Return ``compute()``, cached under ``cache_key`` if :func:`enable_fit_cache` was called on ``examples``."""
    lock, cached = _fit_cache.get(examples, {}).setdefault(
        cache_key, (threading.Lock(), [])
    )
    with lock:
        if not cached:
            cached.append(compute())
    return cached[0]
