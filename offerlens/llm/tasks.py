"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded slices of rows."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from offerlens.session import get_shuffle_partitions
from offerlens.sources.shipping import ship_library

# Intermediate arrays use tens of bytes per byte of text, so limit how much text is processed at once.
SLICE_BYTES = 2**19

# Spark's default of 64 MB per batch is costly because several copies are held, off-heap and in Python.
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch", str(4 * 2**20)
_SUM_BLOCKS = 256

Columns = Sequence[Sequence]


def map_partitions(
    df: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``work`` on the batches of each partition. ``work`` must yield lists of columns in ``schema`` order."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in work(batches):
            if len(columns) and len(columns[0]):
                arrays = [
                    pa.array(column, field.type)
                    for column, field in zip(columns, arrow_schema, strict=True)
                ]
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
        release_memory()

    return df.mapInArrow(process_partition, schema)


def map_slices(
    df: DataFrame,
    work: Callable[[pa.RecordBatch], Columns],
    schema: str,
    by: str = "text",
) -> DataFrame:
    """Run ``work`` on slices of rows that hold about ``SLICE_BYTES`` in the column ``by``."""
    return map_partitions(
        df, lambda batches: map(work, slice_batches(batches, by)), schema
    )


def sum_over_texts(
    df: DataFrame, work: Callable[[Iterator[list[str]]], np.ndarray]
) -> np.ndarray:
    """Run ``work`` on each partition's ``text`` slices and sum the resulting arrays, which must have the same shape.

    The arrays are summed block by block on the executors, so the driver collects only the final result.
    """
    spark = df.sparkSession
    empty_result = work(iter(()))
    dtype = empty_result.dtype
    n_blocks = min(_SUM_BLOCKS, empty_result.size)
    schema = "block int, values binary"

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        values = work(
            batch["text"].to_pylist() for batch in slice_batches(batches)
        ).ravel()
        yield [
            range(n_blocks),
            [block.tobytes() for block in np.array_split(values, n_blocks)],
        ]

    def merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = defaultdict(int)
        for row in (row for batch in batches for row in batch.to_pylist()):
            sums[row["block"]] += np.frombuffer(row["values"], dtype)
        yield [list(sums), [values.tobytes() for values in sums.values()]]

    # Each task emits a full-size array, so coalesce the scan to a few tasks per core.
    text_df = df.select("text").coalesce(
        max(get_shuffle_partitions(spark), 4 * spark.sparkContext.defaultParallelism)
    )
    partial_sums_df = map_partitions(text_df, compute_partial_sums, schema).repartition(
        "block"
    )
    result_bytes = b"".join(
        values
        for _, values in sorted(
            map_partitions(partial_sums_df, merge_partial_sums, schema).collect()
        )
    )
    return (
        np.frombuffer(result_bytes, dtype).reshape(empty_result.shape)
        if result_bytes
        else empty_result
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], by: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices holding at most ``SLICE_BYTES`` in the column ``by``, plus up to one extra row."""
    for batch in batches:
        sizes = pc.binary_length(batch[by]).fill_null(0).to_numpy().astype(np.int64) + 1
        starts = np.flatnonzero(
            np.diff((sizes.cumsum() - sizes) // SLICE_BYTES, prepend=-1)
        )
        for start, end in pairwise([*starts, len(sizes)]):
            yield batch.slice(start, end - start)


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by an integer ``key`` so that all rows with the same key are in one table."""
    buffered, last_key = [], None
    for batch in batches:
        keys = batch[key].to_numpy()
        if keys[-1] != last_key:
            split_index = int(np.searchsorted(keys, keys[-1]))
            if buffered or split_index:
                yield pa.Table.from_batches([*buffered, batch.slice(0, split_index)])
            buffered = []
            last_key = keys[-1]
            batch = batch.slice(split_index)
        buffered.append(batch)
    if buffered:
        yield pa.Table.from_batches(buffered)


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the executors and cap the Arrow batch size, unless the session already sets a limit."""
    ship_library(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF[0], None) is None:
        spark.conf.set(*_ARROW_BATCH_BYTES_CONF)


def release_memory() -> None:
    """Release unused Arrow memory to the OS. Workers are reused and would otherwise stay at peak memory usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
