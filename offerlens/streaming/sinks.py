"""Streaming sinks with exactly-once semantics across query restarts.

Spark replays the last micro-batch after a restart, so each sink is idempotent.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from offerlens.session import overriding
from offerlens.sources.stages import Stage

# A transform returns a context manager so that caches or temporary tables stay alive until its output is written.
Transform = Callable[[DataFrame], AbstractContextManager[DataFrame]]

# Serialize startup: concurrent streams would mistake each other's temporary overrides for the session's config.
_start_lock = threading.Lock()

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
# State keyed by account, customer or text outgrows the default on-heap store. RocksDB keeps it on disk; all
# instances on an executor share one memory limit, and disk preallocation is disabled.
_ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.maxMemoryUsageMB": "256",
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
}


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings for streaming queries.

    By default a query processes all available files, at most ``files_per_batch`` per micro-batch, and
    terminates. With ``every``, such as ``"5 minutes"``, it keeps running and polls for new files at that interval.
    """

    files_per_batch: int = 10_000
    every: str | None = None

    def run(self, spark: SparkSession, *writers: DataStreamWriter) -> None:
        """Run queries concurrently until all have terminated. If one fails, the others are stopped.

        Queries use the RocksDB state store unless the session configures another provider.
        """
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        active_queries = []
        try:
            with _start_lock, overriding(spark, _get_missing_state_conf(spark)):
                for writer in writers:
                    active_queries.append(writer.trigger(**trigger).start())
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in active_queries:
                query.stop()


def upsert_sink(
    aggregated_df: DataFrame,
    stage: Stage,
    keys: Sequence[str],
    transform: Transform = nullcontext,
) -> DataStreamWriter:
    """Upsert a streaming aggregate into a stage by key, applying ``transform`` to each micro-batch.

    A micro-batch contains the new totals for its updated keys rather than increments, so replays
    are idempotent.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with transform(batch_df) as transformed_df:
            stage.upsert(transformed_df, keys)

    return _with_checkpoint_location(
        aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        stage.path,
    )


def batch_sink(
    stream_df: DataFrame, stage: Stage, transform: Transform
) -> DataStreamWriter:
    """Apply ``transform`` to each micro-batch and append it to a stage, skipping batches already committed."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= stage.details().get("micro_batch", -1):
            # Stateful operators commit their state only if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        with transform(batch_df) as transformed_df:
            stage.append(transformed_df, micro_batch=batch_id)

    return _with_checkpoint_location(
        stream_df.writeStream.foreachBatch(append_batch), stage.path
    )


def file_sink(
    stream_df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataStreamWriter:
    """Append to a Parquet directory using Spark's file sink, whose metadata log excludes files from failed batches."""
    # Rebalance to write a few large files per partition and split skewed partitions across tasks.
    writer = (
        stream_df.hint("rebalance", *partition_by)
        .writeStream.format("parquet")
        .option("path", path)
    )
    return _with_checkpoint_location(
        writer.partitionBy(*partition_by) if partition_by else writer, path
    )


def _with_checkpoint_location(writer: DataStreamWriter, path: str) -> DataStreamWriter:
    """Store the checkpoint inside the output directory so that the two are always moved or deleted together."""
    return writer.option("checkpointLocation", f"{path}/_checkpoint")


def _get_missing_state_conf(spark: SparkSession) -> dict[str, str]:
    return {
        key: value
        for key, value in _ROCKSDB_STATE_CONF.items()
        if spark.conf.get(key, None) is None
    }
