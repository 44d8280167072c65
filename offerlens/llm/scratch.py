"""Materialise intermediate tables in the session's shared folder so that they survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from offerlens.session import overriding
from offerlens.sources.files import FileStore
from offerlens.sources.workspace import new_run_folder

Store = Callable[[DataFrame], DataFrame]

# Shuffle files are never read again once a table is written, so clean them up immediately to free disk space.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def stored(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet, by default in a new shared folder, and read it back.

    Besides truncating the lineage, this lets adaptive query execution (AQE) split the skewed partitions of a
    later join, which it does not do when one side comes directly from an aggregation.
    """
    spark = df.sparkSession
    path = path or new_run_folder(spark)
    with overriding(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary shared folder that is deleted on exit."""
    folder = new_run_folder(spark)
    try:
        yield folder
    finally:
        FileStore(spark, folder).remove(".")


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like :func:`stored` whose tables are deleted on exit."""
    with scratch_folder(spark) as folder:
        yield lambda df: stored(df, f"{folder}/{uuid.uuid4().hex}")
