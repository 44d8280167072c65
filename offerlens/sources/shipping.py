"""Distribute this package to executors for tasks that run Python code."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from offerlens.sources.files import FileStore
from offerlens.sources.workspace import new_run_folder

_shipped_contexts = weakref.WeakSet()
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on executors where it is not installed. Runs once per SparkContext."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        package_dir = Path(__file__).parents[1]
        zip_buffer = io.BytesIO()
        if package_dir.is_dir():
            with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
                for source_file in package_dir.rglob("*.py"):
                    archive.write(
                        source_file, source_file.relative_to(package_dir.parent)
                    )
            file_store = FileStore(spark, new_run_folder(spark))
            file_store.create(f"{package_dir.name}-sources.zip", zip_buffer.getvalue())
            spark.sparkContext.addPyFile(
                f"{file_store.qualified()}/{package_dir.name}-sources.zip"
            )
        _shipped_contexts.add(spark.sparkContext)
