"""Lightweight metadata operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class FileStore:
    """Hadoop FileSystem wrapper for files under ``root``, which may be a local, HDFS or object-store path."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._make_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._make_path(root)
        self._system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified root path, which resolves to the same location for every reader."""
        return self._system.makeQualified(self._root).toString()

    def uri(self) -> str:
        """Return the percent-encoded qualified root, for libraries that expect a URI."""
        return self._system.makeQualified(self._root).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether the root path exists."""
        return self._system.exists(self._root)

    def is_file(self) -> bool:
        """Return whether the root is a single file rather than a directory."""
        return self._system.isFile(self._root)

    def has_data(self) -> bool:
        """Return whether the root is, or directly contains, an entry Spark would read. Stops at the first match."""
        entries = self._system.listStatusIterator(self._root)
        while entries.hasNext():
            if not entries.next().getPath().getName().startswith(("_", ".")):
                return True
        return False

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        path = self._path(folder)
        if not self._system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(path)
        )

    def size(self, name: str) -> int:
        """Return the size of a file or directory in bytes."""
        return self._system.getContentSummary(self._path(name)).getLength()

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Create a small file atomically by renaming a temporary file. The target must not already exist."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        target_path = self._path(name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"{target_path.toString()} was created by another writer"
            )

    def remove(self, name: str) -> None:
        """Recursively delete a file or directory created by the caller."""
        self._system.delete(self._path(name), True)

    def _path(self, name: str):
        return self._make_path(self._root, name)
