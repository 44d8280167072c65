"""Named stages: persisted results that downstream or restarted jobs load by name.

Each write goes to a new Parquet directory and becomes visible once a small commit file is created::

    <root>/<name>/_batch=<number>-<id>/...     immutable data files
    <root>/<name>/_commits/<number>.json       manifest of the stage's data directories

A job that fails mid-write therefore leaves the previous version readable, and a stage can be rebuilt
from its own data. Concurrent writers to the same stage are not supported.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number
from pyspark.sql.types import StructType

from offerlens.sources.files import FileStore
from offerlens.sources.workspace import new_run_folder

# Number of its own commits a long-running writer retains, giving slow readers time to finish before cleanup.
KEPT_COMMITS = 10
# Each upsert or append adds a directory; small directories are compacted once this count is reached.
MAX_FOLDERS = 8

_BATCH = "_batch"
_STAGE_NAME = re.compile(r"[A-Za-z0-9]\w*", re.ASCII)


@dataclass(frozen=True)
class Commit:
    """Manifest describing the state of a stage after a write."""

    batch: str
    folders: list[str]
    schema: dict | None = None
    keys: list[str] = field(default_factory=list)
    details: dict = field(default_factory=dict)
    built_from: str | None = None

    @property
    def number(self) -> int:
        """The 1-based sequence number of this commit in the stage's history."""
        return int(self.batch.partition("-")[0])


class Stage:
    """A persisted result: a table, a saved model, or only ``details`` metadata."""

    def __init__(
        self, spark: SparkSession, path: str, built_from: str | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self._built_from = built_from
        self._files = FileStore(spark, path)
        self._own_commits: list[Commit] = []
        self._own_batches: set[str] = set()

    def head(self) -> Commit | None:
        """Return the latest commit, or None if no write has completed."""
        commit_files = [
            name for name in self._files.names("_commits") if name.endswith(".json")
        ]
        return (
            Commit(**json.loads(self._files.read_text(f"_commits/{commit_files[-1]}")))
            if commit_files
            else None
        )

    def is_current(self) -> bool:
        """Return whether the stage is committed and was built from the inputs it was opened with."""
        head = self.head()
        return head is not None and head.built_from == self._built_from

    def details(self) -> dict:
        """Return the latest commit's metadata, or an empty dict if the stage has no commits."""
        head = self.head()
        return head.details if head else {}

    def locations(self) -> list[str]:
        """Return the fully qualified paths of the current data directories, for catalogs and other tools."""
        head, root = self.head(), self._files.qualified()
        return [f"{root}/{folder}" for folder in head.folders] if head else []

    def read(self) -> DataFrame | None:
        """Return the current snapshot, or None if the stage does not contain a table."""
        head = self.head()
        if head is None or head.schema is None:
            return None
        df = self._scan(head)
        return (
            _get_latest_records(df, head.keys)
            if head.keys and len(head.folders) > 1
            else df
        ).drop(_BATCH)

    def write(self, df: DataFrame, details: Callable[[], dict] = dict) -> DataFrame:
        """Overwrite the stage with ``df`` and read it back. ``details`` is called after the rows are written."""
        batch_id = self._new_batch()
        df.write.parquet(self._location(batch_id))
        self._commit(batch_id, [_batch_folder(batch_id)], df, details=details())
        return self.read()

    def ensure(self, build: Callable[[], DataFrame]) -> Stage:
        """Write the result of ``build()`` unless the stage is already up to date."""
        if not self.is_current():
            self.write(build())
        return self

    def save(
        self, writer: Callable[[str], None] | None = None, **details: object
    ) -> None:
        """Overwrite the stage with ``details`` metadata and any files ``writer`` saves to the path it receives."""
        batch_id = self._new_batch()
        if writer is not None:
            writer(self._location(batch_id))
        self._commit(
            batch_id, [_batch_folder(batch_id)] if writer else [], details=details
        )

    def replace_partitions(
        self,
        df: DataFrame,
        column: str,
        clear: Callable[[str], bool] = lambda value: False,
        even_if_empty: Iterable[str] = (),
    ) -> None:
        """Overwrite the ``column`` partitions present in ``df`` in a single commit.

        Existing partitions whose string value matches the ``clear`` predicate are removed from the stage
        even if nothing replaces them. All other partitions' files are left untouched. Values in
        ``even_if_empty`` get a readable partition directory even if they have no rows.
        """
        head, batch_id = self.head(), self._new_batch()
        df.write.partitionBy(column).parquet(self._location(batch_id))
        written_partitions = {
            partition
            for partition in self._files.names(_batch_folder(batch_id))
            if "=" in partition
        }
        for partition in {
            f"{column}={value}" for value in even_if_empty
        } - written_partitions:
            df.drop(column).limit(0).write.parquet(
                f"{self._location(batch_id)}/{partition}"
            )
            written_partitions.add(partition)
        retained_folders = []
        for folder in head.folders if head else []:
            partition = folder.rpartition("/")[2]
            stored_column, _, value = map(unquote, partition.partition("="))
            if stored_column != column:
                raise ValueError(
                    f"the stage at {self.path} is not partitioned by {column}"
                )
            if partition not in written_partitions and not clear(value):
                retained_folders.append(folder)
        self._commit(
            batch_id,
            retained_folders
            + [
                f"{_batch_folder(batch_id)}/{partition}"
                for partition in sorted(written_partitions)
            ],
            df,
        )

    def upsert(self, df: DataFrame, keys: Sequence[str], **details: object) -> None:
        """Upsert ``df``, which must have one row per key. Existing rows are rewritten only during compaction."""
        head, batch_id = self.head(), self._new_batch()
        retained_folders = head.folders if head else []
        if len(retained_folders) >= MAX_FOLDERS:
            n_to_merge = self._n_to_merge(retained_folders)
            existing_df = self._scan(
                replace(head, folders=retained_folders[-n_to_merge:])
            )
            merged_df = existing_df.unionByName(df.withColumn(_BATCH, lit(batch_id)))
            df = (
                _get_latest_records(merged_df, keys)
                if keys
                else merged_df.hint("rebalance")
            ).drop(_BATCH)
            retained_folders = retained_folders[:-n_to_merge]
        df.write.parquet(self._location(batch_id))
        self._commit(
            batch_id,
            [*retained_folders, _batch_folder(batch_id)],
            df,
            keys=list(keys),
            details=details,
        )

    def append(self, df: DataFrame, **details: object) -> None:
        """Append ``df`` to the stage. Existing rows are rewritten only during compaction."""
        self.upsert(df, (), **details)

    def _n_to_merge(self, folders: Sequence[str]) -> int:
        """Return how many of the newest directories to compact.

        The two newest are always included. An older one is added only if the newer ones total at least half its size.
        """
        sizes = [self._files.size(folder) for folder in reversed(folders)]
        count = 2
        while count < len(sizes) and sizes[count] <= 2 * sum(sizes[:count]):
            count += 1
        return count

    def _scan(self, commit: Commit) -> DataFrame:
        schema = StructType.fromJson(commit.schema).add(_BATCH, "string")
        if not commit.folders:
            return self.spark.range(0).select().to(schema.toNullable())
        paths = [f"{self.path}/{folder}" for folder in commit.folders]
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )

    def _new_batch(self) -> str:
        head = self.head()
        batch_id = f"{(head.number if head else 0) + 1:010d}-{uuid.uuid4().hex}"
        self._own_batches.add(batch_id)
        return batch_id

    def _location(self, batch_id: str) -> str:
        return f"{self.path}/{_batch_folder(batch_id)}"

    def _commit(
        self,
        batch_id: str,
        folders: list[str],
        df: DataFrame | None = None,
        **commit_fields,
    ) -> None:
        schema = None if df is None else df.schema.jsonValue()
        commit = Commit(
            batch_id, folders, schema, built_from=self._built_from, **commit_fields
        )
        self._files.create(_commit_file(commit), json.dumps(asdict(commit)).encode())
        self._own_commits.append(commit)
        if len(self._own_commits) > KEPT_COMMITS:
            self._drop_own_oldest()

    def _drop_own_oldest(self) -> None:
        """Delete the oldest commit and any unreferenced batches to reclaim space in long-running jobs.

        Only files created by this instance are deleted.
        """
        self._files.remove(_commit_file(self._own_commits.pop(0)))
        referenced_folders = {
            folder.partition("/")[0]
            for commit in self._own_commits
            for folder in commit.folders
        }
        for batch_id in [
            batch_id
            for batch_id in self._own_batches
            if _batch_folder(batch_id) not in referenced_folders
        ]:
            self._files.remove(_batch_folder(batch_id))
            self._own_batches.remove(batch_id)


class StageStore:
    """Manages the stages under an output directory, which defaults to a new path in the shared workspace."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = str(root) if root else new_run_folder(spark)

    def stage(self, name: str, *inputs: object) -> Stage:
        """Open a stage. ``inputs`` are the upstream stages, fingerprints and settings it depends on."""
        if not _STAGE_NAME.fullmatch(name):
            raise ValueError(
                f"a stage name consists of letters, digits and underscores, got {name!r}"
            )
        input_versions = [
            item.head().batch if isinstance(item, Stage) else item for item in inputs
        ]
        input_fingerprint = (
            hashlib.sha256(repr(input_versions).encode()).hexdigest()
            if inputs
            else None
        )
        return Stage(self.spark, f"{self.root}/{name}", input_fingerprint)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` to the named stage, overwriting any existing data, and read it back."""
        return self.stage(name).write(df)

    def read(self, name: str) -> DataFrame | None:
        """Return the table in the named stage, or None if it does not exist."""
        return self.stage(name).read() if _STAGE_NAME.fullmatch(name) else None


def _batch_folder(batch_id: str) -> str:
    return f"{_BATCH}={batch_id}"


def _commit_file(commit: Commit) -> str:
    return f"_commits/{commit.number:010d}.json"


def _get_latest_records(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    window_spec = Window.partitionBy(*keys).orderBy(desc(_BATCH))
    return (
        rows.withColumn("_age", row_number().over(window_spec))
        .filter("_age = 1")
        .drop("_age")
    )
