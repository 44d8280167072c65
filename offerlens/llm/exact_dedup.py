"""Exact deduplication of a Parquet file stream.

The streaming state is stored in RocksDB and never expires. It maps each digest to the id and locator (file and
row) of the first document seen with it. A later document with the same digest is a duplicate candidate: both texts
are fetched by locator and compared in full, so a hash collision never merges different texts. Texts are compared
after collapsing each run of ASCII whitespace to a single space.

The state is a streaming aggregation with map-side partial aggregation, so even a text with a billion duplicates
contributes only one row per task. Adaptive query execution splits the skewed joins that verify its candidates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    current_timestamp,
    isnull,
    lit,
    raise_error,
    regexp_replace,
    sha2,
    struct,
    unhex,
    when,
)

from offerlens.functions import is_in
from offerlens.llm.corpus import (
    content_key,
    id_sort_key,
    select_docs_by_key,
    texts,
    sanitized_text,
)
from offerlens.llm.scratch import Store, scratch, scratch_folder, stored
from offerlens.session import overriding
from offerlens.sources.stages import StageStore
from offerlens.sources.tables import read_file_stream, create_local_table
from offerlens.streaming.sinks import Pace, batch_sink

LEDGER_SCHEMA = {
    "doc_id": "bigint",
    "file": "string",
    "row": "bigint",
    "digest": "binary",
    "first_id": "bigint",
    "colliding_text": "string",
}

_SOURCE_SCHEMA = "doc_id long, text string"
_LOCATOR_COLUMNS = ["file", "row"]
# Matches any whitespace run except a single space, which is already normalised.
_IRREGULAR_WHITESPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
# Unload state that will not be reused on commit, so it does not keep holding native memory on the executors.
_UNLOAD_STATE_CONF = {"spark.sql.streaming.stateStore.unloadOnCommit": "true"}


def sha256(text: Column) -> Column:
    """Return the binary SHA-256 hash of ``text``. This is the default digest."""
    return unhex(sha2(text, 256))


def update_dedup_ledger(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    trigger: Pace = Pace(),
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Ingest the ``source`` files not yet recorded in ``output_dir`` and return the full ledger.

    The ledger follows ``LEDGER_SCHEMA``. ``first_id`` identifies the first document with the same digest, and
    ``colliding_text`` is null unless the two texts differ. Source files must not be moved or deleted, because the
    state references them. Ingestion is exactly-once, even when resuming an interrupted run.
    """
    stream = read_file_stream(spark, source, _SOURCE_SCHEMA, trigger.files_per_batch)
    new_rows = stream.select(
        "doc_id", *_locator_columns(), digest(_normalized_text()).alias("digest")
    )
    occurrence = struct(
        current_timestamp().alias("batch_time"),
        id_sort_key().alias("order"),
        *_LOCATOR_COLUMNS,
    )
    state = (
        new_rows.select("digest", occurrence.alias("claim"))
        .groupBy("digest")
        .agg(F.min("claim").alias("first"))
    )

    stage = StageStore(spark, output_dir).stage("copy_ledger")
    sink = batch_sink(
        new_rows.unionByName(state, allowMissingColumns=True),
        stage,
        partial(_verify_batch, source),
    )
    trigger.run(spark, sink.outputMode("update"))
    ledger = stage.read()
    return create_local_table(spark, [], LEDGER_SCHEMA) if ledger is None else ledger


def exact_duplicate_groups(ledger: DataFrame) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, digest, file, row`` for each ledger row.

    Each duplicate group keeps exactly one row, the one with the smallest id, regardless of arrival order. Null ids
    sort last, and ties are broken by file and row. Null and empty texts are treated as equal.
    """
    # The variant is non-null so it can be a join key, and empty for rows that match their digest's first text.
    rows = ledger.withColumn(
        "variant", coalesce(concat(lit("="), "colliding_text"), lit(""))
    )
    canonical_row = F.min(struct(id_sort_key().alias("order"), *_LOCATOR_COLUMNS))
    groups = stored(
        rows.groupBy("digest", "variant").agg(
            canonical_row.alias("keeper"), count("*").alias("group_size")
        )
    )
    return rows.join(groups, ["digest", "variant"]).select(
        "doc_id",
        col("keeper.order.id").alias("keep_id"),
        "group_size",
        _is_same_row("keeper").alias("kept"),
        "digest",
        *_LOCATOR_COLUMNS,
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the full rows kept by :func:`exact_duplicate_groups`. Texts are first staged as files for streaming."""
    with scratch_folder(docs.sparkSession) as scratch_dir, overriding(
        docs.sparkSession, _UNLOAD_STATE_CONF
    ):
        staged_docs = stored(
            texts(docs).withColumn("key", content_key("text")), f"{scratch_dir}/landed"
        )
        canonical_rows = exact_duplicate_groups(
            update_dedup_ledger(docs.sparkSession, f"{scratch_dir}/landed", scratch_dir)
        ).filter("kept")
        keys = stored(
            staged_docs.select("key", *_locator_columns())
            .join(canonical_rows, _LOCATOR_COLUMNS)
            .select("key")
        )
    return select_docs_by_key(docs, keys)


@contextmanager
def _verify_batch(source: str, batch: DataFrame) -> Iterator[DataFrame]:
    """Verify duplicate candidates and yield the ledger rows for a micro-batch of new rows and their state updates."""
    with scratch(batch.sparkSession) as store:
        batch = store(batch)
        state = batch.filter("first IS NOT NULL").select("digest", "first")
        new_rows = store(
            batch.filter("first IS NULL").drop("first").join(state, "digest")
        )
        candidates = new_rows.filter(~_is_same_row("first"))
        contents = _fetch_texts(source, candidates, store)

        first_texts = contents.filter("is_first").select(
            "digest", col("content").alias("first_content")
        )
        text_pairs = contents.filter("NOT is_first").join(first_texts, "digest")
        colliding_text = when(col("content") != col("first_content"), col("content"))
        first_seen = new_rows.filter(_is_same_row("first")).selectExpr(
            "*", "doc_id AS first_id", "string(NULL) AS colliding_text"
        )
        yield first_seen.select(*LEDGER_SCHEMA).union(
            text_pairs.withColumn("colliding_text", colliding_text).select(
                *LEDGER_SCHEMA
            )
        )


def _fetch_texts(source: str, candidates: DataFrame, store: Store) -> DataFrame:
    """Fetch normalised texts for the candidates and their first-seen documents, reading only the files needed."""
    candidate_locators = candidates.selectExpr(
        "digest",
        *_LOCATOR_COLUMNS,
        "false AS is_first",
        "doc_id",
        "first.order.id AS first_id",
    )
    first_locators = candidates.selectExpr(
        "digest", "first.file", "first.row", "true AS is_first"
    ).distinct()
    locators = store(
        candidate_locators.unionByName(first_locators, allowMissingColumns=True)
    )
    files = [row.file for row in locators.select("file").distinct().collect()]
    source_rows = (
        candidates.sparkSession.read.schema(_SOURCE_SCHEMA)
        .parquet(source)
        .filter(is_in("_metadata.file_path", files))
    )
    joined = source_rows.select(
        *_locator_columns(), sanitized_text().alias("text")
    ).join(locators.hint("shuffle_hash"), _LOCATOR_COLUMNS, "right")
    missing_row_error = raise_error(
        concat(lit("a row that the state points to is gone from "), "file")
    )
    return store(
        joined.withColumn(
            "content",
            when(isnull("text"), missing_row_error).otherwise(_normalized_text()),
        ).drop("text")
    )


def _normalized_text() -> Column:
    return regexp_replace(sanitized_text(), _IRREGULAR_WHITESPACE, " ")


def _locator_columns() -> list[Column]:
    return [
        col("_metadata.file_path").alias("file"),
        col("_metadata.row_index").alias("row"),
    ]


def _is_same_row(struct_col: str) -> Column:
    return (col("file") == col(f"{struct_col}.file")) & (
        col("row") == col(f"{struct_col}.row")
    )
