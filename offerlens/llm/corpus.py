"""Shared helpers for reading and identifying corpus documents."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    min_by,
    sha2,
    struct,
    substring,
    unhex,
)

_KEY_BYTES = 16


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and non-null ``text``, pruning other columns to avoid extra reads and name collisions."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitized_text().alias("text")
    )


def content_key(content: Column | str) -> Column:
    """Return a SHA-256 hash truncated to 128 bits, to be shuffled in place of the full text."""
    return substring(unhex(sha2(content, 256)), 1, _KEY_BYTES)


def id_sort_key(column: str = "doc_id") -> Column:
    """Return a nulls-last sort key for an id column."""
    return struct(isnull(column).alias("is_missing"), col(column).alias("id"))


def select_docs_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the full row with the smallest id for each text whose :func:`content_key` is in ``keys.key``."""
    keyed_docs = docs.select(
        content_key(sanitized_text()).alias("key"),
        id_sort_key().alias("order"),
        struct("*").alias("row"),
    )
    deduplicated = keyed_docs.groupBy("key").agg(min_by("row", "order").alias("row"))
    return deduplicated.join(
        keys.select("key").hint("shuffle_hash"), "key", "left_semi"
    ).select("row.*")


def read_tokenizer_file(filename: str, directory: str | None = None) -> bytes:
    """Read a vocabulary file from ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    with open(
        os.path.join(directory or os.environ["TOKENIZER_DIR"], filename), "rb"
    ) as file:
        return file.read()
