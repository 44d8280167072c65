"""Synthetic documents for testing the corpus operators."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu ße ño ré".split()
_STOP_WORDS = "the of and to in a is it".split()

# Names that could collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = (
    "key",
    "digest",
    "score",
    "label",
    "node",
    "ids",
    "start",
    "row",
    "file",
    "kept",
    "count",
    "a.b`c",
)


def generate_text(seed: object, n_words: int) -> str:
    """Generate synthetic words mixed with stop words. Different seeds share no phrases."""
    rng = random.Random(str(seed))
    return " ".join(
        (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    )


def replace_words(text: str, positions: Iterable[int], seed: object = 0) -> str:
    """Replace the words at the given positions with placeholder tokens."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"new{seed}x{position}"
    return " ".join(words)


def table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence], n_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame with ``n_partitions`` partitions from rows and a DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table, schema).repartition(n_partitions)


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a ``doc_id, text`` DataFrame with extra columns that expose name collisions."""
    return table(spark, "doc_id long, text string", rows).select(
        "*", *(lit(7).alias(name) for name in CONFLICTING_COLUMNS)
    )


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blanks, special characters, a very long text, a duplicate row and a duplicate id."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n "),
        (903, "?!"),
        (904, "\x00 naïve▁日本語 😀 <s> <|endoftext|> é"),
        (905, generate_text("long", 100_000)),
        (906, generate_text("twin", 60)),
        (906, generate_text("twin", 60)),
        (907, generate_text("one id", 50)),
        (907, generate_text("two texts", 50)),
        (None, generate_text("no id", 50)),
        (None, None),
        (-(2**63), "least"),
        (2**63 - 1, "greatest"),
    ]


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)
