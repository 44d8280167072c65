"""Corpus preprocessing pipeline: toxicity filtering, exact and near deduplication, decontamination and tokenization.

Each stage processes the full output of the previous stage. Results are checkpointed as Parquet in the session's
shared directory, so an executor failure never recomputes more than part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlens.llm import decontamination, exact_dedup, near_dedup, toxicity
from offerlens.llm.jobs import TOXICITY, corpus_table, piece_digests
from offerlens.llm.scratch import scratch, stored


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the ``labels`` table and drop documents scoring at or above the threshold."""
    model = toxicity.fit_toxicity(docs, TOXICITY.training_labels(spark, sf_dir))
    return toxicity.drop_toxic(docs, model, TOXICITY.threshold)


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on whitespace-normalised text, keeping the row with the smallest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id from each near-duplicate cluster."""
    return near_dedup.drop_near_duplicates(docs)


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a verbatim or paraphrased item from the ``benchmark`` table."""
    return decontamination.drop_contaminated(
        docs, corpus_table(spark, sf_dir, "benchmark")
    )


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as packed SentencePiece ids, with digests of the ids and the decoded text."""
    return piece_digests(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("decontamination", without_benchmark_items),
    ("sentencepiece", as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Null texts are treated as empty, rows with null or duplicate ids are processed normally, and empty input
    produces empty output. Without toxic labels or benchmark items, the corresponding stages drop nothing.
    """
    docs = corpus_table(spark, sf_dir)
    with scratch(spark) as store:
        for _, stage in STAGES[:-1]:
            docs = store(stage(spark, docs, sf_dir))
        return stored(STAGES[-1][1](spark, docs, sf_dir))
