"""Jobs that run the corpus operators on the tables in a data directory, using production settings.

The input tables are ``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id,
text) and ``pages`` (page_id, url, html). Each is a Parquet file or directory at ``<data_dir>/<name>.parquet``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from offerlens.llm import (
    decontamination,
    exact_dedup,
    licenses,
    near_dedup,
    quality,
    repeats,
    sentence_pieces,
    token_counts,
    toxicity,
    warc,
)
from offerlens.llm.corpus import read_tokenizer_file
from offerlens.llm.labelled import in_fold
from offerlens.sources.tables import table_path
from offerlens.sources.workspace import new_run_folder

PIECE_MODEL = "piece_bpe_32k.model"
TOKEN_RANKS = "byte_bpe_50k.tiktoken"


@dataclass(frozen=True)
class LabelTask:
    """Binary classification settings: the target column in ``labels``, the held-out fold and the decision threshold."""

    column: str
    held_out_fold: int
    n_folds: int
    threshold: float

    def training_labels(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Return ``doc_id, label`` for the rows outside the held-out fold."""
        labels_df = corpus_table(spark, data_dir, "labels").select(
            "doc_id", col(self.column).alias("label")
        )
        return labels_df.filter(~in_fold(self.held_out_fold, self.n_folds))

    def report(self, scores: DataFrame) -> DataFrame:
        """Apply the decision threshold and return ``doc_id, held_out, score, predicted``."""
        held_out = in_fold(self.held_out_fold, self.n_folds)
        predicted = col("score") >= self.threshold
        return scores.select(
            "doc_id",
            held_out.alias("held_out"),
            "score",
            predicted.cast("int").alias("predicted"),
        )


QUALITY = LabelTask("quality", held_out_fold=1, n_folds=3, threshold=0.5)
TOXICITY = LabelTask("toxic", held_out_fold=2, n_folds=4, threshold=0.3)


def corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier with a quarter of the ids held out, then score every document."""
    docs_df = corpus_table(spark, data_dir)
    model = toxicity.fit_toxicity(docs_df, TOXICITY.training_labels(spark, data_dir))
    return TOXICITY.report(toxicity.score_toxicity(docs_df, model))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier with a third of the ids held out, then score every document."""
    docs_df = corpus_table(spark, data_dir)
    model = quality.fit_quality(docs_df, QUALITY.training_labels(spark, data_dir))
    return QUALITY.report(quality.score_quality(docs_df, model))


def exact_copies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map each document to the one kept among its exact duplicates. Reruns in ``output_dir`` read only new files."""
    groups_df = exact_dedup.exact_duplicate_groups(
        exact_dedup.update_dedup_ledger(
            spark, table_path(data_dir, "documents"), output_dir
        )
    )
    return groups_df.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate cluster."""
    return near_dedup.near_duplicate_clusters(corpus_table(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by repeated 200-byte substrings, with a digest of the remainder."""
    return repeats.remove_repeats(corpus_table(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def repeat_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every maximal repeat of at least 200 bytes, with the document and offset of each occurrence."""
    return repeats.repeat_groups(corpus_table(spark, data_dir))


def token_trees(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the tree used to update it incrementally after edits."""
    return token_counts.build_trees(
        corpus_table(spark, data_dir), read_tokenizer_file(TOKEN_RANKS, tokenizer_dir)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items that each document contains, verbatim or paraphrased."""
    return decontamination.find_contamination(
        corpus_table(spark, data_dir), corpus_table(spark, data_dir, "benchmark")
    )


def license_scan(
    spark: SparkSession, data_dir: str, catalogue_table: str | None = None
) -> DataFrame:
    """Find the known licences that match each document's full text or one of its lines.

    ``catalogue_table`` names a table (license_id, text) in ``data_dir`` that replaces the built-in catalogue.
    """
    catalogue_df = (
        None
        if catalogue_table is None
        else corpus_table(spark, data_dir, catalogue_table)
    )
    return licenses.scan_licenses(corpus_table(spark, data_dir), catalogue_df)


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    return piece_digests(corpus_table(spark, data_dir), tokenizer_dir).drop(
        "packed_ids"
    )


def piece_digests(docs_df: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return ``doc_id, n_tokens, ids_sha256, decoded_sha256, packed_ids`` for each document."""
    return sentence_pieces.round_trip(
        docs_df, read_tokenizer_file(PIECE_MODEL, tokenizer_dir)
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
        "packed_ids",
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back and return each record's metadata."""
    archive_dir = output_dir or new_run_folder(spark)
    warc.write_archives(corpus_table(spark, data_dir, "pages"), archive_dir)
    records_df = warc.read_archives(spark, archive_dir, with_payload=False)
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
