"""Licence detection by canonical digest, using only built-in Spark functions.

Texts are normalised to a canonical form that ignores case, whitespace, punctuation, list numbering, copyright lines
and spelling variants. The digest of that form is then hash-joined to the digests of known licences. Matching is
intentionally exact: changing a single word would make it a different licence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    isnull,
    lit,
    lower,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    when,
)

from offerlens.functions import constant
from offerlens.llm.corpus import texts, sanitized_text
from offerlens.llm.license_texts import LONG_TEXT_DIGESTS, known_texts

MAX_BROADCAST_DIGESTS = 100_000

# Maps equivalent spellings to their canonical form. Stems also cover their inflections.
SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labell": "label",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}
# Equivalent phrases. These can span lines, so they are replaced after all whitespace is removed.
PHRASES = {"copyrightowner": "copyrightholder"}

_LINE_DECORATION = r"[^\p{L}\p{N}\r\n©(]*+"
_NOTICE_START = r"(?:copyright:?\h*+(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\)\h*+\d{4})"
_COPYRIGHT_LINE = rf"{_NOTICE_START}.*+(?:\R{_LINE_DECORATION}all rights reserved{_LINE_DECORATION}$)?"
_LIST_NUMBER = r"(?:\d{1,2}[.)]|\(?[a-z]\)|\(\d{1,2}\))(?=\h)"
_IGNORED = rf"(?m)^{_LINE_DECORATION}(?:{_COPYRIGHT_LINE}|{_LIST_NUMBER})"


def scan_licenses(
    docs_df: DataFrame, catalogue_df: DataFrame | None = None
) -> DataFrame:
    """Detect the licences in each document and return ``doc_id, canonical_sha256, text_license, licenses``.

    ``text_license`` is set if the full text matches a known licence. ``licenses`` is a sorted array of that licence
    and any matched by a complete line, such as "Released under the MIT License." It is empty for most documents,
    and always when the text is null, empty or has no words. Results are deduplicated by id and canonical text.

    ``catalogue_df`` has columns ``license_id, text`` and replaces all built-in licences. Entries with a null id or
    no words are skipped, and duplicate texts resolve to the smallest id. Only digests are shuffled, never texts.
    """
    known_digests_df = _deduplicate_valid_entries(
        _built_in_digests(docs_df.sparkSession)
        if catalogue_df is None
        else _hash_catalogue(catalogue_df)
    )
    if known_digests_df.count() <= MAX_BROADCAST_DIGESTS:
        known_digests_df = broadcast(known_digests_df)
    canonical_df = texts(docs_df).select(
        "doc_id", _canonical_lines(col("text")).alias("lines")
    )
    hashed_df = canonical_df.select(
        "doc_id", "lines", _hash_lines(col("lines")).alias("canonical_sha256")
    )
    # Prepend a null sentinel for the full text, so that one pass and one join match both texts and lines.
    lines_df = hashed_df.select(
        "doc_id",
        "canonical_sha256",
        explode(array_prepend(split("lines", "\n"), None)).alias("line"),
    )
    digests_df = lines_df.select(
        "doc_id",
        "canonical_sha256",
        isnull("line").alias("is_whole"),
        coalesce(_hash_lines(col("line")), "canonical_sha256").alias("digest"),
    )
    matches_df = digests_df.join(known_digests_df, "digest", "left").filter(
        "is_whole OR license_id IS NOT NULL"
    )
    return matches_df.groupBy("doc_id", "canonical_sha256").agg(
        F.min(when(col("is_whole"), col("license_id"))).alias("text_license"),
        sort_array(collect_set("license_id")).alias("licenses"),
    )


def canonical_digest(text: Column) -> Column:
    """Return the hex SHA-256 digest of a text's canonical form."""
    return _hash_lines(_canonical_lines(text))


def built_in_catalogue(spark: SparkSession) -> DataFrame:
    """Return the built-in short licences, standard headers and one-line notices as ``license_id, text``."""
    return _pairs_to_df(spark, known_texts()).toDF("license_id", "text")


def _built_in_digests(spark: SparkSession) -> DataFrame:
    return _hash_catalogue(built_in_catalogue(spark)).union(
        _pairs_to_df(spark, LONG_TEXT_DIGESTS)
    )


def _pairs_to_df(spark: SparkSession, pairs: list[tuple[str, str]]) -> DataFrame:
    entries = explode(expr(constant(pairs, "array<array<string>>"))).alias("entry")
    return (
        spark.range(0, 1, numPartitions=1)
        .select(entries)
        .selectExpr("entry[0]", "entry[1]")
    )


def _hash_catalogue(catalogue_df: DataFrame) -> DataFrame:
    return catalogue_df.select(
        "license_id", canonical_digest(sanitized_text()).alias("digest")
    )


def _deduplicate_valid_entries(entries_df: DataFrame) -> DataFrame:
    valid_df = entries_df.filter("license_id IS NOT NULL AND digest != sha2('', 256)")
    return valid_df.groupBy("digest").agg(F.min("license_id").alias("license_id"))


def _canonical_lines(text: Column) -> Column:
    """Normalise text to lower-case letters, digits and line feeds only."""
    text = regexp_replace(lower(text), _IGNORED, "")
    for variant, replacement in {**SPELLINGS, "\r": "\n", " ": ""}.items():
        text = replace(text, lit(variant), lit(replacement))
    return regexp_replace(text, r"[^\p{L}\p{N}\n]+", "")


def _hash_lines(lines: Column) -> Column:
    for variant, replacement in {"\n": "", **PHRASES}.items():
        lines = replace(lines, lit(variant), lit(replacement))
    return sha2(lines, 256)
