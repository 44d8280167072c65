import os
import re
import time
from collections import defaultdict

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit, substring

from offerlens.llm import jobs, jobs_sql
from offerlens.llm.exact_dedup import (
    exact_duplicate_groups,
    drop_exact_duplicates,
    update_dedup_ledger,
)
from offerlens.sources.stages import Stage
from tests.llm.support import make_documents_df, sort_rows, make_edge_case_documents
from tests.support import assert_same_rows

WHITESPACE_VARIANTS = [
    (5, "a b"),
    (3, "a \t\r\n\v\fb"),
    (4, "a\nb"),
    (6, " a b"),
    (7, "a b"),
    (8, "A b"),
    (None, "a  b"),
]


def write_input_file(input_dir, rows, age_days=0):
    input_dir.mkdir(exist_ok=True)
    path = input_dir / f"part {len(list(input_dir.iterdir()))}.parquet"
    mtime = time.time() - age_days * 86_400
    doc_ids, texts = zip(*rows)
    pq.write_table(
        pa.table(
            {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "text": pa.array(texts, pa.string()),
            }
        ),
        path,
    )
    os.utime(path, (mtime, mtime))


def brute_force_dedup(rows):
    """Return the expected ``(doc_id, keep_id, group_size, kept, text)`` for each row."""
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append((doc_id, text))
    return [
        (doc_id, group[0][0], len(group), rank == 0, text)
        for group in groups.values()
        for rank, (doc_id, text) in enumerate(group)
    ]


def assert_groups(ledger_df, rows):
    groups_df = exact_duplicate_groups(ledger_df).select(
        "doc_id", "keep_id", "group_size", "kept"
    )
    assert sort_rows(groups_df.collect()) == sort_rows(
        row[:4] for row in brute_force_dedup(rows)
    )


def test_job_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = pa.table(connection.sql(jobs_sql.EXACT_COPIES))
    assert_same_rows(jobs.exact_copies(spark, sample_dir).toArrow(), expected)


def test_state_recovers_after_crash_and_never_expires(spark, tmp_path, monkeypatch):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    original_append = Stage.append

    def append_then_fail(stage, df, **details):
        original_append(stage, df, **details)
        raise OSError("lost")

    write_input_file(input_dir, [(50, "a b"), (51, "other"), (52, "a b")])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        patch.setattr(Stage, "append", append_then_fail)
        update_dedup_ledger(spark, str(input_dir), output_dir)
    write_input_file(
        input_dir, WHITESPACE_VARIANTS + make_edge_case_documents(), age_days=4000
    )
    ledger_df = update_dedup_ledger(spark, str(input_dir), output_dir)
    assert_groups(
        ledger_df,
        [
            (50, "a b"),
            (51, "other"),
            (52, "a b"),
            *WHITESPACE_VARIANTS,
            *make_edge_case_documents(),
        ],
    )
    assert ledger_df.filter("doc_id = 3").first().first_id == 50
    assert list(tmp_path.rglob("*.changelog"))


def test_hash_collisions_do_not_merge_distinct_texts(spark, tmp_path):
    rows = [*WHITESPACE_VARIANTS, (1, "x"), (2, "x"), (9, ""), (10, None)]
    write_input_file(tmp_path / "in", rows)
    ledger_df = update_dedup_ledger(
        spark,
        str(tmp_path / "in"),
        digest=lambda text: substring(text, 1, 0).cast("binary"),
    )
    assert ledger_df.select("digest").distinct().count() == 1
    assert_groups(ledger_df, rows)


@pytest.mark.parametrize("rows", [WHITESPACE_VARIANTS + make_edge_case_documents(), []])
def test_dedup_keeps_one_unchanged_row_per_group(spark, rows):
    docs_df = make_documents_df(spark, rows).withColumn("_metadata", lit("own"))
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [
        (doc_id, text)
        for doc_id, _, _, is_kept, text in brute_force_dedup(rows)
        if is_kept
    ]
    assert sort_rows(deduplicated_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )
