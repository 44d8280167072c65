import re

import corpus_pipeline
from offerlens.llm import jobs
from offerlens.llm.scratch import stored
from tests.llm.support import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    replace_words,
)


def test_each_stage_drops_its_target_document_and_preserves_schema(spark, sample_dir):
    benchmark_item = jobs.corpus_table(spark, sample_dir, "benchmark").first().text
    # These documents, including the insults, are synthetic test data.
    original = generate_text("original", 300)
    target_docs = {
        "toxicity": (
            5001,
            f"{generate_text(1, 30)} idiot {generate_text(2, 30)} worthless scum {generate_text(3, 30)} moron",
        ),
        "exact_dedup": (5002, original.replace(" ", "\n", 3)),
        "near_dedup": (5003, replace_words(original, [100])),
        "decontamination": (
            5004,
            f"{generate_text(4, 100)} {benchmark_item} {generate_text(5, 100)}",
        ),
    }
    edge_case_rows = [
        (doc_id and doc_id % 1000 + 6000, text)
        for doc_id, text in make_edge_case_documents()
    ]
    sample_rows = (
        jobs.corpus_table(spark, sample_dir).select("doc_id", "text").collect()
    )
    docs_df = make_documents_df(
        spark, [*sample_rows, *edge_case_rows, (5000, original), *target_docs.values()]
    )

    remaining_ids = {5000, *(doc_id for doc_id, _ in target_docs.values())}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = stored(stage(spark, docs_df, sample_dir))
        remaining_ids.remove(target_docs[name][0])
        assert filtered_df.dtypes == docs_df.dtypes
        assert {
            row.doc_id
            for row in filtered_df.filter("doc_id BETWEEN 5000 AND 5999")
            .select("doc_id")
            .collect()
        } == remaining_ids
        docs_df = filtered_df

    remaining_texts = [
        re.sub(r"\s+", " ", row.text or "") for row in docs_df.select("text").collect()
    ]
    assert len(set(remaining_texts)) == len(remaining_texts) > 0.65 * len(sample_rows)
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs_df, sample_dir).collect()
    assert len(encoded) == len(remaining_texts) and all(
        len(row.packed_ids) == 4 * row.n_tokens for row in encoded
    )


def test_empty_tables_produce_empty_result(spark, sample_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        jobs.corpus_table(spark, sample_dir, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
