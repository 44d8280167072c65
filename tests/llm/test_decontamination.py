import random
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from offerlens.llm import jobs
from offerlens.llm.decontamination import (
    DecontaminationSettings,
    build_benchmark_indexes,
    drop_contaminated,
    find_contamination,
    lcs_length,
)
from offerlens.llm.latent import (
    TfidfRows,
    Passages,
    TermSpace,
    compute_idf,
    randomized_svd,
)
from offerlens.llm.scratch import stored
from tests.llm.support import (
    make_documents_df,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    replace_words,
    table,
)

ITEMS_SCHEMA = "item_id long, text string, answer string"


def compute_tf_idf(space, passages):
    """Compute a dense reference TF-IDF matrix from raw term counts."""
    matrix = np.zeros((len(passages.terms), space.columns.max() + 1))
    for row, terms in zip(matrix, passages.terms):
        unique_terms, counts = np.unique(terms, return_counts=True)
        weights = counts * space.idf[unique_terms]
        row[space.columns[unique_terms]] = weights / (np.linalg.norm(weights) or 1)
    matrix[:, 0] = 0
    return matrix


def brute_force_matches(index, texts):
    """Return the highest overlap ratio per text and item by matching every passage against every item."""
    passages = Passages.of(texts, index.settings.passage_words, index.settings.stride)
    max_overlap = {}
    for text_id, start in zip(passages.text.tolist(), passages.first_word):
        for item in index.items:
            if item.words and (
                overlap := item.match(passages.words.of(text_id), start, index.settings)
            ):
                max_overlap[text_id, item.item_id] = max(
                    max_overlap.get((text_id, item.item_id), 0), overlap
                )
    return max_overlap


@settings(max_examples=200)
@given(
    st.lists(st.integers(0, 4), max_size=80), st.lists(st.integers(0, 4), max_size=80)
)
def test_lcs_length_matches_dynamic_programming(first, second):
    lengths = np.zeros((len(first) + 1, len(second) + 1), int)
    for i, a in enumerate(first):
        for j, b in enumerate(second):
            lengths[i + 1, j + 1] = (
                lengths[i, j] + 1
                if a == b
                else max(lengths[i, j + 1], lengths[i + 1, j])
            )
    assert lcs_length(first, second) == lengths[-1, -1]


def test_distributed_svd_matches_numpy(spark):
    rng = random.Random(0)
    topics = [generate_text(topic, 30).split() for topic in range(5)]
    texts = [" ".join(rng.choices(topics[i % 5], k=20 + i)) for i in range(60)]
    docs_df = make_documents_df(spark, enumerate(texts))
    passages = Passages.of(texts, 32, 16)
    idf, n_passages = compute_idf(docs_df, 32, 16)
    term = passages.terms[0, 0]
    assert n_passages == len(passages.terms)
    assert idf[term] == pytest.approx(
        np.log((n_passages + 2) / ((passages.terms == term).any(axis=1).sum() + 1))
    )

    space = TermSpace.of(idf, passages)
    values, vectors = randomized_svd(
        [TfidfRows(docs_df, 32, 16)], space, 5, 16, 2, seed=0
    )
    _, exact_values, exact_vectors = np.linalg.svd(compute_tf_idf(space, passages))
    assert values == pytest.approx(exact_values[:5], rel=1e-3)
    assert np.linalg.norm(exact_vectors[:5] @ vectors, axis=0) == pytest.approx(
        1, abs=1e-3
    )


def test_latent_space_is_fitted_on_all_passages_of_large_corpus(spark):
    common = generate_text("common", 8)
    rare = generate_text("rare", 8)
    docs_df = (
        make_documents_df(spark, [(0, common)])
        .crossJoin(spark.range(60_000))
        .selectExpr("id AS doc_id", "text")
    )
    benchmark_df = table(
        spark, ITEMS_SCHEMA, [(1, common, None), (2, rare, None), (3, rare, None)]
    )
    [index] = build_benchmark_indexes(
        docs_df, benchmark_df, DecontaminationSettings(rank=1), stored
    )
    tf_idf = compute_tf_idf(index.latent.space, Passages.of([common, rare], 32, 32))
    _, _, exact_vectors = np.linalg.svd(np.sqrt([[1 + 1 / 3], [2 / 3]]) * tf_idf)
    assert abs(exact_vectors[0] @ index.latent.basis[:, 0]) == pytest.approx(
        1, abs=1e-4
    )


def test_filter_fits_latent_space_on_all_documents(spark, monkeypatch):
    input_counts = []

    def svd_spy(parts, *args):
        input_counts.append([part.texts.count() for part in parts])
        return randomized_svd(parts, *args)

    monkeypatch.setattr("offerlens.llm.decontamination.randomized_svd", svd_spy)
    docs_df = spark.range(60_000).selectExpr(
        "id AS doc_id", "concat('note ', id) AS text"
    )
    assert (
        drop_contaminated(
            docs_df, table(spark, ITEMS_SCHEMA, [(1, generate_text("item", 20), None)])
        ).count()
        == 60_000
    )
    assert input_counts == [[1, 60_000]]


def test_retrieval_recall_against_brute_force_cosine_search(spark, sample_dir):
    docs_df, benchmark_df = (
        jobs.corpus_table(spark, sample_dir, name)
        for name in ("documents", "benchmark")
    )
    items = [row.text for row in benchmark_df.orderBy("item_id").collect()]
    [index] = build_benchmark_indexes(
        docs_df, benchmark_df, replace(DecontaminationSettings(), rank=48), stored
    )
    paraphrases = [
        f"{generate_text(i, i)} {replace_words(text, range(0, len(text.split(' ')), 4))}"
        for i, text in enumerate(items)
    ]
    passages = Passages.of(
        [row.text for row in docs_df.collect()] + paraphrases, 32, 16
    )
    queries = Passages.of(items, 32, 32)
    space = index.latent.space

    passage_ids, query_ids = np.nonzero(
        compute_tf_idf(space, passages) @ compute_tf_idf(space, queries).T >= 0.5
    )
    expected = set(zip(passage_ids.tolist(), queries.text[query_ids].tolist()))
    hits = index.latent.search(passages, index.settings.min_cosine)
    retrieved = {
        (passage_id, index.items[index.item_of_query[query_id]].item_id)
        for passage_id, query_id, _ in hits
    }
    assert len(expected) > 100 and len(retrieved & expected) >= 0.95 * len(expected)


@pytest.mark.parametrize("changes", [{}, {"shard_bytes": 1000, "fit_passages": 1000}])
def test_detects_copies_and_paraphrases_without_false_positives(spark, changes):
    plain = generate_text("plain", 40)
    question = generate_text("question", 40)
    long_item = generate_text("long item", 120)
    items = [
        (1, plain, None),
        (1, plain, None),
        (2, question, "Forty-two"),
        (3, long_item, ""),
    ]
    items += [
        (None, generate_text(0, 20), None),
        (4, None, None),
        (5, "", "x"),
        (6, "?!", None),
    ]
    paraphrase = replace_words(question, range(0, 40, 3))
    shuffled = " ".join(random.Random(0).sample(plain.split(), 40))
    cases = [
        (plain.upper().replace(" ", ",\n"), [1]),
        (f"{generate_text('before', 30_000)} {plain} {question}", [1, 2]),
        (replace_words(plain, range(0, 40, 4)), [1]),
        (f"{paraphrase} The answer is forty two.", [2]),
        (" ".join(long_item.split()[45:75]), [3]),
        (generate_text(0, 20), []),
        (f"{paraphrase} The answer is forty three.", None),
        (shuffled, None),
    ]
    rows = [
        (i, f"{generate_text(f'a{i}', 50 + i)} {text} {generate_text(f'b{i}', 50)}")
        for i, (text, _) in enumerate(cases)
    ]
    docs_df = make_documents_df(spark, rows + make_edge_case_documents())
    result_df = find_contamination(
        docs_df,
        table(spark, ITEMS_SCHEMA, items),
        replace(DecontaminationSettings(), **changes),
    )
    expected = [
        (i, item_ids is not None, item_ids or [])
        for i, (_, item_ids) in enumerate(cases)
    ]
    expected += [(doc_id, False, []) for doc_id, _ in make_edge_case_documents()]
    assert sort_rows(
        result_df.select("doc_id", "contaminated", "item_ids").collect()
    ) == sort_rows(expected)


def test_index_search_matches_brute_force(spark, monkeypatch):
    rng = random.Random(0)
    lengths = [1, 3, 6, 12, 13, 20, 32, 50, 128] * 2
    items = [
        (i, generate_text(f"item {i}", length), "forty two" if i % 2 else None)
        for i, length in enumerate(lengths)
    ]
    texts = ["", "?!"]
    for _, text, answer in items * 4:
        words = text.split()
        start = rng.randrange(max(len(words) - 15, 1))
        heavily_edited, lightly_edited = (
            replace_words(text, rng.sample(range(len(words)), len(words) // n))
            for n in (2, 5)
        )
        excerpts = [" ".join(words[start : start + length]) for length in (12, 13, 16)]
        for injected_text in [
            *excerpts,
            lightly_edited,
            f"{heavily_edited} {answer or ''}",
        ]:
            prefix, suffix = (
                generate_text(rng.random(), rng.randrange(80)) for _ in range(2)
            )
            texts.append(f"{prefix} {injected_text} {suffix}")
    docs_df = make_documents_df(spark, enumerate(texts))
    benchmark_df = table(spark, ITEMS_SCHEMA, [*items, (99, "?!", None)])
    [index] = build_benchmark_indexes(
        docs_df, benchmark_df, DecontaminationSettings(), stored
    )

    expected = brute_force_matches(index, texts)
    actual = sorted(index.search(texts))
    assert (
        len(expected) > 300
        and {(text_id, item_id): overlap for text_id, item_id, _, overlap in actual}
        == expected
    )
    monkeypatch.setattr("offerlens.llm.clues._HITS_AT_ONCE", 7)
    lexical_only_index = replace(index, settings=replace(index.settings, min_cosine=2))
    assert np.array(sorted(lexical_only_index.search(texts))) == pytest.approx(
        np.array(actual), abs=1e-5
    )


def test_drops_stop_word_excerpt_despite_low_cosine_similarity(spark):
    stop_words = "it is in the of a to and the is of it a".split()
    benchmark_df = table(
        spark,
        ITEMS_SCHEMA,
        [
            (
                1,
                " ".join(
                    [generate_text("head", 60), *stop_words, generate_text("tail", 60)]
                ),
                None,
            )
        ],
    )
    rows = [(i, generate_text(i, 100)) for i in range(100, 150)]
    rows += [
        (
            n,
            " ".join(
                [
                    generate_text(n, 70),
                    "before",
                    *stop_words[:n],
                    "after",
                    generate_text(-n, 70),
                ]
            ),
        )
        for n in (12, 13)
    ]
    docs_df = make_documents_df(spark, rows)
    [flagged_row] = (
        find_contamination(docs_df, benchmark_df).filter("contaminated").collect()
    )
    assert (flagged_row.doc_id, flagged_row.item_ids) == (
        13,
        [1],
    ) and flagged_row.cosine < 0.2
    assert {
        row.doc_id for row in drop_contaminated(docs_df, benchmark_df).collect()
    } == {12, *range(100, 150)}


@pytest.mark.parametrize("items", [[], [(1, None, None)]])
def test_filter_is_noop_for_empty_benchmark(spark, items):
    docs_df = make_documents_df(spark, make_edge_case_documents())
    assert sort_rows(
        drop_contaminated(docs_df, table(spark, ITEMS_SCHEMA, items)).collect()
    ) == sort_rows(docs_df.collect())


def test_job_flags_all_verbatim_matches_and_no_unrelated_documents(spark, sample_dir):
    items = [
        row.text for row in jobs.corpus_table(spark, sample_dir, "benchmark").collect()
    ]
    docs = jobs.corpus_table(spark, sample_dir).collect()
    verbatim_ids = {
        row.doc_id for row in docs if any(item in row.text for item in items)
    }
    overlapping_ids = {
        row.doc_id
        for row in docs
        if any(item[:30] in row.text or item[-30:] in row.text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in jobs.benchmark_contamination(spark, sample_dir)
        .filter("contaminated")
        .collect()
    }
    assert verbatim_ids and verbatim_ids <= flagged_ids <= overlapping_ids
