import math
import random
import re
from collections import Counter
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from offerlens.llm.components import connected_components
from offerlens.llm.near_dedup import (
    NearDedupSettings,
    drop_near_duplicates,
    near_duplicate_clusters,
)
from offerlens.llm.probminhash import (
    Shingles,
    cluster_by_similarity,
    compute_signatures,
    similarity,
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

repetitive_text = st.lists(st.sampled_from("abc"), min_size=1, max_size=30).map(
    " ".join
)


def shingle_weights(text, n_words=5):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    starts = range(max(len(words) - n_words + 1, 1))
    shingles = (
        [tuple(words[i : i + n_words]) for i in starts] if words else [text or ""]
    )
    return {
        shingle: 1 + math.log(count) for shingle, count in Counter(shingles).items()
    }


def probability_jaccard(x, y):
    weight_pair_counts = Counter(
        (x.get(shingle, 0), y.get(shingle, 0)) for shingle in x | y
    )
    return sum(
        n / sum(m * max(xj / xi, yj / yi) for (xj, yj), m in weight_pair_counts.items())
        for (xi, yi), n in weight_pair_counts.items()
        if xi and yi
    )


def brute_force_clusters(rows):
    """Return ``(doc_id, class_id, class_size)`` for each row by comparing all document pairs."""
    weights = [shingle_weights(text) for _, text in rows]
    labels = np.arange(len(rows))
    for a, b in combinations(range(len(rows)), 2):
        is_candidate = labels[a] != labels[b] and not weights[a].keys().isdisjoint(
            weights[b].keys()
        )
        if is_candidate and probability_jaccard(weights[a], weights[b]) >= 0.8 - 1e-9:
            labels[labels == labels[b]] = labels[a]
    clusters = [
        [rows[i][0] for i in np.flatnonzero(labels == label)] for label in labels
    ]
    return [
        (row[0], min((i for i in ids if i is not None), default=None), len(ids))
        for row, ids in zip(rows, clusters)
    ]


def make_near_duplicate_docs():
    """Build variants on both sides of the similarity threshold, a chain of small edits, and boilerplate-only overlaps."""
    rng = random.Random(1)
    base = generate_text("base", 200)
    chain = [generate_text("chain", 200)]
    texts = [
        replace_words(base, rng.sample(range(200), rng.randint(1, 6)), seed)
        for seed in range(60)
    ]
    for step in range(12):
        chain.append(
            replace_words(chain[-1], range(step * 15, step * 15 + 15, 5), step)
        )
    texts += chain + [
        f"{generate_text('boilerplate', 150)} {generate_text(seed // 2, 60)} {seed}"
        for seed in range(40)
    ]
    boundary_text = generate_text("edge", 14)
    texts += [
        boundary_text,
        boundary_text.rsplit(" ", 2)[0],
        "Two words",
        "two, WORDS!",
        "?!",
        "??",
    ]
    return (
        list(zip(rng.sample(range(len(texts)), len(texts)), texts))
        + make_edge_case_documents()
    )


@settings(max_examples=200)
@given(repetitive_text, repetitive_text)
def test_similarity_and_clustering_match_probability_jaccard(text_a, text_b):
    shingles = Shingles.of([text_a, text_b], 2)
    expected = probability_jaccard(
        shingle_weights(text_a, 2), shingle_weights(text_b, 2)
    )
    assert similarity(shingles, 0, 1) == pytest.approx(expected)
    assert cluster_by_similarity(
        shingles, compute_signatures(shingles, 160), 0.6
    ).tolist() == [0, 0 if expected >= 0.6 - 1e-9 else 1]


@settings(max_examples=30)
@given(repetitive_text, repetitive_text)
def test_signature_collision_rate_approximates_similarity(text_a, text_b):
    shingles = Shingles.of([text_a, text_b], 2)
    signatures = compute_signatures(shingles, 4096)
    assert (signatures[0] == signatures[1]).mean() == pytest.approx(
        similarity(shingles, 0, 1), abs=0.035
    )


def test_signatures_are_independent_of_batching():
    texts = [text or "" for _, text in make_edge_case_documents()]
    unbatched = [compute_signatures(Shingles.of([text], 5), 160)[0] for text in texts]
    assert np.array_equal(compute_signatures(Shingles.of(texts, 5), 160), unbatched)


@pytest.mark.parametrize("block_texts", [1024, 4])
def test_clusters_match_brute_force_for_any_block_size(spark, block_texts):
    clusters_df = near_duplicate_clusters(
        make_documents_df(spark, make_near_duplicate_docs()),
        replace(NearDedupSettings(), block_texts=block_texts),
    )
    assert sort_rows(
        clusters_df.select("doc_id", "class_id", "class_size").collect()
    ) == sort_rows(brute_force_clusters(make_near_duplicate_docs()))


def test_drop_near_duplicates_keeps_one_unchanged_row_per_cluster(spark):
    text = generate_text("base", 200)
    rows = [
        (3, text),
        (2, replace_words(text, [9])),
        (2, replace_words(text, [9])),
        (None, text),
        *make_edge_case_documents(),
    ]
    docs_df = make_documents_df(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    null_text_duplicates = {(901, ""), (None, None)}
    expected = {rows[1], *make_edge_case_documents()} - null_text_duplicates
    assert sort_rows(deduped_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )


def test_connected_components_on_shuffled_chain_and_star(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, node) for node in range(500, 600)),
        (300, 300),
    ]
    roots_df = connected_components(table(spark, "a long, b long", edges), stored)
    assert dict(roots_df.collect()) == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(501, 600), 999], 500
    )
