import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from offerlens.llm import jobs, repeats, suffix_array
from offerlens.llm.repeats import RepeatSettings, remove_repeats, repeat_groups
from tests.llm.support import (
    make_documents_df,
    sort_rows,
    make_edge_case_documents,
    generate_text,
)


def brute_force_remove_repeats(rows, min_bytes):
    """Return ``(doc_id, n_bytes, spans, kept)`` for each row by counting every sliding window of ``min_bytes``."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        content[i : i + min_bytes]
        for _, content in encoded_docs
        for i in range(len(content) - min_bytes + 1)
    )
    results = []
    for doc_id, content in encoded_docs:
        repeat_mask = bytearray(len(content))
        for i in range(len(content) - min_bytes + 1):
            if window_counts[content[i : i + min_bytes]] > 1:
                repeat_mask[i : i + min_bytes] = b"x" * min_bytes
        kept_bytes = bytes(
            byte for byte, is_repeated in zip(content, repeat_mask) if not is_repeated
        )
        results.append(
            (
                doc_id,
                len(content),
                [match.span() for match in re.finditer(b"x+", repeat_mask)],
                kept_bytes,
            )
        )
    return results


def brute_force_maximal_repeats(strings, min_length):
    """Map each maximal repeat to its ``(string index, start)`` occurrences by enumerating all substrings."""
    substring_occurrences = defaultdict(list)
    for index, string in enumerate(strings):
        for start in range(len(string)):
            for end in range(start + min_length, len(string) + 1):
                substring_occurrences[string[start:end]].append((index, start))

    def differs_at(occurrences, offset):
        return (
            len(
                {
                    (
                        strings[n][i + offset]
                        if 0 <= i + offset < len(strings[n])
                        else (n, i)
                    )
                    for n, i in occurrences
                }
            )
            > 1
        )

    return {
        repeat: occurrences
        for repeat, occurrences in substring_occurrences.items()
        if differs_at(occurrences, -1) and differs_at(occurrences, len(repeat))
    }


def make_overlapping_docs(n_texts, max_chars):
    rng = random.Random(5)
    texts = [
        "".join(rng.choices("ab\x00é", [8, 8, 1, 1], k=rng.randint(0, max_chars)))
        for _ in range(n_texts)
    ]
    return [
        *enumerate([*texts, "a" * 40, "ab" * 25, texts[0]]),
        (1, texts[1]),
        (None, texts[2][3:]),
        (None, None),
    ]


def make_docs_with_shared_substring(n_texts):
    rng = random.Random(7)
    suffixes = (
        "".join(rng.choices("xy", [5, 1], k=rng.randint(0, 14))) for _ in range(n_texts)
    )
    return [
        (doc_id, f"{rng.choice(['', '<', '<', '('])}hot string{suffix}")
        for doc_id, suffix in enumerate(suffixes)
    ]


def collect_removal_results(docs_df, repeat_settings):
    rows = remove_repeats(docs_df, repeat_settings).collect()
    return sort_rows(
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), row.kept) for row in rows
    )


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255]), min_size=3, max_size=12).map(bytes),
        min_size=1,
        max_size=5,
    )
)
def test_longest_maximal_repeats_match_brute_force(monkeypatch, strings):
    monkeypatch.setattr(suffix_array, "_SUFFIXES_AT_ONCE", 16)
    expected = {}
    for repeat, occurrences in sorted(brute_force_maximal_repeats(strings, 3).items()):
        expected |= {
            (index, start): start + len(repeat) for index, start in occurrences
        }
    actual = suffix_array.longest_maximal_repeats(
        strings, np.array([len(string) - 2 for string in strings]), 3
    )
    assert {(index, start): end for index, start, end in actual.T.tolist()} == expected


@pytest.mark.parametrize("bucket_contexts", [4096, 2])
def test_remove_repeats_matches_brute_force_with_skewed_anchors(spark, bucket_contexts):
    rows = make_overlapping_docs(60, 200)
    assert collect_removal_results(
        make_documents_df(spark, rows), RepeatSettings(16, bucket_contexts)
    ) == sort_rows(brute_force_remove_repeats(rows, 16))


def test_remove_repeats_handles_edge_cases_and_min_length_boundary(spark):
    shared = generate_text("shared", 200).encode("ascii", "ignore").decode()
    rows = [
        (1, f"<{shared[:199]}>({shared[300:500]})"),
        (2, f"[{shared[:199]}]{{{shared[300:500]}}}"),
        (3, shared[600:700]),
        (4, shared[700:800]),
        (5, shared[600:800]),
        (6, "z" * 200),
        (7, "y" * 201),
        *make_edge_case_documents(),
    ]
    assert collect_removal_results(
        make_documents_df(spark, rows), RepeatSettings()
    ) == sort_rows(brute_force_remove_repeats(rows, 200))
    assert remove_repeats(make_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize(
    "rows", [make_overlapping_docs(12, 60), make_docs_with_shared_substring(120), []]
)
def test_repeat_groups_match_brute_force_with_bounded_scan_size(
    spark, monkeypatch, rows
):
    scan_sizes = []
    original_map_partitions = repeats.map_partitions

    def spy_map_partitions(df, *args):
        if "subtree" in df.columns:
            scan_sizes.extend(
                size for _, size in df.groupBy("subtree").count().collect()
            )
        return original_map_partitions(df, *args)

    monkeypatch.setattr(repeats, "map_partitions", spy_map_partitions)
    expected = [
        (
            len(repeat),
            len(occurrences),
            sort_rows((rows[index][0], start) for index, start in occurrences),
        )
        for repeat, occurrences in brute_force_maximal_repeats(
            [(text or "").encode() for _, text in rows], 8
        ).items()
    ]
    groups = defaultdict(list)
    for row in repeat_groups(
        make_documents_df(spark, rows), RepeatSettings(8, 20)
    ).collect():
        groups[row.repeat_id, row.length, row.n_occurrences].append(
            (row.doc_id, row.start)
        )
    assert sort_rows(
        (*key[1:], sort_rows(occurrences)) for key, occurrences in groups.items()
    ) == sort_rows(expected)
    assert bool(scan_sizes) == bool(rows) and max(scan_sizes, default=0) <= 20


def test_repeated_passages_job_hashes_remaining_bytes(spark, tiny_dir):
    rows = jobs.corpus_table(spark, tiny_dir).select("doc_id", "text").collect()
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in brute_force_remove_repeats(rows, 200)
    ]
    assert sort_rows(jobs.repeated_passages(spark, tiny_dir).collect()) == sort_rows(
        expected
    )
