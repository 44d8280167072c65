from hypothesis import given, settings
from hypothesis import strategies as st

from offerlens.llm import jobs
from offerlens.llm.corpus import read_tokenizer_file
from offerlens.llm.token_counts import (
    TokenTree,
    apply_edits,
    build_trees,
    token_counter,
)
from tests.llm.support import (
    make_documents_df,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    table,
)

RANKS = read_tokenizer_file(jobs.TOKEN_RANKS)
EDITS_SCHEMA = (
    "doc_id long, edit_no int, position long, n_deleted long, inserted string"
)
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r\n",
    " ",
    "\x1c",
    "'",
    "s",
    "ll",
    "'re",
    "the",
    "12",
    ".",
    "!?",
    "é",
    "語",
    "。",
]

tricky_text = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)
edit_lists = st.lists(
    st.tuples(
        st.integers(0, 70), st.integers(0, 12), tricky_text | st.text(max_size=3)
    ),
    max_size=8,
)


@settings(max_examples=400)
@given(tricky_text, edit_lists, st.sampled_from([1, 4, 16]))
def test_incremental_count_matches_full_recount_after_each_edit(
    text, edits, leaf_chars
):
    count_tokens = token_counter(RANKS)
    tree = TokenTree.of_text(text, count_tokens, leaf_chars)
    assert tree.n_tokens == count_tokens(text)
    for position, n_deleted, inserted in edits:
        tree = TokenTree.restore(tree.text, tree.char_sums, tree.token_sums)
        tree.replace(position, n_deleted, inserted, count_tokens, leaf_chars)
        text = text[:position] + inserted + text[position + n_deleted :]
        assert (tree.text, tree.n_tokens) == (text, count_tokens(text))
        for sums in (tree.char_sums, tree.token_sums):
            assert all(
                sums[node] == sums[2 * node] + sums[2 * node + 1]
                for node in range(1, len(tree.leaves))
            )


def test_edit_retokenizes_only_nearby_text():
    count_tokens = token_counter(RANKS)
    encoded_chunks = []
    tree = TokenTree.of_text(generate_text("long", 50_000), count_tokens)
    n_encoded = tree.replace(
        123_456,
        5,
        " a change ",
        lambda text: encoded_chunks.append(text) or count_tokens(text),
        256,
    )
    assert n_encoded == sum(map(len, encoded_chunks)) < 600
    assert tree.n_tokens == count_tokens(tree.text)


def test_counts_tokens_in_edge_case_documents(spark):
    counts_df = build_trees(
        make_documents_df(spark, make_edge_case_documents()), RANKS
    ).select("doc_id", "n_tokens")
    expected = [
        (doc_id, token_counter(RANKS)(text or ""))
        for doc_id, text in make_edge_case_documents()
    ]
    assert sort_rows(counts_df.collect()) == sort_rows(expected)


def test_applies_edge_case_edits_to_saved_trees_in_multiple_passes(spark, tmp_path):
    rows = [
        (1, "one two three"),
        (2, None),
        (3, "twin"),
        (3, "twin"),
        (None, "no id"),
        (4, "left alone"),
    ]
    build_trees(make_documents_df(spark, rows), RANKS, leaf_chars=1).write.parquet(
        str(tmp_path / "trees")
    )
    edits = [
        (1, 3, 0, 4, None),
        (1, 1, 4, 3, "2"),
        (1, 2, None, None, "!"),
        (2, 1, 99, 99, "b"),
        (2, 1, 99, 99, "a"),
        (3, None, -5, -1, "a "),
        (None, 1, 0, 9, "x"),
        (77, 1, 0, 9, "x"),
    ]
    trees_df = spark.read.parquet(str(tmp_path / "trees")).selectExpr("*", "1 AS edits")
    edited_df = apply_edits(
        trees_df,
        table(spark, EDITS_SCHEMA, edits),
        RANKS,
        leaf_chars=1,
        edits_per_pass=2,
    )
    expected_docs = [
        (1, "2 three!"),
        (2, "ab"),
        (3, "a twin"),
        (3, "a twin"),
        (None, "no id"),
        (4, "left alone"),
    ]
    expected = [
        (doc_id, text, token_counter(RANKS)(text)) for doc_id, text in expected_docs
    ]
    assert sort_rows(
        edited_df.select("doc_id", "text", "n_tokens").collect()
    ) == sort_rows(expected)


def test_apply_edits_handles_empty_tables(spark):
    trees_df = build_trees(make_documents_df(spark, [(1, "a b")]), RANKS)
    empty_edits_df = table(spark, EDITS_SCHEMA, [])
    assert apply_edits(trees_df, empty_edits_df, RANKS).collect() == trees_df.collect()
    assert (
        apply_edits(
            build_trees(make_documents_df(spark, []), RANKS), empty_edits_df, RANKS
        ).count()
        == 0
    )
