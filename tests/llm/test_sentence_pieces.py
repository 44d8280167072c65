import hashlib
import struct

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from offerlens.llm import jobs, sentence_pieces
from offerlens.llm.corpus import read_tokenizer_file
from tests.llm.support import (
    make_documents_df,
    sort_rows,
    make_edge_case_documents,
    table,
)
from tests.support import get_physical_plan

MODEL_FILE = read_tokenizer_file(jobs.PIECE_MODEL)
REFERENCE_TOKENIZER = sentencepiece.SentencePieceProcessor(model_proto=MODEL_FILE)
FRAGMENTS = [
    " ",
    "  ",
    "▁",
    "a",
    "aa",
    "the",
    "ing",
    "=",
    "-",
    "\n",
    "\t",
    "é",
    "語",
    "😀",
    "<s>",
    "<0x41>",
    "7",
]


@settings(max_examples=300)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join),
        max_size=4,
    )
)
def test_encode_matches_reference_tokenizer(texts):
    encoded = sentence_pieces.load_model(MODEL_FILE).encode(texts, add_ends=False)
    assert [ids.tolist() for ids in encoded] == [
        REFERENCE_TOKENIZER.encode(text) for text in texts
    ]


@pytest.mark.parametrize("unit", [" ", "a", "=", "ab"])
def test_tied_pairs_merge_left_to_right(unit):
    texts = [unit * n for n in (*range(70), 5001)]
    encoded = sentence_pieces.load_model(MODEL_FILE).encode(texts, add_ends=False)
    assert [ids.tolist() for ids in encoded] == REFERENCE_TOKENIZER.encode(texts)


@settings(max_examples=500)
@given(
    st.lists(
        st.integers(0, 300)
        | st.integers(0, 31_999)
        | st.sampled_from([1, 2, 35, 28_705]),
        max_size=12,
    )
)
def test_decode_matches_reference_tokenizer(ids):
    assert sentence_pieces.load_model(MODEL_FILE).decode(
        np.array(ids, np.uint32)
    ) == REFERENCE_TOKENIZER.decode(ids)


def test_edge_case_documents_round_trip(spark):
    encoded_df = sentence_pieces.encode(
        make_documents_df(spark, make_edge_case_documents()), MODEL_FILE, verify=False
    )
    expected = []
    for doc_id, text in make_edge_case_documents():
        ids = REFERENCE_TOKENIZER.encode(text or "", add_bos=True, add_eos=True)
        expected.append(
            (
                doc_id,
                len(ids),
                struct.pack(f"<{len(ids)}I", *ids),
                REFERENCE_TOKENIZER.decode(ids),
            )
        )
    assert sort_rows(
        sentence_pieces.decode(encoded_df, MODEL_FILE, verify=False).collect()
    ) == sort_rows(expected)


def test_decode_handles_null_ids_and_empty_tables(spark):
    token_ids_df = table(
        spark, "doc_id long, ids array<int>", [(1, None), (2, []), (3, [None, 272])]
    )
    decoded_df = sentence_pieces.decode(token_ids_df, MODEL_FILE).select(
        "doc_id", "text"
    )
    assert sort_rows(decoded_df.collect()) == [(1, ""), (2, ""), (3, "the")]
    assert (
        sentence_pieces.decode(
            sentence_pieces.encode(make_documents_df(spark, []), MODEL_FILE), MODEL_FILE
        ).count()
        == 0
    )


def test_encode_is_correct_under_cache_eviction(monkeypatch):
    monkeypatch.setattr(sentence_pieces, "_IDLE_CACHE_BYTES", 150)
    monkeypatch.setattr(sentence_pieces, "_CACHE_BYTES", 300)
    text = "one two three four five six one two"
    assert sentence_pieces.SentencePieceModel(MODEL_FILE).encode(
        [text], add_ends=False
    )[0].tolist() == REFERENCE_TOKENIZER.encode(text)


def test_rejects_unsupported_model_type():
    with pytest.raises(ValueError, match="merge-type pieces"):
        sentence_pieces.SentencePieceModel(b"")


def test_round_trip_job_matches_reference_hashes_without_hash_shuffle(spark, tiny_dir):
    expected = []
    for row in jobs.corpus_table(spark, tiny_dir).collect():
        ids = REFERENCE_TOKENIZER.encode(row.text or "", add_bos=True, add_eos=True)
        contents = (
            struct.pack(f"<{len(ids)}I", *ids),
            REFERENCE_TOKENIZER.decode(ids).encode(),
        )
        expected.append(
            (
                row.doc_id,
                len(ids),
                *(hashlib.sha256(content).hexdigest() for content in contents),
            )
        )
    result_df = jobs.piece_round_trip(spark, tiny_dir)
    assert sort_rows(result_df.collect()) == sort_rows(expected)
    assert "hashpartitioning" not in get_physical_plan(result_df)
