"""Tests for tokenizer parity with the SentencePiece library and round-trip decoding."""

from __future__ import annotations

import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import assert_rows, create_dataframe
from tillhouse.llm.queries import piece_encodings
from tillhouse.llm.sentence_pieces import Tokenizer, decode, encode, read_model


def build_unigram_model(scores):
    """Serialize a unigram model with ``<unk>``, the given pieces and no byte fallback."""
    records = [
        bytes([10, len(piece.encode())])
        + piece.encode()
        + b"\x15"
        + struct.pack("<f", score)
        for piece, score in {"<unk>": 0, **scores}.items()
    ]
    records[0] += b"\x18\x02"
    return b"".join(bytes([10, len(record)]) + record for record in records)


SCORES = {
    "▁": -2.5,
    "a": -3.25,
    "b": -3.5,
    "ab": -4.125,
    "ba": -4.0625,
    "▁a": -3,
    "abé": -5,
}
MODELS = {
    "bpe": read_model,
    "unigram": lambda: build_unigram_model(SCORES),
    "unigram across spaces": lambda: build_unigram_model(SCORES | {"b▁b": -1}),
}


@pytest.mark.parametrize("kind", MODELS)
def test_tokenizer_matches_sentencepiece_on_arbitrary_text(kind):
    model = MODELS[kind]()
    tokenizer = Tokenizer(model)
    reference = SentencePieceProcessor(model_proto=model)

    @settings(deadline=None, database=None, derandomize=True, max_examples=300)
    @given(
        st.one_of(
            st.text(), st.text("ab é\n", max_size=60), st.text(" =a.,", max_size=90)
        )
    )
    def assert_matches_reference(text):
        ids = tokenizer.encode(text)
        assert ids.tolist() == reference.encode(text)
        assert tokenizer.decode(ids) == reference.decode(ids.tolist())

    assert_matches_reference()


def test_report_matches_sentencepiece_ids(spark, sample, sample_rows):
    reference = SentencePieceProcessor(model_proto=read_model())
    rows = [
        (doc_id, reference.encode(text))
        for doc_id, text in sample_rows("documents", "doc_id", "text")
    ]
    assert_rows(
        piece_encodings(spark, sample),
        [(doc_id, ids, len(ids), True) for doc_id, ids in rows],
    )


def test_round_trips_edge_case_rows(spark):
    model = read_model()
    docs_df = documents(spark, [*EDGE_CASE_ROWS, (1, "a▁mark")])
    encoded_df = encode(docs_df, model, keep=docs_df.columns)
    assert_rows(encoded_df.filter("NOT round_trip").select("doc_id"), [(1,)])
    expected = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    assert_rows(decode(encoded_df, model), [*expected, (1, "a mark")])
    assert decode(encode(docs_df.limit(0), model), model).collect() == []


def test_invalid_piece_ids_decode_as_unknown(spark):
    rows = [(1, None), (2, []), (3, [1, 2]), (4, [None, -5, 10**6])]
    decoded_df = decode(
        create_dataframe(spark, "doc_id long, piece_ids array<int>", rows), read_model()
    )
    assert_rows(decoded_df, [(1, ""), (2, ""), (3, ""), (4, " ⁇ " * 3)])
