"""Tests that encoding and decoding exactly match the ``sentencepiece`` library."""

import struct
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings, strategies
from sentencepiece import SentencePieceProcessor

from dialstar.llm.lattice import PieceMatcher
from dialstar.llm.sentence_pieces import (
    PieceModel,
    SentencePieceTokenizer,
    encode_documents,
    with_piece_ids,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    read_sample_rows,
    edge_case_texts,
    with_conflicting_columns,
)
from tests.support.tables import create_dataframe

many_examples = settings(max_examples=300, deadline=None, database=None)

# Synthetic unigram vocabulary in which the longest match often does not score best.
UNIGRAM_SCORES = {
    "▁": -2,
    "a": -3,
    "b": -3.5,
    "c": -4,
    "ab": -5,
    "bc": -2.25,
    "▁a": -2.125,
}
UNIGRAM_SCORES |= {"abc": -9, "▁ab": -6.0625, "cab": -1.03125, "c.": -1, ".": -2}


def unigram_model(scores: dict[str, float], piece_type: int = 1) -> bytes:
    """Serialize a model containing ``<unk>`` and the given pieces, with default settings."""
    entries = [
        ("<unk>", 0, 2),
        *((piece, score, piece_type) for piece, score in scores.items()),
    ]

    def encode_field(content: bytes) -> bytes:
        return bytes([0x0A, len(content)]) + content

    return b"".join(
        encode_field(
            encode_field(piece.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, entry_type)
        )
        for piece, score, entry_type in entries
    )


@pytest.fixture(scope="module")
def model(pieces_path) -> PieceModel:
    return PieceModel(Path(pieces_path).read_bytes())


@many_examples
@given(
    pieces=strategies.sets(
        strategies.text("ab\0", min_size=1, max_size=20), min_size=1
    ),
    glue=strategies.text("ab\0", max_size=9),
)
def test_suffix_array_finds_all_occurrences_in_order(pieces, glue):
    vocabulary = dict(enumerate(piece.encode() for piece in sorted(pieces)))
    text = glue.encode().join(vocabulary.values()) * 2
    expected = [
        (start, start + len(piece), piece_id)
        for piece_id, piece in vocabulary.items()
        for start in range(len(text))
        if text.startswith(piece, start)
    ]
    actual = list(PieceMatcher(vocabulary).edges(text))
    assert actual == sorted(expected, key=lambda edge: (edge[1], edge[0]))


@many_examples
@given(
    texts=strategies.lists(edge_case_texts | strategies.text(), min_size=1, max_size=3)
)
def test_bpe_encoding_matches_library(model, piece_library, texts):
    assert [ids.tolist() for ids in model.encode(texts)] == piece_library.encode(texts)


@many_examples
@given(text=strategies.text("abc .xé", max_size=24))
def test_unigram_encoding_matches_library(text):
    model_proto = unigram_model(UNIGRAM_SCORES)
    reference = SentencePieceProcessor(model_proto=model_proto)
    assert PieceModel(model_proto).encode([text])[0].tolist() == reference.encode(text)


@many_examples
@given(text=edge_case_texts, cut=strategies.integers(0, 12))
def test_decoding_truncated_ids_matches_library(model, piece_library, text, cut):
    ids = [
        piece_library.bos_id(),
        *piece_library.encode(text)[:cut],
        piece_library.eos_id(),
    ]
    assert model.decode(np.array(ids)) == piece_library.decode(ids)


def test_rejects_user_defined_symbols():
    with pytest.raises(ValueError, match="user-defined"):
        PieceModel(unigram_model({"a": -1, "b": -1}, piece_type=4))


def test_handles_edge_case_rows(spark, pieces_path, piece_library):
    docs = with_conflicting_columns(
        documents(spark, enumerate(EDGE_CASE_TEXTS)), "ids", "round_trip"
    )
    rows = with_piece_ids(docs, pieces_path).orderBy("doc_id").collect()
    assert [row.ids for row in rows] == piece_library.encode(
        [text or "" for text in EDGE_CASE_TEXTS]
    )
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in rows)
    assert with_piece_ids(documents(spark, []), pieces_path).collect() == []


def test_flags_text_that_does_not_round_trip(spark, pieces_path):
    assert (
        not with_piece_ids(documents(spark, [(1, "a▁b")]), pieces_path)
        .first()
        .round_trip
    )


def test_tokenizer_encodes_and_decodes_columns(spark, pieces_path):
    tokenizer = SentencePieceTokenizer(spark, pieces_path)
    docs = documents(spark, enumerate(EDGE_CASE_TEXTS)).orderBy("doc_id")
    decoded = [
        row[0]
        for row in docs.select(tokenizer.decode(tokenizer.encode("text"))).collect()
    ]
    assert decoded == [text or "" for text in EDGE_CASE_TEXTS]

    edge_case_df = create_dataframe(
        spark, "ids array<int>", [(None,), ([],), ([264, None, 10**6],)]
    )
    decoded = [row[0] for row in edge_case_df.select(tokenizer.decode("ids")).collect()]
    assert decoded == ["", "", "a ⁇  ⁇ "]


def test_sample_document_ids_match_library(spark, small_sample, piece_library):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_sample_rows(small_sample, "documents")
    }
    encoded = {
        row.doc_id: row.ids for row in encode_documents(spark, small_sample).collect()
    }
    assert encoded == {
        doc_id: piece_library.encode(text) for doc_id, text in texts.items()
    }
