"""Fixtures for the corpus operators."""

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from dialstar.llm import byte_bpe, sentence_pieces
from dialstar.llm.workers import resolve_tokenizer_path


@pytest.fixture(scope="session")
def bpe_path() -> str:
    return resolve_tokenizer_path(byte_bpe.DEFAULT_FILE)


@pytest.fixture(scope="session")
def library_ids(bpe_path):
    """Return a function that encodes a full text to reference token IDs using ``tokenizers``."""
    tokenizer = Tokenizer.from_file(bpe_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def pieces_path() -> str:
    return resolve_tokenizer_path(sentence_pieces.DEFAULT_FILE)


@pytest.fixture(scope="session")
def piece_library(pieces_path) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=pieces_path)
