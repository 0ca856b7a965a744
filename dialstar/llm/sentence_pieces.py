"""SentencePiece encoding (using suffix-array matching) and decoding.

The distinct words in a batch are concatenated into one text. Binary search on its suffix array
finds each piece's occurrences, which are sorted by position and relaxed as lattice edges. Unigram
models relax edges by score. BPE scores only represent merge order, so BPE models relax in that
order instead. In both cases the ids match those of the ``sentencepiece`` library, which the
encoder uses only for normalization.
"""

import re
from array import array
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import accumulate
from math import inf
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from dialstar.functions.columns import ColumnLike
from dialstar.llm.corpus import read_table, with_struct_fields
from dialstar.llm.lattice import (
    NO_PIECE,
    SEPARATOR,
    BestScorePath,
    MergePath,
    PieceMatcher,
)
from dialstar.llm.memo import ChunkCache
from dialstar.llm.workers import (
    WorkerModel,
    to_int_list_array,
    apply_text_udf,
    prepare_workers,
    slice_by_size,
    resolve_tokenizer_path,
)

DEFAULT_FILE = "piece_bpe_32k.model"

# Field numbers and enum values from the model file's protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TYPE, _NORMAL, _USER_DEFINED, _UNUSED = 3, 1, 4, 5
_MODEL_TYPE, _UNIGRAM, _BPE = 3, 1, 2
_ADD_DUMMY_PREFIX, _REMOVE_EXTRA_SPACES = 3, 4

_SPACE_MARK = "▁"
_WORD_BREAKS = " \n.,"
_UNDECODABLE_BYTE = re.compile("[\udc80-\udcff]")


class SentencePieceTokenizer:
    """Column functions that encode and decode with a unigram or BPE model file.

    Each row is processed independently and without truncation, so duplicate rows and other columns
    don't affect the result. Models with user-defined symbols are rejected.
    """

    def __init__(self, spark: SparkSession, model_path: str):
        prepare_workers(spark)
        self._spark = spark
        self._model = WorkerModel(spark, model_path, PieceModel)

    def encode(self, text: ColumnLike) -> Column:
        """Encode text as token ids, without BOS or EOS. Null or empty text gives an empty array."""
        model = self._model

        def encode_batch(texts: pa.Array) -> pa.ListArray:
            return _to_list_array(model.get().encode(texts.to_pylist()))

        return apply_text_udf(self._spark, text, encode_batch, "array<int>")

    def encode_checked(self, text: ColumnLike) -> Column:
        """Return ``ids``, ``n_tokens`` and ``round_trip`` (whether decoding restores the text).

        This uses one Python worker per task, whereas separate encode and decode calls use two.
        """
        model = self._model

        def encode_and_verify(texts: pa.Array) -> pa.StructArray:
            originals = texts.to_pylist()
            token_ids = model.get().encode(originals)
            fields = {
                "ids": _to_list_array(token_ids),
                "n_tokens": pa.array(map(len, token_ids), pa.int64()),
                "round_trip": pa.array(
                    map(eq, map(model.get().decode, token_ids), originals)
                ),
            }
            return pa.StructArray.from_arrays(fields.values(), list(fields))

        result_type = "struct<ids: array<int>, n_tokens: bigint, round_trip: boolean>"
        return apply_text_udf(self._spark, text, encode_and_verify, result_type)

    def decode(self, ids: ColumnLike) -> Column:
        """Decode an array of token ids to the original text, as normalized by the model.

        A null array decodes to an empty string. Control ids are skipped, and null or
        out-of-vocabulary ids decode to the model's unknown-token marker.
        """
        model = self._model

        @arrow_udf("string")
        def to_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in (
                batch[part] for batch in batches for part in slice_by_size(batch)
            ):
                ends = np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
                rows = np.split(id_lists.flatten().fill_null(-1).to_numpy(), ends[:-1])
                yield pa.array(list(map(model.get().decode, rows)), pa.string())

        return to_texts(ids)


class PieceModel:
    """A model's worker-side vocabulary. The whitespace marker is stored as a plain space."""

    def __init__(self, content: bytes):
        self._library = processor = SentencePieceProcessor(model_proto=content)
        fields = list(_iter_protobuf_fields(content))
        trainer_spec, normalizer_spec = (
            dict(_iter_protobuf_fields(dict(fields).get(number, b"")))
            for number in (_TRAINER, _NORMALIZER)
        )
        entries = (
            dict(_iter_protobuf_fields(value))
            for number, value in fields
            if number == _PIECES
        )
        piece_types = [entry.get(_PIECE_TYPE, _NORMAL) for entry in entries]
        self._pieces = {
            id_: processor.id_to_piece(id_).replace(_SPACE_MARK, " ")
            for id_, piece_type in enumerate(piece_types)
            if piece_type == _NORMAL
        }
        self._kind = trainer_spec.get(_MODEL_TYPE, _UNIGRAM)
        if self._kind not in (_UNIGRAM, _BPE) or {_USER_DEFINED, _UNUSED} & set(
            piece_types
        ):
            raise ValueError(
                "Only unigram and BPE models without user-defined symbols will do."
            )

        self._trims_spaces = normalizer_spec.get(_REMOVE_EXTRA_SPACES, True)
        self._adds_space = normalizer_spec.get(_ADD_DUMMY_PREFIX, True)
        self._unknown = processor.unk_id()
        # Models without byte fallback return the unknown-token id here.
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(0x100)
        ]
        self._memo = ChunkCache(self._word_starts, self._encode_words)

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return the token ids for each text."""
        normalized = [
            self._library.normalize(text).replace(_SPACE_MARK, " ") for text in texts
        ]
        return [np.frombuffer(ids, np.int32) for ids in self._memo(normalized)]

    def decode(self, ids: np.ndarray) -> str:
        """Decode one row of token ids to text."""
        surfaces = self._surfaces
        valid_ids = np.where((ids >= 0) & (ids < len(surfaces)), ids, self._unknown)
        text = b"".join(surfaces[valid_ids].tolist()).decode(errors="surrogateescape")
        text = _UNDECODABLE_BYTE.sub("\N{REPLACEMENT CHARACTER}", text)
        if self._trims_spaces:
            return text.lstrip(" ")
        return text.removeprefix(" ") if self._adds_space else text

    def _word_starts(self, text: np.ndarray) -> np.ndarray:
        return 1 + np.flatnonzero(
            self._is_word_start[text[:-1].astype(np.uint16) << 8 | text[1:]]
        )

    def _encode_words(self, words: list[str]) -> list[bytes]:
        encoded = [SEPARATOR + word.encode() for word in words]
        text = b"".join(encoded)
        last_pieces = self._path.last_pieces(self._matcher.edges(text), len(text))
        return [
            self._walk_back(text, last_pieces, end)
            for end in accumulate(map(len, encoded))
        ]

    def _walk_back(self, text: bytes, last_pieces: array, end: int) -> bytes:
        """Backtrack from ``end`` to get a word's ids, using byte fallback for unmatched text."""
        ids, lengths = array("i"), self._lengths
        while (byte := text[end - 1]) != SEPARATOR[0]:
            if (piece := last_pieces[end]) != NO_PIECE:
                ids.append(piece)
                end -= lengths[piece]
                continue
            if not (ids and ids[-1] == self._unknown):
                ids.append(self._byte_ids[byte])
            end -= 1
        return ids[::-1].tobytes()

    @cached_property
    def _is_word_start(self) -> np.ndarray:
        """Mask of byte pairs whose second byte starts a word. No piece spans such a pair."""
        pieces = set(self._pieces.values())
        table = np.zeros((0x100, 0x100), bool)
        for char in _WORD_BREAKS:
            # Consecutive unknown characters form a single token, so they must not be split.
            table[:, ord(char)] = (
                char in pieces or self._byte_ids[ord(char)] != self._unknown
            )
        piece_bytes = np.frombuffer(SEPARATOR.join(map(str.encode, pieces)), np.uint8)
        table[piece_bytes[:-1], piece_bytes[1:]] = False
        return table.ravel()

    @cached_property
    def _matcher(self) -> PieceMatcher:
        return PieceMatcher(
            {id_: piece.encode() for id_, piece in self._pieces.items()}
        )

    @cached_property
    def _path(self) -> BestScorePath | MergePath:
        scores = {id_: self._library.get_score(id_) for id_ in self._pieces}
        if self._kind == _UNIGRAM:
            return BestScorePath(scores)
        ranks = {piece: -scores[id_] for id_, piece in self._pieces.items()}
        return MergePath(self._pieces, lambda left, right: ranks.get(left + right, inf))

    @cached_property
    def _lengths(self) -> list[int]:
        return [len(surface) for surface in self._surfaces]

    @cached_property
    def _surfaces(self) -> np.ndarray:
        """The surface form of each token as bytes, indexed by id."""
        surfaces = [
            self._pieces.get(id_, "").encode() for id_ in range(len(self._library))
        ]
        for byte, id_ in enumerate(self._byte_ids):
            surfaces[id_] = bytes([byte])
        surfaces[self._unknown] = self._library.decode([self._unknown]).encode()
        return np.array(surfaces, object)


def _to_list_array(rows: Sequence[np.ndarray]) -> pa.ListArray:
    return to_int_list_array(np.concatenate(rows), map(len, rows))


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and value of each field in a protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            offset += size
            yield field_number, message[offset - size : offset]


def with_piece_ids(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``ids``, ``n_tokens`` and ``round_trip`` (whether decoding restores the text).

    Existing columns with these names are overwritten.
    """
    tokenizer = SentencePieceTokenizer(docs.sparkSession, model_path)
    return with_struct_fields(docs, tokenizer.encode_checked("text"))


def encode_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids, with a round-trip check."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_piece_ids(
        docs, resolve_tokenizer_path(DEFAULT_FILE, tokenizer_dir)
    ).drop("text")
