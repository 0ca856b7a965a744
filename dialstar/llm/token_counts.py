"""Exact token counts for every prefix of a text, computed by dynamic programming.

Encoding a prefix is not the same as truncating the full encoding: "unbelievabl" takes more tokens
than "unbelievable". However, a prefix's encoding is its last token appended to the encoding of the
preceding text, so one pass gives the count at every position. Finding the truncation point for a
token budget is then a lookup.
"""

import json
import re
from array import array
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    get,
    least,
    lit,
    octet_length,
    size,
    transform,
    when,
)

from dialstar.functions.columns import ColumnLike, to_column
from dialstar.llm.byte_bpe import (
    DEFAULT_FILE,
    WHITE_SPACE,
    byte_alphabet,
    chunk_starts,
    load_tokenizer,
)
from dialstar.llm.corpus import null_to_empty, read_table, with_struct_fields
from dialstar.llm.lattice import NO_PIECE, SEPARATOR, MergePath, PieceMatcher
from dialstar.llm.memo import ChunkCache
from dialstar.llm.workers import (
    WorkerModel,
    to_int_list_array,
    apply_text_udf,
    resolve_tokenizer_path,
)

CONTEXT_TOKENS = 1024


def with_token_counts(
    docs: DataFrame,
    tokenizer_path: str,
    budget: int = CONTEXT_TOKENS,
    keep_table: bool = False,
    text: ColumnLike = "text",
) -> DataFrame:
    """Add ``n_tokens`` and ``fitting_chars`` (the length of the longest prefix within ``budget``).

    With ``keep_table``, also add ``prefix_counts``, whose element k is the token count of the
    first k characters. :func:`tokens_in_prefix` and :func:`truncate_to_budget` use that column
    without rerunning the tokenizer.

    Counts match the ``tokenizers`` library for a byte-level BPE file, with no special tokens
    added; a special token's string in a text counts as that token. Each row, including duplicates,
    is counted independently and without truncation. A null or empty text has no tokens. Existing
    columns are preserved unless a new column has the same name.
    """
    if budget < 0:
        raise ValueError("The budget cannot be negative.")
    counter = WorkerModel(docs.sparkSession, tokenizer_path, PrefixCounter)

    def count_tokens(texts: pa.Array) -> pa.StructArray:
        tables = counter.get().prefix_counts(texts.to_pylist())
        fitting_chars = [np.flatnonzero(table <= budget)[-1] for table in tables]
        fields = {
            "n_tokens": pa.array([int(table[-1]) for table in tables], pa.int64()),
            "fitting_chars": pa.array(fitting_chars, pa.int64()),
        }
        if keep_table:
            fields["prefix_counts"] = to_int_list_array(
                np.concatenate(tables), map(len, tables)
            )
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    table_field = ", prefix_counts: array<int>" if keep_table else ""
    result_type = f"struct<n_tokens: bigint, fitting_chars: bigint{table_field}>"
    return with_struct_fields(
        docs, apply_text_udf(docs.sparkSession, text, count_tokens, result_type)
    )


def tokens_in_prefix(
    n_chars: Column | int, prefix_counts: ColumnLike = "prefix_counts"
) -> Column:
    """Return the token count of the first ``n_chars`` characters, or the full text if shorter."""
    return get(prefix_counts, least(lit(n_chars), size(prefix_counts) - 1))


def truncate_to_budget(
    budget: Column | int,
    text: ColumnLike = "text",
    prefix_counts: ColumnLike = "prefix_counts",
) -> Column:
    """Return the longest prefix of the text that encodes to at most ``budget`` tokens."""
    lengths = transform(
        to_column(prefix_counts), lambda count, i: when(count <= budget, i)
    )
    return F.left(null_to_empty(text), array_max(lengths))


class PrefixCounter:
    """Counts the tokens in every prefix of a text for a byte-level BPE tokenizer.

    The tokenizer pre-tokenizes a text into *parts* (words, numbers, runs of punctuation or spaces,
    special tokens) and encodes each independently. A prefix's count is the total for its complete
    parts plus the count for the trailing partial part.
    """

    def __init__(self, content: bytes):
        tokenizer = load_tokenizer(content)
        model = json.loads(content)["model"]
        self._splitter = tokenizer.pre_tokenizer
        self._special = {
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        special_pattern = "|".join(map(re.escape, longest_first)) or "(?!)"
        self._around_special = re.compile(f"({special_pattern})")
        self._may_resplit = re.compile(f"[{WHITE_SPACE}]{{2}}|'|{special_pattern}")

        tokens = {id_: token for token, id_ in model["vocab"].items()}
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        to_byte = byte_alphabet().__getitem__
        self._matcher = PieceMatcher(
            {id_: bytes(map(to_byte, t)) for id_, t in tokens.items()}
        )
        self._path = MergePath(
            tokens, lambda left, right: ranks.get((left, right), inf)
        )
        self._lengths = {id_: len(token) for id_, token in tokens.items()}
        self._memo = ChunkCache(chunk_starts, self._steps)

    def prefix_counts(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return the token counts of each text's first 0, 1, 2, ... characters."""
        deltas = (
            np.frombuffer(bytes(4) + packed, np.int32) for packed in self._memo(texts)
        )
        return [np.cumsum(text_deltas, dtype=np.int32) for text_deltas in deltas]

    def _steps(self, chunks: list[str]) -> list[bytes]:
        """Return the per-character token count deltas for each chunk."""
        bounds = list(accumulate(map(len, chunks), initial=0))
        parts, resplit_spans = [], []
        for chunk, offset in zip(chunks, bounds):
            chunk_parts = self._split(chunk)
            parts += chunk_parts
            if self._may_resplit.search(chunk):
                resplit_spans += self._resplit_spans(chunk_parts, offset)
        counts = self._running_counts(parts)

        if resplit_spans:
            text = "".join(chunks)
            starts, ends = np.array(resplit_spans).T
            tails = [
                part
                for start, end in resplit_spans
                for part in self._split(text[start:end])
            ]
            totals = self._running_counts(tails)[np.cumsum(ends - starts)]
            counts[ends] = counts[starts] + np.diff(totals, prepend=0)
        deltas = np.diff(counts).astype(np.int32).tobytes()
        return [deltas[4 * start : 4 * end] for start, end in pairwise(bounds)]

    def _split(self, text: str) -> list[str]:
        parts = []
        for segment in self._around_special.split(text):
            if segment in self._special:
                parts.append(segment)
            else:
                parts += [
                    segment[slice(*span)]
                    for _, span in self._splitter.pre_tokenize_str(segment)
                ]
        return parts

    def _resplit_spans(
        self, parts: list[str], offset: int
    ) -> Iterator[tuple[int, int]]:
        """Yield a span for each prefix that pre-tokenizes differently from the full text.

        Each span starts at a boundary common to both. Truncation can split a special token, split
        a contraction such as 'll, or separate the last of several spaces from the following word.
        """
        for previous, part in pairwise(["", *parts]):
            if part in self._special or (part[0] == "'" and part[1:].isalpha()):
                split_points = range(1, len(part))
            else:
                split_points = [1] if previous.isspace() and part[0].isspace() else []
            yield from (
                (offset - len(previous), offset + point) for point in split_points
            )
            offset += len(part)

    def _running_counts(self, parts: list[str]) -> np.ndarray:
        """Return the token count at each character offset of the joined parts, starting at 0."""
        text = SEPARATOR.join(part.encode() for part in parts) + SEPARATOR
        lengths = self._lengths
        counts_by_offset = array("i", [0]) * (len(text) + 1)
        for end, token in enumerate(
            self._path.last_pieces(self._matcher.edges(text), len(text))
        ):
            if token != NO_PIECE:
                counts_by_offset[end] = counts_by_offset[end - lengths[token]] + 1

        content = np.frombuffer(text, np.uint8)
        is_char_end = (content[:-1] != SEPARATOR[0]) & (content[1:] & 0xC0 != 0x80)
        local_counts = np.array(counts_by_offset, np.int64)[1:-1][is_char_end]
        sizes = np.array([len(part) for part in parts])
        last_char_indices = np.cumsum(sizes) - 1
        local_counts[last_char_indices[[part in self._special for part in parts]]] = 1
        totals = local_counts[last_char_indices]
        return np.concatenate(
            [[0], local_counts + np.repeat(np.cumsum(totals) - totals, sizes)]
        )


def count_document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and how much of it fits the context window."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_token_counts(
        docs, resolve_tokenizer_path(DEFAULT_FILE, tokenizer_dir)
    ).select(
        "doc_id",
        octet_length(null_to_empty("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        "fitting_chars",
    )
