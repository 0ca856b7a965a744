"""Store token ids as flat binary files that a training loop can memory-map.

A folder holds one token stream in ascending ``doc_id`` order, sharded at document boundaries.
All numbers are little-endian::

    SHARD.tokens     unsigned 16-bit token ids, or 32-bit if the vocabulary requires it
    SHARD.offsets    unsigned 64-bit offset of each document within the shard, plus the end offset
    SHARD.doc_ids    signed 64-bit id of each document
    manifest/        one Parquet row per shard; ``base`` is the token count of all earlier shards

Tasks write their shards independently. Only the base offsets depend on other tasks, and they are
a prefix sum over the manifest. The manifest is written last, so it marks the folder as complete.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, xxhash64, zeroifnull

from dialstar.llm.byte_bpe import DEFAULT_FILE, ByteLevelEncoder
from dialstar.llm.corpus import read_table
from dialstar.llm.task_files import create_file, memory_map_array, create_output_dir
from dialstar.llm.workers import (
    WorkerModel,
    to_int_list_array,
    map_batches,
    slice_by_size,
    resolve_tokenizer_path,
    sanitize_utf8,
)
from dialstar.sources.folders import Folder

SHARD_TOKENS = 1 << 26

# Approximate number of tokens per record batch when reading.
_BATCH_TOKENS = 1 << 20

_SHARD_SCHEMA = (
    "shard string, dtype string, documents bigint, null_ids bigint, tokens bigint"
)


class _EncodedBatch(NamedTuple):
    """Consecutive tokenized documents from one task, with the index of their target shard."""

    shard: int
    doc_ids: pa.Array
    sizes: list[int]
    ids: np.ndarray


class TokenShard:
    """A memory-mapped shard. Indexing returns a zero-copy view of a document's token ids."""

    def __init__(self, folder: str, shard: str, dtype: str):
        self.tokens = memory_map_array(f"{folder}/{shard}.tokens", dtype)
        self.offsets = memory_map_array(f"{folder}/{shard}.offsets", "<u8")
        self.doc_ids = memory_map_array(f"{folder}/{shard}.doc_ids", "<i8")

    def __len__(self) -> int:
        return len(self.doc_ids)

    def __getitem__(self, index: int) -> np.ndarray:
        index = range(len(self))[index]
        return self.tokens[self.offsets[index] : self.offsets[index + 1]]


def write_token_files(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    output_dir: str | None = None,
    shard_tokens: int = SHARD_TOKENS,
) -> str:
    """Tokenize each text, append ``end_id``, write the shards, and return the folder's full path.

    A null or empty text is stored as just ``end_id``, and long texts are never split. Rows with a
    duplicate ``doc_id`` are all stored, in a deterministic order; null ids sort first. Empty input
    produces an empty manifest. Other columns are ignored.
    """
    spark = docs.sparkSession
    encoder = WorkerModel(spark, tokenizer_path, ByteLevelEncoder)
    folder = create_output_dir(spark, output_dir)
    texts = docs.select(col("doc_id").cast("long"), sanitize_utf8("text").alias("text"))
    sort_keys = ["doc_id", xxhash64("text")]
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    write = partial(_write_partition, folder, encoder, end_id, shard_tokens)
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shards = map_batches(sorted_texts, write, _SHARD_SCHEMA)
    manifest = shards.withColumn(
        "base", zeroifnull(F.sum("tokens").over(preceding_shards))
    )
    manifest.write.parquet(f"{folder}/manifest")
    return folder


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and token ``ids``.

    If ``packed`` is true, ``ids`` is binary (four little-endian bytes per id) instead of an array.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    shards = manifest.repartition(max(manifest.count(), 1))
    read = partial(_read_shards, Folder(spark, folder).qualified_path, packed)
    ids_type = "binary" if packed else "array<int>"
    return map_batches(
        shards, read, f"doc_id long, start long, n_tokens long, ids {ids_type}"
    )


def _write_partition(
    folder: str,
    encoder: WorkerModel[ByteLevelEncoder],
    end_id: int,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def encode_batches() -> Iterator[_EncodedBatch]:
        end_bytes = np.uint32(end_id).tobytes()
        token_count = 0
        for rows in (
            batch[part] for batch in batches for part in slice_by_size(batch["text"])
        ):
            encoded = encoder.get().encode(rows["text"].to_pylist())
            ids = np.frombuffer(end_bytes.join([*encoded, b""]), np.uint32)
            sizes = [len(doc_bytes) // ids.itemsize + 1 for doc_bytes in encoded]
            yield _EncodedBatch(token_count // shard_tokens, rows["doc_id"], sizes, ids)
            token_count += len(ids)

    for shard_index, encoded_batches in groupby(encode_batches(), attrgetter("shard")):
        shard = f"{TaskContext.get().partitionId():08d}-{shard_index:05d}"
        dtype = "<u2" if max(encoder.get().largest_id, end_id) < 1 << 16 else "<u4"
        totals = _write_shard(f"{folder}/{shard}", dtype, encoded_batches)
        yield pa.RecordBatch.from_pylist([{"shard": shard, "dtype": dtype, **totals}])


def _write_shard(
    path: str, dtype: str, batches: Iterable[_EncodedBatch]
) -> dict[str, int]:
    doc_count = null_id_count = token_count = 0
    with (
        create_file(f"{path}.tokens") as token_file,
        create_file(f"{path}.offsets") as offset_file,
        create_file(f"{path}.doc_ids") as id_file,
    ):
        offset_file.write(np.zeros(1, "<u8"))
        for batch in batches:
            token_file.write(batch.ids.astype(dtype))
            offset_file.write((token_count + np.cumsum(batch.sizes)).astype("<u8"))
            id_file.write(batch.doc_ids.fill_null(0).to_numpy().astype("<i8"))
            doc_count += len(batch.sizes)
            null_id_count += batch.doc_ids.null_count
            token_count += len(batch.ids)
    return {"documents": doc_count, "null_ids": null_id_count, "tokens": token_count}


def _read_shards(
    folder: str, packed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        shard = TokenShard(folder, entry["shard"], entry["dtype"])
        offsets = shard.offsets.astype(np.int64)
        actual_counts = (len(shard), len(offsets) - 1, len(shard.tokens))
        if actual_counts != (entry["documents"], entry["documents"], entry["tokens"]):
            raise OSError(
                f"Shard {entry['shard']} of {folder} does not match the manifest."
            )
        batch_starts = np.flatnonzero(
            np.diff(offsets[:-1] // _BATCH_TOKENS, prepend=-1)
        )
        for start, end in zip(batch_starts, [*batch_starts[1:], len(shard)]):
            bounds = offsets[start : end + 1]
            ids = shard.tokens[bounds[0] : bounds[-1]]
            is_null = np.arange(start, end) < entry["null_ids"]
            columns = {
                "doc_id": pa.array(shard.doc_ids[start:end], mask=is_null),
                "start": entry["base"] + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": (
                    _packed(ids, bounds)
                    if packed
                    else to_int_list_array(ids, np.diff(bounds))
                ),
            }
            yield pa.record_batch(columns)


def _packed(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    values = ids.astype("<u4")
    offsets = ((bounds - bounds[0]) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def export_token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Write all documents as token files, then read back their offsets, lengths and checksums."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(DEFAULT_FILE, tokenizer_dir)
    folder = write_token_files(docs, tokenizer_path, end_id, output_dir)
    stored_docs = read_token_files(spark, folder, packed=True)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
