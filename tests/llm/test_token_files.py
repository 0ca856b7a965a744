"""Tests that token files store the reference tokenizer's IDs in order and round-trip exactly."""

import zlib
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import PythonException

from dialstar.llm.task_files import create_file
from dialstar.llm.token_files import (
    TokenShard,
    export_token_files,
    read_token_files,
    write_token_files,
)
from dialstar.llm.workers import SLICE_BYTES
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_rows


def test_shards_concatenate_into_one_token_stream(
    spark, bpe_path, library_ids, tmp_path, as_if_large
):
    docs = with_conflicting_columns(
        documents(spark, reversed([*enumerate(EDGE_CASE_TEXTS)])), "shard", "ids"
    )
    output_dir = write_token_files(
        docs, bpe_path, end_id=7, output_dir=str(tmp_path / "with space")
    )
    expected = [[*library_ids(text), 7] for text in EDGE_CASE_TEXTS]

    files = sorted(tmp_path.glob("*/*.tokens"))
    assert len(files) > 1
    assert [token_id for file in files for token_id in np.fromfile(file, "<u2")] == sum(
        expected, []
    )
    assert TokenShard(output_dir, files[-1].stem, "<u2")[-1].tolist() == expected[-1]

    offsets = accumulate(map(len, expected), initial=0)
    expected_rows = [
        (n, offset, len(ids), ids)
        for n, (offset, ids) in enumerate(zip(offsets, expected))
    ]
    assert collect_sorted_rows(read_token_files(spark, output_dir)) == expected_rows


def test_stores_rows_with_null_and_duplicate_doc_ids(spark, bpe_path):
    docs = documents(spark, [(0, "a"), (None, "b"), (0, "a"), (-5, None)])
    stored_df = read_token_files(
        spark, write_token_files(docs, bpe_path, end_id=70_000)
    )
    assert collect_sorted_rows(stored_df.select("start", "doc_id", "ids")) == [
        (0, None, [65, 70_000]),
        (2, -5, [70_000]),
        (3, 0, [64, 70_000]),
        (5, 0, [64, 70_000]),
    ]


def test_large_partition_rolls_over_into_multiple_shards(
    spark, bpe_path, tmp_path, configure
):
    configure("spark.sql.shuffle.partitions", "1")
    n_tokens = SLICE_BYTES // 2
    docs = documents(spark, [(n, " a" * n_tokens) for n in range(3)])
    output_dir = write_token_files(
        docs, bpe_path, 0, str(tmp_path), shard_tokens=n_tokens
    )
    assert len(list(tmp_path.glob("*.tokens"))) == 3
    stored_df = read_token_files(spark, output_dir, packed=True).select(
        "doc_id", "start"
    )
    assert collect_sorted_rows(stored_df) == [(n, n * (n_tokens + 1)) for n in range(3)]


def test_empty_input_produces_empty_stream(spark, bpe_path):
    output_dir = write_token_files(documents(spark, []), bpe_path, end_id=0)
    assert read_token_files(spark, output_dir).collect() == []


def test_raises_on_existing_output_and_corrupt_shard(spark, bpe_path, tmp_path):
    docs = documents(spark, [(1, "some words")])
    output_dir = write_token_files(docs, bpe_path, 0, str(tmp_path))
    with pytest.raises(FileExistsError):
        write_token_files(docs, bpe_path, 0, str(tmp_path))
    # Simulate a truncated shard.
    next(tmp_path.glob("*.tokens")).write_bytes(b"\0\0")
    with pytest.raises(PythonException, match="does not match the manifest"):
        read_token_files(spark, output_dir).collect()


def test_failed_attempt_does_not_publish_partial_file(tmp_path):
    uri = f"file:{tmp_path}/shard"
    with pytest.raises(ConnectionError), create_file(uri) as file:
        file.write(b"half")
        raise ConnectionError
    assert not (tmp_path / "shard").exists()
    with create_file(uri) as file:
        file.write(b"whole")
    assert (tmp_path / "shard").read_bytes() == b"whole"


def test_sample_export_has_expected_offsets_and_checksums(
    spark, small_sample, library_ids
):
    expected, offset = [], 0
    for row in sorted(
        read_sample_rows(small_sample, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array([*library_ids(row["text"]), 0], "<u4")
        expected.append((row["doc_id"], offset, len(ids), zlib.crc32(ids.tobytes())))
        offset += len(ids)
    assert collect_sorted_rows(export_token_files(spark, small_sample)) == expected
