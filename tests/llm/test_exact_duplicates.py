"""Test streaming deduplication against a reference across batches, restarts and hash collisions."""

import hashlib
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from dialstar.llm import exact_duplicates
from dialstar.llm.exact_duplicates import (
    CopyIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.texts import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support.compare import assert_matches_spec, assert_same_rows
from tests.support.faults import stopped_at_commit


def expected_duplicate_groups(texts: dict[int, str | None]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[(text or "").encode().lower()].append(doc_id)
    return [
        (
            doc_id,
            max(ids),
            len(ids),
            doc_id == max(ids),
            hashlib.sha256(text).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    ]


def write_documents(directory, name: str, texts: dict[int, str | None]) -> None:
    directory.mkdir(exist_ok=True)
    table = pa.table(
        {"doc_id": list(texts), "text": pa.array(texts.values(), pa.string())}
    )
    pq.write_table(table, directory / f"{name}.parquet")


def test_state_persists_across_runs_and_failures(
    spark, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr(exact_duplicates, "HITS_PER_LOT", 4)
    first = dict(enumerate(EDGE_CASE_TEXTS, start=10))
    second = {
        1: "ONE",
        2: EDGE_CASE_TEXTS[4].upper(),
        30: "X" * 20_000,
        31: "x" * 19_999 + "y",
    }
    third = {doc_id: "One" for doc_id in range(40, 70)}
    input_dir = tmp_path / "with space"
    state_dir = str(tmp_path / "state")
    for name, texts, after_commit in (("a", first, True), ("b", second, False)):
        write_documents(input_dir, name, texts)
        with stopped_at_commit(after_commit), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            CopyIndex(spark, input_dir, state_dir).catch_up()
    write_documents(input_dir, "c", third)
    actual = CopyIndex(spark, input_dir, state_dir).catch_up().verdicts()
    assert_same_rows(
        actual.drop("locator"), expected_duplicate_groups(first | second | third)
    )
    assert list((tmp_path / "state").rglob("*.changelog"))


def test_hash_collisions_do_not_merge_distinct_texts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exact_duplicates, "KEY_BYTES", 1)
    texts = {doc_id: f"text {doc_id % 200}" for doc_id in range(300)}
    for file_index in (0, 1):
        write_documents(
            tmp_path,
            str(file_index),
            {n: text for n, text in texts.items() if n // 150 == file_index},
        )
    actual = CopyIndex(spark, tmp_path).catch_up(batch_bytes=1).verdicts()
    assert_same_rows(actual.drop("locator"), expected_duplicate_groups(texts))


def test_keeps_one_full_row_per_group_even_for_identical_rows(spark):
    rows = [(1, "a"), (1, "a"), (None, "A"), (None, "b"), (2, None), (3, ""), (3, "c")]
    docs = with_conflicting_columns(documents(spark, rows), "_metadata", "place", "a.b")
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id", "text"), [rows[n] for n in (0, 3, 5, 6)]
    )


def test_empty_input(spark):
    assert drop_exact_duplicates(documents(spark, [])).collect() == []
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_matches_spec_on_sample_documents(spark, small_sample):
    assert_matches_spec(
        find_exact_duplicates(spark, small_sample), "copy_groups", small_sample
    )
