"""Test that results stay correct when worker processes crash mid-task."""

import os
import random
from pathlib import Path

import pytest
from pyspark import TaskContext

from dialstar.llm import workers
from dialstar.llm.near_duplicates import near_duplicate_groups
from dialstar.llm.token_files import read_token_files, write_token_files
from dialstar.llm.warc import build_page_index, write_warc
from dialstar.llm.warc_reader import read_warc
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_words
from tests.support.compare import assert_same_rows
from tests.support.tables import create_dataframe


@pytest.fixture(autouse=True)
def lost_attempts(monkeypatch, tmp_path_factory) -> Path:
    """Crash each task's first attempt once its input is consumed, leaving a marker file."""
    marker_dir = tmp_path_factory.mktemp("lost")

    def run_task(compute, batches):
        def yield_then_crash():
            yield from batches
            context = TaskContext.get()
            if context.attemptNumber() == 0:
                (marker_dir / str(context.taskAttemptId())).touch()
                os._exit(1)

        return compute(yield_then_crash())

    monkeypatch.setattr(workers, "_then_release", run_task)
    return marker_dir


def test_ignores_partially_written_token_files(spark, tmp_path, bpe_path, library_ids):
    docs = documents(spark, enumerate(EDGE_CASE_TEXTS))
    output_dir = write_token_files(docs, bpe_path, 0, str(tmp_path))
    assert list(tmp_path.glob(".*.draft"))

    actual = sorted(read_token_files(spark, output_dir).collect())
    expected = [[*library_ids(text), 0] for text in EDGE_CASE_TEXTS]
    assert [row.ids for row in actual] == expected
    assert actual[-1].start == sum(map(len, expected[:-1]))


def test_ignores_partially_written_warc_files(spark, tmp_path):
    rows = [(1, "a", "x" * 2000), (2, "b", "x" * 2000), (3, "c", "short")]
    output_dir = write_warc(
        create_dataframe(spark, "page_id long, url string, html string", rows),
        str(tmp_path),
    )
    assert list(tmp_path.glob(".*.draft"))

    index = build_page_index(read_warc(spark, output_dir)).drop("payload_digest")
    expected = [
        (1, 2000, "revisit", 2),
        (2, 2000, "response", None),
        (3, 5, "response", None),
    ]
    assert_same_rows(index, expected)


def test_near_duplicate_groups_are_correct_after_retries(spark, lost_attempts):
    text_a, text_b = (
        " ".join(generate_words(random.Random(seed), 200)) for seed in (1, 2)
    )
    groups = near_duplicate_groups(
        documents(spark, enumerate([text_a, text_b, text_a + " more", text_b]))
    )
    assert_same_rows(
        groups.select("doc_id", "component_id"), [(0, 0), (1, 1), (2, 0), (3, 1)]
    )
    assert list(lost_attempts.iterdir())
