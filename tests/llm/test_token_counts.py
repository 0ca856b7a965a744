"""Tests that prefix token counts match encoding each prefix with the reference tokenizer."""

import json
from pathlib import Path

import pytest
from hypothesis import given, settings, strategies

from dialstar.llm import lattice, memo
from dialstar.llm.token_counts import (
    PrefixCounter,
    count_document_tokens,
    tokens_in_prefix,
    truncate_to_budget,
    with_token_counts,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    read_sample_rows,
    edge_case_texts,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows


@pytest.fixture(scope="module")
def counter(bpe_path) -> PrefixCounter:
    return PrefixCounter(Path(bpe_path).read_bytes())


@settings(max_examples=400, deadline=None, database=None)
@given(text=edge_case_texts | strategies.text(max_size=20))
def test_prefix_counts_match_library(counter, library_ids, text):
    expected = [len(library_ids(text[:n_chars])) for n_chars in range(len(text) + 1)]
    assert counter.prefix_counts([text])[0].tolist() == expected


def test_windowing_and_full_cache_do_not_affect_counts(
    counter, library_ids, monkeypatch
):
    monkeypatch.setattr(lattice, "WINDOW_BYTES", 50)
    monkeypatch.setattr(memo, "CAPACITY_BYTES", 1000)
    text = (
        "=" * 150
        + " internationalization "
        + "ÃÂ" * 40
        + " " * 30
        + "counterrevolutionaries"
    )
    for _ in range(2):
        counts = counter.prefix_counts([text])[0]
        assert counts.tolist() == [
            len(library_ids(text[:n_chars])) for n_chars in range(len(counts))
        ]


def test_finds_longest_prefix_within_budget_when_counts_are_non_monotonic(
    spark, bpe_path, library_ids
):
    text = "It is unbelievable, really"
    assert (
        len(library_ids("It is unbelievabl"))
        > len(library_ids("It is unbelievable"))
        == 3
    )
    counts_df = with_token_counts(
        documents(spark, [(1, text)]), bpe_path, budget=3, keep_table=True
    )
    result_df = counts_df.select(
        "fitting_chars",
        truncate_to_budget(3),
        truncate_to_budget(0),
        tokens_in_prefix(5),
        tokens_in_prefix(999),
    )
    assert tuple(result_df.first()) == (18, "It is unbelievable", "", 2, 5)


def test_handles_edge_case_rows(spark, bpe_path, library_ids):
    rows = [(None, text) for text in EDGE_CASE_TEXTS]
    docs = with_conflicting_columns(documents(spark, rows), "n_tokens", "fitting_chars")
    counts_df = with_token_counts(docs, bpe_path)
    assert counts_df.columns == docs.columns
    expected = [(text, len(library_ids(text))) for text in EDGE_CASE_TEXTS]
    assert_same_rows(counts_df.select("text", "n_tokens"), expected)
    assert with_token_counts(documents(spark, []), bpe_path).collect() == []


def test_rejects_tokenizer_with_normalizer(bpe_path):
    config = json.loads(Path(bpe_path).read_bytes()) | {
        "normalizer": {"type": "Lowercase"}
    }
    with pytest.raises(ValueError, match="no normalizer"):
        PrefixCounter(json.dumps(config).encode())


def test_sample_token_counts_match_library(spark, small_sample, library_ids):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_sample_rows(small_sample, "documents")
    }
    counts = {doc_id: len(library_ids(text)) for doc_id, text in texts.items()}
    expected = [
        (n, len(texts[n].encode()), count, count > 1024) for n, count in counts.items()
    ]
    assert_same_rows(
        count_document_tokens(spark, small_sample).drop("fitting_chars"), expected
    )
