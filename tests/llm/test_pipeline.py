"""Tests that each pipeline stage removes exactly the test rows it targets."""

import random
from collections import Counter
from itertools import cycle

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.texts import generate_words, split_words

CLEAN = range(120)
TOXIC = range(120, 160)
COPY = 200
NEAR_COPY = 201


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    rng = random.Random(0)
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = {doc_id: " ".join(generate_words(rng, 150)) for doc_id in CLEAN}
    # Toxic documents are marked with a made-up insult.
    texts |= {
        doc_id: " ".join([*generate_words(rng, 150), "grobnik"]) for doc_id in TOXIC
    }
    texts |= {
        COPY: texts[0].upper(),
        NEAR_COPY: texts[1] + " more",
        202: None,
        None: "",
    }
    rows = [
        dict(
            doc_id=doc_id, text=text, lang="en", source=source, n_chars=len(text or "")
        )
        for (doc_id, text), source in zip(texts.items(), cycle(["a", "b", None]))
    ]
    conflicting_columns = dict.fromkeys(
        ["score", "features", "key", "locator", "size", "ids"], "other"
    )
    rows = [row | conflicting_columns for row in (*rows, rows[5])]
    labels = [
        dict(doc_id=doc_id, toxic=int(doc_id in TOXIC)) for doc_id in (*CLEAN, *TOXIC)
    ]
    pq.write_table(pa.Table.from_pylist(rows), data_dir / "documents.parquet")
    pq.write_table(pa.Table.from_pylist(labels), data_dir / "labels.parquet")
    return data_dir


def test_stage_outputs_are_correct_and_reused_on_resume(
    spark, corpus, tmp_path, piece_library
):
    result = corpus_pipeline.run(spark, str(corpus), str(tmp_path)).collect()
    tables = [
        pq.read_table(tmp_path / name / "0001")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        table.schema == pq.read_schema(corpus / "documents.parquet") for table in tables
    )

    non_toxic, exact_deduped, near_deduped, mixed = (
        Counter(t["doc_id"].to_pylist()) for t in tables
    )
    assert non_toxic == Counter([*CLEAN, COPY, NEAR_COPY, 202, None, 5])
    assert non_toxic - exact_deduped == Counter([0, None, 5])
    assert exact_deduped - near_deduped == Counter([NEAR_COPY])
    assert set(mixed) < set(near_deduped) and max(mixed.values()) == 2
    texts = tables[-1]["text"].to_pylist()
    assert sum(len(split_words(text)) for text in texts) == pytest.approx(
        1.5 * 150 * len(CLEAN), abs=2
    )
    assert sorted(row.ids for row in result) == sorted(piece_library.encode(texts))

    files_before = set(tmp_path.rglob("*"))
    assert corpus_pipeline.run(spark, str(corpus), str(tmp_path)).count() == len(result)
    assert set(tmp_path.rglob("*")) == files_before


def test_empty_corpus_returns_no_rows(spark, corpus, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(pq.read_schema(corpus / name).empty_table(), tmp_path / name)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
