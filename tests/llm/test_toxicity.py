"""Tests for toxicity features and held-out accuracy. All insults here are synthetic test data."""

import random

import pyarrow as pa
import pytest

from dialstar.llm.toxicity import ToxicityModel, fit_toxicity, score_documents
from dialstar.llm.toxicity_features import Lexicons, text_features
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support.compare import collect_sorted_rows
from tests.support.tables import create_dataframe

LABEL_SCHEMA = "doc_id long, toxic int"


def make_synthetic_text(doc_id: int, suffix: str) -> str:
    """Generate text. Every fifth ID gets a variant of one of two insults not in any lexicon."""
    rng = random.Random(doc_id)
    words = generate_words(rng, rng.randrange(10, 200))
    if doc_id % 5 == 0:
        words.insert(rng.randrange(len(words)), rng.choice(["grob", "snark"]) + suffix)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rows = [
        (doc_id, make_synthetic_text(doc_id, "xyz"[doc_id % 3] * 2))
        for doc_id in range(400)
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, *rows[:9], (400, None)]), "label", "fold"
    )
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    return fit_toxicity(
        docs,
        create_dataframe(
            spark, LABEL_SCHEMA, [*labels, (400, 0), (None, 1), (1, None)]
        ),
    )


def test_features_match_hand_computed_values():
    texts = ["YOU id1ot, you GROBBER!!", "", "idiot " + "calm " * 8 + "your", "idiot"]
    lexicons = Lexicons(["idiot"], {"grob ": 2.5, "calm": 0.5}, ["grob "])
    features = {
        k: v.tolist() for k, v in text_features(pa.array(texts), lexicons).items()
    }
    assert features["listed_density"] == [0.25, 0, 0.1, 1]
    assert features["core_words"] == [1, 0, 0, 0]
    assert features["strongest_term"] == [2.5, 0, 0.5, 0]
    assert features["second_person_closeness"] == [0.5, 0, 0.1, 0]
    assert features["aimed_words"] == [2, 0, 0, 0]
    assert features["worst_passage"] == [2, 0, 1, 1]
    assert features["capital_rate"] == [10 / 21, 0, 0, 0]
    assert features["punctuation_rate"] == [3 / 21, 0, 0, 0]
    assert features["shouting_rate"] == [0.5, 0, 0, 0]
    assert features["obfuscation_rate"] == [0.25, 0, 0, 0]


def test_detects_unseen_variants_of_learned_insults_at_any_position(spark, model):
    rows = [
        (doc_id, make_synthetic_text(doc_id, "ling")) for doc_id in range(1000, 1100)
    ]
    rows += [(2000, " ".join(generate_words(random.Random(0), 50_000)) + " Gr0bxx!")]
    non_toxic_df = model.drop_toxic(documents(spark, rows))
    assert collect_sorted_rows(non_toxic_df) == [row for row in rows if row[0] % 5]


def test_handles_edge_case_rows(spark, model):
    docs = documents(spark, [(None, text) for text in EDGE_CASE_TEXTS])
    docs = with_conflicting_columns(
        docs, "features", "row", "raw", "probability", "score"
    )
    scored_df = model.score(docs)
    assert scored_df.columns == docs.columns
    assert [0 <= row.score < 0.7 for row in scored_df.collect()] == [True] * len(
        EDGE_CASE_TEXTS
    )
    assert model.score(documents(spark, [])).collect() == []


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 0), (2, 0)]])
def test_scores_are_zero_when_labels_lack_a_class(spark, labels):
    docs = documents(spark, [(1, "some text"), (2, None)])
    scored_df = fit_toxicity(docs, create_dataframe(spark, LABEL_SCHEMA, labels)).score(
        docs
    )
    assert collect_sorted_rows(scored_df.select("doc_id", "score")) == [(1, 0), (2, 0)]


def test_recall_precision_and_calibration_on_held_out_sample(spark, sample_root):
    data_dir = str(sample_root / "sf0.1")
    rows = {
        row.doc_id: row
        for row in score_documents(spark, data_dir).filter("held_out").collect()
    }
    labels = [
        row for row in read_sample_rows(data_dir, "labels") if row["doc_id"] in rows
    ]
    labeled_rows = [(rows[label["doc_id"]], label["toxic"]) for label in labels]
    true_positives = sum(row.predicted and toxic for row, toxic in labeled_rows)
    # Recall is limited: about 5% of the texts labeled toxic share no word with other toxic texts.
    assert true_positives >= 0.92 * sum(toxic for _, toxic in labeled_rows)
    assert true_positives >= 0.95 * sum(row.predicted for row, _ in labeled_rows)
    assert sum((row.score - toxic) ** 2 for row, toxic in labeled_rows) <= 0.01 * len(
        labeled_rows
    )
