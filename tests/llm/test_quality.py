"""Tests for quality metrics, against a pure Python reference, and for each quality rule."""

import random
import re
from collections import Counter

from dialstar.llm.quality import QualityRule, judge_documents, with_quality
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    read_sample_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.plans import get_executed_plan

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def expected_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_for_edge_case_and_random_texts(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", "b\n", "#é😀\t", "\r\n", "\n", "a\xa0"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)
    ]
    docs = with_conflicting_columns(
        documents(spark, enumerate(texts)), "n_words", "kept", "words"
    )
    expected = [(n, *expected_metrics(text)) for n, text in enumerate(texts)]
    assert (
        collect_sorted_rows(with_quality(docs).select("doc_id", *METRIC_COLUMNS))
        == expected
    )
    assert with_quality(documents(spark, [])).collect() == []


def test_each_rule_triggers_in_isolation(spark):
    words = generate_words(random.Random(1), 60)
    lines = [" ".join(words[start : start + 6]) for start in range(0, 60, 6)]
    expected_failures = {
        " ".join(words): [],
        " ".join(words[:10]): [],
        " ".join(words[:9]): ["too_short"],
        None: ["too_short"],
        " ".join(words[:45] + words[:5]): [],
        " ".join(words[:44] + words[:5]): ["repeated_passages"],
        " ".join([*words, "x" * 900]): ["word_length"],
        " ".join(words) + "#" * 7: ["symbols"],
        " ".join([*words, *map(str, range(1000, 1030))]): ["few_letters"],
        " ".join(words).replace("the", "teh"): ["few_stop_words"],
        "\nmenu\n".join(lines): ["repeated_lines"],
        "\n".join(f" • {line}" for line in lines): ["bullet_lines"],
        "...\n".join(lines): ["ellipsis_lines"],
    }
    rows = with_quality(documents(spark, enumerate(expected_failures))).collect()
    assert {row.text: row.failed_rules for row in rows} == expected_failures
    assert all(row.kept == (not row.failed_rules) for row in rows)


def test_custom_rules_replace_defaults(spark):
    docs = documents(spark, [(1, "a b"), (2, "a b c")])
    quality_df = with_quality(docs, [QualityRule("too_long", "n_words", at_most=2)])
    assert collect_sorted_rows(quality_df.select("doc_id", "kept")) == [
        (1, True),
        (2, False),
    ]
    assert with_quality(docs, []).filter("kept").count() == 2


def test_sample_documents_are_evaluated_in_one_pass_and_match_labels(
    spark, medium_sample
):
    quality_df = judge_documents(spark, medium_sample)
    plan = get_executed_plan(quality_df)
    assert (
        not re.search("Exchange|Python|Arrow", plan) and plan.count("sort_array") == 2
    )

    rows = {row.doc_id: row for row in quality_df.collect()}
    texts = {
        row["doc_id"]: row["text"]
        for row in read_sample_rows(medium_sample, "documents")
    }
    assert_same_rows(
        [row[:6] for row in rows.values()],
        [(n, *expected_metrics(texts[n])) for n in texts],
    )
    labels = read_sample_rows(medium_sample, "labels")
    label_matches = [rows[label["doc_id"]].kept == label["quality"] for label in labels]
    assert sum(label_matches) >= 0.97 * len(labels)


def test_long_document_avoids_quadratic_runtime(spark):
    text = " ".join(map(str, range(500_000))) + " 0 1 2 3 4"
    assert (
        with_quality(documents(spark, [(1, text)])).select("n_repeat_words").first()[0]
        == 10
    )
