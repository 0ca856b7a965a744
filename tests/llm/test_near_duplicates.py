"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from dialstar.llm import near_duplicates
from dialstar.llm.hyperminhash import (
    BUCKETS,
    SimilarityFilter,
    estimate_jaccard,
    expected_collisions,
    build_sketch,
)
from dialstar.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    read_sample_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows


def brute_force_groups(
    texts: dict[int, str | None], threshold_percent: int
) -> list[tuple]:
    def get_shingles(text: str | None) -> set[tuple]:
        words = [word.encode().lower() for word in split_words(text)]
        return {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        } - {()}

    shingles, group_ids = {n: get_shingles(text) for n, text in texts.items()}, {
        n: n for n in texts
    }
    for left, right in combinations(texts, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= threshold_percent * len(
            shingles[left] | shingles[right]
        ):
            low, high = sorted((group_ids[left], group_ids[right]))
            group_ids = {
                n: low if group_id == high else group_id
                for n, group_id in group_ids.items()
            }
    return [
        (n, len(shingles[n]), group_ids[n], group_ids[n] == n) for n in sorted(texts)
    ]


def make_sketch_pair(
    rng: np.random.Generator, n_shared: int, n_unique: int
) -> np.ndarray:
    """Sketch two random sets with ``n_shared`` common hashes and ``n_unique`` more in each."""
    common, *unique_sets = (
        rng.integers(2**64, size=n, dtype=np.uint64)
        for n in (n_shared, n_unique, n_unique)
    )
    return np.array(
        [
            build_sketch(np.sort(np.concatenate([common, unique])))
            for unique in unique_sets
        ]
    )


@pytest.mark.parametrize("shared, own", [(8, 1), (80, 10), (8000, 1000)])
def test_jaccard_estimate_is_unbiased_and_filter_keeps_pairs_at_threshold(shared, own):
    rng = np.random.default_rng(0)
    sizes = np.array([shared + own] * 2)
    estimates = []
    for _ in range(400):
        pair = make_sketch_pair(rng, shared, own)
        estimates.append(estimate_jaccard(pair[0], sizes[0], pair[1:], sizes[1:])[0])
        assert SimilarityFilter(0.8).pairs(
            pair, sizes, np.triu(np.ones((2, 2), bool), 1)
        )[0, 1]
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.005)


def test_expected_collisions_match_observed_for_disjoint_sets():
    rng = np.random.default_rng(1)
    sketches = np.concatenate(
        [make_sketch_pair(rng, 0, 20 * BUCKETS) for _ in range(150)]
    )
    collisions = [
        np.count_nonzero(left == right) for left, right in combinations(sketches, 2)
    ]
    expected = expected_collisions(20 * BUCKETS, np.array([20 * BUCKETS]))[0]
    assert np.mean(collisions) == pytest.approx(expected, rel=0.1)


def test_large_group_near_threshold_matches_brute_force(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "BLOCK_NODES", 8)
    rng = random.Random(0)
    versions = [generate_words(rng, 120)]
    for i in range(90):
        edited = list(rng.choice(versions))
        for _ in range(rng.randint(1, 4)):
            edited[rng.randrange(120)] = f"edit{i}"
        versions.append(edited)
    rng.shuffle(versions)
    texts = dict(enumerate(map(" ".join, versions + versions[:1] * 40)))
    expected = brute_force_groups(texts, 80)
    assert 10 < sum(row[3] for row in expected) < 60
    assert (
        collect_sorted_rows(near_duplicate_groups(documents(spark, texts.items())))
        == expected
    )


def test_handles_edge_case_rows_and_exact_threshold(spark):
    words_a, words_b = (generate_words(random.Random(seed), 24) for seed in (1, 2))
    boundary_cases = [
        words_a,
        words_a[:21],
        words_b,
        words_b[:20],
        ["A", "b"],
        ["a", "B"],
        ["É"],
        ["é"],
    ]
    texts = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, "", "LONG\ntext " * 9, *map(" ".join, boundary_cases)],
            start=-3,
        )
    )
    docs = with_conflicting_columns(
        documents(spark, texts.items()), "digest", "node", "kept"
    )
    assert collect_sorted_rows(near_duplicate_groups(docs, 0.85)) == brute_force_groups(
        texts, 85
    )
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_drop_preserves_columns_and_distinguishes_rows_with_same_id(spark):
    rows = [
        (1, "a b"),
        (None, "A b"),
        (2, "a  b"),
        (2, "c d"),
        (3, None),
        (4, None),
        (None, "e"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "locator")
    expected = [(*rows[n], "other") for n in (0, 3, 4, 5, 6)]
    assert_same_rows(drop_near_duplicates(docs), expected)


def test_sample_documents_match_brute_force(spark, small_sample):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_sample_rows(small_sample, "documents")
    }
    assert collect_sorted_rows(
        find_near_duplicates(spark, small_sample)
    ) == brute_force_groups(texts, 85)
