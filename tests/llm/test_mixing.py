"""Tests for token targets, block packing and sampling in data mixtures."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from dialstar.llm.mixing import (
    Mixture,
    MixtureConfig,
    mix_documents,
    named_weights,
    permuted_index,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    read_sample_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support.compare import collect_sorted_rows
from tests.support.tables import create_dataframe

SCHEMA = "doc_id long, source string, text string"
WEIGHTS = {"big": 1, "mid": 2, "tiny": 5, None: 1}


def expected_targets(
    sizes: dict, weights: dict, total_share: float, max_epochs: float
) -> dict:
    """Compute token targets by capping sources and redistributing the excess until all fit."""
    capped = {}
    while True:
        uncapped = {
            source: weights.get(source, 0) for source in sizes if source not in capped
        }
        remaining = total_share * sum(sizes.values()) - sum(capped.values())
        per_weight = remaining / (sum(uncapped.values()) or 1)
        over_cap = {
            s: max_epochs * sizes[s]
            for s in uncapped
            if uncapped[s] * per_weight > max_epochs * sizes[s]
        }
        if not over_cap:
            return capped | {
                source: weight * per_weight for source, weight in uncapped.items()
            }
        capped |= over_cap


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Generate documents in which each word encodes its document ID and position."""
    rng = random.Random(0)
    sources = (
        ["big"] * 120 + ["mid"] * 70 + ["tiny"] * 3 + [None] * 40 + ["unwanted"] * 5
    )
    texts = (
        " ".join(f"{n}:{k}" for k in range(rng.randrange(60)))
        for n in range(len(sources))
    )
    return [(n, *row) for n, row in enumerate(zip(sources, texts))]


def build_mixture(spark, rows: list[tuple], partitions: int = 1) -> Mixture:
    config = MixtureConfig(
        named_weights(WEIGHTS), 1.0, max_epochs=2, block_tokens=8, shard_blocks=32
    )
    docs = with_conflicting_columns(
        create_dataframe(spark, SCHEMA, rows), "size", "position", "doc_key"
    )
    return Mixture(docs.repartition(partitions), config)


@pytest.fixture(scope="module")
def mixture(spark, rows) -> Mixture:
    return build_mixture(spark, rows)


@pytest.fixture(scope="module")
def blocks(mixture) -> list[tuple]:
    return collect_sorted_rows(mixture.blocks())


def test_each_source_meets_its_target_in_fixed_size_blocks(rows, mixture, blocks):
    sizes, sampled = Counter(), Counter()
    for _, source, text in rows:
        sizes[source] += len(split_words(text))
    for _, _, source, _, tokens in blocks:
        sampled[source] += len(tokens)
    targets = expected_targets(sizes, WEIGHTS, 1.0, 2)
    assert dict(
        collect_sorted_rows(mixture.sources.select("source", "target"))
    ) == pytest.approx(targets)
    assert all(
        abs(sampled[source] - target) <= 0.5 for source, target in targets.items()
    )
    partial_blocks = Counter(
        (source, epoch) for _, _, source, epoch, tokens in blocks if len(tokens) != 8
    )
    assert max(partial_blocks.values()) == 1


def test_tokens_are_unique_per_epoch_and_views_are_consistent(mixture, blocks):
    sampled = [(epoch, token) for _, _, _, epoch, tokens in blocks for token in tokens]
    assert len(set(sampled)) == len(sampled)
    tokens_per_doc = Counter(int(token.split(":")[0]) for _, token in sampled)
    assert (
        Counter(dict(collect_sorted_rows(mixture.usage().select("doc_id", "taken"))))
        == tokens_per_doc
    )
    word_counts = Counter(
        word for row in mixture.documents().collect() for word in split_words(row.text)
    )
    assert word_counts == Counter(token for _, token in sampled)


def test_shard_counts_have_multinomial_variance(blocks):
    shards = sorted({block[0] for block in blocks})
    slots_by_shard = [
        [block[1] for block in blocks if block[0] == shard] for shard in shards
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    counts = Counter(block[0] for block in blocks if block[2] == "mid")
    share = counts.total() / len(blocks)
    variance_ratio = np.var([counts[shard] for shard in shards[:-1]]) / (
        32 * share * (1 - share)
    )
    assert 0.4 < variance_ratio < 2


def test_blocks_are_independent_of_partitioning_and_row_order(
    spark, rows, blocks, as_if_large
):
    assert (
        collect_sorted_rows(build_mixture(spark, rows[::-1], partitions=5).blocks())
        == blocks
    )


def test_indexes_are_permuted_for_any_size(spark):
    indexes = spark.range(1, 70).select("id", explode(sequence(lit(0), col("id") - 1)))
    mapped = collect_sorted_rows(
        indexes.withColumn("to", permuted_index(col("col"), col("id"), lit(7)))
    )
    assert sorted((size, permuted) for size, _, permuted in mapped) == [
        row[:2] for row in mapped
    ]
    assert sum(index == permuted for _, index, permuted in mapped) < 0.06 * len(mapped)


def test_full_epochs_preserve_edge_case_rows(spark):
    rows = [(None, "", text) for text in EDGE_CASE_TEXTS] + [(1, "only empty", "")]
    config = MixtureConfig(lit(1), total_share=5, max_epochs=2)
    mixture = Mixture(create_dataframe(spark, SCHEMA, rows), config)
    assert Counter(collect_sorted_rows(mixture.documents())) == Counter(
        row for row in rows * 2 if split_words(row[2])
    )
    assert [row.taken == 2 * row.size for row in mixture.usage().collect()] == [
        True
    ] * len(rows)
    empty_mixture = Mixture(create_dataframe(spark, SCHEMA, []), config)
    assert empty_mixture.usage().collect() == empty_mixture.documents().collect() == []


def test_meets_targets_on_sample_documents(spark, small_sample):
    sizes, sampled = Counter(), Counter()
    for row in read_sample_rows(small_sample, "documents"):
        sizes[row["source"]] += len(split_words(row["text"]))
    weights = {source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sorted(sizes))}
    targets = expected_targets(sizes, weights, 1.5, 2)
    for row in mix_documents(spark, small_sample).collect():
        assert row.target == pytest.approx(targets[row.source])
        assert row.source_size == sizes[row.source] and row.taken <= 2 * row.size
        sampled[row.source] += row.taken
    assert sampled == pytest.approx(targets, abs=0.5)
