"""Tests that key filters are exact and collect only a bounded number of keys to the driver."""

import re

import pytest

from dialstar.operators.skew import lookup_join
from dialstar.operators.upserts import semi_join, anti_join
from dialstar.sources.scratch import materialize
from tests.support.plans import get_executed_plan


@pytest.fixture(scope="module")
def rows(spark):
    return materialize(
        spark.range(600_000).selectExpr("nullif(id, 0) AS key", "id % 3 AS kind")
    )


def test_semi_join_does_not_broadcast_large_key_set_in_small_files(rows):
    matched_df = semi_join(rows, materialize(rows.filter("kind = 0")), ["key"])
    assert not re.search(
        r"BroadcastHashJoin.*_other_key", get_executed_plan(matched_df)
    )
    assert matched_df.groupBy("kind").count().collect() == [(0, 200_000)]


def test_anti_join_with_large_key_set_returns_only_unmatched_rows(rows):
    unmatched_df = anti_join(rows, materialize(rows.filter("kind < 2")), ["key"])
    assert unmatched_df.groupBy("kind").count().collect() == [(2, 200_000)]


def test_semi_join_deduplicates_keys_before_broadcast(rows):
    matched_df = semi_join(rows, rows.selectExpr("key % 2 + 1 AS key"), ["key"])
    assert re.search(
        r"BroadcastExchange.*\n.*HashAggregate", get_executed_plan(matched_df)
    )
    assert matched_df.sort("key").collect() == [(None, 0), (1, 1), (2, 2)]


def test_lookup_join_uses_sort_merge_for_equally_large_inputs(rows, small_tasks):
    joined_df = lookup_join(rows, rows.toDF("key", "found"), ["key"], ["key"])
    assert "SortMergeJoin" in get_executed_plan(joined_df)
    assert joined_df.filter("kind = found").count() == 599_999
