"""Check the large-table code paths of the generic operators against brute-force results."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql.functions import col, count_distinct, desc, when

from dialstar.operators import skew, timelines
from dialstar.operators.components import connected_components
from dialstar.operators.duplicates import find_duplicate_rows
from dialstar.operators.latest import earliest_per_key, latest_per_key
from dialstar.operators.ordering import (
    number_rows,
    with_previous_row,
    with_running_aggregates,
)
from dialstar.operators.periods import Period
from dialstar.operators.sessions import merge_sessions, build_partial_sessions
from dialstar.operators.skew import (
    SALT_COL,
    SkewedKeys,
    broadcast_if_small,
    lookup_join,
)
from dialstar.operators.timelines import (
    merge_intervals,
    point_in_time_join,
    resolve_overlaps,
)
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.plans import get_executed_plan
from tests.support.tables import create_dataframe

pytestmark = pytest.mark.usefixtures("as_if_large")

BASE_DATE = date(2020, 1, 1)
INTERVAL_SCHEMA = "key long, id long, first date, last date"


def generate_skewed_rows(count: int) -> list[tuple]:
    """Generate (key, id, value) rows, about half with key 0. Keys and values can be null."""
    rng = random.Random(count)
    keys = (0, 0, 0, 0, 1, 2, 3, None)
    values = (None, -5, 1, 2, 9)
    return [(rng.choice(keys), row_id, rng.choice(values)) for row_id in range(count)]


def generate_edge_case_intervals(seed: int, step: int) -> list[tuple]:
    """Generate nested, overlapping, open-ended and inverted intervals, some sharing boundaries."""
    rng, rows = random.Random(seed), []
    for row_id in rng.sample(range(1000), 90):
        start = BASE_DATE + timedelta(step * rng.randrange(30))
        end = start + timedelta(step * rng.choice((-1, 0, 0, 1, 1, 2, 3, 12)))
        key = rng.choice((0, rng.randrange(9)))
        rows.append((key, row_id, start, None if rng.random() < 0.05 else end))
    return rows


def covers(interval: tuple, key: int, day: date) -> bool:
    return interval[0] == key and interval[2] <= day <= (interval[3] or date.max)


def test_latest_and_earliest_per_key_return_whole_row(spark):
    df = create_dataframe(
        spark, "id int, at int, a string", [(1, 1, "x"), (1, 2, None), (1, 2, None)]
    )
    assert collect_sorted_rows(latest_per_key(df, ["id"], "at")) == [(1, 2, None)]
    assert collect_sorted_rows(earliest_per_key(df, ["id"], "at")) == [(1, 1, "x")]


@pytest.mark.parametrize("partitions", [1, 5])
def test_row_numbers_are_consecutive_and_independent_of_partitioning(spark, partitions):
    df = spark.range(200).repartition(partitions)
    numbered_df = number_rows(df, [desc("id")], "number", start=10)
    assert collect_sorted_rows(numbered_df) == [
        (value, 209 - value) for value in range(200)
    ]


def test_number_rows_handles_empty_input(spark):
    assert number_rows(spark.range(0), ["id"], "number").collect() == []


def test_running_aggregates_accumulate_across_blocks(spark):
    rows = generate_skewed_rows(150)
    expected = []
    seen = defaultdict(list)
    for key, row_id, value in rows:
        seen[key] += [] if value is None else [value]
        expected.append(
            (key, row_id, value, sum(seen[key]), max(seen[key], default=None))
        )
    result_df = with_running_aggregates(
        create_dataframe(spark, "key long, id long, value long", rows),
        ["key"],
        ["id"],
        sums={"total": col("value")},
        maxima={"highest": col("value")},
    )
    assert_same_rows(result_df.drop("position"), expected)


def test_previous_row_does_not_cross_groups(spark):
    rows = sorted(row[:2] for row in generate_skewed_rows(80) if row[0] is not None)
    expected = [
        (curr[1], prev[1]) for prev, curr in zip(rows, rows[1:]) if prev[0] == curr[0]
    ]
    result_df = with_previous_row(
        create_dataframe(spark, "key long, id long", rows), ["key"], ["id"], "before"
    )
    assert_same_rows(result_df.select("id", "before.id"), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = create_dataframe(
        spark, "key long, id long, value long", generate_skewed_rows(120)
    )
    lookup_df = create_dataframe(
        spark, "key int, label string", [(0, "a"), (0, "b"), (2, "c"), (None, "d")]
    )
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], ["id"], how), df.join(lookup_df, "key", how)
    )


def test_only_skewed_keys_are_salted(spark):
    df = spark.range(300).withColumn(
        "key", when(col("id") < 100, -1).otherwise(col("id"))
    )
    salted_df = SkewedKeys(df, ["key"], ["id"]).spread(df)
    salt_counts = dict(salted_df.groupBy("key").agg(count_distinct(SALT_COL)).collect())
    assert salt_counts.pop(-1) > 20
    assert set(salt_counts.values()) == {1}


def test_duplicates_reference_original_row_across_salts(spark):
    rows, original_ids = generate_skewed_rows(300), {}
    expected = [
        (*row, original_ids.setdefault((row[0], row[2]), row[1])) for row in rows
    ]
    df = create_dataframe(spark, "key long, id long, value long", rows)
    duplicates_df = find_duplicate_rows(df, ["key", "value"], "id", "original")
    assert_same_rows(duplicates_df, [row for row in expected if row[1] != row[3]])


def test_lookup_is_broadcast_only_within_size_threshold(spark, monkeypatch):
    df = spark.range(1000)
    lookup_df = spark.range(100)
    assert "BroadcastHashJoin" in get_executed_plan(
        df.join(broadcast_if_small(lookup_df), "id")
    )
    monkeypatch.setattr(skew, "CATALOG_BYTES", 100)
    assert "Broadcast" not in get_executed_plan(
        df.join(broadcast_if_small(lookup_df), "id")
    )


@pytest.mark.parametrize("step, event_id", [(1, None), (1, "event"), (200, "event")])
def test_point_in_time_join_matches_latest_covering_interval(spark, step, event_id):
    intervals = generate_edge_case_intervals(seed=step, step=step)
    days = {
        BASE_DATE + timedelta(step * n + offset)
        for n in range(45)
        for offset in (-1, 0, 1)
    }
    days |= {date(1900, 1, 1), date.max}
    key_day_pairs = [(key, day) for key in range(10) for day in sorted(days)]
    events = [(row_id, key, day) for row_id, (key, day) in enumerate(key_day_pairs)]

    def find_expected_interval_id(key: int, day: date) -> int | None:
        candidates = [(row[2], row[1]) for row in intervals if covers(row, key, day)]
        return max(candidates)[1] if candidates else None

    timeline_df = resolve_overlaps(
        create_dataframe(spark, INTERVAL_SCHEMA, intervals),
        "key",
        "first",
        "last",
        "id",
    )
    joined_df = point_in_time_join(
        create_dataframe(spark, "event long, key long, day date", events),
        [timeline_df],
        "key",
        "day",
        event_id,
    )
    assert_same_rows(
        joined_df, [(*event, find_expected_interval_id(*event[1:])) for event in events]
    )


def test_resolve_overlaps_scans_once_and_shuffles_twice(spark):
    intervals_df = create_dataframe(
        spark, INTERVAL_SCHEMA, generate_edge_case_intervals(0, 1)
    )
    timeline_df = resolve_overlaps(intervals_df, "key", "first", "last", "id")
    plan = get_executed_plan(timeline_df.groupBy("key").count())
    assert plan.count("Exchange") == 2
    assert "Join" not in plan


def test_all_date_pairs_reduce_to_single_day_intervals(spark):
    days = [BASE_DATE + timedelta(offset) for offset in range(40)]
    # Among intervals with the same start, the shortest has the highest id, so none fully masks
    # another.
    pairs = [(start, end) for start in days for end in reversed(days) if start <= end]
    intervals = [(0, row_id, *pair) for row_id, pair in enumerate(pairs)]
    single_day_intervals = [row for row in intervals if row[2] == row[3]]
    intervals_df = create_dataframe(spark, INTERVAL_SCHEMA, intervals)
    assert_same_rows(
        resolve_overlaps(intervals_df, "key", "first", "last", "id"),
        single_day_intervals,
    )
    spans_df = intervals_df.toDF("key", "id", timelines.VALID_FROM, timelines.VALID_TO)
    assert_same_rows(
        timelines._prune_dominated_spans(spans_df, "key", "id"), single_day_intervals
    )


def test_merged_intervals_contain_each_covered_day_once(spark):
    intervals = generate_edge_case_intervals(seed=3, step=1)
    spans = merge_intervals(
        create_dataframe(spark, INTERVAL_SCHEMA, intervals), ["key"], "first", "last"
    ).collect()
    for key in range(9):
        for day in (BASE_DATE + timedelta(n) for n in range(-1, 45)):
            matches = [
                span for span in spans if covers((span[0], None, *span[1:]), key, day)
            ]
            assert len(matches) == any(covers(row, key, day) for row in intervals)


def test_connected_components_handles_long_chains_and_hubs(spark):
    nodes = random.Random(0).sample(range(40), 40)
    chain_edges = list(zip(nodes, nodes[1:]))
    hub_edges = [(100, neighbor) for neighbor in range(101, 140)]
    edges_df = create_dataframe(
        spark,
        "a long, b long",
        [*chain_edges, *hub_edges, *hub_edges, (200, 201), (201, 200), (300, 300)],
    )
    labels = collect_sorted_rows(
        connected_components(edges_df, "a", "b").select("component", "node")
    )
    components = [
        [node for _, node in members]
        for _, members in groupby(labels, lambda row: row[0])
    ]
    assert components == [list(range(40)), list(range(100, 140)), [200, 201]]


def test_gap_equal_to_timeout_continues_session(spark):
    start = datetime(2025, 3, 9, 1, 45)
    gap = timedelta(minutes=30)
    times = [
        start,
        start + gap,
        start + 2 * gap,
        start + 3 * gap + timedelta(microseconds=1),
    ]
    events_df = create_dataframe(
        spark, "key long, at timestamp_ntz", [(1, time) for time in times]
    )
    sessions_df = merge_sessions(
        build_partial_sessions(events_df, "key", "at", 30), "key", 30
    )
    assert collect_sorted_rows(sessions_df) == [
        (1, times[0], times[2], 3),
        (1, times[3], times[3], 1),
    ]


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="cannot end"):
        Period(date(2025, 1, 2), date(2025, 1, 1))
