"""Check that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, floor, lit, sqrt, when

from dialstar.plans.usage import sketches
from dialstar.sql_specs import sql_spec
from tests.support.compare import query


@pytest.fixture(params=["awkward", "medium_sample"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def query_latest_usage(data_dir: str, columns: str) -> list[tuple]:
    return query(data_dir, f"SELECT {columns} FROM ({sql_spec('latest_usage')})")


def test_rolling_active_users_within_error_bounds(spark, data):
    users_by_day = defaultdict(set)
    for day, customer_id in query_latest_usage(data, "usage_date, customer_id"):
        users_by_day[day].add(customer_id)
    estimates = sketches.approx_rolling_active_users(spark, data).collect()
    assert sorted(row.usage_date for row in estimates) == sorted(users_by_day)
    for window_end, *counts in estimates:
        for window_days, estimate in zip((1, 7, 30), counts, strict=True):
            exact = len(
                set().union(
                    *(
                        users_by_day[d]
                        for d in users_by_day
                        if 0 <= (window_end - d).days < window_days
                    )
                )
            )
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_quantiles_within_rank_error_bounds(spark, data):
    groups = defaultdict(list)
    for service_id, month, quantity in query_latest_usage(
        data, "service_id, month, quantity"
    ):
        if quantity is not None:
            groups[service_id, month].append(quantity)
    rows = sketches.approx_usage_quantiles(spark, data).collect()
    for service_id, month, record_count, *estimates in rows:
        values = sorted(groups.pop((service_id, month)))
        assert record_count == len(values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in values
            assert bisect_right(values, estimate) / record_count >= quantile - 0.005
            assert bisect_left(values, estimate) / record_count <= quantile + 0.005
    assert not groups


def assert_heavy_hitters_found(heavy_hitters: list, records: list[tuple]) -> None:
    exact_counts = Counter(records)
    service_totals = Counter(service_id for service_id, _ in records)
    for service_id, customer_id, estimate, service_records in heavy_hitters:
        count = exact_counts.pop((service_id, customer_id))
        assert service_records == service_totals[service_id]
        assert count >= 0.001 * service_records >= abs(estimate - count)
    assert all(
        count < 0.002 * service_totals[service_id]
        for (service_id, _), count in exact_counts.items()
    )


def test_heavy_hitters_within_error_bounds(spark, data):
    heavy_hitters = sketches.approx_heavy_users(spark, data).collect()
    assert_heavy_hitters_found(
        heavy_hitters, query_latest_usage(data, "service_id, customer_id")
    )


def test_heavy_hitters_found_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    customer_id = when(row_id % 3 == 0, -floor(sqrt(row_id * 0.6))).otherwise(row_id)
    usage_df = (
        spark.range(150_000)
        .select(lit(1), customer_id)
        .toDF("service_id", "customer_id")
    )
    heavy_hitters = sketches.find_heavy_hitters(usage_df, 0.002).collect()
    assert heavy_hitters
    assert_heavy_hitters_found(heavy_hitters, list(map(tuple, usage_df.collect())))
