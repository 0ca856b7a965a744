"""Tests that daily changes are applied to KPI tables exactly once across failures and reruns."""

from unittest.mock import patch

import pytest

from dialstar.plans.kpis import daily_run
from dialstar.plans.kpis.daily_run import source_to_mart_run
from dialstar.plans.kpis.revenue import monthly_arpu
from dialstar.sources.store import Store
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.faults import Stopped
from tests.support.tables import customer, day, record, usage_line, write_inputs


def test_handles_new_customers_late_records_and_timestamp_ties(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path / "data",
        stg_customer=[customer(1, customer_type="Prepaid")],
        src_customer=[customer(2, customer_type="Prepaid", last_updated="2025-09-10")],
        stg_cdr=[
            record(1, 1, "2024-10-01", charge="10"),
            record(2, 2, "2024-11-01", charge="20"),
            record(3, 1, "2024-12-01", charge="40", load_date="2025-06-01"),
        ],
        # Every line has received_at = FIRST_LOAD, which is earlier than the high-water mark.
        cdr_export=[
            usage_line(1, 1, 1, "2024-10-01", charge="13"),
            usage_line(2, 1, 1, "2024-10-01", charge="7"),
            usage_line(3, 3, 1, "2024-12-01", charge="99"),
            usage_line(4, 4, 1, "2024-12-02", charge="5"),
            usage_line(5, 4, 1, "2024-12-02", charge="5"),
        ],
    )

    def run_pipeline() -> list[tuple]:
        scorecard_df = source_to_mart_run(spark, data_dir, tmp_path).filter(
            "revenue <> 0"
        )
        return collect_sorted_rows(
            scorecard_df.select("month", "revenue", "revenue_change")
        )

    with patch.object(daily_run, "stage_cdr_files", side_effect=Stopped), pytest.raises(
        Stopped
    ):
        run_pipeline()
    expected = [
        (day("2024-10-01"), 7, -3),
        (day("2024-11-01"), 20, 20),
        (day("2024-12-01"), 45, 5),
    ]
    assert run_pipeline() == expected
    assert run_pipeline() == [(month, revenue, 0) for month, revenue, _ in expected]
    assert Store(spark, tmp_path / "staging").read("stg_cdr").count() == 8
    published_df = Store(spark, tmp_path / "mart").read("monthly_arpu")
    assert_same_rows(published_df, monthly_arpu(spark, tmp_path / "staging"))
