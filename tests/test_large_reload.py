"""Tests for reloading the usage fact table on the large-table code path."""

from dialstar.plans.warehouse.full_load import load_fact_usage
from tests.support.compare import collect_sorted_rows
from tests.support.plans import count_shuffles_after_scans, written_plans
from tests.support.repeats import write_tables_with_duplicates


def test_only_duplicate_records_are_shuffled_by_id(
    spark, tmp_path, as_if_large, small_tasks
):
    with written_plans() as plans:
        usage_df = load_fact_usage(spark, write_tables_with_duplicates(tmp_path))
    assert count_shuffles_after_scans(plans["fact_usage"], "charge") == [3, 4]
    totals_df = usage_df.select("date_sk", "total_quantity", "total_revenue")
    assert collect_sorted_rows(totals_df) == [(20250201, 96, 48), (20250202, 2, 7)]
