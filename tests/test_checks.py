"""Tests for data quality checks and control counts on a small dataset with known defects."""

import pytest

from dialstar.jobs import JOBS
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.tables import (
    FIRST_LOAD,
    assignment,
    customer,
    invoice,
    product,
    record,
    write_inputs,
)

LATER_LOAD = {"load_date": "2025-02-01"}


@pytest.fixture(scope="module")
def check(spark, tmp_path_factory):
    """Return a function that runs a job and collects the selected columns as sorted rows."""
    data_dir = write_inputs(
        tmp_path_factory.mktemp("faulty"),
        stg_customer=[
            customer(1, msisdn="1", customer_type="prepaid"),
            customer(1, msisdn=" 77", customer_name="😀" * 100, **LATER_LOAD),
            customer(2, msisdn="77", customer_name="x" * 101, customer_type="Prepaid"),
            customer(3, msisdn="1", customer_type=None, region=""),
        ],
        src_customer=[
            customer(1, msisdn="77"),
            customer(
                2,
                msisdn="77",
                last_updated="2025-03-01",
                deactivation_date="2030-01-01",
            ),
            customer(4, region="East"),
            customer(5, customer_type="Prepaid ", last_updated="2025-03-01"),
        ],
        stg_product=[product(1), product(2, product_code="p1")],
        stg_customer_product=[
            assignment(1, 1, "2024-01-01"),
            assignment(2, 2, "2024-01-01"),
            assignment(3, 9, "2024-01-01", product_id=None),
        ],
        stg_billing=[invoice(1, 1, "2025-01-01", payment_date="2025-01-01")] * 2,
        stg_cdr=[
            record(1, 1, FIRST_LOAD, quantity="999999999.999"),
            record(2, 1, "2025-01-01", quantity="0.001"),
            record(3, 9, "2000-01-01", service_id=None),
            record(4, 9, "2036-01-01"),
            record(5, 2, "2024-12-31 23:59"),
        ],
    )

    def run_job(job_name: str, *columns: str, where: str = "true") -> list[tuple]:
        return collect_sorted_rows(
            JOBS[job_name](spark, data_dir).filter(where).select(*columns or "*")
        )

    return run_job


def test_control_counts_match_types_exactly_and_count_distinct_ids(check):
    assert dict(check("source_validation_report")) == {
        "Total Customers": 4,
        "Active Customers": 3,
        "Postpaid Customers": 3,
        "Prepaid Customers": 0,
        "Billing Records": 1,
        "CDR Records": 5,
    }
    bill_counts = check("bills_per_customer", "customer_id", "number_of_bills")
    assert bill_counts == [(1, 1), (2, 0), (4, 0), (5, 0)]


def test_segment_ranking_breaks_ties_by_customer_type(check):
    assert check("customer_distribution") == [
        ("Postpaid", "East", 1, 1, 2),
        ("Postpaid", "North", 2, 1, 1),
        ("Prepaid ", "North", 1, 1, 3),
    ]


def test_coverage_flags_customers_without_product_or_bills(check):
    coverage = check("postpaid_coverage", "customer_id", "cust_prod_id", "status")
    assert coverage == [(1, 1, "ok"), (2, 2, "no_bills"), (4, None, "no_product")]
    assert check("product_type_mismatches") == [(2, "Prepaid", 2, 1, "Postpaid")]


def test_not_null_check_allows_empty_strings(check):
    assert check("check_not_null", where="violations > 0") == [
        ("stg_cdr", "service_id", 5, 1),
        ("stg_customer", "customer_type", 4, 1),
        ("stg_customer_product", "product_id", 3, 1),
    ]


def test_msisdn_uniqueness_uses_only_latest_customer_records(check):
    assert check("check_unique", where="repeated_values > 0") == [
        ("stg_billing", "billing_id", 1, 1),
        ("stg_customer", "customer_id", 1, 1),
        ("stg_customer", "msisdn", 1, 1),
    ]
    assert check(
        "duplicate_rows", "column_name", "source_id", "value", "copies", "holders"
    ) == [
        ("billing_id", 1, "1", 2, 2),
        *[("customer_id", 1, "1", 1, 2)] * 2,
        ("msisdn", 1, "77", 1, 2),
        ("msisdn", 2, "77", 1, 2),
    ]


def test_referential_integrity_and_domain_checks_ignore_nulls(check):
    assert check("check_references", where="violations > 0") == [
        ("stg_cdr", "customer_id", 5, 2, 1),
        ("stg_customer_product", "customer_id", 3, 1, 1),
    ]
    assert check("check_domain") == [("stg_customer", "customer_type", "prepaid", 1)]


def test_bounds_check_counts_characters_and_detects_daily_sum_overflow(check):
    assert check("check_bounds", where="violations > 0") == [
        ("fact_usage", "total_quantity", 1),
        ("stg_customer", "customer_name", 1),
    ]


def test_business_rules_flag_out_of_range_timestamps_and_quantities(check):
    assert check(
        "check_business_rules", "rule", "violations", where="violations > 0"
    ) == [
        ("quantity_too_large", 1),
        ("starts_after_load", 1),
        ("starts_long_before_load", 1),
    ]


def test_share_arrived_excludes_future_dated_records(check):
    delays = check("usage_arrival_delays", "delay_days", "records", "share_arrived")
    assert_same_rows(
        delays, [(0, 2, 0.5), (1, 1, 0.75), (9132, 1, 1.0), (None, 1, None)]
    )


def test_detects_pending_merge_changes_and_changes_missed_by_extract(check):
    changes = check("detect_customer_changes", "customer_id", "change", "type_changed")
    assert changes[:3] == [
        (1, "unchanged", False),
        (2, "changed", True),
        (4, "new", None),
    ]
    missed_changes = check("missed_customer_changes", "customer_id", "finding")
    assert missed_changes == [(1, "edited"), (3, "purged"), (4, "never_staged")]


def test_msisdns_are_trimmed_and_link_customers_across_history(check):
    assert check("cleanse_customer", "customer_id", "msisdn") == [
        (1, "77"),
        (2, "77"),
        (3, "1"),
    ]
    assert check("shared_number_groups") == [
        (customer_id, 1, 3, 2) for customer_id in (1, 2, 3)
    ]
