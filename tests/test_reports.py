"""Check reports against hand-computed results to catch bugs shared with the SQL specs."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from dialstar.jobs import JOBS
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.tables import (
    assignment,
    customer,
    day,
    invoice,
    parse_timestamp,
    product,
    record,
    write_inputs,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given input tables."""
    return lambda job, **tables: JOBS[job](spark, write_inputs(tmp_path, **tables))


def collect_rows_for_months(report_df, *months: str) -> list[tuple]:
    filtered_df = report_df.filter(
        col("month").isin([day(f"{month}-01") for month in months])
    )
    return [row[1:] for row in collect_sorted_rows(filtered_df)]


def test_arpu_counts_postpaid_usage_only_through_invoices(run):
    report_df = run(
        "monthly_arpu",
        stg_customer=[
            customer(1),
            customer(2, customer_type="Prepaid", activation_date="2025-02-28"),
            customer(3, deactivation_date="2025-02-01"),
        ],
        stg_customer_product=[assignment(1, 1, "2024-01-01")],
        stg_billing=[invoice(1, 1, "2025-02-01")],
        stg_cdr=[
            record(1, 1, "2025-02-28", charge="7"),
            record(2, 2, "2025-02-28", charge="20"),
        ],
    )
    assert collect_rows_for_months(report_df, "2020-01", "2025-02") == [
        (0, 0, 0, 0, None),
        (100, 20, 120, 2, 60.0),
    ]


def test_churn_counts_only_customers_in_opening_base(run):
    report_df = run(
        "monthly_churn_rate",
        stg_customer=[
            customer(1),
            customer(2, deactivation_date="2025-02-01"),
            customer(3, activation_date="2025-02-01", deactivation_date="2025-02-20"),
            customer(4, deactivation_date="2025-02-10"),
            customer(4, load_date="2025-03-01"),
        ],
    )
    assert_same_rows(
        collect_rows_for_months(report_df, "2025-02", "2025-03"),
        [(3, 1, 1 / 3), (2, 0, 0.0)],
    )


def test_older_assignment_resumes_when_newer_assignment_ends(run):
    report_df = run(
        "recurring_fee_movement",
        stg_product=[product(1), product(2, monthly_fee="25")],
        stg_customer_product=[
            assignment(1, 1, "2025-01-31", "2025-04-29"),
            assignment(2, 1, "2025-02-10", "2025-02-28", product_id=2),
        ],
    )
    assert collect_rows_for_months(
        report_df, "2025-01", "2025-02", "2025-03", "2025-04"
    ) == [
        (0, 10, 0, 0, 0, 10),
        (10, 0, 15, 0, 0, 25),
        (25, 0, 0, -15, 0, 10),
        (10, 0, 0, 0, -10, 0),
    ]


def test_projection_applies_observed_transition_rates(run):
    projection_df = run(
        "plan_mix_projection",
        stg_customer_product=[
            assignment(1, 1, "2025-07-01"),
            assignment(2, 2, "2025-07-01"),
            assignment(3, 3, "2025-07-01", "2025-08-15"),
            assignment(4, 4, "2025-07-01", "2025-08-15"),
            assignment(5, 4, "2025-08-16", product_id=2),
        ],
    )
    assert collect_sorted_rows(projection_df.filter("months_ahead <= 2")) == [
        (1, 0, 2.0),
        (1, 1, 1.0),
        (1, 2, 0.5),
        (2, 0, 1.0),
        (2, 1, 1.5),
        (2, 2, 1.75),
    ]


def test_dormancy_begins_after_thirty_days_without_usage(run):
    dormant_df = run(
        "dormant_subscribers",
        stg_customer=[
            *map(customer, (1, 2, 3)),
            customer(4, activation_date="2025-08-11"),
        ],
        stg_cdr=[
            record(1, 1, "2025-08-10 23:59:59"),
            record(2, 2, "2025-08-11 00:00"),
            record(3, 3, "2036-01-01"),
        ],
    )
    assert collect_sorted_rows(dormant_df) == [
        (1, day("2025-08-10"), 31),
        (3, None, None),
    ]


def test_survival_curve_right_censors_active_subscribers(run):
    survival_df = run(
        "subscriber_survival",
        stg_customer=[
            customer(1, deactivation_date="2024-01-11"),
            customer(2, activation_date="2025-08-26"),
            customer(3, deactivation_date="2024-01-21"),
            customer(4),
        ],
    )
    assert collect_sorted_rows(survival_df.drop("customer_type")) == [
        (10, 4, 1, 0.75),
        (20, 2, 1, 0.375),
    ]


def test_settled_invoice_resets_unpaid_streak_but_not_balance(run):
    payments = ("0", "60", "130", None)
    invoices = [
        invoice(n, 1, "2025-01-01", amount_paid=paid) for n, paid in enumerate(payments)
    ]
    balance_df = run("customer_running_balance", stg_billing=invoices)
    assert [row[-2:] for row in collect_sorted_rows(balance_df)] == [
        (100, 1),
        (140, 2),
        (110, 0),
        (210, 1),
    ]


def test_concurrent_usage_spans_midnight_and_excludes_end_time(run):
    peaks_df = run(
        "peak_concurrent_usage",
        stg_cdr=[
            record(1, 1, "2025-03-01 23:00", usage_end="2025-03-03 00:00"),
            record(2, 2, "2025-03-02 08:00", usage_end="2025-03-02 09:00"),
            record(3, 3, "2025-03-02 09:00", usage_end="2025-03-02 10:00"),
        ],
    )
    assert collect_sorted_rows(peaks_df.select("peak_open", "peak_at")) == [
        (1, parse_timestamp("2025-03-01 23:00")),
        (2, parse_timestamp("2025-03-02 08:00")),
    ]


def test_rating_reduces_to_four_decimal_places_only_once(run):
    rated_df = run(
        "rate_usage",
        stg_cdr=[record(1, 1, "2025-03-01", service_id=2, quantity="-0.02")],
    )
    assert collect_sorted_rows(rated_df.drop("cdr_id", "charge")) == [
        (Decimal("-0.0007"), Decimal("-0.0005"), Decimal("-0.0008"), "over")
    ]
