"""Check many reports against hand-computed results on one shared dataset.

Customer 1 is postpaid, changes plan on 1 April, moves to the South region on the 15th, and has no
invoice for April. Customer 2 is prepaid and churns on 10 April. Customer 3 is deactivated in
February and then reactivated.
"""

import hashlib

import pytest

from dialstar.jobs import JOBS
from tests.support.compare import assert_same_rows
from tests.support.tables import (
    assignment,
    customer,
    day,
    invoice,
    product,
    record,
    write_inputs,
)

FEBRUARY, MARCH, APRIL = (day(f"2025-0{month}-01") for month in (2, 3, 4))
APRIL_FILTER = "month = '2025-04-01'"

# Job name -> (filter condition, selected columns, expected rows).
EXPECTED = {
    "new_subscribers": (
        "true",
        "month region new_subscribers",
        [(FEBRUARY, "South", 1), (FEBRUARY, "North", 1), (MARCH, "North", 1)],
    ),
    "subscriber_movement": (
        f"{APRIL_FILTER} AND customer_type = 'Prepaid'",
        "opening_base activated deactivated closing_base",
        [(2, 0, 1, 1)],
    ),
    "churn_by_product": (
        APRIL_FILTER,
        "product_id opening_base churned",
        [(1, 1, 0), (None, 2, 1)],
    ),
    "cohort_retention": (
        "cohort_month = '2025-03-01' AND months_since < 2",
        "months_since retained",
        [(0, 1), (1, 0)],
    ),
    "customer_moves": ("true", "*", [(APRIL, "region", "North", "South", 1)]),
    "reactivated_customers": ("true", "customer_id days_away", [(3, 10)]),
    "plan_migration_matrix": ("true", "*", [(1, 2, 1, 1, 59.0, 15, 1.0)]),
    "daily_subscriber_base": (
        "cal_date BETWEEN '2025-03-31' AND '2025-04-01' AND subscribers > 0",
        "*",
        [(day("2025-03-31"), 1, 1), (APRIL, 2, 1)],
    ),
    "subscription_details": (
        "true",
        "region monthly_fee",
        [("South", 10), ("South", 25)],
    ),
    "customer_360": (
        "true",
        "is_active current_product_id billed usage_records usage_days",
        [(True, 2, 24, 4, 3), (False, None, 0, 3, 2), (True, None, 0, 0, 0)],
    ),
    "minutes_of_use": (APRIL_FILTER, "*", [(APRIL, 4, 9, 3, 4 / 3)]),
    "data_usage": (APRIL_FILTER, "*", [(APRIL, 60, 1, 3, 20.0)]),
    "usage_by_service": (
        "service_id = 2",
        "region users charge_per_unit",
        [("North", 1, 0.1), ("South", 1, 0.02)],
    ),
    "arpu_by_segment": (
        f"{APRIL_FILTER} AND (revenue > 0 OR active_subscribers > 0)",
        "region customer_type arpu",
        [
            ("North", "Postpaid", None),
            ("North", "Prepaid", 3.0),
            ("South", "Postpaid", 0.0),
        ],
    ),
    "fiscal_revenue_rollup": (
        "level IN ('year', 'total')",
        "fiscal_year revenue customers",
        [(2025, 16, 2), (2026, 20, 2), (None, 36, 2)],
    ),
    "revenue_growth": (APRIL_FILTER, "*", [("North", APRIL, 20, 0.25, None, 20)]),
    "top_customers_by_region": (
        APRIL_FILTER,
        "customer_id revenue_share",
        [(1, 0.7), (2, 0.3)],
    ),
    "revenue_deciles": (
        "true",
        "decile revenue cumulative_share",
        [(1, 24, 2 / 3), (6, 12, 1.0)],
    ),
    "billing_completeness": (
        "month < '2025-05-01'",
        "*",
        [(1, APRIL, 1, 0, "missing")],
    ),
    "invoice_amount_audit": ("true", "*", [(1, MARCH, 14, 10, 5, -1)]),
    "unbilled_usage": ("true", "*", [(1, APRIL, 3)]),
    "receivables_aging": ("true", "*", [(1, 1, APRIL, 0, 0, 0, 7, 7)]),
    "collection_performance": (
        APRIL_FILTER,
        "*",
        [(APRIL, 2, 0, 1, 0, 14, 7, 0.5, 3.0)],
    ),
    "usage_outside_active_life": (
        "true",
        "reason records",
        [("after_deactivation", 2)],
    ),
    "double_charged_usage": ("true", "*", [(7, 6, 2, 4)]),
    "busy_hour_traffic": ("region = 'South'", "busy_hour busy_share", [(0, 0.5)]),
    "assign_surrogate_keys": (
        "cdr_id IN (3, 4, 5)",
        "cdr_id record_sk",
        [(3, 4), (4, 3), (5, 5)],
    ),
}


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    activated = {"activation_date": "2025-02-01"}
    prepaid = {"customer_type": "Prepaid"}

    def make_invoice(
        invoice_id: int, month: str, issued: str, total: str, **payment: str
    ) -> dict:
        return invoice(
            invoice_id,
            1,
            issued,
            billing_period_start=month,
            total_charge=total,
            **payment,
        )

    return write_inputs(
        tmp_path_factory.mktemp("quarter"),
        stg_customer=[
            customer(1, **activated),
            customer(1, region="South", load_date="2025-04-15 14:00", **activated),
            customer(
                2,
                activation_date="2025-03-31",
                deactivation_date="2025-04-10",
                **prepaid,
            ),
            customer(3, deactivation_date="2025-02-10", **activated, **prepaid),
            customer(3, load_date="2025-02-20", **activated, **prepaid),
        ],
        stg_product=[product(1), product(2, monthly_fee="25")],
        stg_customer_product=[
            assignment(1, 1, "2025-02-01", "2025-03-31"),
            assignment(2, 1, "2025-04-01", product_id=2),
        ],
        stg_billing=[
            make_invoice(1, "2025-02-01", "2025-03-01", "10"),
            make_invoice(
                2,
                "2025-03-01",
                "2025-04-01",
                "14",
                amount_paid="7",
                payment_date="2025-04-04",
            ),
        ],
        stg_cdr=[
            record(1, 1, "2025-03-31 23:59", charge="5"),
            record(2, 1, "2025-04-14 23:59", service_id=2, quantity="10"),
            record(3, 1, "2025-04-15 08:00", service_id=2, quantity="50"),
            record(4, 1, "2025-04-15 00:00", service_id=3, quantity="9"),
            record(5, 2, "2025-03-31", charge="6"),
            record(6, 2, "2025-04-10", charge="2"),
            record(7, 2, "2025-04-10", charge="4"),
        ],
    )


@pytest.mark.parametrize("job", EXPECTED)
def test_report_matches_expected_rows(spark, data, job):
    condition, columns, expected_rows = EXPECTED[job]
    assert_same_rows(
        JOBS[job](spark, data).filter(condition).select(*columns.split()), expected_rows
    )


def test_customer_sample_is_reproducible(spark, data):
    expected_ids = sorted(
        (1, 3),
        key=lambda customer_id: hashlib.md5(b"42:sample:%d" % customer_id).hexdigest(),
    )
    assert_same_rows(
        JOBS["sample_active_customers"](spark, data),
        list(enumerate(expected_ids, start=1)),
    )


def test_spike_requires_five_times_mean_of_at_least_five_days(spark, tmp_path):
    baseline_days = [
        (customer_id, n)
        for customer_id in (1, 2, 3)
        for n in range(1, 5 if customer_id == 3 else 6)
    ]
    usage = [
        record(10 * customer_id + n, customer_id, f"2025-03-0{n}")
        for customer_id, n in baseline_days
    ]
    peak_charges = {1: "5", 2: "4.9999", 3: "9"}
    usage += [
        record(customer_id, customer_id, "2025-03-29", charge=charge)
        for customer_id, charge in peak_charges.items()
    ]
    spikes_df = JOBS["usage_spikes"](spark, write_inputs(tmp_path, stg_cdr=usage))
    assert_same_rows(spikes_df, [(1, day("2025-03-29"), 5, 5, 1.0)])
