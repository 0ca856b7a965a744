"""Tests for billing period boundaries and billing run idempotency."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from dialstar.plans.billing.adjustments import late_usage_adjustments
from dialstar.plans.billing.audits import invoice_amount_audit
from dialstar.plans.billing.invoicing import postpaid_billing_run
from dialstar.plans.billing.periods import billing_periods, expand_periods
from dialstar.sources.store import Store
from tests.support.compare import collect_sorted_rows
from tests.support.plans import get_executed_plan
from tests.support.tables import (
    assignment,
    customer,
    day,
    create_dataframe,
    invoice,
    record,
    write_inputs,
)


@pytest.mark.parametrize(
    "start, end, as_of, months, last_month",
    [
        ("2024-11-20", "2025-01-15", "2025-03-10", 3, "2025-01-01"),
        ("2025-01-16", None, "2025-03-10", 3, "2025-03-01"),
        ("2025-01-16", "2025-03-01", "2025-03-10", 2, "2025-02-01"),
        ("2025-01-16", None, "2025-03-01", 2, "2025-02-01"),
        ("2025-03-20", None, "2025-03-10", 1, "2025-03-01"),
        ("2025-02-20", "2025-02-05", "2025-03-10", 1, "2025-02-01"),
        ("2025-04-02", None, "2025-03-10", 0, None),
        ("2010-01-31", None, "2025-03-10", 100, "2018-04-01"),
    ],
)
def test_billed_months(spark, start, end, as_of, months, last_month):
    df = create_dataframe(
        spark, "cust_prod_id long, start_date date, end_date date", [(1, start, end)]
    )
    summary_df = expand_periods(df, day(as_of)).agg(
        count("*"), F.max("billing_period_start")
    )
    assert collect_sorted_rows(summary_df) == [(months, last_month and day(last_month))]


def test_reruns_do_not_double_bill_periods_or_usage(spark, tmp_path):
    usage = [
        record(1, 1, "2025-01-31 23:59", charge="2.005"),
        record(2, 1, "2025-02-01"),
    ]

    def run_billing(run_name: str, as_of: str, *assignments: dict) -> None:
        data_dir = write_inputs(
            tmp_path / run_name,
            stg_customer=[customer(1)],
            stg_cdr=usage,
            stg_customer_product=assignments,
        )
        postpaid_billing_run(spark, data_dir, tmp_path / "out", day(as_of))

    on_time = assignment(5, 1, "2025-01-10")
    late = assignment(4, 1, "2025-01-01", "2025-01-09")
    run_billing("january", "2025-02-01", on_time)
    run_billing("again", "2025-02-01", on_time)
    run_billing("february", "2025-03-01", on_time, late)
    billing_df = Store(spark, tmp_path / "out").read("billing")
    invoices_df = billing_df.select(
        "billing_id", "cust_prod_id", "billing_period_start", "total_charge"
    )
    assert collect_sorted_rows(invoices_df) == [
        (1, 5, day("2025-01-01"), Decimal("12.01")),
        (2, 4, day("2025-01-01"), Decimal("10.00")),
        (3, 5, day("2025-02-01"), Decimal("11.00")),
    ]


def test_posts_late_usage_once_and_reports_assignments_beyond_term(spark, tmp_path):
    usage = [record(1, 1, "2025-09-05"), record(2, 1, "2025-09-20", charge="70")]
    for run_index, staged_usage in enumerate((usage[:1], usage, usage)):
        data_dir = write_inputs(
            tmp_path / str(run_index),
            stg_customer=[customer(1), customer(2)],
            stg_cdr=staged_usage,
            stg_customer_product=[
                assignment(1, 1, "2025-09-01"),
                assignment(2, 2, "2025-05-31"),
            ],
        )
        invoices_df = postpaid_billing_run(
            spark, data_dir, tmp_path / "out", max_months=2
        )
    assert collect_sorted_rows(invoices_df.select("customer_id", "total_charge")) == [
        (1, 11),
        (2, 10),
        (2, 10),
    ]
    store = Store(spark, tmp_path / "out")
    expected_adjustment = (1, day("2025-09-01"), 70, day("2025-09-10"))
    assert collect_sorted_rows(store.read("billing_adjustments")) == [
        expected_adjustment
    ]
    assert collect_sorted_rows(store.read("assignments_beyond_term")) == [
        (2, 2, day("2025-07-01"), 3)
    ]


def test_late_and_reassigned_usage_is_debited_and_credited_once(spark, tmp_path):
    invoices = [invoice(9, 1, "2025-01-01"), invoice(8, 1, "2025-01-09")]
    invoices.append(invoice(7, 2, "2025-01-01"))
    usage = [
        record(1, 1, "2024-12-05", charge="2.005", load_date="2025-01-01 23:59"),
        record(1, 2, "2024-12-05", charge="3", load_date="2025-01-02"),
        record(2, 3, "2024-12-05", load_date="2025-01-02"),
    ]

    def run_adjustments(run_name: str) -> list[tuple]:
        data_dir = write_inputs(
            tmp_path / run_name, stg_billing=invoices, stg_cdr=usage
        )
        adjustments_df = late_usage_adjustments(spark, data_dir, tmp_path / "out")
        return collect_sorted_rows(
            adjustments_df.select("billing_id", "usage_at_issue", "adjustment")
        )

    credit = (9, Decimal("2.01"), Decimal("-2.01"))
    assert run_adjustments("first") == [(7, 0, 3), credit]
    usage.append(record(1, 2, "2024-12-05", charge=None, load_date="2025-01-03"))
    assert run_adjustments("second") == [credit]
    postings_df = Store(spark, tmp_path / "out").read("adjustment_postings")
    expected = [(1, 1, Decimal("-2.01")), (1, 2, 3), (2, 2, -3)]
    assert (
        collect_sorted_rows(postings_df.select("run", "customer_id", "amount"))
        == expected
    )


def test_billing_period_partitions_are_not_skewed(spark, tmp_path, small_tasks):
    assignments = [assignment(i, 1, "2024-01-01") for i in range(400)]
    data_dir = write_inputs(tmp_path, stg_customer_product=assignments)
    periods_df = billing_periods(spark, data_dir, day("2025-01-01"))
    partition_sizes = [
        n for _, n in periods_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 400 * 12
    assert max(partition_sizes) < sum(partition_sizes) / 10


def test_round_robin_repartition_preserves_invoice_totals(spark, tmp_path, small_tasks):
    data_dir = write_inputs(
        tmp_path,
        stg_customer_product=[
            assignment(1, 1, "2024-01-01"),
            assignment(2, 1, "2024-12-31"),
        ],
        stg_billing=[invoice(i, 1, "2025-01-01") for i in range(30)],
        stg_cdr=[record(1, 1, "2024-12-05", charge="2.005")],
    )
    audit_df = invoice_amount_audit(spark, data_dir)
    assert "RoundRobinPartitioning" in get_executed_plan(audit_df)
    assert collect_sorted_rows(audit_df) == [
        (1, day("2024-12-01"), 3000, 20, Decimal("2.01"), Decimal("2977.99"))
    ]
