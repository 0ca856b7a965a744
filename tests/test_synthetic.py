"""Synthetic tables match the specified distributions, are deterministic, and load cleanly."""

import math
import re
from collections import Counter
from datetime import datetime, time, timedelta
from decimal import ROUND_HALF_UP, Decimal
from statistics import mean

import pytest

from dialstar.business import BUSINESS_DATE, CALENDAR_START
from dialstar.cli import main
from dialstar.jobs import JOBS
from dialstar.plans.synthetic.customers import synthetic_customers
from dialstar.sql_specs import sql_spec
from tests.support.compare import assert_same_rows, query, collect_sorted_rows
from tests.support.tables import customer, write_inputs

MIDNIGHT = datetime.combine(BUSINESS_DATE, time.min)


def assert_proportions(values: list, proportions: dict) -> None:
    """Assert that each value's count is within five standard deviations of its expected count."""
    counts = Counter(values)
    assert set(counts) <= set(proportions)
    for value, proportion in proportions.items():
        expected = len(values) * proportion
        assert abs(counts[value] - expected) <= 5 * math.sqrt(
            expected * (1 - proportion)
        )


def assert_uniform(values: list, low: int, high: int) -> None:
    assert all(low <= value <= high and value == int(value) for value in values)
    standard_error = (high - low + 1) / math.sqrt(12 * len(values))
    assert abs(float(mean(values)) - (low + high) / 2) <= 5 * standard_error


def test_generate_customers(spark, small_sample):
    rows = JOBS["generate_customers"](spark, small_sample, size=20_000).collect()
    assert sorted(row.customer_id for row in rows) == list(range(1, 20_001))
    assert all(row.customer_name == f"Customer_{row.customer_id:05}" for row in rows)
    assert len(
        {row.msisdn for row in rows if re.fullmatch(r"942\d{9}", row.msisdn)}
    ) == len(rows)
    region_proportions = dict.fromkeys(
        ("Dar", "Kordo", "Zirah", "Ssala", "Redea"), 0.1
    ) | {"Khara": 0.5}
    assert_proportions([row.region for row in rows], region_proportions)
    assert_proportions(
        [row.customer_type for row in rows], {"Prepaid": 0.7, "Postpaid": 0.3}
    )
    assert_proportions(
        [row.deactivation_date is None for row in rows], {True: 0.9, False: 0.1}
    )
    tenures = [(BUSINESS_DATE - row.activation_date).days for row in rows]
    assert_uniform(tenures, 1, (BUSINESS_DATE - CALENDAR_START).days)
    for row in (row for row in rows if row.deactivation_date):
        earliest = max(row.activation_date, BUSINESS_DATE - timedelta(days=100))
        assert earliest <= row.deactivation_date < BUSINESS_DATE


def test_rejects_customer_count_exceeding_available_phone_numbers(spark):
    with pytest.raises(ValueError, match="phone numbers"):
        synthetic_customers(spark, 10**9 + 1, BUSINESS_DATE, 1)


def test_generate_subscriptions(spark, medium_sample):
    rows = JOBS["generate_subscriptions"](spark, medium_sample).collect()
    product_types = {
        row[0]: row[3] for row in query(medium_sample, sql_spec("latest_products"))
    }
    source_customers = query(
        medium_sample,
        "SELECT customer_id, customer_type, activation_date, deactivation_date FROM src_customer",
    )
    assert_same_rows(
        [
            (
                row.customer_id,
                product_types[row.product_id],
                row.start_date,
                row.end_date,
            )
            for row in rows
        ],
        [row for row in source_customers if row[1] in product_types.values()],
    )
    assert sorted(row.cust_prod_id for row in rows) == list(range(1, len(rows) + 1))
    for product_type in ("Prepaid", "Postpaid"):
        eligible_ids = [
            product_id
            for product_id in product_types
            if product_types[product_id] == product_type
        ]
        sampled_ids = [row.product_id for row in rows if row.product_id in eligible_ids]
        assert_proportions(
            sampled_ids, dict.fromkeys(eligible_ids, 1 / len(eligible_ids))
        )


def test_generate_invoices(spark, medium_sample):
    rows = JOBS["generate_invoices"](spark, medium_sample).collect()
    periods = query(medium_sample, sql_spec("postpaid_periods"))
    fees = {(row[0], row[2], *row[4:7]): row[7] for row in periods}
    assert sorted(row[:5] for row in rows) == sorted(fees)
    assert_uniform([row.total_charge - fees[row[:5]] for row in rows], 10, 199)
    tenths_paid = [round(10 * row.amount_paid / row.total_charge) for row in rows]
    assert_proportions(tenths_paid, {0: 0.1, 8: 0.1, 10: 0.8})
    assert all((row.payment_date is None) == (row.amount_paid == 0) for row in rows)
    payment_delays = [
        (row.payment_date - row.invoice_issued_date).days
        for row in rows
        if row.payment_date
    ]
    assert_uniform(payment_delays, 0, 14)


def test_generate_usage(spark, awkward):
    rows = JOBS["generate_usage"](spark, awkward, size=5000).collect()
    assert sorted(row.cdr_id for row in rows) == list(range(1, 5001))
    activations = dict(
        query(
            awkward,
            "SELECT customer_id, activation_date::TIMESTAMP FROM src_customer WHERE "
            "activation_date < '2025-09-10' AND coalesce(deactivation_date > '2025-09-10', true)",
        )
    )
    uniform_proportions = dict.fromkeys(activations, 1 / len(activations))
    assert_proportions([row.customer_id for row in rows], uniform_proportions)
    assert_proportions(
        [row.service_id for row in rows], dict.fromkeys((1, 2, 4), 1 / 3)
    )
    assert_uniform(
        [(row.usage_end - row.usage_start).total_seconds() for row in rows], 0, 7199
    )
    for service_id, max_quantity in {1: 120, 2: 500, 4: 1}.items():
        assert_uniform(
            [row.quantity for row in rows if row.service_id == service_id],
            1,
            max_quantity,
        )
    prices = dict(query(awkward, "SELECT service_id, unit_price FROM stg_service"))
    for row in rows:
        earliest = max(activations[row.customer_id], MIDNIGHT - timedelta(days=90))
        assert earliest <= row.usage_start < MIDNIGHT
        list_price = row.quantity * prices[row.service_id]
        unrounded_charges = (list_price * percent / 100 for percent in range(80, 121))
        assert row.charge in {
            charge.quantize(Decimal("0.0001"), ROUND_HALF_UP)
            for charge in unrounded_charges
        }


def test_no_usage_without_active_customers(spark, tmp_path):
    data = write_inputs(
        tmp_path, src_customer=[customer(1, deactivation_date="2025-09-10")]
    )
    assert JOBS["generate_usage"](spark, data).isEmpty()


@pytest.mark.parametrize("table", ["customers", "subscriptions", "invoices", "usage"])
def test_output_depends_on_seed_but_not_partitioning(
    spark, awkward, configure, monkeypatch, table
):
    generate = JOBS[f"generate_{table}"]
    baseline = collect_sorted_rows(generate(spark, awkward))
    monkeypatch.setattr("dialstar.plans.synthetic.customers._IDS_PER_TASK", 3)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert (
        collect_sorted_rows(generate(spark, awkward))
        == baseline
        != collect_sorted_rows(generate(spark, awkward, seed=7))
    )


def test_cli_generates_loads_and_queries_warehouse_end_to_end(spark, tmp_path, capsys):
    source, staging, warehouse = (
        str(tmp_path / name) for name in ("source", "staging", "dw")
    )
    main(["generate_source_system", source, "--output-dir", source, "--size", "200"])
    for _ in range(2):
        main(
            [
                "stage_source_tables",
                source,
                "--staging-dir",
                staging,
                "--run-time",
                "2025-09-10",
            ]
        )
    main(["master_etl_load", staging, "--warehouse-dir", warehouse])
    capsys.readouterr()
    main(["sql", warehouse, "SELECT count(*) FROM dim_customer"])
    assert "|200 " in capsys.readouterr().out

    outcomes = JOBS["staging_quality_gate"](spark, staging).select("outcome").distinct()
    assert collect_sorted_rows(outcomes) == [("passed",)]
    assert JOBS["check_assignment_intervals"](spark, staging).isEmpty()
    assert JOBS["cleanse_subscription"](spark, staging).count() > 220
