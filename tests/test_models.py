"""Tests for model holdout accuracy, data leakage past the cutoff, and scoring of edge cases."""

import random
from datetime import date, datetime, timedelta
from statistics import mean

import numpy as np
import pyarrow.parquet as pq
import pytest

from dialstar.plans.models.churn import customer_behaviour, predict_churn
from dialstar.plans.models.forecast import forecast_daily_traffic
from dialstar.plans.models.fraud import usage_fraud_scores
from dialstar.plans.models.lifetime_value import customer_lifetime_value
from dialstar.plans.models.payment import predict_unpaid_invoices
from dialstar.plans.models.risk import PointInTimeStaging
from dialstar.plans.models.segments import usage_segments
from dialstar.plans.staging.cleanse import Staging
from dialstar.sources.store import Store
from dialstar.sql_specs import sql_spec
from tests.support.compare import assert_same_rows, query, collect_sorted_rows
from tests.support.tables import assignment, customer, invoice, record, write_inputs


def area_under_roc(scores_and_labels: list[tuple[float, bool]]) -> float:
    positives = np.array([score for score, label in scores_and_labels if label])[
        :, None
    ]
    negatives = np.array([score for score, label in scores_and_labels if not label])
    return float(np.mean((positives > negatives) + 0.5 * (positives == negatives)))


def read_staged_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def test_predicts_churn_without_data_leakage(spark, medium_sample, tmp_path):
    scores = collect_sorted_rows(predict_churn(spark, medium_sample, tmp_path / "out"))
    auc = area_under_roc([row[1:] for row in scores])
    assert auc >= 0.65
    assert 0.5 < mean(row[1] for row in scores) / mean(row[2] for row in scores) < 2
    metrics = Store(spark, tmp_path / "out").read("churn_quality").first()
    assert metrics.area_under_roc == pytest.approx(auc, abs=0.005)

    cutoff = datetime(2025, 7, 12)
    pre_cutoff_inputs = {
        table: [
            row
            for row in read_staged_rows(medium_sample, table)
            if row["load_date"] < cutoff
        ]
        for table in ("stg_customer", "stg_cdr", "stg_billing")
    }
    pre_cutoff_scores_df = predict_churn(
        spark, write_inputs(tmp_path / "earlier", **pre_cutoff_inputs)
    )
    assert_same_rows(pre_cutoff_scores_df.drop("churned"), [row[:2] for row in scores])


def test_scores_churn_without_history(spark, tmp_path):
    recent_load = {"load_date": "2025-07-11 14:00"}
    customers = [
        customer(1, deactivation_date="2025-07-12", **recent_load),
        customer(2, **recent_load),
        customer(2, deactivation_date="2025-09-10", load_date="2025-09-10"),
        customer(3, deactivation_date="2025-07-11", **recent_load),
        customer(4, activation_date="2025-07-12", **recent_load),
        customer(5, load_date="2025-07-12"),
    ]
    scores_df = predict_churn(spark, write_inputs(tmp_path, stg_customer=customers))
    assert collect_sorted_rows(scores_df) == [(1, 0.5, True), (2, 0.5, False)]


def test_features_distinguish_long_inactivity_from_no_usage(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path, stg_customer=[customer(1)], stg_cdr=[record(1, 1, "2024-07-12")]
    )
    features = customer_behaviour(
        PointInTimeStaging(Staging(spark, data_dir), date(2025, 7, 12))
    ).first()
    assert (features.records, features.records_ever, features.idle_days) == (0, 1, 365)


def test_longer_training_window_includes_older_invoices(spark, tmp_path):
    unpaid = [invoice(i, i, "2024-02-01", amount_paid="0") for i in range(20)]
    data_dir = write_inputs(
        tmp_path, stg_billing=[*unpaid, invoice(99, 99, "2025-07-01")]
    )
    assert predict_unpaid_invoices(spark, data_dir, training_days=730).first()[1] > 0.8


def test_predicts_unpaid_invoices_without_data_leakage(spark, medium_sample, tmp_path):
    scores = collect_sorted_rows(predict_unpaid_invoices(spark, medium_sample))
    issue_dates = {
        row[0]: row[7] for row in query(medium_sample, sql_spec("cleanse_billing"))
    }
    assert [row[0] for row in scores] == sorted(
        n for n in issue_dates if issue_dates[n] >= date(2025, 6, 1)
    )
    assert (
        area_under_roc(
            [row[1:] for row in scores if issue_dates[row[0]] < date(2025, 8, 1)]
        )
        >= 0.65
    )

    null_payment = {"amount_paid": None, "payment_date": None}
    invoices = [
        row | null_payment if row["load_date"] >= datetime(2025, 6, 1) else row
        for row in read_staged_rows(medium_sample, "stg_billing")
    ]
    customers = read_staged_rows(medium_sample, "stg_customer")
    data_dir = write_inputs(tmp_path, stg_billing=invoices, stg_customer=customers)
    masked_scores_df = predict_unpaid_invoices(spark, data_dir)
    assert_same_rows(masked_scores_df.drop("unsettled"), [row[:2] for row in scores])


@pytest.mark.parametrize("predict", [predict_churn, predict_unpaid_invoices])
def test_edge_case_rows_get_valid_probabilities(spark, awkward, predict):
    probabilities = [row[1] for row in predict(spark, awkward).collect()]
    assert probabilities and all(0 <= probability <= 1 for probability in probabilities)


def test_segments_have_low_variance_and_are_deterministic(
    spark, medium_sample, tmp_path, configure
):
    rows = collect_sorted_rows(usage_segments(spark, medium_sample, tmp_path))
    shares = np.array([row[1:5] for row in rows])
    segments = np.array([row[5] for row in rows])
    clusters = [shares[segments == segment] for segment in range(4)]
    within_cluster_sse = sum(
        ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
    )
    assert within_cluster_sse <= 0.25 * ((shares - shares.mean(axis=0)) ** 2).sum()
    profiles = [
        (n, len(cluster), *cluster.mean(axis=0)) for n, cluster in enumerate(clusters)
    ]
    assert_same_rows(Store(spark, tmp_path).read("segment_profiles"), profiles)

    configure("spark.sql.adaptive.enabled", "false")
    assert collect_sorted_rows(usage_segments(spark, medium_sample)) == rows


def test_identical_customers_share_one_segment(spark, tmp_path):
    usage = [record(n, n, "2025-03-01", service_id=3) for n in (1, 2)]
    usage.append(record(3, 3, "2025-03-01", service_id=None))
    segments_df = usage_segments(spark, write_inputs(tmp_path, stg_cdr=usage))
    assert collect_sorted_rows(segments_df) == [(1, 0, 0, 1, 0, 0), (2, 0, 0, 1, 0, 0)]


def test_forecast_holdout_error_is_within_tolerance(spark, medium_sample, tmp_path):
    rows = forecast_daily_traffic(spark, medium_sample, tmp_path).collect()
    total_error = sum(abs(row.forecast_records - row.actual_records) for row in rows)
    assert total_error <= 0.3 * sum(row.actual_records for row in rows)
    metrics = Store(spark, tmp_path).read("forecast_errors").collect()
    assert sum(14 * row.mean_absolute_error for row in metrics) == pytest.approx(
        total_error
    )


def test_forecast_learns_weekly_seasonality_and_ignores_post_cutoff_records(
    spark, tmp_path
):
    mondays = [datetime(2025, 8, 11) - timedelta(weeks=weeks) for weeks in range(4)] * 3
    usage = [record(cdr_id, 1, monday) for cdr_id, monday in enumerate(mondays)]
    usage += [record(99, 1, "2025-08-19"), record(98, 1, "2025-08-18", service_id=2)]
    forecast_df = forecast_daily_traffic(spark, write_inputs(tmp_path, stg_cdr=usage))
    assert forecast_df.count() == 4 * 14
    assert collect_sorted_rows(forecast_df.filter("forecast_records <> 0")) == [
        (1, date(2025, 8, 18), 3, 0),
        (1, date(2025, 8, 25), 3, 0),
    ]


def test_forecast_uses_long_history_but_ignores_implausible_timestamps(spark, tmp_path):
    days = [datetime(2025, 8, 17) - timedelta(days=offset) for offset in range(540)]
    usage = [
        record(n, 1, start, service_id=1 if n < 400 else 2)
        for n, start in enumerate(days)
    ]
    usage.append(record(-1, 1, "2000-01-01", service_id=3))
    forecast_df = forecast_daily_traffic(
        spark, write_inputs(tmp_path, stg_cdr=usage), days=1
    )
    recent, historical, outlier, _ = (
        row[2] for row in collect_sorted_rows(forecast_df)
    )
    assert recent + historical == pytest.approx(1) and historical > 0 == outlier


def test_flags_only_injected_fraud(spark, tmp_path):
    rng = random.Random(0)
    start = datetime(2025, 8, 1)
    calls = [
        (
            rng.randrange(30),
            start + timedelta(days=rng.randrange(30), hours=rng.randint(8, 20)),
        )
        for _ in range(2000)
    ]
    resold_traffic = [
        (1, start + timedelta(days=20, minutes=10 * n)) for n in range(144)
    ]
    usage = [
        record(cdr_id, *call) for cdr_id, call in enumerate(calls + resold_traffic)
    ]
    roaming_abuse = record(
        -1, 99, "2025-08-05 12:00", service_id=3, quantity="90", charge="900"
    )
    usage += [
        record(-10 - n, *calls[n], service_id=3, charge=str(2 + n % 5))
        for n in range(200)
    ]
    refund = record(-2, 2, "2025-08-05 12:00", quantity=None, charge="-900")
    customers = [customer(customer_id) for customer_id in (*range(30), 99)]
    data_dir = write_inputs(
        tmp_path, stg_cdr=[*usage, roaming_abuse, refund], stg_customer=customers
    )
    scores_df = usage_fraud_scores(spark, data_dir)
    flagged_df = scores_df.filter("is_suspicious").select(
        "customer_id", "usage_date", "main_signal"
    )
    assert collect_sorted_rows(flagged_df) == [
        (1, date(2025, 8, 21), "call_minutes"),
        (99, date(2025, 8, 5), "roaming_charge"),
    ]
    assert scores_df.filter("fraud_score IS NULL OR isnan(fraud_score)").isEmpty()


def test_lifetime_value_rises_with_spending_and_falls_with_arrears_and_churn(
    spark, tmp_path
):
    baseline_id, spender_id, debtor_id, high_churn_id, *churned_ids = range(8)
    customers = [
        customer(customer_id) for customer_id in (baseline_id, spender_id, debtor_id)
    ]
    customers.append(customer(high_churn_id, customer_type="Prepaid"))
    customers += [
        customer(customer_id, customer_type="Prepaid", deactivation_date="2025-08-01")
        for customer_id in churned_ids
    ]
    data_dir = write_inputs(
        tmp_path,
        stg_customer=customers,
        stg_customer_product=[assignment(i, i, "2024-01-01") for i in range(8)],
        stg_billing=[
            invoice(i, i, "2025-02-01", amount_paid="0" if i == debtor_id else "100")
            for i in range(8)
        ],
        stg_cdr=[record(1, spender_id, "2025-08-01", charge="60")],
    )
    rows = customer_lifetime_value(spark, data_dir).collect()
    ltv = {row.customer_id: row.lifetime_value for row in rows}
    assert sorted(ltv) == [baseline_id, spender_id, debtor_id, high_churn_id]
    assert (
        ltv[spender_id] > ltv[baseline_id] > max(ltv[debtor_id], ltv[high_churn_id]) > 0
    )


def test_lifetime_ends_at_scheduled_deactivation_and_churn_uses_all_tenures(
    spark, tmp_path
):
    activation = {"activation_date": "2016-01-01"}
    customers = [
        customer(1, **activation),
        customer(2, deactivation_date="2025-09-11", **activation),
        customer(3, customer_type="Prepaid", **activation),
        customer(
            4, customer_type="Prepaid", deactivation_date="2020-01-01", **activation
        ),
    ]
    assignments = [assignment(i, i, "2016-01-01") for i in (1, 2, 3)]
    data_dir = write_inputs(
        tmp_path, stg_customer=customers, stg_customer_product=assignments
    )
    retained, churning, prepaid = (
        customer_lifetime_value(spark, data_dir).orderBy("customer_id").collect()
    )
    assert retained.expected_months > 30 and churning.expected_months == pytest.approx(
        1 / 30, rel=0.05
    )
    assert prepaid.monthly_churn > 3 * retained.monthly_churn


def test_every_active_customer_has_finite_lifetime_value(spark, awkward):
    rows = customer_lifetime_value(spark, awkward).collect()
    active_ids = [row[0] for row in query(awkward, sql_spec("active_customers"))]
    assert sorted(row.customer_id for row in rows) == sorted(active_ids)
    assert all(0 <= row.lifetime_value <= 36 * row.monthly_revenue for row in rows)
