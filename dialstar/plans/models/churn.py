"""Churn prediction for active customers."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    least,
    lit,
    log1p,
)

from dialstar.business import BUSINESS_DATE, PREPAID
from dialstar.functions.amounts import safe_divide
from dialstar.functions.dates import day_of
from dialstar.functions.telecom import is_active_on
from dialstar.plans.models.risk import (
    RiskModel,
    PointInTimeStaging,
    evaluate_predictions,
)
from dialstar.plans.staging.cleanse import Staging
from dialstar.sources.store import Store

HORIZON = timedelta(days=60)
# Features use the full usage history. The trend compares the last two weeks with the last ten.
_RECENT_DAYS = 14
_BASELINE_DAYS = 70


def predict_churn(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = BUSINESS_DATE - HORIZON,
) -> DataFrame:
    """Predict the 60-day churn probability for each customer active at the cutoff.

    The model is trained on the 60 days before the cutoff and uses no rows loaded after it.
    The ``churned`` label comes from current staging data. Scores are evaluated against it, and
    the metrics are written to ``churn_quality``.
    """
    staging = Staging(spark, data_dir)
    store = Store(spark, output_dir)
    cutoff_snapshot = PointInTimeStaging(staging, cutoff)
    train_snapshot = PointInTimeStaging(staging, cutoff - HORIZON)
    model = RiskModel(store, "churn_model", churn_features())
    model.train(
        _with_churn_label(
            customer_behaviour(train_snapshot), cutoff_snapshot, train_snapshot.day
        ),
        col("churned"),
    )

    predictions = model.score(customer_behaviour(cutoff_snapshot), "churn_probability")
    scores = _with_churn_label(
        predictions.select("customer_id", "churn_probability"), staging, cutoff
    )
    store.replace("churn_scores", scores)
    scores = store.read("churn_scores")
    store.publish(
        "churn_quality", evaluate_predictions(scores, "churn_probability", "churned")
    )
    return scores


def customer_behaviour(staging: PointInTimeStaging) -> DataFrame:
    """Return each active customer's tenure, usage and billing at the start of ``staging.day``."""
    snapshot_date = lit(staging.day)
    age_days = datediff(snapshot_date, day_of("usage_start"))
    usage = (
        staging.usage.filter(age_days >= 1)
        .groupBy("customer_id")
        .agg(
            count_if(age_days <= _RECENT_DAYS).alias("recent_records"),
            count_if(age_days <= _BASELINE_DAYS).alias("records"),
            count("*").alias("records_ever"),
            F.min(age_days).alias("idle_days"),
        )
    )
    billing = staging.invoices.groupBy("customer_id").agg(
        count("*").alias("invoices"),
        count_if(col("payment_status") != "Paid").alias("open_invoices"),
    )
    customers = staging.customers.filter(
        is_active_on(staging.day - timedelta(days=1))
    ).select(
        "customer_id",
        "customer_type",
        datediff(snapshot_date, "activation_date").alias("tenure_days"),
        (col("deactivation_date") < staging.day + HORIZON).alias("gave_notice"),
    )
    return customers.join(usage, "customer_id", "left").join(
        billing, "customer_id", "left"
    )


def churn_features() -> dict[str, Column]:
    """Return feature expressions over :func:`customer_behaviour`. Nulls are treated as 0."""
    observed_days = least("tenure_days", lit(_BASELINE_DAYS))
    expected_records = col("records") * least(
        safe_divide(lit(_RECENT_DAYS), observed_days), lit(1)
    )
    return {
        "gave_notice": col("gave_notice"),
        "is_prepaid": col("customer_type") == PREPAID,
        "tenure": log1p("tenure_days"),
        "has_no_usage": col("records_ever").isNull(),
        "activity": log1p("records"),
        "usage_trend": log1p("recent_records") - log1p(expected_records),
        "idleness": log1p("idle_days"),
        "unpaid_share": safe_divide("open_invoices", col("invoices") + 2),
    }


def _with_churn_label(
    customers: DataFrame, label_source: Staging, cutoff: date
) -> DataFrame:
    churn_date = col("deactivation_date")
    churned = coalesce(
        (churn_date >= cutoff) & (churn_date < cutoff + HORIZON), lit(False)
    )
    labels = label_source.customers.select("customer_id", churned.alias("churned"))
    return customers.join(labels, "customer_id")
