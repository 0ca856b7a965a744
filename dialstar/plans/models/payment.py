"""Predict which new invoices will not be paid in full."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    datediff,
    greatest,
    lit,
    log,
    log1p,
    zeroifnull,
)

from dialstar.business import BUSINESS_DATE
from dialstar.operators.skew import lookup_join
from dialstar.plans.models.risk import (
    RiskModel,
    PointInTimeStaging,
    evaluate_predictions,
)
from dialstar.plans.staging.cleanse import Staging
from dialstar.sources.store import Store

# Invoices issued within this window may still be paid, so their outcome is not yet known.
PAYMENT_WINDOW = timedelta(days=40)
TRAINING_DAYS = 210
# A month start far enough back that the outcomes of two billing runs are known.
BACKTEST_CUTOFF = (BUSINESS_DATE - timedelta(days=90)).replace(day=1)


def predict_unpaid_invoices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = BACKTEST_CUTOFF,
    as_of: date = BUSINESS_DATE,
    training_days: int = TRAINING_DAYS,
) -> DataFrame:
    """Predict the probability that each invoice issued on or after the cutoff stays unsettled.

    Scores use only the invoice itself and rows loaded before the cutoff. ``payment_quality``
    holds evaluation metrics for invoices whose payment window has elapsed by ``as_of``.

    The training set is drawn from invoices issued in the ``training_days`` before the cutoff.
    All data loaded before that window feeds their payment histories, so older rows are used too.
    """
    if timedelta(days=training_days) <= PAYMENT_WINDOW:
        raise ValueError(f"Outcomes are known only after {PAYMENT_WINDOW.days} days.")
    staging = Staging(spark, data_dir)
    store = Store(spark, output_dir)
    cutoff_snapshot = PointInTimeStaging(staging, cutoff)
    train_snapshot = PointInTimeStaging(staging, cutoff - timedelta(days=training_days))
    issue_date = col("invoice_issued_date")
    train_invoices = cutoff_snapshot.invoices.filter(
        (issue_date >= train_snapshot.day) & (issue_date < cutoff - PAYMENT_WINDOW)
    )
    model = RiskModel(store, "payment_model", payment_features())
    model.train(with_payment_history(train_invoices, train_snapshot), _is_unsettled())

    new_invoices = with_payment_history(
        staging.invoices.filter(issue_date >= cutoff), cutoff_snapshot
    )
    scores = model.score(new_invoices, "unsettled_probability").select(
        "billing_id",
        issue_date,
        "unsettled_probability",
        _is_unsettled().alias("unsettled"),
    )
    store.replace("payment_scores", scores)
    scores = store.read("payment_scores")
    eval_scores = scores.filter(issue_date < as_of - PAYMENT_WINDOW)
    store.publish(
        "payment_quality",
        evaluate_predictions(eval_scores, "unsettled_probability", "unsettled"),
    )
    return scores.drop("invoice_issued_date")


def with_payment_history(invoices: DataFrame, staging: PointInTimeStaging) -> DataFrame:
    """Join each invoice to its customer's payment history as of the start of ``staging.day``."""
    is_due = col("invoice_issued_date") < staging.day - PAYMENT_WINDOW
    payments = staging.invoices.groupBy("customer_id").agg(
        count_if(is_due & ~_is_unsettled()).alias("settled_before"),
        count_if(is_due & _is_unsettled()).alias("unsettled_before"),
        count_if(~is_due & _is_unsettled()).alias("newly_open"),
        avg(datediff("payment_date", "invoice_issued_date")).alias("mean_delay"),
    )
    tenures = staging.customers.select(
        "customer_id",
        datediff(lit(staging.day), "activation_date").alias("tenure_days"),
    )
    history = payments.join(tenures, "customer_id", "full")
    return lookup_join(invoices, history, ["customer_id"], ["billing_id"], "left")


def payment_features() -> dict[str, Column]:
    """Return feature expressions over :func:`with_payment_history`. Nulls are treated as 0."""
    # Additive smoothing: a customer with no history gets a prior of one unsettled invoice in five.
    unsettled = zeroifnull("unsettled_before") + 1
    settled = zeroifnull("settled_before") + 4

    def clipped_log1p(col_name: str) -> Column:
        return log1p(greatest(col_name, lit(0)))

    return {
        "past_odds": log(unsettled / settled),
        "has_open_invoice": col("newly_open") > 0,
        "delay": clipped_log1p("mean_delay"),
        "tenure": clipped_log1p("tenure_days"),
        "amount": clipped_log1p("total_charge"),
        "nothing_to_pay": col("total_charge") <= 0,
    }


def _is_unsettled() -> Column:
    return col("payment_status") != "Paid"
