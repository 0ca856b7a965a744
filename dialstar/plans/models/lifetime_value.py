"""Customer lifetime value (CLV) estimation for active customers."""

from datetime import date
from math import inf

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    exp,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)

from dialstar.business import BUSINESS_DATE, POSTPAID, PREPAID
from dialstar.functions.amounts import safe_divide
from dialstar.functions.columns import first_matching_label, explode_rows
from dialstar.functions.dates import day_of, coalesce_end_date
from dialstar.operators.periods import find_activity_start_date
from dialstar.operators.skew import broadcast_if_small
from dialstar.operators.timelines import snapshot_as_of
from dialstar.plans.models.payment import PAYMENT_WINDOW
from dialstar.plans.staging.cleanse import Staging
from dialstar.plans.subscribers.retention import with_tenure
from dialstar.plans.warehouse.dimensions import product_holdings
from dialstar.sources.scratch import materialize
from dialstar.sources.store import Store

_SEGMENT_COLUMNS = ["customer_type", "tenure_band"]
_DAYS_PER_MONTH = 365.25 / 12
# The [start, end) bounds of each tenure band, in months.
_TENURE_BANDS = {"new": (0, 12), "settled": (12, 36), "loyal": (36, inf)}
# Weights of the segment priors used to smooth a customer's own history.
_PRIOR_MONTHS = 1
_PRIOR_INVOICES = 3


def customer_lifetime_value(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = BUSINESS_DATE,
    months: int = 36,
    yearly_discount: float = 0.1,
) -> DataFrame:
    """Estimate each active customer's discounted revenue over the next ``months``.

    The value is the monthly fee plus usage charges, multiplied by the collection rate and summed
    over the expected remaining lifetime, which is capped at any scheduled deactivation date.
    The estimated rates per segment are written to ``value_segments``.
    """
    histories = materialize(customer_histories(Staging(spark, data_dir), as_of))
    segments = Store(spark, output_dir).publish(
        "value_segments", estimate_segment_rates(histories)
    )
    return estimate_lifetime_value(histories, segments, months, yearly_discount)


def customer_histories(staging: Staging, as_of: date) -> DataFrame:
    """Return tenure, spending and payments for every customer who has ever been active."""
    usage_date = col("usage_date")
    as_of_date = lit(as_of)
    daily_usage = materialize(
        staging.usage.join(
            broadcast_if_small(staging.services), "service_id", "left_semi"
        )
        .groupBy("customer_id", day_of("usage_start").alias("usage_date"))
        .agg(count("*").alias("records"), F.sum("charge").alias("charge"))
        .filter(usage_date < as_of)
    )
    spending = daily_usage.groupBy("customer_id").agg(
        greatest(F.sum("charge").cast("double"), lit(0.0)).alias("usage_charge")
    )
    # Average charges only over the months for which usage data has been retained.
    observation_start = greatest(
        "activation_date",
        lit(find_activity_start_date(daily_usage, "usage_date", "records")),
    )
    days_observed = greatest(
        datediff(least("deactivation_date", as_of_date), observation_start), lit(0)
    )
    days_remaining = datediff(coalesce_end_date("deactivation_date"), as_of_date)
    tenure = col("tenure_days") / _DAYS_PER_MONTH
    customer_type = col("customer_type")
    band = first_matching_label(
        **{name: tenure < end for name, (_, end) in _TENURE_BANDS.items()}
    )
    customers = with_tenure(staging.customers, as_of).select(
        "customer_id",
        when(customer_type.isin(PREPAID, POSTPAID), customer_type)
        .otherwise("Other")
        .alias("customer_type"),
        band.alias("tenure_band"),
        tenure.alias("tenure_months"),
        (days_observed / _DAYS_PER_MONTH).alias("months_observed"),
        (days_remaining / _DAYS_PER_MONTH).alias("months_left"),
        "has_left",
    )
    paid_share = least(
        greatest(safe_divide("amount_paid", "total_charge"), lit(0)), lit(1)
    )
    is_due = col("invoice_issued_date") < as_of - PAYMENT_WINDOW
    payments = (
        staging.invoices.filter(is_due & (col("total_charge") > 0))
        .groupBy("customer_id")
        .agg(count("*").alias("invoices"), F.sum(paid_share).alias("invoices_paid"))
    )
    for summary in (spending, payments, _current_plans(staging, as_of)):
        customers = customers.join(summary, "customer_id", "left")
    return customers.fillna(0).fillna(False)


def estimate_segment_rates(histories: DataFrame) -> DataFrame:
    """Estimate monthly churn, monthly usage and collection rate by customer type and tenure band.

    Churn is estimated from each customer's full tenure: they contribute exposure to every band
    they reached, and a churn event counts only in their last band.
    """
    band_rows = [
        {"band": name, "months": least("tenure_months", lit(float(end))) - start}
        for name, (start, end) in _TENURE_BANDS.items()
    ]
    exposures = histories.select("*", explode_rows(*band_rows)).filter(
        col("months") >= 0
    )

    def sum_in_last_band(col_name: str) -> Column:
        return F.sum(
            when(col("band") == col("tenure_band"), col(col_name).cast("double"))
        )

    # A prior of 0.5 churn events per year avoids infinite lifetimes in segments with no churn yet.
    hazard = (zeroifnull(sum_in_last_band("has_left")) + 0.5) / (F.sum("months") + 12)
    monthly_usage = safe_divide(
        sum_in_last_band("usage_charge"), sum_in_last_band("months_observed")
    )
    collection_rate = safe_divide(
        sum_in_last_band("invoices_paid"), sum_in_last_band("invoices")
    )
    segments = exposures.groupBy("customer_type", "band").agg(
        (1 - exp(-hazard)).alias("monthly_churn"),
        zeroifnull(monthly_usage).alias("segment_usage"),
        coalesce(collection_rate, lit(1.0)).alias("segment_collection"),
    )
    return segments.withColumnRenamed("band", "tenure_band")


def estimate_lifetime_value(
    histories: DataFrame, segments: DataFrame, months: int, yearly_discount: float
) -> DataFrame:
    """Return lifetime value and its components, one row per active customer."""
    monthly_usage = _smooth_with_prior(
        "usage_charge", "months_observed", "segment_usage", _PRIOR_MONTHS
    )
    paid_share = _smooth_with_prior(
        "invoices_paid", "invoices", "segment_collection", _PRIOR_INVOICES
    )
    revenue = col("monthly_fee") + monthly_usage
    collection_rate = when(col("is_invoiced"), paid_share).otherwise(1.0)
    retention_rate = 1 - col("monthly_churn")
    horizon = least("months_left", lit(months))
    discounted_months = _geometric_sum(
        retention_rate / (1 + yearly_discount) ** (1 / 12), horizon
    )
    active = histories.filter(~col("has_left")).join(
        broadcast_if_small(segments), _SEGMENT_COLUMNS
    )
    return active.select(
        "customer_id",
        *_SEGMENT_COLUMNS,
        revenue.alias("monthly_revenue"),
        collection_rate.alias("collection_rate"),
        "monthly_churn",
        _geometric_sum(retention_rate, horizon).alias("expected_months"),
        (revenue * collection_rate * discounted_months).alias("lifetime_value"),
    )


def _current_plans(staging: Staging, as_of: date) -> DataFrame:
    current_holdings = snapshot_as_of(product_holdings(staging.assignments), as_of)
    return current_holdings.join(
        broadcast_if_small(staging.products), "product_id"
    ).select(
        "customer_id",
        col("monthly_fee").cast("double"),
        (col("product_type") == POSTPAID).alias("is_invoiced"),
    )


def _smooth_with_prior(
    amount: str, exposure: str, prior: str, prior_weight: int
) -> Column:
    return (col(amount) + col(prior) * prior_weight) / (col(exposure) + prior_weight)


def _geometric_sum(ratio: Column, num_terms: Column) -> Column:
    """Return ``ratio + ratio^2 + ... + ratio^num_terms``. ``num_terms`` may be fractional."""
    return coalesce(safe_divide(ratio * (1 - ratio**num_terms), 1 - ratio), num_terms)
