"""Monthly subscriber KPIs: active subscribers, activations and churn."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)

from dialstar.business import BUSINESS_DATE, CALENDAR_START
from dialstar.functions.amounts import safe_divide
from dialstar.functions.columns import explode_rows
from dialstar.functions.dates import next_month_start, month_start, coalesce_end_date
from dialstar.operators.periods import Period, count_active_by_month
from dialstar.operators.stacking import union_by_name
from dialstar.operators.timelines import to_month_end_ranges
from dialstar.plans.staging.cleanse import Staging
from dialstar.plans.warehouse.dimensions import product_holdings


def monthly_churn_rate(
    spark: SparkSession, data_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Report the share of each month's opening subscriber base that churned during the month."""
    return churn_by_month(Staging(spark, data_dir).customers, reporting_period(as_of))


def churn_by_product(
    spark: SparkSession, data_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Report monthly churn by the product held at the previous month end (null if none)."""
    staging = Staging(spark, data_dir)
    holdings = product_holdings(staging.assignments)
    return churn_by_holding(staging.customers, holdings, reporting_period(as_of))


def new_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count activations by month, region and customer type."""
    return activations(Staging(spark, data_dir).customers)


def subscriber_movement(
    spark: SparkSession, data_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Reconcile each month's opening and closing base by current region and customer type."""
    return base_movements(Staging(spark, data_dir).customers, reporting_period(as_of))


def reporting_period(as_of: date) -> Period:
    """Return the period from the start of the calendar through ``as_of``."""
    return Period(CALENDAR_START, as_of)


def active_months(customers: DataFrame) -> DataFrame:
    """Return each customer's first and last active month. The deactivation date is exclusive."""
    return customers.select(
        "customer_id",
        month_start("activation_date").alias("first_month"),
        month_start(date_sub("deactivation_date", 1)).alias("last_month"),
    )


def active_subscribers(customers: DataFrame, period: Period) -> DataFrame:
    """Count ``active_subscribers`` for every month in the period."""
    counts = count_active_by_month(active_months(customers), period)
    months = period.months(customers.sparkSession)
    return months.join(counts, "month", "left").select(
        "month", zeroifnull("members").alias("active_subscribers")
    )


def activations(customers: DataFrame) -> DataFrame:
    """Count ``new_subscribers`` by month, region and type, including those who later churned."""
    month = month_start("activation_date").alias("month")
    return customers.groupBy(month, "region", "customer_type").agg(
        count("*").alias("new_subscribers")
    )


def base_movements(customers: DataFrame, period: Period) -> DataFrame:
    """Compute the monthly opening base, activations, deactivations and closing base.

    Customers whose deactivation date precedes their activation date are excluded.
    """
    valid_customers = customers.filter(
        col("activation_date") <= coalesce_end_date("deactivation_date")
    )
    month_ranges = valid_customers.withColumns(
        {
            "first_month": month_start("activation_date"),
            "last_month": month_start("deactivation_date"),
        }
    )
    active = col("members")
    activated = col("joiners")
    deactivated = col("leavers")
    return count_active_by_month(
        month_ranges, period, ["region", "customer_type"]
    ).select(
        "month",
        "region",
        "customer_type",
        (active - activated).alias("opening_base"),
        activated.alias("activated"),
        deactivated.alias("deactivated"),
        (active - deactivated).alias("closing_base"),
    )


def churn_by_month(customers: DataFrame, period: Period) -> DataFrame:
    """Compute each month's opening base, the number churned from it and the churn rate."""
    counts = count_active_by_month(_months_in_base(customers), period).drop("joiners")
    months = period.months(customers.sparkSession)
    return _with_churn_rate(months.join(counts, "month", "left").fillna(0))


def churn_by_holding(
    customers: DataFrame, holdings: DataFrame, period: Period
) -> DataFrame:
    """Compute churn by month and ``product_id`` without exploding ranges into customer-months.

    Every customer starts in the null-product group. Each holding then adds +1 to its product and
    -1 to the null-product group for the months it covers.
    """
    base_ranges = _months_in_base(customers)
    opening_holdings = to_month_end_ranges(holdings).select(
        "customer_id",
        col("product_id").alias("held"),
        next_month_start("first_month").alias("held_from"),
        next_month_start("last_month").alias("held_to"),
    )
    adjustments = base_ranges.join(opening_holdings, "customer_id").select(
        greatest("first_month", "held_from").alias("first_month"),
        least("last_month", "held_to").alias("last_month"),
        (col("last_month") <= col("held_to")).alias("ends_by_leaving"),
        explode_rows(
            {"product_id": col("held"), "sign": 1}, {"product_id": None, "sign": -1}
        ),
    )
    baseline = base_ranges.withColumns({"ends_by_leaving": lit(True), "sign": lit(1)})
    counts = count_active_by_month(
        union_by_name([baseline, adjustments]),
        period,
        ["product_id", "ends_by_leaving"],
        col("sign"),
    )
    totals = counts.groupBy("month", "product_id").agg(
        F.sum("members").alias("members"),
        F.sum(when(col("ends_by_leaving"), col("leavers")).otherwise(0)).alias(
            "leavers"
        ),
    )
    return _with_churn_rate(totals.filter(col("members") > 0))


def _months_in_base(customers: DataFrame) -> DataFrame:
    """Return each customer's month range in the opening base, through their deactivation month."""
    return customers.select(
        "customer_id",
        next_month_start("activation_date").alias("first_month"),
        month_start("deactivation_date").alias("last_month"),
    )


def _with_churn_rate(counts: DataFrame) -> DataFrame:
    renamed = counts.withColumnsRenamed(
        {"members": "opening_base", "leavers": "churned"}
    )
    return renamed.withColumn("churn_rate", safe_divide("churned", "opening_base"))
