"""Lists and profiles of individual customers."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    lit,
    max_by,
    struct,
    when,
)

from dialstar.business import BUSINESS_DATE
from dialstar.functions.amounts import INVOICE_TOTAL, REVENUE_TOTAL, total
from dialstar.functions.dates import day_of
from dialstar.functions.draws import portable_random_hash
from dialstar.functions.telecom import is_active_on
from dialstar.operators.ordering import top_n_rows
from dialstar.operators.skew import broadcast_if_small, lookup_join
from dialstar.plans.staging.cleanse import Staging


def active_customers(
    spark: SparkSession, data_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """List the customers who are active on ``as_of``, excluding those deactivated that day."""
    active = Staging(spark, data_dir).customers.filter(is_active_on(as_of))
    return active.select(
        "customer_id", "msisdn", "region", "customer_type", lit(as_of).alias("as_of")
    )


def sample_active_customers(
    spark: SparkSession,
    data_dir: str,
    as_of: date = BUSINESS_DATE,
    size: int = 50,
    seed: int = 42,
) -> DataFrame:
    """Return a random sample of active customers that is reproducible from the seed."""
    active = Staging(spark, data_dir).customers.filter(is_active_on(as_of))
    hashed = active.select(
        "customer_id", portable_random_hash(seed, "sample", "customer_id").alias("draw")
    )
    return top_n_rows(hashed, ["draw", "customer_id"], size).select(
        "position", "customer_id"
    )


def dormant_subscribers(
    spark: SparkSession,
    data_dir: str,
    as_of: date = BUSINESS_DATE,
    quiet_days: int = 30,
) -> DataFrame:
    """Find active subscribers with no usage for ``quiet_days``, an early sign of churn."""
    staging = Staging(spark, data_dir)
    return find_dormant(staging.customers, staging.usage, as_of, quiet_days)


def subscription_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """List assignments with customer and product details, dropping those missing either match."""
    staging = Staging(spark, data_dir)
    return enrich_assignments(staging.assignments, staging.customers, staging.products)


def customer_360(
    spark: SparkSession, data_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Build one profile per customer: details, current product, invoices and usage."""
    staging = Staging(spark, data_dir)
    return build_profiles(
        staging.customers, staging.assignments, staging.invoices, staging.usage, as_of
    )


def find_dormant(
    customers: DataFrame, usage: DataFrame, as_of: date, quiet_days: int
) -> DataFrame:
    """Find active customers who activated before the lookback period and have no usage in it.

    Usage after ``as_of`` is ignored.
    """
    cutoff_date = as_of - timedelta(days=quiet_days)
    usage_day = day_of("usage_start")
    last_day = col("last_usage_date")
    last_usage = (
        usage.filter(usage_day <= as_of)
        .groupBy("customer_id")
        .agg(F.max(usage_day).alias("last_usage_date"))
    )
    eligible = customers.filter(
        is_active_on(as_of) & (col("activation_date") < cutoff_date)
    )
    return (
        eligible.join(last_usage, "customer_id", "left")
        .filter(last_day.isNull() | (last_day < cutoff_date))
        .select(
            "customer_id", last_day, datediff(lit(as_of), last_day).alias("idle_days")
        )
    )


def enrich_assignments(
    assignments: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Join assignments to the current attributes of their customer and product."""
    with_customers = lookup_join(
        assignments, customers, ["customer_id"], ["cust_prod_id"]
    )
    return with_customers.join(broadcast_if_small(products), "product_id").select(
        "cust_prod_id",
        "customer_id",
        "customer_name",
        "region",
        "customer_type",
        "product_id",
        "product_code",
        "product_type",
        "monthly_fee",
        "start_date",
        "end_date",
    )


def build_profiles(
    customers: DataFrame,
    assignments: DataFrame,
    invoices: DataFrame,
    usage: DataFrame,
    as_of: date,
) -> DataFrame:
    """Build customer profiles, aggregating each table to one row per customer before joining."""
    recency = when(col("end_date").isNull(), struct("start_date", "cust_prod_id"))
    products = assignments.groupBy("customer_id").agg(
        max_by("product_id", recency).alias("current_product_id"),
        count("*").alias("assignments"),
    )
    billing = invoices.groupBy("customer_id").agg(
        count("*").alias("invoices"),
        total("total_charge", INVOICE_TOTAL).alias("billed"),
        total("amount_paid", INVOICE_TOTAL).alias("paid"),
    )
    profiles = customers.select(
        "customer_id", "region", "customer_type", is_active_on(as_of).alias("is_active")
    )
    for summary in (products, billing, _usage_summary(usage)):
        profiles = profiles.join(summary, "customer_id", "left")
    return profiles.fillna(
        0, [name for name in profiles.columns if name != "current_product_id"]
    )


def _usage_summary(usage: DataFrame) -> DataFrame:
    # Pre-aggregate by day, because Spark triples the input rows to compute two distinct counts.
    daily = usage.groupBy(
        "customer_id", "service_id", day_of("usage_start").alias("day")
    ).agg(
        count("*").alias("records"),
        F.sum("charge").alias("charge"),
        F.max("usage_start").alias("last_usage"),
    )
    return daily.groupBy("customer_id").agg(
        F.sum("records").alias("usage_records"),
        total("charge", REVENUE_TOTAL).alias("usage_charge"),
        count_distinct("service_id").alias("services_used"),
        count_distinct("day").alias("usage_days"),
        F.max("last_usage").alias("last_usage"),
    )
