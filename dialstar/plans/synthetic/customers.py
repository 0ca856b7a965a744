"""Synthetic customers and their product assignments."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    date_add,
    date_sub,
    format_string,
    greatest,
    least,
    lit,
    when,
)

from dialstar.business import BUSINESS_DATE, CALENDAR_START, POSTPAID, PREPAID
from dialstar.functions.columns import explode_rows
from dialstar.functions.dates import start_of_day
from dialstar.functions.draws import DEFAULT_SEED, SeededRandom
from dialstar.operators.ordering import number_rows
from dialstar.operators.skew import broadcast_if_small
from dialstar.plans.staging.cleanse import Staging
from dialstar.sources.schemas import SRC_CUSTOMER, SRC_CUSTOMER_PRODUCT
from dialstar.sources.store import Store

# Customer distributions (weights out of 10), and formats for names and phone numbers.
REGION_WEIGHTS = {"Dar": 1, "Kordo": 1, "Zirah": 1, "Ssala": 1, "Redea": 1, "Khara": 5}
CUSTOMER_TYPE_WEIGHTS = {PREPAID: 7, POSTPAID: 3}
CHURN_WEIGHTS = {True: 1, False: 9}
CHURN_WINDOW_DAYS = 100
NAME_FORMAT = "Customer_%05d"
MSISDN_FORMAT = "942%09d"

_IDS_PER_TASK = 5_000_000
_MSISDN_MODULUS = 10**9
# Coprime with _MSISDN_MODULUS, so every customer id maps to a unique phone number.
_MSISDN_STEP = 618_033_989


def generate_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    size: int | None = None,
    as_of: date = BUSINESS_DATE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write ``size`` synthetic customers, defaulting to the row count of the real source."""
    if size is None:
        size = Staging(spark, data_dir).read(SRC_CUSTOMER).count()
    customers = synthetic_customers(spark, size, as_of, seed)
    return (
        Store(spark, output_dir)
        .publish(SRC_CUSTOMER.name, customers)
        .drop("last_updated")
    )


def generate_subscriptions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write one assignment per customer: a random product of their type for their active period."""
    staging = Staging(spark, data_dir)
    assignments = synthetic_assignments(
        staging.read(SRC_CUSTOMER), staging.products, seed
    )
    stored = Store(spark, output_dir).publish(SRC_CUSTOMER_PRODUCT.name, assignments)
    return stored.select(
        "customer_id", "cust_prod_id", "product_id", "start_date", "end_date"
    )


def consecutive_ids(spark: SparkSession, size: int, id_col: str) -> DataFrame:
    """Generate ids 1 to ``size``, scaling the partition count to keep tasks short."""
    num_partitions = max(spark.sparkContext.defaultParallelism, size // _IDS_PER_TASK)
    return spark.range(1, size + 1, numPartitions=num_partitions).toDF(id_col)


def synthetic_customers(
    spark: SparkSession, size: int, as_of: date, seed: int
) -> DataFrame:
    """Generate customers 1 to ``size`` with unique phone numbers.

    Activation dates are uniformly distributed from ``CALENDAR_START`` to the day before ``as_of``.
    """
    if not 0 <= size <= _MSISDN_MODULUS:
        raise ValueError(
            f"There are phone numbers for 0 to {_MSISDN_MODULUS} customers, not {size}."
        )
    if as_of <= CALENDAR_START:
        raise ValueError(f"The as-of date must be after {CALENDAR_START}.")
    rng = SeededRandom(seed, "customer_id")
    customer_id = col("customer_id")
    max_date = lit(as_of - timedelta(days=1))
    activation_date = rng.day("activation", lit(CALENDAR_START), max_date)
    min_churn_date = greatest(
        activation_date, lit(as_of - timedelta(days=CHURN_WINDOW_DAYS))
    )
    churn_date = when(
        rng.weighted("left", CHURN_WEIGHTS),
        rng.day("leaving", min_churn_date, max_date),
    )
    msisdn_suffix = (
        (customer_id + seed % _MSISDN_MODULUS) * _MSISDN_STEP % _MSISDN_MODULUS
    )
    return consecutive_ids(spark, size, "customer_id").select(
        customer_id,
        format_string(NAME_FORMAT, customer_id).alias("customer_name"),
        format_string(MSISDN_FORMAT, msisdn_suffix).alias("msisdn"),
        rng.weighted("region", REGION_WEIGHTS).alias("region"),
        rng.weighted("type", CUSTOMER_TYPE_WEIGHTS).alias("customer_type"),
        activation_date.alias("activation_date"),
        churn_date.alias("deactivation_date"),
        start_of_day(as_of).alias("last_updated"),
    )


def synthetic_assignments(
    customers: DataFrame,
    products: DataFrame,
    seed: int,
    switch_day: Column | None = None,
) -> DataFrame:
    """Generate assignments covering each customer's active period, skipping types with no products.

    Customers with a non-null ``switch_day`` start a second assignment on that day.
    """
    products_by_type = products.groupBy(col("product_type").alias("customer_type")).agg(
        array_sort(collect_list("product_id")).alias("offers")
    )
    switch_date = lit(switch_day).cast("date")
    first_end_date = coalesce(date_sub(switch_date, 1), "deactivation_date")
    intervals = explode_rows(
        {"start_date": col("activation_date"), "end_date": first_end_date},
        {"start_date": switch_date, "end_date": col("deactivation_date")},
    )
    key_cols = ["customer_id", "start_date"]
    assignments = (
        customers.join(broadcast_if_small(products_by_type), "customer_type")
        .select("customer_id", "offers", "last_updated", intervals)
        .filter(col("start_date").isNotNull())
        .withColumn(
            "product_id", SeededRandom(seed, *key_cols).element("product", "offers")
        )
        .drop("offers")
    )
    return SRC_CUSTOMER_PRODUCT.conform(
        number_rows(assignments, key_cols, "cust_prod_id")
    )


def random_switch_day(percent: int, as_of: date, seed: int) -> Column:
    """Return a random switch date for about ``percent`` percent of customers, otherwise null.

    The date falls after activation, and no later than deactivation or ``as_of``.
    """
    rng = SeededRandom(seed, "customer_id")
    min_date = date_add("activation_date", 1)
    max_date = least("deactivation_date", lit(as_of))
    should_switch = (rng.integer("switches", 1, 100) <= percent) & (
        min_date <= max_date
    )
    return when(
        should_switch, rng.day("switch", min_date, greatest(min_date, max_date))
    )
