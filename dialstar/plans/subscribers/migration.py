"""Historical product migrations and projections of the product mix."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    element_at,
    greatest,
    lead,
    least,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from dialstar.business import BUSINESS_DATE, CALENDAR_START
from dialstar.functions.amounts import safe_divide
from dialstar.functions.columns import explode_rows
from dialstar.functions.dates import previous_month_end, next_month_start, month_index
from dialstar.operators.ordering import with_previous_row
from dialstar.operators.periods import Period
from dialstar.operators.skew import broadcast_if_small
from dialstar.operators.stacking import union_by_name
from dialstar.operators.timelines import to_month_end_ranges
from dialstar.plans.staging.cleanse import Staging
from dialstar.plans.warehouse.dimensions import product_holdings
from dialstar.sources.scratch import materialize


def plan_migration_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count migrations between each pair of products, with the mean days before migrating."""
    staging = Staging(spark, data_dir)
    return count_product_migrations(staging.assignments, staging.products)


def plan_mix_projection(
    spark: SparkSession, data_dir: str, as_of: date = BUSINESS_DATE, months: int = 12
) -> DataFrame:
    """Project subscribers per product from the last month end, using monthly transition rates.

    Assumes the migration and churn rates observed since ``CALENDAR_START``, and no new customers.
    """
    staging = Staging(spark, data_dir)
    products = staging.products.select("product_id")
    assignments = staging.assignments.join(broadcast_if_small(products), "product_id")
    period = Period(CALENDAR_START, previous_month_end(as_of))
    return project_mix(
        transition_rates(product_holdings(assignments), products, period), months
    )


def count_product_migrations(assignments: DataFrame, products: DataFrame) -> DataFrame:
    """Count migrations: consecutive assignments of one customer to different known products."""
    fees = broadcast_if_small(products.select("product_id", "monthly_fee"))
    priced = assignments.drop("end_date").join(fees, "product_id")
    transitions = with_previous_row(
        priced, ["customer_id"], ["start_date", "cust_prod_id"], "before"
    )
    matrix = (
        transitions.filter(col("before.product_id") != col("product_id"))
        .groupBy(
            col("before.product_id").alias("from_product_id"),
            col("product_id").alias("to_product_id"),
        )
        .agg(
            count("*").alias("moves"),
            count_distinct("customer_id").alias("customers"),
            avg(datediff("start_date", "before.start_date")).alias("mean_days_before"),
            F.max(col("monthly_fee") - col("before.monthly_fee")).alias("fee_change"),
        )
    )
    total_outflow = F.sum("moves").over(Window.partitionBy("from_product_id"))
    return matrix.withColumn("share", safe_divide("moves", total_outflow))


def transition_rates(
    holdings: DataFrame, products: DataFrame, period: Period
) -> DataFrame:
    """Compute the share of each product's subscribers on ``next_product_id`` one month end later.

    Every product has a self-transition row, which also carries its ``holders`` at the period's
    end. A product with no observed transitions retains all its customers.
    """
    product = col("product_id")
    self_transitions = products.select(product, product.alias("next_product_id"))
    transitions = union_by_name(
        [_count_observed_transitions(holdings, period), self_transitions]
    )
    totals = transitions.groupBy(product, "next_product_id").agg(
        zeroifnull(F.sum("cases")).alias("cases"),
        zeroifnull(F.sum("holders")).alias("holders"),
    )
    rate = safe_divide("cases", F.sum("cases").over(Window.partitionBy(product)))
    rates = totals.withColumn("rate", coalesce(rate, lit(1.0)))
    return rates.filter(col("next_product_id").isNotNull()).drop("cases")


def project_mix(rates: DataFrame, months: int) -> DataFrame:
    """Apply the transition rates month by month, accumulating each product's values in ``path``."""
    rates = broadcast_if_small(materialize(rates))
    is_self_transition = col("product_id") == col("next_product_id")
    initial_path = array(col("holders").cast("double"))
    mix = rates.filter(is_self_transition).select(
        "product_id", initial_path.alias("path")
    )
    for _ in range(months):
        inflow = F.sum(element_at("path", -1) * col("rate"))
        mix = (
            mix.join(rates, "product_id")
            .groupBy(col("next_product_id"))
            .agg(array_append(F.max(when(is_self_transition, col("path"))), inflow))
            .toDF("product_id", "path")
        )
    monthly_values = posexplode("path").alias("months_ahead", "expected_customers")
    return mix.select("product_id", monthly_values)


def _count_observed_transitions(holdings: DataFrame, period: Period) -> DataFrame:
    """Count transitions between consecutive month ends without exploding holdings into months.

    A holding that spans n month ends contributes n - 1 self-transition ``cases``. Unless still
    active, it also contributes one transition to its successor, which is null if the customer
    churned.
    """
    first = col("first_month")
    last = col("last_month")
    product = col("product_id")
    month_ranges = (
        to_month_end_ranges(holdings)
        .withColumn("first_month", greatest(first, period.first_month))
        .withColumn("last_month", least(last, period.last_month))
        .filter(first <= last)
    )
    customer_window = Window.partitionBy("customer_id").orderBy(first)
    has_successor = lead(first).over(customer_window) == next_month_start(last)
    with_successor = month_ranges.withColumn(
        "successor", when(has_successor, lead(product).over(customer_window))
    )
    retained_months = month_index(last) - month_index(first)
    active_at_end = (last == period.last_month).cast("int")
    transitions = explode_rows(
        {
            "next_product_id": product,
            "cases": retained_months,
            "holders": active_at_end,
        },
        {"next_product_id": col("successor"), "cases": 1 - active_at_end, "holders": 0},
    )
    return with_successor.select(product, transitions)
