"""Quality checks for product assignments, which determine each invoice's product attribution."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, when, zeroifnull

from dialstar.business import BUSINESS_DATE, POSTPAID
from dialstar.functions.columns import first_matching_label
from dialstar.functions.dates import coalesce_end_date
from dialstar.functions.telecom import is_active_on
from dialstar.operators.skew import broadcast_if_small, lookup_join
from dialstar.operators.stacking import union_by_name
from dialstar.operators.timelines import snapshot_as_of
from dialstar.plans.quality.source_counts import count_bills
from dialstar.plans.staging.cleanse import Staging
from dialstar.plans.warehouse.dimensions import product_holdings
from dialstar.sources.schemas import SRC_CUSTOMER


def check_assignment_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find assignments with reversed dates, or an overlap with or gap after an earlier one."""
    return find_interval_issues(Staging(spark, data_dir).assignments)


def postpaid_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every postpaid source customer with each current product and their invoice count.

    ``status`` is 'no_product' if the customer cannot be billed, or 'no_bills' if never invoiced.
    """
    staging = Staging(spark, data_dir)
    postpaid_df = staging.read(SRC_CUSTOMER).filter(col("customer_type") == POSTPAID)
    return assignment_coverage(
        postpaid_df, staging.assignments, staging.products, staging.invoices
    )


def product_type_mismatches(
    spark: SparkSession, data_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """List active customers whose product type differs from their customer type.

    Revenue is based on customer type while invoicing is based on product type, so a mismatch
    causes usage to be either double-counted or missed.
    """
    staging = Staging(spark, data_dir)
    return (
        staging.customers.filter(is_active_on(as_of))
        .join(
            snapshot_as_of(product_holdings(staging.assignments), as_of), "customer_id"
        )
        .join(broadcast_if_small(staging.products), "product_id")
        .filter(~col("customer_type").eqNullSafe(col("product_type")))
        .select(
            "customer_id", "customer_type", "cust_prod_id", "product_id", "product_type"
        )
    )


def find_interval_issues(assignments: DataFrame) -> DataFrame:
    """Check each assignment against the latest end date of the customer's earlier assignments.

    When several assignments share a start date, all but the first are overlaps. Only the first
    needs comparing, so the window holds at most one row per customer and day.
    """
    is_reversed = col("start_date") > coalesce_end_date("end_date")
    daily_starts = (
        assignments.filter(~is_reversed)
        .groupBy("customer_id", "start_date")
        .agg(
            F.min("cust_prod_id").alias("cust_prod_id"),
            F.max(coalesce_end_date("end_date")).alias("end"),
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy("start_date")
    max_prior_end = F.max("end").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps_df = daily_starts.select(
        "cust_prod_id",
        zeroifnull(datediff("start_date", max_prior_end) - 1).alias("days_between"),
    )
    days_between = col("days_between")
    issue_type = first_matching_label(
        reversed=is_reversed,
        overlap=days_between.isNull() | (days_between < 0),
        gap=days_between > 0,
    )
    classified_df = assignments.join(gaps_df, "cust_prod_id", "left").select(
        "cust_prod_id",
        "customer_id",
        issue_type.alias("problem"),
        when(days_between > 0, days_between).alias("gap_days"),
    )
    return classified_df.filter(col("problem").isNotNull())


def assignment_coverage(
    customers: DataFrame,
    assignments: DataFrame,
    products: DataFrame,
    invoices: DataFrame,
) -> DataFrame:
    """Return one row per customer and open assignment, or a single row for a customer with none."""
    product_codes = broadcast_if_small(products.select("product_id", "product_code"))
    open_assignments = assignments.filter(col("end_date").isNull()).join(
        product_codes, "product_id", "left"
    )
    bill_counts = count_bills(customers, invoices)
    matched_df = lookup_join(
        open_assignments, bill_counts, ["customer_id"], ["cust_prod_id"]
    )
    unmatched_df = bill_counts.join(
        open_assignments.select("customer_id").distinct(), "customer_id", "left_anti"
    )
    status = first_matching_label(
        no_product=col("product_code").isNull(),
        no_bills=col("number_of_bills") == 0,
        otherwise="ok",
    )
    return union_by_name([matched_df, unmatched_df]).select(
        "customer_id",
        "cust_prod_id",
        "customer_name",
        "product_code",
        "number_of_bills",
        status.alias("status"),
    )
