"""Revenue assurance checks for invoice completeness and accuracy.

Expected and actual billing are reconciled only as aggregates per customer and month, so a
customer with a very large number of invoices cannot cause skew.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from dialstar.business import BUSINESS_DATE, POSTPAID
from dialstar.functions.amounts import INVOICE_TOTAL, REVENUE_TOTAL, total
from dialstar.functions.columns import ColumnLike, first_matching_label
from dialstar.functions.dates import previous_month_end, month_start
from dialstar.operators.sizing import estimate_num_partitions
from dialstar.operators.stacking import union_by_name
from dialstar.plans.billing.invoicing import monthly_usage_charges
from dialstar.plans.billing.periods import (
    MAX_BILLED_MONTHS,
    expand_periods,
    postpaid_assignments,
)
from dialstar.plans.staging.cleanse import Staging
from dialstar.plans.warehouse.star import open_star

# Nearly every invoice forms its own group, whose aggregation state is far larger than the stored row.
_INVOICE_GROWTH = 4


def billing_completeness(
    spark: SparkSession,
    data_dir: str,
    as_of: date = BUSINESS_DATE,
    max_months: int = MAX_BILLED_MONTHS,
) -> DataFrame:
    """Find customer-months whose invoices are 'missing', 'unexpected' or 'surplus'."""
    staging = Staging(spark, data_dir)
    postpaid = postpaid_assignments(staging.assignments, staging.products)
    periods = expand_periods(postpaid, as_of, max_months)
    return find_invoice_count_mismatches(
        periods.filter(col("invoice_issued_date") <= as_of), staging.invoices
    )


def invoice_amount_audit(
    spark: SparkSession,
    data_dir: str,
    as_of: date = BUSINESS_DATE,
    max_months: int = MAX_BILLED_MONTHS,
) -> DataFrame:
    """Find months in which a customer's invoices differ from the fees plus recorded usage."""
    staging = Staging(spark, data_dir)
    postpaid = postpaid_assignments(staging.assignments, staging.products)
    periods = expand_periods(postpaid, as_of, max_months)
    return find_misbilled_months(periods, staging.invoices, staging.usage)


def unbilled_usage(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = BUSINESS_DATE,
) -> DataFrame:
    """Find complete months in which a postpaid customer incurred charges but was not invoiced."""
    staging = Staging(spark, data_dir)
    usage = open_star(staging, warehouse_dir).usage
    is_billable = (col("customer_type") == POSTPAID) & (
        col("usage_date") <= previous_month_end(as_of)
    )
    return find_uninvoiced_months(usage.filter(is_billable), staging.invoices)


def find_invoice_count_mismatches(
    due_periods: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Return the customer-months whose invoice count differs from the number of periods due."""
    entries = union_by_name(
        [
            _entries(due_periods, lit(True).alias("due")),
            _invoice_entries(invoices, lit(False).alias("due")),
        ]
    )
    counts = entries.groupBy("customer_id", "month").agg(
        count_if("due").alias("expected_invoices"),
        count_if(~col("due")).alias("actual_invoices"),
    )
    expected = col("expected_invoices")
    actual = col("actual_invoices")
    finding = first_matching_label(
        missing=actual < expected, unexpected=expected == 0, otherwise="surplus"
    )
    return counts.filter(expected != actual).withColumn("finding", finding)


def find_misbilled_months(
    periods: DataFrame, invoices: DataFrame, usage: DataFrame
) -> DataFrame:
    """Return the customer-months whose invoiced amount differs from fees plus usage.

    Only months with both invoices and usage are checked. A negative difference is underbilling.
    """
    entries = union_by_name(
        [
            _invoice_entries(invoices, "total_charge"),
            _entries(periods, "monthly_fee"),
            _entries(monthly_usage_charges(usage), "usage_charge"),
        ]
    )
    monthly_totals = entries.groupBy("customer_id", "month").agg(
        F.sum("total_charge").cast(INVOICE_TOTAL).alias("invoiced"),
        total("monthly_fee", INVOICE_TOTAL).alias("fees"),
        F.sum("usage_charge").cast(INVOICE_TOTAL).alias("usage_charge"),
    )
    # The difference is null for months with no invoice or no usage, so the filter drops them.
    difference = (col("invoiced") - col("fees") - col("usage_charge")).cast(
        INVOICE_TOTAL
    )
    return monthly_totals.withColumn("difference", difference).filter(
        col("difference") != 0
    )


def find_uninvoiced_months(daily_usage: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return the customer-months with a positive ``unbilled_charge`` and no matching invoice."""
    charges = daily_usage.groupBy(
        "customer_id", month_start("usage_date").alias("month")
    ).agg(total("total_revenue", REVENUE_TOTAL).alias("unbilled_charge"))
    uninvoiced = charges.join(
        _entries(invoices).distinct(), ["customer_id", "month"], "left_anti"
    )
    return uninvoiced.filter(col("unbilled_charge") > 0)


def _entries(df: DataFrame, *value_cols: ColumnLike) -> DataFrame:
    return df.select(
        "customer_id", month_start("billing_period_start").alias("month"), *value_cols
    )


def _invoice_entries(invoices: DataFrame, value_col: ColumnLike) -> DataFrame:
    """Select the invoice entries, repartitioning if needed to limit aggregation state per task."""
    entries = _entries(invoices, value_col)
    num_partitions = estimate_num_partitions(invoices, _INVOICE_GROWTH)
    return entries.repartition(num_partitions) if num_partitions > 1 else entries
