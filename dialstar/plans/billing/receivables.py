"""Accounts receivable: aging, running balances and collection performance."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, lit, percentile, when

from dialstar.business import BUSINESS_DATE
from dialstar.functions.amounts import INVOICE_TOTAL, safe_divide, total
from dialstar.functions.dates import month_start
from dialstar.operators.ordering import with_running_aggregates
from dialstar.plans.staging.cleanse import Staging
from dialstar.plans.warehouse.star import StagedStar


def receivables_aging(
    spark: SparkSession, data_dir: str, as_of: date = BUSINESS_DATE
) -> DataFrame:
    """Split each customer's receivables into aging buckets: 0-30, 31-60, 61-90 and over 90 days."""
    return age_receivables(Staging(spark, data_dir).invoices, as_of)


def customer_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's running balance and unpaid streak after every invoice."""
    return account_statements(Staging(spark, data_dir).invoices)


def collection_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the collection rate and days to pay for loadable invoices, by month and product."""
    return summarize_collections(StagedStar(Staging(spark, data_dir)).billing)


def age_receivables(invoices: DataFrame, as_of: date) -> DataFrame:
    """Sum each customer's open invoices by aging bucket. Overpayments offset no other invoice."""
    outstanding = col("total_charge") - col("amount_paid")
    age_days = datediff(lit(as_of), "invoice_issued_date")
    aging_buckets = {
        "owed_0_30": age_days <= 30,
        "owed_31_60": age_days.between(31, 60),
        "owed_61_90": age_days.between(61, 90),
        "owed_over_90": age_days > 90,
    }
    open_invoices = invoices.filter((age_days >= 0) & (outstanding > 0))
    return open_invoices.groupBy("customer_id").agg(
        count("*").alias("open_invoices"),
        F.min("invoice_issued_date").alias("oldest_issue_date"),
        *(
            total(when(condition, outstanding), INVOICE_TOTAL).alias(bucket)
            for bucket, condition in aging_buckets.items()
        ),
        total(outstanding, INVOICE_TOTAL).alias("owed_total"),
    )


def account_statements(invoices: DataFrame) -> DataFrame:
    """Compute each customer's running balance in order of invoice issue date.

    ``unpaid_streak`` is the number of consecutive open invoices since the last settled one.
    """
    id_cols = ["billing_id", "customer_id", "invoice_issued_date"]
    statement_lines = invoices.select(
        *id_cols, (col("total_charge") - col("amount_paid")).alias("open_amount")
    )
    open_amount = col("open_amount")
    position = col("position")
    running_totals = with_running_aggregates(
        statement_lines,
        group_by=["customer_id"],
        order_by=["invoice_issued_date", "billing_id"],
        sums={"balance": open_amount, "invoices_so_far": lit(1)},
        maxima={"last_settled": when(open_amount <= 0, position)},
    )
    return running_totals.select(
        *id_cols,
        open_amount.cast(INVOICE_TOTAL),
        col("balance").cast(INVOICE_TOTAL),
        coalesce(position - col("last_settled"), "invoices_so_far").alias(
            "unpaid_streak"
        ),
    )


def summarize_collections(invoices: DataFrame) -> DataFrame:
    """Compute counts, totals and the exact median days to pay per issue month and ``product_id``.

    The median is computed from a histogram of whole days to avoid collecting a group's invoices.
    """
    days_to_pay = when(
        col("amount_paid") > 0, datediff("payment_date", "invoice_issued_date")
    )
    month = month_start("invoice_issued_date").alias("month")
    histogram = invoices.groupBy(
        month, "product_id", "payment_status", days_to_pay.alias("days")
    ).agg(
        count("*").alias("invoices"),
        F.sum("total_charge").alias("billed"),
        F.sum("amount_paid").alias("collected"),
    )
    status_counts = [
        F.sum(
            when(col("payment_status") == status, col("invoices")).otherwise(0)
        ).alias(f"{status.lower()}_invoices")
        for status in ("Paid", "Partial", "Unpaid")
    ]
    return histogram.groupBy("month", "product_id").agg(
        *status_counts,
        total("billed", INVOICE_TOTAL).alias("billed"),
        total("collected", INVOICE_TOTAL).alias("collected"),
        safe_divide(F.sum("collected"), F.sum("billed")).alias("collection_rate"),
        percentile("days", 0.5, col("invoices")).alias("median_days_to_pay"),
    )
