"""Control counts for verifying that the source was loaded as expected."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    row_number,
)

from dialstar.business import POSTPAID, PREPAID
from dialstar.operators.stacking import with_labels, union_by_name
from dialstar.plans.staging.cleanse import Staging
from dialstar.sources.schemas import SRC_CUSTOMER, STG_BILLING, STG_CDR


def source_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, active, postpaid and prepaid customers, plus invoices and usage records."""
    staging = Staging(spark, data_dir)
    conditions = {
        "Total Customers": lit(True),
        "Active Customers": col("deactivation_date").isNull(),
        "Postpaid Customers": col("customer_type") == POSTPAID,
        "Prepaid Customers": col("customer_type") == PREPAID,
    }
    count_exprs = [
        count_if(condition).alias(metric) for metric, condition in conditions.items()
    ]
    customer_counts = (
        staging.read(SRC_CUSTOMER)
        .agg(*count_exprs)
        .unpivot([], list(conditions), "metric", "value")
    )
    record_counts = [
        with_labels(
            staging.read(table).agg(count_distinct(table.id).alias("value")),
            metric=metric,
        )
        for metric, table in (
            ("Billing Records", STG_BILLING),
            ("CDR Records", STG_CDR),
        )
    ]
    return union_by_name([customer_counts, *record_counts])


def customer_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count source customers by type and region, and rank the segments by descending size."""
    customers = Staging(spark, data_dir).read(SRC_CUSTOMER)
    segments = customers.groupBy("customer_type", "region").agg(
        count("*").alias("customer_count"),
        count_if(col("deactivation_date").isNull()).alias("active_customers"),
    )
    # An unpartitioned window is safe here: there is only one row per type and region.
    rank_window = Window.orderBy(desc("customer_count"), "customer_type", "region")
    return segments.withColumn("position", row_number().over(rank_window))


def bills_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invoices per source customer, including customers with none."""
    staging = Staging(spark, data_dir)
    return count_bills(staging.read(SRC_CUSTOMER), staging.invoices)


def count_bills(customers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return each customer's id, name and ``number_of_bills``."""
    bill_counts = invoices.groupBy("customer_id").agg(
        count("*").alias("number_of_bills")
    )
    customer_names = customers.select("customer_id", "customer_name")
    return customer_names.join(bill_counts, "customer_id", "left").fillna(
        0, "number_of_bills"
    )
