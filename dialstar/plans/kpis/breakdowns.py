"""KPI breakdowns by customer segment and by calendar day."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    greatest,
    least,
    row_number,
    when,
    zeroifnull,
)

from dialstar.business import BUSINESS_DATE
from dialstar.functions.amounts import INVOICE_TOTAL, REVENUE_TOTAL, safe_divide, total
from dialstar.operators.periods import Period, count_active_by_month
from dialstar.operators.stacking import union_by_name
from dialstar.operators.timelines import VALID_FROM, to_month_end_ranges
from dialstar.plans.kpis.revenue import revenue_facts, revenue_sums
from dialstar.plans.kpis.subscriber_base import active_months, reporting_period
from dialstar.plans.staging.cleanse import Staging
from dialstar.plans.warehouse.dimensions import version_timeline
from dialstar.plans.warehouse.star import open_star

_SEGMENT_COLUMNS = ["region", "customer_type"]


def arpu_by_segment(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = BUSINESS_DATE,
) -> DataFrame:
    """Compute monthly ARPU by point-in-time region and customer type.

    Revenue is attributed to the segment in which it was earned, and subscribers to their segment
    at month end. Both sum to the totals for the whole subscriber base.
    """
    staging = Staging(spark, data_dir)
    period = reporting_period(as_of)
    star = open_star(staging, warehouse_dir)
    in_period = col("month").between(period.first_month, period.last_month)
    subscribers = subscribers_by_segment(staging.customers, star.versions, period)
    return (
        union_by_name([revenue_facts(star).filter(in_period), subscribers])
        .groupBy("month", *_SEGMENT_COLUMNS)
        .agg(*revenue_sums(), zeroifnull(F.sum("members")).alias("active_subscribers"))
        .withColumn("arpu", safe_divide("revenue", "active_subscribers"))
    )


def calendar_activity(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the full date dimension enriched with daily invoice and usage totals."""
    star = open_star(Staging(spark, data_dir), warehouse_dir)
    billing = star.billing.groupBy("date_sk").agg(
        count("*").alias("invoices"),
        total("total_charge", INVOICE_TOTAL).alias("billed"),
    )
    usage = star.usage.groupBy("date_sk").agg(
        count_distinct("customer_id").alias("users"),
        total("total_revenue", REVENUE_TOTAL).alias("usage_charges"),
    )
    return (
        star.calendar.join(billing, "date_sk", "left")
        .join(usage, "date_sk", "left")
        .fillna(0)
    )


def subscribers_by_segment(
    customers: DataFrame, versions: DataFrame, period: Period
) -> DataFrame:
    """Count active subscribers per segment as ``members``, using the version valid at month end.

    A customer's first version is backdated to cover any earlier months added by a corrected
    activation date.
    """
    is_first_version = (
        row_number().over(Window.partitionBy("customer_id").orderBy(VALID_FROM)) == 1
    )
    effective_from = when(is_first_version, period.first).otherwise(col(VALID_FROM))
    version_ranges = to_month_end_ranges(
        version_timeline(versions).withColumn(VALID_FROM, effective_from)
    )
    version_ranges = version_ranges.withColumnsRenamed(
        {"first_month": "from_month", "last_month": "to_month"}
    )
    joined_ranges = active_months(customers).join(version_ranges, "customer_id")
    intersected_ranges = joined_ranges.select(
        *_SEGMENT_COLUMNS,
        greatest("first_month", "from_month").alias("first_month"),
        least("last_month", "to_month").alias("last_month"),
    )
    return count_active_by_month(intersected_ranges, period, _SEGMENT_COLUMNS).select(
        "month", *_SEGMENT_COLUMNS, "members"
    )
