"""Voice and data usage KPIs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, when

from dialstar.business import BUSINESS_DATE, MEGABYTES, MINUTES
from dialstar.functions.amounts import QUANTITY_TOTAL, REVENUE_TOTAL, safe_divide, total
from dialstar.functions.dates import month_start
from dialstar.functions.telecom import is_roaming
from dialstar.plans.kpis.subscriber_base import active_subscribers, reporting_period
from dialstar.plans.staging.cleanse import Staging
from dialstar.plans.warehouse.star import open_star


def minutes_of_use(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = BUSINESS_DATE,
) -> DataFrame:
    """Report monthly voice minutes per active subscriber, listing roaming minutes separately."""
    staging = Staging(spark, data_dir)
    subscribers = active_subscribers(staging.customers, reporting_period(as_of))
    return monthly_minutes(open_star(staging, warehouse_dir).usage, subscribers)


def data_usage(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = BUSINESS_DATE,
) -> DataFrame:
    """Report monthly data volume, including roaming, in total and per active subscriber."""
    staging = Staging(spark, data_dir)
    subscribers = active_subscribers(staging.customers, reporting_period(as_of))
    return monthly_megabytes(open_star(staging, warehouse_dir).usage, subscribers)


def usage_by_service(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report users, volume, charges and effective unit price by month, service and region."""
    usage = open_star(Staging(spark, data_dir), warehouse_dir).usage
    service_cols = ["service_id", "service_name", "unit_of_measure"]
    return usage.groupBy(
        month_start("usage_date").alias("month"), *service_cols, "region"
    ).agg(
        count_distinct("customer_id").alias("users"),
        total("total_quantity", QUANTITY_TOTAL).alias("quantity"),
        total("total_revenue", REVENUE_TOTAL).alias("charges"),
        safe_divide(F.sum("total_revenue"), F.sum("total_quantity")).alias(
            "charge_per_unit"
        ),
    )


def monthly_minutes(usage: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Sum recorded minutes (not call durations) for each month in ``subscribers``."""
    minutes = col("total_quantity")
    voice_records = usage.filter(col("unit_of_measure") == MINUTES)
    monthly = voice_records.groupBy(month_start("usage_date").alias("month")).agg(
        total(when(~is_roaming(), minutes), QUANTITY_TOTAL).alias("voice_minutes"),
        total(when(is_roaming(), minutes), QUANTITY_TOTAL).alias("roaming_minutes"),
    )
    return _with_per_subscriber_ratio(
        monthly, subscribers, "voice_minutes", "minutes_per_subscriber"
    )


def monthly_megabytes(usage: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Sum megabytes and count distinct data users for each month in ``subscribers``."""
    data_records = usage.filter(col("unit_of_measure") == MEGABYTES)
    monthly = data_records.groupBy(month_start("usage_date").alias("month")).agg(
        total("total_quantity", QUANTITY_TOTAL).alias("megabytes"),
        count_distinct("customer_id").alias("data_users"),
    )
    return _with_per_subscriber_ratio(
        monthly, subscribers, "megabytes", "megabytes_per_subscriber"
    )


def _with_per_subscriber_ratio(
    monthly: DataFrame, subscribers: DataFrame, amount_col: str, output_col: str
) -> DataFrame:
    all_months = monthly.join(subscribers, "month", "right").fillna(0)
    return all_months.withColumn(
        output_col, safe_divide(amount_col, "active_subscribers")
    )
