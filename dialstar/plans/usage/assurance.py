"""Revenue assurance checks for incorrectly charged or anomalous usage."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_date

from dialstar.functions.amounts import REVENUE_TOTAL, safe_divide, total
from dialstar.functions.columns import first_matching_label
from dialstar.functions.dates import day_of
from dialstar.operators.duplicates import find_duplicate_rows
from dialstar.plans.staging.cleanse import Staging

# Deduplication key: records matching on these columns are one event, regardless of id or charge.
EVENT_COLUMNS = ("customer_id", "service_id", "usage_start", "usage_end", "quantity")


def usage_outside_active_life(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate usage from unknown customers, before activation or after deactivation."""
    staging = Staging(spark, data_dir)
    return find_invalid_customer_usage(staging.usage, staging.customers)


def double_charged_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records that duplicate an event already recorded under a lower id."""
    return find_duplicate_events(Staging(spark, data_dir).usage)


def usage_spikes(
    spark: SparkSession,
    data_dir: str,
    factor: int = 5,
    lookback_days: int = 28,
    min_baseline_days: int = 5,
) -> DataFrame:
    """Flag days when a customer's charges are at least ``factor`` times their recent daily mean."""
    return find_usage_spikes(
        Staging(spark, data_dir).usage, factor, lookback_days, min_baseline_days
    )


def find_invalid_customer_usage(usage: DataFrame, customers: DataFrame) -> DataFrame:
    """Summarize invalid usage per customer and ``reason``, aggregating by day before the join."""
    daily = usage.groupBy("customer_id", day_of("usage_start").alias("day")).agg(
        count("*").alias("records"),
        F.sum("charge").alias("charge"),
        F.min("usage_start").alias("first_usage"),
        F.max("usage_start").alias("last_usage"),
    )
    reason = first_matching_label(
        unknown_customer=col("activation_date").isNull(),
        before_activation=col("day") < col("activation_date"),
        after_deactivation=col("day") >= col("deactivation_date"),
    )
    return (
        daily.join(customers, "customer_id", "left")
        .withColumn("reason", reason)
        .filter(col("reason").isNotNull())
        .groupBy("customer_id", "reason")
        .agg(
            F.sum("records").alias("records"),
            total("charge", REVENUE_TOTAL).alias("charge"),
            F.min("first_usage").alias("first_usage"),
            F.max("last_usage").alias("last_usage"),
        )
    )


def find_duplicate_events(usage: DataFrame) -> DataFrame:
    """Return duplicate records, with the id of each event's first record as ``original_cdr_id``."""
    duplicates = find_duplicate_rows(usage, EVENT_COLUMNS, "cdr_id", "original_cdr_id")
    return duplicates.select("cdr_id", "original_cdr_id", "customer_id", "charge")


def find_usage_spikes(
    usage: DataFrame, factor: int, lookback_days: int, min_baseline_days: int
) -> DataFrame:
    """Find spikes against a customer's mean over prior days with usage in the lookback window."""
    daily = usage.groupBy("customer_id", day_of("usage_start").alias("usage_date")).agg(
        total("charge", REVENUE_TOTAL).alias("day_charge")
    )
    customer_window = Window.partitionBy("customer_id").orderBy(unix_date("usage_date"))
    lookback_window = customer_window.rangeBetween(-lookback_days, -1)
    with_baseline = daily.withColumns(
        {
            "baseline_days": count("*").over(lookback_window).cast("int"),
            "baseline_total": F.sum("day_charge")
            .over(lookback_window)
            .cast(REVENUE_TOTAL),
        }
    )
    days = col("baseline_days")
    baseline = col("baseline_total")
    # Cross-multiply, because dividing could miss a charge that is exactly on the threshold.
    is_spike = (baseline > 0) & (col("day_charge") * days >= baseline * factor)
    spikes = with_baseline.filter((days >= min_baseline_days) & is_spike)
    return spikes.withColumn("baseline_mean", safe_divide(baseline, days)).drop(
        "baseline_total"
    )
