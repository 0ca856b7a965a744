"""Peak traffic metrics for network capacity planning."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, hour, max_by, when

from dialstar.functions.amounts import safe_divide
from dialstar.functions.columns import explode_rows
from dialstar.functions.dates import time_bucket, day_of
from dialstar.operators.timelines import point_in_time_join
from dialstar.plans.staging.cleanse import Staging
from dialstar.plans.warehouse.dimensions import customer_versions, version_timeline
from dialstar.sources.schemas import STG_CUSTOMER

_SLOT_MINUTES = 5
_SLOTS_PER_DAY = 24 * 60 // _SLOT_MINUTES


def busy_hour_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each region's daily busy hour, with record and customer counts and traffic share."""
    staging = Staging(spark, data_dir)
    return busiest_hours(staging.usage, customer_versions(staging.read(STG_CUSTOMER)))


def peak_concurrent_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find peak concurrent calls or connections and the time of the peak, per service and day."""
    return concurrency_peaks(Staging(spark, data_dir).usage)


def busiest_hours(usage: DataFrame, versions: DataFrame) -> DataFrame:
    """Find daily busy hours by customer region as of that day. Ties go to the earlier hour."""
    customer_hours = usage.groupBy(
        "customer_id",
        day_of("usage_start").alias("usage_date"),
        hour("usage_start").alias("hour"),
    ).agg(count("*").alias("records"))
    timelines = [version_timeline(versions)]
    region_hours = (
        point_in_time_join(customer_hours, timelines, "customer_id", "usage_date")
        .groupBy("region", "usage_date", "hour")
        .agg(F.sum("records").alias("records"), count("*").alias("customers"))
    )
    ranking_key = col("records") * 24 - col("hour")
    return region_hours.groupBy("region", "usage_date").agg(
        F.sum("records").alias("day_records"),
        max_by("hour", ranking_key).alias("busy_hour"),
        F.max("records").alias("busy_records"),
        max_by("customers", ranking_key).alias("busy_customers"),
        safe_divide(F.max("records"), F.sum("records")).alias("busy_share"),
    )


def concurrency_peaks(usage: DataFrame) -> DataFrame:
    """Compute peak concurrency with a sweep line over start (+1) and end (-1) events.

    Only records with a positive duration count. The first pass computes the local peak and net
    change for each service and time slot. A second pass over those summaries adds the records
    already open at the start of each slot. Ties go to the earliest peak.
    """
    boundary_events = explode_rows(
        {"at": col("usage_start"), "change": 1}, {"at": col("usage_end"), "change": -1}
    )
    deltas = (
        usage.filter(col("usage_end") > col("usage_start"))
        .select("service_id", boundary_events)
        .groupBy("service_id", "at")
        .agg(F.sum("change").alias("change"), (F.max("change") > 0).alias("has_start"))
        .withColumn("slot", time_bucket("at", _SLOT_MINUTES))
    )
    slot_window = Window.partitionBy("service_id", "slot").orderBy("at")
    full_slot_window = slot_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    slot_stats = (
        deltas.withColumn(
            "rise", when(col("has_start"), F.sum("change").over(slot_window))
        )
        .withColumn("is_peak", col("rise") == F.max("rise").over(full_slot_window))
        .groupBy("service_id", "slot")
        .agg(
            F.sum("change").alias("change"),
            F.max("rise").alias("rise"),
            F.min(when(col("is_peak"), col("at"))).alias("peak_at"),
        )
    )
    service_window = Window.partitionBy("service_id").orderBy("slot")
    open_at_start = F.sum("change").over(service_window) - col("change")
    peaks = slot_stats.withColumn("open", open_at_start + col("rise")).filter(
        col("open").isNotNull()
    )
    ranking_key = col("open") * _SLOTS_PER_DAY - col("slot")
    return peaks.groupBy("service_id", day_of("peak_at").alias("usage_date")).agg(
        F.max("open").alias("peak_open"),
        max_by("peak_at", ranking_key).alias("peak_at"),
    )
