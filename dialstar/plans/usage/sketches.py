"""Approximate aggregations using mergeable sketches, built per task to avoid shuffling records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    when,
)

from dialstar.functions.dates import day_of, month_start
from dialstar.plans.staging.cleanse import Staging

ROLLING_DAYS = (1, 7, 30)
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2^14 registers give a standard error of 0.8% using 8 KB per day.
_HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000


def approx_rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users over trailing 1-, 7- and 30-day windows for each day with usage."""
    return estimate_rolling_users(Staging(spark, data_dir).usage)


def approx_usage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of quantity per service and month."""
    return quantity_quantiles(Staging(spark, data_dir).usage)


def approx_heavy_users(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Estimate which customers account for at least ``share`` of a service's records."""
    return find_heavy_hitters(Staging(spark, data_dir).usage, share)


def estimate_rolling_users(usage: DataFrame) -> DataFrame:
    """Estimate distinct users by merging daily HyperLogLog sketches over each rolling window."""
    daily_sketches = usage.groupBy(day_of("usage_start").alias("day")).agg(
        hll_sketch_agg("customer_id", _HLL_BITS).alias("users")
    )
    age = col("age")
    estimates = [
        hll_sketch_estimate(hll_union_agg(when(age < days, col("users")))).alias(
            f"users_{days}d"
        )
        for days in ROLLING_DAYS
    ]
    return (
        daily_sketches.withColumn(
            "age", explode(sequence(lit(0), lit(max(ROLLING_DAYS) - 1)))
        )
        .groupBy(date_add("day", age).alias("usage_date"))
        .agg(*estimates)
        .filter(col("users_1d") > 0)
    )


def quantity_quantiles(usage: DataFrame) -> DataFrame:
    """Estimate quantity quantiles without interpolation, excluding null quantities."""
    estimates = percentile_approx("quantity", list(QUANTILES.values()), _RANK_ACCURACY)
    non_null_usage = usage.filter(col("quantity").isNotNull())
    return non_null_usage.groupBy(
        "service_id", month_start("usage_start").alias("month")
    ).agg(
        count("*").alias("records"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def find_heavy_hitters(usage: DataFrame, share: float) -> DataFrame:
    """Find each service's heavy hitters using a frequent-items sketch.

    The count error is under a quarter of ``share``, so a threshold of ``0.75 * share`` includes
    every customer who reaches ``share`` and none below half of it.
    """
    top_k = int(2 / share)
    max_items_tracked = int(20 / share)
    top_customers = call_function(
        "approx_top_k", col("customer_id"), lit(top_k), lit(max_items_tracked)
    )
    service_stats = usage.groupBy("service_id").agg(
        top_customers.alias("top"), count("*").alias("service_records")
    )
    candidates = service_stats.select(
        "service_id",
        inline("top").alias("customer_id", "estimated_records"),
        "service_records",
    )
    return candidates.filter(
        col("estimated_records") >= col("service_records") * (0.75 * share)
    )
