"""Exact distinct user counts per service over a one-hour sliding window.

The stream tracks the windows in which each customer has already been counted. This state is stored
as bitmasks with one bit per window and 12 hours per mask, which needs far fewer rows than storing
one row per window.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    bitwise_not,
    col,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sequence,
    zeroifnull,
)

from dialstar.functions.columns import bit_mask
from dialstar.functions.dates import time_bucket, day_of, time_bucket_start
from dialstar.operators.stacking import union_by_name
from dialstar.operators.upserts import KeyedTable, PartitionSpec, partition_by_month
from dialstar.sources.schemas import STG_CDR
from dialstar.sources.store import Store
from dialstar.streaming.runner import BATCH_BYTES, StreamJob

WINDOW_MINUTES = 60
SLIDE_MINUTES = 15

ACTIVE_USERS = KeyedTable(
    "active_users", ("window_start", "service_id"), partition_by_month("window_start")
)
COUNTED_WINDOWS = KeyedTable(
    "counted_windows",
    ("service_id", "customer_id", "first_slot"),
    PartitionSpec(
        "_day", lambda: day_of(time_bucket_start("first_slot", SLIDE_MINUTES))
    ),
)

_WINDOWS_PER_MASK = 48


def stream_active_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return exact distinct customer counts per service in 1-hour windows sliding by 15 minutes."""
    store = ACTIVE_USER_STREAM.catch_up(spark, data_dir, output_dir, batch_bytes)
    window_end = col("window_start") + expr(f"INTERVAL {WINDOW_MINUTES} MINUTES")
    return store.read(ACTIVE_USERS.name).select(
        "window_start", window_end.alias("window_end"), "service_id", "active_users"
    )


def update_active_users(store: Store, records: DataFrame) -> None:
    """Increment each window's count by the number of customers not yet counted in it."""
    masks = _window_masks(records)
    if COUNTED_WINDOWS.name in store:
        masks, partitions = COUNTED_WINDOWS.locate(masks)
        masks = _exclude_counted_windows(
            masks, COUNTED_WINDOWS.matching(store, masks, partitions)
        )
    write_result = COUNTED_WINDOWS.append(store, masks)

    window_start = time_bucket_start(col("first_slot") + col("bit"), SLIDE_MINUTES)
    bit_counts = [F.sum(bit_get("mask", lit(bit))) for bit in range(_WINDOWS_PER_MASK)]
    new_user_counts = (
        store.read(COUNTED_WINDOWS.name, only=write_result)
        .groupBy("service_id", "first_slot")
        .agg(posexplode(array(*bit_counts)).alias("bit", "active_users"))
        .filter(col("active_users") > 0)
        .select(window_start.alias("window_start"), "service_id", "active_users")
    )
    ACTIVE_USERS.add_to_totals(store, new_user_counts, "active_users")


def _window_masks(records: DataFrame) -> DataFrame:
    """Build a ``mask`` of the windows with usage for each customer, service and 12-hour period."""
    last_slot = time_bucket("usage_start", SLIDE_MINUTES)
    slots = explode(
        sequence(last_slot - (WINDOW_MINUTES // SLIDE_MINUTES - 1), last_slot)
    )
    bit = pmod("slot", _WINDOWS_PER_MASK)
    return (
        records.withColumn("slot", slots)
        .groupBy("service_id", "customer_id", (col("slot") - bit).alias("first_slot"))
        .agg(bit_or(bit_mask(bit)).alias("mask"))
    )


def _exclude_counted_windows(masks: DataFrame, counted_masks: DataFrame) -> DataFrame:
    new_bits = bit_or("mask").bitwiseAND(bitwise_not(zeroifnull(bit_or("counted"))))
    return (
        union_by_name([masks, counted_masks.withColumnRenamed("mask", "counted")])
        .groupBy(*COUNTED_WINDOWS.key)
        .agg(new_bits.alias("mask"))
        .filter(col("mask") != 0)
    )


ACTIVE_USER_STREAM = StreamJob(
    ACTIVE_USERS.name,
    STG_CDR,
    ("customer_id", "service_id", "usage_start"),
    update_active_users,
)
