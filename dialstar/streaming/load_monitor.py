"""Streaming data quality metrics for the usage feeds."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, when

from dialstar.functions.columns import any_of
from dialstar.functions.dates import day_of
from dialstar.operators.upserts import KeyedTable, partition_by_month
from dialstar.sources.inputs import Inputs
from dialstar.sources.schemas import STG_CDR, STG_CUSTOMER
from dialstar.sources.store import Store
from dialstar.streaming.runner import BATCH_BYTES, StreamJob

LATE_AFTER_HOURS = 24

_FEED_DAY_KEYS = ("load_day", "source_system")
_EXPECTED_COLUMNS = ("service_id", "usage_end", "quantity", "charge")

LOAD_MONITOR = KeyedTable(
    "load_monitor", _FEED_DAY_KEYS, partition_by_month("load_day")
)


def stream_load_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Count total, late, future-dated, incomplete and orphaned rows per feed and load day."""
    store = load_monitor_stream(data_dir).catch_up(
        spark, data_dir, output_dir, batch_bytes
    )
    return store.read(LOAD_MONITOR.name)


def load_monitor_stream(customers_dir: str) -> StreamJob:
    """Build a job that checks each batch against the customers currently in ``customers_dir``."""
    columns = (
        "customer_id",
        "usage_start",
        "load_date",
        "source_system",
        *_EXPECTED_COLUMNS,
    )
    return StreamJob(
        LOAD_MONITOR.name, STG_CDR, columns, partial(_update_counts, customers_dir)
    )


def feed_counts(records: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute row counts per load day and feed, pre-aggregating by customer before the join."""
    delay = col("load_date") - col("usage_start")
    metrics = {
        "rows_loaded": lit(True),
        "late_rows": delay > expr(f"INTERVAL {LATE_AFTER_HOURS} HOURS"),
        "future_rows": col("usage_start") > col("load_date"),
        "incomplete_rows": any_of(col(name).isNull() for name in _EXPECTED_COLUMNS),
    }
    known_customers = (
        customers.select("customer_id").distinct().withColumn("known", lit(True))
    )
    orphan_count = when(col("known"), 0).otherwise(col("rows_loaded"))
    return (
        records.withColumn("load_day", day_of("load_date"))
        .groupBy(*_FEED_DAY_KEYS, "customer_id")
        .agg(*(count_if(condition).alias(name) for name, condition in metrics.items()))
        .join(known_customers, "customer_id", "left")
        .groupBy(*_FEED_DAY_KEYS)
        .agg(
            *(F.sum(name).alias(name) for name in metrics),
            F.sum(orphan_count).alias("orphan_rows"),
        )
    )


def _update_counts(customers_dir: str, store: Store, records: DataFrame) -> None:
    counts = feed_counts(records, Inputs(store.spark, customers_dir).read(STG_CUSTOMER))
    LOAD_MONITOR.add_to_totals(store, counts, "rows_loaded")
