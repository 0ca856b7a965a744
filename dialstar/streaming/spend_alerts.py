"""One-time alerts for customers whose monthly usage charges reach a limit.

The record that triggers an alert depends on load order, but files arrive out of order and one load
can span several micro-batches. Each batch therefore only buffers its rows, which are evaluated in
load order once the stream has caught up.
"""

from datetime import datetime
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from dialstar.functions.amounts import REVENUE_TOTAL, cast_or_zero, total
from dialstar.functions.dates import month_start, wall_clock
from dialstar.operators.latest import earliest_per_key
from dialstar.operators.ordering import with_running_aggregates
from dialstar.operators.skew import lookup_join
from dialstar.operators.upserts import (
    KeyedTable,
    partition_by_id_range,
    partition_by_month,
)
from dialstar.sources.schemas import STG_CDR
from dialstar.sources.scratch import materialize
from dialstar.sources.store import Store
from dialstar.streaming.runner import BATCH_BYTES, StreamJob

SPEND_LIMIT = Decimal("50.00")

_ACCOUNT_KEYS = ["customer_id", "month"]
_LAST_LOAD = "spend_alerts.last_load"

PENDING_RECORDS = "pending_records"
COUNTED_RECORDS = KeyedTable(
    "counted_records", ("cdr_id",), partition_by_id_range("cdr_id", bits=26)
)
SPEND_ENTRIES = KeyedTable(
    "spend_entries", tuple(_ACCOUNT_KEYS), partition_by_month("month")
)
ALERTS = KeyedTable("spend_alerts", tuple(_ACCOUNT_KEYS), partition_by_month("month"))


class LateLoadError(RuntimeError):
    """Raised when new records belong to a load that has already been evaluated."""


def stream_spend_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
    limit: Decimal = SPEND_LIMIT,
    accept_late: bool = False,
) -> DataFrame:
    """Emit one alert per customer and month, on the first record where spend reaches the limit.

    Only the earliest version of a record counts: corrections are ignored, and refunds do not clear
    alerts. Because alerts cannot be retracted, a new record from an already evaluated load is an
    error. With ``accept_late``, it is treated as if it had been loaded next.
    """
    job = spend_alert_stream(limit, accept_late)
    return job.catch_up(spark, data_dir, output_dir, batch_bytes).read(ALERTS.name)


def spend_alert_stream(
    limit: Decimal = SPEND_LIMIT, accept_late: bool = False
) -> StreamJob:
    """Build a job that emits alerts when spend reaches ``limit``.

    A long-running stream treats a load as complete once a later load starts to arrive.
    """
    columns = ("cdr_id", "customer_id", "usage_start", "charge", "load_date")
    return StreamJob(
        ALERTS.name,
        STG_CDR,
        columns,
        _buffer_batch,
        partial(_evaluate_pending_records, limit, accept_late),
    )


def find_limit_breaches(
    records: DataFrame, accounts: DataFrame, limit: Decimal
) -> DataFrame:
    """Return the first record per customer-month at which cumulative spend reaches the limit.

    ``accounts`` holds the customer-months to check and their ``opening_spend`` before ``records``.
    """
    running_totals = with_running_aggregates(
        lookup_join(records, accounts, _ACCOUNT_KEYS, ["cdr_id"]),
        group_by=_ACCOUNT_KEYS,
        order_by=["load_date", "cdr_id"],
        sums={"added": col("charge")},
    )
    spend = (col("opening_spend") + col("added")).cast(REVENUE_TOTAL)
    return earliest_per_key(
        running_totals.filter(spend >= limit), _ACCOUNT_KEYS, "position"
    ).select(
        *_ACCOUNT_KEYS,
        "cdr_id",
        col("load_date").alias("alerted_at"),
        spend.alias("spend"),
    )


def _buffer_batch(store: Store, batch: DataFrame) -> None:
    store.append(
        PENDING_RECORDS,
        batch.withColumn("month", month_start("usage_start")).drop("usage_start"),
    )


def _evaluate_pending_records(
    limit: Decimal, accept_late: bool, store: Store, all_are_whole: bool
) -> None:
    pending = store.read(PENDING_RECORDS)
    is_load_complete = lit(True)
    if not all_are_whole and (
        max_load_date := pending.agg(F.max("load_date")).first()[0]
    ):
        is_load_complete = col("load_date") < wall_clock(max_load_date)
    records = _deduplicate_and_log_records(
        store, pending.filter(is_load_complete), accept_late
    )
    store.replace(PENDING_RECORDS, pending.filter(~is_load_complete))

    # Only sort the records of accounts that would reach the limit if refunds were ignored.
    gross_charges = F.sum(greatest("charge", lit(0))).alias("rise")
    spend_deltas, partitions = SPEND_ENTRIES.locate(
        records.groupBy(*_ACCOUNT_KEYS).agg(
            total("charge", REVENUE_TOTAL).alias("spend"), gross_charges
        )
    )
    accounts = _unalerted_accounts(store, spend_deltas, partitions)
    candidates = accounts.filter(col("opening_spend") + col("rise") >= limit).drop(
        "rise"
    )
    ALERTS.append(store, find_limit_breaches(records, materialize(candidates), limit))
    SPEND_ENTRIES.append(store, spend_deltas.drop("rise"))


def _deduplicate_and_log_records(
    store: Store, pending: DataFrame, accept_late: bool
) -> DataFrame:
    """Persist and return the earliest version of each record that has not been counted yet."""
    records = earliest_per_key(pending, ["cdr_id"], "load_date")
    if watermark := store.properties.get(_LAST_LOAD):
        records, partitions = COUNTED_RECORDS.locate(records)
        counted = COUNTED_RECORDS.matching(store, records, partitions).select(
            "cdr_id", "load_date"
        )
        joined = records.join(counted.toDF("cdr_id", "counted_at"), "cdr_id", "left")
        is_new = col("counted_at").isNull()
        is_new_or_earlier = is_new | (col("load_date") < col("counted_at"))
        is_late = is_new_or_earlier & (
            col("load_date") <= wall_clock(datetime.fromisoformat(watermark))
        )
        if not accept_late and (late_count := joined.filter(is_late).count()):
            raise LateLoadError(
                f"{late_count} records came after the loads to {watermark} were done."
            )
        records = joined.filter(is_new).drop("counted_at")
    write_result = COUNTED_RECORDS.append(store, records, last_load=F.max("load_date"))
    if write_result.rows:
        max_load_date = write_result.metrics["last_load"].isoformat()
        store.properties[_LAST_LOAD] = max(max_load_date, watermark or max_load_date)
    return store.read(COUNTED_RECORDS.name, only=write_result)


def _unalerted_accounts(
    store: Store, spend_deltas: DataFrame, partitions: list[str]
) -> DataFrame:
    """Return the customer-months in ``spend_deltas`` with no alert, and their ``opening_spend``."""
    accounts = spend_deltas.drop("spend")
    if ALERTS.name not in store:
        return accounts.withColumn("opening_spend", lit(0).cast(REVENUE_TOTAL))
    entries = SPEND_ENTRIES.matching(store, spend_deltas, partitions)
    return (
        accounts.join(
            ALERTS.matching(store, spend_deltas, partitions), _ACCOUNT_KEYS, "left_anti"
        )
        .join(
            entries.groupBy(*_ACCOUNT_KEYS).agg(F.sum("spend").alias("spend")),
            _ACCOUNT_KEYS,
            "left",
        )
        .select(
            *accounts.columns,
            cast_or_zero("spend", REVENUE_TOTAL).alias("opening_spend"),
        )
    )
