"""Streaming updates to usage totals, invoices and customer history between warehouse loads."""

from pyspark.sql import DataFrame, SparkSession

from dialstar.plans.warehouse import current_state as state
from dialstar.plans.warehouse.writer import StarWriter
from dialstar.sources.schemas import DIM_CUSTOMER, STG_BILLING, STG_CDR, STG_CUSTOMER
from dialstar.sources.store import Store
from dialstar.streaming.runner import BATCH_BYTES, StreamJob


def merge_customer_batch(store: Store, extracts: DataFrame) -> None:
    """Upsert a batch of extracts into the dimension, preserving the keys of retained versions."""
    state.upsert_customers(StarWriter(store), extracts)


DAILY_USAGE_STREAM = StreamJob(
    "daily_usage",
    STG_CDR,
    (
        "cdr_id",
        "customer_id",
        "service_id",
        "usage_start",
        "quantity",
        "charge",
        "load_date",
    ),
    state.absorb_usage,
)
INVOICE_STREAM = StreamJob(
    "invoices",
    STG_BILLING,
    (
        "billing_id",
        "customer_id",
        "invoice_issued_date",
        "total_charge",
        "amount_paid",
        "load_date",
    ),
    state.absorb_invoices,
)
CUSTOMER_STREAM = StreamJob(
    "dim_customer", STG_CUSTOMER, tuple(STG_CUSTOMER.columns), merge_customer_batch
)


def stream_daily_usage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain usage totals per customer, service and day, handling duplicates and corrections."""
    store = DAILY_USAGE_STREAM.catch_up(spark, data_dir, output_dir, batch_bytes)
    return store.read(state.DAILY_USAGE.name)


def stream_invoice_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Upsert each invoice's latest payment status. An older row never overwrites a newer one."""
    store = INVOICE_STREAM.catch_up(spark, data_dir, output_dir, batch_bytes)
    return store.read(state.INVOICES.name).drop("invoice_issued_date")


def stream_dim_customer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain the SCD Type 2 customer dimension from extracts that may arrive out of order."""
    store = CUSTOMER_STREAM.catch_up(spark, data_dir, output_dir, batch_bytes)
    return store.read(DIM_CUSTOMER.name)
