"""Maintain the current state of the staged tables, one batch at a time.

The incremental load and the streaming jobs share these steps. Each is idempotent and
independent of batch order. Each returns its change set, or None for the first batch, which
creates the table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, max_by, struct

from dialstar.operators.latest import latest_per_key, sifted_latest
from dialstar.operators.sizing import has_large_source
from dialstar.operators.upserts import (
    ChangeSet,
    KeyedTable,
    partition_by_day,
    partition_by_id_range,
    semi_join,
)
from dialstar.plans.staging.cleanse import trim_customers, with_payment_status
from dialstar.plans.warehouse.dimensions import CUSTOMER_HISTORY
from dialstar.plans.warehouse.layout import get_keyed_table
from dialstar.plans.warehouse.placement import DAILY_USAGE_KEYS, daily_totals
from dialstar.plans.warehouse.writer import StarWriter
from dialstar.session import run_concurrently
from dialstar.sources.schemas import DIM_CUSTOMER
from dialstar.sources.scratch import materialize
from dialstar.sources.store import Store

PRODUCTS = KeyedTable("products", ("product_id",), partition_by_id_range("product_id"))
ASSIGNMENTS = KeyedTable(
    "assignments", ("cust_prod_id",), partition_by_id_range("cust_prod_id")
)
CUSTOMER_LOG = KeyedTable(
    "customer_log", ("customer_id",), get_keyed_table(DIM_CUSTOMER).split
)
INVOICES = KeyedTable("invoices", ("billing_id",), partition_by_id_range("billing_id"))
USAGE_LOG = KeyedTable(
    "usage_log", ("cdr_id",), partition_by_id_range("cdr_id", bits=26)
)
DAILY_USAGE = KeyedTable(
    "daily_usage", DAILY_USAGE_KEYS, partition_by_day("usage_date")
)
STATE_TABLES = (PRODUCTS, ASSIGNMENTS, CUSTOMER_LOG, INVOICES, USAGE_LOG, DAILY_USAGE)


def upsert_latest(
    store: Store, table: KeyedTable, staged: DataFrame
) -> ChangeSet | None:
    """Upsert rows by key, keeping the latest by ``load_date``."""

    def deduplicate(df: DataFrame) -> DataFrame:
        return latest_per_key(df, table.key, "load_date")

    return table.upsert(
        store, deduplicate(staged.drop("last_updated", "source_system")), deduplicate
    )


def upsert_customers(writer: StarWriter, staged: DataFrame) -> ChangeSet | None:
    """Append new extracts to the customer log and update the affected customers' versions.

    Only the customers in the batch are recomputed, each from their full log. This puts
    late-arriving extracts in the correct order and ensures that a change reverted on the same
    day leaves no version.
    """
    store = writer.store
    states = CUSTOMER_HISTORY.daily_states(trim_customers(staged), "load_date")
    write_result = CUSTOMER_LOG.append(store, states, parts=CUSTOMER_LOG.split.parts())
    if DIM_CUSTOMER.name not in store:
        versions = CUSTOMER_HISTORY.versions(store.read(CUSTOMER_LOG.name), "load_date")
        writer.write_dimension(DIM_CUSTOMER, versions)
        return None

    appended = store.read(CUSTOMER_LOG.name, only=write_result)
    partitions = write_result.metrics["parts"]
    new_versions = CUSTOMER_HISTORY.versions(
        CUSTOMER_LOG.matching(store, appended, partitions), "load_date"
    )
    old_versions = semi_join(
        store.read(DIM_CUSTOMER.name, parts=partitions), appended, CUSTOMER_LOG.key
    )
    return writer.amend_dimension(DIM_CUSTOMER, old_versions, new_versions)


def absorb_invoices(store: Store, staged: DataFrame) -> ChangeSet | None:
    """Upsert invoices by id, with their payment status."""
    incoming = with_payment_status(staged).select(
        "billing_id",
        "customer_id",
        "invoice_issued_date",
        "total_charge",
        "amount_paid",
        "payment_status",
        col("load_date").alias("first_loaded"),
        col("load_date").alias("last_loaded"),
    )

    def deduplicate(df: DataFrame) -> DataFrame:
        state = struct(*df.drop("first_loaded").columns)
        merged = df.groupBy("billing_id").agg(
            max_by(state, "last_loaded").alias("state"),
            F.min("first_loaded").alias("first_loaded"),
        )
        return merged.select("state.*", "first_loaded").select(*df.columns)

    return INVOICES.upsert(store, deduplicate(incoming), deduplicate)


def absorb_usage(store: Store, staged: DataFrame) -> ChangeSet | None:
    """Merge usage records into the daily totals.

    The usage log tracks each record's contribution. A correction retracts the old values and
    adds the new ones, even if the customer, service or day has changed. Totals with no remaining
    records are deleted.
    """
    records = staged.drop("usage_end", "source_system")
    batch_id = lit(store.version)
    if USAGE_LOG.name not in store:
        _initialize_usage_tables(store, records, batch_id)
        return None

    incoming = latest_per_key(records, ["cdr_id"], "load_date").withColumn(
        "batch", batch_id
    )
    incoming, partitions = USAGE_LOG.locate(incoming)
    deltas = materialize(
        _compute_signed_deltas(
            USAGE_LOG.matching(store, incoming, partitions), incoming
        )
    )
    daily_deltas = daily_totals(deltas, col("sign"))
    steps = [
        lambda: DAILY_USAGE.add_to_totals(store, daily_deltas, "records"),
        lambda: USAGE_LOG.append(store, deltas.filter(col("sign") > 0).drop("sign")),
    ]
    return run_concurrently(store.spark, steps)[0]


def _initialize_usage_tables(
    store: Store, records: DataFrame, batch_id: Column
) -> None:
    """Create the log and totals, minimizing shuffles as the first batch may be a full backfill."""
    latest = sifted_latest(records, ["cdr_id"], "load_date").withColumn(
        "batch", batch_id
    )
    if has_large_source(records) and USAGE_LOG.has_few_parts(records):
        USAGE_LOG.write_unshuffled(store, latest)
    else:
        USAGE_LOG.write(store, latest)
    log = store.read(USAGE_LOG.name)
    write = DAILY_USAGE.write_unshuffled if has_large_source(log) else DAILY_USAGE.write
    write(store, daily_totals(log, gather=True))


def _compute_signed_deltas(log: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return new or updated records with ``sign`` 1, and the rows they supersede with -1.

    Ties on ``load_date`` go to the later batch.
    """

    def to_signed_struct(df: DataFrame, sign: int, name: str) -> DataFrame:
        row_struct = struct(*log.columns, lit(sign).alias("sign")).alias(name)
        return df.select(
            "cdr_id", row_struct, struct("load_date", "batch").alias(f"{name}_age")
        )

    existing = latest_per_key(to_signed_struct(log, -1, "old"), ["cdr_id"], "old_age")
    joined = to_signed_struct(incoming, 1, "new").join(existing, "cdr_id", "left")
    changes = joined.filter(col("old").isNull() | (col("new_age") > col("old_age")))
    return changes.select(inline(array("new", "old"))).filter(col("sign").isNotNull())
