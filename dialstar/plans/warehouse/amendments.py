"""Incremental updates to the bridge and fact tables, limited to the rows affected by a change.

A row's dimension keys are resolved again if the row or a dimension row it may reference has
changed. This can assign a different key, reject the row, or load a previously rejected row.
*Change dates* (the ``turns`` parameters) are rows of a ``customer_id`` and the ``day`` on which
a change to that customer takes effect.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    date_add,
    explode,
    greatest,
    lit,
)

from dialstar.functions.dates import date_from_key, month_start
from dialstar.operators.skew import broadcast_if_small
from dialstar.operators.stacking import union_by_name, symmetric_difference
from dialstar.operators.upserts import ChangeSet, semi_join
from dialstar.plans.warehouse.current_state import ASSIGNMENTS, DAILY_USAGE, INVOICES
from dialstar.plans.warehouse.dimensions import bridged_assignments
from dialstar.plans.warehouse.layout import get_rejects_table
from dialstar.plans.warehouse.writer import StarWriter
from dialstar.sources.schemas import DIM_CUSTOMER_PRODUCT, FACT_BILLING, FACT_USAGE
from dialstar.sources.scratch import materialize_with_metrics


def version_turns(versions: DataFrame) -> DataFrame:
    """Return the change dates for added or removed customer versions."""
    return versions.select("customer_id", col("effective_from").alias("day"))


def find_holding_change_dates(bridge_changes: ChangeSet) -> DataFrame:
    """Return the assignment start and end boundaries that differ between the old and new bridge.

    An assignment that only gains a row for a new customer version counts as changed no earlier
    than that version's effective date.
    """

    def explode_boundaries(df: DataFrame) -> DataFrame:
        boundary_dates = explode(array("start_date", date_add("end_date", 1)))
        return (
            bridged_assignments(df, "effective_from")
            .withColumn("day", boundary_dates)
            .drop("end_date")
        )

    changed = symmetric_difference(
        explode_boundaries(bridge_changes.old), explode_boundaries(bridge_changes.new)
    ).dropna(subset="day")
    return changed.select("customer_id", greatest("day", "effective_from").alias("day"))


def update_bridge(
    writer: StarWriter,
    changed: Sequence[DataFrame],
    turns: Sequence[DataFrame],
    product_ids: Sequence[int],
) -> ChangeSet | None:
    """Reprocess changed assignments and those whose customer or product has changed."""
    store, table = writer.store, DIM_CUSTOMER_PRODUCT
    existing = store.read(ASSIGNMENTS.name)
    affected = [
        *changed,
        *(semi_join(existing, change_dates, ["customer_id"]) for change_dates in turns),
    ]
    if product_ids:
        affected.append(existing.filter(col("product_id").isin(product_ids)))
    if not affected:
        return None
    keys = union_by_name(df.select("cust_prod_id", "customer_id") for df in affected)
    affected_keys, partitions = ASSIGNMENTS.locate(
        keys.withColumn("source_id", col("cust_prod_id"))
    )
    assignments = ASSIGNMENTS.matching(store, affected_keys, partitions).drop(
        "load_date"
    )
    return writer.amend_placed(
        table,
        semi_join(
            store.read(table.name, parts=partitions), affected_keys, ASSIGNMENTS.key
        ),
        get_rejects_table(table).matching(store, affected_keys, partitions),
        writer.place_assignments(assignments, affected_keys),
    )


def update_billing_facts(
    writer: StarWriter, changed: Sequence[DataFrame], turns: Sequence[DataFrame]
) -> None:
    """Reprocess changed invoices and those issued on or after a change to their customer."""
    store = writer.store
    rejects = get_rejects_table(FACT_BILLING)
    date_col = "invoice_issued_date"
    affected = list(changed)
    if turns:
        cutoffs = _ChangeCutoffs(turns)
        facts = store.read(FACT_BILLING.name).filter(
            col("month") >= month_start(cutoffs.first_day)
        )
        rejected = store.read(rejects.name).withColumnRenamed("source_id", "billing_id")
        affected.append(
            cutoffs.rows(facts.withColumn(date_col, date_from_key("date_sk")), date_col)
        )
        affected.append(
            cutoffs.rows(rejected.withColumnRenamed("event_date", date_col), date_col)
        )
    if not affected:
        return
    affected_keys, partitions = materialize_with_metrics(
        union_by_name(
            df.select("billing_id", "customer_id", date_col) for df in affected
        ),
        ids=INVOICES.split.parts(),
        months=collect_set(month_start(date_col).cast("string")),
    )
    writer.amend_placed(
        FACT_BILLING,
        semi_join(
            store.read(FACT_BILLING.name, parts=partitions["months"]),
            affected_keys,
            INVOICES.key,
        ),
        rejects.matching(
            store,
            affected_keys.withColumnRenamed("billing_id", "source_id"),
            partitions["ids"],
        ),
        writer.place_invoices(
            INVOICES.matching(store, affected_keys, partitions["ids"]), affected_keys
        ),
    )


def update_usage_facts(
    writer: StarWriter,
    changed: Sequence[DataFrame],
    turns: Sequence[DataFrame],
    service_ids: Sequence[int],
) -> None:
    """Reprocess changed daily totals and those affected by a customer or service change."""
    store = writer.store
    rejects = get_rejects_table(FACT_USAGE)
    affected = list(changed)
    if turns:
        affected.append(
            _ChangeCutoffs(turns).rows(store.read(DAILY_USAGE.name), "usage_date")
        )
    if service_ids:
        affected.append(
            store.read(DAILY_USAGE.name).filter(col("service_id").isin(service_ids))
        )
    if not affected:
        return
    keys = union_by_name(df.select(*DAILY_USAGE.key) for df in affected)
    affected_keys, partitions = materialize_with_metrics(
        keys.withColumn("event_date", col("usage_date")),
        days=DAILY_USAGE.split.parts(),
        months=rejects.split.parts(),
    )
    writer.amend_placed(
        FACT_USAGE,
        semi_join(
            store.read(FACT_USAGE.name, parts=partitions["days"]),
            affected_keys,
            DAILY_USAGE.key,
        ),
        rejects.matching(store, affected_keys, partitions["months"]),
        writer.place_usage(
            DAILY_USAGE.matching(store, affected_keys, partitions["days"]),
            affected_keys,
        ),
    )


class _ChangeCutoffs:
    """Each customer's earliest change date. Data before the overall minimum is pruned on read."""

    def __init__(self, turns: Sequence[DataFrame]):
        earliest_changes = (
            union_by_name(turns).groupBy("customer_id").agg(F.min("day").alias("since"))
        )
        self._turns, metrics = materialize_with_metrics(
            earliest_changes, day=F.min("since").cast("string")
        )
        self.first_day: Column = lit(metrics["day"]).cast("date")

    def rows(self, df: DataFrame, date_col: str) -> DataFrame:
        """Return the rows dated on or after their customer's earliest change date."""
        recent = df.filter(col(date_col) >= self.first_day)
        joined = recent.join(broadcast_if_small(self._turns), "customer_id")
        return joined.filter(col(date_col) >= col("since"))
