"""Write star schema tables along with their surrogate keys, rejected rows and audit trail."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import astuple, dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, struct, when

from dialstar.functions.amounts import REVENUE_TOTAL, total
from dialstar.operators.keys import (
    KEY_DAYS,
    lookup_existing_keys,
    fill_surrogate_keys,
    with_dated_keys,
)
from dialstar.operators.ordering import number_rows
from dialstar.operators.periods import Period
from dialstar.operators.skew import is_wasteful_broadcast, shuffle_hint_if
from dialstar.operators.timelines import VALID_FROM, VALID_TO
from dialstar.operators.upserts import ChangeSet, semi_join
from dialstar.plans.warehouse import dimensions, placement
from dialstar.plans.warehouse.layout import get_rejects_table, get_keyed_table
from dialstar.session import run_concurrently
from dialstar.sources.literals import literal_table
from dialstar.sources.schemas import (
    DIM_CUSTOMER,
    DIM_CUSTOMER_PRODUCT,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_SERVICE,
    FACT_BILLING,
    FACT_USAGE,
    Table,
)
from dialstar.sources.scratch import materialize
from dialstar.sources.store import Store, WriteResult

log = logging.getLogger(__name__)

LOAD_AUDIT = "load_audit"
_AUDIT_SCHEMA = """
    run bigint, table_name string, rows_loaded bigint, rows_rejected bigint, amount decimal(24,4),
    rows_updated bigint, rows_removed bigint
"""

_AMOUNT_COLUMNS = {FACT_BILLING: "total_charge", FACT_USAGE: "total_revenue"}


@dataclass(frozen=True)
class TableLoadStats:
    """Load statistics for one table and run. A full reload counts all rows and rejects as new."""

    table_name: str
    rows_loaded: int
    rows_rejected: int = 0
    amount: Decimal | None = None
    rows_updated: int = 0
    rows_removed: int = 0


def last_audit(store: Store) -> DataFrame:
    """Return the per-table audit records for the store's latest commit."""
    return store.read(LOAD_AUDIT).filter(col("run") == store.version).drop("run")


@contextmanager
def warehouse_run(store: Store) -> Iterator["StarWriter"]:
    """Yield a writer for one load, and atomically commit its tables and audit rows on success."""
    writer = StarWriter(store)
    try:
        yield writer
        audit_rows = [(store.version + 1, *astuple(stats)) for stats in writer.loads]
        store.append(
            LOAD_AUDIT,
            literal_table(store.spark, audit_rows, _AUDIT_SCHEMA).coalesce(1),
        )
        store.commit()
    except Exception:
        log.exception(
            "The load failed. %s stays at version %d.", store.root, store.version
        )
        raise


class StarWriter:
    """Writes star schema tables to a store, resolving keys against previously written dimensions.

    A dimension row keeps its surrogate key as long as its natural key exists. So does a fact row,
    until its table is fully reloaded. New rows get keys above the table's high-water mark.
    """

    def __init__(self, store: Store):
        self.store = store
        self.loads: list[TableLoadStats] = []

    def write_calendar(self, period: Period) -> None:
        """Overwrite the date dimension."""
        if (period.last - period.first).days >= KEY_DAYS:
            raise ValueError(f"Fact keys allow a calendar of at most {KEY_DAYS} days.")
        calendar_df = DIM_DATE.conform(
            dimensions.calendar_days(self.store.spark, period)
        )
        self._report(
            TableLoadStats(
                DIM_DATE.name, self.store.replace(DIM_DATE.name, calendar_df).rows
            )
        )

    def write_dimension(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite a dimension and return the input rows with their surrogate keys."""
        keyed_df = self._with_keys(table, df, table.natural_key)
        self._report(
            TableLoadStats(table.name, self._replace_dimension(table, keyed_df).rows)
        )
        return keyed_df

    def write_bridge(self, assignments: DataFrame) -> None:
        """Overwrite the bridge table between customer versions and their products."""
        table = DIM_CUSTOMER_PRODUCT
        resolved_df = self.place_assignments(assignments)
        keyed_df = self._with_keys(table, resolved_df, ["reason", *table.natural_key])
        result, rejects_result = run_concurrently(
            self.store.spark,
            [
                lambda: self._replace_dimension(
                    table, placement.get_loadable_rows(keyed_df)
                ),
                lambda: get_rejects_table(table).write(
                    self.store, placement.get_rejected_rows(keyed_df, table)
                ),
            ],
        )
        self._report(TableLoadStats(table.name, result.rows, rejects_result.rows))

    def write_billing(self, invoices: DataFrame) -> None:
        """Overwrite the billing fact table."""
        self._write_fact(FACT_BILLING, self.place_invoices(invoices))

    def write_usage(self, daily_usage: DataFrame) -> None:
        """Overwrite the usage fact table."""
        self._write_fact(FACT_USAGE, self.place_usage(daily_usage))

    def amend_dimension(
        self, table: Table, existing_df: DataFrame, incoming_df: DataFrame
    ) -> ChangeSet:
        """Replace the dimension rows in ``existing_df`` with those in ``incoming_df``."""
        changes = self._amend(table, existing_df, incoming_df)
        self._report_changes(table, changes, 0)
        return changes

    def amend_placed(
        self,
        table: Table,
        existing_df: DataFrame,
        existing_rejects_df: DataFrame,
        resolved_df: DataFrame,
    ) -> ChangeSet:
        """Replace the given existing rows and rejects with the results of a new key lookup."""
        resolved_df = materialize(resolved_df)
        rejected_df = placement.get_rejected_rows(resolved_df, table)
        changes, reject_changes = run_concurrently(
            self.store.spark,
            [
                lambda: self._amend(
                    table, existing_df, placement.get_loadable_rows(resolved_df)
                ),
                lambda: get_rejects_table(table).amend(
                    self.store, existing_rejects_df, rejected_df
                ),
            ],
        )
        self._report_changes(table, changes, reject_changes.inserted)
        return changes

    def place_assignments(
        self, assignments: DataFrame, customers: DataFrame | None = None
    ) -> DataFrame:
        """Look up dimension keys for assignments, limiting the lookup to ``customers`` if given."""
        resolved_df = placement.place_assignments(
            assignments, self._read(DIM_DATE), self._keys_of(DIM_PRODUCT)
        )
        return placement.join_customer_versions(
            resolved_df, self._read(DIM_CUSTOMER, customers)
        )

    def place_invoices(
        self, invoices: DataFrame, customers: DataFrame | None = None
    ) -> DataFrame:
        """Look up dimension keys for invoices, limiting the lookup to ``customers`` if given."""
        versions = self._version_keys(customers)
        holdings = _holdings_with_bridge_key(
            self._read(DIM_CUSTOMER_PRODUCT, customers), versions
        )
        measures = ("total_charge", "amount_paid", "payment_status")
        invoices = invoices.select(
            "billing_id", "customer_id", "invoice_issued_date", *measures
        )
        return placement.place_invoices(
            invoices, self._read(DIM_DATE), versions, holdings
        )

    def place_usage(
        self, daily_usage: DataFrame, customers: DataFrame | None = None
    ) -> DataFrame:
        """Look up dimension keys for daily usage, limiting the lookup to ``customers`` if given."""
        daily_usage = daily_usage.select(
            *placement.DAILY_USAGE_KEYS, "total_quantity", "total_revenue"
        )
        return placement.place_usage(
            daily_usage,
            self._read(DIM_DATE),
            self._version_keys(customers),
            self._keys_of(DIM_SERVICE),
        )

    def _write_fact(self, table: Table, resolved_df: DataFrame) -> None:
        """Shuffle and write all rows once, then move the rejects out of the null partition."""
        partition_spec = get_keyed_table(table).split
        is_valid = col("reason").isNull()
        # Rejected rows keep their IDs so that large volumes still spread across tasks.
        column_exprs = {
            field.name: col(field.name).try_cast(field.type)
            for field in table.fields[1:]
        }
        column_exprs["date_sk"] = when(is_valid, col("date_sk"))
        reject_col = when(~is_valid, struct(*placement.reject_columns(table))).alias(
            "reject"
        )
        fact_cols = [expr.alias(name) for name, expr in column_exprs.items()]
        keyed_df = self._keyed_facts(
            table, resolved_df.select(*fact_cols, reject_col), 1
        )
        loaded_amount = when(col("reject").isNull(), col(_AMOUNT_COLUMNS[table]))
        metrics = {
            "last_key": F.max(table.id),
            "amount": total(loaded_amount, REVENUE_TOTAL),
        }
        result = self.store.replace(
            table.name, keyed_df, partition_spec.name, **metrics
        )
        rejected_df = self.store.set_aside(table.name, "reject").select("reject.*")
        rejected_count = get_rejects_table(table).write(self.store, rejected_df).rows
        self._note_last_key(table, result)
        amount = result.metrics["amount"]
        self._report(
            TableLoadStats(
                table.name, result.rows - rejected_count, rejected_count, amount
            )
        )

    def _keyed_facts(self, table: Table, df: DataFrame, start_key: int) -> DataFrame:
        partition_spec = get_keyed_table(table).split
        with_partition_df = df.withColumn(partition_spec.name, partition_spec.value())
        keyed_df = with_dated_keys(
            with_partition_df,
            table.id,
            partition_spec.name,
            table.natural_key,
            start_key,
        )
        return keyed_df.select(table.id, *with_partition_df.columns)

    def _amend(
        self, table: Table, existing_df: DataFrame, incoming_df: DataFrame
    ) -> ChangeSet:
        typed_df = incoming_df.select(
            *(col(field.name).cast(field.type) for field in table.fields[1:])
        )
        if changes := get_keyed_table(table).compare(
            existing_df, typed_df, carry=table.id
        ):
            upserts_df = (
                self._complete_keys(table, changes.new)
                if changes.inserted
                else changes.new
            )
            result = get_keyed_table(table).apply(
                self.store, changes, upserts_df, last_key=F.max(table.id)
            )
            self._note_last_key(table, result)
        return changes

    def _complete_keys(self, table: Table, df: DataFrame) -> DataFrame:
        start_key = self._next_key(table)
        is_new = col(table.id).isNull()
        if table not in _AMOUNT_COLUMNS:
            return fill_surrogate_keys(df, table.id, table.natural_key, start_key)
        inserts_df = self._keyed_facts(
            table, df.filter(is_new).drop(table.id), start_key
        )
        return df.filter(~is_new).unionByName(inserts_df.select(*table.columns))

    def _with_keys(
        self, table: Table, df: DataFrame, order_by: Sequence[str]
    ) -> DataFrame:
        if table.name not in self.store:
            return number_rows(df, order_by, table.id)
        if table.id not in df.columns:
            df = lookup_existing_keys(
                df, self._read(table), table.id, table.natural_key
            )
        return fill_surrogate_keys(
            materialize(df), table.id, order_by, self._next_key(table)
        )

    def _replace_dimension(self, table: Table, keyed_df: DataFrame) -> WriteResult:
        result = get_keyed_table(table).write(
            self.store, table.conform(keyed_df), last_key=F.max(table.id)
        )
        self._note_last_key(table, result)
        return result

    def _next_key(self, table: Table) -> int:
        return self.store.properties.get(f"{table.name}.last_key", 0) + 1

    def _note_last_key(self, table: Table, result: WriteResult) -> None:
        last_key = max(self._next_key(table) - 1, result.metrics["last_key"] or 0)
        self.store.properties[f"{table.name}.last_key"] = last_key

    def _read(self, table: Table, customers: DataFrame | None = None) -> DataFrame:
        df = self.store.read(table.name)
        return df if customers is None else semi_join(df, customers, ["customer_id"])

    def _keys_of(self, table: Table) -> DataFrame:
        return self._read(table).select(table.id, *table.natural_key)

    def _version_keys(self, customers: DataFrame | None) -> DataFrame:
        return self._read(DIM_CUSTOMER, customers).drop(
            *dimensions.CUSTOMER_HISTORY.tracked
        )

    def _report_changes(
        self, table: Table, changes: ChangeSet, rejected_count: int
    ) -> None:
        if changes or rejected_count:
            inserted = changes.inserted
            updated = changes.updated
            removed = changes.removed
            self._report(
                TableLoadStats(
                    table.name, inserted, rejected_count, None, updated, removed
                )
            )

    def _report(self, stats: TableLoadStats) -> None:
        log.info("%s", stats)
        self.loads.append(stats)


def _holdings_with_bridge_key(bridge: DataFrame, versions: DataFrame) -> DataFrame:
    """Split product holdings at customer version boundaries and attach ``cust_prod_sk``.

    Resolving the bridge key here, on the small side of the join, avoids another shuffle of the
    invoices. The result is materialized so that the optimizer knows its size.
    """
    holdings = dimensions.product_holdings(dimensions.bridged_assignments(bridge))
    periods = versions.select("cust_sk", "effective_from", "effective_to")
    return materialize(
        holdings.join(
            bridge.select("cust_prod_id", "cust_prod_sk", "cust_sk"), "cust_prod_id"
        )
        .join(
            shuffle_hint_if(periods, is_wasteful_broadcast(periods, bridge)), "cust_sk"
        )
        .withColumns(
            {
                VALID_FROM: greatest(VALID_FROM, "effective_from"),
                VALID_TO: least(VALID_TO, "effective_to"),
            }
        )
        .filter(col(VALID_FROM) <= col(VALID_TO))
        .drop("cust_sk", "effective_from", "effective_to")
    )
