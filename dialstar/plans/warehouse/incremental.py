"""Incrementally load a stored warehouse with the rows staged since its last run.

A run first upserts the new rows into the current-state tables and updates the dimensions.
It then repeats the dimension lookups only for the assignments, invoices and daily totals
affected by either step.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from dialstar.business import BUSINESS_DATE
from dialstar.functions.amounts import (
    INVOICE_TOTAL,
    QUANTITY_TOTAL,
    REVENUE_TOTAL,
    total,
)
from dialstar.functions.dates import day_of, month_start
from dialstar.operators.stacking import with_labels, union_by_name
from dialstar.operators.upserts import ChangeSet
from dialstar.plans.staging.cleanse import Staging
from dialstar.plans.staging.extract import is_after_high_water_mark
from dialstar.plans.warehouse import amendments
from dialstar.plans.warehouse import current_state as state
from dialstar.plans.warehouse.dimensions import CALENDAR
from dialstar.plans.warehouse.staleness import (
    APPEND_POSITIONS_KEY,
    HIGH_WATER_MARKS_KEY,
    StalenessTracker,
)
from dialstar.plans.warehouse.star import StoredStar
from dialstar.plans.warehouse.writer import StarWriter, last_audit, warehouse_run
from dialstar.session import run_concurrently
from dialstar.sources import schemas
from dialstar.sources.schemas import Table
from dialstar.sources.scratch import scratch_scope
from dialstar.sources.store import Store

log = logging.getLogger(__name__)

INCREMENTAL_TABLES = (*schemas.STAGED_FEEDS, schemas.STG_PRODUCT)
# Default catch-up cutoffs: the start of the month and the start of the last complete day.
CATCH_UP_CUTOFFS = tuple(
    datetime.combine(day, time.min)
    for day in (BUSINESS_DATE.replace(day=1), BUSINESS_DATE - timedelta(days=1))
)

# New rows by staging table. Tables with no new rows are omitted.
NewRowsByTable = dict[Table, DataFrame]


def load_increment(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    up_to: datetime | None = None,
) -> DataFrame:
    """Load the rows staged since the last run and return change counts for each table.

    ``rows_rejected`` counts only newly rejected rows. A warehouse's first run, and the first after
    a customer history rebuild, load all staged rows. Without a ``warehouse_dir``, the run uses a
    new warehouse seeded with the rows staged before the last complete day.
    """
    staging = Staging(spark, data_dir, verify=True)
    store = Store(spark, warehouse_dir)
    if not warehouse_dir:
        apply_increment(store, staging, CATCH_UP_CUTOFFS[-1])
    apply_increment(store, staging, up_to)
    rows_inserted = col("rows_loaded").alias("rows_inserted")
    count_cols = [rows_inserted, "rows_updated", "rows_removed", "rows_rejected"]
    return last_audit(store).select("table_name", *count_cols)


def incremental_daily_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    limits: Sequence[datetime] = CATCH_UP_CUTOFFS,
) -> DataFrame:
    """Catch up a warehouse in several runs and return fact totals by month and region.

    Runs once for each ``load_date`` cutoff in ``limits``, then once more for the remaining rows.
    The result matches a full rebuild except for surrogate key values.
    """
    staging = Staging(spark, data_dir, verify=True)
    store = Store(spark, warehouse_dir)
    for cutoff in (*limits, None):
        apply_increment(store, staging, cutoff)
    return _fact_summary(StoredStar(store))


def apply_increment(store: Store, staging: Staging, up_to: datetime | None) -> None:
    """Load the rows after each table's high-water mark, up to the optional ``up_to`` cutoff.

    Late-arriving rows appended by a staging job since the last run are included, even if dated
    before the mark. ``up_to`` is ignored after a reload, which has already read all staged rows.
    The marks are committed atomically with the tables, so an interrupted run can be retried
    without data loss or double counting.
    """
    marks, is_first_run = (
        high_water_marks(store),
        HIGH_WATER_MARKS_KEY not in store.properties,
    )
    if StalenessTracker(store).is_ahead_of_marks or (is_first_run and store.version):
        up_to = None
    positions, new_rows = store.properties.get(APPEND_POSITIONS_KEY, {}), {}
    for table in INCREMENTAL_TABLES:
        mark = marks.get(table.name)
        df = staging.read(table).filter(
            is_after_high_water_mark("load_date", mark, up_to)
        )
        appended_df = staging.read_appended(table, positions.get(table.name, 0))
        if mark and appended_df is not None:
            df = df.unionByName(
                appended_df.filter(~is_after_high_water_mark("load_date", mark))
            )
        new_rows[table] = staging.without_overruled(table, df)
    new_marks = _max_load_dates(new_rows)
    if not is_first_run:
        new_rows = {
            table: df for table, df in new_rows.items() if table.name in new_marks
        }

    with scratch_scope(store.spark), warehouse_run(store) as writer:
        _IncrementalRun(writer, new_rows, staging.services, is_first_run).run()
        marks |= {
            name: max(mark, marks.get(name, mark)) for name, mark in new_marks.items()
        }
        store.properties[HIGH_WATER_MARKS_KEY] = {
            name: mark.isoformat() for name, mark in marks.items()
        }
        store.properties[APPEND_POSITIONS_KEY] = {
            table.name: staging.append_position(table) for table in INCREMENTAL_TABLES
        }
    log.info("High-water marks are now %s", store.properties[HIGH_WATER_MARKS_KEY])


def high_water_marks(store: Store) -> dict[str, datetime]:
    """Return the latest ``load_date`` processed so far for each staging table."""
    stored_marks = store.properties.get(HIGH_WATER_MARKS_KEY, {})
    return {name: datetime.fromisoformat(mark) for name, mark in stored_marks.items()}


def _max_load_dates(new_rows: NewRowsByTable) -> dict[str, datetime]:
    load_dates_df = union_by_name(
        with_labels(df.select("load_date"), table=table.name)
        for table, df in new_rows.items()
    )
    return dict(load_dates_df.groupBy("table").agg(F.max("load_date")).collect())


class _IncrementalRun:
    """A single incremental run. Each step records its changes for downstream steps."""

    def __init__(
        self,
        writer: StarWriter,
        new_rows: NewRowsByTable,
        services_df: DataFrame,
        is_first_run: bool,
    ):
        self._writer, self._store = writer, writer.store
        self._arrivals = new_rows
        self._services = services_df
        self._is_first = is_first_run
        self._stale = StalenessTracker(self._store)
        self._changed: dict[Table, list[DataFrame]] = {
            table: [] for table in INCREMENTAL_TABLES
        }
        self._turns = list(map(amendments.version_turns, self._stale.merged_versions()))
        self._holding_turns: list[DataFrame] = []

    def run(self) -> None:
        """Load each table's new rows concurrently, then update the fact tables."""
        spark = self._store.spark
        feed_steps = {
            schemas.STG_BILLING: self._take_invoices,
            schemas.STG_CDR: self._take_usage,
        }
        run_concurrently(
            spark, [self._update_dimensions, *self._with_arrivals(feed_steps)]
        )
        run_concurrently(spark, [self._update_billing, self._update_usage])
        self._stale.clear()

    def _with_arrivals(self, steps: Mapping[Table, Callable]) -> list[Callable]:
        return [step for table, step in steps.items() if table in self._arrivals]

    def _update_dimensions(self) -> None:
        steps = self._with_arrivals(
            {
                schemas.STG_PRODUCT: self._take_products,
                schemas.STG_CUSTOMER: self._take_customers,
                schemas.STG_CUSTOMER_PRODUCT: self._take_assignments,
            }
        )
        steps.append(lambda: self._update_catalog(schemas.DIM_SERVICE, self._services))
        if schemas.DIM_DATE.name not in self._store:
            steps.append(lambda: self._writer.write_calendar(CALENDAR))
        run_concurrently(self._store.spark, steps)
        self._update_bridge()

    def _take_products(self) -> None:
        state.upsert_latest(
            self._store, state.PRODUCTS, self._arrivals[schemas.STG_PRODUCT]
        )
        products_df = self._store.read(state.PRODUCTS.name).drop("load_date")
        self._update_catalog(schemas.DIM_PRODUCT, products_df)

    def _update_catalog(self, table: Table, catalog_df: DataFrame) -> None:
        if table.name not in self._store:
            self._writer.write_dimension(table, catalog_df)
            return
        changes = self._writer.amend_dimension(
            table, self._store.read(table.name), catalog_df
        )
        for inserts_and_deletes_df in _get_inserts_and_deletes(changes):
            key_rows = inserts_and_deletes_df.select(*table.natural_key).collect()
            self._stale.note_catalog(table, [row[0] for row in key_rows])

    def _take_customers(self) -> None:
        changes = state.upsert_customers(
            self._writer, self._arrivals[schemas.STG_CUSTOMER]
        )
        self._turns += map(amendments.version_turns, _get_inserts_and_deletes(changes))

    def _take_assignments(self) -> None:
        table = schemas.STG_CUSTOMER_PRODUCT
        new_df = self._arrivals[table]
        self._note(
            table, state.upsert_latest(self._store, state.ASSIGNMENTS, new_df), new_df
        )

    def _take_invoices(self) -> None:
        new_df = self._arrivals[schemas.STG_BILLING]
        self._note(
            schemas.STG_BILLING, state.absorb_invoices(self._store, new_df), new_df
        )

    def _take_usage(self) -> None:
        new_df = self._arrivals[schemas.STG_CDR]
        dated_df = new_df.withColumn("usage_date", day_of("usage_start"))
        self._note(schemas.STG_CDR, state.absorb_usage(self._store, new_df), dated_df)

    def _note(self, table: Table, changes: ChangeSet | None, new_df: DataFrame) -> None:
        if changes:
            self._changed[table].append(changes.rows)
        # A reload may have stored one of the new rows before a later row superseded it.
        if self._stale.is_ahead_of_marks:
            self._changed[table].append(new_df)

    def _update_bridge(self) -> None:
        if self._needs_all(schemas.DIM_CUSTOMER_PRODUCT):
            self._writer.write_bridge(
                self._store.read(state.ASSIGNMENTS.name).drop("load_date")
            )
            return
        changed_dfs = self._changed[schemas.STG_CUSTOMER_PRODUCT]
        product_ids = self._stale.catalog_ids(schemas.DIM_PRODUCT)
        if changes := amendments.update_bridge(
            self._writer, changed_dfs, self._turns, product_ids
        ):
            self._holding_turns.append(amendments.find_holding_change_dates(changes))

    def _update_billing(self) -> None:
        if self._needs_all(schemas.FACT_BILLING):
            self._writer.write_billing(self._store.read(state.INVOICES.name))
        else:
            changed_dfs = self._changed[schemas.STG_BILLING]
            amendments.update_billing_facts(
                self._writer, changed_dfs, self._turns + self._holding_turns
            )

    def _update_usage(self) -> None:
        if self._needs_all(schemas.FACT_USAGE):
            self._writer.write_usage(self._store.read(state.DAILY_USAGE.name))
        else:
            changed_dfs = self._changed[schemas.STG_CDR]
            service_ids = self._stale.catalog_ids(schemas.DIM_SERVICE)
            amendments.update_usage_facts(
                self._writer, changed_dfs, self._turns, service_ids
            )

    def _needs_all(self, table: Table) -> bool:
        return self._is_first or self._stale.is_outdated(table)


def _get_inserts_and_deletes(changes: ChangeSet | None) -> list[DataFrame]:
    """Return the inserted and deleted rows, if any. Updates do not affect foreign keys."""
    return (
        [changes.came_or_went]
        if changes and (changes.inserted or changes.removed)
        else []
    )


def _fact_summary(star: StoredStar) -> DataFrame:
    billing_df = star.billing.groupBy("month", "region").agg(
        count("*").alias("fact_rows"),
        total("total_charge", REVENUE_TOTAL).alias("amount"),
        total("amount_paid", INVOICE_TOTAL).alias("amount_paid"),
    )
    usage_df = star.usage.groupBy(
        month_start("usage_date").alias("month"), "region"
    ).agg(
        count("*").alias("fact_rows"),
        total("total_revenue", REVENUE_TOTAL).alias("amount"),
        total("total_quantity", QUANTITY_TOTAL).alias("quantity"),
    )
    return union_by_name(
        [
            with_labels(billing_df, table_name=schemas.FACT_BILLING.name),
            with_labels(usage_df, table_name=schemas.FACT_USAGE.name),
        ]
    )
