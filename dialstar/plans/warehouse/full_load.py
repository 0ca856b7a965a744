"""Full reloads of the entire star schema or of individual tables.

Each job loads the store at ``warehouse_dir``, or a new one in the cluster's shared directory. A
single-table job first loads any missing dimensions it depends on, and reloads the bridge table
if the bridge is older than a dimension it references.
"""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dialstar.business import CALENDAR_END, CALENDAR_START
from dialstar.operators.ordering import number_rows
from dialstar.operators.periods import Period
from dialstar.operators.stacking import symmetric_difference
from dialstar.plans.staging.cleanse import Staging
from dialstar.plans.warehouse.dimensions import CALENDAR, customer_versions
from dialstar.plans.warehouse.placement import daily_totals
from dialstar.plans.warehouse.staleness import (
    StalenessTracker,
    dimensions_of,
    reset_incremental_state,
)
from dialstar.plans.warehouse.writer import StarWriter, last_audit, warehouse_run
from dialstar.session import run_concurrently
from dialstar.sources import schemas
from dialstar.sources.schemas import Table
from dialstar.sources.scratch import scratch_scope
from dialstar.sources.store import Store

# Tables in a tier depend only on earlier tiers, so they can load concurrently.
LOAD_ORDER = (
    (schemas.DIM_DATE, schemas.DIM_PRODUCT, schemas.DIM_SERVICE, schemas.DIM_CUSTOMER),
    (schemas.DIM_CUSTOMER_PRODUCT, schemas.FACT_USAGE),
    (schemas.FACT_BILLING,),
)


def master_etl_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    calendar_start: date = CALENDAR_START,
    calendar_end: date = CALENDAR_END,
) -> DataFrame:
    """Rebuild all seven tables from staging, and return loaded and rejected row counts per table.

    The tables are committed atomically, so a failed run leaves the previous warehouse intact.
    Rerunning on the same input produces identical tables, including surrogate keys.
    """
    store = Store(spark, warehouse_dir)
    staging = Staging(spark, data_dir, verify=True)
    reload_tables(
        store, staging, schemas.STAR_TABLES, Period(calendar_start, calendar_end)
    )
    return last_audit(store).select(
        "table_name", "rows_loaded", "rows_rejected", "amount"
    )


def load_dim_date(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    calendar_start: date = CALENDAR_START,
    calendar_end: date = CALENDAR_END,
) -> DataFrame:
    """Reload the date dimension: one row per day, with its names, ISO week and fiscal periods.

    It is generated from the date range alone, so nothing is read from ``data_dir``.
    """
    calendar = Period(calendar_start, calendar_end)
    return _reload_and_read_table(
        spark, data_dir, warehouse_dir, schemas.DIM_DATE, calendar
    )


def load_dim_product(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reload the product dimension with the latest state of every product ever staged."""
    return _reload_and_read_table(spark, data_dir, warehouse_dir, schemas.DIM_PRODUCT)


def load_dim_service(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reload the service dimension from the staged price list."""
    return _reload_and_read_table(spark, data_dir, warehouse_dir, schemas.DIM_SERVICE)


def load_dim_customer(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the SCD Type 2 customer dimension from the full history of staged extracts."""
    return _reload_and_read_table(spark, data_dir, warehouse_dir, schemas.DIM_CUSTOMER)


def load_dim_customer_product(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reload the bridge table: one row per product assignment and customer version."""
    return _reload_and_read_table(
        spark, data_dir, warehouse_dir, schemas.DIM_CUSTOMER_PRODUCT
    )


def load_fact_billing(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reload the billing fact, using the customer version and assignment as of each issue date."""
    return _reload_and_read_table(spark, data_dir, warehouse_dir, schemas.FACT_BILLING)


def load_fact_usage(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reload the usage fact: quantity and revenue per customer version, service and day."""
    return _reload_and_read_table(spark, data_dir, warehouse_dir, schemas.FACT_USAGE)


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign usage records consecutive keys from 1, ordered by customer, start time and id."""
    records = Staging(spark, data_dir).usage.select(
        "cdr_id", "customer_id", "usage_start"
    )
    return number_rows(records, ["customer_id", "usage_start", "cdr_id"], "record_sk")


def reload_tables(
    store: Store,
    staging: Staging,
    tables: Collection[Table],
    calendar: Period = CALENDAR,
) -> None:
    """Rebuild the given tables from all staged rows, dimensions first, and commit."""
    with scratch_scope(store.spark), warehouse_run(store) as writer:
        write_star_tables(writer, staging, tables, calendar)


def write_star_tables(
    writer: StarWriter,
    staging: Staging,
    tables: Collection[Table],
    calendar: Period = CALENDAR,
) -> None:
    """Rebuild tables as in :func:`reload_tables`, leaving the commit to the caller."""
    if schemas.DIM_CUSTOMER in tables:
        reset_incremental_state(writer.store)
    StalenessTracker(writer.store).note_reload(
        set(tables) - {schemas.DIM_PRODUCT, schemas.DIM_SERVICE}
    )
    for tier in LOAD_ORDER:
        tier_tables = [table for table in tier if table in tables]
        steps = [
            partial(_load_table, writer, staging, table, calendar)
            for table in tier_tables
        ]
        run_concurrently(writer.store.spark, steps)


def open_or_load_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> Store:
    """Open the warehouse at ``warehouse_dir`` if given, or load a new one from ``data_dir``."""
    store = Store(spark, warehouse_dir)
    if not warehouse_dir:
        reload_tables(store, Staging(spark, data_dir, verify=True), schemas.STAR_TABLES)
    return store


def _load_table(
    writer: StarWriter, staging: Staging, table: Table, calendar: Period
) -> None:
    match table:
        case schemas.DIM_DATE:
            writer.write_calendar(calendar)
        case schemas.DIM_PRODUCT:
            _load_catalog(writer, table, staging.products)
        case schemas.DIM_SERVICE:
            _load_catalog(writer, table, staging.services)
        case schemas.DIM_CUSTOMER:
            writer.write_dimension(table, customer_versions(staging.customer_extracts))
        case schemas.DIM_CUSTOMER_PRODUCT:
            writer.write_bridge(staging.assignments)
        case schemas.FACT_BILLING:
            writer.write_billing(staging.invoices)
        case schemas.FACT_USAGE:
            records = staging.present(schemas.STG_CDR, sift=True)
            writer.write_usage(daily_totals(records, gather=True))


def _load_catalog(writer: StarWriter, table: Table, df: DataFrame) -> None:
    store = writer.store
    key_cols = [*table.natural_key, table.id]
    old_keys = store.read(table.name).select(*key_cols) if table.name in store else None
    new_keys = writer.write_dimension(table, df).select(*key_cols)
    if old_keys is not None:
        changed_keys = symmetric_difference(old_keys, new_keys).collect()
        StalenessTracker(store).note_catalog(table, [row[0] for row in changed_keys])


def _reload_and_read_table(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    table: Table,
    calendar: Period = CALENDAR,
) -> DataFrame:
    store = Store(spark, warehouse_dir)
    stale_dims = {dim for dim in dimensions_of(table) if _is_stale(store, dim)}
    reload_tables(
        store, Staging(spark, data_dir, verify=True), {table, *stale_dims}, calendar
    )
    return store.read(table.name).select(*table.columns)


def _is_stale(store: Store, table: Table) -> bool:
    """Return whether a table is missing or older than a dimension it references."""
    versions = (store.written_at(dimension.name) for dimension in dimensions_of(table))
    return store.written_at(table.name) < max([1, *versions])
