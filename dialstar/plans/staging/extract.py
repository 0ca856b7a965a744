"""Full and incremental extracts of source tables into staging."""

import logging
from collections.abc import Sequence
from datetime import datetime, time, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from dialstar.business import BUSINESS_DATE
from dialstar.functions.dates import wall_clock
from dialstar.operators.latest import latest_per_key
from dialstar.operators.stacking import with_labels, union_by_name
from dialstar.plans.staging.rulings import apply_tie_breaks, record_tie_breaks
from dialstar.session import run_concurrently
from dialstar.sources.inputs import Inputs
from dialstar.sources.literals import literal_table
from dialstar.sources.schemas import (
    SRC_CUSTOMER,
    STAGED_TABLES,
    STG_BILLING,
    STG_CDR,
    STG_CUSTOMER,
    STG_CUSTOMER_PRODUCT,
    Table,
    derive_source_table,
)
from dialstar.sources.scratch import materialize
from dialstar.sources.store import Store

log = logging.getLogger(__name__)

# The nightly run that follows the business date.
NEXT_RUN_TIME = datetime.combine(BUSINESS_DATE + timedelta(days=1), time(hour=2))

EXTRACT_AUDIT = "extract_audit"
_AUDIT_SCHEMA = (
    "table_name string, run_time timestamp_ntz, rows_staged bigint, mark timestamp_ntz"
)


def stage_customer_changes(
    spark: SparkSession,
    data_dir: str,
    staging_dir: str | None = None,
    run_time: datetime = NEXT_RUN_TIME,
    source_system: str = "crm_delta",
) -> DataFrame:
    """Append the source customers changed since the high-water mark to staging, and return them.

    The high-water mark is the maximum staged ``last_updated``, so it advances atomically with the
    data and reruns are idempotent. If ``staging_dir`` has no ``stg_customer`` yet, it is copied
    from ``data_dir``. The row count and new high-water mark are written to ``extract_audit``.
    """
    inputs = Inputs(spark, data_dir, verify=True)
    store = Store(spark, staging_dir)
    source_df = inputs.read(SRC_CUSTOMER)
    table_name = STG_CUSTOMER.name
    staging = Inputs(spark, store.root, verify=True)
    if STG_CUSTOMER in staging:
        high_water_mark = get_high_water_mark(staging.read(STG_CUSTOMER))
    else:
        copy_result = store.append(
            table_name, inputs.read(STG_CUSTOMER), mark=F.max("last_updated")
        )
        high_water_mark = copy_result.metrics["mark"]
        store.commit()

    changed_df = source_df.filter(
        is_after_high_water_mark("last_updated", high_water_mark, run_time)
    )
    batch_df = with_audit_columns(changed_df, run_time, source_system)
    write_result = store.append(table_name, batch_df, mark=F.max("last_updated"))
    record_tie_breaks(store, STG_CUSTOMER, store.read(table_name, only=write_result))
    _append_extract_audit(
        store,
        [
            (
                table_name,
                run_time,
                write_result.rows,
                write_result.metrics["mark"] or high_water_mark,
            )
        ],
    )
    store.commit()
    return store.read(table_name, only=write_result)


def stage_source_tables(
    spark: SparkSession,
    data_dir: str,
    staging_dir: str | None = None,
    run_time: datetime = NEXT_RUN_TIME,
    source_system: str = "full_extract",
    convert: bool = False,
) -> DataFrame:
    """Stage a full extract of all six ``src_`` tables, and return the row count per table.

    The service catalog is overwritten; the others are appended with audit columns. Rerunning
    with an already processed ``run_time`` stages nothing. With ``convert``, columns are renamed
    and cast to the declared schema; otherwise any schema mismatch is an error.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, staging_dir)

    def stage_table(table: Table) -> tuple:
        source_table = derive_source_table(table)
        raw_df = inputs.read_unchecked(source_table)
        df = source_table.convert(raw_df) if convert else source_table.conform(raw_df)
        if table.is_append_only:
            write_result = store.append(
                table.name, with_audit_columns(df, run_time, source_system)
            )
        else:
            write_result = store.replace(table.name, df)
        return table.name, run_time, write_result.rows, None

    completed_runs = store.properties.setdefault("full_extracts", [])
    if run_time.isoformat() not in completed_runs:
        audit_rows = run_concurrently(
            spark, [partial(stage_table, table) for table in STAGED_TABLES]
        )
        _append_extract_audit(store, audit_rows)
        completed_runs.append(run_time.isoformat())
        store.commit()
    return store.read(EXTRACT_AUDIT).filter(col("run_time") == wall_clock(run_time))


def stage_source_deltas(
    spark: SparkSession,
    data_dir: str,
    staging_dir: str | None = None,
    run_time: datetime = NEXT_RUN_TIME,
    source_system: str = "source_delta",
) -> DataFrame:
    """Incrementally stage new and changed assignments, invoices and usage records.

    Assignments are filtered by high-water mark. Invoices and usage have no change timestamp or
    monotonic id, so each row is compared with the latest staged row for its id. All three tables
    are committed atomically, and reruns are idempotent. Returns one row per appended record;
    row counts and the new high-water mark are written to ``extract_audit``.
    """
    inputs = Inputs(spark, data_dir, verify=True)
    store = Store(spark, staging_dir)
    staging = Inputs(spark, store.root, verify=True)

    def stage_table(table: Table) -> tuple[tuple, DataFrame]:
        staged_df = (
            staging.read(table)
            if table in staging
            else literal_table(spark, [], table.schema)
        )
        source_df = inputs.read(derive_source_table(table))
        changed_df, high_water_mark = _find_changed_rows(
            source_df, apply_tie_breaks(store, table, staged_df), run_time
        )
        batch_df = materialize(with_audit_columns(changed_df, run_time, source_system))
        metrics = (
            {"mark": F.max("last_updated")} if "last_updated" in table.columns else {}
        )
        write_result = store.append(table.name, table.conform(batch_df), **metrics)
        record_tie_breaks(store, table, batch_df)
        source_id = col(table.id).alias("source_id")
        report = batch_df.select(source_id, "customer_id", "is_new", "load_date")
        audit_row = (
            table.name,
            run_time,
            write_result.rows,
            write_result.metrics.get("mark") or high_water_mark,
        )
        return audit_row, with_labels(report, table_name=table.name)

    tasks = [
        partial(stage_table, table)
        for table in (STG_CUSTOMER_PRODUCT, STG_BILLING, STG_CDR)
    ]
    audit_rows, reports = zip(*run_concurrently(spark, tasks))
    _append_extract_audit(store, audit_rows)
    store.commit()
    return union_by_name(reports)


def _find_changed_rows(
    source_df: DataFrame, staged_df: DataFrame, run_time: datetime
) -> tuple[DataFrame, datetime | None]:
    """Return new and changed rows with an ``is_new`` flag, and the high-water mark, if any."""
    id_column = source_df.columns[0]
    high_water_mark = None
    if "last_updated" in source_df.columns:
        high_water_mark = get_high_water_mark(staged_df)
        existing_df = staged_df.select(id_column, lit(True).alias("known")).distinct()
        is_changed = is_after_high_water_mark("last_updated", high_water_mark, run_time)
    else:
        row_struct = struct(*source_df.columns)
        latest_df = latest_per_key(staged_df, [id_column], "load_date")
        existing_df = latest_df.select(id_column, row_struct.alias("known"))
        is_changed = ~row_struct.eqNullSafe(col("known"))
    changed_df = source_df.join(existing_df, id_column, "left").filter(is_changed)
    return (
        changed_df.withColumn("is_new", col("known").isNull()).drop("known"),
        high_water_mark,
    )


def get_high_water_mark(staged_df: DataFrame) -> datetime | None:
    """Return the timestamp of the latest source change that has been staged."""
    return staged_df.agg(F.max("last_updated")).first()[0]


def is_after_high_water_mark(
    column: str, high_water_mark: datetime | None, upper_bound: datetime | None = None
) -> Column:
    """Build ``high_water_mark < column <= upper_bound`` in a form that allows predicate pushdown.

    A bound of None is ignored. The predicate is false where the column is null.
    """
    predicate = col(column).isNotNull()
    if high_water_mark:
        predicate &= col(column) > wall_clock(high_water_mark)
    if upper_bound:
        predicate &= col(column) <= wall_clock(upper_bound)
    return predicate


def with_audit_columns(
    df: DataFrame, run_time: datetime, source_system: str
) -> DataFrame:
    """Add the ``load_date`` and ``source_system`` audit columns."""
    audit_columns = {
        "load_date": wall_clock(run_time),
        "source_system": lit(source_system),
    }
    return df.withColumns(audit_columns)


def _append_extract_audit(store: Store, audit_rows: Sequence[tuple]) -> None:
    for table_name, _, row_count, high_water_mark in audit_rows:
        log.info(
            "Staged %d rows in %s; high-water mark: %s",
            row_count,
            table_name,
            high_water_mark,
        )
    store.append(EXTRACT_AUDIT, literal_table(store.spark, audit_rows, _AUDIT_SCHEMA))
