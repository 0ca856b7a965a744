"""Merge a daily snapshot of the source customers into the SCD Type 2 dimension."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from dialstar.business import BUSINESS_DATE
from dialstar.functions.dates import wall_clock
from dialstar.operators.constraints import count_duplicate_keys
from dialstar.plans.staging.cleanse import Staging, trim_customers
from dialstar.plans.warehouse.current_state import CUSTOMER_LOG
from dialstar.plans.warehouse.dimensions import CUSTOMER_HISTORY
from dialstar.plans.warehouse.full_load import reload_tables
from dialstar.plans.warehouse.staleness import StalenessTracker
from dialstar.plans.warehouse.writer import StarWriter, warehouse_run
from dialstar.sources.schemas import DIM_CUSTOMER, SRC_CUSTOMER, STG_CUSTOMER
from dialstar.sources.store import Store

_LAST_MERGE = "dim_customer.last_merge"


def merge_dim_customer(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_day: date | None = None,
) -> DataFrame:
    """Merge ``src_customer`` into the stored dimension, and return each version with its action.

    If the dimension is missing, it is loaded from staging first. ``run_day`` defaults to the
    later of the business date and the last staged load date. The fact and bridge tables are
    not updated; their next load points them to the new versions.
    """
    staging = Staging(spark, data_dir, verify=True)
    store = Store(spark, warehouse_dir)
    snapshot_ts = get_merge_timestamp(staging, run_day)
    if DIM_CUSTOMER.name not in store:
        reload_tables(store, staging, [DIM_CUSTOMER])
    with warehouse_run(store) as writer:
        return merge_snapshot(writer, staging.read(SRC_CUSTOMER), snapshot_ts)


def detect_customer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a merge: label each source customer new, changed or unchanged against staging."""
    staging = Staging(spark, data_dir)
    comparison = CUSTOMER_HISTORY.compare(
        trim_customers(staging.read(SRC_CUSTOMER)), staging.customers
    )
    return comparison.withColumnRenamed("customer_type_changed", "type_changed")


def get_merge_timestamp(staging: Staging, run_day: date | None) -> datetime:
    """Return the snapshot timestamp: the start of the run day, or the last staged load if later."""
    last_load = (
        staging.read(STG_CUSTOMER).agg(F.max("load_date")).first()[0] or datetime.min
    )
    if run_day and run_day < last_load.date():
        raise ValueError(
            f"Cannot merge {run_day}: staging already reflects {last_load.date()}."
        )
    return max(datetime.combine(run_day or BUSINESS_DATE, time.min), last_load)


def merge_snapshot(
    writer: StarWriter, snapshot: DataFrame, snapshot_ts: datetime
) -> DataFrame:
    """Expire changed versions, insert their replacements and return all versions.

    Changes are also appended to the customer log so that incremental runs preserve them. Raises
    ``ValueError`` if the snapshot has duplicate customer ids or is dated before a previous
    run, since either would create overlapping versions.
    """
    store, run_day = writer.store, snapshot_ts.date()
    existing = store.read(DIM_CUSTOMER.name)
    if (
        duplicate_count := count_duplicate_keys(snapshot, "customer_id")
        .first()
        .repeated_values
    ):
        raise ValueError(
            f"The snapshot holds {duplicate_count} customer ids more than once."
        )
    last_merge = datetime.fromisoformat(
        store.properties.get(_LAST_MERGE, datetime.min.isoformat())
    )
    last_day = max(
        existing.agg(F.max("effective_from")).first()[0] or date.min, last_merge.date()
    )
    if run_day < last_day:
        raise ValueError(
            f"Cannot merge {run_day}: the dimension already reflects {last_day}."
        )

    merged = CUSTOMER_HISTORY.merge(
        existing, trim_customers(snapshot), run_day, DIM_CUSTOMER.id
    )
    with_keys = writer.write_dimension(DIM_CUSTOMER, merged)
    # Order these log entries just after all known extracts and merges, and before future extracts.
    logged_at = max(snapshot_ts, last_merge) + timedelta(microseconds=1)
    changed = with_keys.filter(~col("action").isin("kept", "closed"))
    CUSTOMER_LOG.append(store, _as_extracts(changed, logged_at))
    StalenessTracker(store).note_versions(changed)
    store.properties[_LAST_MERGE] = logged_at.isoformat()
    return with_keys.select(*DIM_CUSTOMER.columns, "action")


def _as_extracts(versions: DataFrame, load_ts: datetime) -> DataFrame:
    return versions.select(
        CUSTOMER_HISTORY.key,
        *CUSTOMER_HISTORY.tracked,
        col("effective_from").alias(CUSTOMER_HISTORY.born),
        wall_clock(load_ts).alias("load_date"),
    )
