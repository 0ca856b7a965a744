"""Nightly load: merge today's customer snapshot, then reload the dependent tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from dialstar.functions.amounts import INVOICE_TOTAL, REVENUE_TOTAL, total
from dialstar.plans.staging.cleanse import Staging
from dialstar.plans.warehouse.customer_merge import get_merge_timestamp, merge_snapshot
from dialstar.plans.warehouse.full_load import reload_tables, write_star_tables
from dialstar.plans.warehouse.writer import warehouse_run
from dialstar.sources.schemas import (
    DIM_CUSTOMER,
    DIM_CUSTOMER_PRODUCT,
    DIM_DATE,
    FACT_BILLING,
    FACT_USAGE,
    SRC_CUSTOMER,
    STAR_TABLES,
)
from dialstar.sources.scratch import scratch_scope
from dialstar.sources.store import Store


def nightly_warehouse_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    run_day: date | None = None,
) -> DataFrame:
    """Merge ``src_customer`` into the stored history, then reload catalogs, bridge and facts.

    Both steps share one commit, and existing customer versions and their surrogate keys are
    preserved. Any missing tables are first built from staging. Returns each customer version with
    totals for the assignments, invoices and usage that now reference it.
    """
    staging = Staging(spark, data_dir, verify=True)
    store = Store(spark, warehouse_dir)
    merge_ts = get_merge_timestamp(staging, run_day)
    preserved_tables = {DIM_DATE, DIM_CUSTOMER}
    if missing_tables := [table for table in STAR_TABLES if table.name not in store]:
        reload_tables(store, staging, missing_tables)
    with scratch_scope(spark), warehouse_run(store) as writer:
        merge_snapshot(writer, staging.read(SRC_CUSTOMER), merge_ts)
        write_star_tables(writer, staging, set(STAR_TABLES) - preserved_tables)
    return version_activity(store)


def version_activity(store: Store) -> DataFrame:
    """Return each stored customer version with counts and totals of the rows that reference it."""
    row_count = count("*")
    measures_by_table = {
        DIM_CUSTOMER_PRODUCT: {"assignments": row_count},
        FACT_BILLING: {
            "invoices": row_count,
            "billed": total("total_charge", INVOICE_TOTAL),
        },
        FACT_USAGE: {
            "usage_rows": row_count,
            "usage_revenue": total("total_revenue", REVENUE_TOTAL),
        },
    }
    versions_df = store.read(DIM_CUSTOMER.name).select(
        "cust_sk",
        "customer_id",
        "effective_from",
        "effective_to",
        "region",
        "customer_type",
    )
    for table, measures in measures_by_table.items():
        agg_exprs = [measure.alias(name) for name, measure in measures.items()]
        totals_df = store.read(table.name).groupBy("cust_sk").agg(*agg_exprs)
        versions_df = versions_df.join(totals_df, "cust_sk", "left")
    return versions_df.fillna(0)
