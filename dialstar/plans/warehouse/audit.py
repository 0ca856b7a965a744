"""Post-load audits: rejected rows, amount reconciliation and table previews."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, struct, to_json

from dialstar.functions.amounts import REVENUE_TOTAL, total
from dialstar.functions.dates import month_start
from dialstar.operators.ordering import top_n_rows
from dialstar.operators.stacking import with_labels, union_by_name
from dialstar.plans.staging.cleanse import Staging
from dialstar.plans.warehouse.full_load import open_or_load_warehouse
from dialstar.plans.warehouse.placement import join_customer_versions, get_rejected_rows
from dialstar.plans.warehouse.star import StagedStar, open_star
from dialstar.sources.schemas import (
    DIM_CUSTOMER_PRODUCT,
    DIM_DATE,
    FACT_BILLING,
    FACT_USAGE,
    STAGED_FEEDS,
    STAR_TABLES,
)
from dialstar.sources.store import Store

LOAD_REJECTS = "load_rejects"


def load_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return every assignment, invoice and daily usage total that a load rejects.

    Each appears once, with the first reason that applies: 'outside_calendar', 'no_customer',
    'no_product', 'no_assignment', 'no_service' or 'overflow'. No warehouse is built, so this
    also serves as a dry run.
    """
    star = StagedStar(Staging(spark, data_dir, verify=True))
    assignments = join_customer_versions(star.placed_assignments, star.versions)
    rejected_dfs = [
        get_rejected_rows(assignments, DIM_CUSTOMER_PRODUCT),
        get_rejected_rows(star.placed_invoices, FACT_BILLING),
        get_rejected_rows(star.placed_usage, FACT_USAGE),
    ]
    return Store(spark, output_dir).publish(LOAD_REJECTS, union_by_name(rejected_dfs))


def load_reconciliation(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reconcile each month's staged invoices and usage with the fact tables.

    ``unloaded_amount`` is the difference, which the month's rejects should fully account for.
    """
    staging = Staging(spark, data_dir)
    star = open_star(staging, warehouse_dir)
    issue_date_col = "invoice_issued_date"
    billing = _reconcile(
        _monthly_totals(staging.invoices, issue_date_col, "total_charge"),
        _monthly_totals(star.billing, issue_date_col, "total_charge"),
    )
    usage = _reconcile(
        _monthly_totals(staging.usage, "usage_start", "charge"),
        _monthly_totals(star.usage, "usage_date", "total_revenue"),
    )
    return union_by_name(
        [
            with_labels(billing, table_name=FACT_BILLING.name),
            with_labels(usage, table_name=FACT_USAGE.name),
        ]
    )


def preview_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None, count: int = 3
) -> DataFrame:
    """Return the first rows of each loaded table, by natural key, to spot-check a load."""
    store = open_or_load_warehouse(spark, data_dir, warehouse_dir)
    return union_by_name(
        preview(
            store.read(table.name).select(*table.columns),
            table.name,
            table.natural_key,
            count,
        )
        for table in STAR_TABLES
        if table != DIM_DATE
    )


def preview_staging(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Return the first rows of each staged feed, before and after cleansing."""
    staging = Staging(spark, data_dir)
    cleansed = (staging.customers, staging.assignments, staging.invoices, staging.usage)
    previews = []
    for table, view in zip(STAGED_FEEDS, cleansed, strict=True):
        previews += [
            preview(staging.read(table), table.name, [table.id, "load_date"], count),
            preview(view, table.name.replace("stg_", "cleansed_"), [table.id], count),
        ]
    return union_by_name(previews)


def preview(
    df: DataFrame, table_name: str, key_cols: Sequence[str], count: int
) -> DataFrame:
    """Return the first rows in key order, each as a ``|``-delimited key and a JSON string."""
    preview_df = top_n_rows(df, key_cols, count).select(
        "position",
        concat_ws("|", *key_cols).alias("row_key"),
        to_json(struct(*df.columns), {"ignoreNullFields": "false"}).alias("row_text"),
    )
    return with_labels(preview_df, table_name=table_name)


def _monthly_totals(df: DataFrame, date_col: str, amount_col: str) -> DataFrame:
    return df.groupBy(month_start(date_col)).agg(
        F.count("*"), total(amount_col, REVENUE_TOTAL)
    )


def _reconcile(source: DataFrame, loaded: DataFrame) -> DataFrame:
    source = source.toDF("month", "source_records", "source_amount")
    loaded = loaded.toDF("month", "fact_rows", "loaded_amount")
    unloaded = (col("source_amount") - col("loaded_amount")).cast(REVENUE_TOTAL)
    return (
        source.join(loaded, "month", "full")
        .fillna(0)
        .withColumn("unloaded_amount", unloaded)
    )
