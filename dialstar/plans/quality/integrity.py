"""Validate a stored warehouse against the keys and constraints of its star schema."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, date_sub, lead

from dialstar.functions.dates import coalesce_end_date
from dialstar.operators.constraints import (
    count_orphans,
    count_duplicate_keys,
    count_violations,
)
from dialstar.operators.stacking import with_labels, union_by_name
from dialstar.plans.warehouse.full_load import open_or_load_warehouse
from dialstar.sources.schemas import DIM_CUSTOMER, STAR_TABLES, Table
from dialstar.sources.store import Store


def check_warehouse_integrity(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count violations of the star schema's unique, foreign key and not-null constraints.

    ``rule`` is 'not_null', 'unique', 'references' or, for SCD Type 2 customer versions, 'history'.
    Loads never reject customers, so a null phone number, region or type is reported here.
    """
    store = open_or_load_warehouse(spark, data_dir, warehouse_dir)
    reports = [_table_report(store, table) for table in STAR_TABLES]
    reports.append(_history_report(store.read(DIM_CUSTOMER.name)))
    return union_by_name(reports).select(
        "table_name", "rule", "column_name", "violations"
    )


def _table_report(store: Store, table: Table) -> DataFrame:
    df = store.read(table.name)
    null_rules = {
        field.name: col(field.name).isNull() for field in table.fields if field.required
    }
    reports = [
        with_labels(count_violations(df, null_rules, "column_name"), rule="not_null")
    ]
    for key in ([table.id], table.natural_key):
        duplicate_counts = count_duplicate_keys(df, *key).withColumnRenamed(
            "surplus_rows", "violations"
        )
        reports.append(
            with_labels(duplicate_counts, rule="unique", column_name=", ".join(key))
        )
    for field in table.fields:
        if parent := field.references:
            orphan_counts = count_orphans(
                df, field.name, store.read(parent.name), parent.id
            )
            reports.append(
                with_labels(orphan_counts, rule="references", column_name=field.name)
            )
    return with_labels(union_by_name(reports), table_name=table.name)


def _history_report(versions: DataFrame) -> DataFrame:
    """Check that each version ends the day before the next starts and only the last is current."""
    version_window = Window.partitionBy("customer_id").orderBy("effective_from")
    history_df = versions.withColumn(
        "next_from", lead("effective_from").over(version_window)
    )
    rules = {
        "effective_to": col("effective_to")
        != coalesce_end_date(date_sub("next_from", 1)),
        "is_current": col("is_current") != col("next_from").isNull(),
    }
    counts = count_violations(history_df, rules, "column_name")
    return with_labels(counts, table_name=DIM_CUSTOMER.name, rule="history")
