"""Validate staged tables against the constraints declared in their schemas.

Unless a job states otherwise, all staged rows are checked, including superseded and duplicate rows.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, trim

from dialstar.operators.constraints import (
    count_orphans,
    count_duplicate_keys,
    count_violations,
    find_rows_with_duplicate_values,
    find_invalid_values,
)
from dialstar.operators.latest import latest_per_key
from dialstar.operators.stacking import with_labels, union_by_name
from dialstar.plans.staging.cleanse import Staging
from dialstar.plans.warehouse.placement import daily_totals, cast_usage_totals
from dialstar.sources.schemas import (
    FACT_USAGE,
    STAGED_FEEDS,
    STAGED_TABLES,
    Field,
    Table,
)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each required column of the staged feeds, in one scan per table."""
    staging, reports = Staging(spark, data_dir), []
    for table in STAGED_FEEDS:
        rules = {
            field.name: col(field.name).isNull()
            for field in table.fields
            if field.required
        }
        counts = count_violations(staging.read(table), rules, "column_name")
        reports.append(with_labels(counts, table_name=table.name))
    return union_by_name(reports)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repeated ids, phone numbers, product codes and service names.

    Ids are checked over all staged rows. The others are trimmed and checked over the present
    state, where a repeat means that two customers or products share a value.
    """
    return union_by_name(
        with_labels(
            count_duplicate_keys(df, "value"), table_name=table.name, column_name=column
        )
        for table, column, df in _uniqueness_checks(Staging(spark, data_dir))
    )


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate rows counted by :func:`check_unique` so they can be fixed.

    Every record with a duplicate ``value`` is listed. ``copies`` is the row count for its id and
    load, and ``holders`` is the total number of rows with that value.
    """
    reports = []
    for table, column, df in _uniqueness_checks(Staging(spark, data_dir)):
        duplicates = find_rows_with_duplicate_values(
            df, "value", "source_id", is_id=column == table.id
        )
        report = duplicates.withColumn("value", col("value").cast("string"))
        reports.append(with_labels(report, table_name=table.name, column_name=column))
    return union_by_name(reports)


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan rows that reference a customer, product or service that was never staged."""
    staging, reports = Staging(spark, data_dir), []
    for table, field in _staged_fields():
        if parent := field.references:
            counts = count_orphans(
                staging.read(table), field.name, staging.read(parent), parent.id
            )
            reports.append(
                with_labels(counts, table_name=table.name, column_name=field.name)
            )
    return union_by_name(reports)


def check_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the customer and product types that are not exactly 'Prepaid' or 'Postpaid'."""
    staging, reports = Staging(spark, data_dir), []
    for table, field in _staged_fields():
        if field.allowed:
            invalid_df = find_invalid_values(
                staging.read(table), field.name, field.allowed
            )
            reports.append(
                with_labels(invalid_df, table_name=table.name, column_name=field.name)
            )
    return union_by_name(reports)


def check_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count strings over their maximum length and daily usage totals that overflow their type."""
    staging, reports = Staging(spark, data_dir), []
    for table in STAGED_TABLES:
        bounded_fields = [field for field in table.fields if field.max_length]
        if rules := {
            field.name: length(field.name) > field.max_length
            for field in bounded_fields
        }:
            counts = count_violations(staging.read(table), rules, "column_name")
            reports.append(with_labels(counts, table_name=table.name))
    overflow_rules = {
        name: cast_total.isNull() for name, cast_total in cast_usage_totals().items()
    }
    counts = count_violations(
        daily_totals(staging.usage), overflow_rules, "column_name"
    )
    reports.append(with_labels(counts, table_name=FACT_USAGE.name))
    return union_by_name(reports).drop("rows_checked")


def _uniqueness_checks(staging: Staging) -> Iterator[tuple[Table, str, DataFrame]]:
    """Yield the table, column name and rows (id, load date, value) for each unique constraint."""

    def select_check_columns(table: Table, df: DataFrame, value: Column) -> DataFrame:
        load_date = (
            col("load_date")
            if table.is_append_only
            else lit(None).cast("timestamp_ntz")
        )
        return df.select(table.id, load_date, value).toDF(
            "source_id", "load_date", "value"
        )

    for table in STAGED_TABLES:
        df = staging.read(table)
        if table.is_append_only:
            yield table, table.id, select_check_columns(table, df, col(table.id))
            df = latest_per_key(
                staging.without_overruled(table, df), [table.id], "load_date"
            )
        for field in table.fields:
            if field.unique:
                yield table, field.name, select_check_columns(
                    table, df, trim(field.name)
                )


def _staged_fields() -> list[tuple[Table, Field]]:
    return [(table, field) for table in STAGED_TABLES for field in table.fields]
