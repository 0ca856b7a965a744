"""Dimension lookups for assignments, invoices and daily usage.

Each lookup keeps every input row and adds the columns of the matching dimension rows, including
their surrogate keys if present. A row that cannot be loaded gets a rejection ``reason`` instead
of being silently dropped by an inner join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, when, xxhash64

from dialstar.functions.amounts import (
    DAILY_REVENUE,
    QUANTITY,
    QUANTITY_TOTAL,
    REVENUE_TOTAL,
    total,
)
from dialstar.functions.columns import first_matching_label
from dialstar.functions.dates import day_of
from dialstar.operators.sizing import estimate_num_partitions
from dialstar.operators.skew import broadcast_if_small, lookup_join
from dialstar.operators.timelines import point_in_time_join
from dialstar.plans.warehouse.dimensions import (
    CUSTOMER_HISTORY,
    version_timeline,
    with_date_key,
)
from dialstar.sources.schemas import (
    DIM_CUSTOMER_PRODUCT,
    FACT_BILLING,
    FACT_USAGE,
    Table,
)

DAILY_USAGE_KEYS = ("customer_id", "service_id", "usage_date")

# When repartitioning by date, each day gets one extra salt bucket per this many tasks.
_TASKS_PER_LANE = 32

# Per target table, the columns mapped to a reject's source_id, service_id, event_date and amount.
_REJECT_COLUMNS = {
    DIM_CUSTOMER_PRODUCT.name: ("cust_prod_id", None, "start_date", None),
    FACT_BILLING.name: ("billing_id", None, "invoice_issued_date", "total_charge"),
    FACT_USAGE.name: (None, "service_id", "usage_date", "total_revenue"),
}


def daily_totals(
    usage_df: DataFrame, sign: Column | None = None, gather: bool = False
) -> DataFrame:
    """Aggregate record count, quantity and revenue by customer, service and day.

    Each record is attributed entirely to its start date and is subtracted if its ``sign`` is -1.
    With ``gather``, a large input is repartitioned by date and salt, so a single shuffle both
    bounds task size and co-locates each day's totals.
    """

    def apply_sign(value: Column) -> Column:
        return value if sign is None else when(sign < 0, -value).otherwise(value)

    dated_df = usage_df.withColumn("usage_date", day_of("usage_start"))
    group_keys = list(DAILY_USAGE_KEYS)
    if gather and (num_partitions := estimate_num_partitions(usage_df)) > 1:
        salt = pmod(xxhash64("customer_id"), lit(num_partitions // _TASKS_PER_LANE + 1))
        dated_df = dated_df.withColumn("_lane", salt).repartition(
            num_partitions, "usage_date", "_lane"
        )
        group_keys.append("_lane")
    totals_df = dated_df.groupBy(*group_keys).agg(
        F.sum(apply_sign(lit(1))).alias("records"),
        total(apply_sign(col("quantity")), QUANTITY_TOTAL).alias("total_quantity"),
        total(apply_sign(col("charge")), REVENUE_TOTAL).alias("total_revenue"),
    )
    return totals_df.drop("_lane")


def place_assignments(
    assignments_df: DataFrame, calendar_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Look up the product and the start and end date keys for each assignment."""
    dated_df = with_date_key(assignments_df, calendar_df, "start_date", "start_date_sk")
    dated_df = with_date_key(dated_df, calendar_df, "end_date", "end_date_sk")
    ends_outside_calendar = col("end_date").isNotNull() & col("end_date_sk").isNull()
    reason = first_matching_label(
        outside_calendar=col("start_date_sk").isNull() | ends_outside_calendar,
        no_product=col("_listed").isNull(),
    )
    return (
        _join_catalog(dated_df, products_df, "product_id")
        .withColumn("reason", reason)
        .drop("_listed")
    )


def join_customer_versions(enriched_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Expand each loadable assignment to one row per customer version; rejects keep a single row.

    An invoice joins to the bridge through the customer version in effect on its issue date.
    """
    version_keys_df = versions_df.drop(*CUSTOMER_HISTORY.tracked, "effective_to")
    joined_df = lookup_join(
        enriched_df, version_keys_df, ["customer_id"], ["cust_prod_id"], "left"
    )
    priority_reason = first_matching_label(
        outside_calendar=col("reason") == "outside_calendar",
        no_customer=col("effective_from").isNull(),
    )
    return (
        joined_df.withColumn("reason", coalesce(priority_reason, "reason"))
        .filter(col("reason").isNull() | coalesce("is_current", lit(True)))
        .withColumn("is_current", col("end_date").isNull())
    )


def place_invoices(
    invoices_df: DataFrame,
    calendar_df: DataFrame,
    versions_df: DataFrame,
    holdings_df: DataFrame,
) -> DataFrame:
    """Join invoices to the customer version and the assignment in effect on their issue date."""
    date_col = "invoice_issued_date"
    timelines = [version_timeline(versions_df), holdings_df]
    joined_df = point_in_time_join(
        invoices_df, timelines, "customer_id", date_col, event_id="billing_id"
    )
    reason = first_matching_label(
        outside_calendar=col("date_sk").isNull(),
        no_customer=col("effective_from").isNull(),
        no_assignment=col("cust_prod_id").isNull(),
    )
    return with_date_key(joined_df, calendar_df, date_col, "date_sk").withColumn(
        "reason", reason
    )


def place_usage(
    totals_df: DataFrame,
    calendar_df: DataFrame,
    versions_df: DataFrame,
    services_df: DataFrame,
) -> DataFrame:
    """Join daily usage totals to their service and the customer version in effect that day.

    Versions change only at day boundaries, so aggregating before the join is safe. It also limits
    skew, since even the busiest customer has only a few rows per day.
    """
    joined_df = point_in_time_join(
        totals_df, [version_timeline(versions_df)], "customer_id", "usage_date"
    )
    dated_df = with_date_key(joined_df, calendar_df, "usage_date", "date_sk")
    quantity, revenue = cast_usage_totals().values()
    reason = first_matching_label(
        outside_calendar=col("date_sk").isNull(),
        no_customer=col("effective_from").isNull(),
        no_service=col("_listed").isNull(),
        overflow=quantity.isNull() | revenue.isNull(),
    )
    return (
        _join_catalog(dated_df, services_df, "service_id")
        .withColumn("reason", reason)
        .drop("_listed")
    )


def cast_usage_totals() -> dict[str, Column]:
    """Cast the daily totals to the usage fact's column types, yielding null on overflow."""
    return {
        "total_quantity": col("total_quantity").try_cast(QUANTITY),
        "total_revenue": col("total_revenue").try_cast(DAILY_REVENUE),
    }


def get_loadable_rows(enriched_df: DataFrame) -> DataFrame:
    """Return the rows that have no rejection reason after the dimension lookups."""
    return enriched_df.filter(col("reason").isNull()).drop("reason")


def get_rejected_rows(enriched_df: DataFrame, table: Table) -> DataFrame:
    """Return the rows rejected when loading ``table``."""
    return enriched_df.filter(col("reason").isNotNull()).select(*reject_columns(table))


def reject_columns(table: Table) -> list[Column]:
    """Return the columns that project an enriched row onto the shared rejects schema."""
    source_id, service_id, event_date, amount = (
        col(name) if name else lit(None) for name in _REJECT_COLUMNS[table.name]
    )
    return [
        lit(table.name).alias("table_name"),
        source_id.cast("long").alias("source_id"),
        col("customer_id"),
        service_id.cast("long").alias("service_id"),
        event_date.alias("event_date"),
        amount.cast(REVENUE_TOTAL).alias("amount"),
        col("reason"),
    ]


def _join_catalog(df: DataFrame, catalog_df: DataFrame, join_key: str) -> DataFrame:
    lookup_df = catalog_df.withColumn("_listed", lit(True))
    return df.join(broadcast_if_small(lookup_df), join_key, "left")
