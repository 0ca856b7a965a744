"""Row-level lineage from staged invoices and usage records to the fact tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, lit, struct, when

from dialstar.functions.amounts import REVENUE_TOTAL, cast_or_zero
from dialstar.functions.dates import date_key, day_of
from dialstar.operators.sieve import split_duplicate_candidates
from dialstar.operators.skew import lookup_join
from dialstar.operators.stacking import with_labels, union_by_name
from dialstar.plans.staging.cleanse import Staging
from dialstar.plans.warehouse.full_load import open_or_load_warehouse
from dialstar.plans.warehouse.layout import get_rejects_table
from dialstar.sources.schemas import (
    FACT_BILLING,
    FACT_USAGE,
    STG_BILLING,
    STG_CDR,
    Table,
)
from dialstar.sources.scratch import scratch_scope
from dialstar.sources.store import Store

FACT_LINEAGE = "fact_lineage"


def fact_lineage(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Map each staged invoice and usage row to its fact row, or report why it has none.

    Duplicates are collapsed into one row with a count. ``outcome`` is 'superseded' (by a later
    load), 'loaded', the rejection reason, or 'pending' if the warehouse has not processed the row
    yet. The result overwrites the ``fact_lineage`` table.
    """
    staging = Staging(spark, data_dir)
    store = open_or_load_warehouse(spark, data_dir, warehouse_dir)
    invoice_keys = {"billing_id": col("billing_id")}
    usage_keys = {name: col(name) for name in ("customer_id", "service_id")}
    usage_keys["usage_date"] = day_of("usage_start")
    with scratch_scope(spark):
        lineage_dfs = [
            _build_table_lineage(
                staging, STG_BILLING, "total_charge", invoice_keys, store, FACT_BILLING
            ),
            _build_table_lineage(
                staging, STG_CDR, "charge", usage_keys, store, FACT_USAGE
            ),
        ]
        return Store(spark, output_dir).publish(
            FACT_LINEAGE, union_by_name(lineage_dfs)
        )


def _build_table_lineage(
    staging: Staging,
    source_table: Table,
    amount_col: str,
    join_keys: Mapping[str, Column],
    store: Store,
    fact_table: Table,
) -> DataFrame:
    """Build one staging table's lineage. ``join_keys`` identify a row's invoice or daily total."""
    staged_df = staging.without_overruled(
        source_table, staging.read(source_table)
    ).select(
        col(source_table.id).alias("source_id"),
        "load_date",
        "source_system",
        cast_or_zero(amount_col, REVENUE_TOTAL).alias("amount"),
        _null_safe_join_key(join_keys).alias("item"),
    )
    loaded_df = store.read(fact_table.name).select(
        _null_safe_join_key({name: col(name) for name in join_keys}).alias("item"),
        lit("loaded").alias("outcome"),
        col(fact_table.id).alias("fact_sk"),
    )
    rejects_table = get_rejects_table(fact_table)
    rejected_df = store.read(rejects_table.name).select(
        _null_safe_join_key(
            dict(zip(join_keys, map(col, rejects_table.key), strict=True))
        ).alias("item"),
        col("reason").alias("outcome"),
    )
    ranked_df = _count_and_rank(staged_df)
    outcomes_df = union_by_name([loaded_df, rejected_df])
    joined_df = lookup_join(
        ranked_df, outcomes_df, ["item"], ["source_id"], "left", like=staged_df
    )
    outcome = when(col("is_latest"), coalesce("outcome", lit("pending")))
    is_loaded = col("is_latest") & col("fact_sk").isNotNull()
    lineage_df = joined_df.select(
        "source_id",
        "load_date",
        "source_system",
        "copies",
        "amount",
        outcome.otherwise("superseded").alias("outcome"),
        when(is_loaded, col("fact_sk")).alias("fact_sk"),
        when(is_loaded, _fact_key(col("item"), fact_table)).alias("fact_key"),
    )
    return with_labels(lineage_df, table_name=source_table.name)


def _count_and_rank(staged_df: DataFrame) -> DataFrame:
    """Deduplicate rows, adding ``copies`` and ``is_latest``. Unique IDs skip the shuffle."""
    unique_df, candidates_df = split_duplicate_candidates(staged_df, ["source_id"])
    is_latest = col("load_date") == F.max("load_date").over(
        Window.partitionBy("source_id")
    )
    counts_df = candidates_df.groupBy(*candidates_df.columns).agg(
        count("*").alias("copies")
    )
    unique_row_cols = {"copies": lit(1), "is_latest": col("load_date").isNotNull()}
    return union_by_name(
        [
            unique_df.withColumns(unique_row_cols),
            counts_df.withColumn("is_latest", is_latest),
        ]
    )


def _fact_key(join_key: Column, fact_table: Table) -> Column:
    """Format the fact's natural key as a string. Built after the join to avoid shuffling it."""
    key_cols = (
        date_key(join_key["usage_date"]) if name == "date_sk" else join_key[name]
        for name in fact_table.natural_key
    )
    return concat_ws("|", *key_cols)


def _null_safe_join_key(key_cols: Mapping[str, Column]) -> Column:
    """Wrap the key columns in a struct so that keys match even when a field is null."""
    return struct(*(column.alias(name) for name, column in key_cols.items()))
