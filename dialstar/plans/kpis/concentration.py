"""Revenue concentration: top customers and revenue deciles."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, pmod, row_number, when, xxhash64

from dialstar.functions.amounts import REVENUE_TOTAL, safe_divide, total
from dialstar.functions.columns import integer_divide
from dialstar.operators.ordering import number_and_count_rows
from dialstar.plans.kpis.revenue import revenue_facts, revenue_sums
from dialstar.plans.staging.cleanse import Staging
from dialstar.plans.warehouse.star import open_star

_NUM_SHARDS = 1024


def top_customers_by_region(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    count: int = 10,
) -> DataFrame:
    """List the customers with the most revenue in each month and region, with their share."""
    return top_customers(
        revenue_facts(open_star(Staging(spark, data_dir), warehouse_dir)), count
    )


def revenue_deciles(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report revenue concentration by decile of paying customers, highest revenue first."""
    return customer_deciles(
        revenue_facts(open_star(Staging(spark, data_dir), warehouse_dir))
    )


def top_customers(revenue: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` customers by revenue per month and region; ties go to the lower id.

    Ranking has two stages: within each shard, then across the shards' top candidates. The regional
    total is summed from the shard totals on each shard's first row, so the facts are read once and
    no task processes a whole region.
    """
    group_cols = ["month", "region"]
    order_by = [desc("revenue"), "customer_id"]
    customer_revenue = revenue.groupBy(*group_cols, "customer_id").agg(*revenue_sums())
    shard_window = Window.partitionBy(*group_cols, "shard").orderBy(*order_by)
    shard_total_window = shard_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    candidates = (
        customer_revenue.withColumn("shard", pmod(xxhash64("customer_id"), _NUM_SHARDS))
        .withColumns(
            {
                "seed": row_number().over(shard_window),
                "shard_total": F.sum("revenue").over(shard_total_window),
            }
        )
        .filter(col("seed") <= count)
    )
    region_window = Window.partitionBy(*group_cols)
    region_total = F.sum(when(col("seed") == 1, col("shard_total"))).over(region_window)
    ranked = candidates.select(
        *group_cols,
        row_number().over(region_window.orderBy(*order_by)).alias("position"),
        "customer_id",
        "revenue",
        safe_divide("revenue", region_total).alias("revenue_share"),
    )
    return ranked.filter(col("position") <= count)


def customer_deciles(revenue: DataFrame) -> DataFrame:
    """Group customers into exact deciles by lifetime revenue, with cumulative revenue shares."""
    customer_revenue = (
        revenue.groupBy("customer_id")
        .agg(*revenue_sums())
        .select("customer_id", "revenue")
    )
    ranked, customer_count = number_and_count_rows(
        customer_revenue, [desc("revenue"), "customer_id"], "place", 0
    )
    decile = integer_divide(col("place") * 10, max(customer_count, 1)) + 1
    deciles = ranked.groupBy(decile.cast("int").alias("decile")).agg(
        F.count("*").alias("customers"),
        total("revenue", REVENUE_TOTAL).alias("revenue"),
        F.min("revenue").alias("lowest_revenue"),
        F.max("revenue").alias("highest_revenue"),
    )
    cumulative_window = Window.orderBy("decile")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_share = safe_divide(
        F.sum("revenue").over(cumulative_window), F.sum("revenue").over(total_window)
    )
    return deciles.withColumn("cumulative_share", cumulative_share)
