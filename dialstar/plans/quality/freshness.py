"""Freshness checks: staging latency and source changes missed by the high-water mark."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, struct, when

from dialstar.functions.amounts import REVENUE_TOTAL, safe_divide, total
from dialstar.functions.columns import first_matching_label
from dialstar.functions.dates import day_of
from dialstar.operators.latest import earliest_per_key
from dialstar.plans.staging.cleanse import Staging
from dialstar.plans.staging.extract import get_high_water_mark, is_after_high_water_mark
from dialstar.sources.schemas import SRC_CUSTOMER, STG_CDR, STG_CUSTOMER


def missed_customer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customers whose source and staged records will still differ after the next extract.

    ``finding`` is 'never_staged' or 'edited' if ``last_updated`` did not advance past the
    high-water mark, and 'purged' if the customer was deleted from the source.
    """
    staging = Staging(spark, data_dir)
    staged_df = staging.present(STG_CUSTOMER)
    row_struct = struct(*staged_df.columns)
    is_pending = is_after_high_water_mark(
        "last_updated", get_high_water_mark(staging.read(STG_CUSTOMER))
    )
    source_df = staging.read(SRC_CUSTOMER).select(
        "customer_id", "last_updated", row_struct.alias("source_state")
    )
    finding = first_matching_label(
        purged=col("source_state").isNull(),
        never_staged=col("staged_state").isNull(),
        otherwise="edited",
    )
    return (
        staged_df.select("customer_id", row_struct.alias("staged_state"))
        .join(source_df, "customer_id", "full")
        .filter(~is_pending & ~col("source_state").eqNullSafe(col("staged_state")))
        .select("customer_id", finding.alias("finding"), "last_updated")
    )


def usage_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the delay in days from usage event to first load for each feed.

    ``share_arrived`` is cumulative, so it shows how many days it takes for a day's data to be
    complete. Records dated after their load have no valid delay and are grouped in a separate
    row with null ``delay_days`` and ``share_arrived``.
    """
    arrivals = earliest_per_key(
        Staging(spark, data_dir).read(STG_CDR), ["cdr_id"], "load_date"
    )
    elapsed_days = datediff(day_of("load_date"), day_of("usage_start"))
    delay = when(col("usage_start") <= col("load_date"), elapsed_days)
    histogram = arrivals.groupBy("source_system", delay.alias("delay_days")).agg(
        count("*").alias("records"), total("charge", REVENUE_TOTAL).alias("charge")
    )
    has_delay = col("delay_days").isNotNull()
    feed_window = Window.partitionBy("source_system", has_delay)
    record_count = F.sum("records")
    cumulative_share = safe_divide(
        record_count.over(feed_window.orderBy("delay_days")),
        record_count.over(feed_window),
    )
    return histogram.withColumn("share_arrived", when(has_delay, cumulative_share))
