"""Region changes, type conversions and reactivations derived from customer extract history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    inline,
    lag,
    lit,
    row_number,
    struct,
    when,
)

from dialstar.functions.dates import day_of, month_start
from dialstar.operators.latest import latest_per_key
from dialstar.plans.staging.cleanse import Staging
from dialstar.plans.warehouse.star import open_star
from dialstar.sources.schemas import STG_CUSTOMER


def customer_moves(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count each month's moves between regions, and conversions between prepaid and postpaid."""
    return count_attribute_changes(
        open_star(Staging(spark, data_dir), warehouse_dir).versions
    )


def reactivated_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customer reactivations, which are not visible in the current snapshot."""
    return find_reactivations(Staging(spark, data_dir).read(STG_CUSTOMER))


def count_attribute_changes(versions: DataFrame) -> DataFrame:
    """Count changes between consecutive versions by month, attribute, old value and new value."""
    version_window = Window.partitionBy("customer_id").orderBy("effective_from")
    transitions = [
        struct(
            lit(name).alias("attribute"),
            lag(name).over(version_window).alias("from_value"),
            col(name).alias("to_value"),
        )
        for name in ("region", "customer_type")
    ]
    return (
        versions.withColumn(
            "steps", when(row_number().over(version_window) > 1, array(*transitions))
        )
        .select(month_start("effective_from").alias("month"), inline("steps"))
        .filter(~col("from_value").eqNullSafe(col("to_value")))
        .groupBy("month", "attribute", "from_value", "to_value")
        .agg(count("*").alias("moves"))
    )


def find_reactivations(extracts: DataFrame) -> DataFrame:
    """Find the daily extracts that clear a deactivation date which had already passed.

    Deactivations cancelled in time don't count. The window has one row per customer and day.
    """
    dated = extracts.withColumn("returned_on", day_of("load_date"))
    daily = latest_per_key(dated, ["customer_id", "returned_on"], "load_date")
    customer_window = Window.partitionBy("customer_id").orderBy("returned_on")
    days_inactive = datediff("returned_on", "left_on")
    return (
        daily.withColumn("left_on", lag("deactivation_date").over(customer_window))
        .filter(col("deactivation_date").isNull() & (days_inactive > 0))
        .select(
            "customer_id", "left_on", "returned_on", days_inactive.alias("days_away")
        )
    )
