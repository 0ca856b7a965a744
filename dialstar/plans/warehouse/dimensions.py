"""Date and customer dimensions, and the timelines used for point-in-time joins with facts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    date_add,
    date_format,
    dayname,
    dayofmonth,
    dayofweek,
    dayofyear,
    last_day,
    lit,
    month,
    monthname,
    quarter,
    upper,
    weekofyear,
    year,
)

from dialstar.business import CALENDAR_END, CALENDAR_START, FISCAL_START_MONTH
from dialstar.functions.dates import (
    date_key,
    fiscal_periods,
    date_from_key,
    month_start,
)
from dialstar.operators.history import Scd2Spec
from dialstar.operators.periods import Period
from dialstar.operators.skew import broadcast_if_small
from dialstar.operators.timelines import VALID_FROM, VALID_TO, resolve_overlaps
from dialstar.plans.staging.cleanse import trim_customers

CALENDAR = Period(CALENDAR_START, CALENDAR_END)

# Changes to the name or activation dates do not create a new version.
CUSTOMER_HISTORY = Scd2Spec(
    key="customer_id",
    tracked=("msisdn", "region", "customer_type"),
    born="activation_date",
)

_SUNDAY, _SATURDAY = 1, 7


def calendar_days(
    spark: SparkSession,
    period: Period = CALENDAR,
    fiscal_start_month: int = FISCAL_START_MONTH,
) -> DataFrame:
    """Build one row per day, with names, ISO week and fiscal periods. Sunday is weekday 1."""
    day = col("cal_date")
    day_name = date_format(day, "EEEE")
    month_name = date_format(day, "MMMM")
    offsets = spark.range((period.last - period.first).days + 1, numPartitions=1)
    days = offsets.select(date_add(lit(period.first), col("id").cast("int"))).toDF(
        "cal_date"
    )
    return days.select(
        date_key(day).alias("date_sk"),
        day,
        dayofmonth(day).alias("day"),
        day_name.alias("day_name"),
        upper(dayname(day)).alias("day_short_name"),
        dayofweek(day).alias("day_of_week"),
        dayofyear(day).alias("day_of_year"),
        dayofweek(day).isin(_SUNDAY, _SATURDAY).alias("is_weekend"),
        weekofyear(day).alias("week_of_year"),
        month(day).alias("month"),
        month_name.alias("month_name"),
        upper(monthname(day)).alias("month_short_name"),
        quarter(day).alias("quarter"),
        concat(lit("Q"), quarter(day)).alias("quarter_name"),
        year(day).alias("year"),
        month_start(day).alias("first_day_of_month"),
        last_day(day).alias("last_day_of_month"),
    ).withColumns(fiscal_periods(day, fiscal_start_month))


def with_date_key(
    df: DataFrame, calendar: DataFrame, date_col: str, key_col: str
) -> DataFrame:
    """Add the date surrogate key for ``date_col``; null for dates outside the calendar."""
    date_keys = calendar.select(
        col("cal_date").alias(date_col), col("date_sk").alias(key_col)
    )
    return df.join(broadcast_if_small(date_keys), date_col, "left")


def customer_versions(staged_customers: DataFrame) -> DataFrame:
    """Build the SCD Type 2 customer versions from the full history of staged extracts."""
    return CUSTOMER_HISTORY.versions(trim_customers(staged_customers), "load_date")


def version_timeline(versions: DataFrame) -> DataFrame:
    """Convert customer versions to a timeline, keeping ``effective_from`` to identify each one."""
    intervals = versions.withColumn(VALID_FROM, col("effective_from"))
    return intervals.withColumnRenamed("effective_to", VALID_TO).drop("is_current")


def product_holdings(assignments: DataFrame) -> DataFrame:
    """Build a non-overlapping timeline of each customer's active product assignment.

    Where assignments overlap, the latest start date wins, then the highest ``cust_prod_id``.
    """
    intervals = assignments.select(
        "customer_id", "cust_prod_id", "product_id", "start_date", "end_date"
    )
    return resolve_overlaps(
        intervals, "customer_id", "start_date", "end_date", "cust_prod_id"
    )


def bridged_assignments(bridge: DataFrame, *extra_cols: str) -> DataFrame:
    """Extract assignments from the bridge table, one row per assignment and customer version."""
    return bridge.select(
        "cust_prod_id",
        "customer_id",
        "product_id",
        date_from_key("start_date_sk").alias("start_date"),
        date_from_key("end_date_sk").alias("end_date"),
        *extra_cols,
    )
