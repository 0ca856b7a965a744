"""Expansion of date ranges into daily and monthly rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    date_add,
    datediff,
    explode,
    greatest,
    lag,
    least,
    lit,
    sequence,
    transform,
    when,
)

from dialstar.functions.dates import month_index, month_start


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``, and the months it overlaps."""

    first: date
    last: date

    def __post_init__(self):
        if self.last < self.first:
            raise ValueError(f"A period from {self.first} cannot end on {self.last}.")

    @property
    def first_month(self) -> Column:
        return lit(self.first.replace(day=1))

    @property
    def last_month(self) -> Column:
        return lit(self.last.replace(day=1))

    def each_day(self) -> Column:
        """Return a column that explodes each row into one row per day of the period."""
        offsets = sequence(lit(0), lit((self.last - self.first).days))
        return explode(
            transform(offsets, lambda offset: date_add(lit(self.first), offset))
        )

    def months(self, spark: SparkSession) -> DataFrame:
        """Return one row per month, with its first day as ``month``."""
        single_row = spark.range(1, numPartitions=1)
        return explode_months(single_row, self.first_month, self.last_month).select(
            "month"
        )


def find_activity_start_date(
    counts: DataFrame, date_col: str, count_col: str
) -> date | None:
    """Return the first activity date, ignoring early outliers, or None if there are no events.

    Events that precede a gap of more than a year, and together make up less than 1% of the total,
    are assumed to come from misconfigured clocks.
    """
    daily = counts.groupBy(date_col).agg(F.sum(count_col).alias("events"))
    window = Window.orderBy(date_col)
    event_sum = F.sum("events")
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    gap_days = datediff(date_col, lag(date_col).over(window))
    few_prior_events = (event_sum.over(window) - col("events")) * 100 < event_sum.over(
        full_frame
    )
    candidate = when(
        gap_days.isNull() | ((gap_days > 365) & few_prior_events), col(date_col)
    )
    return daily.select(candidate.alias("start")).agg(F.max("start")).first()[0]


def explode_months(df: DataFrame, start_date: Column, end_date: Column) -> DataFrame:
    """Explode each row into one row per ``month`` from ``start_date`` to ``end_date``, inclusive.

    ``month_number`` is zero-based. Rows whose end month precedes their start month are dropped.
    """
    month_diff = month_index(end_date) - month_index(start_date)
    offsets = explode(when(month_diff >= 0, sequence(lit(0), month_diff)))
    exploded = df.withColumn("month_number", offsets)
    return exploded.withColumn(
        "month", add_months(month_start(start_date), col("month_number"))
    )


def count_active_by_month(
    ranges: DataFrame,
    period: Period,
    keys: Sequence[str] = (),
    weight: Column | int = 1,
) -> DataFrame:
    """Count the rows that are active in each ``month`` of a period.

    Ranges run from ``first_month`` to ``last_month``, which is null if open-ended. ``members`` is
    the active count; ``joiners`` and ``leavers`` count the ranges that start or end in that month.
    Identical ranges are aggregated before exploding, so the fan-out does not grow with the table.
    """
    range_counts = ranges.groupBy(*keys, "first_month", "last_month").agg(
        F.sum(lit(weight)).alias("_weight")
    )
    start_month = greatest("first_month", period.first_month)
    end_month = least("last_month", period.last_month)

    def count_at_boundary(boundary_col: str) -> Column:
        return F.sum(
            when(col("month") == col(boundary_col), col("_weight")).otherwise(0)
        )

    return (
        explode_months(range_counts, start_month, end_month)
        .groupBy("month", *keys)
        .agg(
            F.sum("_weight").alias("members"),
            count_at_boundary("first_month").alias("joiners"),
            count_at_boundary("last_month").alias("leavers"),
        )
    )
