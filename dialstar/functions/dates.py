"""Date arithmetic that is independent of the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    coalesce,
    dayofmonth,
    expr,
    hour,
    lit,
    make_date,
    minute,
    month,
    quarter,
    trunc,
    unix_date,
    year,
)

from dialstar.business import FISCAL_START_MONTH
from dialstar.functions.columns import ColumnLike, to_column, integer_divide

# Sentinel end date for open-ended intervals.
OPEN_END_DATE = date(9999, 12, 31)


def previous_month_end(day: date) -> date:
    """Return the last day of the previous month, i.e. the latest complete month."""
    return day.replace(day=1) - timedelta(days=1)


def wall_clock(moment: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def start_of_day(day: date) -> Column:
    """Return midnight at the start of ``day`` as a ``timestamp_ntz``."""
    return lit(day).cast("timestamp_ntz")


def day_of(moment: ColumnLike) -> Column:
    """Cast a timestamp to a date."""
    return to_column(moment).cast("date")


def month_start(moment: ColumnLike) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(day_of(moment), "month")


def next_month_start(moment: ColumnLike) -> Column:
    """Return the first day of the following month."""
    return add_months(month_start(moment), 1)


def month_index(day: ColumnLike) -> Column:
    """Return a sequential index that increases by one each calendar month."""
    return year(day) * 12 + month(day)


def time_bucket(moment: ColumnLike, minutes: int) -> Column:
    """Return the time bucket index since the Unix epoch. ``minutes`` must divide a day evenly."""
    minute_of_day = hour(moment) * 60 + minute(moment)
    epoch_days = unix_date(day_of(moment)).cast("long")
    return epoch_days * (24 * 60 // minutes) + integer_divide(minute_of_day, minutes)


def time_bucket_start(bucket: ColumnLike, minutes: int) -> Column:
    """Return the start timestamp for a bucket index from :func:`time_bucket`."""
    elapsed = to_column(bucket) * expr(f"INTERVAL {minutes} MINUTES")
    return start_of_day(date(1970, 1, 1)) + elapsed


def coalesce_end_date(end_date: ColumnLike) -> Column:
    """Replace a null end date with :data:`OPEN_END_DATE`."""
    return coalesce(end_date, lit(OPEN_END_DATE))


def date_key(day: ColumnLike) -> Column:
    """Convert a date to a ``yyyyMMdd`` integer key."""
    return year(day) * 10000 + month(day) * 100 + dayofmonth(day)


def date_from_key(key: ColumnLike) -> Column:
    """Convert a ``yyyyMMdd`` integer key to a date."""
    key = to_column(key)
    return make_date(
        integer_divide(key, 10000), integer_divide(key, 100) % 100, key % 100
    )


def fiscal_periods(
    day: ColumnLike, start_month: int = FISCAL_START_MONTH
) -> dict[str, Column]:
    """Return the fiscal month, quarter and year. A fiscal year is named for the year it ends in."""
    shifted = add_months(day, (13 - start_month) % 12)
    return {
        "fiscal_month": month(shifted),
        "fiscal_quarter": quarter(shifted),
        "fiscal_year": year(shifted),
    }
