"""Deterministic surrogate keys that are stable across loads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lit, pmod, row_number, unix_date

from dialstar.operators.ordering import number_rows

# Number of consecutive days, and of buckets per day, that a dated key can encode. A prime bucket
# count distributes ids evenly even if they increase by a fixed stride.
KEY_DAYS = 1 << 16
KEY_BUCKETS = 1021

# Each day's rows are spread over one additional task per this many shuffle partitions.
_TASKS_PER_LANE = 64


def fill_surrogate_keys(
    df: DataFrame, key_col: str, order_by: Sequence[str], start: int
) -> DataFrame:
    """Fill null keys with sequential values from ``start``. ``df`` must be cheap to recompute."""
    is_new = col(key_col).isNull()
    numbered = number_rows(df.filter(is_new).drop(key_col), order_by, key_col, start)
    return df.filter(~is_new).unionByName(numbered)


def lookup_existing_keys(
    df: DataFrame, existing: DataFrame, key_col: str, natural_key: Sequence[str]
) -> DataFrame:
    """Look up each row's existing surrogate key by natural key. New rows get null."""
    return df.join(existing.select(*natural_key, key_col), list(natural_key), "left")


def with_dated_keys(
    df: DataFrame, key_col: str, date_col: str, order_by: Sequence[str], start: int
) -> DataFrame:
    """Assign unique keys from ``start`` in one shuffle that also clusters rows by ``date_col``.

    Each key encodes the date, a bucket of the first ``order_by`` column (which must be an
    integer), and the row number within that date and bucket. Keys have gaps, but need no
    counting pass and do not depend on the cluster configuration.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = pmod(order_by[0], lit(KEY_BUCKETS))
    salt = bucket % (num_partitions // _TASKS_PER_LANE + 1)
    salted = (
        df.withColumn("_lane", salt)
        .repartition(date_col, "_lane")
        .withColumn("_bucket", bucket)
    )
    window = Window.partitionBy(date_col, "_lane", "_bucket").orderBy(*order_by)
    index_in_day = (row_number().over(window).cast("long") - 1) * KEY_BUCKETS + col(
        "_bucket"
    )
    surrogate_key = (
        start + index_in_day * KEY_DAYS + pmod(unix_date(date_col), lit(KEY_DAYS))
    )
    return salted.withColumn(key_col, surrogate_key).drop("_bucket", "_lane")
