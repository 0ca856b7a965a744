"""Sessionization of events by key and inactivity gap.

Sessions have the columns ``session_start``, ``session_end`` and ``activities``. Events are first
aggregated to one partial session per key and time bucket, so the window that merges them is
bounded by the time span of the data rather than the key's event volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from dialstar.functions.dates import time_bucket


def build_partial_sessions(
    events: DataFrame, key_col: str, ts_col: str, gap_minutes: int
) -> DataFrame:
    """Aggregate events by key and ``gap_minutes`` bucket. A bucket never spans two sessions."""
    buckets = events.groupBy(key_col, time_bucket(ts_col, gap_minutes).alias("_slot"))
    return buckets.agg(
        F.min(ts_col).alias("session_start"),
        F.max(ts_col).alias("session_end"),
        count("*").alias("activities"),
    ).drop("_slot")


def merge_sessions(sessions: DataFrame, key_col: str, gap_minutes: int) -> DataFrame:
    """Merge a key's partial or full sessions that overlap or are at most ``gap_minutes`` apart."""
    window = Window.partitionBy(key_col).orderBy("session_start", "session_end")
    max_prev_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = col("session_start") - max_prev_end
    flagged = sessions.withColumn(
        "_opens", gap > expr(f"INTERVAL {gap_minutes} MINUTES")
    )
    numbered = flagged.withColumn("_session", count_if("_opens").over(window))
    merged = numbered.groupBy(key_col, "_session").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("activities").alias("activities"),
    )
    return merged.drop("_session")
