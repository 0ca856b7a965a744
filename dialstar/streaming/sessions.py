"""Incremental sessionization of customer usage."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_append,
    col,
    collect_set,
    date_sub,
    datediff,
    explode,
    expr,
    sequence,
    when,
)

from dialstar.functions.dates import OPEN_END_DATE, day_of
from dialstar.operators.sessions import merge_sessions, build_partial_sessions
from dialstar.operators.upserts import (
    KeyedTable,
    PartitionSpec,
    partition_by_day,
    semi_join,
)
from dialstar.sources.schemas import STG_CDR
from dialstar.sources.scratch import materialize_with_metrics
from dialstar.sources.store import Store
from dialstar.streaming.runner import BATCH_BYTES, StreamJob

GAP_MINUTES = 30


def _session_partition_day() -> Column:
    """Partition by start date. The rare sessions that run past the next day use ``OPEN_END_DATE``."""
    first_day = day_of("session_start")
    is_long = datediff(day_of("session_end"), first_day) > 1
    return when(is_long, OPEN_END_DATE).otherwise(first_day)


SESSIONS = KeyedTable(
    "usage_sessions",
    ("customer_id", "session_start"),
    PartitionSpec("_day", _session_partition_day),
)
ACTIVITY = KeyedTable(
    "session_activity", ("customer_id", "usage_start"), partition_by_day("usage_start")
)


def stream_usage_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Group each customer's usage into sessions that end after 30 minutes of inactivity."""
    store = SESSION_STREAM.catch_up(spark, data_dir, output_dir, batch_bytes)
    return store.read(SESSIONS.name)


def update_sessions(store: Store, records: DataFrame) -> None:
    """Deduplicate incoming activity, then use it to create, extend or merge sessions."""
    new_events = records.distinct()
    if ACTIVITY.name in store:
        new_events, partitions = ACTIVITY.locate(new_events)
        new_events = new_events.join(
            ACTIVITY.matching(store, new_events, partitions),
            new_events.columns,
            "left_anti",
        )
    appended_events = store.read(ACTIVITY.name, only=ACTIVITY.append(store, new_events))
    fragments = build_partial_sessions(
        appended_events, "customer_id", "usage_start", GAP_MINUTES
    )
    if SESSIONS.name in store:
        candidates = _read_candidate_sessions(store, fragments)
        SESSIONS.amend(
            store,
            candidates,
            _merge_session_fragments(candidates.unionByName(fragments)),
        )
    else:
        SESSIONS.write(store, _merge_session_fragments(fragments))


def _merge_session_fragments(fragments: DataFrame) -> DataFrame:
    return merge_sessions(fragments, "customer_id", GAP_MINUTES)


def _read_candidate_sessions(store: Store, fragments: DataFrame) -> DataFrame:
    """Read each customer's sessions from the days around their new activity, plus any long ones."""
    gap = expr(f"INTERVAL {GAP_MINUTES} MINUTES")
    first_day = day_of(col("session_start") - gap)
    last_day = day_of(col("session_end") + gap)
    days = explode(
        array_append(sequence(date_sub(first_day, 1), last_day), OPEN_END_DATE)
    )
    lookup_keys, metrics = materialize_with_metrics(
        fragments.select("customer_id", days.alias("day")).distinct(),
        days=collect_set(col("day").cast("string")),
    )
    stored_sessions = store.read(SESSIONS.name, parts=metrics["days"]).withColumn(
        "day", _session_partition_day()
    )
    return semi_join(stored_sessions, lookup_keys, lookup_keys.columns).drop("day")


SESSION_STREAM = StreamJob(SESSIONS.name, STG_CDR, ACTIVITY.key, update_sessions)
