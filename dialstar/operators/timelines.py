"""Timelines: non-overlapping validity intervals for each key.

A timeline has a key column, inclusive ``valid_from`` and ``valid_to`` dates, and any attributes.
Because its intervals are disjoint, a key has at most one per day of history regardless of the
number of source rows, and joining events to a timeline never causes fan-out.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_append,
    array_union,
    col,
    collect_list,
    date_add,
    date_sub,
    desc,
    explode,
    floor,
    get,
    greatest,
    inline,
    lead,
    least,
    lit,
    log2,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
)

from dialstar.functions.columns import ColumnLike, bit_mask
from dialstar.functions.dates import month_start, coalesce_end_date
from dialstar.operators.latest import latest_per_key
from dialstar.operators.skew import (
    SALT_COL,
    NUM_SALTS_COL,
    SkewedKeys,
    fits_broadcast,
    is_wasteful_broadcast,
    shuffle_hint_if,
)

VALID_FROM = "valid_from"
VALID_TO = "valid_to"

# A skewed key's history is split into periods of PERIOD_DAYS, distributed over LANES time buckets.
PERIOD_DAYS = 32
LANES = 128


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Return disjoint intervals that cover the same days as each key's input intervals.

    A null end date means open-ended. Intervals that end before they start are dropped.
    """
    longest = (
        _normalize_intervals(intervals, start_col, end_col)
        .groupBy(*keys, VALID_FROM)
        .agg(F.max(VALID_TO).alias(VALID_TO))
    )
    disjoint = longest.withColumn(
        VALID_FROM, _first_uncovered_day(keys, col(VALID_FROM))
    )
    return disjoint.filter(col(VALID_FROM) <= col(VALID_TO))


def resolve_overlaps(
    intervals: DataFrame, key: str, start_col: str, end_col: str, tiebreaker: str
) -> DataFrame:
    """Flatten overlapping intervals into a timeline of the interval effective on each day.

    The interval with the latest start takes precedence, then the greatest ``tiebreaker``. An older
    interval resumes when a newer one ends first. A null end date means open-ended, and intervals
    that end before they start are dropped. Other columns become the timeline's attributes.

    Intervals are shuffled twice: first to deduplicate by key and date range, which spreads a
    skewed key over many tasks, and then by key. The result stays partitioned by key.
    """
    spans = _normalize_intervals(intervals, start_col, end_col)
    attribute_cols = [
        name for name in spans.columns if name not in (key, VALID_FROM, VALID_TO)
    ]
    deduplicated = latest_per_key(
        spans, [key, VALID_FROM, VALID_TO], tiebreaker
    ).repartition(key)
    span_struct = struct(
        VALID_FROM, tiebreaker, VALID_TO, struct(*attribute_cols).alias("_attributes")
    )
    ranked = sort_array(collect_list(span_struct)).alias("_ranked")
    effective_spans = _build_effective_spans(
        _prune_dominated_spans(deduplicated, key, tiebreaker).groupBy(key).agg(ranked),
        key,
    )
    return effective_spans.select(key, "_attributes.*", VALID_FROM, VALID_TO)


def snapshot_as_of(timeline: DataFrame, as_of: date) -> DataFrame:
    """Return each key's attributes on ``as_of``, omitting keys with no interval on that date."""
    return timeline.filter(lit(as_of).between(col(VALID_FROM), col(VALID_TO))).drop(
        VALID_FROM, VALID_TO
    )


def to_month_end_ranges(timeline: DataFrame) -> DataFrame:
    """Convert each interval to the ``first_month`` to ``last_month`` range of month ends it covers.

    Intervals that cover no month end are dropped.
    """
    last_month = add_months(month_start(date_add(VALID_TO, 1)), -1)
    ranges = timeline.withColumns(
        {"first_month": month_start(VALID_FROM), "last_month": last_month}
    )
    return ranges.filter(col("first_month") <= col("last_month")).drop(
        VALID_FROM, VALID_TO
    )


def point_in_time_join(
    events: DataFrame,
    timelines: Sequence[DataFrame],
    key: str,
    date_col: str,
    event_id: str | None = None,
) -> DataFrame:
    """Left join events to each timeline's attributes as of the event date.

    Pass ``event_id`` unless the events are aggregates with a bounded number of rows per key and
    day. It enables skew handling when the timelines are too large to broadcast: a skewed key is
    salted across many tasks, and each of its events is compared only with the intervals in the
    same time bucket. Events are shuffled once for all timelines.
    """
    avoid_broadcast = any(
        is_wasteful_broadcast(timeline, events) for timeline in timelines
    )
    if event_id is None or (
        all(map(fits_broadcast, timelines)) and not avoid_broadcast
    ):
        for timeline in timelines:
            events = _range_join(
                events, shuffle_hint_if(timeline, avoid_broadcast), [key], date_col
            )
        return events

    # Time buckets already split a skewed key, so it needs fewer salts and less replication.
    skewed_keys = SkewedKeys(events, [key], [event_id], coarseness=100)
    salted_events = (
        skewed_keys.spread(events)
        .withColumn("_lane", pmod(_skew_period_index(date_col), LANES))
        .drop(NUM_SALTS_COL)
    )
    periods = sequence(
        _skew_period_index(VALID_FROM),
        least(
            _skew_period_index(VALID_TO), _skew_period_index(VALID_FROM) + (LANES - 1)
        ),
    )
    for timeline in timelines:
        replicated_spans = (
            skewed_keys.replicate(timeline)
            .withColumn("_lane", explode(periods))
            .withColumn("_lane", pmod("_lane", LANES))
            .drop(NUM_SALTS_COL)
        )
        salted_events = _range_join(
            salted_events,
            shuffle_hint_if(replicated_spans, avoid_broadcast),
            [key, SALT_COL, "_lane"],
            date_col,
        )
    return salted_events.drop(SALT_COL, "_lane")


def _normalize_intervals(
    intervals: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    renamed = intervals.withColumnsRenamed({start_col: VALID_FROM, end_col: VALID_TO})
    return renamed.withColumn(VALID_TO, coalesce_end_date(VALID_TO)).filter(
        col(VALID_FROM) <= col(VALID_TO)
    )


def _first_uncovered_day(keys: Sequence[str], order_by: Column) -> Column:
    """Return an interval's first day after the maximum end date of the preceding intervals."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return greatest(VALID_FROM, date_add(F.max(VALID_TO).over(preceding_window), 1))


def _prune_dominated_spans(spans: DataFrame, key: str, tiebreaker: str) -> DataFrame:
    """Drop intervals that are fully overridden by others with the same start or end date.

    Each remaining interval is more than twice as long as the next shorter one with the same start,
    or the next with the same end. A key with n days of history therefore retains at most
    2n(1 + log2 n) intervals.
    """
    next_start = lead(VALID_FROM).over(
        Window.partitionBy(key, VALID_TO).orderBy(VALID_FROM)
    )
    last_uncovered_day = least(VALID_TO, date_sub(next_start, 1))
    is_candidate = (
        _first_uncovered_day([key, VALID_FROM], desc(tiebreaker)) <= last_uncovered_day
    )
    return (
        spans.withColumn("_may_win", is_candidate).filter("_may_win").drop("_may_win")
    )


def _build_effective_spans(spans_by_key: DataFrame, key: str) -> DataFrame:
    """Return the date ranges in which each ``_ranked`` interval is its key's last active entry.

    The effective interval can change only on a start date or the day after an end date. It is
    found by binary search at each of these boundaries.
    """
    ranked, starts, max_end_table, boundaries = map(
        col, ("_ranked", "_starts", "_maxima", "_turns")
    )

    def find_last_active_span(day: Column) -> Column:
        def skip_not_started(position: Column, level: Column) -> Column:
            candidate = position - bit_mask(level).cast("int")
            return when(get(starts, candidate + 1) > day, candidate).otherwise(position)

        def skip_ended(position: Column, level: Column) -> Column:
            candidate = position - bit_mask(level).cast("int")
            return when(
                get(get(max_end_table, level), position) < day, candidate
            ).otherwise(position)

        levels = sequence(size(max_end_table) - 1, lit(0))
        last_started_position = aggregate(levels, size(starts) - 1, skip_not_started)
        return get(ranked, aggregate(levels, last_started_position, skip_ended))

    def build_span(day: Column, boundary_index: Column) -> Column:
        last_day = date_sub(get(boundaries, boundary_index + 1), 1)
        attributes = find_last_active_span(day)["_attributes"]
        return struct(
            day.alias(VALID_FROM),
            last_day.alias(VALID_TO),
            attributes.alias("_attributes"),
        )

    exclusive_ends = transform(ranked[VALID_TO], lambda end: date_add(end, 1))
    search_index = struct(
        ranked[VALID_FROM].alias("_starts"),
        _build_sparse_max_table(ranked[VALID_TO]).alias("_maxima"),
        sort_array(array_union(ranked[VALID_FROM], exclusive_ends)).alias("_turns"),
    )
    # Wrap the index in a generator so it is computed once per key rather than once per search.
    indexed = spans_by_key.select(key, ranked, inline(array(search_index)))
    effective_spans = indexed.select(key, inline(transform(boundaries, build_span)))
    return effective_spans.filter(col("_attributes").isNotNull())


def _build_sparse_max_table(values: Column) -> Column:
    """Build a sparse table whose entry [k][i] is the maximum of the 2^k values ending at i."""

    def add_level(table: Column, level: Column) -> Column:
        current_level = get(table, level)
        step = bit_mask(level).cast("int")
        next_level = transform(
            current_level,
            lambda value, i: greatest(value, get(current_level, i - step)),
        )
        return array_append(table, next_level)

    levels = sequence(lit(0), log2(size(values)).cast("int"))
    return aggregate(levels, array(values).cast("array<array<date>>"), add_level)


def _skew_period_index(date_col: ColumnLike) -> Column:
    """Return the date's period index for skewed keys, or 0 for all other keys."""
    return when(col(NUM_SALTS_COL).isNull(), 0).otherwise(
        floor(unix_date(date_col) / PERIOD_DAYS)
    )


def _range_join(
    events: DataFrame, spans: DataFrame, join_keys: Sequence[str], date_col: str
) -> DataFrame:
    key_aliases = {name: f"_span_{name}" for name in join_keys}
    join_conditions = [col(name) == col(alias) for name, alias in key_aliases.items()]
    join_conditions.append(col(date_col).between(col(VALID_FROM), col(VALID_TO)))
    joined = events.join(spans.withColumnsRenamed(key_aliases), join_conditions, "left")
    return joined.drop(VALID_FROM, VALID_TO, *key_aliases.values())
