"""Streaming output is independent of batch boundaries and recovers from failures at any point."""

import os
import random
import shutil
from collections.abc import Sequence
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from dialstar.jobs import JOBS
from dialstar.sources.schemas import STG_BILLING, STG_CDR, STG_CUSTOMER, Table
from dialstar.sources.store import Store
from dialstar.streaming.sessions import SESSION_STREAM, stream_usage_sessions
from dialstar.streaming.spend_alerts import (
    LateLoadError,
    spend_alert_stream,
    stream_spend_alerts,
)
from dialstar.streaming.warehouse_feeds import stream_daily_usage, stream_dim_customer
from tests.support.compare import assert_matches_spec, collect_sorted_rows
from tests.support.faults import Stopped, stopped_at_commit
from tests.support.files import unreadable
from tests.support.tables import (
    INPUT_TABLES,
    customer,
    day,
    invoice,
    parse_timestamp,
    record,
    usage_line,
    write_file,
    write_inputs,
)

SOURCES = {
    "stream_daily_usage": "stg_cdr",
    "stream_invoice_upsert": "stg_billing",
    "stream_dim_customer": "stg_customer",
    "stream_usage_sessions": "stg_cdr",
    "stream_active_users": "stg_cdr",
    "stream_load_monitor": "stg_cdr",
    "stream_spend_alerts": "stg_cdr",
}


def write_source_file(data_dir: Path, table: Table, rows: Sequence[dict]) -> None:
    """Atomically add a Parquet file to a table's directory, using its sequence number as mtime."""
    table_dir = data_dir / f"{table.name}.parquet"
    file_index = len(list(table_dir.glob("*")))
    temp_file = table_dir / "_draft"
    write_file(temp_file, table, rows)
    os.utime(temp_file, (file_index, file_index))
    temp_file.rename(table_dir / f"{file_index}.parquet")


def batches_done(store: Store) -> int:
    return next(
        count
        for name, count in store.properties.items()
        if name.endswith("batches_done")
    )


@pytest.mark.parametrize("name", SOURCES)
def test_output_is_independent_of_arrival_order_and_batching(
    spark, awkward, tmp_path, name
):
    table = next(table for table in INPUT_TABLES if table.name == SOURCES[name])
    rows = pq.read_table(f"{awkward}/{table.name}.parquet").to_pylist()
    random.Random(0).shuffle(rows)
    for batch_index in range(3):
        write_source_file(tmp_path, table, rows[batch_index::3])
    if table != STG_CUSTOMER:
        shutil.copy(f"{awkward}/stg_customer.parquet", tmp_path)

    result = JOBS[name](spark, tmp_path, tmp_path / "out", batch_bytes=1)
    assert batches_done(Store(spark, tmp_path / "out")) == 3
    assert_matches_spec(
        result, name, tmp_path, ignore="cust_sk" if table == STG_CUSTOMER else ""
    )


def test_alerts_are_emitted_exactly_once_across_restarts(spark, awkward, tmp_path):
    rows = pq.read_table(f"{awkward}/stg_cdr.parquet").to_pylist()
    for just_after, is_early in ((True, True), (False, False)):
        write_source_file(
            tmp_path,
            STG_CDR,
            [row for row in rows if (row["load_date"].month < 9) == is_early],
        )
        with stopped_at_commit(just_after), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            stream_spend_alerts(spark, tmp_path, tmp_path / "out")
    alerts = stream_spend_alerts(spark, tmp_path, tmp_path / "out")
    assert batches_done(Store(spark, tmp_path / "out")) == 2
    assert_matches_spec(alerts, "stream_spend_alerts", tmp_path)


@pytest.mark.parametrize(
    "name, old_parts",
    [
        ("stream_daily_usage", ["_range=0", "_day=2024-05-05"]),
        ("stream_invoice_upsert", ["_range=0"]),
        ("stream_dim_customer", ["_range=0"]),
        ("stream_usage_sessions", ["_day=2024-05-05"]),
        ("stream_active_users", ["_day=2024-05-05", "_month=2024-05-01"]),
        ("stream_spend_alerts", ["_range=0", "_month=2024-05-01"]),
    ],
)
def test_small_batch_reads_only_affected_state_partitions(
    spark, tmp_path, name, old_parts
):
    table = next(table for table in INPUT_TABLES if table.name == SOURCES[name])

    def make_row(row_id: int, event_date: str, **overrides) -> dict:
        return {
            STG_CDR: record(row_id, 1, f"{event_date} 12:00", charge="50"),
            STG_BILLING: invoice(row_id, 1, event_date),
            STG_CUSTOMER: customer(row_id, region=event_date),
        }[table] | overrides

    write_source_file(
        tmp_path, table, [make_row(1, "2024-05-05"), make_row(10**9, "2024-12-30")]
    )
    JOBS[name](spark, tmp_path, tmp_path / "out")
    next_batch = [
        make_row(10**9 + offset, "2024-12-31", load_date="2025-02-01")
        for offset in (0, 1)
    ]
    write_source_file(tmp_path, table, next_batch)
    with unreadable(Store(spark, tmp_path / "out"), *old_parts):
        result = JOBS[name](spark, tmp_path, tmp_path / "out")
    assert_matches_spec(
        result, name, tmp_path, ignore="cust_sk" if table == STG_CUSTOMER else ""
    )


def test_running_stream_alerts_on_complete_loads_and_rejects_late_loads(
    spark, tmp_path
):
    def write_cdr(cdr_id: int, charge: str, customer_id: int = 1, **overrides) -> None:
        row = record(cdr_id, customer_id, "2024-12-01", charge=charge, **overrides)
        write_source_file(tmp_path, STG_CDR, [row])

    write_cdr(3, "60")
    stream = spend_alert_stream().start(
        spark, tmp_path, tmp_path / "out", interval="0.1 seconds"
    )
    try:
        stream.processAllAvailable()
        write_cdr(2, "55")
        write_cdr(4, "1", load_date="2025-01-02")
        stream.processAllAvailable()
    finally:
        stream.stop()
    alerts = Store(spark, tmp_path / "out").read("spend_alerts")
    assert collect_sorted_rows(alerts.select("cdr_id", "spend")) == [(2, 55)]

    write_cdr(1, "70", customer_id=2)
    with pytest.raises(LateLoadError, match="1 records"):
        stream_spend_alerts(spark, tmp_path, tmp_path / "out")
    alerts_with_late_data = stream_spend_alerts(
        spark, tmp_path, tmp_path / "out", accept_late=True
    )
    assert collect_sorted_rows(alerts_with_late_data.select("cdr_id", "spend")) == [
        (1, 70),
        (2, 55),
    ]


def test_load_monitor_ignores_uncommitted_staging_runs_and_compactions(spark, tmp_path):
    staging_dir = write_inputs(
        tmp_path / "staging", stg_cdr=[record(1, 1, "2025-01-01")]
    )

    def stage_lines(*line_ids: int) -> None:
        lines = [usage_line(line_id, line_id, 1, "2025-09-09") for line_id in line_ids]
        data = write_inputs(tmp_path / str(line_ids[0]), cdr_export=lines)
        JOBS["stage_cdr_files"](spark, data, staging_dir)

    def count_loaded_rows() -> int:
        counts = JOBS["stream_load_monitor"](spark, staging_dir, tmp_path / "out")
        return sum(row.rows_loaded for row in counts.collect())

    with stopped_at_commit(), pytest.raises(Stopped):
        stage_lines(2, 3)
    stage_lines(2, 3)
    assert count_loaded_rows() == 3
    stage_lines(4)
    store = Store(spark, staging_dir)
    store.compact("stg_cdr")
    store.commit()
    assert count_loaded_rows() == 4


def test_replayed_batch_is_not_double_counted(spark, awkward, tmp_path):
    with stopped_at_commit(just_after=True), pytest.raises(StreamingQueryException):
        JOBS["stream_load_monitor"](spark, awkward, tmp_path)
    counts = JOBS["stream_load_monitor"](spark, awkward, tmp_path)
    assert_matches_spec(counts, "stream_load_monitor", awkward)


def test_correction_deletes_aggregate_with_no_remaining_records(spark, tmp_path):
    (tmp_path / "stg_cdr.parquet").mkdir()
    assert stream_daily_usage(spark, tmp_path, tmp_path / "out").isEmpty()
    write_source_file(tmp_path, STG_CDR, [record(1, 1, "2025-01-31")])
    write_source_file(
        tmp_path,
        STG_CDR,
        [record(1, 2, "2025-02-01", charge="3", load_date="2025-03-01")],
    )
    totals = stream_daily_usage(spark, tmp_path, tmp_path / "out", batch_bytes=1)
    assert collect_sorted_rows(totals) == [(2, 1, day("2025-02-01"), 1, 2, 3)]


def test_late_extract_splits_scd2_history_and_preserves_surrogate_keys(spark, tmp_path):
    def apply_extracts(*extracts: dict) -> list[tuple]:
        write_source_file(tmp_path, STG_CUSTOMER, extracts)
        versions = stream_dim_customer(spark, tmp_path, tmp_path / "out")
        return collect_sorted_rows(
            versions.select("cust_sk", "region", "effective_from")
        )

    north_version = (1, "North", day("2024-01-01"))
    south_version = (2, "South", day("2025-03-01"))
    assert apply_extracts(
        customer(1), customer(1, region="South", load_date="2025-03-01")
    ) == [
        north_version,
        south_version,
    ]
    assert apply_extracts(customer(1, region="East", load_date="2025-02-01")) == [
        north_version,
        south_version,
        (3, "East", day("2025-02-01")),
    ]
    assert apply_extracts(customer(1, load_date="2025-02-01 14:00")) == [
        north_version,
        south_version,
    ]


def test_running_stream_merges_sessions_across_month_boundary(spark, tmp_path):
    times = ("2025-01-31 23:40", "2025-02-01 00:40", "2025-02-01 00:10")
    write_source_file(
        tmp_path, STG_CDR, [record(1, 1, times[0]), record(2, 1, times[1])]
    )
    stream = SESSION_STREAM.start(
        spark, tmp_path, tmp_path / "out", interval="100 milliseconds"
    )
    try:
        stream.processAllAvailable()
        assert Store(spark, tmp_path / "out").read("usage_sessions").count() == 2
        write_source_file(tmp_path, STG_CDR, [record(3, 1, times[2])])
        stream.processAllAvailable()
    finally:
        stream.stop()
    sessions = stream_usage_sessions(spark, tmp_path, tmp_path / "out")
    assert collect_sorted_rows(sessions) == [
        (1, parse_timestamp(times[0]), parse_timestamp(times[1]), 3)
    ]


def test_file_with_old_modification_time_is_processed(spark, tmp_path):
    write_file(
        tmp_path / "stg_cdr.parquet" / "new.parquet",
        STG_CDR,
        [record(1, 1, "2025-01-01")],
    )
    stream_daily_usage(spark, tmp_path, tmp_path / "out")
    write_source_file(tmp_path, STG_CDR, [record(2, 1, "2025-01-01")])
    assert stream_daily_usage(spark, tmp_path, tmp_path / "out").first().records == 2


def test_stream_fails_when_source_table_is_missing(spark, tmp_path):
    with pytest.raises(LookupError, match="no table stg_cdr"):
        stream_daily_usage(spark, tmp_path)


def test_stream_fails_when_store_is_behind_checkpoint(spark, tmp_path):
    write_source_file(tmp_path, STG_CDR, [record(1, 1, "2025-01-01")])
    stream_daily_usage(spark, tmp_path, tmp_path / "out")
    shutil.copytree(
        tmp_path / "out" / "_streams", tmp_path / "position_only" / "_streams"
    )
    write_source_file(tmp_path, STG_CDR, [record(2, 1, "2025-01-01")])
    with pytest.raises(StreamingQueryException, match="holds 0 batches"):
        stream_daily_usage(spark, tmp_path, tmp_path / "position_only")


def test_stream_rejects_store_owned_by_another_job(spark, awkward, tmp_path):
    Store(spark, tmp_path).commit()
    with pytest.raises(ValueError, match="needs its own"):
        stream_daily_usage(spark, awkward, tmp_path)
