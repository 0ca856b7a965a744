"""Check the output and idempotency of extracts, usage file ingestion and the quality gate."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import explode, lit, sequence

from dialstar.plans.quality.gate import staging_quality_gate
from dialstar.plans.staging.extract import stage_customer_changes, stage_source_deltas
from dialstar.plans.staging.usage_files import parse_usage_lines, stage_cdr_files
from dialstar.plans.usage.records import daily_usage
from dialstar.plans.warehouse.audit import preview_staging
from dialstar.sources.inputs import Inputs
from dialstar.sources.schemas import (
    CDR_EXPORT,
    SRC_BILLING,
    SRC_CDR,
    SRC_CUSTOMER_PRODUCT,
    STAGED_FEEDS,
    STG_CDR,
    STG_CUSTOMER,
)
from dialstar.sources.store import Store
from dialstar.streaming.warehouse_feeds import stream_daily_usage
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.faults import Stopped, stopped_at_commit
from tests.support.tables import (
    assignment,
    customer,
    invoice,
    parse_timestamp,
    record,
    write_file,
    write_inputs,
)

TIMES = "2025-03-09 02:30:00|2025-03-09 02:31:00"
# Synthetic lines and their expected statuses. Most are deliberately malformed.
LINE_STATUSES = {
    f" 1 |2|3|{TIMES}|1.0005|-0.00005": "ok",
    f"1|2|3|{TIMES}|{'0' * 50}1.{'0' * 50}|999999.99994": "ok",
    " cdr_id |anything": "header",
    None: "field_count",
    f"1|2|3|{TIMES}|1|1|": "field_count",
    f"1| |x|{TIMES}|1|1": "missing",
    f"1|2|3|{TIMES}|1e3|1": "format",
    f"1|2|3|{TIMES}|1e-99999999|1": "format",
    f"1|2|3|{TIMES}|1|1\n": "format",
    f"{'1' * 19}|2|3|{TIMES}|1|1": "format",
    "1|2|3|2025-02-29 00:00:00|2025-03-01 00:00:00|1|99999999": "format",
    f"1|2|3|{TIMES}|1|999999.99995": "overflow",
}


def line(line_id: int, text: str | None, file_name: str = "first") -> dict:
    return dict(
        line_id=line_id, file_name=file_name, line_text=text, received_at="2025-09-10"
    )


def test_each_line_gets_first_matching_status(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path, cdr_export=[line(*pair) for pair in enumerate(LINE_STATUSES)]
    )
    parsed = (
        parse_usage_lines(Inputs(spark, data_dir).read(CDR_EXPORT))
        .orderBy("line_id")
        .collect()
    )
    assert [row.status for row in parsed] == list(LINE_STATUSES.values())
    assert (parsed[0].quantity, parsed[0].charge) == (
        Decimal("1.001"),
        Decimal("-0.0001"),
    )
    assert parsed[0].usage_start == parse_timestamp("2025-03-09 02:30")


def test_usage_file_staging_is_idempotent(spark, tmp_path):
    lines = [line(*pair) for pair in enumerate(LINE_STATUSES)]
    staging_dir = tmp_path / "staging"
    first_batch_dir = write_inputs(tmp_path / "first", cdr_export=lines)
    with stopped_at_commit(), pytest.raises(Stopped):
        stage_cdr_files(spark, first_batch_dir, staging_dir)
    stage_cdr_files(spark, first_batch_dir, staging_dir)

    lines.append(line(99, f"5|2|3|{TIMES}|1|1", "second"))
    both_batches_dir = write_inputs(tmp_path / "both", cdr_export=lines)
    result_df = stage_cdr_files(spark, both_batches_dir, staging_dir)
    assert collect_sorted_rows(result_df.select("line_id")) == [(99,)]
    staged_df = (
        Inputs(spark, staging_dir).read(STG_CDR).select("cdr_id", "source_system")
    )
    assert collect_sorted_rows(staged_df) == [(1, "first"), (1, "first"), (5, "second")]
    quarantined_df = Store(spark, staging_dir).read("quarantined_usage_lines")
    assert_same_rows(
        quarantined_df.select("line_text", "status"), list(LINE_STATUSES.items())[3:]
    )


def test_each_line_is_processed_once_when_file_spans_two_runs(spark, tmp_path):
    lines = [line(*pair) for pair in enumerate(LINE_STATUSES)]
    processed_rows = []
    for name, batch_lines in (("half", lines[::2]), ("whole", lines)):
        data_dir = write_inputs(tmp_path / name, cdr_export=batch_lines)
        result_df = stage_cdr_files(spark, data_dir, tmp_path / "staging")
        processed_rows += collect_sorted_rows(result_df.select("line_id", "status"))
    assert sorted(processed_rows) == list(enumerate(LINE_STATUSES.values()))
    assert Inputs(spark, tmp_path / "staging").read(STG_CDR).count() == 2


def test_stages_only_new_and_changed_rows_exactly_once(spark, tmp_path):
    def make_assignment(assignment_id: int, updated_at: str | None) -> dict:
        return assignment(assignment_id, 1, "2024-01-01", last_updated=updated_at)

    unpaid = {"amount_paid": None}
    later_load = {"load_date": "2025-02-01"}
    staging_dir = write_inputs(
        tmp_path / "staging",
        stg_customer_product=[
            make_assignment(1, "2025-01-01"),
            make_assignment(2, None),
        ],
        stg_billing=[
            invoice(invoice_id, 1, "2025-01-01", **unpaid) for invoice_id in (1, 2)
        ],
        stg_cdr=[record(5, 1, "2025-01-01"), record(5, 2, "2025-01-01", **later_load)],
    )
    update_times = ("2025-01-01", "2025-01-02", None, "2025-09-11 02:00", "2025-09-12")
    source_tables = {
        SRC_CUSTOMER_PRODUCT: [
            make_assignment(*pair) for pair in enumerate(update_times, start=1)
        ],
        SRC_BILLING: [
            invoice(1, 1, "2025-01-01", **unpaid),
            invoice(2, 1, "2025-01-01"),
        ],
        SRC_CDR: [record(4, 1, "2025-01-01"), record(5, 1, "2025-01-01")],
    }
    for table, rows in source_tables.items():
        write_file(tmp_path / f"{table.name}.parquet", table, rows)

    with stopped_at_commit(), pytest.raises(Stopped):
        stage_source_deltas(spark, tmp_path, staging_dir)
    appended_df = stage_source_deltas(spark, tmp_path, staging_dir)
    assert collect_sorted_rows(
        appended_df.select("table_name", "source_id", "is_new")
    ) == [
        ("stg_billing", 2, False),
        ("stg_cdr", 4, True),
        ("stg_cdr", 5, False),
        ("stg_customer_product", 2, False),
        ("stg_customer_product", 4, True),
    ]
    assert stage_source_deltas(spark, tmp_path, staging_dir).isEmpty()
    assert Inputs(spark, staging_dir).read(STG_CDR).count() == 4


def test_customer_changes_are_appended_once(spark, tmp_path):
    update_times = (
        "2025-01-05",
        "2025-01-05 00:00:00.000001",
        "2025-09-11 02:00",
        "2025-09-12",
        None,
    )
    data_dir = write_inputs(
        tmp_path,
        stg_customer=[customer(0, last_updated="2025-01-05")],
        src_customer=[
            customer(customer_id, last_updated=ts)
            for customer_id, ts in enumerate(update_times)
        ],
    )
    staging_dir = tmp_path / "staging"
    with stopped_at_commit(), pytest.raises(Stopped):
        stage_customer_changes(spark, data_dir, staging_dir)
    appended_df = stage_customer_changes(spark, data_dir, staging_dir)
    assert collect_sorted_rows(appended_df.select("customer_id")) == [(1,), (2,)]
    assert stage_customer_changes(spark, data_dir, staging_dir).isEmpty()

    store = Store(spark, staging_dir)
    high_water_mark = parse_timestamp("2025-09-11 02:00")
    assert store.read("stg_customer").count() == 3
    audit_df = store.read("extract_audit").select("rows_staged", "mark")
    assert collect_sorted_rows(audit_df) == [(0, high_water_mark), (2, high_water_mark)]


def test_batch_and_streaming_jobs_read_original_and_appended_rows(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        stg_cdr=[record(1, 1, "2025-01-01")],
        cdr_export=[line(1, f"2|2|3|{TIMES}|1|1")],
        stg_customer=[customer(1)],
        src_customer=[customer(1), customer(2, last_updated="2025-02-01")],
    )
    stage_cdr_files(spark, data_dir, staging_dir=data_dir)
    stage_customer_changes(spark, data_dir, staging_dir=data_dir)
    assert collect_sorted_rows(
        Inputs(spark, data_dir).read(STG_CUSTOMER).select("customer_id")
    ) == [(1,), (2,)]
    assert daily_usage(spark, data_dir).count() == 2
    assert_same_rows(stream_daily_usage(spark, data_dir), daily_usage(spark, data_dir))


def test_quality_gate_accounts_for_all_rows_and_passes_unique_ids(
    spark, awkward, tmp_path
):
    staging_quality_gate(spark, awkward, tmp_path)
    store = Store(spark, tmp_path)
    for table in STAGED_FEEDS:
        passed_rows = collect_sorted_rows(store.read(f"{table.name}_passed"))
        quarantined_df = store.read(f"{table.name}_quarantine")
        exploded_df = quarantined_df.withColumn(
            "copy", explode(sequence(lit(1), "copies"))
        )
        output_rows = passed_rows + collect_sorted_rows(
            exploded_df.select(*table.columns)
        )
        assert_same_rows(output_rows, Inputs(spark, awkward).read(table))
        assert len({row[0] for row in passed_rows}) == len(passed_rows) > 0


def test_staging_preview_shows_history_and_current_state(spark, tmp_path):
    records = [record(cdr_id, 1, "2025-01-01") for cdr_id in (10, 9, 11, 12)]
    records.append(record(9, 1, "2025-01-01", charge=None, load_date="2025-01-02"))
    preview_rows = collect_sorted_rows(
        preview_staging(spark, write_inputs(tmp_path, stg_cdr=records), count=2)
    )
    assert [row[:3] for row in preview_rows] == [
        ("cleansed_cdr", 1, "9"),
        ("cleansed_cdr", 2, "10"),
        ("stg_cdr", 1, "9|2025-01-01 02:00:00"),
        ("stg_cdr", 2, "9|2025-01-02 00:00:00"),
    ]
    assert '"charge":null' in preview_rows[0][3]
