"""Tests that incremental loads match a full rebuild and avoid unnecessary reads and writes."""

import pytest

from dialstar.jobs import JOBS
from dialstar.operators.stacking import union_by_name
from dialstar.plans.quality.integrity import check_warehouse_integrity
from dialstar.plans.warehouse.audit import preview_warehouse
from dialstar.plans.warehouse.incremental import high_water_marks, load_increment
from dialstar.plans.warehouse.layout import get_rejects_table
from dialstar.plans.warehouse.writer import last_audit
from dialstar.sources.schemas import (
    DIM_CUSTOMER_PRODUCT,
    FACT_BILLING,
    FACT_USAGE,
    STAR_TABLES,
)
from dialstar.sources.store import Store
from dialstar.sql_specs import sql_spec
from tests.support.compare import (
    assert_matches_spec,
    assert_same_rows,
    query,
    collect_sorted_rows,
)
from tests.support.faults import Stopped, stopped_at_commit
from tests.support.files import list_table_files, get_rewritten_partitions, unreadable
from tests.support.tables import (
    SERVICES,
    assignment,
    customer,
    day,
    invoice,
    parse_timestamp,
    product,
    record,
    service,
    write_inputs,
)

LATER_LOAD = {"load_date": "2025-06-01 02:00"}
DIMENSIONS = [table for table in STAR_TABLES if table.name.startswith("dim_")]


def assert_matches_full_rebuild(store: Store, data_dir: str) -> None:
    surrogate_keys = {table.id for table in STAR_TABLES} - {"date_sk"}
    for table in STAR_TABLES:
        columns = [name for name in table.columns if name not in surrogate_keys]
        rebuild_sql = sql_spec(f"load_{table.name}")
        expected = query(data_dir, f"SELECT {', '.join(columns)} FROM ({rebuild_sql})")
        assert_same_rows(store.read(table.name).select(*columns), expected)
    rejects_df = union_by_name(
        store.read(name) for name in store.table_names if name.endswith("_rejects")
    )
    assert_matches_spec(rejects_df, "load_rejects", data_dir)


def dimension_keys(store: Store) -> dict[tuple, int]:
    return {
        (table.name, *natural_key): surrogate_key
        for table in DIMENSIONS
        for surrogate_key, *natural_key in store.read(table.name)
        .select(table.id, *table.natural_key)
        .collect()
    }


@pytest.fixture(scope="module")
def awkward_runs(spark, awkward, tmp_path_factory) -> tuple[Store, Store]:
    """Return warehouse snapshots from partway through a load day and after the final increment."""
    root = tmp_path_factory.mktemp("incremental")
    load_increment(spark, awkward, root, parse_timestamp("2025-09-09 00:00"))
    partial_store = Store(spark, root)
    load_increment(spark, awkward, root)
    return partial_store, Store(spark, root)


def test_incremental_loads_match_full_rebuild(awkward, awkward_runs):
    assert_matches_full_rebuild(awkward_runs[1], awkward)


def test_preserves_surrogate_keys_and_referential_integrity(
    spark, awkward, awkward_runs
):
    before, after = map(dimension_keys, awkward_runs)
    assert all(after.get(natural_key, sk) == sk for natural_key, sk in before.items())
    report_df = check_warehouse_integrity(spark, awkward, awkward_runs[1].root)
    assert report_df.filter("violations > 0 AND rule <> 'not_null'").collect() == []


def test_audit_counts_match_changed_rows(awkward_runs):
    def index_by_key(
        store: Store, table_name: str, key_columns: tuple[str, ...]
    ) -> dict:
        return {
            tuple(row[name] for name in key_columns): row
            for row in store.read(table_name).collect()
        }

    audit_by_table = {
        row.table_name: row for row in last_audit(awkward_runs[1]).collect()
    }
    for table in (DIM_CUSTOMER_PRODUCT, FACT_BILLING, FACT_USAGE):
        old, new = (
            index_by_key(store, table.name, table.natural_key) for store in awkward_runs
        )
        rejects = get_rejects_table(table)
        old_rejects, new_rejects = (
            index_by_key(store, rejects.name, rejects.key) for store in awkward_runs
        )
        assert all(
            old[key][table.id] == new[key][table.id] for key in old.keys() & new.keys()
        )
        audit = audit_by_table[table.name]
        assert audit.rows_loaded == len(new.keys() - old.keys())
        assert audit.rows_updated == sum(
            old[key] != new[key] for key in old.keys() & new.keys()
        )
        assert audit.rows_removed == len(old.keys() - new.keys())
        assert audit.rows_rejected == len(new_rejects.keys() - old_rejects.keys())


def test_high_water_marks_match_latest_ingested_load(awkward_runs):
    partial_mark, final_mark = (
        high_water_marks(store)["stg_cdr"] for store in awkward_runs
    )
    assert (partial_mark, final_mark) == (
        parse_timestamp("2025-09-09 00:00"),
        parse_timestamp("2025-09-10 02:00"),
    )


def test_rerun_does_not_rewrite_table_files(spark, awkward, awkward_runs):
    def get_files_by_table(store: Store) -> dict[str, set[str]]:
        return {name: set(store.read(name).inputFiles()) for name in store.table_names}

    before = awkward_runs[1]
    assert load_increment(spark, awkward, before.root).isEmpty()
    assert get_files_by_table(Store(spark, before.root)) == get_files_by_table(before)


@pytest.mark.parametrize(
    "report", ["revenue_by_product_region", "load_reconciliation", "calendar_activity"]
)
def test_warehouse_reports_match_staging_reports(spark, awkward, awkward_runs, report):
    assert_matches_spec(
        JOBS[report](spark, awkward, awkward_runs[1].root), report, awkward
    )


def test_preview_returns_first_rows_by_natural_key(spark, awkward, awkward_runs):
    preview_df = preview_warehouse(spark, awkward, awkward_runs[1].root)
    assert_matches_spec(preview_df.drop("row_text"), "preview_keys", awkward)


def test_each_change_type_rewrites_only_affected_historical_partitions(spark, tmp_path):
    """Each change is isolated in its own month so that one cannot mask another."""
    inputs = dict(
        stg_customer=[customer(1), customer(2, **LATER_LOAD), customer(3), customer(4)],
        stg_product=[product(1), product(2, **LATER_LOAD)],
        stg_customer_product=[
            assignment(1, 1, "2024-01-01"),
            assignment(2, 2, "2024-01-01"),
            assignment(3, 3, "2024-01-01", product_id=2),
            assignment(4, 4, "2024-01-01"),
            assignment(4, 4, "2024-01-01", "2024-03-31", **LATER_LOAD),
        ],
        stg_billing=[
            invoice(1, 4, "2024-01-01"),
            invoice(2, 2, "2024-02-01"),
            invoice(3, 3, "2024-03-01"),
            invoice(4, 4, "2024-04-01"),
            invoice(5, 1, "2024-05-01"),
            invoice(5, 1, "2024-06-01", **LATER_LOAD),
        ],
        stg_cdr=[
            record(1, 1, "2024-01-01"),
            record(2, 2, "2024-02-01"),
            record(3, 1, "2024-03-01", service_id=9),
            record(4, 1, "2024-04-01", **LATER_LOAD),
            record(5, 1, "2024-05-01"),
            record(5, 3, "2024-06-01", **LATER_LOAD),
            record(6, 1, "2024-07-01", service_id=4),
        ],
    )
    root = tmp_path / "warehouse"
    load_increment(
        spark,
        write_inputs(tmp_path / "then", **inputs),
        root,
        parse_timestamp("2025-05-01"),
    )
    before = Store(spark, root)

    services = [*SERVICES[:3], service(9, "Fax", "PAGE")]
    data_dir = write_inputs(tmp_path / "now", stg_service=services, **inputs)
    with stopped_at_commit(), pytest.raises(Stopped):
        load_increment(spark, data_dir, root)
    assert high_water_marks(Store(spark, root)) == high_water_marks(before)
    load_increment(spark, data_dir, root)

    after = Store(spark, root)
    assert_matches_full_rebuild(after, data_dir)
    for fact_table in ("fact_billing", "fact_usage"):
        unchanged_files = list_table_files(before, fact_table) & list_table_files(
            after, fact_table
        )
        assert [file.parent.name.partition("=")[2] for file in unchanged_files] == [
            "2024-01-01"
        ]
    assert collect_sorted_rows(after.read("fact_billing").select("billing_id")) == [
        (1,),
        (2,),
        (3,),
        (5,),
    ]


def test_late_correction_prunes_partitions_by_date_and_id_range(spark, tmp_path):
    usage = [record(10**9 * i, 1, f"2024-05-0{i}") for i in (1, 2, 3)]
    usage += [
        record(7, 2, "2024-05-02"),
        record(2 * 10**9, 1, "2024-05-02", charge="5", **LATER_LOAD),
    ]
    data_dir = write_inputs(
        tmp_path / "data", stg_customer=[customer(1), customer(2)], stg_cdr=usage
    )
    load_increment(
        spark, data_dir, tmp_path / "warehouse", parse_timestamp("2025-05-01")
    )
    before = Store(spark, tmp_path / "warehouse")
    with unreadable(
        before, "_range=14", "_range=44", "_day=2024-05-01", "usage_date=2024-05-03"
    ):
        report_df = load_increment(spark, data_dir, before.root)
    assert collect_sorted_rows(report_df) == [("fact_usage", 0, 1, 0, 0)]

    after = Store(spark, before.root)
    assert get_rewritten_partitions(before, after, "fact_usage") == ["2024-05-02"]
    usage_dfs = (
        store.read("fact_usage").drop("total_revenue") for store in (before, after)
    )
    assert_same_rows(*usage_dfs)


def test_interleaved_merges_reloads_and_increments_do_not_lose_data(spark, tmp_path):
    root = tmp_path / "warehouse"
    april_load = {"load_date": "2025-04-01 02:00"}
    inputs = dict(
        stg_customer=[customer(1), customer(2)],
        stg_customer_product=[assignment(i, i, "2024-01-01") for i in (1, 2, 3)],
        stg_billing=[invoice(1, 1, "2025-03-01"), invoice(2, 1, "2025-03-20")],
        stg_cdr=[
            record(1, 1, "2025-03-20"),
            record(2, 3, "2024-06-01"),
            record(3, 2, "2024-07-01", service_id=9),
        ],
        src_customer=[customer(1, region="South"), customer(2), customer(3)],
    )
    first_dir = write_inputs(tmp_path / "first", **inputs)
    load_increment(spark, first_dir, root)
    JOBS["merge_dim_customer"](spark, first_dir, root, day("2025-03-10"))
    merged_store = Store(spark, root)

    inputs["stg_billing"].append(invoice(1, 1, "2025-02-01", **april_load))
    inputs["stg_service"] = [*SERVICES, service(9, "Fax", "PAGE")]
    second_dir = write_inputs(tmp_path / "second", **inputs)
    assert JOBS["load_fact_billing"](spark, second_dir, root).count() == 2
    reloaded_store = Store(spark, root)
    JOBS["load_dim_service"](spark, second_dir, root)
    other_tables = set(reloaded_store.table_names) - {"dim_service", "load_audit"}
    assert not any(
        get_rewritten_partitions(reloaded_store, Store(spark, root), table)
        for table in other_tables
    )
    assert high_water_marks(Store(spark, root)) == high_water_marks(merged_store) != {}

    inputs["stg_billing"].append(invoice(1, 1, "2025-01-01", **LATER_LOAD))
    inputs["stg_customer"].append(customer(1, region="West", **LATER_LOAD))
    third_dir = write_inputs(tmp_path / "third", **inputs)
    load_increment(spark, third_dir, root)
    final_store = Store(spark, root)
    assert dimension_keys(merged_store).items() < dimension_keys(final_store).items()
    regions_df = final_store.read("dim_customer").select("cust_sk", "region")
    billing_df = (
        final_store.read("fact_billing")
        .join(regions_df, "cust_sk")
        .select("date_sk", "region")
    )
    usage_df = (
        final_store.read("fact_usage")
        .join(regions_df, "cust_sk")
        .select("customer_id", "region")
    )
    assert collect_sorted_rows(billing_df) == [(20250101, "North"), (20250320, "South")]
    assert collect_sorted_rows(usage_df) == [(1, "South"), (2, "North"), (3, "North")]
    assert (
        check_warehouse_integrity(spark, third_dir, root)
        .filter("violations > 0")
        .collect()
        == []
    )
