"""Full loads and customer merges, checked against hand-calculated results."""

import shutil
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from dialstar.functions.dates import OPEN_END_DATE
from dialstar.operators.periods import Period
from dialstar.plans.kpis.mart import refresh_kpi_mart
from dialstar.plans.quality.integrity import check_warehouse_integrity
from dialstar.plans.warehouse.customer_merge import merge_dim_customer
from dialstar.plans.warehouse.dimensions import calendar_days
from dialstar.plans.warehouse.full_load import (
    load_dim_product,
    load_dim_service,
    master_etl_load,
)
from dialstar.plans.warehouse.incremental import load_increment
from dialstar.plans.warehouse.layout import get_keyed_table
from dialstar.plans.warehouse.lineage import fact_lineage
from dialstar.plans.warehouse.nightly import nightly_warehouse_load
from dialstar.plans.warehouse.star import StoredStar
from dialstar.sources.schemas import DIM_PRODUCT, STAR_TABLES
from dialstar.sources.store import Store
from tests.support.compare import collect_sorted_rows
from tests.support.faults import Stopped, stopped_at_commit
from tests.support.plans import get_executed_plan
from tests.support.tables import (
    assignment,
    customer,
    day,
    invoice,
    record,
    service,
    write_inputs,
)

REGION_CHANGE = {"region": "South", "load_date": "2025-02-15 02:00"}
CUSTOMERS = [
    customer(1),
    customer(1, customer_name="Renamed", load_date="2025-02-15 02:00"),
    customer(2, activation_date="2024-11-20"),
    customer(2, **REGION_CHANGE),
    customer(3),
    customer(3, **REGION_CHANGE),
    customer(3, load_date="2025-02-15 14:00"),
]


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("worked"),
        stg_customer=CUSTOMERS,
        src_customer=[customer(2, region="East"), customer(4)],
        stg_customer_product=[
            assignment(21, 2, "2024-11-20", "2025-01-15"),
            assignment(22, 2, "2025-01-16", product_id=2),
            assignment(23, 2, "2025-01-16", "2099-12-31"),
            assignment(91, 9, "2025-01-16", product_id=None),
        ],
        stg_billing=[
            invoice(1, 2, "2024-11-01"),
            invoice(2, 2, "2025-01-01"),
            invoice(3, 2, "2025-02-01", amount_paid="80"),
            invoice(4, 2, "2025-03-01", amount_paid=None),
            invoice(5, 1, "2025-03-01"),
        ],
        stg_cdr=[
            record(1, 2, "2025-02-14 08:00", quantity="4", charge="0.8"),
            record(
                2, 2, "2025-02-14 23:59:30", usage_end="2025-02-15 00:09", charge="2.5"
            ),
            record(3, 2, "2025-02-15 00:00", service_id=2, quantity="100", charge="6"),
            record(4, 2, "2027-01-01 00:00"),
            record(5, 1, "2025-02-15 00:00", service_id=None),
            record(6, 1, "2025-02-16 00:00", quantity="999999999.999"),
            record(7, 1, "2025-02-16 00:00", quantity="0.001"),
        ],
    )


@pytest.fixture(scope="module")
def loaded(spark, data, tmp_path_factory) -> Store:
    root = tmp_path_factory.mktemp("warehouse")
    master_etl_load(spark, data, root)
    return Store(spark, root)


@pytest.fixture
def warehouse_dir(loaded, tmp_path) -> str:
    """Return the path to a copy of the loaded warehouse that a test can modify."""
    return str(shutil.copytree(loaded.root, tmp_path / "warehouse"))


def collect_star_tables(store: Store) -> dict[str, list[tuple]]:
    return {
        table.name: collect_sorted_rows(store.read(table.name)) for table in STAR_TABLES
    }


def test_calendar_boundaries(spark):
    columns = [
        "day_of_week",
        "week_of_year",
        "fiscal_month",
        "fiscal_quarter",
        "fiscal_year",
    ]
    days = {
        date_sk: attrs
        for date_sk, *attrs in calendar_days(spark)
        .select("date_sk", *columns)
        .collect()
    }
    assert len(days) == 2557
    assert days[20200229] == [7, 9, 11, 4, 2020]
    assert days[20210103] == [1, 53, 10, 4, 2021]
    assert days[20241230] == [2, 1, 9, 3, 2025]
    assert days[20250331] == [2, 14, 12, 4, 2025]
    assert days[20250401] == [3, 14, 1, 1, 2026]


def test_fiscal_year_can_match_calendar_year(spark):
    new_year = calendar_days(
        spark, Period(date(2030, 1, 1), date(2030, 1, 1)), 1
    ).first()
    assert (new_year.fiscal_month, new_year.fiscal_year) == (1, 2030)


def test_only_net_daily_change_to_tracked_column_creates_scd2_version(loaded):
    assert collect_sorted_rows(
        loaded.read("dim_customer").drop("msisdn", "customer_type")
    ) == [
        (1, 1, "North", day("2024-01-01"), OPEN_END_DATE, True),
        (2, 2, "North", day("2024-11-20"), day("2025-02-14"), False),
        (3, 2, "South", day("2025-02-15"), OPEN_END_DATE, True),
        (4, 3, "North", day("2024-01-01"), OPEN_END_DATE, True),
    ]


def test_facts_use_point_in_time_customer_version_and_product(loaded):
    billing = loaded.read("fact_billing")
    assert collect_sorted_rows(
        billing.select("billing_id", "cust_sk", "product_id", "payment_status")
    ) == [
        (2, 2, 1, "Paid"),
        (3, 2, 2, "Partial"),
        (4, 3, 2, "Unpaid"),
    ]
    usage = loaded.read("fact_usage")
    assert collect_sorted_rows(
        usage.select("cust_sk", "date_sk", "total_quantity", "total_revenue")
    ) == [
        (2, 20250214, 6, Decimal("3.3")),
        (3, 20250215, 100, 6),
    ]


def test_rejected_rows_are_stored_once_with_reason(loaded):
    def collect_reject_reasons(table: str, key_column: str) -> list[tuple]:
        return collect_sorted_rows(
            loaded.read(f"{table}_rejects").select(key_column, "reason")
        )

    assert collect_reject_reasons("dim_customer_product", "source_id") == [
        (23, "outside_calendar"),
        (91, "no_customer"),
    ]
    assert collect_reject_reasons("fact_billing", "source_id") == [
        (1, "no_customer"),
        (5, "no_assignment"),
    ]
    assert collect_reject_reasons("fact_usage", "event_date") == [
        (day("2025-02-15"), "no_service"),
        (day("2025-02-16"), "overflow"),
        (day("2027-01-01"), "outside_calendar"),
    ]


def test_audit_excludes_rejects_from_loaded_counts_and_amounts(loaded):
    audit = loaded.read("load_audit").filter("amount IS NOT NULL")
    assert collect_sorted_rows(
        audit.select("table_name", "rows_loaded", "rows_rejected", "amount")
    ) == [
        ("fact_billing", 3, 2, 300),
        ("fact_usage", 2, 3, Decimal("9.3")),
    ]


def test_full_load_is_idempotent(spark, data, loaded, warehouse_dir):
    audit = master_etl_load(spark, data, warehouse_dir)
    assert collect_sorted_rows(audit) == collect_sorted_rows(
        loaded.read("load_audit").select(*audit.columns)
    )
    assert collect_star_tables(Store(spark, warehouse_dir)) == collect_star_tables(
        loaded
    )


def test_extended_calendar_loads_rejects_and_persists_after_incremental_load(
    spark, data, warehouse_dir
):
    master_etl_load(spark, data, warehouse_dir, calendar_end=day("2027-01-01"))
    rebuilt_tables = collect_star_tables(Store(spark, warehouse_dir))
    assert len(rebuilt_tables["fact_usage"]) == 3
    load_increment(spark, data, warehouse_dir)
    assert collect_star_tables(Store(spark, warehouse_dir)) == rebuilt_tables


def test_failed_load_leaves_warehouse_unchanged(
    spark, loaded, warehouse_dir, tmp_path, caplog
):
    corrupt_data_dir = write_inputs(tmp_path / "broken", stg_customer=[customer(8)])
    # Deliberately corrupted, so that the run fails after it has written the dimensions.
    (tmp_path / "broken" / "stg_cdr.parquet").write_text("not a Parquet file")
    with pytest.raises(Exception, match="stg_cdr"):
        master_etl_load(spark, corrupt_data_dir, warehouse_dir)
    assert "The load failed" in caplog.text
    assert collect_star_tables(Store(spark, warehouse_dir)) == collect_star_tables(
        loaded
    )


def test_catalog_reload_preserves_surrogate_keys_and_other_tables(
    spark, loaded, warehouse_dir, tmp_path
):
    services = [service(0, "Fax", "PAGE"), service(2, "Renamed", "MB")]
    data = write_inputs(tmp_path / "data", stg_service=services, stg_product=[])
    reloaded = load_dim_service(spark, data, warehouse_dir)
    assert collect_sorted_rows(reloaded.select("service_id", "service_sk")) == [
        (0, 5),
        (2, 2),
    ]
    products = Store(spark, warehouse_dir).read("dim_product")
    assert collect_sorted_rows(products) == collect_sorted_rows(
        loaded.read("dim_product")
    )
    assert StoredStar(Store(spark, warehouse_dir)).usage.count() == 2


def test_missing_monthly_fee_column_defaults_to_zero(spark, data, tmp_path):
    catalog = spark.read.parquet(f"{data}/stg_product.parquet").drop("monthly_fee")
    catalog.write.parquet(str(tmp_path / "stg_product.parquet"))
    assert collect_sorted_rows(
        load_dim_product(spark, tmp_path).select("monthly_fee")
    ) == [(0,), (0,)]


def test_integrity_check_reports_exactly_the_injected_violations(
    spark, data, warehouse_dir
):
    store = Store(spark, warehouse_dir)
    get_keyed_table(DIM_PRODUCT).append(
        store, store.read("dim_product").filter("product_id = 1")
    )
    store.publish("dim_customer", store.read("dim_customer").filter("cust_sk <> 3"))
    report = check_warehouse_integrity(spark, data, warehouse_dir)
    assert collect_sorted_rows(report.filter("violations > 0")) == [
        ("dim_customer", "history", "effective_to", 1),
        ("dim_customer", "history", "is_current", 1),
        ("dim_customer_product", "references", "cust_sk", 2),
        ("dim_product", "unique", "product_id", 1),
        ("dim_product", "unique", "product_sk", 1),
        ("fact_billing", "references", "cust_sk", 1),
        ("fact_usage", "references", "cust_sk", 1),
    ]


def test_usage_joins_customers_only_when_customer_columns_are_used(loaded):
    usage = StoredStar(loaded).usage
    assert "region" in get_executed_plan(usage.groupBy("region").count())
    assert "cust_sk" not in get_executed_plan(
        usage.groupBy("service_name").sum("total_quantity")
    )


def test_failed_refresh_leaves_mart_unchanged(spark, data, loaded, tmp_path):
    scorecard = refresh_kpi_mart(spark, data, loaded.root, tmp_path)
    february = scorecard.filter(col("month") == day("2025-02-01")).first()
    assert february.arpu == pytest.approx(100 / 3)
    with stopped_at_commit(), pytest.raises(Stopped):
        refresh_kpi_mart(spark, data, loaded.root, tmp_path, as_of=day("2020-01-01"))
    mart = Store(spark, tmp_path)
    assert len(mart.table_names) == 6 and mart.read("monthly_arpu").count() == 69


def test_nightly_load_rekeys_facts_and_preserves_merged_versions(
    spark, data, warehouse_dir
):
    def run_nightly_load(run_day: str) -> list[tuple]:
        versions = nightly_warehouse_load(spark, data, warehouse_dir, day(run_day))
        return collect_sorted_rows(
            versions.drop("effective_from", "effective_to", "customer_type")
        )

    assert (
        run_nightly_load("2025-02-20")
        == run_nightly_load("2025-02-21")
        == [
            (1, 1, "North", 0, 0, 0, 0, 0),
            (2, 2, "North", 2, 2, 200, 1, Decimal("3.3")),
            (3, 2, "South", 2, 0, 0, 1, 6),
            (4, 3, "North", 0, 0, 0, 0, 0),
            (5, 2, "East", 2, 1, 100, 0, 0),
            (6, 4, "North", 0, 0, 0, 0, 0),
        ]
    )
    assert Store(spark, warehouse_dir).version == 3


def test_lineage_reports_fact_key_or_reject_reason(spark, data, loaded):
    lineage = fact_lineage(spark, data, loaded.root).filter("table_name = 'stg_cdr'")
    assert collect_sorted_rows(lineage.select("source_id", "outcome", "fact_key")) == [
        (1, "loaded", "2|1|20250214"),
        (2, "loaded", "2|1|20250214"),
        (3, "loaded", "2|2|20250215"),
        (4, "outside_calendar", None),
        (5, "no_service", None),
        (6, "overflow", None),
        (7, "overflow", None),
    ]


def test_merge_applies_scd2_changes_and_overwrites_same_day_version(
    spark, warehouse_dir, tmp_path
):
    def merge_snapshot(run_name: str, *snapshot: dict) -> list[tuple]:
        data = write_inputs(tmp_path / run_name, src_customer=snapshot)
        merged = merge_dim_customer(
            spark, data, warehouse_dir, run_day=day("2025-03-10")
        )
        changed = merged.filter("action <> 'kept'")
        return collect_sorted_rows(
            changed.drop("customer_id", "msisdn", "customer_type", "is_current")
        )

    snapshot = customer(1, region="East"), customer(2, region=" South "), customer(0)
    assert merge_snapshot("first", *snapshot) == [
        (1, "North", day("2024-01-01"), day("2025-03-09"), "closed"),
        (5, "North", day("2024-01-01"), OPEN_END_DATE, "inserted"),
        (6, "East", day("2025-03-10"), OPEN_END_DATE, "opened"),
    ]
    assert merge_snapshot("again", *snapshot) == []
    assert merge_snapshot("later", customer(1, region="West")) == [
        (6, "West", day("2025-03-10"), OPEN_END_DATE, "overwritten")
    ]
    assert Store(spark, warehouse_dir).read("dim_customer").count() == 6


@pytest.mark.parametrize(
    "snapshot, run_day, complaint",
    [
        ([customer(1), customer(1)], "2025-03-10", "more than once"),
        ([customer(1)], "2025-02-14", "dimension already reflects 2025-02-15"),
        ([customer(1)], "2024-12-31", "staging already reflects 2025-01-01"),
    ],
)
def test_merge_rejects_input_that_would_create_overlapping_versions(
    spark, loaded, warehouse_dir, tmp_path, snapshot, run_day, complaint
):
    data = write_inputs(
        tmp_path / "data", src_customer=snapshot, stg_customer=[customer(1)]
    )
    with pytest.raises(ValueError, match=complaint):
        merge_dim_customer(spark, data, warehouse_dir, day(run_day))
    assert Store(spark, warehouse_dir).version == loaded.version
