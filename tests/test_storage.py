"""Check declared schemas, the table store and the shared scratch directory."""

from contextlib import suppress
from datetime import date
from decimal import Decimal
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from dialstar.cli import main
from dialstar.session import run_concurrently
from dialstar.sources.folders import Folder
from dialstar.sources.inputs import Inputs
from dialstar.sources.schemas import SRC_PRODUCT, SchemaError
from dialstar.sources.scratch import materialize, scratch_scope, shared_folder
from dialstar.sources.store import ConcurrentCommitError, Store
from tests.support.compare import collect_sorted_rows
from tests.support.plans import get_executed_plan
from tests.support.tables import create_dataframe

JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))
SCHEMA_WITHOUT_FEE = (
    "product_id long, product_code string, product_name string, product_type string"
)


def test_default_fills_missing_column_but_not_nulls(spark):
    df = create_dataframe(spark, SCHEMA_WITHOUT_FEE, [(1, "P", "Plan", "Prepaid")])
    assert SRC_PRODUCT.conform(df).first().monthly_fee == Decimal(0)
    null_fee_df = df.withColumn("monthly_fee", lit(None).cast("decimal(10,2)"))
    assert SRC_PRODUCT.conform(null_fee_df).first().monthly_fee is None


def test_convert_renames_and_casts_export_columns(spark):
    schema = "ProductID int, ProductCode string, ProductName string, PRODUCT_TYPE string, x int"
    converted_df = SRC_PRODUCT.convert(
        create_dataframe(spark, schema, [(1, "P", "Plan", "Prepaid", 5)])
    )
    assert converted_df.schema.simpleString() == SRC_PRODUCT.schema.simpleString()
    assert collect_sorted_rows(converted_df) == [(1, "P", "Plan", "Prepaid", 0)]


def test_schema_validation_reports_all_missing_or_mistyped_columns(spark, tmp_path):
    df = create_dataframe(spark, "product_id string, product_code string", [("1", "P")])
    df.write.parquet(str(tmp_path / "src_product.parquet"))
    with pytest.raises(
        SchemaError, match="_id is string, not bigint; product_name is missing"
    ):
        Inputs(spark, tmp_path, verify=True).read(SRC_PRODUCT)


def test_writes_are_invisible_until_committed(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.publish("numbers", spark.range(2))
    write_result = store.append("numbers", spark.range(5, 7), highest=F.max("id"))
    store.properties["mark"] = 6
    assert (write_result.rows, write_result.metrics) == (2, {"highest": 6})
    assert collect_sorted_rows(store.read("numbers", only=write_result)) == [(5,), (6,)]
    reader = Store(spark, tmp_path)
    assert (reader.read("numbers").count(), reader.properties) == (2, {})

    store.commit()
    assert reader.read("numbers").count() == 2
    reopened_store = Store(spark, tmp_path)
    assert (reopened_store.read("numbers").count(), reopened_store.properties) == (
        4,
        {"mark": 6},
    )


def test_second_concurrent_commit_fails(spark, tmp_path):
    first_writer = Store(spark, tmp_path)
    second_writer = Store(spark, tmp_path)
    first_writer.publish("numbers", spark.range(1))
    with pytest.raises(ConcurrentCommitError):
        second_writer.publish("numbers", spark.range(9))
    store = Store(spark, tmp_path)
    assert store.read("numbers").count() == 1
    assert [spark.read.parquet(path).count() for path in store.unused_folders()] == [9]


def test_partition_overwrite_clears_targets_without_rows_and_keeps_other_partitions(
    spark, tmp_path
):
    store = Store(spark, tmp_path)
    schema = "id int, month date"
    facts_df = create_dataframe(
        spark, schema, [(1, JANUARY), (2, FEBRUARY), (3, MARCH)]
    )
    store.replace("facts", facts_df, "month")
    store.replace(
        "facts",
        create_dataframe(spark, schema, [(4, MARCH)]),
        "month",
        [FEBRUARY, MARCH],
    )
    assert collect_sorted_rows(store.read("facts")) == [(1, JANUARY), (4, MARCH)]
    march_df = store.read("facts").filter(col("month") == MARCH)
    assert "PartitionFilters: [isnotnull(month" in get_executed_plan(march_df)
    superseded_partitions = [path.rsplit("=")[-1] for path in store.unused_folders()]
    assert superseded_partitions == [str(FEBRUARY), str(MARCH)]


def test_compaction_preserves_rows_and_releases_old_directories(
    spark, tmp_path, capsys
):
    store = Store(spark, tmp_path)
    rows = [(1, JANUARY), (2, JANUARY), (3, MARCH)]
    for row in rows:
        store.append(
            "log",
            create_dataframe(spark, "id int, month date", [row]),
            split_by="month",
        )
    store.commit()
    main(["tidy", str(tmp_path), "--compact", "log"])
    assert len(capsys.readouterr().out.splitlines()) == 3
    compacted_store = Store(spark, tmp_path)
    assert collect_sorted_rows(compacted_store.read("log")) == rows
    assert compacted_store.append_position("log") == 3
    assert collect_sorted_rows(compacted_store.read_appended("log", 2)) == rows[2:]


def test_concurrent_file_creation_succeeds_for_exactly_one_writer(spark, tmp_path):
    def try_create(content: bytes) -> bytes | None:
        with suppress(FileExistsError):
            Folder(spark, str(tmp_path)).create("commit", content)
            return content

    results = run_concurrently(
        spark, [partial(try_create, str(n).encode()) for n in range(8)]
    )
    assert list(filter(None, results)) == [(tmp_path / "commit").read_bytes()]
    assert [file.name for file in tmp_path.iterdir()] == ["commit"]


def test_empty_table_keeps_schema_and_unknown_table_raises(spark, tmp_path):
    store = Store(spark, tmp_path)
    assert store.publish("nothing", spark.range(0)).dtypes == [("id", "bigint")]
    with pytest.raises(LookupError, match="no table other"):
        store.read("other")


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_scope_deletes_only_its_own_intermediate_tables(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_dfs = run_concurrently(spark, [lambda: materialize(spark.range(3))] * 2)
        files = [
            Path(urlparse(file).path) for df in scoped_dfs for file in df.inputFiles()
        ]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert unscoped_df.count() == 3


def test_checkpoint_dir_is_optional_only_in_local_mode():
    def make_stub_session(master: str) -> SimpleNamespace:
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)

    assert Path(shared_folder(make_stub_session("local[2]"))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_stub_session("yarn"))
