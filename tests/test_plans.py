"""Check the physical plan properties that jobs rely on to run at scale."""

import re

import pytest

from dialstar.jobs import JOBS
from dialstar.plans.staging.extract import is_after_high_water_mark
from dialstar.sources.inputs import Inputs
from dialstar.sources.schemas import STG_CDR
from tests.support.plans import get_executed_plan
from tests.support.tables import parse_timestamp


@pytest.fixture(autouse=True)
def whole_scan_descriptions(configure):
    configure("spark.sql.maxMetadataStringLength", "1000")


def test_partial_deduplication_runs_before_shuffle(spark, small_sample):
    plan = get_executed_plan(JOBS["cleanse_usage"](spark, small_sample))
    assert re.search(
        r"Exchange hashpartitioning\(cdr_id.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_report_prunes_unused_columns(spark, small_sample):
    plan = get_executed_plan(JOBS["dormant_subscribers"](spark, small_sample))
    read_schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    scanned_columns = [re.findall(r"(\w+):", fields) for fields in read_schemas]
    assert sorted(scanned_columns) == [
        ["cdr_id", "customer_id", "usage_start", "load_date"],
        ["customer_id", "activation_date", "deactivation_date", "load_date"],
    ]


def test_high_water_mark_filter_is_pushed_down(spark, small_sample):
    predicate = is_after_high_water_mark(
        "load_date", parse_timestamp("2025-09-01"), parse_timestamp("2025-09-02")
    )
    plan = get_executed_plan(
        Inputs(spark, small_sample).read(STG_CDR).filter(predicate)
    )
    assert re.search(
        r"PushedFilters: .*GreaterThan\(load_date.*LessThanOrEqual\(load_date", plan
    )


def test_skew_detection_filters_at_scan(spark, small_sample, as_if_large):
    plan = get_executed_plan(JOBS["usage_point_in_time"](spark, small_sample))
    assert re.search(r"DataFilters: \[\(xxhash64\(cdr_id", plan)


def test_records_are_shuffled_once_for_both_timelines(spark, small_sample, as_if_large):
    plan = get_executed_plan(JOBS["usage_point_in_time"](spark, small_sample))
    assert (
        len(re.findall(r"Exchange hashpartitioning\(customer_id#\d+L, _salt", plan))
        == 1
    )
