"""Check that rows with a unique id skip the deduplication shuffle without changing the result."""

import pytest

from dialstar.operators import sieve
from dialstar.operators.latest import sifted_latest
from dialstar.plans.warehouse.current_state import DAILY_USAGE, USAGE_LOG, absorb_usage
from dialstar.sources.inputs import Inputs
from dialstar.sources.schemas import STG_CDR
from dialstar.sources.scratch import materialize
from dialstar.sources.store import Store
from tests.support.plans import count_shuffles_after_scans, written_plans
from tests.support.repeats import write_tables_with_duplicates
from tests.support.tables import day, create_dataframe


@pytest.mark.parametrize("max_words", [1, sieve.MAX_WORDS])
def test_latest_rows_are_exact_regardless_of_filter_saturation(
    spark, small_tasks, monkeypatch, max_words
):
    monkeypatch.setattr(sieve, "MAX_WORDS", max_words)
    rows = [(key, 1) for key in (None, *range(500))] + [
        (key, 2) for key in (None, *range(40))
    ]
    materialized_df = materialize(create_dataframe(spark, "key long, age int", rows))
    latest_rows = sifted_latest(materialized_df, ["key"], "age").collect()
    assert len(latest_rows) == 501
    assert dict(latest_rows) == dict(rows)


def test_initial_usage_batch_is_shuffled_once(spark, tmp_path, small_tasks):
    staged_df = Inputs(spark, write_tables_with_duplicates(tmp_path)).read(STG_CDR)
    store = Store(spark)
    with written_plans() as plans:
        absorb_usage(store, staged_df)
    assert count_shuffles_after_scans(plans[USAGE_LOG.name], "charge") == [0, 1]
    assert count_shuffles_after_scans(plans[DAILY_USAGE.name], "charge") == [1]
    assert store.read(DAILY_USAGE.name).sort("service_id", "usage_date").collect() == [
        (1, None, day("2025-02-01"), 1, 2, 1),
        (1, 1, day("2025-02-01"), 48, 96, 48),
        (1, 1, day("2025-02-02"), 1, 2, 7),
    ]
