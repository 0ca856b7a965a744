"""Tests for fact lineage on the large-table code path."""

from dialstar.plans.warehouse.lineage import FACT_LINEAGE, fact_lineage
from tests.support.plans import count_shuffles_after_scans, written_plans
from tests.support.repeats import write_tables_with_duplicates


def test_rows_with_unique_ids_are_shuffled_once(
    spark, tmp_path, as_if_large, small_tasks
):
    with written_plans() as plans:
        lineage_df = fact_lineage(spark, write_tables_with_duplicates(tmp_path))
    assert count_shuffles_after_scans(plans[FACT_LINEAGE], "source_system") == [
        1,
        1,
        3,
        3,
    ]
    assert lineage_df.count() == 54
    subset_df = lineage_df.filter("source_id <= 4").sort(
        "table_name", "source_id", "load_date"
    )
    assert subset_df.select("source_id", "copies", "outcome", "fact_key").collect() == [
        (1, 1, "loaded", "1"),
        (2, 1, "superseded", None),
        (2, 1, "loaded", "2"),
        (1, 2, "loaded", "1|1|20250201"),
        (2, 1, "superseded", None),
        (2, 1, "loaded", "1|1|20250202"),
        (3, 1, "no_service", None),
        (4, 1, "loaded", "1|1|20250201"),
    ]
