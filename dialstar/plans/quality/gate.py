"""Pre-load quality gate: pass valid staged rows and quarantine the rest."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, max_by, trim, when

from dialstar.functions.columns import any_of, first_matching_label
from dialstar.operators.skew import lookup_join
from dialstar.session import run_concurrently
from dialstar.sources.inputs import Inputs
from dialstar.sources.literals import literal_table
from dialstar.sources.schemas import STAGED_FEEDS, Table
from dialstar.sources.scratch import materialize
from dialstar.sources.store import Store

QUALITY_REPORT = "quality_report"
FAILURE_OUTCOMES = ("superseded", "missing", "domain", "length", "orphan")


def staging_quality_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the staged feeds into passed and quarantined rows, and return the counts.

    Writes ``TABLE_passed``, ``TABLE_quarantine`` and ``quality_report``. Each quarantined row has
    an ``outcome``, and ``copies`` is the number of identical staged rows it represents.
    """
    inputs = Inputs(spark, data_dir, verify=True)
    store = Store(spark, output_dir)
    reports = run_concurrently(
        spark,
        [partial(_apply_quality_gate, store, inputs, table) for table in STAGED_FEEDS],
    )
    counts = [
        (table.name, outcome, row_count)
        for table, report in zip(STAGED_FEEDS, reports)
        for outcome, row_count in report.items()
        if row_count
    ]
    schema = "table_name string, outcome string, row_count bigint"
    return store.publish(QUALITY_REPORT, literal_table(spark, counts, schema))


def classify_rows(inputs: Inputs, table: Table) -> DataFrame:
    """Return each distinct staged row with its ``copies`` count and first matching ``outcome``.

    Only the latest row per id is validated, after trimming strings; older rows are 'superseded'.
    """
    staged_df = inputs.read(table)
    distinct_df = staged_df.groupBy(*table.columns).agg(count("*").alias("copies"))
    flagged_ids = _find_restaged_or_orphaned_ids(inputs, table)
    row_key = [table.id, "load_date"]
    joined_df = lookup_join(
        distinct_df, flagged_ids, [table.id], row_key, "left", like=staged_df
    )

    fields = table.fields
    outcome = first_matching_label(
        superseded=col("load_date") < col("_newest"),
        missing=any_of(col(field.name).isNull() for field in fields if field.required),
        domain=any_of(
            ~trim(field.name).isin(*field.allowed) for field in fields if field.allowed
        ),
        length=any_of(
            length(trim(field.name)) > field.max_length
            for field in fields
            if field.max_length
        ),
        orphan=col("_orphan"),
        otherwise="passed",
    )
    return joined_df.select(*table.columns, "copies", outcome.alias("outcome"))


def _find_restaged_or_orphaned_ids(inputs: Inputs, table: Table) -> DataFrame:
    """Return ids that have superseded rows or whose latest row has an unmatched foreign key.

    All cross-row checks run here on the key columns only, so the full-width rows need just
    one join.
    """
    foreign_keys = [field for field in table.fields if field.references]
    ids = (
        inputs.read(table)
        .groupBy(table.id)
        .agg(
            F.min("load_date").alias("_oldest"),
            F.max("load_date").alias("_newest"),
            *(
                max_by(field.name, "load_date").alias(field.name)
                for field in foreign_keys
            ),
        )
    )
    for field in foreign_keys:
        parent_keys = inputs.read(field.references).select(field.name).distinct()
        lookup_df = parent_keys.withColumn(f"_has_{field.name}", lit(True))
        ids = lookup_join(
            ids, lookup_df, [field.name], [table.id], "left", like=inputs.read(table)
        )
    is_orphan = any_of(col(f"_has_{field.name}").isNull() for field in foreign_keys)
    flagged_ids = ids.filter(is_orphan | (col("_oldest") < col("_newest")))
    return flagged_ids.select(table.id, "_newest", is_orphan.alias("_orphan"))


def _apply_quality_gate(store: Store, inputs: Inputs, table: Table) -> dict[str, int]:
    """Write one table's passed and quarantined rows, and count the staged rows by outcome."""
    classified_df = materialize(classify_rows(inputs, table))
    outcome = col("outcome")
    copies = col("copies")
    is_latest = outcome != "superseded"
    failed_df = classified_df.filter(outcome != "passed").withColumn(
        "copies", when(is_latest, 1).otherwise(copies)
    )
    duplicates = classified_df.filter(is_latest & (copies > 1)).withColumns(
        {"copies": copies - 1, "outcome": lit("superseded")}
    )
    counts = {name: F.sum(when(outcome == name, copies)) for name in FAILURE_OUTCOMES}
    quarantine_result = store.replace(
        f"{table.name}_quarantine", failed_df.unionByName(duplicates), **counts
    )
    valid_df = table.conform(classified_df.filter(outcome == "passed"))
    passed_result = store.replace(f"{table.name}_passed", valid_df)
    return {**quarantine_result.metrics, "passed": passed_result.rows}
