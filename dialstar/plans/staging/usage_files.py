"""Staging for the usage record (CDR) text files delivered by the network."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, size, split, trim, when
from pyspark.sql.types import DecimalType, LongType, TimestampNTZType

from dialstar.functions.columns import any_of, first_matching_label
from dialstar.operators.upserts import KeyedTable, partition_by_id_range, anti_join
from dialstar.plans.staging.rulings import record_tie_breaks
from dialstar.session import run_concurrently
from dialstar.sources.inputs import Inputs
from dialstar.sources.schemas import CDR_EXPORT, SRC_CDR, STG_CDR, Field
from dialstar.sources.scratch import materialize
from dialstar.sources.store import Store

log = logging.getLogger(__name__)

PROCESSED_LINES = KeyedTable(
    "handled_usage_lines", ("line_id",), partition_by_id_range("line_id", bits=26)
)
QUARANTINED_LINES = "quarantined_usage_lines"

# Required text format for each type. A cast alone would accept "1e3" or a date without a time.
_TYPE_PATTERNS = {
    LongType: r"\A[0-9]{1,18}\z",
    TimestampNTZType: r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z",
    DecimalType: r"\A-?[0-9]++(\.[0-9]++)?\z",
}


def stage_cdr_files(
    spark: SparkSession, data_dir: str, staging_dir: str | None = None
) -> DataFrame:
    """Stage new valid usage lines, quarantine invalid ones, and return each line's parse result.

    Valid lines are appended to ``stg_cdr`` and invalid ones, with their raw text, to
    ``quarantined_usage_lines``. Processed line ids are committed together with both, so reruns
    and restarts are idempotent and the rest of a partially delivered file is still ingested.
    """
    store = Store(spark, staging_dir)
    lines = Inputs(spark, data_dir, verify=True).read(CDR_EXPORT)
    if PROCESSED_LINES.name in store:
        partitions = lines.agg(PROCESSED_LINES.split.parts()).first()[0]
        lines = anti_join(
            lines, store.read(PROCESSED_LINES.name, parts=partitions), ["line_id"]
        )
    parsed = materialize(parse_usage_lines(lines))

    is_valid = col("status") == "ok"
    is_invalid = ~col("status").isin("ok", "header")
    with_file_name = parsed.withColumnRenamed("source_system", "file_name")
    invalid_lines = with_file_name.filter(is_invalid).select(
        "line_id", "file_name", "line_text", "status"
    )
    staged, quarantined, *_ = run_concurrently(
        spark,
        [
            lambda: store.append(
                STG_CDR.name, STG_CDR.conform(parsed.filter(is_valid))
            ),
            lambda: store.append(QUARANTINED_LINES, invalid_lines),
            lambda: PROCESSED_LINES.append(
                store, with_file_name.select("line_id", "file_name", "status")
            ),
            lambda: record_tie_breaks(
                store, STG_CDR, parsed.filter(is_valid), col("line_id")
            ),
        ],
    )
    store.commit()
    log.info("Staged %d usage lines and quarantined %d", staged.rows, quarantined.rows)
    return parsed.drop("line_text")


def parse_usage_lines(lines: DataFrame) -> DataFrame:
    """Parse pipe-delimited lines against the usage schema. Malformed lines never fail the job.

    ``status`` is 'header', 'field_count', 'missing', 'format', 'overflow' or 'ok', whichever
    applies first. Only 'ok' lines have typed values, and only the others keep ``line_text``.
    """
    fields = SRC_CDR.fields
    # Limit the split: one extra token is enough to detect a line with too many fields.
    tokenized = lines.withColumn("_pieces", split("line_text", r"\|", len(fields) + 1))
    raw_values = tokenized.withColumns(
        {
            f"_{field.name}": trim(get("_pieces", index))
            for index, field in enumerate(fields)
        }
    )
    typed = raw_values.withColumns(
        {field.name: _parse_field(field) for field in fields}
    )
    status = first_matching_label(
        header=_raw_column(fields[0]) == fields[0].name,
        field_count=col("line_text").isNull() | (size("_pieces") != len(fields)),
        missing=any_of(_raw_column(field) == "" for field in fields),
        format=any_of(_is_malformed(field) for field in fields),
        overflow=any_of(col(field.name).isNull() for field in fields),
        otherwise="ok",
    )
    is_valid = col("status") == "ok"
    return typed.withColumn("status", status).select(
        "line_id",
        "status",
        *(when(is_valid, col(field.name)).alias(field.name) for field in fields),
        col("received_at").alias("load_date"),
        col("file_name").alias("source_system"),
        when(~is_valid, col("line_text")).alias("line_text"),
    )


def _raw_column(field: Field) -> Column:
    return col(f"_{field.name}")


def _matches_type_pattern(field: Field) -> Column:
    return _raw_column(field).rlike(_TYPE_PATTERNS[type(field.type)])


def _parse_field(field: Field) -> Column:
    """Cast only well-formed values, since casting "1e-99999999" would stall or fail the task."""
    return when(_matches_type_pattern(field), _raw_column(field).try_cast(field.type))


def _is_malformed(field: Field) -> Column:
    """Check whether a field failed to parse, excluding well-formed decimals that overflow."""
    is_null = col(field.name).isNull()
    return (
        is_null & ~_matches_type_pattern(field)
        if isinstance(field.type, DecimalType)
        else is_null
    )
