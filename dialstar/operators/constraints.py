"""Data quality checks for relational constraints such as uniqueness and referential integrity.

Checks that compare rows pre-aggregate by value, so skewed values add no extra cost.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, zeroifnull

from dialstar.functions.columns import ColumnLike, any_of, to_column
from dialstar.operators.skew import lookup_join


def count_violations(
    df: DataFrame, rules: Mapping[str, Column], label_col: str
) -> DataFrame:
    """Count the rows matching each rule's violation condition in a single scan.

    Returns one row per rule, with its name in ``label_col``, ``rows_checked`` and ``violations``.
    """
    counts = df.agg(
        count("*").alias("rows_checked"),
        *(count_if(is_violation).alias(name) for name, is_violation in rules.items()),
    )
    per_rule = counts.unpivot("rows_checked", list(rules), label_col, "violations")
    return per_rule.select(label_col, "rows_checked", "violations")


def count_duplicate_keys(df: DataFrame, *keys: ColumnLike) -> DataFrame:
    """Return one row counting ``repeated_values`` and ``surplus_rows``, ignoring keys with nulls."""
    non_null = df.filter(~any_of(to_column(key).isNull() for key in keys))
    duplicates = non_null.groupBy(*keys).count().filter(col("count") > 1)
    return duplicates.agg(
        count("*").alias("repeated_values"),
        zeroifnull(F.sum(col("count") - 1)).alias("surplus_rows"),
    )


def find_rows_with_duplicate_values(
    df: DataFrame, value_col: str, id_col: str, is_id: bool
) -> DataFrame:
    """Return the distinct rows whose non-null ``value_col`` value occurs more than once.

    ``copies`` counts identical rows, and ``holders`` counts all rows that share the value.

    An id has only a few distinct rows, so a window can count them safely. Other columns may be
    heavily skewed, so their counts are aggregated and joined back.
    """
    distinct = (
        df.dropna(subset=value_col).groupBy(*df.columns).agg(count("*").alias("copies"))
    )
    value_count = F.sum("copies")
    if is_id:
        counted = distinct.withColumn(
            "holders", value_count.over(Window.partitionBy(value_col))
        )
    else:
        totals = distinct.groupBy(value_col).agg(value_count.alias("holders"))
        counted = lookup_join(distinct, totals, [value_col], [id_col])
    return counted.filter(col("holders") > 1).select(*distinct.columns, "holders")


def count_orphans(
    df: DataFrame, foreign_key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Count orphan rows, whose foreign key has no match in ``parent``. Null keys are valid.

    Returns one row: ``rows_checked``, ``violations`` (orphan rows) and ``missing_values``
    (distinct unmatched keys).
    """
    parent_keys = parent.select(col(parent_key).alias("value")).distinct()
    joined = _value_counts(df, foreign_key).join(
        parent_keys.withColumn("known", lit(True)), "value", "left"
    )
    is_orphan = col("value").isNotNull() & col("known").isNull()
    return joined.agg(
        zeroifnull(F.sum("rows")).alias("rows_checked"),
        zeroifnull(F.sum(when(is_orphan, col("rows")))).alias("violations"),
        count_if(is_orphan).alias("missing_values"),
    )


def find_invalid_values(
    df: DataFrame, value_col: str, allowed: Sequence[str]
) -> DataFrame:
    """Return each non-null ``value`` not in ``allowed``, with its row count as ``violations``."""
    invalid_rows = df.filter(~col(value_col).isin(*allowed))
    return _value_counts(invalid_rows, value_col).withColumnRenamed(
        "rows", "violations"
    )


def _value_counts(df: DataFrame, value_col: str) -> DataFrame:
    return df.groupBy(col(value_col).alias("value")).agg(count("*").alias("rows"))
