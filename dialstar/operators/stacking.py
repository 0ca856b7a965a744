"""Union helpers for combining partial results and comparing DataFrames."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_labels(df: DataFrame, **labels: str) -> DataFrame:
    """Prepend literal string columns that identify where the rows came from."""
    return df.select(*(lit(value).alias(name) for name, value in labels.items()), "*")


def symmetric_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows found in exactly one DataFrame, using a single aggregation."""
    unioned = union_by_name(
        [with_labels(left, _side="one"), with_labels(right, _side="other")]
    )
    in_left = col("_side") == "one"
    is_one_sided = (F.min(in_left) == F.max(in_left)).alias("_one_sided")
    return (
        unioned.groupBy(*left.columns)
        .agg(is_one_sided)
        .filter("_one_sided")
        .drop("_one_sided")
    )
