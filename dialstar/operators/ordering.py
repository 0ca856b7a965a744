"""Row numbering, lag and running aggregates that scale to tables and groups of any size.

A window function sorts each group in a single task. These operators use range partitioning
instead, which splits even one huge group evenly, and then combine results across partitions.
"""

from collections.abc import Mapping, Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from dialstar.functions.columns import ColumnLike, integer_divide
from dialstar.sources.scratch import materialize


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnLike], output_col: str, start: int = 1
) -> DataFrame:
    """Add a global ``row_number()`` as ``output_col``, counting from ``start``.

    Numbering is deterministic if ``order_by`` is unique. The sorted rows are materialized, so
    the result is cheap to reuse.
    """
    return number_and_count_rows(df, order_by, output_col, start)[0]


def number_and_count_rows(
    df: DataFrame, order_by: Sequence[ColumnLike], output_col: str, start: int = 1
) -> tuple[DataFrame, int]:
    """Like :func:`number_rows`, but also return the row count. Collects one count per partition."""
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = materialize(
        ordered.withColumns(
            {"_slice": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = (
        indexed.groupBy("_slice").agg(F.min("_serial"), count("*")).collect()
    )
    offsets = [0] * (
        max((partition_id for partition_id, _, _ in partition_stats), default=0) + 1
    )
    total = 0
    for partition_id, min_id, num_rows in sorted(partition_stats):
        offsets[partition_id] = start + total - min_id
        total += num_rows
    # A single JSON literal sends even thousands of offsets to the JVM in one call.
    offset = get(from_json(lit(str(offsets)), "array<bigint>"), col("_slice"))
    return (
        indexed.withColumn(output_col, col("_serial") + offset).drop(
            "_slice", "_serial"
        ),
        total,
    )


def top_n_rows(
    df: DataFrame, order_by: Sequence[ColumnLike], n: int, output_col: str = "position"
) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1. Each task emits only its local top ``n``."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.withColumn(output_col, row_number().over(Window.orderBy(*order_by)))


def with_previous_row(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add the previous row within each group as the struct column ``output_col``.

    The first row of each group is dropped. Grouping columns must not be null.
    """
    numbered = number_rows(df, [*group_by, *order_by], "_position")
    lagged = numbered.select(
        *group_by,
        (col("_position") + 1).alias("_position"),
        struct(*df.columns).alias(output_col),
    )
    return numbered.join(lagged, [*group_by, "_position"]).drop("_position")


def with_running_aggregates(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnLike],
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column] | None = None,
    position_col: str = "position",
) -> DataFrame:
    """Add running sums and maxima within each group, up to and including the current row.

    Rows are first numbered consecutively in ``position_col``, which the expressions may reference,
    and split into blocks. Each block carries forward its group's aggregates from earlier blocks.
    Block size and count are both about sqrt(row count), which bounds every window partition.
    Nulls are ignored.
    """
    maxima = maxima or {}
    aggs = {name: F.sum(expr) for name, expr in sums.items()}
    aggs |= {name: F.max(expr) for name, expr in maxima.items()}
    numbered, num_rows = number_and_count_rows(df, [*group_by, *order_by], position_col)
    with_block = numbered.withColumn(
        "_block", integer_divide(position_col, isqrt(num_rows) + 1)
    )

    block_aggs = with_block.groupBy("_block", *group_by).agg(
        F.max(position_col).alias("_until"),
        *(expr.alias(name) for name, expr in aggs.items()),
    )
    group_window = Window.partitionBy(*group_by).orderBy("_block")
    preceding_blocks = group_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_aggs = struct(
        *(F.sum(name).over(preceding_blocks).alias(name) for name in sums),
        *(F.max(name).over(preceding_blocks).alias(name) for name in maxima),
    )
    # Only a block's first group can start in an earlier block, so each has at most one carry row.
    carries = (
        block_aggs.withColumns(
            {"_carry": prefix_aggs, "_part": row_number().over(group_window)}
        )
        .filter(col("_part") > 1)
        .select("_block", "_until", "_carry")
    )

    carry = when(col(position_col) <= col("_until"), col("_carry"))
    block_window = Window.partitionBy("_block", *group_by).orderBy(position_col)
    running_frame = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = {
        name: zeroifnull(aggs[name].over(running_frame)) + zeroifnull(carry[name])
        for name in sums
    }
    running |= {
        name: greatest(aggs[name].over(running_frame), carry[name]) for name in maxima
    }
    joined = with_block.repartition("_block").join(carries, "_block", "left")
    return joined.withColumns(running).drop("_block", "_until", "_carry")
