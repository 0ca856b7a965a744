"""Partition count estimates that scale with input size to keep the data per task bounded.

Adaptive query execution sizes tasks by shuffle read bytes. That is too coarse for a stage that
explodes its rows or holds them in a much larger in-memory representation.
"""

from pyspark.sql import DataFrame

TASK_BYTES = 16 << 20
MAX_TASKS = 20_000

# Spark's default size estimate for a table without statistics.
_UNKNOWN_BYTES = 2**63 - 1


def estimate_num_partitions(rows: DataFrame, growth_factor: int = 1) -> int:
    """Estimate one partition per ``TASK_BYTES`` of the largest source, scaled by ``growth_factor``.

    Inputs that need more than one partition get at least one per core.
    """
    num_partitions = largest_source_bytes(rows) * growth_factor // TASK_BYTES + 1
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return 1 if num_partitions == 1 else min(max(num_partitions, num_cores), MAX_TASKS)


def has_large_source(rows: DataFrame) -> bool:
    """Return whether any source table is too large for a single task."""
    return estimate_num_partitions(rows) > 1


def largest_source_bytes(rows: DataFrame) -> int:
    """Return the stored size of the largest source table, before column pruning."""
    sources = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size()))
    return max((size for size in sizes if size < _UNKNOWN_BYTES), default=0)
