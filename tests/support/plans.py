"""Helpers for inspecting Spark physical plans."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame

from dialstar.sources import store


def get_executed_plan(df: DataFrame) -> str:
    """Return the DataFrame's initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans() -> Iterator[dict[str, str]]:
    """Capture the plan of the last write to each table within the block, keyed by table name."""
    plans, original_write = {}, store.write_measured

    def capture_and_write(df: DataFrame, path: str, *options) -> dict:
        plans[path.split("/")[-2]] = get_executed_plan(df)
        return original_write(df, path, *options)

    with patch.object(store, "write_measured", capture_and_write):
        yield plans


def count_shuffles_after_scans(plan: str, column: str) -> list[int]:
    """Return the sorted shuffle counts downstream of each non-broadcast scan of ``column``."""
    counts, ancestors = [], []
    for line in plan.splitlines():
        node = line.lstrip(" :+-")
        depth = len(line) - len(node)
        ancestors = [
            (level, ancestor) for level, ancestor in ancestors if level < depth
        ] + [(depth, node)]
        is_broadcast = any(
            ancestor.startswith("BroadcastExchange") for _, ancestor in ancestors
        )
        if node.startswith("FileScan") and f"{column}#" in node and not is_broadcast:
            counts.append(
                sum(ancestor.startswith("Exchange") for _, ancestor in ancestors)
            )
    return sorted(counts)
