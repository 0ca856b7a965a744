"""Spark session tuning defaults and a helper for running independent jobs concurrently."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

PARALLEL_LISTING_THRESHOLD_KEY = (
    "spark.sql.sources.parallelPartitionDiscovery.threshold"
)

# Performance tuning only: results do not depend on these settings or on the session time zone.
TUNING_DEFAULTS = {
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join over a sort-merge join when build-side partitions are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Listing a few years of daily partitions on the driver is faster than launching a job.
    PARALLEL_LISTING_THRESHOLD_KEY: "1024",
    # A single load compiles several hundred plan fragments and reuses many of them.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned session. The master and resources come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**TUNING_DEFAULTS, **(settings or {})}).getOrCreate()


def apply_tuning_default(spark: SparkSession, config_key: str) -> None:
    """Apply one tuning default to an existing session, unless the key is already set."""
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, TUNING_DEFAULTS[config_key])


def run_concurrently(spark: SparkSession, steps: Sequence[Callable[[], T]]) -> list[T]:
    """Run independent steps concurrently so that straggler tasks don't leave the cluster idle.

    Returns results in input order. If a step fails, its error is raised after all steps finish.
    """
    if len(steps) <= 1:
        return [step() for step in steps]
    # Each thread needs its own copy of the caller's job properties and context.
    targets = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]
