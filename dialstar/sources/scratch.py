"""Materialize intermediate tables to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from dialstar.sources.folders import TemporaryFolder

_scope: ContextVar[TemporaryFolder | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _local_folder().name


def new_shared_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder that is cleaned up on application exit."""
    return f"{TemporaryFolder(spark, shared_folder(spark)).path}/{label}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write a DataFrame to a table in the shared folder and read it back.

    This truncates the lineage, freezes nondeterministic values, and gives the optimizer
    accurate size statistics. The table is deleted when the enclosing
    :func:`scratch_scope` exits, or on application exit if there is no scope.
    """
    path = _new_table_path(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also return the metrics from :func:`write_measured`."""
    path = _new_table_path(rows.sparkSession)
    metric_values = write_measured(rows, path, None, metrics)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), metric_values


def write_measured(
    rows: DataFrame, path: str, split_by: str | None, metrics: Mapping[str, Column]
) -> dict:
    """Write Parquet files and return a ``rows`` count and metrics observed in the same pass."""
    observation = Observation()
    metric_cols = [
        expr.alias(name) for name, expr in {"rows": count("*"), **metrics}.items()
    ]
    rows.observe(observation, *metric_cols).write.parquet(path, partitionBy=split_by)
    return dict(observation.get)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized within the block on exit, so that they don't accumulate."""
    folder = TemporaryFolder(spark, shared_folder(spark))
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def _new_table_path(spark: SparkSession) -> str:
    folder = _scope.get() or TemporaryFolder(spark, shared_folder(spark))
    return f"{folder.path}/{uuid4().hex}"


@cache
def _local_folder() -> tempfile.TemporaryDirectory:
    """Return the fallback scratch folder for local sessions. It is deleted on process exit."""
    return tempfile.TemporaryDirectory(prefix="dialstar-", ignore_cleanup_errors=True)
