"""A Parquet table store with atomic multi-table commits.

Every write goes to a new subfolder, and each commit is a small manifest file that lists the
active subfolders::

    fact_billing/write=3f2a.../month=2025-08-01/part-00000.parquet
    _commits/0000000007.json

Readers use the latest commit, so a failed or killed job does not affect them and can safely
be rerun. Data files are never overwritten or deleted.
"""

import json
import logging
from collections.abc import Collection
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from dialstar.session import PARALLEL_LISTING_THRESHOLD_KEY, apply_tuning_default
from dialstar.sources.folders import Folder
from dialstar.sources.literals import literal_table
from dialstar.sources.scratch import new_shared_path, write_measured

log = logging.getLogger(__name__)

# The partition folder name that Spark uses for rows whose partition column is null.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class ConcurrentCommitError(RuntimeError):
    """Raised when another job has committed to the store since this one opened it."""


@dataclass(frozen=True)
class WriteResult:
    """The row count, requested metrics and output subfolders of a single write."""

    rows: int
    metrics: dict[str, object]
    folders: list[str]


class Store:
    """A snapshot of the tables at the latest commit, plus this job's uncommitted writes.

    ``properties`` holds JSON values, such as high-water marks, that are committed with the
    tables. Without a ``root``, a temporary store is created and deleted on application exit.

    A table can be partitioned by one column (``split_by``); ``parts`` selects partition values.
    The partition column is hidden from readers if its name starts with an underscore.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        apply_tuning_default(spark, PARALLEL_LISTING_THRESHOLD_KEY)
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_shared_path(spark, "store")
        self._commits = Folder(spark, f"{self.root}/_commits")
        commit_files = [
            name for name in self._commits.names() if name.endswith(".json")
        ]
        manifest = (
            json.loads(self._commits.read_text(commit_files[-1]))
            if commit_files
            else {}
        )
        self.version: int = manifest.get("version", 0)
        self.properties: dict[str, object] = manifest.get("properties", {})
        self._tables: dict[str, dict] = manifest.get("tables", {})

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    @property
    def table_names(self) -> list[str]:
        return sorted(self._tables)

    def read(
        self,
        table: str,
        only: WriteResult | None = None,
        parts: Collection | None = None,
    ) -> DataFrame:
        """Read a table, optionally limited to one write (``only``) or to partitions (``parts``)."""
        if table not in self:
            raise LookupError(f"There is no table {table} in {self.root}.")
        folders = only.folders if only else self._folders(table)
        return self._scan(
            table,
            folders if parts is None else _filter_partition_folders(folders, parts),
        )

    def read_or_empty(self, table: str, like: DataFrame) -> DataFrame:
        """Read a table, or return an empty DataFrame with the schema of ``like`` if it's absent."""
        return (
            self.read(table)
            if table in self
            else literal_table(self.spark, [], like.schema)
        )

    def read_appended(self, table: str, offset: int) -> DataFrame:
        """Read each row appended since ``offset`` (from :meth:`append_position`) exactly once."""
        if not offset:
            return self.read(table)
        return self._scan(table, self._tables[table]["appended"][offset:])

    def append_position(self, table: str) -> int:
        """Return the append offset, which advances on non-empty appends but not on compaction."""
        return len(self._tables.get(table, {}).get("appended", []))

    def written_at(self, table: str) -> int:
        """Return the version in which a table last changed, or 0 if it does not exist."""
        return self._tables.get(table, {}).get("version", 0)

    def replace(
        self,
        table: str,
        rows: DataFrame,
        split_by: str | None = None,
        parts: Collection | None = None,
        **metrics: Column,
    ) -> WriteResult:
        """Overwrite a table or the given partitions. A listed partition with no rows is emptied.

        ``metrics`` are aggregate expressions evaluated during the write.
        """
        folders = self._folders(table)
        replaced_folders = set(
            folders if parts is None else _filter_partition_folders(folders, parts)
        )
        retained_folders = [
            folder for folder in folders if folder not in replaced_folders
        ]
        return self._write(table, rows, retained_folders, split_by, metrics)

    def append(
        self,
        table: str,
        rows: DataFrame,
        split_by: str | None = None,
        **metrics: Column,
    ) -> WriteResult:
        """Append rows to a table, creating it if it does not exist."""
        result = self._write(table, rows, self._folders(table), split_by, metrics)
        self._tables[table].setdefault("appended", []).extend(result.folders)
        return result

    def set_aside(self, table: str, column: str) -> DataFrame:
        """Detach the null partition and return its ``column``, which is dropped from the table.

        This lets a single write separate a table's rows from a few destined for another table.
        """
        metadata = self._tables[table]
        null_partition_folders = _filter_partition_folders(
            metadata["folders"], [_NULL_PARTITION]
        )
        detached_df = self._scan(table, null_partition_folders).select(column)
        metadata["folders"] = [
            folder
            for folder in metadata["folders"]
            if folder not in null_partition_folders
        ]
        metadata["schema"]["fields"] = [
            f for f in metadata["schema"]["fields"] if f["name"] != column
        ]
        return detached_df

    def forget(self, table: str) -> None:
        """Drop a table from the next commit without deleting its files."""
        self._tables.pop(table, None)

    def commit(self) -> None:
        """Atomically commit all pending writes and properties."""
        version = self.version + 1
        manifest = {
            "version": version,
            "properties": self.properties,
            "tables": self._tables,
        }
        try:
            self._commits.create(f"{version:010d}.json", json.dumps(manifest).encode())
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"{self.root} changed while this job ran."
            ) from error
        self.version = version
        log.info("Committed version %d of %s", version, self.root)

    def publish(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table, commit, and read the table back."""
        self.replace(table, rows)
        self.commit()
        return self.read(table)

    def create_views(self) -> None:
        """Register each table as a temporary view of the same name for use in ``spark.sql``."""
        for table in self._tables:
            self.read(table).createOrReplaceTempView(table)

    def compact(self, table: str) -> None:
        """Rewrite a table to consolidate the folders created by many small appends."""
        self.replace(
            table,
            self._scan_all_columns(table, self._folders(table)),
            self._split(table),
        )

    def unused_folders(self) -> list[str]:
        """Return the paths of write or partition folders that were superseded or never committed.

        They are safe to delete once all jobs that started earlier have finished and all
        incremental readers have caught up.
        """
        active_folders = {
            folder for table in self._tables for folder in self._folders(table)
        }
        active_parents = {folder.rsplit("/", 1)[0] for folder in active_folders}
        unused_paths = []
        for table in Folder(self.spark, self.root).names():
            for write_folder in self._subfolders(table, "write"):
                candidates = (
                    self._part_folders(table, write_folder)
                    if write_folder in active_parents
                    else [write_folder]
                )
                unused_paths += [
                    f"{self.root}/{path}"
                    for path in candidates
                    if path not in active_folders
                ]
        return unused_paths

    def _subfolders(self, parent: str, column: str) -> list[str]:
        names = Folder(self.spark, f"{self.root}/{parent}").names()
        return [f"{parent}/{name}" for name in names if name.startswith(f"{column}=")]

    def _folders(self, table: str) -> list[str]:
        return self._tables[table]["folders"] if table in self else []

    def _split(self, table: str) -> str | None:
        return self._tables[table].get("split_by")

    def _part_folders(self, table: str, write_folder: str) -> list[str]:
        return self._subfolders(write_folder, self._split(table))

    def _scan(self, table: str, folders: list[str]) -> DataFrame:
        df = self._scan_all_columns(table, folders)
        partition_col = self._split(table)
        return (
            df.drop(partition_col)
            if partition_col and partition_col.startswith("_")
            else df
        )

    def _scan_all_columns(self, table: str, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(self._tables[table]["schema"])
        if not folders:
            return literal_table(self.spark, [], schema)
        read_schema = StructType([*schema, StructField("write", StringType())])
        reader = self.spark.read.schema(read_schema).option(
            "basePath", f"{self.root}/{table}"
        )
        return reader.parquet(*(f"{self.root}/{folder}" for folder in folders)).select(
            schema.names
        )

    def _write(
        self,
        table: str,
        rows: DataFrame,
        retained_folders: list[str],
        split_by: str | None,
        metrics: dict[str, Column],
    ) -> WriteResult:
        if retained_folders and split_by != self._split(table):
            raise ValueError(
                f"{table} is split by {self._split(table)}, not by {split_by}."
            )
        write_folder = f"{table}/write={uuid4().hex}"
        metric_values = write_measured(
            rows, f"{self.root}/{write_folder}", split_by, metrics
        )
        row_count = metric_values.pop("rows")
        metadata = self._tables.setdefault(table, {})
        schema = rows.schema.toNullable().jsonValue()
        metadata |= {
            "schema": schema,
            "split_by": split_by,
            "version": self.version + 1,
        }
        if split_by:
            new_folders = self._part_folders(table, write_folder)
        else:
            new_folders = [write_folder] if row_count else []
        metadata["folders"] = retained_folders + new_folders
        return WriteResult(row_count, metric_values, new_folders)


def _filter_partition_folders(folders: list[str], parts: Collection) -> list[str]:
    partition_values = set(map(str, parts))
    return [
        folder for folder in folders if folder.rpartition("=")[2] in partition_values
    ]
