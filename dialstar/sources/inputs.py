"""Read source and staging tables with their declared schemas."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dialstar.sources.folders import Folder
from dialstar.sources.schemas import Table
from dialstar.sources.store import Store


class Inputs:
    """Reads the input tables in a folder.

    A table is either a ``NAME.parquet`` file or folder delivered by an upstream feed, or a store
    table that this library's jobs wrote to the same folder. An append-only table can combine both.

    With ``verify``, delivered files are first validated against the declared schema, which costs a
    small Spark job. Jobs that publish tables enable it; reports read already validated data.
    """

    def __init__(self, spark: SparkSession, folder: str, verify: bool = False):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._verify = verify
        self._opened: dict[str, DataFrame] = {}

    def __contains__(self, table: Table) -> bool:
        return table.name in self._store or self._is_delivered(table)

    def read(self, table: Table) -> DataFrame:
        """Read a table. Its files are listed once, so every use in a job sees the same snapshot."""
        if table.name not in self._opened:
            self._opened.setdefault(table.name, self._open(table))
        return self._opened[table.name]

    def read_unchecked(self, table: Table) -> DataFrame:
        """Read a source table without enforcing its declared schema."""
        if table.name in self._store:
            return self._store.read(table.name)
        return self.spark.read.parquet(self._path(table))

    def read_appended(self, table: Table, offset: int) -> DataFrame | None:
        """Return the rows committed by staging jobs since ``offset``, or None if there are none."""
        if offset >= self.append_position(table):
            return None
        return table.conform(self._store.read_appended(table.name, offset))

    def append_position(self, table: Table) -> int:
        """Return the latest append offset that staging jobs have committed for a table."""
        return self._store.append_position(table.name)

    def stream(self, table: Table, max_batch_bytes: int | None = None) -> DataFrame:
        """Stream the files delivered for an append-only table, oldest first.

        Store folders are not streamed because they also hold uncommitted and compacted rows. Each
        commit only triggers a micro-batch, in which the caller can use :meth:`read_appended`.
        """
        if table not in self:
            raise LookupError(f"There is no table {table.name} in {self.folder}.")
        # By default, Spark ignores files that are more than a week older than the newest one.
        file_age_options = {"maxFileAge": "36500d"}
        reader = self.spark.readStream.schema(table.schema).options(**file_age_options)
        if max_batch_bytes:
            reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
        feed_df = reader.parquet(f"{self.folder}/{{{table.name}.parquet}}")
        commits_df = self.spark.readStream.options(**file_age_options).text(
            f"{self.folder}/_commits/*.json"
        )
        return feed_df.unionByName(
            commits_df.filter(lit(False)).select(), allowMissingColumns=True
        )

    @cached_property
    def _store(self) -> Store:
        return Store(self.spark, self.folder)

    def _path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}.parquet"

    def _is_delivered(self, table: Table) -> bool:
        return Folder(self.spark, self._path(table)).exists()

    def _open(self, table: Table) -> DataFrame:
        if table.name not in self._store:
            return self._delivered(table)
        stored_df = table.conform(self._store.read(table.name))
        if table.is_append_only and self._is_delivered(table):
            return stored_df.unionByName(self._delivered(table))
        return stored_df

    def _delivered(self, table: Table) -> DataFrame:
        if self._verify:
            return table.conform(self.spark.read.parquet(self._path(table)))
        return self.spark.read.schema(table.schema).parquet(self._path(table))
