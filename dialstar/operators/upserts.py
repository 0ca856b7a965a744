"""Row-level upserts and deletes for large stored tables.

Tables are partitioned by day, month or id range. An update reads only the affected partitions,
filters them to the matching rows before any shuffle, and rewrites only the partitions in which a
row actually changed. The other rows in those partitions are copied unchanged.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    broadcast,
    col,
    collect_set,
    count_if,
    lit,
    pmod,
    posexplode,
    shiftright,
    struct,
    xxhash64,
)

from dialstar.functions.dates import day_of, month_start
from dialstar.operators.sieve import BloomFilter
from dialstar.operators.skew import broadcast_if_small, estimated_bytes
from dialstar.sources.scratch import materialize_with_metrics
from dialstar.sources.store import Store, WriteResult

# Id ranges wrap around at this count, so sparse ids cannot create unbounded partition directories.
ID_RANGES = 1024

# Up to this many partitions, it is acceptable for every task to write its own file to each.
FEW_PARTITIONS_THRESHOLD = 64

# Keys compress so well that a few megabytes of files can hold millions, and a broadcast collects
# them all on the driver. Above this estimated size, count the keys before broadcasting.
UNCOUNTED_KEY_BYTES = 512 << 10
# Maximum key count to broadcast, by join type. An anti join retains most rows, so it cannot fall
# back on a Bloom filter.
MAX_BROADCAST_KEYS = {"left_semi": 100_000, "left_anti": 1_000_000}


@dataclass(frozen=True)
class PartitionSpec:
    """A table's partition column and the expression that computes its value."""

    name: str
    value: Callable[[], Column]

    def parts(self) -> Column:
        """Return an aggregate of the distinct partition values, a short list at any row count."""
        return collect_set(self.value().cast("string"))


def partition_by_day(time_col: str) -> PartitionSpec:
    """Partition by the day of a date or timestamp column."""
    return PartitionSpec("_day", lambda: day_of(time_col))


def partition_by_month(time_col: str) -> PartitionSpec:
    """Partition by the month of a date or timestamp column."""
    return PartitionSpec("_month", lambda: month_start(time_col))


def partition_by_id_range(id_col: str, bits: int = 22) -> PartitionSpec:
    """Partition by ranges of ``2 ** bits`` ids."""
    return PartitionSpec(
        "_range", lambda: pmod(shiftright(id_col, bits), lit(ID_RANGES))
    )


@dataclass(frozen=True)
class ChangeSet:
    """Row-level changes between two table states, with the affected partitions in ``parts``."""

    rows: DataFrame
    parts: list[str]
    inserted: int
    updated: int
    removed: int

    def __bool__(self) -> bool:
        return bool(self.inserted or self.updated or self.removed)

    @property
    def old(self) -> DataFrame:
        """The deleted rows and the pre-images of updated rows."""
        return self.rows.filter(~col("_is_new")).drop("_is_new", "_is_update")

    @property
    def came_or_went(self) -> DataFrame:
        """The inserted and deleted rows, excluding updates."""
        return self.rows.filter(~col("_is_update")).drop("_is_new", "_is_update")

    @property
    def new(self) -> DataFrame:
        """The inserted rows and the post-images of updated rows."""
        return self.rows.filter(col("_is_new")).drop("_is_new", "_is_update")


@dataclass(frozen=True)
class KeyedTable:
    """A stored table whose rows are identified by ``key``, using null-safe equality."""

    name: str
    key: tuple[str, ...]
    split: PartitionSpec

    def write(self, store: Store, rows: DataFrame, **metrics: Column) -> WriteResult:
        """Overwrite the table with ``rows``."""
        return store.replace(
            self.name, self._gathered(rows), self.split.name, **metrics
        )

    def write_unshuffled(self, store: Store, rows: DataFrame) -> WriteResult:
        """Overwrite the table without a shuffle, for when each task holds few table partitions."""
        partition_col = self.split.name
        return store.replace(
            self.name, rows.withColumn(partition_col, self.split.value()), partition_col
        )

    def has_few_parts(self, rows: DataFrame) -> bool:
        """Return whether the rows span few enough partitions to skip rebalancing."""
        return (
            rows.select(self.split.value()).distinct().count()
            <= FEW_PARTITIONS_THRESHOLD
        )

    def append(self, store: Store, rows: DataFrame, **metrics: Column) -> WriteResult:
        """Append ``rows`` to the table."""
        return store.append(self.name, self._gathered(rows), self.split.name, **metrics)

    def locate(self, rows: DataFrame) -> tuple[DataFrame, list[str]]:
        """Materialize the rows and return them with their distinct partition values."""
        rows, metrics = materialize_with_metrics(rows, parts=self.split.parts())
        return rows, metrics["parts"]

    def matching(
        self, store: Store, lookup_rows: DataFrame, partitions: Collection[str]
    ) -> DataFrame:
        """Read the stored rows in ``partitions`` whose key appears in ``lookup_rows``."""
        return semi_join(store.read(self.name, parts=partitions), lookup_rows, self.key)

    def compare(
        self, old_rows: DataFrame, new_rows: DataFrame, carry: str | None = None
    ) -> ChangeSet:
        """Compute the inserts, updates and deletes from old to new rows, omitting unchanged rows.

        ``carry`` names a column absent from the new rows. Its value is copied from the old row
        with the same key, or is null if there is none.
        """
        key_struct = struct(*self.key).alias("_key")
        row_struct = struct(*new_rows.columns)
        carry_cols = [carry] if carry else []
        before = old_rows.select(key_struct, row_struct.alias("_old"), *carry_cols)
        after = new_rows.select(key_struct, row_struct)
        joined = before.join(after.toDF("_key", "_new"), "_key", "full")
        changed = joined.filter(~col("_old").eqNullSafe(col("_new"))).select(
            *carry_cols,
            (col("_old").isNotNull() & col("_new").isNotNull()).alias("_is_update"),
            posexplode(array("_old", "_new")).alias("_side", "_row"),
        )
        rows = changed.filter(col("_row").isNotNull()).select(
            *carry_cols, "_row.*", "_is_update", (col("_side") == 1).alias("_is_new")
        )
        is_new = col("_is_new")
        is_update = col("_is_update")
        rows, metrics = materialize_with_metrics(
            rows,
            parts=self.split.parts(),
            inserted=count_if(is_new & ~is_update),
            updated=count_if(is_new & is_update),
            removed=count_if(~is_new & ~is_update),
        )
        del metrics["rows"]
        return ChangeSet(rows, **metrics)

    def apply(
        self,
        store: Store,
        changes: ChangeSet,
        new_rows: DataFrame | None = None,
        **metrics: Column,
    ) -> WriteResult:
        """Rewrite the changed partitions. Pass ``new_rows`` if ``changes.new`` was enriched."""
        existing = store.read(self.name, parts=changes.parts)
        unchanged = anti_join(existing, changes.old, self.key)
        upserted = self._gathered(changes.new if new_rows is None else new_rows)
        rows = unchanged.withColumn(self.split.name, self.split.value()).unionByName(
            upserted
        )
        return store.replace(self.name, rows, self.split.name, changes.parts, **metrics)

    def amend(
        self, store: Store, old_rows: DataFrame, new_rows: DataFrame
    ) -> ChangeSet:
        """Replace the stored ``old_rows`` with ``new_rows`` and return the changes."""
        if changes := self.compare(old_rows, new_rows):
            self.apply(store, changes)
        return changes

    def upsert(
        self, store: Store, rows: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> ChangeSet | None:
        """Upsert rows with unique keys. Return the changes, or None on the initial write.

        ``merge_fn`` reduces the union of incoming and matching stored rows to their new state.
        """
        if self.name not in store:
            self.write(store, rows)
            return None
        rows, partitions = self.locate(rows)
        existing = self.matching(store, rows, partitions)
        return self.amend(store, existing, merge_fn(existing.unionByName(rows)))

    def add_to_totals(
        self, store: Store, rows: DataFrame, count_col: str
    ) -> ChangeSet | None:
        """Apply signed deltas to an aggregate table, deleting rows whose ``count_col`` reaches 0."""
        measure_fields = [field for field in rows.schema if field.name not in self.key]
        sums = [
            F.sum(field.name).cast(field.dataType).alias(field.name)
            for field in measure_fields
        ]

        def sum_by_key(df: DataFrame) -> DataFrame:
            return df.groupBy(*self.key).agg(*sums).filter(col(count_col) != 0)

        return self.upsert(store, rows, sum_by_key)

    def _gathered(self, rows: DataFrame) -> DataFrame:
        """Add the partition column and rebalance on it to avoid writing small files."""
        partition_col = self.split.name
        return rows.withColumn(partition_col, self.split.value()).hint(
            "rebalance", partition_col
        )


def semi_join(
    rows: DataFrame, lookup_rows: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key appears in ``lookup_rows``, which must be cheap to reread.

    A small key set is broadcast to avoid a shuffle. Otherwise, only the rows that pass a Bloom
    filter are shuffled.
    """
    return _filter_by_keys(rows, lookup_rows, join_keys, "left_semi")


def anti_join(
    rows: DataFrame, lookup_rows: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``lookup_rows``, the complement of :func:`semi_join`."""
    return _filter_by_keys(rows, lookup_rows, join_keys, "left_anti")


def _filter_by_keys(
    rows: DataFrame, lookup_rows: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    lookup_keys = lookup_rows.select(
        *(col(name).alias(f"_other_{name}") for name in join_keys)
    )
    join_conditions = [
        col(name).eqNullSafe(col(f"_other_{name}")) for name in join_keys
    ]
    key_bytes = estimated_bytes(lookup_keys)
    if key_bytes <= UNCOUNTED_KEY_BYTES:
        return rows.join(broadcast_if_small(lookup_keys), join_conditions, how)
    key_count = lookup_keys.agg(
        approx_count_distinct(xxhash64(*lookup_keys.columns))
    ).first()[0]
    if key_count <= MAX_BROADCAST_KEYS[how]:
        return rows.join(broadcast(lookup_keys.distinct()), join_conditions, how)
    if how == "left_semi" and estimated_bytes(rows) > key_bytes:
        rows = BloomFilter(lookup_keys, key_count).passing(rows, join_keys)
    # Without the hint, Spark would rely on the file size estimate and broadcast the keys anyway.
    return rows.join(lookup_keys.distinct().hint("merge"), join_conditions, how)
