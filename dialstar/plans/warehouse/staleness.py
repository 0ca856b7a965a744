"""Track data invalidated by other loads so that the next incremental run can refresh it.

A merge or a single-table reload changes only its own table. It preserves the incremental state
and records which dependent rows may now be stale, so the loads can run in any order.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame

from dialstar.plans.warehouse.current_state import STATE_TABLES
from dialstar.sources.schemas import STAR_TABLES, Table
from dialstar.sources.store import Store

HIGH_WATER_MARKS_KEY = "high_water_marks"
APPEND_POSITIONS_KEY = "append_positions"

_STALENESS_KEY = "stale"
_MERGED_VERSIONS = "merged_versions"


class StalenessTracker:
    """Staleness metadata for a warehouse. Nothing is persisted before its first incremental run."""

    def __init__(self, store: Store):
        self._store = store
        self._is_kept = HIGH_WATER_MARKS_KEY in store.properties
        self._notes = (
            store.properties.setdefault(_STALENESS_KEY, {}) if self._is_kept else {}
        )

    def note_catalog(self, table: Table, ids: Collection[int]) -> None:
        """Record products or services that were inserted, deleted or given a new surrogate key."""
        self._add(table.name, ids)

    def catalog_ids(self, table: Table) -> list[int]:
        """Return the IDs recorded by :meth:`note_catalog`."""
        return self._notes.get(table.name, [])

    def note_versions(self, versions_df: DataFrame) -> None:
        """Record the customer versions created by a merge."""
        if self._is_kept:
            self._store.append(
                _MERGED_VERSIONS, versions_df.select("customer_id", "effective_from")
            )

    def merged_versions(self) -> list[DataFrame]:
        """Return the versions recorded by :meth:`note_versions`, if any."""
        return (
            [self._store.read(_MERGED_VERSIONS)]
            if _MERGED_VERSIONS in self._store
            else []
        )

    def note_reload(self, tables: Collection[Table]) -> None:
        """Record a full reload of ``tables``, which may include rows past the high-water marks."""
        reloaded_names = {table.name for table in tables}
        self._add("reloaded", reloaded_names)
        self._add(
            "outdated",
            [table.name for table in STAR_TABLES if _references_any(table, tables)],
        )
        self._notes["outdated"] = sorted(set(self._notes["outdated"]) - reloaded_names)

    def is_outdated(self, table: Table) -> bool:
        """Return whether ``table`` may be stale because a table it references was reloaded."""
        return table.name in self._notes.get("outdated", [])

    @property
    def is_ahead_of_marks(self) -> bool:
        """Whether a reloaded table may contain rows that no incremental run has processed."""
        return bool(self._notes.get("reloaded"))

    def clear(self) -> None:
        """Clear the staleness metadata once all stale rows have been refreshed."""
        self._store.properties.pop(_STALENESS_KEY, None)
        self._store.forget(_MERGED_VERSIONS)

    def _add(self, key: str, values: Collection) -> None:
        self._notes[key] = sorted({*self._notes.get(key, []), *values})


def reset_incremental_state(store: Store) -> None:
    """Force the next incremental run to do a full load. Required after a history rebuild."""
    StalenessTracker(store).clear()
    for key in (HIGH_WATER_MARKS_KEY, APPEND_POSITIONS_KEY):
        store.properties.pop(key, None)
    for table in STATE_TABLES:
        store.forget(table.name)


def dimensions_of(table: Table) -> set[Table]:
    """Return the tables that ``table`` references, directly or transitively."""
    direct_refs = {field.references for field in table.fields if field.references}
    return direct_refs.union(*map(dimensions_of, direct_refs))


def _references_any(table: Table, other_tables: Collection[Table]) -> bool:
    return not dimensions_of(table).isdisjoint(other_tables)
