"""Helpers for checking which store files a job reads and rewrites."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlparse

from dialstar.sources.store import Store


def list_table_files(store: Store, table: str) -> set[Path]:
    """Return the paths of a table's data files."""
    return {Path(urlparse(file).path) for file in store.read(table).inputFiles()}


def get_rewritten_partitions(before: Store, after: Store, table: str) -> list[str]:
    """Return the partition values whose files differ between two snapshots of a table."""
    changed_files = list_table_files(before, table) ^ list_table_files(after, table)
    return sorted({file.parent.name.partition("=")[2] for file in changed_files})


@contextmanager
def unreadable(store: Store, *parts: str) -> Iterator[None]:
    """Temporarily corrupt the named partitions in every table, so any job reading them fails."""
    files = {
        file for table in store.table_names for file in list_table_files(store, table)
    }
    original_contents = {
        file: file.read_bytes() for file in files if file.parent.name in parts
    }
    assert {file.parent.name for file in original_contents} == set(parts)
    for file, content in original_contents.items():
        # Deliberately corrupt the file by overwriting it with zeros.
        file.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for file, content in original_contents.items():
            file.write_bytes(content)
