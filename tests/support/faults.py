"""Fault injection for simulating job failures at commit time."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from dialstar.sources.store import Store


class Stopped(Exception):
    """Raised to simulate a crashed or killed job."""


@contextmanager
def stopped_at_commit(just_after: bool = False) -> Iterator[None]:
    """Make jobs fail once all files are written, either just before or just after the commit."""
    original_commit = Store.commit

    def fail_at_commit(store: Store) -> None:
        if just_after:
            original_commit(store)
        raise Stopped

    with patch.object(Store, "commit", fail_at_commit):
        yield
