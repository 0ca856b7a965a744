"""Shared fixtures: a local Spark session, sample tables, and settings that simulate a cluster."""

import os
from pathlib import Path

import pytest

from dialstar.operators import sizing, skew
from dialstar.session import build_session
from tests.support.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        # Retry failed tasks, as a cluster would.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = build_session("dialstar-tests", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_sample(sample_root) -> str:
    return str(sample_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_sample(sample_root) -> str:
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure, monkeypatch):
    """Force small inputs through the large-table code paths: shuffles, salting and slicing."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "3")
    monkeypatch.setattr(skew, "PROBE_STEP", 2)
    monkeypatch.setattr(skew, "HEAVY_ROWS", 8)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 3)
    monkeypatch.setattr(skew, "MAX_HEAVY_KEYS", 5)


@pytest.fixture
def small_tasks(monkeypatch):
    """Lower the target task size so that even the smallest file needs multiple tasks."""
    monkeypatch.setattr(sizing, "TASK_BYTES", 1 << 10)
    monkeypatch.setattr(sizing, "MAX_TASKS", 40)
