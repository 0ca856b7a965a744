"""Tests that the CLI exposes every job with typed options and that all jobs are documented."""

import re
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from dialstar.cli import build_parser, main
from dialstar.jobs import JOBS


@pytest.mark.parametrize(
    "command, option, expected",
    [
        ("monthly_arpu in --as-of 2024-02-29", "as_of", date(2024, 2, 29)),
        (
            "load_increment in --up-to 2025-09-01T14:00",
            "up_to",
            datetime(2025, 9, 1, 14),
        ),
        (
            "incremental_daily_load in --limits 2025-01-01",
            "limits",
            [datetime(2025, 1, 1)],
        ),
        ("stream_spend_alerts in --limit 0.10", "limit", Decimal("0.10")),
        ("stage_source_tables in --convert", "convert", True),
        ("generate_usage in", "size", None),
    ],
)
def test_parses_options_by_type(command, option, expected):
    assert vars(build_parser().parse_args(command.split()))[option] == expected


def test_save_to_writes_result_as_parquet(spark, small_sample, tmp_path):
    main(
        [
            "source_validation_report",
            small_sample,
            "--save-to",
            str(tmp_path / "report"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "report")).count() == 6


def test_help_and_docs_list_every_job():
    assert set(JOBS) <= set(build_parser().format_help().split())
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert re.findall(r"\[`(\w+)`\]", jobs_doc) == list(JOBS)
