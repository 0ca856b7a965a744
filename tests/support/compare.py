"""Helpers for comparing Spark results with each other and with SQL specs run on DuckDB."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from dialstar.sql_specs import sql_spec

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def query(data_dir: str, sql: str) -> list[tuple]:
    """Run a SQL query against the tables in ``data_dir`` and return its rows."""
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | list[tuple], expected: DataFrame | list[tuple]
) -> None:
    """Assert multiset equality, with a float tolerance for differences in summation order."""
    actual, expected = (
        (
            collect_sorted_rows(rows)
            if isinstance(rows, DataFrame)
            else sorted(rows, key=_sort_key)
        )
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_spec(
    result: DataFrame, spec: str, data_dir: str, ignore: str = ""
) -> None:
    """Assert that the result matches the SQL spec's schema and rows, except column ``ignore``."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql_spec(spec))
        if ignore:
            result, expected = result.drop(ignore), expected.select(
                f"* EXCLUDE ({ignore})"
            )
        duckdb_types = [str(column_type).lower() for column_type in expected.types]
        expected_dtypes = [
            (n, _SPARK_TYPES.get(t, t)) for n, t in zip(expected.columns, duckdb_types)
        ]
        assert result.dtypes == expected_dtypes, f"{result.dtypes} != {expected_dtypes}"
        expected_rows = expected.fetchall()
    assert (
        expected_rows
    ), f"{spec} has no rows on these tables, so comparing would prove nothing"
    assert_same_rows(result, expected_rows)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def _sort_key(row: tuple) -> list[tuple]:
    values = [
        float(f"{value:.6g}") if isinstance(value, float) else value for value in row
    ]
    return [(value is None, value) for value in values]
