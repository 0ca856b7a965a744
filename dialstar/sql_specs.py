"""Reference SQL queries for cross-checking job results on another engine.

Each ``.sql`` file in this package is a single DuckDB ``SELECT`` over the input tables.
The queries favour readability over performance, and no job runs them. A ``-- uses: a, b`` line
declares the other files that a query depends on and reads as tables.
"""

from functools import cache
from pathlib import Path

_USES_PREFIX = "-- uses:"


def spec_names() -> list[str]:
    """Return the sorted names of all reference queries."""
    return sorted(_load_statements())


def sql_spec(name: str) -> str:
    """Return the named query with its dependencies inlined as common table expressions."""
    cte_names = dict.fromkeys(_with_dependencies(name))
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_load_statements()[cte_name]})" for cte_name in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _with_dependencies(name: str) -> list[str]:
    dependencies = []
    for line in _load_statements()[name].splitlines():
        if line.startswith(_USES_PREFIX):
            for dependency in line.removeprefix(_USES_PREFIX).split(","):
                dependencies += _with_dependencies(dependency.strip())
    return [*dependencies, name]
