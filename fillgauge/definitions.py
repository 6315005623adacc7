"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each package stores its definitions in its ``sql`` directory. They favour readability over scalability,
and the tests compare the Spark results against them. A header line such as
``-- uses: scored_trades`` declares the other definitions that a file reads as tables.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    """Return whether the named query has a reference SQL definition."""
    return name in _files()


def _collect_dependencies(sql: str, resolved: dict[str, str]) -> dict[str, str]:
    for line in _USES_PATTERN.findall(sql):
        for name in line.split(", "):
            if name not in resolved:
                definition = _files()[name].read_text()
                _collect_dependencies(definition, resolved)[name] = definition
    return resolved


def build_standalone_sql(sql: str) -> str:
    """Prepend the dependencies of ``sql`` as CTEs, producing a single statement over the input tables."""
    dependencies = _collect_dependencies(sql, {})
    if not dependencies:
        return sql
    ctes = ",\n".join(
        f"{name} AS (\n{definition})" for name, definition in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"


def load_definition(name: str) -> str:
    """Load the named query as a single SQL statement over the input tables."""
    return build_standalone_sql(_files()[name].read_text())
