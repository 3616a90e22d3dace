"""Reference DuckDB SQL definitions of each job's output under the default settings.

Each definition is stored in ``sql/<job>.sql`` next to the job's code. It is written for clarity
rather than scale, and tests compare the job's output against it. A ``-- uses: a, b`` line declares
dependencies on other definitions, which can then be referenced as tables.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    return name in _SQL_FILES


def get_definition(name: str) -> str:
    """Return a job's definition as a single SQL statement over the input tables."""
    return with_dependencies(_SQL_FILES[name].read_text())


def with_dependencies(statement: str) -> str:
    """Prepend a statement's direct and transitive dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_dependencies(sql: str) -> None:
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for name in line.split(", "):
                if name not in ctes:
                    add_dependencies(dependency_sql := _SQL_FILES[name].read_text())
                    ctes[name] = dependency_sql

    add_dependencies(statement)
    if not ctes:
        return statement
    cte_sql = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{statement})"
