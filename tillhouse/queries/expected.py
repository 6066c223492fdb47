"""DuckDB reference SQL that computes the queries' expected results from the archive tables.

``sql/<name>.sql`` defines the expected result of the query with that name, and ``sql/steps``
contains shared intermediate steps. A statement can select from any other by its file stem.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_SQL_FOLDER = Path(__file__).parent / "sql"


def list_expected_queries() -> list[str]:
    """Return the names of the queries that have reference SQL."""
    return sorted(path.stem for path in _SQL_FOLDER.glob("*.sql"))


def expected_sql(name: str) -> str:
    """Return the named SQL statement with its dependencies inlined."""
    return inline_dependencies(_load_statements()[name])


def inline_dependencies(statement: str) -> str:
    """Prepend the statement's transitive dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if name in _load_statements() and name not in ctes:
                collect_dependencies(_load_statements()[name])
                ctes[name] = _load_statements()[name]

    collect_dependencies(statement)
    if not ctes:
        return statement
    definitions = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{statement})"


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in _SQL_FOLDER.rglob("*.sql")
    }
