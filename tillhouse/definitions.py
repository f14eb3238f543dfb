"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each package keeps them in its ``sql`` folder. They specify a query's result as simply as possible,
without optimizing for scale, and the tests validate the Spark jobs against them. A definition may
reference another by name, as if it were a table.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files


@cache
def _load_statements() -> dict[str, str]:
    folders = (package / "sql" for package in files(__package__).iterdir())
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for folder in folders
        if folder.is_dir()
        for file in folder.iterdir()
    }


def get_definition_sql(name: str) -> str:
    """Return the named definition as a self-contained SQL statement over the exported tables."""
    return prepend_dependencies(_load_statements()[name])


def prepend_dependencies(statement: str) -> str:
    """Prepend a CTE for every definition that the statement transitively depends on."""
    ctes: dict[str, str] = {}

    def visit(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in _load_statements() and name not in ctes:
                visit(_load_statements()[name])
                ctes[name] = f"{name} AS (\n{_load_statements()[name]})"

    visit(statement)
    if not ctes:
        return statement
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{statement})"
