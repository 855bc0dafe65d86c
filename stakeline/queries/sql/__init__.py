"""Independent DuckDB SQL implementations of the queries, over views named after the raw tables.

Each file contains one SELECT and can reference any other file by name, as if it were a view.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from importlib import resources

SQL_DEFINITIONS = {
    file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
    for file in resources.files(__name__).iterdir()
    if file.name.endswith(".sql")
}


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for the named definition."""
    if name not in SQL_DEFINITIONS:
        raise KeyError(f"there is no {name}.sql")
    return prepend_ctes(f"SELECT * FROM {name}")


def prepend_ctes(query: str) -> str:
    """Prepend the query's transitive dependencies as CTEs, in topological order."""
    dependencies: dict[str, list[str]] = {}
    pending = _find_referenced_definitions(query)
    while pending:
        name = pending.pop()
        if name not in dependencies:
            dependencies[name] = _find_referenced_definitions(SQL_DEFINITIONS[name])
            pending.extend(dependencies[name])
    ordered = TopologicalSorter(dependencies).static_order()
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{SQL_DEFINITIONS[name]})" for name in ordered
    )
    return f"WITH {ctes}\n{query}" if ctes else query


def _find_referenced_definitions(query: str) -> list[str]:
    return [
        name
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", query)
        if name in SQL_DEFINITIONS
    ]
