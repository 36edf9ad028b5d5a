"""DuckDB SQL implementations of the queries, one per file, used to cross-check results in tests.

A statement references dataset tables by name. It can also reference other statements and the shared views in
``views`` as if they were tables.
"""

from __future__ import annotations

import re
from pathlib import Path

_FOLDER = Path(__file__).parent


def names() -> list[str]:
    """List the queries that have a SQL implementation."""
    return sorted(path.stem for path in _FOLDER.glob("*.sql"))


def statement(name: str) -> str:
    """Build the SQL for a query, prepending the statements and views it depends on as CTEs."""
    paths = {path.stem: path for path in _FOLDER.rglob("*.sql")}
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = paths[cte_name].read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if dependency in paths and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS MATERIALIZED (\n{sql})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
