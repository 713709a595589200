"""Reference SQL definitions of the models, in the DuckDB dialect.

Each query lives in the ``sql`` directory next to its model and is written for clarity, not scale.
Tests validate the Spark jobs against them, and analysts can run them on an extract to audit metrics.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def definitions() -> dict[str, str]:
    """Return all SQL queries keyed by output name. Queries reference each other by these names."""
    sql_files = Path(__file__).parents[1].glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in sorted(sql_files)}


def resolve_dependency_order(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order, followed by ``name``."""
    dependencies = [
        table
        for table in _TABLE_NAME.findall(definitions()[name])
        if table in definitions()
    ]
    upstream = [
        query
        for table in dict.fromkeys(dependencies)
        for query in resolve_dependency_order(table)
    ]
    return list(dict.fromkeys([*upstream, name]))


def build_standalone_sql(name: str) -> str:
    """Build a query for ``name`` that needs only the input tables, inlining dependencies as CTEs."""
    ctes = [
        f"{cte_name} AS MATERIALIZED (\n{definitions()[cte_name]})"
        for cte_name in resolve_dependency_order(name)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
