"""DuckDB reference SQL for cross-checking query results.

Each ``.sql`` file in this package is a single SELECT over the input tables. When a statement
references another file's name as a table, that file is prepended as a common table expression.
"""

import re
from functools import cache
from pathlib import Path

_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+([a-z_]+)\b")


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of statement ``name`` in topological order."""
    direct_deps = [
        table
        for table in _TABLE_NAME.findall(_load_statements()[name])
        if table in _load_statements()
    ]
    return list(
        dict.fromkeys(
            dep
            for direct_dep in direct_deps
            for dep in [*_resolve_dependencies(direct_dep), direct_dep]
        )
    )


def has_sql(name: str) -> bool:
    return name in _load_statements()


def build_duckdb_sql(name: str) -> str:
    """Build a self-contained statement that runs the query against views of the input tables."""
    cte_names = [*_resolve_dependencies(name), name]
    ctes = [
        f"{cte_name} AS MATERIALIZED (\n{_load_statements()[cte_name]})"
        for cte_name in cte_names
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
