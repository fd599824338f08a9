"""Reference SQL queries that the tests compare job output against.

Each query is written in DuckDB's dialect, named after its job and stored in a ``sql`` directory
next to it. A query reads the input tables, and may reference another by name after FROM or JOIN.
"""

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has(name: str) -> bool:
    """Return whether a query with this name exists."""
    return name in _FILES


def _collect_dependencies(name: str, queries: dict[str, str]) -> None:
    sql = _FILES[name].read_text(encoding="utf-8").strip()
    for source in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
        if has(source) and source not in queries:
            _collect_dependencies(source, queries)
    queries[name] = sql


def build_statement(name: str) -> str:
    """Build the query with its dependencies as CTEs, ready to run on views of the input tables."""
    queries: dict[str, str] = {}
    _collect_dependencies(name, queries)
    ctes = ",\n".join(
        f"{alias} AS MATERIALIZED (\n{sql}\n)" for alias, sql in queries.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
