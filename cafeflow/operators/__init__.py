"""Analyses, grouped by business area. Each takes DataFrames and returns a lazy DataFrame.

``sql/`` holds an independent DuckDB formulation of each analysis whose result
is fully determined by its definition; the test suite runs it against the same
tables and compares. ``reference_sql(name)`` returns the complete statement.
"""

from __future__ import annotations

import os

_SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql(name: str) -> str:
    """DuckDB statement computing report ``name`` over views named after the tables."""
    with open(os.path.join(_SQL_DIR, "_lines.sql")) as f:
        prefix = f.read()
    with open(os.path.join(_SQL_DIR, f"{name}.sql")) as f:
        body = f.read()
    return prefix.rstrip() + "\n" + body


def reference_sql_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_SQL_DIR) if f.endswith(".sql") and not f.startswith("_"))
