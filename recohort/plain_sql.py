"""Reference SQL implementations of each query, not optimized for scale.

A package's ``sql`` folder contains one DuckDB statement per result. These serve as executable
specifications that the tests compare the Spark plans against. A statement reads the input tables by
name, and declares dependencies on other statements in a ``-- uses: first, second`` line. To run
another statement over modified inputs, it inlines that statement with a ``{name}`` placeholder.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def has_statement(name: str) -> bool:
    return name in _load_statements()


def get_statement(name: str) -> str:
    """Return the named statement with dependencies resolved, ready to run on the input tables."""
    return prepend_dependencies(_load_statements()[name])


def prepend_dependencies(sql: str) -> str:
    """Prepend the statement's dependencies as CTEs and expand its ``{name}`` placeholders."""
    ctes = [
        f"{name} AS (\n{_load_statements()[name]})"
        for name in dict.fromkeys(_resolve_dependencies(sql))
    ]
    sql = re.sub(r"\{(\w+)\}", lambda match: _load_statements()[match[1]], sql)
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{sql})" if ctes else sql


def _resolve_dependencies(sql: str) -> list[str]:
    match = re.search(r"^-- uses: (.+)$", sql, re.MULTILINE)
    names = match.group(1).split(", ") if match else []
    return [
        dep
        for name in names
        for dep in [*_resolve_dependencies(_load_statements()[name]), name]
    ]
