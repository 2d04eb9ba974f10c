"""DuckDB reference queries that independently validate the jobs expressible in SQL.

Each statement is a file in the ``sql`` folder next to its job and reads the input tables as
views. A statement can reference another by its file name, without the extension.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def has_statement(name: str) -> bool:
    return name in _load_statements()


def build_statement(name: str) -> str:
    """Return the SQL for ``name`` as a single query, including its dependencies."""
    return complete(f"SELECT * FROM {name}")


def complete(query: str) -> str:
    """Prepend the statements that ``query`` depends on as common table expressions (CTEs)."""
    ctes = (
        f"{name} AS (\n{_load_statements()[name]})"
        for name in _find_dependencies(query)
    )
    return "WITH " + ",\n".join(ctes) + f"\n{query}"


def _find_dependencies(query: str) -> list[str]:
    sources = filter(has_statement, re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", query))
    dependencies = (
        dep
        for name in sources
        for dep in [*_find_dependencies(_load_statements()[name]), name]
    )
    return list(dict.fromkeys(dependencies))
