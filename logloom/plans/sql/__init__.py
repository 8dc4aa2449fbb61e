"""Reference implementations of the predefined queries in DuckDB SQL.

The statements favour readability over performance, and the tests compare each query with its reference.
A file's ``-- uses:`` line lists the statements in ``shared`` that it depends on, which are added as CTEs.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def list_statement_names() -> list[str]:
    """Return the function names of the queries that have a reference SQL statement."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_statement(name: str) -> str:
    """Load a self-contained statement over the standard tables, with its dependencies added as CTEs."""
    sql = (_SQL_DIR / f"{name}.sql").read_text()
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{body})"
        for cte_name, body in _resolve_dependencies(sql).items()
    )
    return f"WITH {ctes}\nFROM (\n{sql})" if ctes else sql


def _resolve_dependencies(sql: str) -> dict[str, str]:
    """Return the shared statements that ``sql`` transitively depends on, in topological order."""
    dependencies = {}
    for name in " ".join(re.findall("^-- uses: (.*)", sql, re.MULTILINE)).split():
        body = (_SQL_DIR / "shared" / f"{name}.sql").read_text()
        dependencies |= _resolve_dependencies(body) | {name: body}
    return dependencies
