"""Reference SQL for validating query results against DuckDB.

Each statement is stored in the ``sql`` folder of its query's package and named after the query. The statements favour
clarity over performance and share no code with the Spark jobs. They read the input tables by name and may use the
shared CTEs in ``sql/definitions.sql``.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import cache
from importlib import resources


def get_reference_sql(query: Callable) -> str | None:
    """Return self-contained SQL for a query function, or ``None`` if it has no SQL equivalent."""
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package) / "sql" / f"{query.__name__}.sql"
    return (
        prepend_ctes(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def prepend_ctes(statement: str) -> str:
    """Prepend the shared CTEs that a statement depends on."""
    required_ctes: list[str] = []
    for name, definition in reversed(_load_ctes().items()):
        if any(
            re.search(rf"(FROM|JOIN) {name}\b", sql)
            for sql in (statement, *required_ctes)
        ):
            required_ctes.insert(0, definition)
    if not required_ctes:
        return statement
    return "WITH " + ",\n".join(required_ctes) + f"\nSELECT * FROM (\n{statement})"


@cache
def _load_ctes() -> dict[str, str]:
    sql = (resources.files(__package__) / "sql" / "definitions.sql").read_text(
        encoding="utf-8"
    )
    return {
        match[1]: match[0]
        for match in re.finditer(r"^(\w+) AS \($.*?^\)", sql, re.MULTILINE | re.DOTALL)
    }
