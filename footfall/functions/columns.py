"""Helpers for building columns and SQL fragments from expression strings."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def named_columns(**expressions: str) -> list[Column]:
    """Build aliased columns for ``select``, ``groupBy`` or ``agg``, e.g. ``named_columns(rows="count(*)")``."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def totals(*names: str) -> list[Column]:
    """Sum each column, aliasing the result to the original column name."""
    return named_columns(**{name: f"sum(`{name}`)" for name in names})


def prevent_pushdown(expression: str) -> str:
    """Wrap an expensive select expression so that downstream filters do not recompute it.

    Predicate pushdown inlines a column's expression into the filter, but Spark never does this through a generator.
    """
    return f"explode(array({expression}))"


def row_hash(columns: Iterable[str]) -> str:
    """Build a 64-bit hash of ``columns``, with a null indicator for each because ``xxhash64`` skips nulls."""
    return f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in columns)})"


def over(
    partition_by: Sequence[str], order_by: Sequence[str] = (), frame: str = ""
) -> str:
    """Build the ``OVER`` clause of a window function."""
    partition_clause = f"PARTITION BY {', '.join(partition_by)}" if partition_by else ""
    order_clause = f"ORDER BY {', '.join(order_by)}" if order_by else ""
    return f"OVER ({partition_clause} {order_clause} {frame})"


def sort_columns(order_by: Sequence[str]) -> list[Column]:
    """Convert sort terms such as ``"clicks DESC"`` to columns for ``orderBy``."""
    return [
        (
            F.expr(term.removesuffix(" DESC")).desc()
            if term.endswith(" DESC")
            else F.expr(term)
        )
        for term in order_by
    ]


def is_in(column: str, values: Iterable[str | int | None]) -> str:
    """Build an ``IN`` predicate from literal values, where ``None`` matches null.

    Strings are hex-encoded to prevent SQL injection. Spark folds them back into constants.
    """
    values = list(values)
    literals = [
        (
            f"CAST(X'{value.encode().hex()}' AS STRING)"
            if isinstance(value, str)
            else f"{value:d}L"
        )
        for value in values
        if value is not None
    ]
    predicate = f"{column} IN ({', '.join(literals)})" if literals else "false"
    return f"({predicate} OR {column} IS NULL)" if None in values else predicate
