"""Helpers for comparing Spark results with reference SQL run by DuckDB on the same files."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from footfall.crosscheck import get_reference_sql, prepend_ctes

# Click count and most frequent category per product, over timestamped clicks that belong to a session.
PRODUCTS_SQL = """
    SELECT click_product_id, sum(clicks), first(category ORDER BY category IS NULL, clicks DESC, category)
    FROM (SELECT click_product_id, click_category_id AS category, count(*) AS clicks FROM timed_steps GROUP BY ALL)
    WHERE click_product_id NOTNULL GROUP BY 1 ORDER BY 1"""


def connect(data_dir) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "**" / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def fetch_sql_rows(data_dir, statement: str) -> list[tuple]:
    """Run a SQL statement, which may reference the shared CTEs, and return its rows."""
    return connect(data_dir).execute(prepend_ctes(statement)).fetchall()


def assert_matches_sql(query, result, data_dir) -> int:
    """Assert that ``result`` has the same schema and rows as the query's reference SQL, and return the row count."""
    connection = connect(data_dir)
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    connection.register("found", actual)
    connection.execute(f"CREATE TABLE expected AS {get_reference_sql(query)}")

    def get_schema(table):
        return [
            column[:2] for column in connection.execute(f"DESCRIBE {table}").fetchall()
        ]

    assert get_schema("found") == get_schema("expected")

    sort_columns = sorted(
        actual.schema, key=lambda column: pa.types.is_floating(column.type)
    )
    order_by = ", ".join(f'"{column.name}"' for column in sort_columns)
    actual_rows = connection.execute(
        f"SELECT * FROM found ORDER BY {order_by}"
    ).fetchall()
    expected_rows = connection.execute(
        f"SELECT * FROM expected ORDER BY {order_by}"
    ).fetchall()
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            approx_values = (
                pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
                for value in expected_row
            )
            assert actual_row == tuple(
                approx_values
            ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(expected_rows)
    return len(actual_rows)


def rows_of(frame, *columns: str) -> list[tuple]:
    """Collect a DataFrame, or only the given columns, as sorted tuples with nulls first."""
    rows = (frame.selectExpr(*columns) if columns else frame).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def list_parquet_files(folder) -> set[Path]:
    """List Parquet files recursively. Spark never reuses a file name, so equal sets mean nothing was rewritten."""
    return set(Path(getattr(folder, "path", folder)).rglob("*.parquet"))


def largest_share(frame) -> float:
    """Return the fraction of a DataFrame's rows in its largest partition."""
    sizes = [
        size
        for _, size in frame.selectExpr("spark_partition_id() AS part")
        .groupBy("part")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def count_scanned_rows(frame) -> int:
    """Return the number of rows read by the plan's first scan. Adaptive query execution must be disabled."""
    frame.collect()
    return (
        frame._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )
