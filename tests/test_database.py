"""Tests for publishing results over JDBC, using an embedded in-memory Derby database."""

import json

import pytest

from footfall.sources.database import SETTINGS_PREFIX, Database, split_oversized_rows
from footfall.sources.results import TaskTable
from footfall.sources.tables import literal_table
from tests.comparing import rows_of

NOTES = TaskTable("notes", {"task_id": "bigint", "note": "string", "1_3": "double"})
COUNTS = TaskTable("counts", {"task_id": "bigint", "amount": "bigint"})


def make_table_df(spark, table, rows):
    return literal_table(
        spark, table.columns, [dict(zip(table.columns, row)) for row in rows]
    )


@pytest.fixture
def database(spark):
    return Database.from_settings(spark)


def test_values_round_trip_and_reruns_preserve_other_tasks(spark, database):
    notes_df = make_table_df(
        spark,
        NOTES,
        [
            (1, None, None),
            (1, "", 0.5),
            (1, "", 0.5),
            (1, " é ", 0.0),
            (1, "🎁" * 255, 1.0),
        ],
    )
    other_task_df = make_table_df(spark, NOTES, [(2**63 - 1, "other", None)])
    database.append({NOTES: other_task_df}, [2**63 - 1])
    database.append({NOTES: notes_df}, [1])
    database.append({NOTES: notes_df}, [1])
    assert rows_of(database.read("notes", split_by="task_id")) == rows_of(
        notes_df.union(other_task_df)
    )


def test_task_id_index_is_created_once(spark, database):
    for task_id in (1, 2):
        database.append(
            {COUNTS: make_table_df(spark, COUNTS, [(task_id, 5)])}, [task_id]
        )
    index_sql = "(SELECT conglomeratename FROM sys.sysconglomerates WHERE isindex AND conglomeratename LIKE 'C%') own"
    assert rows_of(database.read(index_sql)) == [("COUNTS_BY_TASK",)]


def test_retried_writes_are_deduplicated(spark, database, monkeypatch):
    original_write = Database._write
    monkeypatch.setattr(
        Database,
        "_write",
        lambda self, df, *args: original_write(self, df.union(df), *args),
    )
    database.append({COUNTS: make_table_df(spark, COUNTS, [(1, 5), (1, 5)])}, [1])
    assert rows_of(database.read("counts")) == [(1, 5), (1, 5)]


def test_database_error_propagates_and_leaves_tables_unchanged(spark, database):
    database.append({COUNTS: make_table_df(spark, COUNTS, [(1, 5)])}, [1])
    database.create("notes", spark.range(1).toDF("task_id"))
    dfs_by_table = {
        COUNTS: make_table_df(spark, COUNTS, [(1, 6)]),
        NOTES: make_table_df(spark, NOTES, [(1, "a", 0.0)]),
    }
    with pytest.raises(Exception, match="not a column"):
        database.append(dfs_by_table, [1])
    assert rows_of(database.read("counts")) == [(1, 5)]
    tables_df = database.read(
        "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') own"
    )
    assert rows_of(tables_df) == [("COUNTS",), ("NOTES",)]


def test_oversized_rows_are_quarantined_without_truncation(spark):
    valid_df, rejected_df = split_oversized_rows(
        NOTES, make_table_df(spark, NOTES, [(1, "x" * 255, 0.5), (1, "y" * 256, 0.5)])
    )
    assert rows_of(valid_df) == [(1, "x" * 255, 0.5)]
    (rejected,) = rejected_df.collect()
    assert (rejected.table_name, rejected.reason) == (
        "notes",
        "more than 255 characters in note",
    )
    assert json.loads(rejected.row) == {"task_id": 1, "note": "y" * 256, "1_3": 0.5}


def test_connection_settings_are_read_from_spark_conf(spark, settings):
    # The URL and password are dummy test values.
    settings(SETTINGS_PREFIX + "url", "jdbc:mysql://database.invalid/shop")
    settings(SETTINGS_PREFIX + "password", "made-up")
    database = Database.from_settings(spark)
    assert (database.url, database.properties) == (
        "jdbc:mysql://database.invalid/shop",
        {"password": "made-up"},
    )
    assert "made-up" not in repr(database)
