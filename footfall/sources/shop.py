"""Input tables, resolved by name from a directory of Parquet tables or from the Spark catalog."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.actions import parse_log
from footfall.sources import schemas
from footfall.sources.folders import Folder


def table_path(data_dir: str, table: str) -> str:
    """Return the path of an input table under ``data_dir``. The table may be a single file or a directory."""
    return f"{data_dir}/{table}.parquet"


def table_folder(folder: Folder, table: str) -> Folder:
    """Return the location to write a table to so that ``folder`` can be used as an input data directory."""
    return Folder(folder.spark, table_path(folder.path, table))


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    columns = schemas.INPUT_TABLES[table]
    return (
        spark.read.schema(schemas.to_ddl(columns))
        .parquet(table_path(data_dir, table))
        .selectExpr(*columns)
    )


class Shop:
    """Storage-independent access to a job's input tables. Each table is resolved lazily on first use."""

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self._table = load_table

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> Shop:
        """Read tables from ``<data_dir>/<name>.parquet``."""
        return cls(lambda name: read_table(spark, data_dir, name))

    @classmethod
    def in_catalog(cls, spark: SparkSession, database: str | None = None) -> Shop:
        """Read tables or views from the session catalog, including a Hive metastore, and validate their schemas."""
        prefix = f"{database}." if database else ""
        return cls(
            lambda name: schemas.enforce_schema(
                spark.table(prefix + name), name, allow_others=True
            )
        )

    def with_tasks(self, tasks: DataFrame) -> Shop:
        """Return a copy with the tasks table overridden, for example by one from the front end's database."""
        return Shop(lambda name: tasks if name == schemas.TASKS else self._table(name))

    def with_log(self, log: DataFrame) -> Shop:
        """Return a copy with the action log overridden, for example by a corrected log."""
        return Shop(lambda name: log if name == schemas.LOG else self._table(name))

    @cached_property
    def log(self) -> DataFrame:
        """The raw action log."""
        return self._table(schemas.LOG)

    @cached_property
    def actions(self) -> DataFrame:
        """The action log with its timestamps and ID lists parsed."""
        return parse_log(self.log)

    @cached_property
    def users(self) -> DataFrame:
        return self._table(schemas.USERS)

    @cached_property
    def user_changes(self) -> DataFrame:
        return self._table(schemas.USER_CHANGES)

    @cached_property
    def tasks(self) -> DataFrame:
        return self._table(schemas.TASKS)

    @cached_property
    def task_runs(self) -> DataFrame:
        return self._table(schemas.TASK_RUNS)

    @cached_property
    def feed(self) -> DataFrame:
        """Messages from the queue, one row per delivery."""
        return self._table(schemas.FEED)

    @cached_property
    def backfill(self) -> DataFrame:
        """Backfill records for closed days, deduplicated to one row per ``record_id``."""
        return self._table(schemas.BACKFILL).distinct()
