"""The five result tables of analysis tasks, stored as Parquet and partitioned by task."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.bands import BUCKETS
from footfall.sources.folders import Folder, output_folder
from footfall.sources.schemas import ACTION_COLUMNS
from footfall.sources.tables import replace_partitions, read_or_empty


@dataclass(frozen=True, eq=False)
class TaskTable:
    """Definition of a per-task result table. Reports that share a table each own the rows with their ``origin``."""

    name: str
    columns: Mapping[str, str]
    origin: str | None = None

    def shape(self, df: DataFrame) -> DataFrame:
        """Select this table's columns from ``df``, in schema order."""
        return df.selectExpr(*(f"`{name}`" for name in self.columns))


_DETAIL_COLUMNS = {"task_id": "bigint", **ACTION_COLUMNS}

# The analysts' front end depends on these table and column names.
STATS = TaskTable(
    "session_aggr_stat",
    {
        "task_id": "bigint",
        "session_count": "bigint",
        **{band.label: "double" for band in BUCKETS},
    },
)
SAMPLE = TaskTable(
    "session_random_extract",
    {
        "task_id": "bigint",
        "session_id": "string",
        "start_time": "string",
        "search_keywords": "string",
        "click_category_ids": "string",
    },
)
TOP_CATEGORIES = TaskTable(
    "top10_category",
    dict.fromkeys(
        ["task_id", "category_id", "click_count", "order_count", "pay_count"], "bigint"
    ),
)
TOP_SESSIONS = TaskTable(
    "top10_session",
    {
        "task_id": "bigint",
        "category_id": "bigint",
        "session_id": "string",
        "click_count": "bigint",
    },
)
DETAILS = TaskTable("session_detail", _DETAIL_COLUMNS)
SAMPLE_DETAILS = TaskTable("session_detail", _DETAIL_COLUMNS, origin="sample")
TOP_DETAILS = TaskTable("session_detail", _DETAIL_COLUMNS, origin="top")

RESULT_TABLES = (STATS, SAMPLE, TOP_CATEGORIES, TOP_SESSIONS, DETAILS)
ALL_PARTS = (STATS, SAMPLE, TOP_CATEGORIES, TOP_SESSIONS, SAMPLE_DETAILS, TOP_DETAILS)


class ResultStore:
    """Task tables under one directory, laid out as ``<table>/task_id=<id>[/origin=<origin>]``."""

    def __init__(self, folder: Folder):
        self.folder = folder

    @classmethod
    def at(cls, spark: SparkSession, output_dir: str | None) -> ResultStore:
        """Return the store in ``output_dir`` if given, otherwise a new one under the shared root."""
        return cls(output_folder(spark, "results", output_dir))

    def replace(self, table: TaskTable, task_ids: Sequence[int], df: DataFrame) -> None:
        """Overwrite the given tasks' partitions with ``df``, emptying those with no rows. Other tasks are unaffected.

        Spark's commit protocol publishes each partition exactly once, even when Spark tasks are retried.
        """
        df = table.shape(df)
        folder = self.folder / table.name
        previous_files = self._one_file_each(table, task_ids) if folder.exists() else {}
        if table.origin:
            replace_partitions(
                df.selectExpr("*", f"'{table.origin}' AS origin"),
                folder,
                "task_id",
                "origin",
            )
        else:
            replace_partitions(df, folder, "task_id")
        # File names are never reused, so a task that still has its previous file received no rows in this write.
        for task_id, _ in (
            previous_files.items() & self._one_file_each(table, previous_files).items()
        ):
            df.drop("task_id").limit(0).write.parquet(
                self._task_folder(table, task_id).path, mode="overwrite"
            )

    def read(self, table: TaskTable) -> DataFrame:
        """Read the stored rows of all tasks. Filtering on ``task_id`` prunes the other tasks' partitions."""
        if table.origin is None:
            return read_or_empty(self.folder / table.name, table.columns)
        df = read_or_empty(
            self.folder / table.name, {**table.columns, "origin": "string"}
        )
        return df.filter(f"origin = '{table.origin}'").drop("origin")

    def _task_folder(self, table: TaskTable, task_id: int) -> Folder:
        folder = self.folder / table.name / f"task_id={task_id}"
        return folder / f"origin={table.origin}" if table.origin else folder

    def _one_file_each(
        self, table: TaskTable, task_ids: Iterable[int]
    ) -> dict[int, str]:
        files = {
            task_id: self._task_folder(table, task_id).last_name("*.parquet")
            for task_id in task_ids
        }
        return {task_id: name for task_id, name in files.items() if name}
