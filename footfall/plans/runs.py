"""Run a single task by ID, or the whole task queue, and write the results."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from footfall.functions.columns import named_columns
from footfall.operators.tasks import (
    BATCH_SIZE,
    REJECTION_REASONS,
    TaskBatch,
    parse_tasks,
    iter_task_batches,
)
from footfall.plans.analysis import (
    DEFAULT_SETTINGS,
    Analysis,
    ReportSettings,
    iter_analyses,
)
from footfall.sources import results
from footfall.sources.results import ResultStore, TaskTable
from footfall.sources.shop import Shop
from footfall.sources.staging import workspace
from footfall.sources.tables import read_or_empty

_JOURNAL = "task_journal"
_JOURNAL_COLUMNS = {"task_id": "bigint", "outcome": "string", "reason": "string"}


def store_results(analysis: Analysis, store: ResultStore) -> Analysis:
    """Overwrite the batch's rows in the analysis's tables concurrently, then clean up all intermediate tables.

    On the returned analysis, only the sample and the rankings that were written remain readable.
    """
    spark = analysis.tasks.spark
    with workspace(spark) as materialize, ThreadPoolExecutor(
        len(analysis.tables)
    ) as pool:
        scoped_analysis = replace(analysis, keep=materialize)

        def write_table(table: TaskTable) -> None:
            store.replace(
                table, scoped_analysis.tasks.ids, scoped_analysis.rows_of(table)
            )

        for future in [
            pool.submit(inheritable_thread_target(spark)(write_table), table)
            for table in scoped_analysis.tables
        ]:
            future.result()
    return scoped_analysis


def store_for_all_tasks(
    shop: Shop,
    store: ResultStore,
    tables: Sequence[TaskTable] = results.ALL_PARTS,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> list[Analysis]:
    """Overwrite the rows of all runnable tasks in the given tables, and return the analyses that produced them."""
    return [
        store_results(analysis, store)
        for analysis in iter_analyses(shop, settings, tables)
    ]


def run_one(
    shop: Shop,
    task_id: int,
    store: ResultStore,
    settings: ReportSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write a task's five result tables and return a summary with one row per top category.

    An unknown or invalid task raises ``TaskError`` before anything is written. Reruns are idempotent.
    """
    store_results(
        Analysis(shop, TaskBatch.of_task(shop.tasks, task_id), settings), store
    )

    task_filter = f"task_id = {task_id:d}"
    session_totals = (
        store.read(results.TOP_SESSIONS)
        .groupBy("task_id", "category_id")
        .agg(
            *named_columns(
                top_sessions="count(*)", top_session_clicks="sum(click_count)"
            )
        )
    )
    return (
        store.read(results.TOP_CATEGORIES)
        .filter(task_filter)
        .join(session_totals.filter(task_filter), ["task_id", "category_id"], "left")
        .join(get_result_sizes(store).filter(task_filter), "task_id")
        .selectExpr(
            *results.TOP_CATEGORIES.columns,
            "coalesce(top_sessions, 0) AS top_sessions",
            "coalesce(top_session_clicks, 0) AS top_session_clicks",
            "session_count",
            "sample_rows AS sampled_sessions",
            "detail_rows",
        )
    )


def run_queue(
    shop: Shop,
    store: ResultStore,
    settings: ReportSettings = DEFAULT_SETTINGS,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Run all pending tasks, and return each task's outcome with its result sizes.

    Invalid tasks are recorded in the journal with a rejection reason. Valid tasks are recorded only after all their
    tables are written, so a restart skips completed batches and reruns an interrupted one.
    """
    journal = read_journal(store)
    journal_path = (store.folder / _JOURNAL).path
    pending = shop.tasks.join(
        journal.filter("outcome = 'done'"), "task_id", "left_anti"
    )

    when_clauses = " ".join(
        f"WHEN '{status}' THEN '{status}: {reason}'"
        for status, reason in REJECTION_REASONS.items()
    )
    rejected = parse_tasks(pending).filter("status <> 'ok'")
    entries = rejected.selectExpr(
        "task_id", "'rejected' AS outcome", f"CASE status {when_clauses} END AS reason"
    )
    entries.join(journal, entries.columns, "left_anti").write.parquet(
        journal_path, mode="append"
    )

    for batch in iter_task_batches(pending, batch_size):
        if batch.ids:
            store_results(Analysis(shop, batch, settings), store)
            entries = batch.frame.selectExpr(
                "task_id", "'done' AS outcome", "CAST(NULL AS STRING) AS reason"
            )
            entries.coalesce(1).write.parquet(journal_path, mode="append")

    completed = read_journal(store).filter("outcome = 'done'")
    sizes = get_result_sizes(store).join(completed, "task_id", "left_semi")
    outcome_expr = "IF(session_count IS NULL, 'rejected', 'done') AS outcome"
    return shop.tasks.join(sizes, "task_id", "left").selectExpr(
        "task_id", outcome_expr, *sizes.columns[1:]
    )


def read_journal(store: ResultStore) -> DataFrame:
    """Read the task queue's journal: ``task_id``, ``outcome`` and, for rejected tasks, ``reason``."""
    return read_or_empty(store.folder / _JOURNAL, _JOURNAL_COLUMNS)


def get_result_sizes(store: ResultStore) -> DataFrame:
    """Return each stored task's cohort size and its row counts in the other four result tables."""
    size_metrics = {
        "session_count": (results.STATS, "session_count"),
        "sample_rows": (results.SAMPLE, "1L"),
        "category_rows": (results.TOP_CATEGORIES, "1L"),
        "top_session_rows": (results.TOP_SESSIONS, "1L"),
        "detail_rows": (results.DETAILS, "1L"),
    }
    metric_dfs = (
        store.read(table).selectExpr(
            "task_id", f"'{name}' AS size", f"{amount_expr} AS amount"
        )
        for name, (table, amount_expr) in size_metrics.items()
    )
    agg_exprs = {name: f"sum(IF(size = '{name}', amount, 0))" for name in size_metrics}
    return (
        reduce(DataFrame.unionByName, metric_dfs)
        .groupBy("task_id")
        .agg(*named_columns(**agg_exprs))
    )
