"""Backfill recovered rows for closed dates: detect stale results and update the log and result tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.clock import to_epoch_seconds
from footfall.functions.columns import named_columns, totals
from footfall.functions.kinds import HAS_SESSION
from footfall.operators.ranking import top_rows
from footfall.operators.tasks import TaskBatch, iter_task_batches
from footfall.plans.analysis import (
    DEFAULT_SETTINGS,
    Analysis,
    ReportSettings,
    iter_analyses,
)
from footfall.plans.runs import store_for_all_tasks, store_results, get_result_sizes
from footfall.sources import results, schemas
from footfall.sources.folders import Folder, ManagedFolder
from footfall.sources.results import ResultStore
from footfall.sources.shop import Shop, table_folder
from footfall.sources.sizing import bounded_tasks
from footfall.sources.staging import stage, workspace
from footfall.sources.tables import (
    COMPRESSION_CODEC,
    needs_date_repartition,
    read_or_empty,
)
from footfall.sources.versioned import VersionedTable, read_current_table, replace_table

_STALE_TASKS = "stale_tasks"
_LOG_COLUMNS = schemas.INPUT_TABLES[schemas.LOG]


def list_stale_tasks(shop: Shop, store: ResultStore) -> DataFrame:
    """Write and return the completed tasks whose date range was backfilled since their last successful run started."""
    successful_runs = shop.task_runs.filter("outcome = 'done'").select(
        "task_id", "run_id", "started_at"
    )
    latest_runs = top_rows(
        successful_runs, ["task_id"], ["started_at DESC", "run_id DESC"], 1, "age"
    ).drop("age")
    batches = iter_task_batches(
        shop.tasks.join(successful_runs, "task_id", "left_semi")
    )
    stale = reduce(
        DataFrame.unionByName,
        (_compute_staleness(shop, batch, latest_runs) for batch in batches),
    )
    return replace_table(stale, store.folder / _STALE_TASKS)


def rerun_stale_tasks(
    shop: Shop, store: ResultStore, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rerun only the tasks last written by ``list_stale_tasks`` and return the sizes of their new results."""
    stale = read_current_table(store.folder / _STALE_TASKS)
    store_for_all_tasks(
        shop.with_tasks(shop.tasks.join(stale, "task_id", "left_semi")),
        store,
        settings=settings,
    )
    return get_result_sizes(store).join(stale, "task_id", "left_semi")


def _compute_staleness(
    shop: Shop, tasks: TaskBatch, latest_runs: DataFrame
) -> DataFrame:
    runs = stage(
        latest_runs.join(tasks.frame, "task_id", "left_semi"), max_rows=len(tasks.ids)
    )
    log_rows = tasks.in_range(
        shop.log.unionByName(shop.backfill, allowMissingColumns=True)
    )
    partial_counts = (
        log_rows.groupBy("session_id", "period", "loaded_at")
        .count()
        .repartition("session_id")
    )
    is_new = "loaded_at >= started_at"
    sessions = (
        tasks.fan_out(partial_counts)
        .join(F.broadcast(runs), "task_id")
        .groupBy(*runs.columns, "session_id")
        .agg(
            *named_columns(
                stale_since=f"min(IF({is_new}, loaded_at, NULL))",
                seen_rows=f"sum(IF({is_new}, 0, count))",
                new_rows=f"sum(IF({is_new}, count, 0))",
            )
        )
    )
    return (
        sessions.groupBy(*runs.columns)
        .agg(
            *named_columns(stale_since="min(stale_since)"),
            *totals("seen_rows", "new_rows"),
            *named_columns(
                changed_sessions=f"count_if({HAS_SESSION} AND new_rows > 0 AND seen_rows > 0)",
                new_sessions=f"count_if({HAS_SESSION} AND seen_rows = 0)",
            ),
        )
        .filter("new_rows > 0")
    )


class CorrectedLog:
    """A date-partitioned copy of the log, in the raw schema, that ingests each backfill record exactly once.

    Each load is staged, committed atomically with its record ids, and only then moved into its date partitions.
    Existing files are never rewritten, and an interrupted move is completed the next time the log is opened.
    """

    def __init__(self, folder: Folder, original: DataFrame):
        """Open the log in ``folder``, initializing it from ``original`` if it does not exist."""
        self._log = table_folder(folder, schemas.LOG)
        self._incoming = folder / "_incoming"
        self._records = VersionedTable(
            folder / "_records", {"record_id": "bigint"}, ["record_id"], "record_id"
        )
        if self._records.progress is not None:
            self._deliver()
        elif self._log.exists():
            raise FileExistsError(
                f"{self._log.path} holds a log that this job did not write"
            )
        else:
            by_date = (
                original.hint("rebalance", "date")
                if needs_date_repartition(original)
                else original
            )
            self._add(by_date, original.limit(0).selectExpr("0L AS record_id"))

    def apply(self, records: DataFrame) -> None:
        """Append the records that are not yet in the log. The input must already be deduplicated."""
        with workspace(records.sparkSession) as materialize:
            new_records = materialize(
                records.join(
                    self._records.read(records.select("record_id")),
                    "record_id",
                    "left_anti",
                )
            )
            if not new_records.isEmpty():
                self._add(new_records.hint("rebalance", "date"), new_records)

    def catch_up(self, records: DataFrame, loads: int = 3) -> DataFrame:
        """Apply all records in ``loads`` batches, in ``loaded_at`` order, and return the updated log."""
        load_time = to_epoch_seconds("loaded_at")
        quantiles = [f"{load / loads}D" for load in range(1, loads + 1)]
        for cutoff in (
            records.selectExpr(
                f"approx_percentile({load_time}, array({', '.join(quantiles)}))"
            ).first()[0]
            or ()
        ):
            self.apply(records.filter(f"{load_time} <= {cutoff}"))
            records = records.filter(f"{load_time} > {cutoff}")
        return self.read()

    def read(self) -> DataFrame:
        return read_or_empty(self._log, _LOG_COLUMNS)

    def _add(self, df: DataFrame, records: DataFrame) -> None:
        staging_dir = ManagedFolder(self._incoming, "load")
        with bounded_tasks(df):
            df.select(*_LOG_COLUMNS).write.partitionBy("date").parquet(
                staging_dir.path, compression=COMPRESSION_CODEC
            )
        self._records.upsert(records, progress=staging_dir.name)
        self._deliver()

    def _deliver(self) -> None:
        (self._incoming / self._records.progress).hand_over(
            "date=*/*.parquet", self._log
        )


def apply_backfill(
    shop: Shop, store: ResultStore, settings: ReportSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Append backfill rows to a copy of the log in ``store`` and rerun the tasks whose date ranges are affected.

    Returns those tasks' top categories before and after the backfill. Stored results of other tasks are unchanged.
    """
    with bounded_tasks(shop.log):
        records = stage(shop.backfill)
        corrected = shop.with_log(
            CorrectedLog(store.folder, shop.log).catch_up(records)
        )
        changes = (
            _recompute_and_compare(analysis, corrected, records, store)
            for analysis in iter_analyses(shop, settings)
        )
        return reduce(DataFrame.unionByName, changes).selectExpr(
            "*", f"{corrected.log.count()}L AS log_rows"
        )


def _recompute_and_compare(
    analysis: Analysis, corrected: Shop, records: DataFrame, store: ResultStore
) -> DataFrame:
    batch = analysis.tasks
    by_task = batch.fan_out(batch.in_range(records).groupBy("period").count()).groupBy(
        "task_id"
    )
    added_counts = stage(
        by_task.agg(*named_columns(added_rows="sum(count)")), max_rows=len(batch.ids)
    )
    affected_ids = {row.task_id for row in added_counts.collect()}
    affected_tasks = TaskBatch(
        batch.spark, [task for task in batch.rows if task.task_id in affected_ids]
    )

    old_analysis = Analysis(
        analysis.shop,
        affected_tasks,
        analysis.settings,
        [results.STATS, results.TOP_CATEGORIES],
    )
    new_analysis = store_results(
        Analysis(corrected, affected_tasks, analysis.settings), store
    )

    def get_ranking(run: Analysis, prefix: str) -> DataFrame:
        names = {
            "category_rank": "rank",
            "click_count": "clicks",
            "order_count": "orders",
            "pay_count": "payments",
        }
        return run.top_categories.withColumnsRenamed(
            {column: f"{prefix}_{name}" for column, name in names.items()}
        )

    return (
        get_ranking(old_analysis, "old")
        .join(get_ranking(new_analysis, "new"), ["task_id", "category_id"], "full")
        .join(
            old_analysis.band_counts().selectExpr(
                "task_id", "session_count AS old_sessions"
            ),
            "task_id",
        )
        .join(
            store.read(results.STATS).selectExpr(
                "task_id", "session_count AS new_sessions"
            ),
            "task_id",
        )
        .join(added_counts, "task_id")
    )
