"""Entry points for streaming jobs over a directory of input tables.

Each job reads its input as a stream, processes all available data, and returns the stored result. State and results
are written under ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. When rerun with the
same ``output_dir``, a job resumes from its checkpoint.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.tasks import iter_task_batches
from footfall.sources.folders import Folder, output_folder
from footfall.sources.schemas import FEED, LOG
from footfall.sources.shop import Shop
from footfall.streaming.alerts import ClickBursts, UnpaidOrders
from footfall.streaming.cohorts import LiveCohorts, StreamingTaskResult
from footfall.streaming.feed import FeedIngest
from footfall.streaming.inputs import stream_table
from footfall.streaming.live import LiveTable
from footfall.streaming.rankings import HourlyTopCategories, TrendingKeywords
from footfall.streaming.reports import StreamingReports
from footfall.streaming.sessions import StreamingDistribution, StreamingSessions


def _run_stream(live_table: LiveTable, data_dir: str, source_table: str) -> DataFrame:
    return live_table.catch_up(
        stream_table(data_dir, source_table, live_table.folder / "_input")
    )


def _run_task_streams(
    result_cls: type[StreamingTaskResult], folder: Folder, data_dir: str
) -> DataFrame:
    inputs = Shop.in_folder(folder.spark, data_dir)
    batches = enumerate(iter_task_batches(inputs.tasks))
    results = (
        _run_stream(
            result_cls(folder / f"tasks-{index}", tasks, inputs.users), data_dir, LOG
        )
        for index, tasks in batches
    )
    return reduce(DataFrame.unionByName, results)


def stream_ingest_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest queued action messages into the log exactly once, and quarantine malformed messages."""
    return _run_stream(
        FeedIngest(output_folder(spark, "ingest", output_dir)), data_dir, FEED
    )


def stream_session_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a session summary table as actions arrive."""
    return _run_stream(
        StreamingSessions(output_folder(spark, "live-sessions", output_dir)),
        data_dir,
        LOG,
    )


def stream_session_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the distribution of sessions across duration and depth buckets."""
    return _run_stream(
        StreamingDistribution(output_folder(spark, "live-distribution", output_dir)),
        data_dir,
        LOG,
    )


def stream_hourly_top_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the top ten categories per hour, updating the rankings when late data arrives."""
    return _run_stream(
        HourlyTopCategories(output_folder(spark, "live-categories", output_dir)),
        data_dir,
        LOG,
    )


def stream_task_cohorts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain cohort size and activity metrics for every runnable task."""
    return _run_task_streams(
        LiveCohorts, output_folder(spark, "live-cohorts", output_dir), data_dir
    )


def stream_task_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the top ten categories for every runnable task, and the top ten sessions for each category."""
    return _run_task_streams(
        StreamingReports, output_folder(spark, "live-reports", output_dir), data_dir
    )


def stream_trending_keywords(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the top ten search keywords directly from the queue, over a one-hour window sliding every 15 minutes."""
    return _run_stream(
        TrendingKeywords(output_folder(spark, "live-keywords", output_dir)),
        data_dir,
        FEED,
    )


def stream_unpaid_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of orders that were not paid within 30 minutes."""
    return _run_stream(
        UnpaidOrders(output_folder(spark, "live-unpaid", output_dir)), data_dir, LOG
    )


def stream_click_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain alerts for sessions whose click rate suggests bot activity."""
    return _run_stream(
        ClickBursts(output_folder(spark, "live-bursts", output_dir)), data_dir, LOG
    )
