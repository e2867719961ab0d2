"""Task jobs and reports over a folder of input tables.

Jobs that persist tables write them under ``output_dir``, which defaults to a new folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.bands import BUCKETS
from footfall.functions.columns import named_columns
from footfall.functions.kinds import ACTION_TYPE_COUNTS
from footfall.operators import cohorts, sampling
from footfall.operators.actions import get_date_range
from footfall.operators.tasks import parse_tasks
from footfall.plans import comparisons, corrections, discovery, nightly, runs
from footfall.plans.analysis import (
    DEFAULT_SETTINGS,
    Analysis,
    ReportSettings,
    iter_analyses,
    for_all_tasks,
)
from footfall.sources import catalog, results, schemas
from footfall.sources.database import Database
from footfall.sources.folders import output_folder
from footfall.sources.results import ResultStore, TaskTable
from footfall.sources.shop import Shop
from footfall.sources.sizing import bounded_tasks
from footfall.sources.versioned import replace_table
from footfall.upkeep.quality import count_by_load_date

DEFAULT_TASK_ID = 2

COHORT_EXPORT = TaskTable(
    "cohort_actions", {"task_id": "bigint", **schemas.INPUT_TABLES[schemas.LOG]}
)


def run_task(
    spark: SparkSession,
    data_dir: str,
    task_id: int = DEFAULT_TASK_ID,
    output_dir: str | None = None,
) -> DataFrame:
    """Run one task, write its five result tables, and return a summary per top category."""
    store = ResultStore.at(spark, output_dir)
    return runs.run_one(catalog.register_views(spark, data_dir), task_id, store)


def run_task_queue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all pending tasks, reject invalid ones, and return every task's outcome."""
    store = ResultStore.at(spark, output_dir)
    return runs.run_queue(catalog.register_views(spark, data_dir), store)


def load_catalog_tables(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the log and the users into catalog tables, and count rows by load date and action type.

    The ``database`` name defaults to one derived from the output path, so that no other warehouse is affected.
    """
    location = output_folder(spark, "warehouse", output_dir)
    database = (
        database
        or f"footfall_{hashlib.sha256(location.path.encode()).hexdigest()[:12]}"
    )
    log, users = (
        catalog.read_with_inferred_schema(spark, data_dir, table)
        for table in (schemas.LOG, schemas.USERS)
    )
    inputs = catalog.load_warehouse(log, users, database, location)
    # The catalog has no size statistics for a partitioned table, so estimate its size from the source files.
    with bounded_tasks(log):
        return count_by_load_date(inputs.log, inputs.users, **ACTION_TYPE_COUNTS).drop(
            "unknown_user"
        )


def parse_task_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every task's parameters into typed columns, with a validation status."""
    return parse_tasks(Shop.in_folder(spark, data_dir).tasks)


def task_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions that each task selects, with their user profiles."""
    return for_all_tasks(
        Shop.in_folder(spark, data_dir), Analysis.members_with_profiles
    )


def cohort_filter_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each task's sessions that pass the date range, the user join and each filter."""
    inputs = Shop.in_folder(spark, data_dir)
    return for_all_tasks(
        inputs,
        lambda analysis: cohorts.compute_filter_attrition(
            analysis.screened_sessions(), analysis.tasks
        ),
    )


def cohort_actions_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each cohort's log rows to one folder per task, and return the exported counts per task and load date."""
    store = ResultStore.at(spark, output_dir)
    for analysis in iter_analyses(Shop.in_folder(spark, data_dir)):
        store.replace(COHORT_EXPORT, analysis.tasks.ids, analysis.cohort_rows())
    return (
        store.read(COHORT_EXPORT)
        .groupBy("task_id", *named_columns(load_date="date"))
        .agg(
            *named_columns(
                action_rows="count(*)",
                sessions="count(DISTINCT session_id)",
                **ACTION_TYPE_COUNTS,
            )
        )
    )


def session_stats_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the share of each task's sessions in every duration and depth bucket."""
    inputs = Shop.in_folder(spark, data_dir)
    store = ResultStore.at(spark, output_dir)
    runs.store_for_all_tasks(inputs, store, [results.STATS])
    return store.read(results.STATS).withColumnsRenamed(
        {bucket.label: f"{bucket.name}_ratio" for bucket in BUCKETS}
    )


def sample_quotas(
    spark: SparkSession, data_dir: str, sample_size: int = DEFAULT_SETTINGS.sample_size
) -> DataFrame:
    """Return each cohort's hourly and daily session counts with their sampling quotas."""
    inputs = Shop.in_folder(spark, data_dir)
    return for_all_tasks(
        inputs,
        lambda analysis: sampling.compute_hourly_quotas(
            analysis.members(), sample_size
        ),
    )


def session_sample_report(
    spark: SparkSession,
    data_dir: str,
    sample_size: int = DEFAULT_SETTINGS.sample_size,
    seed: int = DEFAULT_SETTINGS.seed,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return a stratified sample of each task's sessions, allocated evenly by day and proportionally by hour."""
    inputs = Shop.in_folder(spark, data_dir)
    store = ResultStore.at(spark, output_dir)
    analyses = runs.store_for_all_tasks(
        inputs, store, [results.SAMPLE], ReportSettings(sample_size, seed)
    )
    sampled = reduce(
        DataFrame.unionByName, (analysis.drawn_sessions for analysis in analyses)
    ).drop("start_time")
    enriched = sampled.join(store.read(results.SAMPLE), ["task_id", "session_id"])
    return enriched.select(
        *sampled.columns, "start_time", "search_keywords", "click_category_ids"
    )


def sampled_session_details(
    spark: SparkSession,
    data_dir: str,
    sample_size: int = DEFAULT_SETTINGS.sample_size,
    seed: int = DEFAULT_SETTINGS.seed,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return every action of each task's sampled sessions."""
    inputs = Shop.in_folder(spark, data_dir)
    store = ResultStore.at(spark, output_dir)
    runs.store_for_all_tasks(
        inputs, store, [results.SAMPLE_DETAILS], ReportSettings(sample_size, seed)
    )
    return store.read(results.SAMPLE_DETAILS)


def top_categories_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return each task's top ten categories, ranked by clicks, then orders, then payments."""
    inputs = Shop.in_folder(spark, data_dir)
    store = ResultStore.at(spark, output_dir)
    analyses = runs.store_for_all_tasks(inputs, store, [results.TOP_CATEGORIES])
    return reduce(
        DataFrame.unionByName, (analysis.top_categories for analysis in analyses)
    )


def top_sessions_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the top ten sessions by click count for each task and top category."""
    inputs = Shop.in_folder(spark, data_dir)
    store = ResultStore.at(spark, output_dir)
    analyses = runs.store_for_all_tasks(inputs, store, [results.TOP_SESSIONS])
    return reduce(
        DataFrame.unionByName, (analysis.top_sessions for analysis in analyses)
    )


def top_session_details(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return every action of each task's top sessions, once per category in which the session ranks."""
    inputs = Shop.in_folder(spark, data_dir)
    store = ResultStore.at(spark, output_dir)
    runs.store_for_all_tasks(inputs, store, [results.TOP_DETAILS])
    return store.read(results.TOP_DETAILS)


def cohort_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users and sessions shared by each pair of task cohorts."""
    analyses = list(iter_analyses(Shop.in_folder(spark, data_dir)))
    cohort = reduce(DataFrame.unionByName, (analysis.cohort for analysis in analyses))
    return comparisons.compute_cohort_overlap(
        cohort, [task_id for analysis in analyses for task_id in analysis.tasks.ids]
    )


def cohort_category_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort's top ten categories by lift over all traffic in the same date range."""
    return for_all_tasks(Shop.in_folder(spark, data_dir), comparisons.category_lift)


def cohort_conversion_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each cohort's conversion rate differs significantly from that of other sessions in its date range."""
    return for_all_tasks(Shop.in_folder(spark, data_dir), comparisons.conversion_test)


def cohort_period_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each task's buckets and top categories with those of the previous period of equal length."""
    return comparisons.compare_with_previous_period(Shop.in_folder(spark, data_dir))


def discover_cohorts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find cohorts with enough support and at least twice the average conversion rate, and write them as proposed tasks."""
    inputs = Shop.in_folder(spark, data_dir)
    folder = output_folder(spark, "discovery", output_dir)
    discovered_cohorts = discovery.find_cohorts(inputs.log, inputs.users)
    replace_table(
        discovery.cohorts_to_tasks(discovered_cohorts, *get_date_range(inputs.log)),
        folder / "proposed_tasks",
    )
    return discovered_cohorts


def task_result_staleness(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the completed tasks whose date range has new rows since they ran, for the queue to rerun."""
    return corrections.list_stale_tasks(
        Shop.in_folder(spark, data_dir), ResultStore.at(spark, output_dir)
    )


def apply_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill recovered rows into a stored copy of the log, rerun the affected tasks, and return the changes."""
    return corrections.apply_backfill(
        Shop.in_folder(spark, data_dir), ResultStore.at(spark, output_dir)
    )


def nightly_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest queued actions, deduplicate, update and erase accounts, rerun all tasks, and publish a single snapshot."""
    return (
        nightly.NightlyRefresh(data_dir, output_folder(spark, "nightly", output_dir))
        .run()
        .overview()
    )
