"""Expose each step of the session analysis as a separate table, for all runnable tasks.

Use these to trace a report metric back to its source sessions and actions, or to reuse an
intermediate result downstream. They run the same code as the reports.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.columns import named_columns
from footfall.functions.kinds import IS_CLICK, IS_ORDER, IS_PAYMENT
from footfall.operators import categories, cohorts, distribution, sessions
from footfall.operators.ranking import rank_in_groups
from footfall.operators.tasks import TaskBatch
from footfall.plans import runs
from footfall.plans.analysis import Analysis, for_all_tasks
from footfall.plans.queries import DEFAULT_TASK_ID
from footfall.sources import catalog, results, schemas
from footfall.sources.database import Database
from footfall.sources.results import ResultStore, TaskTable
from footfall.sources.shop import Shop


def _run_step(
    spark: SparkSession,
    data_dir: str,
    step_fn: Callable[[Analysis], DataFrame],
    target_table: TaskTable | None = None,
) -> DataFrame:
    return for_all_tasks(Shop.in_folder(spark, data_dir), step_fn, target_table)


def _rows_in_task_range(log: DataFrame, tasks: TaskBatch) -> DataFrame:
    return tasks.fan_out(tasks.in_range(log)).select("task_id", *log.columns)


def _get_filtered_sessions(
    spark: SparkSession, data_dir: str, *filters: str
) -> DataFrame:
    filtered_sessions = _run_step(
        spark, data_dir, lambda analysis: analysis.members(filters)
    )
    return filtered_sessions.select("task_id", "session_id", "user_id")


def _histogram(spark: SparkSession, data_dir: str, measure: str) -> DataFrame:
    bucket_counts = distribution.unpivot_bands(
        _run_step(spark, data_dir, Analysis.band_counts, results.STATS)
    )
    return bucket_counts.filter(f"measure = '{measure}'").select(
        "task_id", "band", "sessions"
    )


def _select_category_count(
    spark: SparkSession, data_dir: str, count_col: str
) -> DataFrame:
    return (
        category_counts(spark, data_dir)
        .filter(f"{count_col} > 0")
        .select("task_id", "category_id", count_col)
    )


# Inputs


def scan_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log rows in each task's date range."""
    return _run_step(
        spark,
        data_dir,
        lambda analysis: _rows_in_task_range(analysis.shop.log, analysis.tasks),
    )


def scan_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user profiles that cohort filters are evaluated against."""
    return sessions.profiles(Shop.in_folder(spark, data_dir).users)


def catalog_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and distinct users in the log and user tables, read by name from the catalog."""
    inputs = catalog.register_views(spark, data_dir)
    log = inputs.log.selectExpr(f"'{schemas.LOG}' AS table_name", "user_id")
    users = inputs.users.selectExpr(f"'{schemas.USERS}' AS table_name", "user_id")
    return (
        log.union(users)
        .groupBy("table_name")
        .agg(*named_columns(table_rows="count(*)", users="count(DISTINCT user_id)"))
    )


def task_lookup(
    spark: SparkSession,
    data_dir: str,
    task_id: int = DEFAULT_TASK_ID,
    tasks_table: str = schemas.TASKS,
) -> DataFrame:
    """Fetch a task by ID from the front end's database, and count its input rows per load date."""
    inputs = Shop.in_folder(spark, data_dir)
    database = Database.from_settings(spark)
    database.create(tasks_table, inputs.tasks)
    actions = _rows_in_task_range(
        inputs.log, TaskBatch.of_task(database.read(tasks_table), task_id)
    )
    return actions.groupBy("task_id", *named_columns(load_date="date")).agg(
        *named_columns(action_rows="count(*)")
    )


# Sessions and cohorts


def session_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's distinct search keywords."""
    return sessions.summarize_sessions(Shop.in_folder(spark, data_dir).actions).select(
        "session_id", "search_keywords"
    )


def session_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's distinct clicked categories."""
    summaries = sessions.summarize_sessions(Shop.in_folder(spark, data_dir).actions)
    return summaries.select("session_id", "click_category_ids")


def sessions_with_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known-user sessions in each task's date range, with their profiles, before any filter is applied."""
    return _run_step(
        spark, data_dir, lambda analysis: analysis.members_with_profiles(filters=())
    )


def filter_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known-user sessions that match each task's age filter."""
    return _get_filtered_sessions(spark, data_dir, "pass_age")


def filter_professions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known-user sessions that match each task's profession filter."""
    return _get_filtered_sessions(spark, data_dir, "pass_professional")


def filter_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known-user sessions that match each task's city filter."""
    return _get_filtered_sessions(spark, data_dir, "pass_city")


def filter_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known-user sessions that match each task's sex filter."""
    return _get_filtered_sessions(spark, data_dir, "pass_sex")


def filter_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known-user sessions that match each task's search keyword filter."""
    return _get_filtered_sessions(spark, data_dir, "pass_keywords")


def filter_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known-user sessions that match each task's clicked category filter."""
    return _get_filtered_sessions(spark, data_dir, "pass_categories")


def filter_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known-user sessions that match all of each task's filters."""
    return _get_filtered_sessions(spark, data_dir, *cohorts.FILTERS)


def cohort_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all log rows of each cohort's sessions within the task's date range."""
    return _run_step(spark, data_dir, Analysis.cohort_rows)


def session_detail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort's actions, conformed to the detail table schema."""
    return results.DETAILS.shape(cohort_actions(spark, data_dir))


def filter_action_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort's clicks, orders and payments; an action with multiple types appears once per type."""
    action_types_expr = f"stack(3, 'click', {IS_CLICK}, 'order', {IS_ORDER}, 'pay', {IS_PAYMENT}) AS (kind, applies)"
    return (
        session_detail_rows(spark, data_dir)
        .selectExpr("*", action_types_expr)
        .filter("applies")
        .drop("applies")
    )


# Statistics


def session_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions in each cohort."""
    return _run_step(spark, data_dir, Analysis.band_counts, results.STATS).select(
        "task_id", "session_count"
    )


def visit_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each cohort's sessions per duration bucket."""
    return _histogram(spark, data_dir, "visit_length")


def step_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each cohort's sessions per depth bucket."""
    return _histogram(spark, data_dir, "step_length")


def session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort's share of sessions per duration and depth bucket, without writing the results."""
    return _run_step(spark, data_dir, Analysis.statistics, results.STATS)


# Sampling


def session_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start day and hour of each cohort session."""
    cohort = _run_step(spark, data_dir, Analysis.members)
    return sessions.with_start_slot(cohort).select(
        "task_id", "session_id", "start_day", "start_hour"
    )


def sessions_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each cohort's sessions by start day and hour."""
    by_hour = session_hour(spark, data_dir).groupBy(
        "task_id", "start_day", "start_hour"
    )
    return by_hour.agg(*named_columns(sessions="count(*)"))


def sessions_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each cohort's sessions by start day, along with its number of distinct start days."""
    daily_counts = (
        session_hour(spark, data_dir)
        .groupBy("task_id", "start_day")
        .agg(*named_columns(sessions="count(*)"))
    )
    return daily_counts.selectExpr("*", "count(*) OVER (PARTITION BY task_id) AS days")


def sample_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions sampled from each cohort."""
    return _run_step(spark, data_dir, lambda analysis: analysis.drawn_sessions)


def sampled_session_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log rows of the sampled sessions."""
    return _run_step(spark, data_dir, Analysis.sample_details, results.SAMPLE_DETAILS)


# Rankings


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each cohort's clicks, ordered items and paid items per category."""
    return _run_step(spark, data_dir, Analysis.category_counts, results.TOP_CATEGORIES)


def touched_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories that each cohort clicked, ordered or paid for."""
    return category_counts(spark, data_dir).select("task_id", "category_id")


def category_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each cohort's clicks per category, omitting zero counts."""
    return _select_category_count(spark, data_dir, "click_count")


def category_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each cohort's ordered items per category, omitting zero counts."""
    return _select_category_count(spark, data_dir, "order_count")


def category_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each cohort's paid items per category, omitting zero counts."""
    return _select_category_count(spark, data_dir, "pay_count")


def rank_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all categories within each cohort."""
    return rank_in_groups(
        category_counts(spark, data_dir),
        ["task_id"],
        categories.CATEGORY_ORDER,
        "category_rank",
    )


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort's top ten categories, without writing the results."""
    return categories.select_top_categories(
        category_counts(spark, data_dir), ["task_id"]
    )


def session_category_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each cohort session's clicks per category."""
    return categories.count_session_clicks(cohort_actions(spark, data_dir), ["task_id"])


def top_category_session_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each cohort session's clicks in the task's top categories."""
    return _run_step(
        spark, data_dir, Analysis.top_category_clicks, results.TOP_SESSIONS
    )


def top_sessions_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sessions for each task and top category, without writing the results."""
    return categories.best_sessions(
        top_category_session_clicks(spark, data_dir), ["task_id"]
    )


def top_session_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log rows of the top sessions, once per category in which a session ranks."""
    return _run_step(spark, data_dir, Analysis.top_details, results.TOP_DETAILS)


# Sinks


def sink_session_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``session_aggr_stat`` and return it as the front end reads it."""
    inputs = Shop.in_folder(spark, data_dir)
    store = ResultStore.at(spark, output_dir)
    runs.store_for_all_tasks(inputs, store, [results.STATS])
    return store.read(results.STATS)


def sink_session_sample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``session_random_extract`` and return it as the front end reads it."""
    inputs = Shop.in_folder(spark, data_dir)
    store = ResultStore.at(spark, output_dir)
    runs.store_for_all_tasks(inputs, store, [results.SAMPLE])
    return store.read(results.SAMPLE)


def sink_session_detail(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``session_detail`` for sampled and top sessions, and return it as the front end reads it."""
    inputs = Shop.in_folder(spark, data_dir)
    store = ResultStore.at(spark, output_dir)
    runs.store_for_all_tasks(
        inputs, store, [results.SAMPLE_DETAILS, results.TOP_DETAILS]
    )
    return store.read(results.DETAILS)


def sink_top_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``top10_category`` and return it as the front end reads it."""
    inputs = Shop.in_folder(spark, data_dir)
    store = ResultStore.at(spark, output_dir)
    runs.store_for_all_tasks(inputs, store, [results.TOP_CATEGORIES])
    return store.read(results.TOP_CATEGORIES)


def sink_top_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``top10_session`` and return it as the front end reads it."""
    inputs = Shop.in_folder(spark, data_dir)
    store = ResultStore.at(spark, output_dir)
    runs.store_for_all_tasks(inputs, store, [results.TOP_SESSIONS])
    return store.read(results.TOP_SESSIONS)


def write_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite all five result tables for all tasks, including completed ones, and return each task's row counts."""
    inputs = Shop.in_folder(spark, data_dir)
    store = ResultStore.at(spark, output_dir)
    runs.store_for_all_tasks(inputs, store)
    return runs.get_result_sizes(store)
