"""From actions to sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from footfall.functions.clock import seconds_between
from footfall.functions.columns import named_columns
from footfall.functions.kinds import HAS_SESSION
from footfall.sources.schemas import PROFILE_COLUMNS

SESSION_COLUMNS = {
    "session_id": "string",
    "user_id": "bigint",
    "start_time": "timestamp_ntz",
    "end_time": "timestamp_ntz",
    "visit_length": "bigint",
    "step_length": "bigint",
}

# Aggregates that make a session from its actions, and from summaries of parts of it. Row order matters to neither.
ACTION_AGGS = {
    "user_id": "min(user_id)",
    "start_time": "min(action_time)",
    "end_time": "max(action_time)",
    "visit_length": seconds_between("min(action_time)", "max(action_time)"),
    "step_length": "count(*)",
}
PARTIAL_MERGE_AGGS = {
    "user_id": "min(user_id)",
    "start_time": "min(start_time)",
    "end_time": "max(end_time)",
    "visit_length": seconds_between("min(start_time)", "max(end_time)"),
    "step_length": "sum(step_length)",
}

KEYWORD_SET = "sort_array(collect_set(search_keyword))"
CATEGORY_SET = "sort_array(collect_set(click_category_id))"


def aggregate_sessions(actions: DataFrame, **measures: str) -> DataFrame:
    """One row per session: its smallest user, first and last valid time, duration, depth and further ``measures``.

    Each task condenses its own rows before the shuffle, so even an endless session crosses it as one row per task.
    """
    return (
        actions.filter(HAS_SESSION)
        .groupBy("session_id")
        .agg(*named_columns(**ACTION_AGGS, **measures))
    )


def summarize_sessions(actions: DataFrame) -> DataFrame:
    """Sessions with their distinct keywords and clicked categories, ascending."""
    return aggregate_sessions(
        actions, search_keywords=KEYWORD_SET, click_category_ids=CATEGORY_SET
    )


def with_start_slot(sessions: DataFrame) -> DataFrame:
    """The sessions that have a valid time, with the ``start_day`` and ``start_hour`` (0 to 23) of their first."""
    return sessions.filter("start_time IS NOT NULL").selectExpr(
        "*", "CAST(start_time AS DATE) AS start_day", "hour(start_time) AS start_hour"
    )


def profiles(users: DataFrame) -> DataFrame:
    """What analyses use of the user table: the id, age, profession, city and sex."""
    return users.selectExpr("user_id", *PROFILE_COLUMNS)
