"""User activity profiles, cohort retention and active user metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from footfall.functions.clock import epoch_to_date, week_start
from footfall.functions.columns import named_columns, over, totals
from footfall.functions.kinds import (
    DISTINCT_SESSIONS,
    HAS_USER,
    IS_CLICK,
    ACTION_TYPE_COUNTS,
)
from footfall.operators.actions import timed
from footfall.operators.ranking import top_rows


def build_activity_profiles(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Return each user's session count, active days, last seen time, action counts and most clicked category."""
    user_actions = actions.filter(HAS_USER)
    activity = (
        user_actions.groupBy(
            "user_id", "session_id", *named_columns(day="CAST(action_time AS DATE)")
        )
        .agg(*named_columns(last_seen="max(action_time)", **ACTION_TYPE_COUNTS))
        .groupBy("user_id")
        .agg(
            *named_columns(
                sessions=DISTINCT_SESSIONS,
                active_days="count(DISTINCT day)",
                last_seen="max(last_seen)",
            ),
            *totals(*ACTION_TYPE_COUNTS),
        )
    )
    clicks = (
        user_actions.filter(IS_CLICK)
        .groupBy("user_id", *named_columns(favourite_category_id="click_category_id"))
        .count()
    )
    top_categories = top_rows(
        clicks, ["user_id"], ["count DESC", "favourite_category_id"], 1, "place"
    )
    return (
        users.select("user_id")
        .join(activity, "user_id", "left")
        .fillna(0)
        .join(
            top_categories.select("user_id", "favourite_category_id"), "user_id", "left"
        )
    )


def compute_weekly_retention(actions: DataFrame) -> DataFrame:
    """Compute weekly retention, with users grouped into cohorts by the week they were first seen."""
    user_weeks = (
        timed(actions, HAS_USER)
        .selectExpr("user_id", f"{week_start(epoch_to_date('moment'))} AS week")
        .distinct()
    )
    # Every user is active in their first week, so the maximum weekly count is the cohort size.
    cohort_size = f"max(active_users) {over(['first_week'])}"
    return (
        user_weeks.selectExpr("week", f"min(week) {over(['user_id'])} AS first_week")
        .groupBy(
            "first_week",
            *named_columns(weeks_later="CAST(datediff(week, first_week) div 7 AS INT)"),
        )
        .agg(*named_columns(active_users="count(*)"))
        .selectExpr(
            "first_week",
            "weeks_later",
            f"{cohort_size} AS first_week_users",
            "active_users",
        )
        .selectExpr("*", "active_users / first_week_users AS retention")
    )


def active_users(actions: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute exact daily, rolling and new user counts for each day with activity.

    Each active day is exploded forward over the rolling window, stopping before the user's next active day. A user
    therefore appears at most once per day, so the rolling count does not need a distinct aggregation.
    """
    user_days = (
        timed(actions, HAS_USER)
        .selectExpr("user_id", f"{epoch_to_date('moment')} AS day")
        .distinct()
    )
    user_window = over(["user_id"], ["day"])
    covered_days = f"least(datediff(lead(day) {user_window}, day), {window_days})"
    return (
        user_days.selectExpr(
            "day",
            f"lag(day) {user_window} IS NULL AS is_new",
            f"{covered_days} AS covered",
        )
        .selectExpr("*", "explode(sequence(0, covered - 1)) AS later")
        .groupBy(*named_columns(action_day="date_add(day, later)"))
        .agg(
            *named_columns(
                daily_users="count_if(later = 0)",
                weekly_users="count(*)",
                new_users="count_if(is_new AND later = 0)",
            )
        )
        .filter("daily_users > 0")
        .selectExpr("*", "daily_users / weekly_users AS stickiness")
    )
