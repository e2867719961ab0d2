"""Session engagement metrics: duration, depth and concurrency."""

from __future__ import annotations

from pyspark.sql import DataFrame

from footfall.functions.clock import (
    HOUR,
    MINUTE,
    floor_to,
    to_epoch_seconds,
    epoch_to_timestamp,
)
from footfall.functions.columns import named_columns, over, totals
from footfall.functions.kinds import DISTINCT_SESSIONS, HAS_USER, IS_PAYMENT
from footfall.operators.actions import timed
from footfall.operators.distribution import unpivot_bands, count_bands
from footfall.operators.sessions import aggregate_sessions, with_start_slot
from footfall.sources.staging import checkpoint


def count_daily_sessions_by_bucket(actions: DataFrame) -> DataFrame:
    """Count sessions in each duration bucket and depth bucket, by start date."""
    counts = count_bands(with_start_slot(aggregate_sessions(actions)), ["start_day"])
    return unpivot_bands(counts).withColumnRenamed("session_count", "day_sessions")


def build_segment_cube(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Build a cube of known users' session metrics by sex, age group and city; ``*`` marks a rolled-up dimension.

    Sessions are pre-aggregated per user, which avoids join skew and replaces the distinct user count with a row count.
    """
    per_user = (
        aggregate_sessions(actions, pays=f"bool_or({IS_PAYMENT})")
        .groupBy("user_id")
        .agg(
            *named_columns(
                sessions="count(*)",
                paying="count_if(pays)",
                timed_sessions="count(visit_length)",
            ),
            *totals("visit_length", "step_length"),
        )
    )
    segments = users.selectExpr(
        "user_id",
        "coalesce(sex, '') AS sex",
        "IF(age BETWEEN 0 AND 119, CAST(age div 10 * 10 AS STRING), '') AS age_group",
        "coalesce(city, '') AS city",
    )
    dimensions = ("sex", "age_group", "city")
    measures = {
        "sessions": "sum(sessions)",
        "users": "count(*)",
        "paying_sessions": "sum(paying)",
        "avg_visit_length": "try_divide(sum(visit_length), sum(timed_sessions))",
        "avg_step_length": "sum(step_length) / sum(sessions)",
    }
    return (
        per_user.join(segments, "user_id")
        .cube(*dimensions)
        .agg(*named_columns(rolled_up="CAST(grouping_id() AS INT)", **measures))
        .selectExpr(
            "rolled_up",
            *(f"coalesce({name}, '*') AS {name}" for name in dimensions),
            *measures,
        )
    )


def visits(actions: DataFrame, gap_seconds: int = 30 * MINUTE) -> DataFrame:
    """Sessionize each user's actions, starting a new visit after more than ``gap_seconds`` of inactivity.

    A visit boundary cannot fall inside a time bucket of ``gap_seconds``, so actions are pre-aggregated per bucket. The
    window function that detects boundaries then processes one row per bucket, even for high-volume users.
    """
    session_buckets = checkpoint(
        timed(actions, HAS_USER)
        .groupBy(
            "user_id",
            "session_id",
            *named_columns(span=floor_to("moment", gap_seconds)),
        )
        .agg(
            *named_columns(
                opens="min(moment)", closes="max(moment)", actions="count(*)"
            )
        )
    )
    user_window = over(["user_id"], ["span"])
    visit_numbers = (
        session_buckets.groupBy("user_id", "span")
        .agg(*named_columns(opens="min(opens)", closes="max(closes)"))
        .selectExpr(
            "*",
            f"(opens - lag(closes) {user_window} <= {gap_seconds}) IS NOT TRUE AS starts_visit",
        )
        .selectExpr(
            "user_id",
            "span",
            f"CAST(count_if(starts_visit) {user_window} AS INT) AS visit_no",
        )
    )
    return (
        session_buckets.join(visit_numbers, ["user_id", "span"])
        .groupBy("user_id", "visit_no")
        .agg(
            *named_columns(
                start_time=epoch_to_timestamp("min(opens)"),
                end_time=epoch_to_timestamp("max(closes)"),
                actions="sum(actions)",
                session_ids=DISTINCT_SESSIONS,
            )
        )
    )


def compute_hourly_concurrency(actions: DataFrame) -> DataFrame:
    """Count started, active and peak concurrent sessions per clock hour, at one-second resolution.

    Sessions carried over from an earlier hour are added at the hour's first second. Each hour can then sum its own
    start and end deltas (at most 3600 rows), which avoids a global running total.
    """
    intervals = (
        aggregate_sessions(actions)
        .filter("start_time IS NOT NULL")
        .selectExpr(
            f"{to_epoch_seconds('start_time')} AS opens",
            f"{to_epoch_seconds('end_time')} AS closes",
        )
    )
    boundary_deltas = intervals.selectExpr(
        "stack(2, opens, 1L, 1L, 1L, closes + 1, 0L, 0L, -1L) AS (moment, started, entered, change)"
    ).filter(f"change > 0 OR moment > {floor_to('moment', HOUR)}")
    carryover_deltas = (
        intervals.groupBy(
            *named_columns(
                first_hour=floor_to("opens", HOUR), last_hour=floor_to("closes", HOUR)
            )
        )
        .count()
        .selectExpr("*", f"explode(sequence(first_hour, last_hour, {HOUR}L)) AS moment")
        .filter("moment > first_hour")
        .selectExpr("moment", "0L AS started", "count AS entered", "count AS change")
    )
    hour = floor_to("moment", HOUR)
    return (
        boundary_deltas.unionByName(carryover_deltas)
        .groupBy("moment")
        .agg(*totals("started", "entered", "change"))
        .selectExpr("*", f"{epoch_to_timestamp(hour)} AS hour_start")
        .selectExpr("*", f"sum(change) {over(['hour_start'], ['moment'])} AS open_now")
        .groupBy("hour_start")
        .agg(
            *named_columns(
                started_sessions="sum(started)",
                open_sessions="sum(entered)",
                peak_sessions="max(open_now)",
                peak_time=epoch_to_timestamp("min(struct(-open_now, moment)).moment"),
            )
        )
    )
