"""Stratified sampling of sessions by start hour.

Sessions are selected in order of a seeded hash of their id. The sample is therefore deterministic for a given seed,
regardless of row order, partitioning or retries, and each stratum is pruned to the sample size before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from footfall.functions.clock import (
    HOUR,
    floor_to,
    to_epoch_seconds,
    epoch_to_timestamp,
)
from footfall.functions.columns import named_columns, over, sort_columns
from footfall.functions.parsing import join_array
from footfall.operators.actions import parse_log
from footfall.operators.joins import lookup_join
from footfall.operators.ranking import top_rows
from footfall.operators.sessions import CATEGORY_SET, KEYWORD_SET, with_start_slot
from footfall.sources.staging import Materializer, checkpoint, stage

DEFAULT_SEED = 42

_STRATUM = ("task_id", "start_day", "start_hour")


def compute_hourly_quotas(cohort: DataFrame, sample_size: int) -> DataFrame:
    """Compute the session count and quota per task, day and hour for a sample of at most ``sample_size``.

    The sample is allocated equally across days and proportionally across each day's hours. Both allocations are rounded
    down and remainders are not redistributed, so the sample is usually smaller than ``sample_size``.
    """
    hourly_counts = (
        with_start_slot(cohort)
        .groupBy(*_STRATUM)
        .agg(*named_columns(hour_sessions="count(*)"))
    )
    with_num_days = hourly_counts.selectExpr(
        "*", f"CAST(size(collect_set(start_day) {over(['task_id'])}) AS BIGINT) AS days"
    )
    return with_num_days.selectExpr(
        *_STRATUM,
        "hour_sessions",
        f"sum(hour_sessions) {over(['task_id', 'start_day'])} AS day_sessions",
        "days",
        f"{sample_size:d} div days AS day_quota",
    ).selectExpr(
        "*", "least(hour_sessions, hour_sessions * day_quota div day_sessions) AS quota"
    )


def draw_cohort_sample(
    cohort: DataFrame, sample_size: int, seed: int, materialize: Materializer = stage
) -> DataFrame:
    """Sample each task's cohort, taking exactly the quota from ``compute_hourly_quotas`` for each hour."""
    quotas = compute_hourly_quotas(cohort, sample_size).selectExpr(
        *_STRATUM, "hour_sessions AS stratum_sessions", "quota"
    )
    candidates = with_start_slot(cohort).selectExpr(
        *_STRATUM, "session_id", "start_time"
    )
    sample = _sample_by_quota(
        candidates, materialize(quotas.filter("quota > 0")), _STRATUM, sample_size, seed
    )
    return sample.selectExpr(
        *_STRATUM, "draw_no", "stratum_sessions", "session_id", "start_time"
    )


def format_sample(sample: DataFrame, session_rows: DataFrame) -> DataFrame:
    """Format each sampled session's start time, and its keywords and categories from ``session_rows``, as strings."""
    session_details = (
        parse_log(session_rows)
        .groupBy("task_id", "session_id")
        .agg(
            *named_columns(
                keywords=join_array(KEYWORD_SET), categories=join_array(CATEGORY_SET)
            )
        )
    )
    return sample.join(session_details, ["task_id", "session_id"]).selectExpr(
        *_STRATUM,
        "draw_no",
        "stratum_sessions",
        "session_id",
        "CAST(start_time AS STRING) AS start_time",
        "nullif(keywords, '') AS search_keywords",
        "nullif(categories, '') AS click_category_ids",
    )


def draw_full_sample(
    sessions: DataFrame, sample_size: int = 1000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``sample_size`` timestamped sessions, or all of them if there are fewer.

    Hourly quotas use the largest remainder method. ``weight`` is the number of sessions each sampled one represents.
    """
    hour_expr = epoch_to_timestamp(floor_to(to_epoch_seconds("start_time"), HOUR))
    candidates = checkpoint(
        sessions.filter("start_time IS NOT NULL").selectExpr(
            "session_id", f"{hour_expr} AS start_hour"
        )
    )
    population_size = max(candidates.count(), 1)
    sample_size = min(sample_size, population_size)

    allocations = candidates.groupBy("start_hour").agg(
        *named_columns(
            stratum_sessions="count(*)",
            floor_share=f"count(*) * {sample_size} div {population_size}",
            remainder=f"count(*) * {sample_size} % {population_size}",
        )
    )
    num_unallocated = sample_size - (
        allocations.agg(*named_columns(places="sum(floor_share)")).first().places or 0
    )
    largest_remainders = allocations.orderBy(
        *sort_columns(["remainder DESC", "start_hour"])
    ).limit(num_unallocated)
    quotas = allocations.join(
        largest_remainders.selectExpr("start_hour", "1 AS extra"), "start_hour", "left"
    ).selectExpr(
        "start_hour", "stratum_sessions", "floor_share + coalesce(extra, 0) AS quota"
    )
    return _sample_by_quota(
        candidates, stage(quotas.filter("quota > 0")), ["start_hour"], sample_size, seed
    ).selectExpr(
        "start_hour",
        "draw_no",
        "session_id",
        "stratum_sessions",
        "stratum_sessions / quota AS weight",
    )


def _sample_by_quota(
    candidates: DataFrame,
    quotas: DataFrame,
    stratum_cols: Sequence[str],
    sample_size: int,
    seed: int,
) -> DataFrame:
    """Select the ``quota`` candidates with the lowest seeded hash per stratum, numbered by session id in ``draw_no``."""
    hashed = lookup_join(
        candidates, quotas, stratum_cols, spread="session_id"
    ).selectExpr("*", f"md5(concat('{seed:d}:', session_id)) AS ticket")
    sample = top_rows(
        hashed, stratum_cols, ["ticket", "session_id"], sample_size, "place"
    ).filter("place <= quota")
    return sample.selectExpr(
        "*", f"row_number() {over(stratum_cols, ['session_id'])} AS draw_no"
    )
