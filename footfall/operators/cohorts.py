"""Cohorts: the sessions that a task selects by date, profile and behaviour."""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from footfall.functions.columns import is_in, named_columns, over, totals
from footfall.functions.kinds import HAS_SESSION
from footfall.operators.actions import parse_log
from footfall.operators.joins import lookup_join
from footfall.operators.sessions import ACTION_AGGS, PARTIAL_MERGE_AGGS, profiles
from footfall.operators.tasks import TaskBatch
from footfall.sources.schemas import PROFILE_COLUMNS
from footfall.sources.staging import Materializer, stage

# A filter passes if the task does not set it; otherwise a null fails it. Profile filters apply to the session's user.
PROFILE_FILTERS = {
    "pass_age": "(start_age IS NULL OR end_age IS NULL OR age BETWEEN start_age AND end_age) IS TRUE",
    "pass_professional": "(professionals IS NULL OR array_contains(professionals, professional)) IS TRUE",
    "pass_city": "(cities IS NULL OR array_contains(cities, city)) IS TRUE",
    "pass_sex": "(wanted_sex IS NULL OR sex = wanted_sex) IS TRUE",
}
# A session passes an action filter if any action matches. The ``met`` bitmask has one bit per filter list in the batch.
_WORD_BITS = 64
ACTION_FILTERS = {
    name: f"({index_col} IS NULL OR bit_get(met[int({index_col} DIV {_WORD_BITS})], {index_col} % {_WORD_BITS}) = 1) IS TRUE"
    for name, index_col in {
        "pass_keywords": "keyword_list",
        "pass_categories": "category_list",
    }.items()
}
FILTERS = (*PROFILE_FILTERS, *ACTION_FILTERS)
IS_MEMBER = " AND ".join(["known", *FILTERS])

_IDS = ("task_id", "session_id", "user_id")
_MEASURES = ("start_time", "visit_length", "step_length")


def evaluate_session_filters(
    log: DataFrame,
    users: DataFrame,
    tasks: TaskBatch,
    keep: Materializer = stage,
    **counts: str,
) -> DataFrame:
    """Return one row per task and session id in its date range, with measures, filter results and extra ``counts``.

    Sessions that cross a range boundary are clipped to it, so session aggregates are specific to each task. The log is
    still read and shuffled only once for all tasks.
    """
    aggs = named_columns(**ACTION_AGGS, **counts, met=_list_match_bitmask_expr(tasks))
    session_periods = (
        parse_log(tasks.in_range(log)).groupBy("session_id", "period").agg(*aggs)
    )
    return _evaluate_filters(session_periods, users, tasks, keep, by=(), sums=counts)


def aggregate_partial_sessions(
    log_in_range: DataFrame, tasks: TaskBatch, **measures: str
) -> DataFrame:
    """Compute storable partial aggregates per session, period, and keyword or category used in a task filter."""
    filter_values = {
        "search_keyword": tasks.keywords,
        "click_category_id": tasks.category_ids,
    }
    group_exprs = {
        name: f"IF({is_in(name, values)}, {name}, NULL)"
        for name, values in filter_values.items()
    }
    grouped = parse_log(log_in_range).groupBy(
        "session_id", "period", *named_columns(**group_exprs)
    )
    return grouped.agg(*named_columns(**ACTION_AGGS, **measures))


def evaluate_partial_session_filters(
    partials: DataFrame,
    users: DataFrame,
    tasks: TaskBatch,
    keep: Materializer,
    by: Sequence[str] = (),
    sums: Sequence[str] = (),
) -> DataFrame:
    """Evaluate session filters on ``aggregate_partial_sessions`` output, also grouping ``by`` and summing ``sums``."""
    aggs = [
        *named_columns(**PARTIAL_MERGE_AGGS, met=_list_match_bitmask_expr(tasks)),
        *totals(*sums),
    ]
    return _evaluate_filters(
        partials.groupBy("session_id", *by, "period").agg(*aggs),
        users,
        tasks,
        keep,
        by,
        sums,
    )


def _list_match_bitmask_expr(tasks: TaskBatch) -> str:
    """Build a bitmask aggregate with one bit per list in ``tasks.action_lists``, set if any row matches that list."""
    bit_exprs = [
        f"IF({is_in(column, values)}, shiftleft(1L, {index % _WORD_BITS}), 0L)"
        for index, (column, values) in enumerate(tasks.action_lists)
    ]
    return _bit_or_array_expr(
        [
            " | ".join(bit_exprs[start : start + _WORD_BITS])
            for start in range(0, len(bit_exprs), _WORD_BITS)
        ]
    )


def _bit_or_array_expr(word_exprs: Sequence[str]) -> str:
    return f"CAST(array({', '.join(f'bit_or({expr})' for expr in word_exprs)}) AS ARRAY<BIGINT>)"


def _evaluate_filters(
    session_periods: DataFrame,
    users: DataFrame,
    tasks: TaskBatch,
    keep: Materializer,
    by: Sequence[str],
    sums: Collection[str],
) -> DataFrame:
    """Merge per-period session aggregates for each task and evaluate its filters.

    ``known`` flags valid sessions whose user is in the user table, which also supplies the profile columns.
    Each session is joined to the user table once, as a single row, and fanned out to tasks only after the last shuffle.
    """
    sessions = _clip_sessions_to_ranges(session_periods, tasks, by, sums)
    user_profiles = profiles(users).selectExpr("*", "true AS has_profile")
    enriched = lookup_join(
        sessions, user_profiles, ["user_id"], "left", keep=keep, spread="session_id"
    )
    return (
        tasks.fan_out(enriched)
        .filter(
            "greatest(first_period, earliest) = period AND least(last_period, latest) = final_period"
        )
        .selectExpr(
            *_IDS,
            *by,
            *PROFILE_COLUMNS,
            *_MEASURES,
            *sums,
            f"({HAS_SESSION} AND has_profile) IS TRUE AS known",
            *(
                f"{predicate} AS {name}"
                for name, predicate in (PROFILE_FILTERS | ACTION_FILTERS).items()
            ),
        )
    )


def _clip_sessions_to_ranges(
    session_periods: DataFrame,
    tasks: TaskBatch,
    by: Sequence[str],
    sums: Collection[str],
) -> DataFrame:
    """Return one row per distinct overlap between a session and a task range, usually the whole session.

    A session spans its ``earliest`` to its ``latest`` period. An overlap, from ``period`` to ``final_period``, is the
    intersection of that span with a range. However long a session is, its window partition holds only one fixed-width
    row per period, and it has at most one overlap per task range.
    """
    session_keys = ["session_id", *by]
    covering_spans = (
        f"filter({tasks.spans}, span -> period BETWEEN span[0] AND span[1])"
    )
    clip_lambda = "span -> struct(greatest(span[0], earliest) AS earliest, least(span[1], latest) AS latest)"
    overlaps_expr = f"IF(earliest = latest, array(struct(earliest, latest)), array_distinct(transform({covering_spans}, {clip_lambda})))"
    bitmask_expr = _bit_or_array_expr(
        [
            f"met[{index}]"
            for index in range(math.ceil(len(tasks.action_lists) / _WORD_BITS))
        ]
    )
    return (
        session_periods.selectExpr(
            "*",
            f"min(period) {over(session_keys)} AS earliest",
            f"max(period) {over(session_keys)} AS latest",
        )
        .selectExpr(
            "* EXCEPT (period)", f"inline({overlaps_expr}) AS (period, final_period)"
        )
        .groupBy(*session_keys, "earliest", "latest", "period", "final_period")
        .agg(*named_columns(**PARTIAL_MERGE_AGGS, met=bitmask_expr), *totals(*sums))
    )


def select_cohort(
    filter_results: DataFrame,
    filters: tuple[str, ...] = FILTERS,
    profile_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the sessions of known users that pass ``filters`` (all six by default), including ``profile_cols``."""
    return filter_results.filter(" AND ".join(["known", *filters])).selectExpr(
        *_IDS, *profile_cols, *_MEASURES
    )


def compute_filter_attrition(filter_results: DataFrame, tasks: TaskBatch) -> DataFrame:
    """Count the sessions per task that pass the date range, the user join, each individual filter and all filters."""
    counts = filter_results.groupBy("task_id").agg(
        *named_columns(
            range_rows="sum(step_length)",
            range_sessions=f"count_if({HAS_SESSION})",
            known_sessions="count_if(known)",
            **{name: f"count_if(known AND {name})" for name in FILTERS},
            cohort_sessions=f"count_if({IS_MEMBER})",
        )
    )
    return tasks.for_every_task(counts)


def with_memberships(df: DataFrame, cohort: DataFrame, how: str = "inner") -> DataFrame:
    """Join per-session aggregates to the list of ``tasks`` whose cohort contains the session."""
    return df.join(
        cohort.groupBy("session_id").agg(*named_columns(tasks="collect_list(task_id)")),
        "session_id",
        how,
    )


def explode_by_task(df: DataFrame, tasks: TaskBatch) -> DataFrame:
    """Explode ``with_memberships`` output into one row per ``task_id`` whose range covers the row's ``period``."""
    return tasks.covering(
        df.selectExpr("* EXCEPT (tasks)", "explode(tasks) AS task_id")
    )


def get_session_rows(
    log: DataFrame, sessions: DataFrame, tasks: TaskBatch
) -> DataFrame:
    """Return the raw log rows for each of ``sessions`` within its task's range, with ``task_id`` prepended."""
    # Each row is shuffled at most once, regardless of how many tasks include its session.
    task_sessions = sessions.select("task_id", "session_id")
    joined = lookup_join(
        tasks.in_range(log.filter(HAS_SESSION)),
        task_sessions,
        ["session_id"],
        spread="action_time",
    )
    return tasks.covering(joined).selectExpr("task_id", *log.columns)
