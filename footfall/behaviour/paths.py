"""Session path analysis: purchase funnel, page transitions, and entry and exit pages."""

from __future__ import annotations

from pyspark.sql import DataFrame

from footfall.functions.clock import epoch_to_date, floor_to
from footfall.functions.columns import named_columns
from footfall.functions.kinds import (
    HAS_SESSION,
    IS_CLICK,
    IS_ORDER,
    IS_PAYMENT,
    IS_SEARCH,
)
from footfall.operators.actions import timed
from footfall.operators.sequences import SLICE_SECONDS, with_previous_event
from footfall.operators.sessions import aggregate_sessions
from footfall.sources.staging import checkpoint

FUNNEL_STAGES = {
    "searched": IS_SEARCH,
    "clicked": IS_CLICK,
    "ordered": IS_ORDER,
    "paid": IS_PAYMENT,
}

_HAS_PAGE = "page_id IS NOT NULL"


def compute_daily_funnel(actions: DataFrame) -> DataFrame:
    """Count sessions reaching each of ``FUNNEL_STAGES`` in order, by start date. Tied timestamps count as in order.

    Each time slice of a session is reduced to a state transition table, mapping the stages completed before the slice
    to those completed after it. Composing the tables gives the funnel depth without sorting all of a session's rows
    in a single task.
    """
    num_stages = len(FUNNEL_STAGES)
    # Encode the timestamp and stage as one sort key, so events in the same second sort in funnel order.
    predicates = enumerate(FUNNEL_STAGES.values())
    step_exprs = ", ".join(
        f"collect_set(IF({predicate}, moment * {num_stages} + {index}, NULL))"
        for index, predicate in predicates
    )
    merge_expr = (
        f"(passed, step) -> IF(pmod(step, {num_stages}) = passed, passed + 1, passed)"
    )
    transition_exprs = ", ".join(
        f"aggregate(steps, {state}, {merge_expr})" for state in range(num_stages)
    )
    transition_tables = (
        timed(actions, HAS_SESSION)
        .groupBy("session_id", *named_columns(slice=floor_to("moment", SLICE_SECONDS)))
        .agg(
            *named_columns(
                opens="min(moment)", steps=f"sort_array(concat({step_exprs}))"
            )
        )
        .selectExpr(
            "session_id", "opens", f"array({transition_exprs}, {num_stages}) AS after"
        )
    )
    depth = "aggregate(sort_array(collect_list(struct(opens, after))), 0, (passed, slice) -> slice.after[passed])"
    stage_counts = {
        stage: f"count_if(depth > {index})" for index, stage in enumerate(FUNNEL_STAGES)
    }
    return (
        transition_tables.groupBy("session_id")
        .agg(*named_columns(start_day=epoch_to_date("min(opens)"), depth=depth))
        .groupBy("start_day")
        .agg(*named_columns(sessions="count(*)", **stage_counts))
    )


def compute_page_transitions(actions: DataFrame) -> DataFrame:
    """Compute the count, conversion rate and average duration of each page-to-page transition within sessions."""
    views = (
        timed(actions, HAS_SESSION, _HAS_PAGE)
        .groupBy("session_id", "moment", "page_id")
        .count()
    )
    # Duplicate views were grouped: the first is a transition from the previous page, the rest are self-transitions.
    unpivot_expr = "stack(2, previous.page_id, 1L, moment - previous.moment, page_id, count - 1, 0L)"
    transitions = with_previous_event(views, ["session_id"], ["page_id"]).selectExpr(
        "page_id AS to_page", f"{unpivot_expr} AS (from_page, moves, seconds)"
    )
    transition_stats = checkpoint(
        transitions.filter("moves > 0")
        .groupBy("from_page", "to_page")
        .agg(
            *named_columns(moves="sum(moves)", avg_seconds="sum(seconds) / sum(moves)")
        )
    )
    # Each view is exactly one inbound transition; a session's first view has a null from_page.
    page_views = transition_stats.groupBy(*named_columns(from_page="to_page")).agg(
        *named_columns(views="sum(moves)")
    )
    return transition_stats.join(page_views, "from_page").selectExpr(
        "from_page", "to_page", "moves", "moves / views AS conversion", "avg_seconds"
    )


def compute_entry_exit_stats(actions: DataFrame) -> DataFrame:
    """Count views, landings, exits, bounces and landings that lead to a payment, per page."""
    page_view = f"IF({_HAS_PAGE} AND action_time IS NOT NULL, struct(action_time, page_id), NULL)"
    sessions = aggregate_sessions(
        actions.selectExpr("*", f"{page_view} AS step"),
        landing="min(step).page_id",
        exit="max(step).page_id",
        bounces="count(step) = 1",
        pays=f"bool_or({IS_PAYMENT})",
    )
    entry_exit_pages = sessions.filter("landing IS NOT NULL").selectExpr(
        "stack(2, 'landing', landing, 'exit', exit) AS (role, page_id)",
        "bounces",
        "pays",
    )
    views = timed(actions, HAS_SESSION, _HAS_PAGE).selectExpr(
        "'view' AS role", "page_id"
    )
    return (
        entry_exit_pages.unionByName(views, allowMissingColumns=True)
        .groupBy("page_id")
        .agg(
            *named_columns(
                views="count_if(role = 'view')",
                landings="count_if(role = 'landing')",
                exits="count_if(role = 'exit')",
                bounces="count_if(role = 'landing' AND bounces)",
                paying_landings="count_if(role = 'landing' AND pays)",
            )
        )
        .selectExpr("*", "try_divide(bounces, landings) AS bounce_rate")
    )
