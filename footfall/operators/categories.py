"""Count and rank categories and the sessions that click them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from footfall.functions.columns import named_columns
from footfall.functions.kinds import HAS_SESSION, IS_CLICK
from footfall.operators.ranking import top_rows

TOP_LIMIT = 10

CATEGORY_COUNTS = {
    "click_count": "count_if(kind = 'click')",
    "order_count": "count_if(kind = 'order')",
    "pay_count": "count_if(kind = 'pay')",
}
BY_POPULARITY = tuple(f"{name} DESC" for name in CATEGORY_COUNTS)
CATEGORY_ORDER = (*BY_POPULARITY, "category_id")


def explode_category_events(
    actions: DataFrame, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per clicked, ordered or paid category in each action: ``keep_cols``, ``kind``, ``category_id``.

    Duplicate list entries each produce a row. All three event types are extracted in a single pass.
    """
    return explode_category_events_outer(actions, keep_cols).filter(
        "category_id IS NOT NULL"
    )


def explode_category_events_outer(
    actions: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Like ``explode_category_events``, but also emit a null-category row per non-click so no action is dropped."""
    ordered_ids = "coalesce(order_category_ids, array())"
    paid_ids = "coalesce(pay_category_ids, array())"
    exploded = actions.selectExpr(
        *keep_cols,
        f"size({ordered_ids}) AS ordered",
        f"posexplode(concat(array(click_category_id), {ordered_ids}, {paid_ids})) AS (place, category_id)",
    )
    kind_expr = "CASE WHEN place = 0 THEN 'click' WHEN place <= ordered THEN 'order' ELSE 'pay' END"
    return exploded.selectExpr(*keep_cols, f"{kind_expr} AS kind", "category_id")


def count_categories(actions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count clicks, ordered items and paid items per group and category in a single aggregation."""
    return (
        explode_category_events(actions, by)
        .groupBy(*by, "category_id")
        .agg(*named_columns(**CATEGORY_COUNTS))
    )


def select_top_categories(
    counts: DataFrame, by: Sequence[str], limit: int = TOP_LIMIT, *extra_cols: str
) -> DataFrame:
    """Return each group's top categories by clicks, then orders, then payments, breaking ties by lowest id."""
    ranked = top_rows(counts, by, CATEGORY_ORDER, limit, "category_rank")
    return ranked.selectExpr(
        *by, "category_rank", "category_id", *CATEGORY_COUNTS, *extra_cols
    )


def count_session_clicks(actions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count clicks per group, category and session."""
    return (
        actions.filter(f"{IS_CLICK} AND {HAS_SESSION}")
        .groupBy(*by, *named_columns(category_id="click_category_id"), "session_id")
        .agg(*named_columns(click_count="count(*)"))
    )


def best_sessions(
    session_clicks: DataFrame, by: Sequence[str] = (), limit: int = TOP_LIMIT
) -> DataFrame:
    """Return the top sessions by clicks for each group and category, breaking ties by lowest session id."""
    ranked = top_rows(
        session_clicks,
        [*by, "category_id"],
        ["click_count DESC", "session_id"],
        limit,
        "session_rank",
    )
    return ranked.selectExpr(
        *by, "category_id", "session_rank", "session_id", "click_count"
    )
