"""Category and product popularity rankings and conversion rates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from footfall.functions.clock import DAY, epoch_to_date
from footfall.functions.columns import named_columns
from footfall.functions.kinds import HAS_SESSION
from footfall.operators import categories
from footfall.operators.actions import timed
from footfall.operators.categories import (
    BY_POPULARITY,
    CATEGORY_COUNTS,
    CATEGORY_ORDER,
    TOP_LIMIT,
)
from footfall.operators.joins import lookup_join
from footfall.operators.ranking import rank_all, rank_in_groups, top_rows
from footfall.operators.sessions import aggregate_sessions
from footfall.sources.staging import stage


def shop_ranking(actions: DataFrame) -> DataFrame:
    """Rank all categories by clicks, then orders, then payments."""
    ranked = rank_all(
        categories.count_categories(actions), CATEGORY_ORDER, "category_rank"
    )
    return ranked.select("category_id", "category_rank", *CATEGORY_COUNTS)


def get_top_sessions_by_category(
    actions: DataFrame, limit: int = TOP_LIMIT
) -> DataFrame:
    """Return each category's top sessions by click count, with their share of the category's clicks."""
    clicks = categories.count_session_clicks(actions)
    totals = clicks.groupBy("category_id").agg(
        *named_columns(category_sessions="count(*)", clicks="sum(click_count)")
    )
    top_sessions = categories.best_sessions(clicks, limit=limit)
    return top_sessions.join(totals, "category_id").selectExpr(
        *top_sessions.columns,
        "category_sessions",
        "click_count / clicks AS click_share",
    )


def find_bot_sessions(actions: DataFrame, min_actions: int = 61) -> DataFrame:
    """Return bot sessions and the detection ``rule`` they match.

    A bot session has at least ``min_actions`` actions and averages under two seconds per action or lasts over a day.
    """
    rule = f"""concat_ws(',', IF(visit_length < 2 * step_length, 'too_fast', NULL),
                              IF(visit_length > {DAY}, 'too_long', NULL))"""
    candidates = aggregate_sessions(actions).filter(f"step_length >= {min_actions}")
    return candidates.selectExpr(
        "session_id", "step_length", "visit_length", f"{rule} AS rule"
    ).filter("rule <> ''")


def rank_categories_excluding_bots(
    actions: DataFrame, bot_sessions: DataFrame
) -> DataFrame:
    """Return each category's counts and rank excluding ``bot_sessions``, along with its unfiltered rank."""
    bot_flags = bot_sessions.selectExpr("session_id", "true AS is_robot")
    flagged = lookup_join(
        actions, bot_flags, ["session_id"], "left", spread="click_category_id"
    )
    counts = (
        categories.explode_category_events(flagged, ["is_robot"])
        .groupBy("category_id")
        .agg(
            *named_columns(
                **{
                    name: f"{expr} FILTER (WHERE is_robot IS NULL)"
                    for name, expr in CATEGORY_COUNTS.items()
                }
            ),
            *named_columns(
                **{f"raw_{name}": expr for name, expr in CATEGORY_COUNTS.items()}
            ),
        )
    )
    raw_ranked = rank_all(
        counts,
        [*(f"raw_{sort_key}" for sort_key in BY_POPULARITY), "category_id"],
        "raw_rank",
    )
    return rank_all(raw_ranked, CATEGORY_ORDER, "clean_rank").selectExpr(
        "category_id",
        "clean_rank",
        "raw_rank",
        *CATEGORY_COUNTS,
        "raw_click_count - click_count AS robot_clicks",
    )


def get_top_categories_by_city(
    actions: DataFrame, users: DataFrame, limit: int = TOP_LIMIT
) -> DataFrame:
    """Return the top categories per city, attributing all actions in a session to its user's city."""
    user_cities = users.filter("city <> ''").select("user_id", "city")
    session_cities = lookup_join(
        aggregate_sessions(actions), user_cities, ["user_id"], skew_like=actions
    ).select("session_id", "city")
    with_city = lookup_join(
        actions, stage(session_cities), ["session_id"], spread="click_category_id"
    )
    counts = categories.count_categories(with_city, ["city"])
    return categories.select_top_categories(counts, ["city"], limit)


def compute_daily_rank_changes(actions: DataFrame, limit: int = TOP_LIMIT) -> DataFrame:
    """Return each day's top categories, with their previous-day overall rank and day-over-day change in clicks."""
    dated = timed(actions).selectExpr("*", f"{epoch_to_date('moment')} AS action_day")
    counts = categories.count_categories(dated, ["action_day"])
    ranked = rank_in_groups(counts, ["action_day"], CATEGORY_ORDER, "category_rank")
    previous_day = ranked.selectExpr(
        "date_add(action_day, 1) AS action_day",
        "category_id",
        "category_rank AS previous_rank",
        "click_count AS previous_clicks",
    )
    return (
        ranked.filter(f"category_rank <= {limit}")
        .join(previous_day, ["action_day", "category_id"], "left")
        .selectExpr(
            "action_day",
            "category_rank",
            "category_id",
            *CATEGORY_COUNTS,
            "previous_rank",
            "click_count - coalesce(previous_clicks, 0) AS click_change",
        )
    )


def get_top_products_by_category(
    actions: DataFrame, limit: int = TOP_LIMIT
) -> DataFrame:
    """Return each category's top products, ranked by clicks, then orders, then payments.

    Orders and payments whose category and product arrays differ in length cannot be attributed and are excluded.
    """
    unpivot_expr = """inline(array(
        struct('click' AS kind, array(click_category_id) AS categories, array(click_product_id) AS products),
        struct('order' AS kind, order_category_ids AS categories, order_product_ids AS products),
        struct('pay' AS kind, pay_category_ids AS categories, pay_product_ids AS products)))"""
    counts = (
        actions.selectExpr(unpivot_expr)
        .filter("size(categories) = size(products)")
        .selectExpr(
            "kind",
            "inline(arrays_zip(categories, products)) AS (category_id, product_id)",
        )
        .filter("category_id IS NOT NULL AND product_id IS NOT NULL")
        .groupBy("category_id", "product_id")
        .agg(*named_columns(**CATEGORY_COUNTS))
    )
    top_products = top_rows(
        counts, ["category_id"], [*BY_POPULARITY, "product_id"], limit, "product_rank"
    )
    return top_products.select(
        "category_id", "product_rank", "product_id", *CATEGORY_COUNTS
    )


def compute_category_conversion(actions: DataFrame) -> DataFrame:
    """Compute session-level click-to-order and order-to-payment conversion rates per category."""
    return (
        categories.count_categories(actions.filter(HAS_SESSION), ["session_id"])
        .groupBy("category_id")
        .agg(
            *named_columns(
                click_sessions="count_if(click_count > 0)",
                order_sessions="count_if(click_count > 0 AND order_count > 0)",
                pay_sessions="count_if(click_count > 0 AND order_count > 0 AND pay_count > 0)",
                direct_order_sessions="count_if(click_count = 0 AND order_count > 0)",
            )
        )
        .selectExpr(
            "*",
            "try_divide(order_sessions, click_sessions) AS order_rate",
            "try_divide(pay_sessions, order_sessions) AS pay_rate",
        )
    )
