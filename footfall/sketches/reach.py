"""Approximate distinct counts for category reach and audience overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame

from footfall.functions.clock import epoch_to_date, week_start
from footfall.functions.columns import named_columns, sort_columns
from footfall.functions.kinds import IS_CLICK
from footfall.operators.actions import timed
from footfall.operators.categories import CATEGORY_ORDER, TOP_LIMIT, count_categories
from footfall.operators.joins import lookup_join
from footfall.sources.staging import stage

# Sketches have 2^14 entries, for a standard error of 0.8%.
_PRECISION = 14


def daily_sketches(actions: DataFrame) -> DataFrame:
    """Compute click counts and HyperLogLog sketches of users and sessions (at most 16 KB each) per category and day."""
    return (
        timed(actions, IS_CLICK)
        .groupBy(
            *named_columns(category_id="click_category_id", day=epoch_to_date("moment"))
        )
        .agg(
            *named_columns(
                clicks="count(*)",
                users=f"hll_sketch_agg(user_id, {_PRECISION})",
                sessions=f"hll_sketch_agg(nullif(session_id, ''), {_PRECISION})",
            )
        )
    )


def estimate_reach_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate each category's daily, weekly and monthly reach using only the output of ``daily_sketches``."""
    periods = f"stack(3, 'day', day, 'week', {week_start('day')}, 'month', trunc(day, 'month'))"
    return (
        sketches.selectExpr("*", f"{periods} AS (grain, period_start)")
        .groupBy("category_id", "grain", "period_start")
        .agg(
            *named_columns(
                clicks="sum(clicks)",
                users_estimate="hll_sketch_estimate(hll_union_agg(users))",
                sessions_estimate="hll_sketch_estimate(hll_union_agg(sessions))",
            )
        )
    )


def estimate_audience_overlap(actions: DataFrame, limit: int = TOP_LIMIT) -> DataFrame:
    """Estimate the union and intersection of clicking users for each pair of top categories, using theta sketches."""
    ranking = count_categories(actions).orderBy(*sort_columns(CATEGORY_ORDER))
    top_categories = stage(ranking.limit(limit).select("category_id"), max_rows=limit)
    clicks = actions.selectExpr("click_category_id AS category_id", "user_id")
    # Union in the top categories with a null user_id, so a category with orders but no clicks gets an empty sketch.
    audiences = (
        lookup_join(clicks, top_categories, ["category_id"], "left_semi")
        .unionByName(top_categories, allowMissingColumns=True)
        .groupBy("category_id")
        .agg(*named_columns(users=f"theta_sketch_agg(user_id, {_PRECISION})"))
        .agg(*named_columns(audiences="collect_list(struct(category_id, users))"))
    )
    union = f"theta_sketch_estimate(theta_union(users_a, users_b, {_PRECISION}))"
    intersection = (
        f"least(theta_sketch_estimate(theta_intersection(users_a, users_b)), {union})"
    )
    return (
        audiences.selectExpr("inline(audiences) AS (category_a, users_a)", "audiences")
        .selectExpr(
            "category_a", "users_a", "inline(audiences) AS (category_b, users_b)"
        )
        .filter("category_a < category_b")
        .selectExpr(
            "category_a",
            "category_b",
            f"{union} AS either_estimate",
            f"{intersection} AS both_estimate",
        )
    )
