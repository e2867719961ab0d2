"""Market basket analysis: co-occurrence, frequent itemsets and sequential patterns in clicks and orders."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from footfall.functions.columns import named_columns
from footfall.functions.kinds import HAS_SESSION, IS_CLICK, IS_ORDER
from footfall.functions.parsing import join_array
from footfall.operators.actions import timed
from footfall.operators.pairs import top_cooccurring_items, count_pairs
from footfall.operators.patterns import find_frequent_subsequences
from footfall.sources.staging import checkpoint


def compute_category_affinity(actions: DataFrame, min_sessions: int = 5) -> DataFrame:
    """Compute lift and Jaccard index for category pairs clicked together in at least ``min_sessions`` sessions."""
    baskets = _build_session_baskets(
        actions.filter(IS_CLICK).selectExpr("session_id", "click_category_id AS item")
    )
    num_sessions = baskets.count()
    item_counts = _count_baskets_per_item(baskets)
    return (
        count_pairs(baskets, min_sessions)
        .toDF("category_a", "category_b", "both_sessions")
        .join(item_counts.toDF("category_a", "sessions_a"), "category_a")
        .join(item_counts.toDF("category_b", "sessions_b"), "category_b")
        .selectExpr(
            "category_a",
            "category_b",
            "both_sessions",
            "sessions_a",
            "sessions_b",
            f"both_sessions / sessions_a * {num_sessions} / sessions_b AS lift",
            "both_sessions / (sessions_a + sessions_b - both_sessions) AS jaccard",
        )
    )


def find_co_ordered_products(actions: DataFrame, limit: int = 5) -> DataFrame:
    """Return each product's top co-ordered products; ``confidence`` is the fraction of its orders containing both."""
    orders = actions.selectExpr(
        "array_distinct(order_product_ids) AS items", "1L AS weight"
    )
    baskets = checkpoint(orders.filter("items IS NOT NULL"))
    return (
        top_cooccurring_items(baskets, limit)
        .join(_count_baskets_per_item(baskets), "item")
        .selectExpr(
            "item AS product_id",
            "pair_rank",
            "other AS other_product_id",
            "together",
            "together / holders AS confidence",
        )
    )


def find_frequent_itemsets(
    actions: DataFrame, support_divisor: int = 500, min_count: int = 2
) -> DataFrame:
    """Find sets of two or three categories that are frequently ordered in the same session.

    An itemset must occur in at least ``min_count`` sessions and ``1 / support_divisor`` of the sessions with orders.
    """
    baskets = _build_session_baskets(
        actions.filter(IS_ORDER).selectExpr(
            "session_id", "explode(order_category_ids) AS item"
        )
    )
    num_baskets = max(baskets.count(), 1)
    # Baskets are sorted, so mining subsequences is equivalent to mining subsets.
    itemsets = find_frequent_subsequences(
        baskets, max(min_count, math.ceil(num_baskets / support_divisor))
    )
    return (
        itemsets.selectExpr("*", "explode(pattern) AS item")
        .join(_count_baskets_per_item(baskets), "item")
        .groupBy("pattern", "lists")
        .agg(*named_columns(by_chance=f"exp(sum(ln(holders / {num_baskets})))"))
        .selectExpr(
            f"{join_array('pattern')} AS category_ids",
            "size(pattern) AS set_size",
            "lists AS baskets",
            f"lists / {num_baskets} AS support",
            f"lists / {num_baskets} / by_chance AS lift",
        )
    )


def find_frequent_sequences(
    actions: DataFrame, support_divisor: int = 1000, min_count: int = 3
) -> DataFrame:
    """Find frequent subsequences of two or three categories in session click paths.

    A click path lists a session's distinct categories, ordered by first click. A subsequence must occur in at least
    ``min_count`` paths and ``1 / support_divisor`` of all paths.
    """
    click_paths = checkpoint(
        timed(actions, HAS_SESSION, IS_CLICK)
        .groupBy("session_id", *named_columns(item="click_category_id"))
        .agg(*named_columns(first_click="min(moment)"))
        .groupBy("session_id")
        .agg(
            *named_columns(
                items="sort_array(collect_list(struct(first_click, item))).item"
            )
        )
        .select("items")
    )
    num_sessions = max(click_paths.count(), 1)
    return find_frequent_subsequences(
        click_paths, max(min_count, math.ceil(num_sessions / support_divisor))
    ).selectExpr(
        f"{join_array('pattern', '>')} AS category_path",
        "size(pattern) AS path_length",
        "lists AS sessions",
        f"lists / {num_sessions} AS support",
    )


def _build_session_baskets(categories: DataFrame) -> DataFrame:
    """Collect each session's distinct categories in ascending order. Basket size is bounded by the category count."""
    per_session = categories.filter(HAS_SESSION).groupBy("session_id")
    return checkpoint(
        per_session.agg(
            *named_columns(items="sort_array(collect_set(item))", weight="1L")
        ).drop("session_id")
    )


def _count_baskets_per_item(baskets: DataFrame) -> DataFrame:
    return (
        baskets.selectExpr("explode(items) AS item")
        .groupBy("item")
        .agg(*named_columns(holders="count(*)"))
    )
