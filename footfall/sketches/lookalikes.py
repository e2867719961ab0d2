"""Approximate nearest-neighbour search for users who click similar categories, at a fixed cost per user.

Sorting by a few MinHash values places similar users close together, and identical ones closest. Each user is compared
with their neighbours in many sort orders (Charikar, "Similarity estimation techniques from rounding algorithms", 2002).
There are no false positives and recall is about 99%, though the best matches are not always among those found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from footfall.functions.columns import prevent_pushdown, named_columns
from footfall.functions.kinds import HAS_USER, IS_CLICK
from footfall.operators.joins import lookup_join, get_shuffle_partitions
from footfall.operators.ranking import rank_all, top_rows
from footfall.sources.sizing import bounded_tasks
from footfall.sources.staging import checkpoint, stage

# Sort orders used in each pass. Users with enough matches after one pass are not queried in the next.
PASSES = (range(8), range(8, 40))
NEIGHBOURS_EACH_WAY = 8

_SORT_HASHES = 4
_SIGNATURE = tuple(f"bits_{word}" for word in range(8))


def find_lookalikes(
    actions: DataFrame, threshold: float = 0.25, limit: int = 5, min_categories: int = 3
) -> DataFrame:
    """Return up to ``limit`` matches per user, with a category Jaccard ``similarity`` of at least ``threshold``."""
    with bounded_tasks(actions):
        users = stage(
            build_category_sets(actions).filter(f"length >= {min_categories}")
        )
        ranked = users.limit(0).selectExpr(
            "user_id", "user_id AS other_user_id", "0D AS similarity", "0 AS match_rank"
        )
        for orders in PASSES:
            completed = ranked.filter(f"match_rank = {limit}").selectExpr(
                "user_id", "false AS seeks"
            )
            candidates = pair_sorted_neighbours(
                users.join(completed, "user_id", "left").fillna({"seeks": True}), orders
            )
            matches = _matches(
                candidates.filter(_signature_prefilter(threshold)), users, threshold
            )
            combined = matches.unionByName(ranked.drop("match_rank")).distinct()
            ranked = stage(
                top_rows(
                    combined,
                    ["user_id"],
                    ["similarity DESC", "other_user_id"],
                    limit,
                    "match_rank",
                )
            )
    return ranked.select("user_id", "other_user_id", "match_rank", "similarity")


def build_category_sets(actions: DataFrame) -> DataFrame:
    """Return each user's categories as indices in ``items``, with a bitmap signature that sets one bit per item."""
    clicked = checkpoint(
        actions.filter(f"{HAS_USER} AND {IS_CLICK}")
        .select("user_id", "click_category_id")
        .distinct()
    )
    category_index = rank_all(
        clicked.select("click_category_id").distinct(), ["click_category_id"], "item"
    )
    signature = {
        name: f"bit_or(IF(item div 64 % {len(_SIGNATURE)} = {word}, shiftleft(1L, item % 64), 0))"
        for word, name in enumerate(_SIGNATURE)
    }
    per_user = lookup_join(
        clicked, stage(category_index), ["click_category_id"]
    ).groupBy("user_id")
    return per_user.agg(
        *named_columns(
            items="sort_array(collect_list(item))", length="count(*)", **signature
        )
    )


def pair_sorted_neighbours(users: DataFrame, orders: range) -> DataFrame:
    """Pair each user flagged ``seeks`` with their neighbours in each sort order. Each join key has at most 24 rows."""
    minhashes = {
        f"hash_{seed}": f"array_min(transform(items, item -> hash(ordering, {seed}, item)))"
        for seed in range(_SORT_HASHES)
    }
    user_columns = ("user_id", "length", *_SIGNATURE, "seeks")
    # User rows are small but compute-heavy, so spread them over all shuffle partitions regardless of table size.
    hashed = (
        users.repartition(get_shuffle_partitions(users), "user_id")
        .selectExpr("*", f"explode(sequence({orders[0]}, {orders[-1]})) AS ordering")
        .select(
            *user_columns,
            "ordering",
            *named_columns(**minhashes, lot="xxhash64(ordering, user_id)"),
        )
    )
    ranked = rank_all(
        stage(hashed), ["ordering", *minhashes, "lot"], "place", "BIGINT"
    ).select(*user_columns, "place")
    block = f"place div {NEIGHBOURS_EACH_WAY}"
    query_users = ranked.filter("seeks").selectExpr(
        "*", f"explode(sequence({block} - 1, {block} + 1)) AS block"
    )
    neighbours = ranked.selectExpr(
        *(f"{name} AS other_{name}" for name in ranked.columns), f"{block} AS block"
    )
    # Force a sort-merge join: the staged data is far smaller on disk than in memory, so it must not be auto-broadcast.
    pairs = query_users.join(neighbours.hint("merge"), "block")
    return pairs.filter(f"abs(place - other_place) BETWEEN 1 AND {NEIGHBOURS_EACH_WAY}")


def _signature_prefilter(threshold: float) -> str:
    """Build a cheap predicate that prunes candidate pairs without false negatives.

    The Hamming distance between two signatures is a lower bound on the size of their sets' symmetric difference.
    """
    hamming_distance = " + ".join(
        f"bit_count({name} ^ other_{name})" for name in _SIGNATURE
    )
    max_distance = (
        f"{(1 - threshold) / (1 + threshold)}D * (length + other_length) + 1e-9"
    )
    return f"{hamming_distance} <= {max_distance} AND user_id <> other_user_id"


def _matches(candidates: DataFrame, users: DataFrame, threshold: float) -> DataFrame:
    """Filter candidate pairs by exact Jaccard similarity. Only this step joins the full category sets to the pairs."""
    pairs = candidates.select("user_id", "other_user_id").distinct()
    sets = users.select("user_id", "items", "length")
    pairs = pairs.join(
        sets.toDF(*(f"other_{name}" for name in sets.columns)), "other_user_id"
    ).join(sets, "user_id")
    overlaps = pairs.selectExpr(
        "*",
        f"{prevent_pushdown('size(array_intersect(items, other_items))')} AS shared",
    )
    similarity = "shared / (length + other_length - shared) AS similarity"
    return overlaps.selectExpr("user_id", "other_user_id", similarity).filter(
        f"similarity >= {threshold}D"
    )
