"""Recommend products that a user has not clicked yet.

The next click is modelled in two steps: choose a category by blending the user's affinity with global popularity, then
choose a product by its popularity within that category. The model is a table with one row per product, so it never has
to fit in memory, and a user's top products can be found without scoring the full catalogue.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from footfall.functions.clock import day_start_seconds
from footfall.functions.columns import named_columns
from footfall.functions.kinds import HAS_USER
from footfall.models.store import ModelStore
from footfall.operators.actions import timed
from footfall.operators.joins import lookup_join
from footfall.operators.ranking import rank_all, rank_in_groups, top_rows
from footfall.sources.staging import checkpoint, stage

# Weight of the global popularity prior, as an equivalent number of products clicked by the user.
_POPULARITY_WEIGHT = 40


def recommend_products(
    actions: DataFrame, cutoff: date, store: ModelStore, limit: int = 10
) -> DataFrame:
    """Save and return the top ``limit`` unseen products for each user with clicks before ``cutoff``.

    Later clicks are used only to record the hit rates of the model and a popularity baseline.
    """
    clicks = stage(
        timed(actions, HAS_USER, "click_product_id IS NOT NULL")
        .selectExpr(
            "user_id",
            "click_product_id AS product_id",
            "click_category_id",
            f"moment < {day_start_seconds(cutoff)} AS is_past",
        )
        .distinct()
    )
    train_df = clicks.filter("is_past")
    catalogue = store.model_table(lambda: learn_catalogue(train_df))
    seen = checkpoint(train_df.select("user_id", "product_id").distinct())

    popular = _popular_candidates(catalogue, seen, limit)
    candidates = popular.unionByName(_category_candidates(catalogue, seen, limit))
    recommendations = store.table(
        "recommendations", _top_unseen_products(candidates, seen, limit)
    )
    holdout = lookup_join(
        clicks.filter("NOT is_past"),
        seen.select("user_id").distinct(),
        ["user_id"],
        "left_semi",
    )
    store.record(
        **_hit_rates(
            recommendations, _top_unseen_products(popular, seen, limit), holdout
        )
    )
    return recommendations


def learn_catalogue(clicks: DataFrame) -> DataFrame:
    """Return each product's most frequent category (``shelf``), popularity rank and share.

    Rank and share are based on distinct users, and are computed both within the category and overall.
    """
    category_expr = "coalesce(CAST(mode(click_category_id, true) AS STRING), 'none')"
    products = clicks.groupBy("product_id").agg(
        *named_columns(shelf=category_expr, users="count(DISTINCT user_id)")
    )
    order = ["users DESC", "product_id"]
    ranked = rank_all(products, order, "place")
    global_total = ranked.selectExpr("coalesce(sum(users), 1)").first()[0]
    category_totals = ranked.groupBy("shelf").agg(
        *named_columns(shelf_users="sum(users)")
    )
    return lookup_join(
        rank_in_groups(ranked, ["shelf"], order, "shelf_place"),
        category_totals,
        ["shelf"],
    ).selectExpr(
        "product_id",
        "place",
        f"users / {global_total} AS share",
        "shelf",
        "shelf_place",
        "users / shelf_users AS shelf_share",
    )


def _popular_candidates(catalogue: DataFrame, seen: DataFrame, limit: int) -> DataFrame:
    """Return enough of the most popular products per user to leave ``limit`` after removing seen products."""
    seen_counts = seen.groupBy("user_id").count()
    ranks = seen_counts.selectExpr(
        "user_id", f"explode(sequence(1, int(count) + {limit})) AS place"
    )
    return lookup_join(ranks, catalogue, ["place"]).selectExpr(
        "user_id", "product_id", f"{_POPULARITY_WEIGHT} * share AS score"
    )


def _category_candidates(
    catalogue: DataFrame, seen: DataFrame, limit: int
) -> DataFrame:
    """Return enough top products per user and clicked category to leave ``limit`` after removing seen products.

    Scores decrease with rank within a category, so truncation never drops a higher-scoring product.
    """
    affinities = (
        lookup_join(seen, catalogue, ["product_id"]).groupBy("user_id", "shelf").count()
    )
    ranks = affinities.selectExpr(
        "*", f"explode(sequence(1, int(count) + {limit})) AS shelf_place"
    )
    return lookup_join(ranks, catalogue, ["shelf", "shelf_place"]).selectExpr(
        "user_id",
        "product_id",
        f"count * shelf_share + {_POPULARITY_WEIGHT} * share AS score",
    )


def _top_unseen_products(
    candidates: DataFrame, seen: DataFrame, limit: int
) -> DataFrame:
    unseen = (
        candidates.unionByName(seen, allowMissingColumns=True)
        .groupBy("user_id", "product_id")
        .agg(*named_columns(score="max(score)", is_seen="bool_or(score IS NULL)"))
        .filter("NOT is_seen")
    )
    top_products = top_rows(
        unseen, ["user_id"], ["score DESC", "product_id"], limit, "product_rank"
    )
    return top_products.select("user_id", "product_rank", "product_id", "score")


def _hit_rates(
    recommendations: DataFrame, baseline: DataFrame, holdout: DataFrame
) -> dict[str, float | None]:
    """Return the fraction of ``holdout`` users who clicked a recommended product, for the model and the baseline."""
    combined = recommendations.selectExpr("user_id", "product_id", "'model' AS list")
    combined = combined.union(baseline.selectExpr("user_id", "product_id", "'popular'"))
    combined = combined.union(holdout.selectExpr("user_id", "product_id", "'later'"))
    flags = {
        name: f"bool_or(list = '{name}')" for name in ("model", "popular", "later")
    }
    user_hits = (
        combined.groupBy("user_id", "product_id")
        .agg(*named_columns(**flags))
        .groupBy("user_id")
        .agg(
            *named_columns(
                returns="bool_or(later)",
                hit="bool_or(model AND later)",
                popular_hit="bool_or(popular AND later)",
            )
        )
    )
    metrics = named_columns(
        users="count(*)",
        hit_rate="avg(int(hit))",
        popularity_hit_rate="avg(int(popular_hit))",
    )
    return user_hits.filter("returns").agg(*metrics).first().asDict()
