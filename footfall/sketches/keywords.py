"""Heavy-hitter search keywords, computed without per-keyword counts for the long tail."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import named_columns, totals
from footfall.functions.kinds import IS_SEARCH
from footfall.sources.staging import stage


def find_heavy_hitter_keywords(
    actions: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Return the keywords that account for at least ``min_share`` of all searches, with their counts.

    Each input partition computes its top keywords with a bounded sketch. The partial counts are summed by keyword in
    a regular shuffle, so no single task merges them all, and they undercount a heavy hitter by less than half. A
    second pass counts only the resulting candidates (at most ``4 / min_share``) and groups all other searches together.
    """
    searches = actions.filter(IS_SEARCH).select("search_keyword")
    top_k = math.ceil(4 / min_share)
    sketch_aggs = named_columns(
        frequent=f"approx_top_k(search_keyword, {top_k}, {4 * top_k})",
        searches="count(*)",
    )
    partials = stage(
        searches.selectExpr("*", "spark_partition_id() AS part")
        .groupBy("part")
        .agg(*sketch_aggs)
    )
    min_count = (
        min_share / 2 * partials.selectExpr("coalesce(sum(searches), 0)").first()[0]
    )
    estimates = (
        partials.selectExpr("inline(frequent) AS (keyword, searches)")
        .groupBy("keyword")
        .agg(*totals("searches"))
    )
    candidates = F.broadcast(
        estimates.filter(F.col("searches") >= min_count).select("keyword")
    )
    return (
        searches.join(candidates, F.expr("search_keyword = keyword"), "left")
        .groupBy("keyword")
        .count()
        .agg(
            *named_columns(
                counted="collect_list(struct(keyword, count))",
                total_searches="sum(count)",
            )
        )
        .selectExpr("inline(counted) AS (keyword, searches_estimate)", "total_searches")
        .filter(
            f"keyword IS NOT NULL AND searches_estimate >= {min_share} * total_searches"
        )
    )
