"""Search analytics: keyword statistics, query refinements and payment attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame

from footfall.functions.clock import DAY
from footfall.functions.columns import named_columns, totals
from footfall.functions.kinds import (
    DISTINCT_SESSIONS,
    HAS_SESSION,
    HAS_USER,
    IS_CLICK,
    IS_PAYMENT,
    IS_SEARCH,
)
from footfall.functions.parsing import clean_keyword
from footfall.operators.actions import timed
from footfall.operators.joins import lookup_join
from footfall.operators.sequences import with_latest_marker, with_previous_event
from footfall.sources.staging import checkpoint


def compute_keyword_stats(actions: DataFrame) -> DataFrame:
    """Return search, session and click counts and the top category per keyword, ignoring case and extra whitespace.

    Each click is attributed to the latest search in its session. Ties within a second go to the smallest keyword.
    """
    searches = actions.filter(IS_SEARCH).selectExpr(
        "*", f"{clean_keyword('search_keyword')} AS keyword"
    )
    search_counts = searches.groupBy("keyword").agg(
        *named_columns(searches="count(keyword)", sessions=DISTINCT_SESSIONS)
    )

    markers = (
        timed(searches, HAS_SESSION)
        .groupBy("session_id", "moment")
        .agg(*named_columns(keyword="min(keyword)"))
    )
    clicks = (
        timed(actions, HAS_SESSION, IS_CLICK)
        .groupBy("session_id", "moment", "click_category_id")
        .count()
    )
    attributed_clicks = (
        with_latest_marker(
            clicks.unionByName(markers, allowMissingColumns=True),
            ["session_id"],
            "keyword",
        )
        .filter(IS_CLICK)
        .groupBy("latest.keyword", "click_category_id")
        .agg(*named_columns(clicks="sum(count)"))
        .groupBy("keyword")
        .agg(
            *totals("clicks"),
            *named_columns(
                top_category_id="min(struct(-clicks, click_category_id)).click_category_id"
            ),
        )
    )
    return (
        search_counts.filter("searches > 0")
        .join(attributed_clicks, "keyword", "left")
        .fillna({"clicks": 0})
    )


def refinements(actions: DataFrame) -> DataFrame:
    """Count pairs of different keywords searched consecutively in a session with no click in between."""
    searches = (
        timed(actions, HAS_SESSION, IS_SEARCH)
        .select("session_id", "moment", "search_keyword")
        .distinct()
    )
    keyword_changes = with_previous_event(
        searches, ["session_id"], ["search_keyword"]
    ).filter("previous.search_keyword <> search_keyword")
    clicks = (
        timed(actions, HAS_SESSION, IS_CLICK)
        .selectExpr("session_id", "moment", "true AS clicked")
        .distinct()
    )
    pairs = checkpoint(
        with_latest_marker(
            keyword_changes.unionByName(clicks, allowMissingColumns=True),
            ["session_id"],
            "clicked",
        )
        .filter(
            "previous IS NOT NULL AND (latest IS NULL OR latest.moment < previous.moment)"
        )
        .groupBy(
            *named_columns(
                from_keyword="previous.search_keyword", to_keyword="search_keyword"
            )
        )
        .agg(
            *named_columns(
                refinements="count(*)", sessions="count(DISTINCT session_id)"
            )
        )
    )
    keyword_totals = pairs.groupBy("from_keyword").agg(
        *named_columns(abandoned="sum(refinements)")
    )
    pairs_with_totals = lookup_join(pairs, keyword_totals, ["from_keyword"])
    return pairs_with_totals.selectExpr(
        *pairs.columns, "refinements / abandoned AS share"
    )


def attribute_payments_to_keywords(
    actions: DataFrame, lookback_seconds: int = DAY
) -> DataFrame:
    """Aggregate payments by the user's last search keyword within ``lookback_seconds``, or ``''`` if there is none."""
    markers = (
        timed(actions, HAS_USER, IS_SEARCH)
        .groupBy("user_id", "moment")
        .agg(*named_columns(keyword="min(search_keyword)"))
    )
    payments = (
        timed(actions, HAS_USER, IS_PAYMENT)
        .groupBy("user_id", "moment")
        .agg(
            *named_columns(
                payments="count(*)",
                paid_articles="sum(size(coalesce(pay_product_ids, array())))",
            )
        )
    )
    return (
        with_latest_marker(
            payments.unionByName(markers, allowMissingColumns=True),
            ["user_id"],
            "keyword",
        )
        .filter("payments IS NOT NULL")
        .groupBy(
            *named_columns(
                keyword=f"IF(moment - latest.moment <= {lookback_seconds}, latest.keyword, '')"
            )
        )
        .agg(
            *named_columns(
                payments="sum(payments)",
                users="count(DISTINCT user_id)",
                paid_articles="sum(paid_articles)",
            )
        )
    )
