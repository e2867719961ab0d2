"""Products that users keep coming back to without buying."""

from __future__ import annotations

from pyspark.sql import DataFrame

from footfall.functions.clock import epoch_to_timestamp
from footfall.functions.columns import named_columns
from footfall.functions.kinds import HAS_SESSION, HAS_USER
from footfall.operators.actions import timed
from footfall.operators.joins import lookup_join
from footfall.operators.ranking import rank_in_groups
from footfall.sources.sizing import bounded_tasks
from footfall.sources.staging import stage

_USER_PRODUCT_KEY = ["user_id", "product_id"]


def find_retargeting_candidates(
    actions: DataFrame, accounts: DataFrame, min_sessions: int = 2
) -> DataFrame:
    """For each of the ``accounts``, the products that it clicked in ``min_sessions`` sessions since last buying them.

    A longer log is dealt to more tasks, so each sorts and counts a bounded number of looks.
    """
    with bounded_tasks(actions):
        interests = _get_clicks_since_last_purchase(actions).filter(
            f"sessions >= {min_sessions:d}"
        )
        wanted = stage(
            lookup_join(
                interests,
                accounts,
                ["user_id"],
                "left_semi",
                keep=stage,
                spread="product_id",
            )
        )
        ranked = rank_in_groups(
            wanted,
            ["user_id"],
            ["sessions DESC", "last_look DESC", "product_id"],
            "product_rank",
        )
    return ranked.select(
        "user_id", "product_rank", "product_id", "sessions", "first_look", "last_look"
    )


def _get_clicks_since_last_purchase(actions: DataFrame) -> DataFrame:
    """Per user and product, the looks since one time: that of the last order or payment."""
    articles = "concat(coalesce(order_product_ids, array()), coalesce(pay_product_ids, array()))"
    bought = timed(
        actions.selectExpr(
            "user_id", "action_time", f"explode({articles}) AS product_id"
        ),
        HAS_USER,
    )
    last_bought = stage(
        bought.groupBy(*_USER_PRODUCT_KEY).agg(*named_columns(bought_at="max(moment)"))
    )

    looks = actions.filter(
        f"{HAS_USER} AND {HAS_SESSION} AND click_product_id IS NOT NULL"
    )
    looks = looks.selectExpr(
        "user_id", "click_product_id AS product_id", "session_id", "action_time"
    )
    return (
        lookup_join(
            timed(looks),
            last_bought,
            _USER_PRODUCT_KEY,
            "left",
            skew_like=looks,
            spread="session_id",
        )
        .filter("bought_at IS NULL OR moment > bought_at")
        .groupBy(*_USER_PRODUCT_KEY)
        .agg(
            *named_columns(
                sessions="count(DISTINCT session_id)",
                first_look=epoch_to_timestamp("min(moment)"),
                last_look=epoch_to_timestamp("max(moment)"),
            )
        )
    )
