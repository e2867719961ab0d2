"""The graph of product-to-product click transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from footfall.functions.columns import named_columns, totals
from footfall.functions.kinds import HAS_SESSION
from footfall.operators.actions import timed
from footfall.operators.sequences import with_previous_event


def get_product_clicks(actions: DataFrame) -> DataFrame:
    """Return ``session_id``, ``moment`` and ``product_id`` for product clicks with a session and a timestamp."""
    clicks = timed(actions, HAS_SESSION, "click_product_id IS NOT NULL")
    return clicks.selectExpr("session_id", "moment", "click_product_id AS product_id")


def count_product_transitions(actions: DataFrame) -> DataFrame:
    """Count how often (``weight``) a click on ``target`` directly follows a click on a different product, ``source``.

    The first click of a session has a null source, so every clicked product occurs as a target.
    """
    return (
        with_previous_event(
            get_product_clicks(actions).distinct(), ["session_id"], ["product_id"]
        )
        .filter("previous.product_id IS DISTINCT FROM product_id")
        .groupBy(*named_columns(source="previous.product_id", target="product_id"))
        .agg(*named_columns(weight="count(*)"))
    )


def to_undirected_edges(transitions: DataFrame) -> DataFrame:
    """Convert transitions to undirected edges with summed weights. Each edge appears once in each direction."""
    symmetric_edges = transitions.filter("source IS NOT NULL").selectExpr(
        "stack(2, source, target, target, source) AS (source, target)", "weight"
    )
    return symmetric_edges.groupBy("source", "target").agg(*totals("weight"))
