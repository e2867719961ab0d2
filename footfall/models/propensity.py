"""Predict order propensity one minute into a session."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame

from footfall.functions.clock import MINUTE, epoch_to_date, day_start_seconds
from footfall.functions.columns import named_columns, over, totals
from footfall.functions.kinds import HAS_SESSION, HAS_USER, IS_ORDER, ACTION_TYPE_COUNTS
from footfall.models.classifying import measure, train_classifier, with_probability
from footfall.models.store import ModelStore
from footfall.operators.actions import timed
from footfall.operators.joins import lookup_join
from footfall.operators.ranking import top_rows
from footfall.sources.staging import checkpoint

FEATURES = (
    "ln(steps)",
    *(f"log1p({action_type})" for action_type in ACTION_TYPE_COUNTS),
    "active_seconds",
    "active_seconds / steps",
    "int(steps = 1)",
    "int(user_id IS NULL)",
    # The user's order rate on previous days, smoothed with a prior of one order per 30 actions.
    "ln((coalesce(earlier_orders, 0) + 1) / (coalesce(earlier_steps, 0) + 30))",
)


def predict_orders(actions: DataFrame, cutoff: date, store: ModelStore) -> DataFrame:
    """Predict the ``probability`` of an order after the first minute for sessions starting on or after ``cutoff``.

    To avoid leakage, training uses only rows before ``cutoff``, and features use no data after the first minute.
    """
    cutoff_ts = day_start_seconds(cutoff)
    last_orders = (
        timed(actions, HAS_SESSION, IS_ORDER)
        .groupBy("session_id")
        .agg(
            *named_columns(
                last_order="max(moment)",
                last_known_order=f"max(IF(moment < {cutoff_ts}, moment, NULL))",
            )
        )
    )
    session_features = checkpoint(
        _first_minute_features(actions).join(last_orders, "session_id", "left")
    )
    sessions = checkpoint(
        lookup_join(
            session_features,
            _user_history_features(actions),
            ["user_id", "day"],
            "left",
        )
    )

    train_df = sessions.filter(f"start + {MINUTE} <= {cutoff_ts}")
    label = f"(last_known_order >= start + {MINUTE}) IS TRUE"
    model = store.model(
        LogisticRegressionModel, lambda: train_classifier(train_df, FEATURES, label)
    )

    predictions = with_probability(
        model, sessions.filter(f"start >= {cutoff_ts}"), FEATURES
    ).selectExpr(
        "session_id",
        f"(last_order >= start + {MINUTE}) IS TRUE AS ordered_later",
        "probability",
    )
    store.record(**measure(predictions, "ordered_later"))
    return predictions


def _first_minute_features(actions: DataFrame) -> DataFrame:
    """Aggregate each session's first minute of activity. Only its first 60 distinct seconds can fall in that window."""
    counts_per_second = (
        timed(actions, HAS_SESSION)
        .groupBy("session_id", "moment")
        .agg(
            *named_columns(
                user_id="min(user_id)", steps="count(*)", **ACTION_TYPE_COUNTS
            )
        )
    )
    return (
        top_rows(counts_per_second, ["session_id"], ["moment"], MINUTE, "place")
        .selectExpr("*", f"min(moment) {over(['session_id'])} AS start")
        .filter(f"moment < start + {MINUTE}")
        .groupBy("session_id", "start")
        .agg(
            *named_columns(
                day=epoch_to_date("start"),
                user_id="min(user_id)",
                active_seconds="max(moment) - start",
            ),
            *totals("steps", *ACTION_TYPE_COUNTS),
        )
    )


def _user_history_features(actions: DataFrame) -> DataFrame:
    """Return cumulative action and order counts over all previous days, per user and active day."""
    user_days = timed(actions, HAS_SESSION, HAS_USER).groupBy(
        "user_id", *named_columns(day=epoch_to_date("moment"))
    )
    window = over(
        ["user_id"], ["day"], "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    return user_days.agg(
        *named_columns(steps="count(*)", orders=ACTION_TYPE_COUNTS["orders"])
    ).selectExpr(
        "user_id",
        "day",
        f"sum(steps) {window} AS earlier_steps",
        f"sum(orders) {window} AS earlier_orders",
    )
