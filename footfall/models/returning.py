"""Predict which users will return in the following week."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame

from footfall.functions.clock import epoch_to_date
from footfall.functions.columns import named_columns
from footfall.functions.kinds import HAS_USER
from footfall.models.classifying import measure, train_classifier, with_probability
from footfall.models.store import ModelStore
from footfall.operators.actions import timed
from footfall.sources.staging import checkpoint

FEATURES = (
    "ln(days_away)",
    "last_week_days",
    "faded_days",
    "log1p(faded_days)",
    "log1p(faded_steps)",
)

_HALF_LIFE_DAYS = 7


def predict_returns(actions: DataFrame, cutoff: date, store: ModelStore) -> DataFrame:
    """Predict the ``probability`` that each user seen before ``cutoff`` is active in the week starting on that date.

    The model is trained on features as of one week earlier, so its labels are fully observed by ``cutoff``.
    """
    daily_activity = checkpoint(
        timed(actions, HAS_USER)
        .groupBy("user_id", *named_columns(day=epoch_to_date("moment")))
        .count()
    )
    training_df = _build_user_features(daily_activity, cutoff - timedelta(weeks=1))
    model = store.model(
        LogisticRegressionModel,
        lambda: train_classifier(training_df, FEATURES, "returned"),
    )

    scored = with_probability(
        model, _build_user_features(daily_activity, cutoff), FEATURES
    )
    store.record(**measure(scored, "returned"))
    return scored.select("user_id", "active_days", "returned", "probability")


def _build_user_features(days: DataFrame, as_of_date: date) -> DataFrame:
    """Build features for users seen before ``as_of_date``, with a ``returned`` label for the week starting then.

    Activity decays exponentially with age, which keeps features comparable across histories of different lengths.
    """
    decay_expr = f"IF(age > 0, pow(0.5, age / {_HALF_LIFE_DAYS}), 0)"
    return (
        days.selectExpr("*", f"datediff(DATE'{as_of_date}', day) AS age")
        .groupBy("user_id")
        .agg(
            *named_columns(
                active_days="count_if(age > 0)",
                days_away="min(IF(age > 0, age, NULL))",
                last_week_days="count_if(age BETWEEN 1 AND 7)",
                faded_days=f"sum({decay_expr})",
                faded_steps=f"sum(count * {decay_expr})",
                returned="bool_or(age BETWEEN -6 AND 0)",
            )
        )
        .filter("active_days > 0")
    )
