"""Model jobs that run on a folder of input tables.

Models, result tables and evaluation metrics are written to ``output_dir``, which defaults to a new folder under
``spark.checkpoint.dir``. If ``output_dir`` already contains a model, the job scores with it and skips training. Jobs
with a ``cutoff`` train on rows before that date and are evaluated on rows on or after it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from footfall.models import (
    ages,
    anomalies,
    embeddings,
    forecasting,
    keywords,
    propensity,
    recommending,
    returning,
    segments,
)
from footfall.models.store import ModelStore
from footfall.sources.folders import output_folder
from footfall.sources.shop import Shop

DEFAULT_CUTOFF = date(2024, 3, 11)


def order_propensity(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict the probability that each new session places an order after its first minute."""
    store = ModelStore(output_folder(spark, "order-propensity", output_dir))
    return propensity.predict_orders(
        Shop.in_folder(spark, data_dir).actions, cutoff, store
    )


def user_return_prediction(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict the probability that each user returns in the next week, to identify users at risk of churn."""
    store = ModelStore(output_folder(spark, "user-return", output_dir))
    return returning.predict_returns(
        Shop.in_folder(spark, data_dir).actions, cutoff, store
    )


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Recommend ten products to each user that they have not clicked yet."""
    store = ModelStore(output_folder(spark, "recommendations", output_dir))
    return recommending.recommend_products(
        Shop.in_folder(spark, data_dir).actions, cutoff, store
    )


def keyword_category_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict the category of each search keyword, including unseen spellings."""
    store = ModelStore(output_folder(spark, "keyword-categories", output_dir))
    return keywords.predict_categories(
        Shop.in_folder(spark, data_dir).actions, cutoff, store
    )


def category_click_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Forecast next week's daily clicks per category."""
    store = ModelStore(output_folder(spark, "click-forecast", output_dir))
    return forecasting.forecast_clicks(
        Shop.in_folder(spark, data_dir).actions, cutoff, store
    )


def session_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster sessions into six segments by duration and activity."""
    store = ModelStore(output_folder(spark, "session-segments", output_dir))
    return segments.segment_sessions(Shop.in_folder(spark, data_dir).actions, store)


def estimate_missing_age(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing or invalid ages from browsing history, for users that age filters would otherwise drop."""
    tables = Shop.in_folder(spark, data_dir)
    store = ModelStore(output_folder(spark, "ages", output_dir))
    return ages.estimate_ages(tables.log, tables.users, store)


def product_embeddings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute embeddings in which products browsed together have similar vectors."""
    store = ModelStore(output_folder(spark, "product-vectors", output_dir))
    return store.table(
        "vectors", embeddings.embed_products(Shop.in_folder(spark, data_dir).actions)
    )


def session_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score sessions for anomalous pace, depth and action mix, to detect bots that static rules miss."""
    return anomalies.score_sessions(Shop.in_folder(spark, data_dir).actions)
