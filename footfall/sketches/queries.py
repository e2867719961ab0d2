"""Approximate reports over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.sampling import DEFAULT_SEED
from footfall.sketches import keywords, lookalikes, reach, sessions
from footfall.sources.folders import output_folder
from footfall.sources.shop import Shop
from footfall.sources.tables import create_table


def approx_category_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily sketches per category and use them to estimate distinct users and sessions by day, week and month."""
    sketches = reach.daily_sketches(Shop.in_folder(spark, data_dir).actions)
    return reach.estimate_reach_by_period(
        create_table(
            sketches, output_folder(spark, "reach", output_dir) / "daily_sketches"
        )
    )


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the user overlap between each pair of the top ten categories, for sizing combined campaigns."""
    return reach.estimate_audience_overlap(Shop.in_folder(spark, data_dir).actions)


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median and tail percentiles of session duration and depth, which the fixed bands hide."""
    return sessions.estimate_daily_quantiles(Shop.in_folder(spark, data_dir).actions)


def approx_session_stats_preview(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate the duration and depth distribution from a 10% sample of sessions, with margins of error."""
    return sessions.estimate_band_ratios(
        Shop.in_folder(spark, data_dir).actions, seed=seed
    )


def approx_heavy_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keywords that account for at least 0.1% of all searches."""
    return keywords.find_heavy_hitter_keywords(Shop.in_folder(spark, data_dir).log)


def lookalike_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each user, find up to five others who browse similar categories, for audience expansion."""
    return lookalikes.find_lookalikes(Shop.in_folder(spark, data_dir).log)
