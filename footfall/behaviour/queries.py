"""Entry points for reports over the full action log, each reading from a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.behaviour import (
    audience,
    baskets,
    engagement,
    merchandise,
    paths,
    payments,
    retargeting,
    search,
)
from footfall.behaviour.history import build_session_history_features
from footfall.behaviour.suggestions import completions
from footfall.behaviour.traffic import detect_traffic_anomalies
from footfall.operators.sampling import DEFAULT_SEED, draw_full_sample
from footfall.operators.sessions import aggregate_sessions
from footfall.sources.folders import output_folder
from footfall.sources.shop import Shop
from footfall.sources.tables import create_table
from footfall.sources.versioned import replace_table
from footfall.upkeep.accounts import get_open_accounts


def daily_session_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily sessions by duration bucket and depth bucket, to track engagement over time."""
    return engagement.count_daily_sessions_by_bucket(
        Shop.in_folder(spark, data_dir).actions
    )


def segment_session_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate session duration, depth and payments for every combination of sex, age group and city."""
    tables = Shop.in_folder(spark, data_dir)
    return engagement.build_segment_cube(tables.actions, tables.users)


def full_size_session_sample(
    spark: SparkSession,
    data_dir: str,
    sample_size: int = 1000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Draw a session sample stratified by hour that reaches ``sample_size`` regardless of the date range."""
    return draw_full_sample(
        aggregate_sessions(Shop.in_folder(spark, data_dir).actions), sample_size, seed
    )


def inactivity_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize user actions with a 30-minute inactivity timeout, since session ids persist across long gaps."""
    return engagement.visits(Shop.in_folder(spark, data_dir).actions)


def concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent sessions per hour, for capacity planning."""
    return engagement.compute_hourly_concurrency(
        Shop.in_folder(spark, data_dir).actions
    )


def user_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an activity profile per user: recency, frequency, purchases and most clicked category."""
    tables = Shop.in_folder(spark, data_dir)
    return audience.build_activity_profiles(tables.actions, tables.users)


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly user retention by first-seen cohort."""
    return audience.compute_weekly_retention(Shop.in_folder(spark, data_dir).actions)


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily active, rolling seven-day active and new user counts."""
    return audience.active_users(Shop.in_folder(spark, data_dir).actions)


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily sessions reaching each funnel stage: search, click, order and payment."""
    return paths.compute_daily_funnel(Shop.in_folder(spark, data_dir).actions)


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion rate and average duration of each page-to-page transition."""
    return paths.compute_page_transitions(Shop.in_folder(spark, data_dir).actions)


def landing_exit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute landing, exit, bounce and payment metrics per page."""
    return paths.compute_entry_exit_stats(Shop.in_folder(spark, data_dir).actions)


def category_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all categories by clicks, then orders, then payments."""
    return merchandise.shop_ranking(Shop.in_folder(spark, data_dir).actions)


def top_sessions_every_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most active sessions per category, with their share of its clicks."""
    return merchandise.get_top_sessions_by_category(
        Shop.in_folder(spark, data_dir).actions
    )


def robot_free_category_ranking(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the bot sessions table and return category rankings with and without bot traffic."""
    actions = Shop.in_folder(spark, data_dir).actions
    folder = output_folder(spark, "robots", output_dir)
    bot_sessions = create_table(
        merchandise.find_bot_sessions(actions), folder / "robot_sessions"
    )
    return merchandise.rank_categories_excluding_bots(actions, bot_sessions)


def top_categories_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten categories for every city in a single run."""
    tables = Shop.in_folder(spark, data_dir)
    return merchandise.get_top_categories_by_city(tables.actions, tables.users)


def daily_category_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten categories per day, with day-over-day changes."""
    return merchandise.compute_daily_rank_changes(
        Shop.in_folder(spark, data_dir).actions
    )


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products per category."""
    return merchandise.get_top_products_by_category(
        Shop.in_folder(spark, data_dir).actions
    )


def category_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session-level click-to-order and order-to-payment conversion rates per category."""
    return merchandise.compute_category_conversion(
        Shop.in_folder(spark, data_dir).actions
    )


def category_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category pairs browsed in the same sessions, for navigation and cross-selling."""
    return baskets.compute_category_affinity(Shop.in_folder(spark, data_dir).actions)


def ordered_together_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequently co-ordered products for each product."""
    return baskets.find_co_ordered_products(Shop.in_folder(spark, data_dir).actions)


def frequent_order_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category pairs and triples frequently ordered in the same session, as candidates for bundles."""
    return baskets.find_frequent_itemsets(Shop.in_folder(spark, data_dir).actions)


def frequent_click_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent category sequences in session click paths."""
    return baskets.find_frequent_sequences(Shop.in_folder(spark, data_dir).actions)


def keyword_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute search volume, subsequent clicks and the top clicked category per keyword."""
    return search.compute_keyword_stats(Shop.in_folder(spark, data_dir).actions)


def search_refinements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find query refinements after zero-click searches, to identify typos and missing synonyms."""
    return search.refinements(Shop.in_folder(spark, data_dir).actions)


def payment_keyword_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each payment to the user's last search keyword within a one-day lookback window."""
    return search.attribute_payments_to_keywords(
        Shop.in_folder(spark, data_dir).actions
    )


def order_payment_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily paid order counts and order-to-payment lag."""
    return payments.compute_payment_lag(Shop.in_folder(spark, data_dir).actions)


def retargeting_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return retargeting candidates: products each open account repeatedly viewed without purchasing."""
    tables = Shop.in_folder(spark, data_dir)
    folder = output_folder(spark, "retargeting", output_dir)
    candidates = retargeting.find_retargeting_candidates(
        tables.actions, get_open_accounts(tables.users, tables.user_changes)
    )
    return replace_table(candidates, folder / "reminders")


def session_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build point-in-time user features as of each session's start: recency and seven-day activity counts."""
    return build_session_history_features(Shop.in_folder(spark, data_dir).actions)


def search_suggestions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return autocomplete suggestions: the ten most searched keywords for each prefix."""
    folder = output_folder(spark, "suggestions", output_dir)
    return replace_table(
        completions(Shop.in_folder(spark, data_dir).log), folder / "completions"
    )


def category_traffic_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = 3,
) -> DataFrame:
    """Score each category's daily sessions against its baseline traffic share, and write spikes and drops as alerts."""
    scored = detect_traffic_anomalies(
        Shop.in_folder(spark, data_dir).actions, threshold
    )
    replace_table(
        scored.filter("verdict <> 'usual'"),
        output_folder(spark, "traffic", output_dir) / "alerts",
    )
    return scored
