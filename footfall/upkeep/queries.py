"""Derived tables and maintenance jobs over a folder of input tables.

Jobs that persist tables write them under ``output_dir``, which defaults to a new folder under ``spark.checkpoint.dir``.
Incremental jobs resume from the existing state in ``output_dir``. No job modifies its inputs.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.actions import normalize
from footfall.operators.categories import explode_category_events
from footfall.operators.sessions import summarize_sessions
from footfall.sources.folders import output_folder
from footfall.sources.shop import Shop
from footfall.sources.versioned import replace_table
from footfall.upkeep import (
    accounts,
    archive,
    loads,
    products,
    quality,
    release,
    spellings,
)

DEFAULT_CUTOFF = date(2024, 3, 4)


def normalize_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log rows that belong to a session, with dates, times and id lists parsed into typed columns."""
    return normalize(Shop.in_folder(spark, data_dir).log)


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per session, with its user, duration, depth, keywords and clicked categories."""
    return summarize_sessions(Shop.in_folder(spark, data_dir).actions)


def category_touches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a long-format fact table with one row per category click, order or payment."""
    return explode_category_events(
        Shop.in_folder(spark, data_dir).actions,
        ["session_id", "user_id", "action_time"],
    )


def action_quality_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine malformed log rows, write the valid ones, and return error counts per load date."""
    inputs = Shop.in_folder(spark, data_dir)
    return quality.audit(
        inputs.log, inputs.users, output_folder(spark, "audit", output_dir)
    )


def dedupe_action_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the log without duplicates caused by client retries, and count the rows removed per load date."""
    return quality.deduplicate(
        Shop.in_folder(spark, data_dir).log,
        output_folder(spark, "clean-log", output_dir),
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of arrival delays in days, which shows when a day's reports are complete."""
    return quality.compute_arrival_delays(Shop.in_folder(spark, data_dir).actions)


def session_table_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    allow_losses: bool = False,
) -> DataFrame:
    """Incrementally merge the log's new and corrected load dates into a persisted session table and return it."""
    table = loads.SessionTable(
        output_folder(spark, "sessions", output_dir), allow_losses
    )
    return table.follow(data_dir)


def category_daily_restatement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    allow_losses: bool = False,
) -> DataFrame:
    """Update and return the persisted daily category counts, restating earlier days for late-arriving rows."""
    table = loads.DailyCategoryTable(
        output_folder(spark, "daily-categories", output_dir), allow_losses
    )
    return table.follow(data_dir)


def user_info_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply sign-ups, updates and closures to a persisted copy of the user table, and return the remaining users."""
    inputs = Shop.in_folder(spark, data_dir)
    table = accounts.UserTable(output_folder(spark, "users", output_dir), inputs.users)
    table.apply(inputs.user_changes)
    return table.read()


def sessions_with_profile_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each session to its user's profile as of the session start time."""
    inputs = Shop.in_folder(spark, data_dir)
    return accounts.join_profiles_as_of(
        inputs.actions, inputs.users, inputs.user_changes
    )


def erase_closed_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the log and user tables without closed accounts, and return an erasure report."""
    inputs = Shop.in_folder(spark, data_dir)
    return accounts.erase(
        inputs.log,
        inputs.users,
        inputs.user_changes,
        output_folder(spark, "erasure", output_dir),
    )


def derive_product_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the product catalog, and write the product events whose category conflicts with it."""
    actions = Shop.in_folder(spark, data_dir).actions
    return products.derive_catalog(
        actions, output_folder(spark, "product-catalog", output_dir)
    )


def keyword_spelling_map(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return each search keyword's canonical spelling, exposing variants that exact-match filters miss."""
    folder = output_folder(spark, "spellings", output_dir)
    return replace_table(
        spellings.build_spelling_map(Shop.in_folder(spark, data_dir).log),
        folder / "spellings",
    )


def archive_old_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Archive sessions that ended before ``cutoff`` in a persisted copy of the log; return tier sizes per date."""
    log = archive.ArchivedLog(
        output_folder(spark, "archive", output_dir), Shop.in_folder(spark, data_dir).log
    )
    log.move_sessions_before(cutoff)
    return log.sizes()


def apply_retention(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Archive old sessions in a persisted copy of the log and erase closed accounts from both tiers.

    Return the number of live and archived rows erased per account.
    """
    inputs = Shop.in_folder(spark, data_dir)
    log = archive.ArchivedLog(output_folder(spark, "archive", output_dir), inputs.log)
    closed_accounts = accounts.get_closed_accounts(inputs.user_changes)
    log.move_sessions_before(cutoff)
    log.erase(closed_accounts)
    return closed_accounts.join(log.erased(), "user_id", "left").fillna(
        0, ["live_rows", "archived_rows"]
    )


def deidentified_session_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_users: int = 10,
) -> DataFrame:
    """Write and return de-identified sessions, with each profile generalized to cover at least ``min_users`` users."""
    inputs = Shop.in_folder(spark, data_dir)
    folder = output_folder(spark, "release", output_dir)
    return release.release_sessions(inputs.actions, inputs.users, folder, min_users)
