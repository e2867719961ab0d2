"""Account change data capture (CDC): the current user table, point-in-time profiles and erasure of closed accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from footfall.functions.clock import ceil_to_epoch_seconds, to_epoch_seconds
from footfall.functions.columns import named_columns
from footfall.functions.kinds import DISTINCT_SESSIONS, HAS_SESSION, HAS_USER
from footfall.operators.joins import lookup_join
from footfall.operators.sequences import with_latest_marker
from footfall.operators.sessions import aggregate_sessions
from footfall.sources import schemas
from footfall.sources.folders import Folder
from footfall.sources.schemas import PROFILE_COLUMNS, USER_COLUMNS
from footfall.sources.shop import table_folder
from footfall.sources.sizing import bounded_tasks
from footfall.sources.staging import checkpoint, stage
from footfall.sources.tables import create_exact_log, create_table
from footfall.sources.versioned import VersionedTable

_IS_DELETE = "change_type <=> 'delete'"
_CHANGE_COLUMNS = schemas.INPUT_TABLES[schemas.USER_CHANGES]


class ErasureError(RuntimeError):
    """The tables written by an erasure failed validation."""


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return each user's latest change by ``changed_at``, breaking ties by the highest ``change_id``."""
    payload_columns = (
        name
        for name in _CHANGE_COLUMNS
        if name not in ("user_id", "changed_at", "change_id")
    )
    latest = changes.groupBy("user_id").agg(
        *named_columns(
            latest=f"max(struct(changed_at, change_id, {', '.join(payload_columns)}))"
        )
    )
    return latest.select("user_id", "latest.*")


def get_open_accounts(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the ``user_id`` of every account that exists after all changes are applied."""
    unchanged = users.select("user_id").join(
        changes.select("user_id").distinct(), "user_id", "left_anti"
    )
    return unchanged.union(
        get_latest_changes(changes).filter(f"NOT {_IS_DELETE}").select("user_id")
    )


def get_closed_accounts(changes: DataFrame) -> DataFrame:
    """Return the ``user_id`` and ``closed_at`` of every account whose latest change is a delete."""
    return (
        get_latest_changes(changes)
        .filter(_IS_DELETE)
        .selectExpr("user_id", "changed_at AS closed_at")
    )


class UserTable:
    """A persisted user table that applies batches of changes idempotently and in any order.

    Each row stores its latest change, with tombstones for deleted users, so a late-arriving older change is ignored.
    """

    def __init__(self, folder: Folder, snapshot: DataFrame):
        """Open the table, initializing it from ``snapshot`` if it does not exist yet."""
        self._table = VersionedTable(folder, _CHANGE_COLUMNS, ["user_id"])
        if self._table.progress is None:
            null_change_columns = (
                f"NULL AS {name}"
                for name in _CHANGE_COLUMNS
                if name not in USER_COLUMNS
            )
            self._table.upsert(
                snapshot.selectExpr("*", *null_change_columns), progress=0
            )

    def apply(self, changes: DataFrame) -> None:
        """Upsert a batch of changes, writing only the affected users."""
        stored = self._table.read(changes.select("user_id").distinct())
        self._table.upsert(
            get_latest_changes(changes.unionByName(stored)),
            progress=self._table.progress + 1,
        )

    def read(self) -> DataFrame:
        """Return the non-deleted users, each with the timestamp of their latest change."""
        return (
            self._table.read()
            .filter(f"NOT {_IS_DELETE}")
            .select(*USER_COLUMNS, "changed_at")
        )


def join_profiles_as_of(
    actions: DataFrame, users: DataFrame, changes: DataFrame
) -> DataFrame:
    """Join each session that has a user and a start time to the profile as of that time, and record its source."""
    profile_expr = f"struct({', '.join(PROFILE_COLUMNS)})"
    session_starts = stage(
        aggregate_sessions(actions)
        .filter(f"{HAS_USER} AND start_time IS NOT NULL")
        .selectExpr(
            "session_id",
            "user_id",
            "start_time",
            f"{to_epoch_seconds('start_time')} AS moment",
        )
    )
    effective_changes = changes.groupBy(
        "user_id", *named_columns(moment=ceil_to_epoch_seconds("changed_at"))
    ).agg(
        *named_columns(
            change=f"max(struct(changed_at, change_id, {_IS_DELETE} AS deletes, {profile_expr} AS profile))"
        )
    )
    # Deduplicate by user and second: a shared account's simultaneous sessions need only one lookup.
    events = (
        session_starts.select("user_id", "moment")
        .distinct()
        .unionByName(effective_changes, allowMissingColumns=True)
    )
    as_of_changes = (
        with_latest_marker(events, ["user_id"], "change")
        .filter("change IS NULL AND latest IS NOT NULL")
        .drop("change")
    )
    sessions = lookup_join(session_starts, as_of_changes, ["user_id", "moment"], "left")

    snapshots = users.selectExpr("user_id", f"{profile_expr} AS snapshot")
    source_expr = """CASE WHEN latest.change.deletes THEN 'deleted' WHEN latest IS NOT NULL THEN 'change'
                     WHEN snapshot IS NOT NULL THEN 'snapshot' ELSE 'unknown' END"""
    resolved_profile_expr = "CASE WHEN latest IS NULL THEN snapshot WHEN NOT latest.change.deletes THEN latest.change.profile END"
    return (
        lookup_join(sessions, snapshots, ["user_id"], "left", skew_like=session_starts)
        .selectExpr(
            "session_id",
            "user_id",
            "start_time",
            f"{source_expr} AS profile_source",
            f"{resolved_profile_expr} AS chosen",
        )
        .select("session_id", "user_id", "start_time", "profile_source", "chosen.*")
    )


def erase(
    log: DataFrame, users: DataFrame, changes: DataFrame, folder: Folder
) -> DataFrame:
    """Write the log and user tables to ``folder`` without closed accounts, and return a per-account erasure report.

    A row is attributed to its ``user_id`` or, if that is null, to its session's user. The output is validated before
    the report is returned, and ``ErasureError`` is raised if a closed account remains or row counts do not reconcile.
    """
    closed_accounts = stage(get_closed_accounts(changes))
    with bounded_tasks(log):
        # Derive ownership and the report from this narrow aggregate, so each full row goes through only one join.
        row_counts = stage(
            log.groupBy("session_id", "user_id").agg(*named_columns(rows="count(*)"))
        )
        session_owners = stage(
            find_sessions_with_anonymous_rows(row_counts, closed_accounts)
        )

    retained_rows = join_owners(
        log, closed_accounts, session_owners, "left_anti", spread="action_time"
    )
    retained_log = create_exact_log(retained_rows, table_folder(folder, schemas.LOG))
    retained_users = create_table(
        users.join(closed_accounts, "user_id", "left_anti"),
        table_folder(folder, schemas.USERS),
    )

    erased_counts = (
        lookup_join(row_counts, closed_accounts, ["user_id"], "left_semi")
        .unionByName(session_owners)
        .groupBy("user_id")
        .agg(
            *named_columns(erased_rows="sum(rows)", touched_sessions=DISTINCT_SESSIONS)
        )
    )
    report = checkpoint(
        closed_accounts.join(
            users.selectExpr("user_id", "true AS had_profile"), "user_id", "left"
        )
        .join(erased_counts, "user_id", "left")
        .fillna({"had_profile": False, "erased_rows": 0, "touched_sessions": 0})
    )
    verify_erasure(log, retained_log, report.selectExpr("user_id", "erased_rows"))
    verify_erasure(
        users,
        retained_users,
        report.selectExpr("user_id", "CAST(had_profile AS BIGINT) AS erased_rows"),
    )
    return report


def find_sessions_with_anonymous_rows(
    parts: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Find the sessions of ``accounts`` with anonymous ``rows``, given materialized counts per session and user."""
    sessions = parts.filter(HAS_SESSION).groupBy("session_id")
    sessions = sessions.agg(
        *named_columns(user_id="min(user_id)", rows=f"sum(IF({HAS_USER}, 0, rows))")
    ).filter("rows > 0")
    return lookup_join(sessions, accounts, ["user_id"], "left_semi", skew_like=parts)


def join_owners(
    rows: DataFrame,
    accounts: DataFrame,
    session_owners: DataFrame,
    how: str,
    spread: str,
) -> DataFrame:
    """Join rows to ``accounts`` on ``user_id`` or, for anonymous rows, to ``session_owners`` on ``session_id``.

    A ``left_anti`` join excludes the accounts' rows. An ``inner`` join returns them, with the account as ``owner``.
    """

    def filter_and_join(condition: str, owners: DataFrame, join_key: str) -> DataFrame:
        return lookup_join(
            rows.filter(condition),
            owners.selectExpr(join_key, "user_id AS owner"),
            [join_key],
            how,
            spread=spread,
        )

    joined = filter_and_join(HAS_USER, accounts, "user_id").unionByName(
        filter_and_join(f"NOT {HAS_USER}", session_owners, "session_id")
    )
    return joined.select(*rows.columns, *(["owner"] if how == "inner" else []))


def verify_erasure(before: DataFrame, retained: DataFrame, erased: DataFrame) -> None:
    """Raise unless ``retained`` has no user in ``erased`` and its row count plus ``erased_rows`` matches ``before``."""
    combined = (
        before.selectExpr(
            "CAST(NULL AS BIGINT) AS user_id",
            "-1L AS balance",
            "false AS is_kept",
            "false AS is_closed",
        )
        .union(retained.selectExpr("user_id", "1L", "true", "false"))
        .union(erased.selectExpr("user_id", "erased_rows", "false", "true"))
    )
    per_user = combined.groupBy("user_id").agg(
        *named_columns(
            balance="sum(balance)", remains="bool_or(is_kept) AND bool_or(is_closed)"
        )
    )
    row_count_diff, remaining_accounts = per_user.selectExpr(
        "sum(balance)", "count_if(remains)"
    ).first()
    if remaining_accounts:
        raise ErasureError(f"{remaining_accounts} closed accounts still have rows")
    if row_count_diff:
        raise ErasureError(
            f"Kept and erased rows differ from the input by {row_count_diff}"
        )
