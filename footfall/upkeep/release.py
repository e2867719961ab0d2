"""De-identify sessions for external analysts by dropping ids and generalizing profiles until they are k-anonymous.

Level 0 keeps the full profile, and each further level suppresses one more quasi-identifier, most identifying first. A
user is assigned to the first level at which enough of the still unassigned users share the same generalized profile.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from footfall.functions.columns import named_columns, totals
from footfall.functions.kinds import HAS_USER, IS_ORDER
from footfall.operators.joins import lookup_join
from footfall.operators.sessions import aggregate_sessions, profiles, with_start_slot
from footfall.sources.folders import Folder
from footfall.sources.staging import Materializer, workspace
from footfall.sources.tables import literal_table
from footfall.sources.versioned import replace_table

# SQL expressions for the profile attributes as strings. They are suppressed from last to first.
_QUASI_IDENTIFIERS = {
    "sex": "coalesce(sex, '')",
    "age_group": "IF(age BETWEEN 0 AND 119, CAST(age div 10 * 10 AS STRING), '')",
    "city": "coalesce(city, '')",
    "professional": "coalesce(professional, '')",
}
_GENERALIZATION_LEVELS = range(len(_QUASI_IDENTIFIERS) + 1)
_PROFILE_COLUMNS = ["level", *_QUASI_IDENTIFIERS]
_MEASURES = ["start_day", "visit_length", "step_length", "ordered"]
RELEASE_COLUMNS = [*_PROFILE_COLUMNS, "profile_users", *_MEASURES]


class ReleaseError(RuntimeError):
    """Raised when a profile fails the k-anonymity check before publication."""


def release_sessions(
    actions: DataFrame, users: DataFrame, folder: Folder, min_users: int = 10
) -> DataFrame:
    """Overwrite the ``release`` table with the de-identified, timestamped sessions of known users, and return it.

    Each published profile covers ``profile_users`` users, at least ``min_users``; this is verified against the output
    rows before publishing. The ``coverage`` table, which must not be released, holds user and session counts per
    level, with withheld users and sessions under a null level.
    """
    with workspace(folder.spark) as materialize:
        sessions = with_start_slot(
            aggregate_sessions(actions, ordered=f"bool_or({IS_ORDER})")
        ).filter(HAS_USER)
        sessions = materialize(sessions.select("user_id", "start_time", *_MEASURES))
        session_counts = sessions.groupBy("user_id").agg(
            *named_columns(sessions="count(*)")
        )
        assignments = materialize(
            place_users(
                materialize(profiles(users).join(session_counts, "user_id")),
                min_users,
                materialize,
            )
        )

        rows = lookup_join(
            sessions,
            assignments.filter("level IS NOT NULL"),
            ["user_id"],
            spread="start_time",
        )
        verify_release(rows, min_users)
        replace_table(_summarize_coverage(assignments), folder / "coverage")
        # Partition and sort by published columns only, so that neither file layout nor row order leaks user identity.
        deidentified = rows.select(RELEASE_COLUMNS).hint("rebalance", *RELEASE_COLUMNS)
        return replace_table(
            deidentified.sortWithinPartitions(RELEASE_COLUMNS), folder / "release"
        )


def place_users(users: DataFrame, min_users: int, keep: Materializer) -> DataFrame:
    """Return each user's ``user_id`` and ``sessions`` with the most specific profile that can be published.

    The profile columns are null if no level qualifies. ``users`` should already be materialized.
    """
    user_profiles = users.select(
        "user_id", "sessions", *named_columns(**_QUASI_IDENTIFIERS)
    )
    profile_counts = keep(
        user_profiles.groupBy(*_QUASI_IDENTIFIERS).agg(
            *named_columns(profile_users="count(*)")
        )
    )

    # Roll up profile counts rather than user rows, to avoid skew when one level holds most users.
    eligible_groups = []
    groups = profile_counts.selectExpr("0 AS level", "*")
    for level in _GENERALIZATION_LEVELS:
        if level:
            undersized_groups = groups.filter(f"profile_users < {min_users:d}")
            groups = undersized_groups.groupBy(
                *named_columns(**_generalize_profile(level))
            ).agg(*totals("profile_users"))
        eligible_groups.append(groups.filter(f"profile_users >= {min_users:d}"))
    published_profiles = keep(reduce(DataFrame.unionByName, eligible_groups))

    original_profile_expr = f"struct({', '.join(_QUASI_IDENTIFIERS)}) AS own"
    generalized_exprs = ", ".join(
        ", ".join(_generalize_profile(level).values())
        for level in _GENERALIZATION_LEVELS
    )
    candidates = profile_counts.selectExpr(
        original_profile_expr,
        f"stack({len(_GENERALIZATION_LEVELS)}, {generalized_exprs}) AS ({', '.join(_PROFILE_COLUMNS)})",
    )
    most_specific_expr = f"min(struct({', '.join(_PROFILE_COLUMNS)}, profile_users))"
    profile_mapping = keep(
        lookup_join(candidates, published_profiles, _PROFILE_COLUMNS, spread="own")
        .groupBy("own")
        .agg(*named_columns(shown=most_specific_expr))
    )
    assignments = lookup_join(
        user_profiles.selectExpr("user_id", "sessions", original_profile_expr),
        profile_mapping,
        ["own"],
        "left",
        spread="user_id",
    )
    return assignments.select("user_id", "sessions", "shown.*")


def verify_release(rows: DataFrame, min_users: int) -> None:
    """Raise ``ReleaseError`` if a profile's distinct user count is below ``min_users`` or is not ``profile_users``."""
    user_counts = rows.groupBy(*_PROFILE_COLUMNS, "profile_users").agg(
        *named_columns(users="count(DISTINCT user_id)")
    )
    if violation_count := user_counts.filter(
        f"users < {min_users:d} OR users <> profile_users"
    ).count():
        raise ReleaseError(
            f"{violation_count} profiles stand for fewer than {min_users} users, or not for as many as they say"
        )


def _generalize_profile(level: int) -> dict[str, str]:
    retained_columns = list(_QUASI_IDENTIFIERS)[: len(_QUASI_IDENTIFIERS) - level]
    return {
        "level": f"int({level})",
        **{
            name: name if name in retained_columns else "'*'"
            for name in _QUASI_IDENTIFIERS
        },
    }


def _summarize_coverage(assignments: DataFrame) -> DataFrame:
    schema = {"level": "int", "users": "bigint", "sessions": "bigint"}
    zero_counts = [
        {"level": level, "users": 0, "sessions": 0}
        for level in (*_GENERALIZATION_LEVELS, None)
    ]
    counts = literal_table(assignments.sparkSession, schema, zero_counts).union(
        assignments.selectExpr("level", "1L", "sessions")
    )
    return counts.groupBy("level").agg(*totals("users", "sessions"))
