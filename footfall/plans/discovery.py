"""Searching the combinations of task filters for cohorts that order unusually often."""

from __future__ import annotations

from datetime import date
from itertools import combinations

from pyspark.sql import DataFrame

from footfall.functions.columns import named_columns, totals
from footfall.functions.kinds import HAS_SESSION, IS_ORDER
from footfall.operators.joins import lookup_join, get_shuffle_partitions
from footfall.operators.ranking import rank_all
from footfall.sources import schemas
from footfall.sources.staging import Materializer, stage, workspace

_PROFILE = ("sex", "age_group", "professional", "city")
_BEHAVIOUR = ("keyword", "category")
_MAX_FILTERS = 3


def find_cohorts(
    log: DataFrame,
    users: DataFrame,
    min_lift: int = 2,
    one_in: int = 1000,
    at_least: int = 20,
) -> DataFrame:
    """Every choice of one to three filter values whose sessions order at least ``min_lift`` times as often as all do.

    A cohort needs one in ``one_in`` of the known sessions, and ``at_least`` that many. Unset filters are empty text.
    Adding a filter adds neither sessions nor orders, so keywords and categories that have too few on their own, and
    then pairs of them that have too few together, are dropped before they meet the profiles. No cohort is lost by it.
    """
    values = {name: _valid_filter_value_expr(name) for name in _PROFILE}
    values["age_group"] = "IF(age BETWEEN 0 AND 119, string(age div 10 * 10), NULL)"
    profiles = users.select("user_id", *named_columns(**values))
    in_sessions = log.filter(HAS_SESSION)
    with workspace(log.sparkSession) as keep:
        measures = named_columns(
            user_id="min(user_id)",
            sessions="1L",
            ordering_sessions=f"bigint(bool_or({IS_ORDER}))",
        )
        sessions = in_sessions.groupBy("session_id").agg(*measures)
        sessions = keep(
            lookup_join(
                sessions,
                profiles,
                ["user_id"],
                "left_semi",
                keep=keep,
                spread="session_id",
            )
        )
        total, ordering = sessions.selectExpr(
            "count(*)", "greatest(sum(ordering_sessions), 1)"
        ).first()

        def has_lift(size: str) -> str:
            return f"ordering_sessions * {total}BD >= {min_lift * ordering}BD * {size}"

        min_sessions = max(at_least, -(-total // one_in))
        viable = f"sessions >= {min_sessions} AND {has_lift(str(min_sessions))}"
        per_user = keep(_behaviour_per_user(in_sessions, sessions, viable, keep))
        promising = keep(_sum_session_counts(per_user, *_BEHAVIOUR).filter(viable))
        per_user = lookup_join(
            per_user, promising, _BEHAVIOUR, "left_semi", spread="user_id"
        )
        per_user = per_user.selectExpr(
            "*", f"hash({', '.join(_BEHAVIOUR)}) AS behaviour"
        )
        return stage(
            _explode_profile_subsets(
                lookup_join(per_user, profiles, ["user_id"], spread="behaviour")
            )
            .groupBy(*_PROFILE, *_BEHAVIOUR)
            .agg(
                *totals("sessions"),
                *named_columns(users="count(*)"),
                *totals("ordering_sessions"),
            )
            .filter(f"{viable} AND {has_lift('sessions')}")
            .selectExpr(
                "*", f"ordering_sessions / sessions * {total} / {ordering} AS lift"
            )
        )


def cohorts_to_tasks(
    cohorts: DataFrame, first_date: date | None, last_date: date | None
) -> DataFrame:
    """The cohorts as rows of the task table, numbered from the highest lift down."""
    parameters = {
        "startDate": f"'{first_date or date.min}'",
        "endDate": f"'{last_date or ''}'",
        "startAge": "age_group",
        "endAge": "string(try_cast(age_group AS INT) + 9)",
        "professionals": "professional",
        "cities": "city",
        "sex": "sex",
        "keywords": "keyword",
        "categoryIds": "category",
    }
    members = ", ".join(
        f"IF({value} <> '', array({value}), NULL) AS {key}"
        for key, value in parameters.items()
    )
    columns = {
        name: f"CAST(NULL AS {data_type})"
        for name, data_type in schemas.INPUT_TABLES[schemas.TASKS].items()
    }
    columns |= {
        "task_id": "task_id",
        "task_name": "format_string('Orders %.1f times as often', lift)",
        "task_param": f"to_json(struct({members}))",
    }
    return rank_all(
        cohorts, ["lift DESC", *_PROFILE, *_BEHAVIOUR], "task_id", "BIGINT"
    ).select(*named_columns(**columns))


def _valid_filter_value_expr(text: str) -> str:
    """A text that a task can ask for: not empty, and without the comma that parts a list."""
    return f"IF({text} <> '' AND NOT contains({text}, ','), {text}, NULL)"


def _sum_session_counts(rows: DataFrame, *by: str) -> DataFrame:
    return rows.groupBy(*by).agg(*totals("sessions", "ordering_sessions"))


def _behaviour_per_user(
    log: DataFrame, sessions: DataFrame, viable: str, keep: Materializer
) -> DataFrame:
    """Each user's sessions with every viable keyword or none, and every viable category or none."""
    items = f"stack(2, {_valid_filter_value_expr('search_keyword')}, '', '', string(click_category_id)) AS (keyword, category)"
    singles = keep(
        log.selectExpr("session_id", items)
        .dropna()
        .distinct()
        .join(sessions, "session_id")
    )
    promising = keep(_sum_session_counts(singles, *_BEHAVIOUR).filter(viable))
    common = lookup_join(
        singles, promising, _BEHAVIOUR, "left_semi", spread="session_id"
    )
    lists = common.groupBy("session_id").agg(
        *named_columns(**{name: f"collect_set({name})" for name in _BEHAVIOUR})
    )

    def each_or_none(rows: DataFrame, name: str) -> DataFrame:
        return rows.selectExpr(
            f"* EXCEPT ({name})",
            f"explode(array_union(nvl({name}, array()), array(''))) AS {name}",
        )

    # Dealing by keyword first spreads the pairs of an endless session over all tasks.
    by_keyword = each_or_none(sessions.join(lists, "session_id", "left"), "keyword")
    by_keyword = by_keyword.repartition(
        get_shuffle_partitions(log), "user_id", "keyword", "session_id"
    )
    return _sum_session_counts(
        each_or_none(by_keyword, "category"), "user_id", *_BEHAVIOUR
    )


def _explode_profile_subsets(rows: DataFrame) -> DataFrame:
    """Each row once for every subset of its profile's values that makes one to three filters in all."""
    subsets = [
        chosen
        for size in range(_MAX_FILTERS + 1)
        for chosen in combinations(_PROFILE, size)
    ]
    cells = ", ".join(
        name if name in chosen else "''" for chosen in subsets for name in _PROFILE
    )
    names = ", ".join(_PROFILE)
    filters = " + ".join(f"int({name} <> '')" for name in (*_PROFILE, *_BEHAVIOUR))
    choices = rows.selectExpr(
        f"* EXCEPT ({names})", f"stack({len(subsets)}, {cells}) AS ({names})"
    )
    return choices.filter(f"{filters} BETWEEN 1 AND {_MAX_FILTERS}")
