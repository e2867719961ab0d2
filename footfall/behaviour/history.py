"""Point-in-time user history features, computed as of each session's start.

Joining sessions to their user's actions would be close to a cross join for shared accounts. Instead, each action emits
deltas when it enters and leaves the lookback window, and each session looks up the running totals at its start time.
Deltas with no session start between them are pre-aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from footfall.functions.clock import DAY, HOUR, floor_to, to_epoch_seconds
from footfall.functions.columns import named_columns, over
from footfall.functions.kinds import HAS_USER, IS_CLICK, IS_ORDER
from footfall.operators.actions import timed
from footfall.operators.joins import lookup_join
from footfall.operators.sequences import with_running
from footfall.operators.sessions import aggregate_sessions
from footfall.sources.sizing import bounded_tasks
from footfall.sources.staging import stage, workspace

_COUNT_COLUMNS = ("week_clicks", "week_orders", "week_sessions", "week_categories")
_AGGREGATIONS = {
    "last_action": "max",
    "last_order": "max",
    **dict.fromkeys(_COUNT_COLUMNS, "sum"),
}


def build_session_history_features(
    actions: DataFrame, lookback_seconds: int = 7 * DAY
) -> DataFrame:
    """Build features for each session with a user and a start time, from earlier actions with the same ``user_id``.

    Features are the seconds since the user's latest action and latest order (null if there is none), and exact counts
    of clicks, orders, distinct sessions and distinct clicked categories over the preceding ``lookback_seconds``.
    """
    with workspace(actions.sparkSession) as materialize, bounded_tasks(actions):
        sessions = aggregate_sessions(actions).filter(
            f"{HAS_USER} AND start_time IS NOT NULL"
        )
        starts = materialize(
            sessions.select(
                "session_id",
                "user_id",
                "start_time",
                *named_columns(moment=to_epoch_seconds("start_time")),
            )
        )
        user_actions = timed(actions, HAS_USER)
        deltas = (
            starts.selectExpr("user_id", "moment", "true AS is_start")
            .unionByName(
                _compute_row_deltas(user_actions, lookback_seconds),
                allowMissingColumns=True,
            )
            .unionByName(
                _compute_distinct_count_deltas(user_actions, lookback_seconds),
                allowMissingColumns=True,
            )
        )
        snapshots = materialize(
            with_running(
                materialize(_pre_aggregate_deltas(deltas)), ["user_id"], **_AGGREGATIONS
            ).filter("is_start")
        )
        return stage(
            lookup_join(
                starts, snapshots, ["user_id", "moment"], spread="session_id"
            ).select(
                "session_id",
                "user_id",
                "start_time",
                *named_columns(
                    seconds_since_action="moment - last_action",
                    seconds_since_order="moment - last_order",
                ),
                *named_columns(
                    **{name: f"coalesce({name}, 0)" for name in _COUNT_COLUMNS}
                ),
            )
        )


def _pre_aggregate_deltas(changes: DataFrame) -> DataFrame:
    """Roll up each user's deltas to their next session start within the hour, or else to the hour's last second.

    Raw deltas are shuffled only once. Even for high-volume users, at most one row per second is sorted.
    """
    partition_keys = ["user_id", "hour"]
    agg_exprs = {"is_start": "bool_or(is_start)"} | {
        name: f"{func}({name})" for name, func in _AGGREGATIONS.items()
    }
    recency_exprs = {
        "last_action": "max(IF(enters, moment - 1, NULL))",
        "last_order": "max(IF(week_orders > 0, moment - 1, NULL))",
    }
    partitioned = changes.select(
        "*", *named_columns(hour=floor_to("moment", HOUR))
    ).repartition(*partition_keys)
    per_second = partitioned.groupBy(*partition_keys, "moment").agg(
        *named_columns(**agg_exprs | recency_exprs)
    )
    next_start = f"min(IF(is_start, moment, NULL)) {over(partition_keys, ['moment DESC'], 'ROWS UNBOUNDED PRECEDING')}"
    aligned = per_second.selectExpr(
        "* EXCEPT (moment)", f"coalesce({next_start}, hour + {HOUR - 1}) AS moment"
    )
    return (
        aligned.groupBy(*partition_keys, "moment")
        .agg(*named_columns(**agg_exprs))
        .drop("hour")
    )


def _compute_row_deltas(rows: DataFrame, lookback_seconds: int) -> DataFrame:
    """Emit a delta one second after each action, and retract click and order counts ``lookback_seconds`` later."""
    signs = f"IF({IS_CLICK} OR {IS_ORDER}, array(1, -1), array(1))"
    return rows.selectExpr(
        "* EXCEPT (moment)", "moment AS acted", f"explode({signs}) AS sign"
    ).select(
        "user_id",
        *named_columns(
            moment=f"acted + 1 + IF(sign > 0, 0, {lookback_seconds:d})",
            enters="sign > 0",
            week_clicks=f"IF({IS_CLICK}, sign, 0)",
            week_orders=f"IF({IS_ORDER}, sign, 0)",
        ),
    )


def _compute_distinct_count_deltas(rows: DataFrame, lookback_seconds: int) -> DataFrame:
    """Emit deltas as each user's distinct sessions and clicked categories enter and leave the lookback window.

    Time is bucketed by the window length. A value cannot expire within the bucket it occurs in, so only its first and
    last occurrences matter. It counts from the first occurrence or from its previous expiry, whichever is later.
    """
    unpivot_expr = "stack(2, nullif(session_id, ''), NULL, NULL, click_category_id) AS (session_id, category_id)"
    keys = ["user_id", "session_id", "category_id"]
    occurrences = (
        rows.selectExpr("user_id", "moment", unpivot_expr)
        .filter("session_id IS NOT NULL OR category_id IS NOT NULL")
        .groupBy(*keys, *named_columns(block=floor_to("moment", lookback_seconds)))
        .agg(
            *named_columns(
                enters="min(moment) + 1",
                leaves=f"max(moment) + 1 + {lookback_seconds:d}",
            )
        )
    )
    intervals = occurrences.selectExpr(
        "*", f"greatest(enters, lag(leaves) {over(keys, ['block'])}) AS counts_from"
    )
    return intervals.selectExpr(
        *keys, "stack(2, counts_from, 1, leaves, -1) AS (moment, sign)"
    ).select(
        "user_id",
        "moment",
        *named_columns(
            week_sessions="IF(session_id IS NULL, 0, sign)",
            week_categories="IF(category_id IS NULL, 0, sign)",
        ),
    )
