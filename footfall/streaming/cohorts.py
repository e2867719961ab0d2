"""Evaluate tasks incrementally as streaming queries."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import named_columns, over, totals
from footfall.functions.kinds import HAS_SESSION, ACTION_TYPE_COUNTS
from footfall.operators.cohorts import (
    IS_MEMBER,
    evaluate_partial_session_filters,
    aggregate_partial_sessions,
)
from footfall.operators.ranking import top_rows
from footfall.operators.sessions import SESSION_COLUMNS, profiles
from footfall.operators.tasks import TaskBatch, TaskError
from footfall.sources.folders import Folder
from footfall.sources.lookups import LookupTable, look_up
from footfall.sources.staging import Materializer, workspace
from footfall.sources.versioned import CommitLog, build_once
from footfall.streaming.live import ARRIVAL, FIRST_SEEN, LiveTable, upsert_once

_KINDS = {
    action_type: ACTION_TYPE_COUNTS[action_type]
    for action_type in ("clicks", "orders", "payments")
}
_PART_KEY = {
    "session_id": "string",
    "period": "int",
    "search_keyword": "string",
    "click_category_id": "bigint",
}
_SIZES = ("session_count", "users", "action_rows", *_KINDS)


class StreamingTaskResult(LiveTable):
    """A streaming result for a fixed set of tasks and users. Restarting with different tasks raises ``TaskError``.

    The state holds partial aggregates (parts) of every in-range session and is shared by all tasks, so a session that
    qualifies late contributes all its rows. An extra marker part per session, with a null period, records when it was
    first seen, which locates its other parts. User profiles are snapshotted on the first run, and each micro-batch
    looks up only the ones it needs.
    """

    def __init__(
        self,
        folder: Folder,
        tasks: TaskBatch,
        users: DataFrame,
        by: Mapping[str, str],
        measures: Mapping[str, str],
    ):
        """Initialize the state, extending each part with the grouping columns in ``by`` and the given ``measures``."""
        super().__init__(folder)
        self._tasks, self._key = tasks, [*_PART_KEY, *by]
        columns = {
            **_PART_KEY,
            **by,
            **SESSION_COLUMNS,
            **measures,
            "first_seen": "bigint",
        }
        self._parts = self._table(
            "parts", columns, ["session_id"], sorted_by="first_seen"
        )

        task_log = CommitLog(folder / "_tasks")
        if not task_log.note:
            task_log.record(fingerprint=tasks.fingerprint)
        elif task_log.note["fingerprint"] != tasks.fingerprint:
            raise TaskError(
                f"The state in {folder.path} belongs to other tasks; start these in a new folder"
            )
        snapshot = build_once(
            folder / "profiles",
            lambda dest: LookupTable.write(profiles(users), ["user_id"], dest),
        )
        self._profiles = LookupTable(snapshot)

    def _users_of(self, parts: DataFrame, keep: Materializer) -> DataFrame:
        """Look up the profiles of the users in ``parts``."""
        return keep(look_up([self._profiles], parts.select("user_id").distinct()))

    def _rows_in_range(self, stream: DataFrame) -> DataFrame:
        """Emit each in-range row twice: as is, and as a session marker with all keys except ``session_id`` nulled."""
        rows = self._tasks.in_range(stream).filter(HAS_SESSION)
        duplicated = rows.selectExpr(
            "*", ARRIVAL, "explode(array(true, false)) AS is_own"
        )
        return duplicated.withColumns(
            {name: F.expr(f"IF(is_own, {name}, NULL)") for name in self._key[1:]}
        )

    def _before_and_after(
        self, updates: DataFrame, keep: Materializer
    ) -> tuple[DataFrame, DataFrame]:
        """Return all parts of the updated sessions, before and after applying the micro-batch."""
        sessions = updates.filter("period IS NULL").select("session_id", "first_seen")
        before = keep(self._parts.read(keep(self._without_newcomers(sessions))))
        first_seen = f"max(IF(period IS NULL, first_seen, NULL)) {over(['session_id'])}"
        combined = updates.unionByName(before.select(updates.columns))
        combined = combined.withColumn("first_seen", F.expr(first_seen)).filter(
            "period IS NOT NULL"
        )
        # A part's row count only increases, so the version with the most rows is the latest.
        return before, keep(
            top_rows(combined, self._key, ["step_length DESC"], 1, "age").drop("age")
        )

    def _without_newcomers(self, sessions: DataFrame) -> DataFrame:
        """Return sessions that may have stored parts. Most in a batch are new, and the rest rarely need a shuffle."""
        (max_first_seen,) = sessions.selectExpr("coalesce(max(first_seen), 0)").first()
        is_new = self._parts.keys_where(f"first_seen = {max_first_seen:d}L").isEmpty()
        return (
            sessions.filter(f"first_seen < {max_first_seen:d}L") if is_new else sessions
        )


class LiveCohorts(StreamingTaskResult):
    """Incrementally maintained size and activity metrics for each task's cohort.

    Each micro-batch evaluates the task filters on the old and new state of its sessions and propagates only the
    deltas: from sessions to users, and from users to tasks.
    """

    def __init__(self, folder: Folder, tasks: TaskBatch, users: DataFrame):
        super().__init__(
            folder, tasks, users, by={}, measures=dict.fromkeys(_KINDS, "bigint")
        )
        user_columns = dict.fromkeys(
            ["task_id", "user_id", "member_sessions"], "bigint"
        )
        self._by_user = self._table(
            "users", user_columns, ["task_id", "user_id"], sorted_by="user_id"
        )
        self._by_task = self._table(
            "cohorts", dict.fromkeys(["task_id", *_SIZES], "bigint"), key=[]
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        return aggregate_partial_sessions(
            self._rows_in_range(stream), self._tasks, **_KINDS, **FIRST_SEEN
        )

    def apply(self, updates: DataFrame, batch_id: int) -> None:
        with workspace(self.folder.spark) as keep:
            before, after = self._before_and_after(updates, keep)
            user_deltas = keep(
                self._with_membership(keep(self._moves(before, after, keep)))
            )
            metrics = user_deltas.select("task_id", *_SIZES).unionByName(
                self._by_task.read()
            )
            # Write order matters: update each table before the tables whose previous state it depends on.
            upsert_once(
                self._by_task,
                metrics.groupBy("task_id").agg(*totals(*_SIZES)),
                batch_id,
            )
            upsert_once(
                self._by_user, user_deltas.filter("session_count <> 0"), batch_id
            )
            upsert_once(self._parts, after, batch_id)

    def read(self) -> DataFrame:
        return self._tasks.for_every_task(self._by_task.read())

    def _moves(
        self, before: DataFrame, after: DataFrame, keep: Materializer
    ) -> DataFrame:
        """Compute cohort metric deltas per task and user from the old and new session parts."""
        signed = before.selectExpr("*", "-1 AS sign").unionByName(
            after.selectExpr("*", "1 AS sign")
        )
        metric_exprs = {
            "session_count": "1",
            "action_rows": "step_length",
            **{column: column for column in _KINDS},
        }
        return (
            evaluate_partial_session_filters(
                signed,
                self._users_of(signed, keep),
                self._tasks,
                keep,
                by=["sign"],
                sums=list(_KINDS),
            )
            .filter(IS_MEMBER)
            .groupBy("task_id", "user_id")
            .agg(
                *named_columns(
                    **{
                        name: f"sum(sign * {expr})"
                        for name, expr in metric_exprs.items()
                    }
                )
            )
        )

    def _with_membership(self, moves: DataFrame) -> DataFrame:
        """Add each user's updated ``member_sessions`` and a ``users`` delta: 1 on cohort entry, -1 on exit."""
        join_keys = ["task_id", "user_id"]
        return (
            moves.join(self._by_user.read(moves.select(join_keys)), join_keys, "left")
            .fillna({"member_sessions": 0})
            .selectExpr(
                *moves.columns,
                "int(member_sessions + session_count > 0) - int(member_sessions > 0) AS users",
                "member_sessions + session_count AS member_sessions",
            )
        )
