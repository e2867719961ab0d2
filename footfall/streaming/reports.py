"""Streaming category and session rankings for a fixed set of tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame

from footfall.functions.columns import is_in, named_columns, totals
from footfall.operators.actions import parse_log
from footfall.operators.categories import (
    CATEGORY_COUNTS,
    TOP_LIMIT,
    select_top_categories,
    best_sessions,
    explode_category_events_outer,
)
from footfall.operators.cohorts import (
    explode_by_task,
    evaluate_partial_session_filters,
    select_cohort,
    with_memberships,
)
from footfall.operators.joins import lookup_join
from footfall.operators.sessions import ACTION_AGGS
from footfall.operators.tasks import TaskBatch
from footfall.sources.folders import Folder
from footfall.sources.staging import Materializer, workspace
from footfall.sources.tables import COMPRESSION_CODEC
from footfall.streaming.cohorts import StreamingTaskResult
from footfall.streaming.live import FIRST_SEEN, upsert_once

_COUNT_COLUMNS = dict.fromkeys(CATEGORY_COUNTS, "bigint")
_CATEGORY_KEY = ["task_id", "category_id"]
_SESSION_KEY = [*_CATEGORY_KEY, "session_id"]
_CLICK_SCHEMA = {
    **dict.fromkeys(_CATEGORY_KEY, "bigint"),
    "session_id": "string",
    "clicks_now": "bigint",
}
_CATEGORY_STATE_SCHEMA = {
    **dict.fromkeys(_CATEGORY_KEY, "bigint"),
    **_COUNT_COLUMNS,
    "leaders": "array<struct<session_rank: int, session_id: string, session_clicks: bigint>>",
}


class StreamingReports(StreamingTaskResult):
    """The top categories per task, and the top sessions per category.

    Every category in a cohort is stored with its counts and top sessions, so it can enter the top N at any time. A
    session that a micro-batch did not update cannot overtake another, so the new top sessions come from the previous
    ones and the batch. Stored clicks are read only when a top session leaves its cohort, and only for that category.
    """

    CODEC = COMPRESSION_CODEC

    def __init__(
        self, folder: Folder, tasks: TaskBatch, users: DataFrame, limit: int = TOP_LIMIT
    ):
        super().__init__(
            folder,
            tasks,
            users,
            {"category_id": "bigint"},
            {**_COUNT_COLUMNS, "tasks": "array<bigint>"},
        )
        self._limit = limit
        self._categories = self._table(
            "categories", _CATEGORY_STATE_SCHEMA, _CATEGORY_KEY
        )
        self._clicks = self._table(
            "clicks", _CLICK_SCHEMA, _SESSION_KEY, sorted_by="category_id"
        )
        self._report = self._table(
            "report", {**_CATEGORY_STATE_SCHEMA, "category_rank": "int"}, key=[]
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        task_keyword_expr = (
            f"IF({is_in('search_keyword', self._tasks.keywords)}, search_keyword, NULL)"
        )
        base_columns = ["date", "session_id", "user_id"]
        events = explode_category_events_outer(
            parse_log(stream), [*base_columns, "search_keyword"]
        ).select(
            *base_columns,
            "kind",
            "category_id",
            # No filter or ranking uses timestamps, which would take up much of each partial aggregate.
            *named_columns(action_time="CAST(NULL AS TIMESTAMP_NTZ)"),
            *named_columns(
                search_keyword=task_keyword_expr,
                click_category_id="IF(kind = 'click', category_id, NULL)",
            ),
        )
        grouped = self._rows_in_range(events).groupBy(*self._key)
        return grouped.agg(
            *named_columns(**ACTION_AGGS, **CATEGORY_COUNTS, **FIRST_SEEN)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with workspace(self.folder.spark, self.CODEC) as materialize:
            before, after = self._before_and_after(batch_df, materialize)
            members = select_cohort(
                evaluate_partial_session_filters(
                    after, self._users_of(after, materialize), self._tasks, materialize
                )
            )
            after = materialize(with_memberships(after, members, "left"))
            deltas = materialize(self._moves(before, after))
            # Upsert the partial aggregates last, since the other tables depend on their previous state.
            upsert_once(
                self._categories, self._standings(deltas, materialize), batch_id
            )
            upsert_once(self._clicks, deltas.filter("click_count <> 0"), batch_id)
            upsert_once(self._report, self._top_categories(), batch_id)
            upsert_once(self._parts, after, batch_id)

    def read(self) -> DataFrame:
        """Return one row per top session. A top category without clicks gets one row with rank 0 and a null session."""
        report = self._report.read().selectExpr(
            "task_id",
            "category_rank",
            "category_id",
            *CATEGORY_COUNTS,
            "inline_outer(leaders)",
        )
        return report.fillna({"session_rank": 0, "session_clicks": 0})

    def _moves(self, before: DataFrame, after: DataFrame) -> DataFrame:
        """Compute the count deltas and ``clicks_now`` per cohort, category and updated session."""
        signed_parts = before.selectExpr("*", "-1 AS sign").unionByName(
            after.selectExpr("*", "1 AS sign")
        )
        delta_aggs = {name: f"sum(sign * {name})" for name in CATEGORY_COUNTS}
        # Repartition by session before exploding by task, so the exploded rows are never shuffled.
        parts = signed_parts.filter(
            "category_id IS NOT NULL AND tasks IS NOT NULL"
        ).repartition("session_id")
        grouped = explode_by_task(parts, self._tasks).groupBy(*_SESSION_KEY)
        return grouped.agg(
            *named_columns(**delta_aggs, clicks_now="sum(IF(sign > 0, click_count, 0))")
        )

    def _standings(self, deltas: DataFrame, materialize: Materializer) -> DataFrame:
        """Compute the new counts and top sessions for each cohort and category affected by ``deltas``."""
        category_deltas = materialize(
            deltas.groupBy(*_CATEGORY_KEY).agg(*totals(*CATEGORY_COUNTS))
        )
        stored = materialize(
            self._categories.read(category_deltas.select(_CATEGORY_KEY))
        )

        ranked = best_sessions(
            self._contenders(stored, deltas, materialize), ["task_id"], self._limit
        ).groupBy(*_CATEGORY_KEY)
        top_sessions = ranked.agg(
            *named_columns(
                leaders="sort_array(collect_list(struct(session_rank, session_id, click_count)))"
            )
        )
        counts = (
            category_deltas.unionByName(stored.drop("leaders"))
            .groupBy(*_CATEGORY_KEY)
            .agg(*totals(*CATEGORY_COUNTS))
        )
        return counts.join(top_sessions, _CATEGORY_KEY, "left")

    def _contenders(
        self, stored: DataFrame, deltas: DataFrame, materialize: Materializer
    ) -> DataFrame:
        """Return the candidates for each category's top sessions after this batch, with their ``click_count``."""
        candidates = stored.selectExpr(
            *_CATEGORY_KEY, "inline(leaders) AS (place, session_id, click_count)"
        ).drop("place")
        rescan_keys = materialize(
            deltas.filter("click_count < 0")
            .join(candidates, _SESSION_KEY, "left_semi")
            .select(_CATEGORY_KEY)
        )
        if not rescan_keys.isEmpty():
            clicks = self._clicks.stretches(rescan_keys).filter("clicks_now > 0")
            extra_candidates = lookup_join(
                clicks, rescan_keys, _CATEGORY_KEY, "left_semi", spread="session_id"
            )
            candidates = candidates.union(
                extra_candidates.select(*_CLICK_SCHEMA)
            ).distinct()
        # Only sessions that had clicks before this batch can be among the stored candidates.
        unchanged = candidates.join(
            deltas.filter("clicks_now > click_count"), _SESSION_KEY, "left_anti"
        )
        return unchanged.union(
            deltas.filter("clicks_now > 0").select(*_SESSION_KEY, "clicks_now")
        )

    def _top_categories(self) -> DataFrame:
        active_categories = self._categories.read().filter(
            f"{' + '.join(CATEGORY_COUNTS)} > 0"
        )
        return select_top_categories(
            active_categories, ["task_id"], self._limit, "leaders"
        )
