"""Streaming session aggregates and their distribution across duration and depth bands."""

from __future__ import annotations

from pyspark.sql import DataFrame

from footfall.functions.columns import totals
from footfall.functions.fractions import rounded_ratio
from footfall.functions.kinds import ACTION_TYPE_COUNTS
from footfall.operators.actions import parse_log
from footfall.operators.distribution import (
    BAND_COUNT_COLUMNS,
    unpivot_bands,
    count_bands,
)
from footfall.operators.sessions import SESSION_COLUMNS, aggregate_sessions
from footfall.sources.folders import Folder
from footfall.streaming.live import ARRIVAL, FIRST_SEEN, LiveTable, upsert_once


class StreamingSessions(LiveTable):
    """One row per session, open or closed, upserted whenever a new event arrives for it."""

    def __init__(self, folder: Folder):
        super().__init__(folder)
        columns = {**SESSION_COLUMNS, **dict.fromkeys(ACTION_TYPE_COUNTS, "bigint")}
        self._sessions = self._table("sessions", columns, ["session_id"])

    def changes(self, stream: DataFrame) -> DataFrame:
        return aggregate_sessions(parse_log(stream), **ACTION_TYPE_COUNTS)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        upsert_once(self._sessions, batch_df, batch_id)

    def read(self) -> DataFrame:
        return self._sessions.read()


class StreamingDistribution(LiveTable):
    """Session counts per duration and depth band. An updated session is retracted from its old bands and recounted."""

    _LENGTHS = {
        "session_id": "string",
        "visit_length": "bigint",
        "step_length": "bigint",
        "first_seen": "bigint",
    }

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self._lengths = self._table(
            "lengths", self._LENGTHS, ["session_id"], sorted_by="first_seen"
        )
        self._counts = self._table(
            "distribution", dict.fromkeys(BAND_COUNT_COLUMNS, "bigint"), key=[]
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        return aggregate_sessions(
            parse_log(stream).selectExpr("*", ARRIVAL), **FIRST_SEEN
        ).select(*self._LENGTHS)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_counts = count_bands(
            self._lengths.read(batch_df.select("session_id", "first_seen"))
        )
        retractions = previous_counts.selectExpr(
            *(f"-{name} AS {name}" for name in BAND_COUNT_COLUMNS)
        )
        deltas = count_bands(batch_df).unionByName(retractions)
        # Upsert the counts first: they depend on the session lengths from before this batch.
        upsert_once(
            self._counts,
            deltas.unionByName(self._counts.read()).agg(*totals(*BAND_COUNT_COLUMNS)),
            batch_id,
        )
        upsert_once(self._lengths, batch_df, batch_id)

    def read(self) -> DataFrame:
        ratio = rounded_ratio("sessions", "session_count")
        return unpivot_bands(self._counts.read()).selectExpr("*", f"{ratio} AS ratio")
