"""Streaming top-N rankings per time window, updated when late data arrives."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.clock import HOUR, floor_to, epoch_to_timestamp
from footfall.functions.columns import named_columns
from footfall.functions.kinds import IS_SEARCH
from footfall.operators.actions import timed, parse_log
from footfall.operators.categories import (
    CATEGORY_COUNTS,
    CATEGORY_ORDER,
    TOP_LIMIT,
    count_categories,
)
from footfall.operators.ranking import top_rows
from footfall.sources.folders import Folder
from footfall.streaming.feed import decode, deduplicate_messages
from footfall.streaming.live import LiveTable, upsert_once


class LiveRanking(LiveTable):
    """The top N items per time window, ranked by monotonically increasing counts.

    An item that a micro-batch did not update cannot move up in rank. Each window is therefore re-ranked from only its
    previous top N and the updated items, and all other counts stay in the state store.
    """

    def __init__(
        self,
        folder: Folder,
        columns: Mapping[str, str],
        order_by: Sequence[str],
        limit: int,
    ):
        """``columns`` must list the window, rank and item columns in that order, followed by the count columns."""
        super().__init__(folder)
        self._span, self._rank, self._item, *self._counts = columns
        self._order, self._limit = order_by, limit
        self._ranking = self._table("ranking", columns, [self._span])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_top = self._ranking.read(batch_df.select(self._span).distinct()).drop(
            self._rank
        )
        max_count_aggs = named_columns(
            **{name: f"max({name})" for name in self._counts}
        )
        candidates = (
            previous_top.unionByName(batch_df)
            .groupBy(self._span, self._item)
            .agg(*max_count_aggs)
        )
        upsert_once(
            self._ranking,
            top_rows(candidates, [self._span], self._order, self._limit, self._rank),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._ranking.read()


class HourlyTopCategories(LiveRanking):
    """The top categories per one-hour tumbling window, from a stream of log rows."""

    def __init__(self, folder: Folder, limit: int = TOP_LIMIT):
        columns = {
            "hour_start": "timestamp_ntz",
            "category_rank": "int",
            "category_id": "bigint",
        }
        super().__init__(
            folder,
            {**columns, **dict.fromkeys(CATEGORY_COUNTS, "bigint")},
            CATEGORY_ORDER,
            limit,
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        by_hour = timed(parse_log(stream)).selectExpr(
            "*", f"{epoch_to_timestamp(floor_to('moment', HOUR))} AS hour_start"
        )
        return count_categories(by_hour, ["hour_start"])


class TrendingKeywords(LiveRanking):
    """The top search keywords per one-hour window sliding every 15 minutes, from a stream of queue messages."""

    def __init__(self, folder: Folder, limit: int = TOP_LIMIT):
        columns = {
            "window_start": "timestamp_ntz",
            "keyword_rank": "int",
            "keyword": "string",
            "searches": "bigint",
        }
        super().__init__(folder, columns, ["searches DESC", "keyword"], limit)

    def changes(self, stream: DataFrame) -> DataFrame:
        searches = parse_log(decode(stream)).filter(
            f"reason IS NULL AND {IS_SEARCH} AND action_time IS NOT NULL"
        )
        return (
            deduplicate_messages(
                searches.selectExpr(
                    "message_id", "action_time", "search_keyword AS keyword"
                )
            )
            .groupBy(F.window("action_time", "60 minutes", "15 minutes"), "keyword")
            .agg(*named_columns(searches="count(*)"))
            .selectExpr("window.start AS window_start", "keyword", "searches")
        )
