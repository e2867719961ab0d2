"""Tables that are updated incrementally, without reprocessing earlier loads.

A load consists of all log rows for a set of ``date`` values. Each table commits a row count and checksum per date
atomically with the data, so loads are idempotent: retrying one, or batching the dates differently after a failure,
never double-counts. Each date's contribution is also stored separately. When a date's rows change because of late
data, a correction or an erasure, that date is *restated*: reloaded to replace its previous contribution.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from footfall.functions.clock import epoch_to_date, seconds_between
from footfall.functions.columns import prevent_pushdown, is_in, named_columns, totals
from footfall.functions.kinds import HAS_SESSION
from footfall.operators.actions import timed, parse_log
from footfall.operators.categories import CATEGORY_COUNTS, explode_category_events
from footfall.operators.sessions import CATEGORY_SET, ACTION_AGGS, SESSION_COLUMNS
from footfall.sources.folders import Folder
from footfall.sources.listing import compute_stats_by_date, count_and_checksum_aggs
from footfall.sources.schemas import INPUT_TABLES, LOG, to_ddl
from footfall.sources.shop import read_table
from footfall.sources.staging import Materializer, staged, workspace
from footfall.sources.tables import literal_table, replace_partitions, read_or_empty
from footfall.sources.versioned import VersionedTable

# A load lists its dates in a filter that is pushed down to the scan. Dates beyond this limit go into the next load.
DATES_PER_LOAD = 10_000

Dates = Sequence[str | None]


class LoadError(RuntimeError):
    """An incremental table cannot be synced with the log, or doing so requires an explicit opt-in."""


class IncrementalTable(ABC):
    """A persisted aggregate of a log. Dates with no rows left in the log count as expired and stay in the table."""

    # The log columns that the table depends on, besides the date. Changes to other columns do not trigger a load.
    READS: tuple[str, ...]

    def __init__(self, folder: Folder, table: VersionedTable, allow_losses: bool):
        """A date whose row count dropped may be partially expired, and raises ``LoadError`` unless ``allow_losses``."""
        if table.progress and "checksum" not in table.progress[0]:
            raise LoadError(
                f"The table in {folder.path} was stored without checksums; build it anew in another folder"
            )
        self._census = folder / "_files"
        self._table = table
        self._allow_losses = allow_losses

    def applied(self) -> DataFrame:
        """Return the source row count (``rows``) and ``checksum`` of each loaded ``date``."""
        history = self._table.history(
            "array<struct<date: string, rows: bigint, checksum: bigint, version: bigint>>"
        )
        by_date = history.selectExpr("inline(progress)").groupBy("date")
        return by_date.agg(
            *named_columns(
                rows="max_by(rows, version)", checksum="max_by(checksum, version)"
            )
        ).filter("rows > 0")

    def apply(self, log: DataFrame, dates: Dates) -> None:
        """Merge the log rows for any of ``dates`` that are new or have changed."""
        self.catch_up(log.filter(is_in("date", dates)), loads=1)

    def withdraw(self, dates: Dates) -> None:
        """Roll back the data loaded for ``dates``, e.g. after a mistaken load. The dates can be reloaded later."""
        applied_stats = self.applied().filter(is_in("date", dates))
        if date_stats := applied_stats.select(
            "date", *named_columns(rows="0", checksum="0", rows_before="rows")
        ).collect():
            self._load(
                literal_table(applied_stats.sparkSession, INPUT_TABLES[LOG]), date_stats
            )

    def follow(self, data_dir: str, loads: int = 3) -> DataFrame:
        """Run ``catch_up`` on the log in ``data_dir``, computing statistics only for files added since the last run."""
        source_stats = compute_stats_by_date(data_dir, self._census, self.READS)
        return self.catch_up(
            read_table(source_stats.sparkSession, data_dir, LOG), loads, source_stats
        )

    def catch_up(
        self, log: DataFrame, loads: int = 3, tallies: DataFrame | None = None
    ) -> DataFrame:
        """Load all new and changed dates in ascending order, nulls last, and return the updated table.

        The dates are split into ``loads`` batches, or more if needed to stay within ``DATES_PER_LOAD``. ``tallies``
        holds the log's ``rows`` and ``checksum`` per ``date``, and is computed if omitted.
        """
        tallies = (
            log.groupBy("date").agg(*count_and_checksum_aggs(self.READS))
            if tallies is None
            else tallies
        )
        with staged(self._differing(tallies)) as pending:
            first_loss_expr = (
                "min(IF(rows < rows_before, struct(date IS NULL, date), NULL))"
            )
            num_dates, first_loss = pending.selectExpr(
                "count(*)", first_loss_expr
            ).first()
            if first_loss and not self._allow_losses:
                raise LoadError(
                    f"Rows of {first_loss.date} have left the log; allow losses if they should leave the table"
                )
            loads = min(max(loads, math.ceil(num_dates / DATES_PER_LOAD)), num_dates)
            for load_index in range(loads):
                batch_size = (
                    num_dates * (load_index + 1) // loads
                    - num_dates * load_index // loads
                )
                date_stats = (
                    pending.orderBy(F.asc_nulls_last("date"))
                    .limit(batch_size)
                    .collect()
                )
                self._load(log, date_stats)
                pending = pending.filter(
                    F.isnull("date") | (F.col("date") > F.lit(date_stats[-1].date))
                )
        return self.read()

    def _differing(self, tallies: DataFrame) -> DataFrame:
        """Return the statistics of new and changed dates, with ``rows_before`` (null for a new date)."""
        applied_stats = self.applied().toDF(
            "applied_date", "rows_before", "checksum_before"
        )
        joined = tallies.join(applied_stats, F.expr("date <=> applied_date"), "left")
        changed = joined.filter(
            "NOT (rows <=> rows_before AND checksum <=> checksum_before)"
        )
        return changed.select("date", "rows", "checksum", "rows_before")

    def _load(self, log: DataFrame, date_stats: Sequence[Row]) -> None:
        dates = [row.date for row in date_stats]
        restated_dates = [row.date for row in date_stats if row.rows_before]
        progress = [
            row.asDict() | {"version": self._table.version + 1} for row in date_stats
        ]
        with workspace(log.sparkSession) as materialize:
            self._table.upsert(
                self._merge(
                    parse_log(log.filter(is_in("date", dates))),
                    restated_dates,
                    materialize,
                ),
                progress,
            )

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the last completed load."""

    @abstractmethod
    def _merge(
        self, actions: DataFrame, restated_dates: Dates, keep: Materializer
    ) -> DataFrame:
        """Return the rows to upsert for a load's parsed actions, replacing the previous data for ``restated_dates``."""


class SessionTable(IncrementalTable):
    """One row per session. A load writes only changed sessions, and reads only the files that contain its sessions.

    Sessions are clustered by end time. Those that a load extends ended recently, so they are concentrated in a few
    files, which are located through the table's key index. A session with no remaining rows is deleted.
    """

    READS = ("session_id", "user_id", "action_time", "click_category_id")

    # Schema of a session's partial aggregate for one date.
    _PART = {
        "date": "string",
        **{
            name: SESSION_COLUMNS[name]
            for name in ("user_id", "start_time", "end_time", "step_length")
        },
        "categories": "array<bigint>",
    }
    _SHOWN = {
        **SESSION_COLUMNS,
        "clicked_categories": "bigint",
        "last_load_date": "string",
    }
    _STORED = {
        **_SHOWN,
        "first_load_date": "string",
        "parts": f"array<struct<{to_ddl(_PART)}>>",
    }
    # Parts are sorted by date with nulls first, so first_load_date is null for a session with undated rows.
    _FROM_PARTS = {
        "user_id": "array_min(parts.user_id)",
        "start_time": "array_min(parts.start_time)",
        "end_time": "array_max(parts.end_time)",
        "visit_length": seconds_between(
            "array_min(parts.start_time)", "array_max(parts.end_time)"
        ),
        "step_length": "aggregate(parts.step_length, 0L, (total, steps) -> total + steps)",
        "clicked_categories": "size(array_distinct(flatten(parts.categories)))",
        "first_load_date": "get(parts.date, 0)",
        "last_load_date": "array_max(parts.date)",
    }

    def __init__(self, folder: Folder, allow_losses: bool = False):
        key = ["session_id"]
        table = VersionedTable(
            folder,
            self._STORED,
            key,
            clustered_by="end_time",
            deleted_if="step_length = 0",
        )
        super().__init__(folder, table, allow_losses)

    def read(self) -> DataFrame:
        return self._table.read().select(*self._SHOWN)

    def _merge(
        self, actions: DataFrame, restated_dates: Dates, keep: Materializer
    ) -> DataFrame:
        per_date = actions.filter(HAS_SESSION).groupBy("session_id", "date")
        parts = per_date.agg(
            *named_columns(**ACTION_AGGS, categories=CATEGORY_SET)
        ).groupBy("session_id")
        sessions = parts.agg(
            *named_columns(
                parts=f"sort_array(collect_list(struct({', '.join(self._PART)})))"
            )
        )
        if self._table.version:
            sessions = self._with_stored_parts(keep(sessions), restated_dates, keep)
        return sessions.select("*", *named_columns(**self._FROM_PARTS))

    def _with_stored_parts(
        self, incoming: DataFrame, restated_dates: Dates, keep: Materializer
    ) -> DataFrame:
        """Merge incoming and stored ``parts`` and return the changed sessions, with an empty array if none remain."""
        keys = incoming.select("session_id")
        if restated_dates:
            keys = keep(
                keys.union(self._table.keys_where(self._has_part_of(restated_dates)))
            )
        stored = self._table.read(keys).select(
            "session_id", *named_columns(stored_parts="parts")
        )
        retained_expr = f"filter(coalesce(stored_parts, array()), part -> ({is_in('part.date', restated_dates)}) IS NOT TRUE)"
        merged_expr = prevent_pushdown(
            f"sort_array(concat({retained_expr}, coalesce(parts, array())))"
        )
        joined = incoming.join(stored, "session_id", "full").selectExpr(
            "*", f"{merged_expr} AS merged"
        )
        return joined.filter("NOT (merged <=> stored_parts)").select(
            "session_id", *named_columns(parts="merged")
        )

    @staticmethod
    def _has_part_of(dates: Dates) -> Column:
        """Build a predicate for stored sessions with rows on any of ``dates``. The date bounds enable data skipping."""
        first_date = F.col("first_load_date")
        last_date = F.col("last_load_date")
        in_range = first_date.isNull()
        if non_null_dates := [date for date in dates if date is not None]:
            in_range |= (first_date <= max(non_null_dates)) & (
                last_date >= min(non_null_dates)
            )
        if None not in dates:
            in_range &= last_date >= min(non_null_dates)
        return in_range & F.expr(f"exists(parts.date, date -> {is_in('date', dates)})")


class DailyCategoryTable(IncrementalTable):
    """Daily category counts, partitioned as ``daily/action_day=<day>``. A load overwrites only affected partitions.

    A partition is recomputed from the totals of the last completed load, never from its own files, so retrying after a
    failure is idempotent. A partition with no remaining rows is overwritten with one placeholder row with a null
    category, which ``read`` filters out.
    """

    READS = (
        "action_time",
        "click_category_id",
        "order_category_ids",
        "pay_category_ids",
    )

    _MEASURES = (*CATEGORY_COUNTS, "late_touches")
    _COLUMNS = {
        "action_day": "date",
        "category_id": "bigint",
        **dict.fromkeys(_MEASURES, "bigint"),
    }

    def __init__(self, folder: Folder, allow_losses: bool = False):
        columns = {"date": "string", **self._COLUMNS}
        table = VersionedTable(
            folder / "totals", columns, ["action_day"], deleted_if="category_id IS NULL"
        )
        super().__init__(folder, table, allow_losses)
        self._daily = folder / "daily"

    def read(self) -> DataFrame:
        return read_or_empty(self._daily, self._COLUMNS).filter(
            "category_id IS NOT NULL"
        )

    def _merge(
        self, actions: DataFrame, restated_dates: Dates, keep: Materializer
    ) -> DataFrame:
        dated_actions = timed(actions).selectExpr(
            "*", f"{epoch_to_date('moment')} AS action_day"
        )
        late_count_expr = "IF(date > CAST(action_day AS STRING), count(*), 0)"
        incoming = keep(
            explode_category_events(dated_actions, ["date", "action_day"])
            .groupBy("date", "action_day", "category_id")
            .agg(*named_columns(**CATEGORY_COUNTS, late_touches=late_count_expr))
        )
        is_restated = is_in("date", restated_dates)
        stale_days = self._table.keys_where(is_restated).distinct()
        stored = self._table.read(
            incoming.select("action_day").union(stale_days).distinct()
        )
        per_date = incoming.unionByName(stored.filter(f"({is_restated}) IS NOT TRUE"))
        empty_days = stale_days.join(per_date, "action_day", "left_anti")
        per_date = per_date.unionByName(empty_days, allowMissingColumns=True)
        daily_totals = per_date.groupBy("action_day", "category_id").agg(
            *totals(*self._MEASURES)
        )
        replace_partitions(
            daily_totals.hint("rebalance", "action_day"), self._daily, "action_day"
        )
        return per_date
