"""Archive old sessions in full to limit the size of the live log, and erase accounts from both tiers."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from footfall.functions.columns import named_columns, totals
from footfall.functions.kinds import HAS_SESSION, LOAD_DATE
from footfall.functions.parsing import valid_date, parse_timestamp
from footfall.operators.joins import lookup_join
from footfall.sources import schemas
from footfall.sources.folders import Folder, ManagedFolder
from footfall.sources.listing import list_data_files
from footfall.sources.sizing import bounded_tasks
from footfall.sources.staging import Materializer, stage, workspace
from footfall.sources.tables import (
    COMPRESSION_CODEC,
    create_exact_log,
    create_table,
    literal_table,
)
from footfall.sources.versioned import CommitLog
from footfall.upkeep.accounts import (
    find_sessions_with_anonymous_rows,
    join_owners,
    verify_erasure,
)

_COLUMNS = schemas.INPUT_TABLES[schemas.LOG]
_STORAGE_TIERS = ("live", "archive")
_ERASURE_SCHEMA = {"user_id": "bigint", "tier": "string", "erased_rows": "bigint"}
_ROW_DATE_EXPR = (
    f"coalesce({valid_date('date')}, CAST({parse_timestamp('action_time')} AS DATE))"
)


class ArchiveError(RuntimeError):
    """The rows written during archival do not match the source rows."""


class ArchivedLog:
    """A log stored in two tiers, ``live`` and ``archive``, both holding unmodified rows in the raw schema.

    Archival writes the archived and retained rows to new folders, validates them and commits both atomically, so a
    failure at any point leaves each row in exactly one tier. Archival only appends to the archive, and an erasure
    replaces individual files using the same protocol. This class never deletes files: ``superseded_files`` lists the
    ones that the storage layer must expire.
    """

    def __init__(self, folder: Folder, original: DataFrame | None = None):
        """Open the log in ``folder``. If it does not exist yet, use ``original`` as the initial live tier."""
        self._folder = folder
        self._original = original
        self._ledger = CommitLog(folder / "_ledger")
        if original is None and not self._ledger.note:
            raise FileNotFoundError(f"No log has been archived in {folder.path}")

    def live(self) -> DataFrame:
        return (
            self._read(self._state["live"])
            if self._ledger.note
            else self._original.selectExpr(*_COLUMNS)
        )

    def archive(self) -> DataFrame:
        return self._read(self._state["archive"])

    def whole(self) -> DataFrame:
        """Union both tiers for tasks to query. Files are sorted by date, enabling data skipping on a task's range."""
        return self.live().union(self.archive())

    def add(self, rows: DataFrame, load: str) -> None:
        """Append rows to the live tier, unless a ``load`` with that name has already been committed."""
        state = self._state
        if load not in state["loads"]:
            load_folder = ManagedFolder(self._folder, "load")
            rows = rows.selectExpr(*_COLUMNS)
            create_exact_log(
                rows if self._ledger.note else self.live().union(rows), load_folder
            )
            state_updates = {
                "live": [*state["live"], load_folder.name],
                "loads": [*state["loads"], load],
                "cutoff": "",
            }
            self._ledger.record(**state | state_updates)

    def move_sessions_before(self, cutoff: date) -> None:
        """Archive every live session whose latest known date is before ``cutoff``.

        Rows are dated by ``date`` if it is valid, falling back to ``action_time``. Rows without a session are evaluated
        individually, and sessions without a known date stay live. On ``ArchiveError``, both tiers are left unchanged.
        """
        state, live_log = self._state, self.live()
        if cutoff.isoformat() <= state["cutoff"]:
            return
        output_folder = ManagedFolder(self._folder, f"before-{cutoff}")
        with workspace(self._folder.spark) as materialize, bounded_tasks(live_log):
            tiered = _with_tier(live_log, cutoff, materialize).sortWithinPartitions(
                "tier", "date"
            )
            tiered.write.partitionBy("tier").parquet(
                output_folder.path, compression=COMPRESSION_CODEC
            )
        live_paths, archive_paths = (
            [f"{output_folder.name}/{tier}"] if (output_folder / tier).exists() else []
            for tier in ("tier=live", "tier=archive")
        )
        verify_same_rows(live_log, self._read(live_paths + archive_paths))
        state_updates = {
            "live": live_paths,
            "archive": state["archive"] + archive_paths,
            "cutoff": cutoff.isoformat(),
        }
        self._ledger.record(**state | state_updates)

    def erase(self, accounts: DataFrame) -> None:
        """Delete the rows of each ``user_id`` in ``accounts`` from both tiers, rewriting only the affected files.

        A row is attributed to its ``user_id`` or, if that is null, to its session's user in either tier. Only
        ``user_id`` and ``session_id`` are read from unaffected files. On ``ErasureError``, both tiers are left
        unchanged. Rows are not physically deleted until the storage layer expires the ``superseded_files``.
        """
        if not self._ledger.note:
            self.add(self._read([]), load="")
        state = self._state
        erasure_folder = ManagedFolder(self._folder, "erasure")
        with workspace(self._folder.spark) as materialize, bounded_tasks(self.whole()):
            accounts, row_counts = materialize(
                accounts.select("user_id").distinct()
            ), materialize(self._rows_per_file())
            session_owners = materialize(
                find_sessions_with_anonymous_rows(row_counts, accounts)
            )
            matched = join_owners(
                row_counts, accounts, session_owners, "inner", spread="file"
            )
            erased_counts = materialize(
                matched.groupBy(*named_columns(user_id="owner"), "tier", "file").agg(
                    *named_columns(erased_rows="sum(rows)")
                )
            )
            affected_files = erased_counts.select("tier", "file").distinct().collect()
            for tier in {row.tier for row in affected_files}:
                affected_paths, unaffected_paths = self._divide(
                    state[tier],
                    {row.file for row in affected_files if row.tier == tier},
                )
                before = self._read(affected_paths)
                retained_rows = join_owners(
                    before, accounts, session_owners, "left_anti", spread="action_time"
                )
                verify_erasure(
                    before,
                    create_exact_log(retained_rows, erasure_folder / tier),
                    erased_counts.filter(f"tier = '{tier}'"),
                )
                state |= {tier: [*unaffected_paths, f"{erasure_folder.name}/{tier}"]}
            if affected_files:
                create_table(
                    erased_counts.groupBy("user_id", "tier").agg(
                        *totals("erased_rows")
                    ),
                    erasure_folder / "erased",
                )
                self._ledger.record(
                    **state
                    | {
                        "erasures": [
                            *state["erasures"],
                            f"{erasure_folder.name}/erased",
                        ]
                    }
                )

    def erased(self) -> DataFrame:
        """Return the ``live_rows`` and ``archived_rows`` deleted per affected account, summed over all erasures."""
        erased_count_aggs = named_columns(
            live_rows="sum(IF(tier = 'live', erased_rows, 0))",
            archived_rows="sum(IF(tier = 'live', 0, erased_rows))",
        )
        return (
            self._read(self._state["erasures"], _ERASURE_SCHEMA)
            .groupBy("user_id")
            .agg(*erased_count_aggs)
        )

    def superseded_files(self) -> DataFrame:
        """Return the ``path`` and ``size`` of files that are no longer referenced or were never committed.

        They may contain erased rows. Call only while no job is writing to the log, as in-progress files are listed too.
        """
        state = self._state
        all_files = list_data_files(self._folder.spark, [self._folder.path])
        active_paths = [
            (self._folder / path).path
            for state_key in (*_STORAGE_TIERS, "erasures")
            for path in state[state_key]
        ]
        unreferenced = (
            all_files.join(
                list_data_files(self._folder.spark, active_paths), "path", "left_anti"
            )
            if active_paths
            else all_files
        )
        return unreferenced.select("path", "size")

    def sizes(self) -> DataFrame:
        """Eagerly count each tier's rows and sessions per load date, using Spark tasks of bounded size."""
        combined = (
            self.live()
            .selectExpr("*", "true AS is_live")
            .union(self.archive().selectExpr("*", "false"))
        )
        row_counts = combined.groupBy(
            *named_columns(load_date=LOAD_DATE), "is_live", "session_id"
        ).count()
        sizes = row_counts.groupBy("load_date").agg(
            *named_columns(
                live_rows="sum(IF(is_live, count, 0))",
                archived_rows="sum(IF(is_live, 0, count))",
                live_sessions=f"count_if(is_live AND {HAS_SESSION})",
                archived_sessions=f"count_if(NOT is_live AND {HAS_SESSION})",
            )
        )
        with bounded_tasks(combined):
            return stage(sizes)

    @property
    def _state(self) -> dict:
        """The committed state: each tier's paths, past loads and erasures, and the last archival ``cutoff``."""
        return {
            "live": [],
            "archive": [],
            "loads": [],
            "erasures": [],
            "cutoff": "",
        } | self._ledger.note

    def _read(
        self, parts: list[str], columns: Mapping[str, str] = _COLUMNS
    ) -> DataFrame:
        spark = self._folder.spark
        if not parts:
            return literal_table(spark, columns)
        return spark.read.schema(schemas.to_ddl(columns)).parquet(
            *((self._folder / part).path for part in parts)
        )

    def _rows_per_file(self) -> DataFrame:
        """Count ``rows`` per session, user, ``tier`` and ``file``. File names are unique within a tier."""
        live, archive = (
            self._read(self._state[tier]).selectExpr(
                "session_id",
                "user_id",
                f"'{tier}' AS tier",
                "_metadata.file_name AS file" if self._state[tier] else "'' AS file",
            )
            for tier in _STORAGE_TIERS
        )
        return (
            live.union(archive)
            .groupBy(*live.columns)
            .agg(*named_columns(rows="count(*)"))
        )

    def _divide(
        self, parts: list[str], file_names: set[str]
    ) -> tuple[list[str], list[str]]:
        """Split a tier's paths into the files in ``file_names`` and the rest, expanding only folders with a match."""
        matched, unmatched = [], []
        for part in parts:
            if part.endswith(".parquet"):
                (
                    matched if (self._folder / part).name in file_names else unmatched
                ).append(part)
            elif file_names.isdisjoint(
                folder_files := (self._folder / part).names("*.parquet")
            ):
                unmatched.append(part)
            else:
                matched += [
                    f"{part}/{name}" for name in folder_files if name in file_names
                ]
                unmatched += [
                    f"{part}/{name}" for name in folder_files if name not in file_names
                ]
        return matched, unmatched


def verify_same_rows(before: DataFrame, after: DataFrame) -> None:
    """Raise ``ArchiveError`` unless both DataFrames have the same row count and checksum (sum of row hashes)."""
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = f"CAST(xxhash64({', '.join(f'{name}, {name} IS NULL' for name in before.columns)}) AS DECIMAL(38, 0))"
    signed = before.selectExpr("-1 AS rows", f"-{row_hash} AS hashes").union(
        after.selectExpr("1", row_hash)
    )
    row_count_diff, checksum_diff = signed.selectExpr(
        "sum(rows)", "sum(hashes)"
    ).first()
    if row_count_diff:
        raise ArchiveError(
            f"The written rows differ in number from the live log by {row_count_diff}"
        )
    if checksum_diff:
        raise ArchiveError("The written rows differ in content from the live log")


def _with_tier(log: DataFrame, cutoff: date, keep: Materializer) -> DataFrame:
    """Add a ``tier`` column with each row's target storage tier.

    Nearly every row's tier follows from its own date. Only the few sessions that mix old rows with newer or undated
    ones need a lookup, so the full rows are not shuffled as long as those sessions fit in a broadcast join.
    """
    is_old = f"{_ROW_DATE_EXPR} < DATE'{cutoff.isoformat()}'"
    sessions = (
        log.filter(HAS_SESSION)
        .selectExpr("session_id", f"{is_old} AS is_old")
        .groupBy("session_id")
    )
    session_flags = sessions.agg(
        *named_columns(
            moves="bool_and(is_old)",
            is_mixed="count_if(is_old) BETWEEN 1 AND count(*) - 1",
        )
    )
    mixed_sessions = keep(
        session_flags.filter("is_mixed").select("session_id", "moves")
    )
    joined = lookup_join(
        log, mixed_sessions, ["session_id"], "left", spread="action_time"
    )
    return joined.selectExpr(
        *log.columns, f"IF(coalesce(moves, {is_old}), 'archive', 'live') AS tier"
    )
