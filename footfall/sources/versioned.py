"""Parquet tables that let incremental jobs commit data and progress metadata atomically."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame

from footfall.functions.columns import is_in, named_columns, over
from footfall.sources.folders import Folder, ManagedFolder
from footfall.sources.lookups import LookupTable, look_up
from footfall.sources.schemas import to_ddl
from footfall.sources.tables import literal_table

ROWS_PER_INDEXED_FILE = 500_000

_MAX_LISTED_VALUES = 1000
_COMMIT_GLOB = "[0-9]*.json"
_KEY_INDEX = "_keys"


class CommitLog:
    """A single-writer log of numbered JSON commits. The latest commit holds the current state."""

    def __init__(self, folder: Folder):
        self._folder = folder
        latest_file = folder.last_name(_COMMIT_GLOB)
        self.length = int(latest_file.removesuffix(".json")) if latest_file else 0
        self.note: dict[str, Any] = (
            json.loads(folder.read_text(latest_file)) if latest_file else {}
        )

    def record(self, **note: Any) -> None:
        self._folder.create_file(f"{self.length + 1:012d}.json", json.dumps(note))
        self.length += 1
        self.note = note

    def notes(self, columns: Mapping[str, str]) -> DataFrame:
        """Return the given fields of every commit as a DataFrame."""
        if not self.length:
            return literal_table(self._folder.spark, columns)
        return self._folder.spark.read.schema(to_ddl(columns)).json(
            (self._folder / _COMMIT_GLOB).path, mode="FAILFAST"
        )


class VersionedTable:
    """A keyed, merge-on-read table whose update cost scales with the changed rows rather than the table size.

    Each update is written as a separate part and becomes visible once committed, so a failure leaves either the old
    or the new version. Readers resolve each key to its latest part. Every ``fan_in`` parts at one level are compacted
    into one at the next, so n updates leave about log n parts and rewrite each row about log n times. A table without
    key columns is fully overwritten by every update.

    Superseded parts written by this instance are deleted at the following compaction, giving readers time to finish.
    Parts from earlier runs are left for the storage layer to expire once the latest commit no longer references them.
    """

    def __init__(
        self,
        folder: Folder,
        columns: Mapping[str, str],
        key: Sequence[str],
        sorted_by: str | None = None,
        fan_in: int = 8,
        clustered_by: str | None = None,
        deleted_if: str = "false",
        codec: str | None = None,
    ):
        """Open the table, optionally with one of two data-skipping strategies for selective key lookups.

        Use ``sorted_by`` to sort parts by an integer column that is known to readers and never changes for a key.
        Otherwise, set ``clustered_by`` to a column with similar values for keys that are read together, such as last
        access time. Each part is then split into files by that column and gets an index from key hashes to files.

        Rows matching ``deleted_if`` are tombstones: they replace their key's rows and are hidden from readers.
        Tombstones are dropped by the first compaction that leaves no older part.
        """
        self._folder = folder
        self._columns = columns
        self._key = list(key)
        self._sorted_by = sorted_by
        self._clustered_by = clustered_by
        self._is_live = f"({deleted_if}) IS NOT TRUE"
        self._fan_in = fan_in
        self._codec = codec
        self._ledger = CommitLog(folder / "_ledger")
        self._written: dict[str, ManagedFolder] = {}

    @property
    def progress(self) -> Any:
        """The input progress recorded by the latest commit, or ``None`` for a new table."""
        return self._ledger.note.get("progress")

    @property
    def version(self) -> int:
        """The number of committed updates."""
        return self._ledger.length

    def history(self, progress_type: str) -> DataFrame:
        """Return the ``progress`` recorded by each commit as a DataFrame."""
        return self._ledger.notes({"progress": progress_type})

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered by ``keys``, a DataFrame of some or all key columns.

        Given all key columns, an indexed table reads only the files containing those keys. If ``keys`` also has the
        ``sorted_by`` column, row groups without matching values are skipped.
        """
        if keys is None or not self._parts:
            return self._current(self._stored(self._parts))
        use_index = self._clustered_by and set(self._key) <= set(keys.columns)
        stored = self._stored(self._files_holding(keys) if use_index else self._parts)
        if self._sorted_by in keys.columns:
            stored = stored.filter(self._holding(keys))
        return self._current(stored.join(keys, keys.columns, "left_semi"))

    def stretches(self, values: DataFrame) -> DataFrame:
        """Return a superset of the current rows whose ``sorted_by`` value is in ``values``, without a join."""
        return self._current(self._stored(self._parts).filter(self._holding(values)))

    def keys_where(self, condition: Column | str) -> DataFrame:
        """Return the keys of rows matching ``condition``, possibly including duplicates and superseded rows.

        Versions are not resolved, so the predicate is pushed down to the scan and no shuffle is needed.
        """
        return self._stored(self._parts).filter(condition).select(self._key)

    def upsert(self, rows: DataFrame, progress: Any) -> None:
        """Replace all stored rows for the keys in ``rows`` and record ``progress`` in the same commit."""
        version, old_parts = self.version + 1, self._parts
        cast_exprs = (
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in self._columns.items()
        )
        update = rows.selectExpr(*cast_exprs, f"{version}L AS version")
        retained, level = dict(old_parts) if self._key else {}, 0
        while list(retained.values()).count(level) >= self._fan_in - 1:
            retained, level = {
                part: lvl for part, lvl in retained.items() if lvl > level
            }, level + 1
        if level:
            update = self._latest(
                self._stored(old_parts.keys() - retained.keys()).unionByName(update)
            )
        if not retained:
            update = update.filter(self._is_live)
        if self._sorted_by:
            update = (update.orderBy if level else update.sortWithinPartitions)(
                self._sorted_by, *self._key
            )

        part = ManagedFolder(self._folder, f"v{version}")
        if self._clustered_by:
            self._write_indexed(update, part)
        else:
            update.write.parquet(part.path, compression=self._codec)
        self._ledger.record(parts={**retained, part.name: level}, progress=progress)
        if len(retained) < len(old_parts):
            for name in self._written.keys() - old_parts.keys():
                self._written.pop(name).remove()
        self._written[part.name] = part

    @property
    def _parts(self) -> dict[str, int]:
        """The compaction level of each active part."""
        return self._ledger.note.get("parts", {})

    @property
    def _key_hash(self) -> str:
        return f"xxhash64({', '.join(f'CAST({name} AS {self._columns[name]})' for name in self._key)})"

    def _write_indexed(self, rows: DataFrame, part: Folder) -> None:
        writer = rows.orderBy(self._clustered_by, *self._key).write
        writer.option("maxRecordsPerFile", ROWS_PER_INDEXED_FILE).parquet(
            part.path, compression=self._codec
        )
        index_cols = named_columns(
            key_hash=self._key_hash, file=f"concat('{part.name}/', _metadata.file_name)"
        )
        LookupTable.write(
            self._stored([part.name]).select(*index_cols),
            ["key_hash"],
            part / _KEY_INDEX,
        )

    def _files_holding(self, keys: DataFrame) -> list[str]:
        """Look up the files containing ``keys`` in the part indexes. Hash collisions only cause extra reads."""
        indexes = [
            LookupTable(self._folder / part / _KEY_INDEX) for part in self._parts
        ]
        entries = look_up(indexes, keys.select(*named_columns(key_hash=self._key_hash)))
        return [file for (file,) in entries.select("file").distinct().collect()]

    def _stored(self, parts: Collection[str]) -> DataFrame:
        spark = self._folder.spark
        columns = {**self._columns, "version": "bigint"}
        if not parts:
            return literal_table(spark, columns)
        return spark.read.schema(to_ddl(columns)).parquet(
            *((self._folder / part).path for part in parts)
        )

    def _holding(self, keys: DataFrame) -> str:
        """Build a pushdown predicate on the keys' ``sorted_by`` values: a list for the lowest, a range for the rest."""
        lowest = (
            keys.select(self._sorted_by)
            .distinct()
            .orderBy(self._sorted_by)
            .limit(_MAX_LISTED_VALUES)
        )
        values = [value for (value,) in lowest.collect()]
        range_clause = (
            f" OR {self._sorted_by} > {values[-1]:d}L"
            if len(values) == _MAX_LISTED_VALUES
            else ""
        )
        return is_in(self._sorted_by, values) + range_clause

    def _current(self, stored: DataFrame) -> DataFrame:
        current = (
            self._latest(stored).filter(self._is_live)
            if len(self._parts) > 1
            else stored
        )
        return current.selectExpr(*self._columns)

    def _latest(self, stored: DataFrame) -> DataFrame:
        ranked = stored.selectExpr(
            "*", f"rank() {over(self._key, ['version DESC'])} AS recency"
        )
        return ranked.filter("recency = 1").drop("recency")


def replace_table(rows: DataFrame, folder: Folder) -> DataFrame:
    """Atomically overwrite a table with ``rows``, which may be empty, and return the stored result."""
    columns = dict(rows.dtypes)
    VersionedTable(folder, columns, key=[]).upsert(rows, progress=columns)
    return read_current_table(folder)


def read_current_table(folder: Folder) -> DataFrame:
    """Read the latest table that ``replace_table`` wrote to ``folder``."""
    latest_commit = CommitLog(folder / "_ledger").note
    if not latest_commit:
        raise FileNotFoundError(f"No table has been stored in {folder.path}")
    return VersionedTable(folder, latest_commit["progress"], key=[]).read()


def build_once(folder: Folder, build_fn: Callable[[Folder], object]) -> Folder:
    """Return the subfolder populated by ``build_fn``, calling it only if no earlier build has completed."""
    commit_log = CommitLog(folder / "_ledger")
    if not commit_log.note:
        build_dir = f"build-{uuid.uuid4().hex}"
        build_fn(folder / build_dir)
        commit_log.record(complete=build_dir)
    return folder / commit_log.note["complete"]


def is_built(folder: Folder) -> bool:
    """Return whether ``build_once`` has completed in ``folder``."""
    return bool(CommitLog(folder / "_ledger").note)
