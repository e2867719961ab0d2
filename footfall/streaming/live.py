"""Base class and helpers for live tables, which pair a stateful streaming query with an idempotent sink."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from footfall.sources.folders import Folder
from footfall.sources.staging import staged
from footfall.sources.versioned import VersionedTable

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_START_LOCK = threading.Lock()

# The micro-batch timestamp, which is stable across replays. A key's first arrival time never changes, so sorting a
# table by it co-locates the few keys that are still active, and a batch scans only that range.
ARRIVAL = "unix_millis(current_timestamp()) AS arrival"
FIRST_SEEN = {"first_seen": "min(arrival)"}


class LiveTable(ABC):
    """A result table maintained by a streaming query, which resumes from its ``folder`` on restart.

    Spark's state store holds running aggregates and emits those updated by each micro-batch, and ``apply`` writes them.
    Late data must never be dropped, so there is no watermark: state grows with the number of keys, but not with the
    rows per key. State is kept on disk in RocksDB unless the session configures another state store provider.
    """

    # Compression codec for staged batches and stored tables. None uses the session default.
    CODEC: str | None = None

    def __init__(self, folder: Folder):
        self.folder = folder

    @abstractmethod
    def changes(self, stream: DataFrame) -> DataFrame:
        """Build the streaming query. Each micro-batch contains the new state of the updated keys."""

    @abstractmethod
    def apply(self, updates: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of updates. Must be idempotent, as Spark replays an interrupted batch on restart."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the currently stored result."""

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start the streaming query in the background, with a trigger such as ``processingTime="1 minute"``."""
        writer = (
            self.changes(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._take_batch)
        )
        writer = writer.option("checkpointLocation", (self.folder / "_stream").path)
        with _with_default_conf(stream.sparkSession, _ROCKSDB_STATE_CONF):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, then stop the query and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.read()

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # The state store only advances if the whole batch is computed, so stage it even if the tables already have it.
        with staged(batch_df, self.CODEC) as updates:
            self.apply(updates, batch_id)

    def _table(
        self,
        name: str,
        columns: Mapping[str, str],
        key: Sequence[str],
        sorted_by: str | None = None,
    ) -> VersionedTable:
        return VersionedTable(
            self.folder / name, columns, key, sorted_by, codec=self.CODEC
        )


def upsert_once(table: VersionedTable, updates: DataFrame, batch_id: int) -> None:
    """Upsert a micro-batch idempotently, skipping it if the table has already committed ``batch_id``."""
    if table.progress is None or table.progress < batch_id:
        table.upsert(updates, progress=batch_id)
    elif table.progress > batch_id:
        raise RuntimeError(
            f"The table is at batch {table.progress} but the stream at {batch_id}; was its state lost?"
        )


@contextmanager
def _with_default_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` for keys the session has not set. A query started in this context copies them."""
    with _START_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
