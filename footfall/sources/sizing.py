"""Partition sizing that bounds the data per Spark task, regardless of input size."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

# Spark sizes partitions in compressed bytes, and log rows take about 15 times as much space during a sort.
TASK_BYTES = 16 << 20


@contextmanager
def bounded_tasks(source: DataFrame) -> Iterator[None]:
    """Temporarily configure Spark so that a larger ``source`` produces more tasks instead of larger ones.

    A scan task reads at most ``TASK_BYTES``, or one row group if that is larger. The initial shuffle partition count
    scales with the size of the tables that ``source`` reads, and small partitions are coalesced only up to
    ``TASK_BYTES``. Stricter session settings take precedence, and the original configuration is restored on exit.
    None of these settings affect query results.
    """
    spark = source.sparkSession
    sql_conf = spark._jsparkSession.sessionState().conf()
    overrides = {}
    if sql_conf.filesMaxPartitionBytes() > TASK_BYTES:
        overrides["spark.sql.files.maxPartitionBytes"] = TASK_BYTES
    if sql_conf.getConf(sql_conf.ADVISORY_PARTITION_SIZE_IN_BYTES()) > TASK_BYTES:
        overrides["spark.sql.adaptive.advisoryPartitionSizeInBytes"] = TASK_BYTES
    # Shuffle data compresses less well than the stored tables.
    num_partitions = 2 * _stored_bytes(source) // TASK_BYTES
    if sql_conf.numShufflePartitions() < num_partitions:
        overrides["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = (
            num_partitions
        )

    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _stored_bytes(frame: DataFrame) -> int:
    """Return the total size in bytes of the tables a DataFrame reads, ignoring Spark's default for unknown sizes."""
    default_size = (
        frame.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaves = frame._jdf.queryExecution().optimizedPlan().collectLeaves()
    nodes = (leaves.apply(index) for index in range(leaves.size()))
    sizes = (
        int(str(node.stats().sizeInBytes()))
        for node in nodes
        if node.nodeName().endswith("Relation")
    )
    return sum(size for size in sizes if size < default_size)
