"""Build a SparkSession tuned for these jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_COMMON_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Reports share most of their stages, so compile the generated code once, regardless of its position in a plan.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.useIdInClassName": "false",
}

_LOCAL_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # No job adds classes to its session, so tasks can share one class loader and reuse compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Lets a file of a few megabytes be read by more than one core.
    "spark.sql.files.openCostInBytes": "1m",
    # Aggregated rows are few but fan out per analysis task after the shuffle, so even small shuffles should use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a SparkSession in local mode if ``local_cores`` is set, otherwise on the master passed to ``spark-submit``.

    Results do not depend on these settings: the library works with any session, in any time zone.
    """
    builder = SparkSession.builder.appName("footfall").config(map=_COMMON_CONF)
    if local_cores:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config("spark.sql.shuffle.partitions", local_cores)
            .config(map=_LOCAL_CONF)
        )
    return builder.config(map=dict(settings or {})).getOrCreate()
