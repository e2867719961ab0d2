"""Helpers for materializing intermediate results. All of them tolerate executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from footfall.sources.folders import scratch_folder, shared_root, staging_folder
from footfall.sources.tables import create_table

Materializer = Callable[[DataFrame], DataFrame]

_MAX_LITERAL_ROWS = 50_000


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared checkpoint directory to truncate its lineage."""
    spark = frame.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark))
    return frame.checkpoint()


def stage(frame: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so that downstream joins have accurate size statistics.

    The staging table is deleted when the application exits. For a narrow DataFrame with a guaranteed row bound, pass
    ``max_rows``: if the bound is small enough, the result is held as a local relation instead.
    """
    spark = frame.sparkSession
    if max_rows is not None and max_rows <= _MAX_LITERAL_ROWS:
        return spark.createDataFrame(frame.toArrow(), frame.schema)
    folder = staging_folder(spark)
    staged_df = create_table(frame, folder)
    folder.remove_at_exit()
    return staged_df


@contextmanager
def workspace(spark: SparkSession, codec: str | None = None) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames like ``stage``. Its tables are deleted when the context exits."""
    with scratch_folder(spark) as folder:
        yield lambda frame: create_table(frame, folder / uuid.uuid4().hex, codec=codec)


@contextmanager
def staged(frame: DataFrame, codec: str | None = None) -> Iterator[DataFrame]:
    """Stage a DataFrame until the context exits, so that long-running streams do not accumulate staging files."""
    with workspace(frame.sparkSession, codec) as materialize:
        yield materialize(frame)
