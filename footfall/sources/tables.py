"""Reading and writing plain Parquet tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.sources.folders import Folder
from footfall.sources.schemas import to_ddl
from footfall.sources.sizing import bounded_tasks

# Codec for large tables dominated by session IDs. Unlike Spark's default codec, it can compress random strings.
COMPRESSION_CODEC = "zstd"

# To avoid a shuffle, a date-partitioned log may have up to this many times the minimum number of files.
_SPARE_FILES = 3


def create_table(
    rows: DataFrame, folder: Folder, *partitions: str, codec: str | None = None
) -> DataFrame:
    """Write a new table and read it back. Fails if the folder exists, so input data is never overwritten."""
    rows.write.partitionBy(list(partitions)).parquet(folder.path, compression=codec)
    return folder.spark.read.schema(rows.schema).parquet(folder.path)


def needs_date_repartition(log: DataFrame) -> bool:
    """Return whether most partitions span many dates, so that a date-partitioned write would create small files."""
    with bounded_tasks(log):
        output_files = log.selectExpr("date", "spark_partition_id() AS part").distinct()
        min_files_expr = "approx_count_distinct(part) + approx_count_distinct(date)"
        return output_files.selectExpr(
            f"count(*) > {_SPARE_FILES} * ({min_files_expr})"
        ).first()[0]


def create_log(rows: DataFrame, folder: Folder) -> DataFrame:
    """Write log rows to a new table partitioned by ``date`` and read it back.

    An empty date is read back as null, because partition paths cannot distinguish the two. Neither falls within any
    task's date range.
    """
    with bounded_tasks(rows):
        return create_table(rows, folder, "date", codec=COMPRESSION_CODEC).select(
            rows.columns
        )


def create_exact_log(rows: DataFrame, folder: Folder) -> DataFrame:
    """Write log rows unchanged, preserving empty dates, to a new unpartitioned table and read it back.

    Each file is sorted by ``date``, which lets date filters skip Parquet pages and requires no shuffle.
    The amount of data each Spark task sorts is bounded.
    """
    with bounded_tasks(rows):
        return create_table(
            rows.sortWithinPartitions("date"), folder, codec=COMPRESSION_CODEC
        )


def replace_partitions(rows: DataFrame, folder: Folder, *partitions: str) -> None:
    """Overwrite only the partitions present in ``rows``, using dynamic partition overwrite without a shuffle."""
    writer = rows.write.partitionBy(*partitions).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(folder.path, mode="overwrite")


def read_or_empty(folder: Folder, columns: Mapping[str, str]) -> DataFrame:
    """Read the table in ``folder``, or return an empty DataFrame if it does not exist yet."""
    if not folder.exists():
        return literal_table(folder.spark, columns)
    return (
        folder.spark.read.schema(to_ddl(columns))
        .parquet(folder.path)
        .selectExpr(*(f"`{name}`" for name in columns))
    )


def literal_table(
    spark: SparkSession, columns: Mapping[str, str], rows: Sequence[Mapping] = ()
) -> DataFrame:
    """Create a small local relation of known size, which Spark reads without starting Python workers."""
    schema = StructType.fromDDL(to_ddl(columns))
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
