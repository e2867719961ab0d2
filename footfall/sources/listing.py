"""Detect changes to a table from its file listing, without reading unchanged files."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from footfall.functions.columns import named_columns, totals
from footfall.sources.folders import Folder
from footfall.sources.schemas import LOG
from footfall.sources.shop import read_table, table_path
from footfall.sources.versioned import VersionedTable

_FILE_METADATA_EXPRS = {
    "path": "_metadata.file_path",
    "size": "_metadata.file_size",
    "modified": "unix_micros(_metadata.file_modification_time)",
}
_FILE_STATS_COLUMNS = {
    "path": "string",
    "date": "string",
    **dict.fromkeys(["size", "modified", "rows", "checksum"], "bigint"),
}


def list_table_files(
    spark: SparkSession, data_dir: str, tables: Iterable[str]
) -> DataFrame:
    """Return the ``path``, ``size`` and ``modified`` time of each file currently in the given input tables."""
    return list_data_files(spark, [table_path(data_dir, table) for table in tables])


def list_data_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Return the ``path``, ``size`` and ``modified`` time of each data file in ``paths``, listed recursively."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(paths)
        .select(*named_columns(**_FILE_METADATA_EXPRS))
    )


def fingerprint(spark: SparkSession, data_dir: str, tables: Iterable[str]) -> str:
    """Return a short hash that changes whenever a file in the given input tables is added, removed or rewritten."""
    return (
        list_table_files(spark, data_dir, tables)
        .selectExpr("lower(hex(coalesce(bit_xor(xxhash64(*)), 0)))")
        .first()[0]
    )


def count_and_checksum_aggs(columns: Sequence[str]) -> list[Column]:
    """Build aggregates for a ``rows`` count and a ``checksum`` of ``columns``, ignoring row order and file layout."""
    # Spark's hash skips nulls, so without the null flags a value could shift to the next column undetected.
    row_hash = (
        f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in columns)})"
        if columns
        else "0"
    )
    return named_columns(rows="count(*)", checksum=_wrapping_sum(row_hash))


def compute_stats_by_date(
    data_dir: str, folder: Folder, columns: Sequence[str] = ()
) -> DataFrame:
    """Incrementally compute the log's row count and checksum per ``date``, caching per-file stats in ``folder``.

    Only new or rewritten files are read, along with any modified after the oldest of them. A given ``folder`` must
    always be used with the same ``columns``.
    """
    spark = folder.spark
    stats_table = VersionedTable(folder, _FILE_STATS_COLUMNS, key=[])
    files = list_table_files(spark, data_dir, [LOG])
    cached_stats = stats_table.read().join(
        files, list(_FILE_METADATA_EXPRS), "left_semi"
    )
    changed_files = files.join(
        stats_table.read(), list(_FILE_METADATA_EXPRS), "left_anti"
    )
    (since,) = changed_files.selectExpr("min(modified)").first()
    if since is not None:
        # Read the log after listing it, so that every listed file is included even under concurrent appends.
        recent_df = read_table(spark, data_dir, LOG).filter(
            f"{_FILE_METADATA_EXPRS['modified']} >= {since:d}"
        )
        new_stats = recent_df.groupBy(
            *named_columns(path=_FILE_METADATA_EXPRS["path"]), "date"
        ).agg(*count_and_checksum_aggs(columns))
        stats_table.upsert(
            cached_stats.unionByName(changed_files.join(new_stats, "path", "left")),
            progress=since,
        )
        cached_stats = stats_table.read()
    return (
        cached_stats.filter("rows > 0")
        .groupBy("date")
        .agg(*totals("rows"), *named_columns(checksum=_wrapping_sum("checksum")))
    )


def _wrapping_sum(expr: str) -> str:
    """Build a SQL sum modulo 2^63. Unlike with XOR, duplicate rows do not cancel out."""
    return f"CAST(pmod(sum(CAST({expr} AS DECIMAL(28, 0))), {2**63}BD) AS BIGINT)"
