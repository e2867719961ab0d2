"""Streaming file sources for the input tables."""

from __future__ import annotations

import json
import math
from functools import reduce

from pyspark.sql import DataFrame

from footfall.functions.columns import is_in
from footfall.sources import schemas
from footfall.sources.folders import Folder
from footfall.sources.shop import read_table, table_path
from footfall.sources.versioned import build_once

# Limits the work lost if the query is interrupted while processing a large backlog.
_MAX_FILES_PER_BATCH = 10_000
_FILE_PATH_COLUMN = "_metadata.file_path"
_SPLIT_MANIFEST = "cut.json"


def stream_table(
    data_dir: str, table: str, folder: Folder, min_batches: int = 3
) -> DataFrame:
    """Stream an input table with its declared schema, spreading the backlog over at least ``min_batches`` batches.

    A table stored as a directory is streamed in place, including files added later. Micro-batches consist of whole
    files, so if there are too few on the first run, they are split once into smaller files under ``folder``,
    preserving row order.
    """
    spark = folder.spark
    columns = schemas.INPUT_TABLES[table]
    source = Folder(spark, table_path(data_dir, table))

    def split_files_if_needed(split_folder: Folder) -> None:
        source_paths = []
        if source.file_count() <= 2 * min_batches:
            df = read_table(spark, data_dir, table)
            row_counts = dict(
                df.select(_FILE_PATH_COLUMN).groupBy("file_path").count().collect()
            )
            if source.is_file() or 0 < len(row_counts) < min_batches:
                source_paths = sorted(row_counts)
                rows_per_file = math.ceil(sum(row_counts.values()) / min_batches)
                df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                    (split_folder / "pieces").path
                )
        split_folder.create_file(_SPLIT_MANIFEST, json.dumps(source_paths))

    def read_file_stream(input_folder: Folder) -> DataFrame:
        max_files = min(
            max(input_folder.file_count() // min_batches, 1), _MAX_FILES_PER_BATCH
        )
        return (
            spark.readStream.schema(schemas.to_ddl(columns))
            .option("maxFilesPerTrigger", max_files)
            .parquet(input_folder.path)
        )

    split_folder = build_once(folder, split_files_if_needed)
    excluded_paths = json.loads(split_folder.read_text(_SPLIT_MANIFEST))
    streams = (
        [read_file_stream(split_folder / "pieces")]
        if (split_folder / "pieces").exists()
        else []
    )
    if not source.is_file():
        streams.append(
            read_file_stream(source)
            .filter(f"NOT {is_in(_FILE_PATH_COLUMN, excluded_paths)}")
            .selectExpr(*columns)
        )
    return reduce(DataFrame.union, streams)
