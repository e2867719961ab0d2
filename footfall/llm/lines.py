"""Line-level deduplication of boilerplate such as menus and footers, using only built-in Spark functions."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.frames import (
    TEXT_KEY,
    get_keyed_rows,
    get_keyed_texts,
    restore_columns,
    settle,
    text_or_empty,
    join_results,
    with_group_totals,
    workspace,
)
from footfall.llm.words import WHITE_SPACE


def drop_shared_lines(
    docs: DataFrame,
    min_documents: int = 3,
    min_length: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove lines duplicated across documents, and add ``n_lines`` (before removal) and ``n_dropped``.

    Texts are split on line feeds, and lines are compared after trimming whitespace and lower-casing A-Z. A line of at
    least ``min_length`` code points that occurs in at least ``min_documents`` documents is kept only in the one with
    the largest id. Only hashes and positions are aggregated; each text is shuffled once, to join the positions to drop.

    Every input row is returned. A null or empty text counts as one empty line and is unchanged; a text with all its
    lines removed becomes empty. Rows with the same id count as one document, and rows with a null id are excluded from
    deduplication. Other columns pass through unless they collide with an output column. Very long texts are split in
    full, and empty input gives empty output.
    """
    with workspace(docs.sparkSession) as materialize:
        lines = materialize(
            _hash_lines(get_keyed_texts(docs, id_column, text_column), min_length)
        )
        line_counts = with_group_totals(
            lines,
            ["line_hash"],
            "id",
            documents=("count(DISTINCT id)", "sum"),
            keeper=("max(id)", "max"),
        )
        duplicates = line_counts.filter(
            (F.col("documents") >= min_documents) & (F.col("id") != F.col("keeper"))
        )
        dropped_positions = settle(
            duplicates.groupBy(*TEXT_KEY).agg(
                F.collect_set("position").alias("dropped")
            )
        )

    text = F.col("row")[text_column]
    rows = join_results(get_keyed_rows(docs, id_column, text_column), dropped_positions)
    rows = rows.withColumn("lines", F.split(text_or_empty(text), "\n"))
    retained_lines = F.expr(
        "transform(array_except(sequence(0, size(lines) - 1), dropped), position -> lines[position])"
    )
    return restore_columns(
        rows,
        **{
            text_column: F.when(F.col("dropped").isNull(), text).otherwise(
                F.array_join(retained_lines, "\n")
            )
        },
        n_lines=F.size("lines").cast("long"),
        n_dropped=F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long"),
    )


def _hash_lines(texts: DataFrame, min_length: int) -> DataFrame:
    """Return the position and 128-bit hash of each line with at least ``min_length`` code points after trimming."""
    lines = texts.select(
        *TEXT_KEY, F.posexplode(F.split("text", "\n")).alias("position", "line")
    )
    trimmed = F.btrim("line", F.lit(WHITE_SPACE))
    long_lines = lines.filter(F.length(trimmed) >= min_length).withColumn(
        "line", trimmed
    )
    return long_lines.select(
        *TEXT_KEY,
        "position",
        F.unhex(F.md5(_ascii_lower(F.col("line")))).alias("line_hash"),
    )


def _ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. Pure ASCII text uses ``lower``, which is equivalent and much faster than ``translate``."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )
