"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.columns import named_columns, over
from footfall.operators.joins import (
    estimate_size_bytes,
    lookup_join,
    get_shuffle_partitions,
)
from footfall.sources import staging
from footfall.sources.shipping import ship_library
from footfall.sources.staging import Materializer

# The document id plus a hash of its text, which distinguishes rows with the same id.
TEXT_KEY = ["id", "variant"]

_BROADCAST_IDS = 4_000_000
# Maximum on-disk size of the data that one task builds a hash table from.
_HASHED_BYTES = 8 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to Python workers and cap Arrow batches at a few megabytes, unless a limit is already set.

    With long texts, Spark's default batch size costs each worker and its JVM several times 64 MB of off-heap memory.
    """
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "3m")


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes a DataFrame as a table in the shared folder until the context exits."""
    with staging.workspace(spark) as store:

        def materialize(frame: DataFrame) -> DataFrame:
            with _eager_shuffle_cleanup(spark):
                return store(frame)

        yield materialize


def settle(frame: DataFrame) -> DataFrame:
    """Materialize a result in the shared folder so that it outlives the workspace it was computed in."""
    with _eager_shuffle_cleanup(frame.sparkSession):
        return staging.stage(frame)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as a write finishes instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def carrying(frame: DataFrame, **inputs: Column) -> DataFrame:
    """Select ``inputs`` and pack the original columns into a ``row`` struct to avoid clashes with internal names."""
    return frame.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in inputs.items()),
    )


def restore_columns(frame: DataFrame, **outputs: Column) -> DataFrame:
    """Unpack the columns packed by ``carrying`` and append ``outputs``, replacing same-named columns in place."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in frame.schema["row"].dataType.names
    }
    columns |= {name.lower(): column.alias(name) for name, column in outputs.items()}
    return frame.select(*columns.values())


def get_keyed_rows(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Return each document as a ``row`` struct with its ``TEXT_KEY``."""
    return carrying(
        docs,
        id=F.col(id_column).cast("long"),
        variant=F.hash(F.col(text_column).cast("string")),
    )


def get_keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Return the ``TEXT_KEY`` and ``text`` of documents with a non-null id. Null text becomes an empty string."""
    rows = get_keyed_rows(docs, id_column, text_column).filter("id IS NOT NULL")
    return rows.select(
        *TEXT_KEY, text_or_empty(F.col("row")[text_column]).alias("text")
    )


def join_texts(keys_df: DataFrame, texts: DataFrame) -> DataFrame:
    """Join a materialized table of ``TEXT_KEY`` values to their texts.

    If the ids are small enough to broadcast, texts are filtered first so that unmatched ones are not shuffled.
    """
    if keys_df.count() <= _BROADCAST_IDS:
        texts = texts.join(F.broadcast(keys_df.select("id")), "id", "left_semi")
    return texts.join(_hint_hash_join_if_small(keys_df), TEXT_KEY)


def join_results(rows: DataFrame, results: DataFrame) -> DataFrame:
    """Left join the output of ``get_keyed_rows`` to a materialized results table."""
    return rows.join(_hint_hash_join_if_small(results), TEXT_KEY, "left")


def _hint_hash_join_if_small(build_df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join only if each partition is small, since it avoids sorting the texts but cannot spill."""
    fits_in_memory = estimate_size_bytes(
        build_df
    ) <= _HASHED_BYTES * get_shuffle_partitions(build_df)
    return build_df.hint("shuffle_hash") if fits_in_memory else build_df


def with_lookup(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a materialized lookup table. Broadcast it if small, otherwise salt hot keys by row ``id``."""
    if estimate_size_bytes(lookup_df) <= _HASHED_BYTES:
        return rows.join(F.broadcast(lookup_df), list(on), how)
    return lookup_join(rows, lookup_df, on, how, spread="id")


def text_or_empty(text: Column) -> Column:
    """Cast to a valid UTF-8 string, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], spread: str, **aggregations: tuple[str, str]
) -> DataFrame:
    """Add group aggregates to every row without sending a large group to one task. Rows with null keys are dropped.

    Groups are salted by the ``spread`` column. Each aggregation is a partial aggregate expression paired with the
    function that merges the partials: ``size=("count(*)", "sum")``. ``rows`` is read twice, so materialize it first.
    """
    salted = rows.selectExpr(
        "*",
        f"CAST(pmod(xxhash64({spread}), {get_shuffle_partitions(rows)}) AS INT) AS salt",
    )
    partials = salted.groupBy(*keys, "salt").agg(
        *named_columns(
            **{name: partial_expr for name, (partial_expr, _) in aggregations.items()}
        )
    )
    total_columns = named_columns(
        **{
            name: f"{merge_function}({name}) {over(keys)}"
            for name, (_, merge_function) in aggregations.items()
        }
    )
    return salted.join(
        partials.select(*keys, "salt", *total_columns), [*keys, "salt"]
    ).drop("salt")
