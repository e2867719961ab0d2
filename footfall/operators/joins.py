"""Skew-aware joins between a large DataFrame and a lookup table."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import named_columns
from footfall.sources.staging import Materializer, stage

_SAMPLE_FRACTION = 0.01
# Keys that appear at most this many times in the sample have too few rows to cause skew.
_SAMPLE_NOISE_THRESHOLD = 5
_LITERAL_BYTES = 8 << 20
_BLOOM_FILTER_WORDS = 1 << 19


def get_shuffle_partitions(frame: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's Spark session."""
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(frame: DataFrame) -> int:
    """Return Spark's size estimate for a DataFrame, which for a stored table is based on its file sizes."""
    return int(str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    skew_like: DataFrame | None = None,
    keep: Materializer | None = None,
    spread: str | None = None,
) -> DataFrame:
    """Join ``rows`` to a smaller ``lookup``; ``how`` is inner, left, left_semi or left_anti.

    A small literal table is broadcast explicitly, and a lookup within the broadcast threshold is left to Spark; neither
    case shuffles ``rows``. For larger lookups, each hot key is salted across several partitions and its lookup rows are
    replicated to all of them.

    Hot keys are detected by sampling ``rows``. If ``rows`` is expensive to compute twice, pass a cheaper DataFrame with
    the same hot keys as ``skew_like``, or pass ``keep`` to materialize it first.

    The salt is derived from each row's input partition id. If ``spread`` names a column that varies within a hot key,
    it is hashed into the salt too, so the key is split evenly even when all its rows are in one input partition.
    """
    if spread and spread not in rows.columns:
        raise ValueError(f"The rows have no column {spread} to spread a hot key by")
    on = list(on)
    lookup_bytes = estimate_size_bytes(lookup)
    if lookup_bytes <= _LITERAL_BYTES and _is_local_relation(
        lookup._jdf.queryExecution().optimizedPlan()
    ):
        return rows.join(F.broadcast(lookup), on, how)
    if (
        lookup_bytes
        <= rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    ):
        return rows.join(lookup, on, how)

    rows = keep(rows) if keep else rows
    num_salts_expr = hot_key_ways(rows if skew_like is None else skew_like, on)
    if num_salts_expr is None:
        return rows.join(lookup, on, how)
    # The partition id can separate even identical rows and, unlike a random salt, is stable across task retries.
    salt_expr = (
        f"hash(spark_partition_id(), {spread})" if spread else "spark_partition_id()"
    )
    salted = rows.selectExpr("*", f"pmod({salt_expr}, {num_salts_expr}) AS salt")
    return salted.join(explode_salts(lookup, num_salts_expr), [*on, "salt"], how).drop(
        "salt"
    )


def split_by_bloom_filter(
    rows: DataFrame, hashes: DataFrame, on: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into those whose 64-bit hash ``on`` may be in ``hashes``, and the rest.

    Each hash sets three bits in a bounded-size Bloom filter, which is broadcast. The first result contains every match
    plus false positives, which increase as the filter fills up, so it still needs an exact comparison.
    """
    word_index_expr = f"pmod({on}, {_BLOOM_FILTER_WORDS})"
    bitmask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright({on}, {shift}) & 63))" for shift in (40, 46, 52)
    )
    bloom_filter = stage(
        hashes.groupBy(*named_columns(sieve_word=word_index_expr)).agg(
            *named_columns(sieve_bits=f"bit_or({bitmask_expr})")
        )
    )
    joined = rows.selectExpr("*", f"{word_index_expr} AS sieve_word").join(
        F.broadcast(bloom_filter), "sieve_word", "left"
    )
    might_contain = f"(({bitmask_expr}) & ~coalesce(sieve_bits, 0L)) = 0"
    return joined.filter(might_contain).select(rows.columns), joined.filter(
        f"({might_contain}) IS NOT TRUE"
    ).select(rows.columns)


def hot_key_ways(rows: DataFrame, on: Sequence[str]) -> str | None:
    """Return a SQL expression for the number of salts per join key, or ``None`` if ``rows`` has no hot keys."""
    map_entries = ", ".join(
        f"{key_hash}L, {num_salts}"
        for key_hash, num_salts in _find_skewed_keys(rows, on).items()
    )
    return (
        f"coalesce(try_element_at(map({map_entries}), {_key_hash(on)}), 1)"
        if map_entries
        else None
    )


def explode_salts(lookup: DataFrame, num_salts_expr: str) -> DataFrame:
    """Replicate each lookup row once per ``salt`` value of its join key."""
    return lookup.selectExpr("*", f"explode(sequence(0, {num_salts_expr} - 1)) AS salt")


def _is_local_relation(plan) -> bool:
    """Return whether a plan is a LocalRelation (as from ``literal_table`` or a bounded ``stage``) or a union of them."""
    if plan.nodeName() == "Union":
        return all(
            _is_local_relation(plan.children().apply(index))
            for index in range(plan.children().size())
        )
    return plan.nodeName() == "LocalRelation"


def _find_skewed_keys(rows: DataFrame, on: Sequence[str]) -> dict[int, int]:
    """Map the hash of each key larger than half a shuffle partition to the salt count that brings it below that size.

    Sampling only affects how the join is balanced, never its result.
    """
    num_half_partitions = 2 * get_shuffle_partitions(rows)
    sample = rows.selectExpr(f"{_key_hash(on)} AS key").sample(
        fraction=_SAMPLE_FRACTION, seed=0
    )
    top_key_counts = dict(
        sample.rollup("key")
        .count()
        .orderBy(F.desc("count"))
        .limit(num_half_partitions + 1)
        .collect()
    )
    sample_size = top_key_counts.pop(None, 0)
    skew_threshold = max(sample_size / num_half_partitions, _SAMPLE_NOISE_THRESHOLD)
    return {
        key: math.ceil(count * num_half_partitions / sample_size)
        for key, count in top_key_counts.items()
        if count > skew_threshold
    }


def _key_hash(on: Sequence[str]) -> str:
    return f"xxhash64({', '.join(on)})"
