"""Audit how filters overlap: which rows each removes and which were already removed, for every filter permutation.

A document's outcome under any permutation is determined by its *mask*, a bitmask of the filters it fails. Each mask
therefore maps to a packed integer with a 64-bit counter per permutation, step and metric. Adding these integers updates
all counters at once, so a group's report is a single sum and documents are never replicated per permutation.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from footfall.functions.columns import prevent_pushdown, named_columns
from footfall.llm.frames import (
    prepare_workers,
    restore_columns,
    settle,
    text_or_empty,
    with_group_totals,
    workspace,
)

MAX_FILTERS = 6
MAX_TRACKED = 8

_COUNTER_DTYPE = np.dtype("<i8")


def evaluate_quality_filters(
    docs: DataFrame,
    min_words: int = 50,
    min_distinct_percent: int = 65,
    max_capital_percent: int = 5,
    symbols: str = "[#$%&*|]",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Replace the text column with five boolean flags, each true if the full text fails that quality filter.

    ``too_short``: fewer than ``min_words`` words. ``repetitive``: under ``min_distinct_percent`` of the words are
    distinct (case-sensitive). ``shouting``: over ``max_capital_percent`` of the code points are A-Z. ``has_symbols``:
    contains a match for the regex ``symbols``. ``is_copy``: a document with a smaller id has the same text, regardless
    of which filters that document fails.

    Null text is treated as empty, so it is too short and duplicates any earlier empty text. Identical rows are all
    retained and are not flagged as copies of each other. Rows with a null id are excluded from duplicate detection.
    Empty input gives empty output. Other columns pass through unless their names collide with a flag. Texts of any
    length are read once and never shuffled.
    """
    passthrough_columns = (
        F.col(f"`{name.replace('`', '``')}`") for name in docs.drop(text_column).columns
    )
    texts = docs.select(
        F.struct(*passthrough_columns).alias("row"),
        F.col(id_column).alias("id"),
        text_or_empty(F.col(text_column)).alias("text"),
    )
    words = prevent_pushdown(r"regexp_extract_all(text, r'\S+', 0)")
    num_words = F.size("words").cast("long")
    num_distinct = F.size(F.array_distinct("words")).cast("long")
    num_uppercase = F.regexp_count("text", F.lit("[A-Z]")).cast("long")
    num_code_points = F.length("text").cast("long")
    flags = {
        "too_short": num_words < min_words,
        "repetitive": 100 * num_distinct < min_distinct_percent * num_words,
        "shouting": 100 * num_uppercase > max_capital_percent * num_code_points,
        "has_symbols": F.col("text").rlike(symbols),
    }
    flagged_docs = texts.selectExpr("*", f"{words} AS words").select(
        "row",
        "id",
        *named_columns(
            digest="unhex(sha2(text, 256))", serial="monotonically_increasing_id()"
        ),
        *(flag.alias(name) for name, flag in flags.items()),
    )
    with workspace(docs.sparkSession) as materialise:
        grouped = with_group_totals(
            materialise(flagged_docs), ["digest"], "serial", first=("min(id)", "min")
        )
        is_duplicate = F.expr("(id > first) IS TRUE")
        return settle(
            restore_columns(
                grouped, **{name: F.col(name) for name in flags}, is_copy=is_duplicate
            )
        )


def audit_filters(
    df: DataFrame,
    fails: Mapping[str, Column],
    part: Column,
    tracked: Mapping[str, Column] | None = None,
    separator: str = "",
) -> DataFrame:
    """Return metrics per ``part``, ``filter_order`` (names in ``fails`` joined by ``separator``) and 1-based ``step``.

    For each ``part`` group, count the rows that are ``kept`` after the step, ``removed`` by it, ``redundant`` (fail its
    filter but were already removed) and ``unique_fails`` (fail only its filter). Each ``tracked`` condition adds a
    count of the removed rows that satisfy it. ``shapley`` is the number of rows the step's filter removes, summed over
    all permutations: its Shapley value times the number of permutations.

    Null conditions are treated as false, and a null ``part`` as an empty string. Duplicate rows all count, zero counts
    are included, and empty input gives empty output. Each group shuffles at most one count per mask and task,
    regardless of its size.
    """
    tracked = tracked or {}
    if not 0 < len(fails) <= MAX_FILTERS or len(tracked) > MAX_TRACKED:
        raise ValueError(
            f"An audit takes 1 to {MAX_FILTERS} filters and at most {MAX_TRACKED} tracked conditions"
        )
    counters = PackedCounters(len(fails), len(tracked))
    metric_names = ["kept", "removed", "redundant", "unique_fails", *tracked, "shapley"]
    key_fields = [
        ("part", pa.string()),
        ("filter_order", pa.string()),
        ("step", pa.int32()),
    ]
    schema = pa.schema([*key_fields, *((name, pa.int64()) for name in metric_names)])
    orderings = [
        separator.join(ordering) for ordering in permutations(fails) for _ in ordering
    ]
    steps = [i % len(fails) + 1 for i in range(len(orderings))]

    def build_report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_arrays = [pa.array(orderings), pa.array(steps, pa.int32())]
        for batch in batches:
            for group_name, masks, counts in zip(*batch.to_pydict().values()):
                metrics = counters.unpack(counters.total(zip(masks, counts)))
                yield pa.record_batch(
                    [pa.repeat(group_name, len(orderings)), *key_arrays, *metrics],
                    schema=schema,
                )

    bits = (
        F.when(cond, 1 << bit).otherwise(0)
        for bit, cond in enumerate([*fails.values(), *tracked.values()])
    )
    mask_counts = df.groupBy(
        text_or_empty(part).alias("part"), sum(bits).alias("mask")
    ).count()
    groups = mask_counts.groupBy("part").agg(
        *named_columns(tallies="collect_list(struct(mask, count))")
    )
    prepare_workers(df.sparkSession)
    return groups.select("part", "tallies.mask", "tallies.count").mapInArrow(
        build_report, from_arrow_schema(schema)
    )


@dataclass(frozen=True)
class PackedCounters:
    """Layout of the packed counters. A mask has one bit per filter, followed by one per ``tracked`` condition."""

    filters: int
    tracked: int

    def total(self, mask_counts: Iterable[tuple[int, int]]) -> int:
        """Sum the packed counters for the given (mask, document count) pairs."""
        mask_counts = list(mask_counts)
        # A document adds at most the number of permutations to a counter, so below this bound none can overflow.
        if (
            sum(count for _, count in mask_counts) * math.factorial(self.filters)
            > np.iinfo(_COUNTER_DTYPE).max
        ):
            raise OverflowError("The counts of one part do not fit 64 bits")
        return sum(
            count * _pack_counters(mask, self.filters, self.tracked)
            for mask, count in mask_counts
        )

    def unpack(self, total: int) -> np.ndarray:
        """Unpack the counters into an array with one row per metric and one column per permutation and step."""
        shape = (5 + self.tracked, math.factorial(self.filters) * self.filters)
        return np.frombuffer(
            total.to_bytes(math.prod(shape) * _COUNTER_DTYPE.itemsize, "little"),
            _COUNTER_DTYPE,
        ).reshape(shape)


@lru_cache(maxsize=256)
def _pack_counters(mask: int, filters: int, tracked: int) -> int:
    """Return the packed counters for a single document with the given mask."""
    bits = mask >> np.arange(filters + tracked) & 1
    orderings = np.array(list(permutations(range(filters))))
    failures = bits[orderings]
    cumulative_failures = failures.cumsum(axis=1)
    removed = failures * (cumulative_failures == 1)
    metrics = [
        cumulative_failures == 0,
        removed,
        failures - removed,
        failures * (bits[:filters].sum() == 1),
        *(removed * bit for bit in bits[filters:]),
        np.bincount(orderings.ravel(), removed.ravel())[orderings],
    ]
    return int.from_bytes(np.array(metrics).astype(_COUNTER_DTYPE).tobytes(), "little")
