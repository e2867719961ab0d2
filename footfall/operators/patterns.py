"""Frequent sequential pattern mining for short patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from footfall.functions.columns import named_columns
from footfall.operators.joins import lookup_join, get_shuffle_partitions
from footfall.operators.pairs import NARROW_LIMIT, count_pairs
from footfall.sources.staging import stage


def find_frequent_subsequences(
    sequences: DataFrame, min_count: int, narrow_limit: int = NARROW_LIMIT
) -> DataFrame:
    """Find each ordered ``pattern`` of two or three items that occurs in at least ``min_count`` sequences, gaps allowed.

    A sequence is an array of distinct ``items``. Every pair within a frequent pattern is itself frequent (the Apriori
    property), so frequent pairs are found first. Triples are built by joining a sequence's frequent pairs on the middle
    item. Rows hold items rather than whole sequences, so a long sequence is spread over up to one task per middle item.
    """
    distinct_sequences = (
        sequences.filter("size(items) > 1")
        .groupBy("items")
        .agg(*named_columns(weight="count(*)"))
    )
    distinct_sequences = stage(
        distinct_sequences.selectExpr("*", "monotonically_increasing_id() AS list_no")
    )
    frequent_pairs = count_pairs(
        distinct_sequences.drop("list_no"), min_count, narrow_limit
    )
    candidate_pairs = stage(
        frequent_pairs.selectExpr(
            "stack(2, item, other, other, item) AS (first, second)"
        )
    )

    pairs = stage(
        lookup_join(
            generate_ordered_pairs(distinct_sequences, narrow_limit),
            candidate_pairs,
            ["first", "second"],
            "left_semi",
        )
    )
    triples = lookup_join(
        extend_pairs_to_triples(pairs),
        candidate_pairs.toDF("first", "third"),
        ["first", "third"],
        "left_semi",
    )
    return (
        triples.unionByName(pairs, allowMissingColumns=True)
        .groupBy("first", "second", "third")
        .agg(*named_columns(lists="sum(weight)"))
        .filter(f"lists >= {min_count:d}")
        .selectExpr("array_compact(array(first, second, third)) AS pattern", "lists")
    )


def generate_ordered_pairs(sequences: DataFrame, tile_size: int) -> DataFrame:
    """Explode each sequence into all pairs where ``first`` precedes ``second``, in square tiles of side ``tile_size``."""
    stop_and_step = f"size(items), {tile_size}"
    return (
        sequences.selectExpr("*", f"explode(sequence(1, {stop_and_step})) AS row_start")
        .selectExpr(
            "*", f"explode(sequence(row_start, {stop_and_step})) AS column_start"
        )
        .selectExpr(
            "* EXCEPT (items)",
            f"slice(items, row_start, {tile_size}) AS firsts",
            f"slice(items, column_start, {tile_size}) AS seconds",
        )
        .repartition(
            get_shuffle_partitions(sequences), "list_no", "row_start", "column_start"
        )
        .selectExpr("*", "posexplode(firsts) AS (row_no, first)")
        .selectExpr("*", "posexplode(seconds) AS (column_no, second)")
        .filter("row_start + row_no < column_start + column_no")
        .select("list_no", "weight", "first", "second")
    )


def extend_pairs_to_triples(pairs: DataFrame) -> DataFrame:
    """Self-join pairs within each sequence, matching (a, b) with (b, c) to add c as the ``third`` item."""
    join_keys = ["list_no", "second"]
    next_pairs = pairs.selectExpr("list_no", "first AS second", "second AS third")
    return pairs.repartition(get_shuffle_partitions(pairs), *join_keys).join(
        next_pairs.hint("shuffle_hash"), join_keys
    )
