"""Tests that skew-aware operators match their standard equivalents and balance work across partitions."""

import random
from collections import Counter
from itertools import combinations, permutations

import pytest

from footfall.operators import joins, pairs, patterns
from footfall.operators.joins import lookup_join
from footfall.operators.ranking import rank_all, rank_in_groups, top_rows
from footfall.operators.sequences import (
    SLICE_SECONDS,
    with_latest_marker,
    with_previous_event,
)
from footfall.sources.tables import literal_table
from tests.comparing import largest_share, rows_of


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one hot key and another third have a null key."""
    return spark.range(30_000, numPartitions=12).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(spark, skewed, without_broadcast, how):
    lookup_df = spark.range(0, 20_000, 2).selectExpr(
        "id AS key", "explode(array('a', 'b')) AS value"
    )
    salted_df = lookup_join(skewed, lookup_df, ["key"], how)
    assert "salt" in salted_df._jdf.queryExecution().optimizedPlan().toString()
    assert rows_of(salted_df) == rows_of(skewed.join(lookup_df, "key", how))


def test_salted_join_distributes_duplicate_rows_and_null_keys(
    spark, skewed, without_broadcast, settings
):
    settings("spark.sql.shuffle.partitions", 16)
    settings("spark.sql.adaptive.enabled", "false")
    joined_df = lookup_join(skewed, spark.range(30_000).toDF("key"), ["key"], "left")
    partition_sizes = Counter(
        row[0] for row in joined_df.selectExpr("spark_partition_id()").collect()
    )
    assert max(partition_sizes.values()) < 30_000 / 5


def test_salt_column_distributes_hot_key_from_single_partition(
    spark, without_broadcast, settings
):
    settings("spark.sql.shuffle.partitions", 16)
    settings("spark.sql.adaptive.enabled", "false")
    df = spark.range(30_000, numPartitions=3).selectExpr(
        "id", "IF(id < 10000, 0, id) AS key"
    )
    lookup_df = spark.range(0, 30_000, 2).selectExpr("id AS key", "-id AS value")
    joined_df = lookup_join(df, lookup_df, ["key"], "left", spread="id")
    assert rows_of(joined_df) == rows_of(df.join(lookup_df, "key", "left"))
    assert largest_share(joined_df.filter("value IS NULL OR value <= 0")) < 1 / 5


def test_unknown_salt_column_raises_even_without_hot_key(spark):
    with pytest.raises(ValueError, match="no column other"):
        lookup_join(spark.range(1), spark.range(1), ["id"], spread="other")


def test_literal_table_is_broadcast_only_when_small(
    spark, skewed, without_broadcast, monkeypatch
):
    def is_broadcast(num_rows):
        lookup_df = literal_table(
            spark, {"key": "bigint"}, [{"key": key} for key in range(num_rows)]
        )
        return (
            "Broadcast"
            in lookup_join(skewed, lookup_df, ["key"])
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )

    monkeypatch.setattr(joins, "_LITERAL_BYTES", 1000)
    assert is_broadcast(10) and not is_broadcast(1000)


@pytest.fixture
def scores(spark):
    return spark.range(5000, numPartitions=4).selectExpr(
        "id", "least(id % 9, 3) AS team", "hash(id) % 20 AS points"
    )


def test_distributed_ranking_matches_window_ranking(scores):
    overall_df = scores.selectExpr("*", "row_number() OVER (ORDER BY points DESC, id)")
    assert rows_of(rank_all(scores, ["points DESC", "id"], "place")) == rows_of(
        overall_df
    )
    by_team_df = scores.selectExpr(
        "*", "row_number() OVER (PARTITION BY team ORDER BY points DESC, id) AS place"
    )
    assert rows_of(
        rank_in_groups(scores, ["team"], ["points DESC", "id"], "place")
    ) == rows_of(by_team_df)
    for limit in (0, 3, 1500):
        top_df = top_rows(scores, ["team"], ["points DESC", "id"], limit, "place")
        assert rows_of(top_df) == rows_of(by_team_df.filter(f"place <= {limit}"))


def test_ranking_empty_input_returns_no_rows(scores):
    assert (
        rank_in_groups(scores.filter("id < 0"), ["team"], ["id"], "place").count() == 0
    )


@pytest.fixture
def events():
    """Return events on, adjacent to and away from time slice boundaries, including before the Unix epoch."""
    rng = random.Random(1)
    timestamps = [
        index * SLICE_SECONDS + offset
        for index in (-3, -1, 0, 1, 2, 40)
        for offset in (-1, 0, 1, 17)
    ]
    unique_events = {
        (rng.choice([0, 0, 0, *range(30)]), rng.choice(timestamps), rng.randrange(3))
        for _ in range(300)
    }
    return sorted(unique_events)


def test_previous_event_is_found_across_time_slices(spark, events):
    schema = {"key": "int", "moment": "bigint", "page": "int"}
    df = literal_table(spark, schema, [dict(zip(schema, event)) for event in events])
    expected = [
        (*event, prev[1:] if prev[0] == event[0] else None)
        for prev, event in zip([(None,), *events], events)
    ]
    assert rows_of(with_previous_event(df, ["key"], ["page"])) == expected


def test_latest_marker_is_forward_filled_across_time_slices(spark, events):
    schema = {"key": "int", "moment": "bigint", "note": "string"}
    rows = [
        (key, timestamp, f"at {timestamp}" if page == 0 else None)
        for key, timestamp, page in events
    ]
    df = literal_table(spark, schema, [dict(zip(schema, event)) for event in rows])

    def get_latest_marker(key, as_of):
        return max(
            (
                (ts, note)
                for row_key, ts, note in rows
                if row_key == key and note and ts <= as_of
            ),
            default=None,
        )

    actual = Counter(map(tuple, with_latest_marker(df, ["key"], "note").collect()))
    assert actual == Counter((*event, get_latest_marker(*event[:2])) for event in rows)


def make_baskets_df(spark, baskets):
    rows = [{"items": items, "weight": weight} for items, weight in baskets]
    return literal_table(spark, {"items": "array<bigint>", "weight": "bigint"}, rows)


@pytest.mark.parametrize("narrow_limit", [1, 6, 100])
def test_pair_counts_are_exact_for_any_basket_size_threshold(
    spark, monkeypatch, narrow_limit
):
    monkeypatch.setattr(pairs, "_TILE_SIDE", 16)
    rng = random.Random(2)
    items = [*range(-5, 45), 2**63 - 1]
    baskets = [
        (rng.sample(items, rng.choice([0, 1, 2, 3, 5, 9, 30])), rng.randint(1, 3))
        for _ in range(60)
    ]
    baskets += baskets[:5]
    pair_counts = Counter()
    for basket, weight in baskets:
        pair_counts.update(dict.fromkeys(permutations(basket, 2), weight))

    frequent = [
        (item, other, count)
        for (item, other), count in pair_counts.items()
        if item < other and count >= 7
    ]
    assert rows_of(
        pairs.count_pairs(make_baskets_df(spark, baskets), 7, narrow_limit)
    ) == sorted(frequent)

    top_pairs = []
    for item in items:
        cooccurring = sorted(
            (-count, other)
            for (first, other), count in pair_counts.items()
            if first == item
        )
        top_pairs += [
            (item, other, -count, rank)
            for rank, (count, other) in enumerate(cooccurring[:3], 1)
        ]
    assert rows_of(
        pairs.top_cooccurring_items(make_baskets_df(spark, baskets), 3, narrow_limit)
    ) == sorted(top_pairs)


def test_large_basket_is_not_truncated(spark):
    result_df = pairs.top_cooccurring_items(
        make_baskets_df(spark, [(list(range(5000)), 1), ([4998, 4999], 1)]), 1
    )
    expected = {item: (0, 1) for item in range(5000)} | {
        0: (1, 1),
        4998: (4999, 2),
        4999: (4998, 2),
    }
    assert {
        row.item: (row.other, row.together) for row in result_df.collect()
    } == expected


@pytest.mark.parametrize("narrow_limit", [2, 100])
def test_frequent_subsequences_are_exact(spark, without_broadcast, narrow_limit):
    rng = random.Random(4)
    sequences = [
        rng.sample(range(14), rng.choice([0, 1, 2, 3, 5, 14])) for _ in range(60)
    ] + [[3, 1, 2]] * 30
    support = Counter(
        pattern
        for seq in sequences
        for length in (2, 3)
        for pattern in combinations(seq, length)
    )
    df = patterns.find_frequent_subsequences(
        make_baskets_df(spark, [(seq, 1) for seq in sequences]), 5, narrow_limit
    )
    assert rows_of(df) == sorted(
        (list(pattern), count) for pattern, count in support.items() if count >= 5
    )


def test_patterns_from_one_long_sequence_are_distributed_across_partitions(
    spark, without_broadcast, settings
):
    settings("spark.sql.shuffle.partitions", 16)
    pairs_df = patterns.generate_ordered_pairs(
        make_baskets_df(spark, [(list(range(160)), 1)]).selectExpr(
            "*", "0L AS list_no"
        ),
        16,
    )
    assert (pairs_df.count(), patterns.extend_pairs_to_triples(pairs_df).count()) == (
        160 * 159 // 2,
        160 * 159 * 158 // 6,
    )
    assert (
        largest_share(pairs_df) < 1 / 5
        and largest_share(patterns.extend_pairs_to_triples(pairs_df)) < 1 / 5
    )
