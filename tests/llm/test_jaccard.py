"""Test the Jaccard similarity join against an all-pairs comparison."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from footfall.graphs.components import connected_components
from footfall.llm import frames, jaccard, queries, voronoi
from footfall.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from tests.comparing import assert_matches_sql, rows_of
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    collect_and_check_passthrough,
    generate_words,
    inject_task_failures,
)


@pytest.fixture(scope="module")
def texts():
    """Build duplicates, near-threshold variants, sliding windows, templated texts and unrelated texts with a shared footer."""
    rng = random.Random(1)
    base, chain_words, template, footer = (
        generate_words(rng, length) for length in (120, 400, 100, 12)
    )
    word_lists = [base] * 80 + [
        apply_random_edits(rng, base, rng.randint(1, 3)) for _ in range(70)
    ]
    word_lists += [chain_words[start : start + 200] for start in range(0, 200, 5)]
    word_lists += [
        template + generate_words(rng, rng.randint(8, 22)) for _ in range(50)
    ]
    word_lists += [generate_words(rng, rng.randint(1, 40)) + footer for _ in range(40)]
    return dict(
        zip(rng.sample(range(-500, 500), len(word_lists)), map(" ".join, word_lists))
    )


def test_query_matches_sql(spark, corpus):
    assert assert_matches_sql(
        queries.jaccard_classes, queries.jaccard_classes(spark, corpus), corpus
    )


def test_split_and_tiled_regions_count_each_link_exactly_once(
    spark, texts, without_broadcast, monkeypatch
):
    monkeypatch.setattr(frames, "_BROADCAST_IDS", 0)
    clusters_df = cluster_near_duplicates(documents(spark, texts), capacity=12)
    assert {
        row[0]: row[1:] for row in clusters_df.collect()
    } == brute_force.cluster_by_jaccard(texts)


def test_clusters_are_unchanged_without_link_counts(spark, texts):
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), capacity=12, count_links=False
    )
    assert rows_of(clusters_df) == sorted(
        (doc_id, *row[:2])
        for doc_id, row in brute_force.cluster_by_jaccard(texts).items()
    )


def test_large_near_duplicate_cluster_is_connected_in_linear_time(spark, monkeypatch):
    original_reports = voronoi._reports
    comparisons = Counter()

    def count_comparisons(tiles_df, *args):
        pair_count_expr = (
            "pow(count_if(side = 0), 2) / 2 + count_if(side = 1) * count_if(side = 2)"
        )
        for area, _, count in (
            tiles_df.groupBy("area", "path").agg(F.expr(pair_count_expr)).collect()
        ):
            comparisons[area] += count
        return original_reports(tiles_df, *args)

    monkeypatch.setattr(voronoi, "_reports", count_comparisons)
    # Two areas of 400 and 1,600 sets. Each set lacks two of 100 elements, except one outlier per area that has no links.
    missing_expr = (
        "if(id IN (0, 400), sequence(1L, 25L), array(id % 50, 50 + id div 50))"
    )
    sets_df = spark.range(2000).selectExpr(
        "id", f"array_except(sequence(0L, 99L), {missing_expr}) AS elements"
    )
    areas_df = sets_df.selectExpr(
        "id",
        "bigint(size(elements)) AS size",
        "1L AS copies",
        "array(bigint(id >= 400)) AS areas",
    )
    with frames.workspace(spark) as materialize:
        roots_df = materialize(
            voronoi.connect_areas(sets_df, areas_df, 80, 64, materialize)
        )
        cluster_sizes_df = (
            connected_components(roots_df.selectExpr("node AS a", "root AS b"))
            .groupBy("component")
            .count()
        )
        assert rows_of(cluster_sizes_df, "count") == [(399,), (1599,)]
    assert comparisons[1] < 5 * comparisons[0] and comparisons[1] < 0.05 * 1600**2 / 2


def test_handles_custom_threshold_and_task_failures(spark, texts):
    clusters_df = cluster_near_duplicates(
        inject_task_failures(documents(spark, texts).select("doc_id", "text")),
        3,
        percent=65,
    )
    assert {
        row[0]: row[1:] for row in clusters_df.collect()
    } == brute_force.cluster_by_jaccard(texts, 3, 65)


def test_pages_differing_only_by_timestamp_are_compared_once(spark, monkeypatch):
    original_join_areas = jaccard.join_areas
    input_counts = []

    def record_input_count(sets_df, areas_df, *args):
        input_counts.append(areas_df.count())
        return original_join_areas(sets_df, areas_df, *args)

    monkeypatch.setattr(jaccard, "join_areas", record_input_count)
    page = " ".join(generate_words(random.Random(3), 40))
    texts = {doc_id: f"{page} at {doc_id // 2}" for doc_id in range(6000)} | {
        6000: page
    }
    clusters_df = cluster_near_duplicates(documents(spark, texts))
    assert rows_of(clusters_df, "component_id", "n_links") == [
        (0, 6000)
    ] * 6001 and input_counts == [2]


def test_windows_prune_most_comparisons_without_missing_pairs(monkeypatch):
    sets = voronoi._SetBatch.of(
        pa.table(
            {"id": range(600), "elements": [np.arange(500) + 2 * i for i in range(600)]}
        )
    )
    original_pairs_where = voronoi.linking.pairs_where
    comparisons = []

    def count_comparisons(mask, left, right):
        comparisons.append(mask.size)
        return original_pairs_where(mask, left, right)

    monkeypatch.setattr(voronoi.linking, "pairs_where", count_comparisons)
    all_indices = np.arange(600)
    pairs = np.sort(
        np.hstack(
            list(voronoi._find_similar_pairs(sets, all_indices, all_indices, 90))
        ),
        axis=0,
    )
    assert sorted(pairs.T.tolist()) == [
        [a, b] for a in range(600) for b in range(a + 1, min(a + 14, 600))
    ]
    assert sum(comparisons) < 600 * 600 / 4


def test_handles_edge_cases_and_threshold_boundary(spark):
    rng = random.Random(2)
    words = generate_words(rng, 400_000, vocabulary=10**6)
    rows = [
        (None, "a b"),
        (1, None),
        (2, None),
        (3, " \n"),
        (4, "A\x0bb"),
        (4, "A\x0bb"),
        (5, " a b "),
        (6, "a b a"),
    ]
    rows += [
        (7, "É"),
        (8, "é"),
        (9, "1 2 3 4 5 6 7 8 9"),
        (10, "1 2 3 4 5 6 7 8"),
        (11, "1 2 3 4 5 6 7"),
    ]
    rows += [
        (12, " ".join(words)),
        (13, " ".join(words[50_000:])),
        (14, " ".join(words[:300_000])),
    ]
    expected = brute_force.cluster_by_jaccard(dict(rows[1:]))
    assert [expected[doc_id][1] for doc_id in (2, 5, 6, 8, 10, 11, 13, 14)] == [
        2,
        4,
        6,
        8,
        9,
        11,
        12,
        14,
    ]
    assert rows_of(cluster_near_duplicates(documents(spark, rows))) == [
        (doc_id, *row) for doc_id, row in expected.items()
    ]

    deduplicated = collect_and_check_passthrough(
        drop_near_duplicates(documents(spark, rows[:-3]))
    )
    assert sorted((row.doc_id or 0) for row in deduplicated) == [
        0,
        1,
        2,
        3,
        4,
        6,
        7,
        8,
        9,
        11,
    ]


def test_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).count() == 0
