"""Test near-duplicate detection and nearest-neighbour search against brute-force all-pairs results."""

import math
from collections import defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from footfall.llm import quantisation, queries
from footfall.llm.codes import (
    SIGNATURE_BITS,
    TablePlan,
    extract_table_keys,
    learn_directions,
    learn_rotation,
)
from footfall.llm.forest import (
    SearchParams,
    PrefixForest,
    find_nearest_neighbours,
    select_valid_vectors,
)
from footfall.llm.frames import settle
from footfall.llm.prefixes import STRING_BITS, RoutingIndex
from footfall.llm.quantisation import cluster_near_duplicate_vectors, table_entries
from footfall.llm.vectors import normalise_rows
from footfall.sources.shop import table_path
from tests.comparing import list_parquet_files, rows_of
from tests.llm import brute_force
from tests.llm.corpora import table, inject_task_failures

EMBEDDING_SCHEMA = {"vec_id": "bigint", "embedding": "array<double>", "label": "int"}
INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [math.nan, 1.0],
    [-math.inf, 1.0],
]
EDGE_CASE_ROWS = [
    *(
        (10 + 2 * i + copy, vector, 0)
        for i, vector in enumerate(INVALID_VECTORS)
        for copy in (0, 1)
    ),
    *[
        (None, [1.0, 0.0], 0),
        (1, [1.0, 0.0], 0),
        (1, [1.0, 0.0], 0),
        (1, None, 0),
        (2, [1e150, 1e149], 0),
    ],
    *[
        (3, [1.0, 0.0], None),
        (4, [1.0, 0.0], None),
        (5, [1.0, 0.0], 1),
        (6, [-1.0, 0.0], 0),
    ],
    *[(7, [1.0, 0.0, 0.0], 0), (8, [1.0, 0.0, 0.0], 0), (9, [2.0, 0.0, 0.1], 0)],
]


def vectors(spark, matrix, labels):
    return table(
        spark,
        EMBEDDING_SCHEMA,
        zip(range(len(matrix)), matrix.tolist(), labels.tolist()),
    )


def generate_cluster(rng, num_rows, cosine, length=64):
    """Generate unit vectors whose pairwise cosine similarity is approximately ``cosine``."""
    centre, noise = (
        normalise_rows(rng.standard_normal((count, length))) for count in (1, num_rows)
    )
    return normalise_rows(math.sqrt(cosine) * centre + math.sqrt(1 - cosine) * noise)


def partners(unit_vectors, targets, cosine=0.935):
    """Rotate each unit vector towards its target so that its cosine similarity to the original is ``cosine``."""
    orthogonal = normalise_rows(
        targets - (targets * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def compute_link_recall(actual, matrix, labels):
    """Check for false or double-counted links, then return the fraction of true links found."""
    expected = brute_force.cluster_by_cosine(range(len(matrix)), matrix, labels)
    assert len(actual) == len(matrix)
    for row in actual:
        assert (
            row.n_links <= expected[row.vec_id][1]
            and expected[row.component_id][0] == expected[row.vec_id][0]
        )
    return sum(row.n_links for row in actual) / sum(
        n_links for _, n_links in expected.values()
    )


@pytest.mark.parametrize("offset, capacity", [(0, 40), (1.2, 1024)])
def test_finds_near_threshold_links_without_duplicates_or_false_positives(
    spark, without_broadcast, offset, capacity
):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((150, 32)) + offset
    cluster_ids = np.concatenate([np.zeros(90, int), np.repeat(np.arange(1, 150), 3)])
    matrix = centres[cluster_ids] + 0.26 * math.hypot(1, offset) * rng.standard_normal(
        (len(cluster_ids), 32)
    )
    matrix = np.vstack([matrix, matrix[[100] * 200]])
    labels = np.append(np.arange(len(cluster_ids)) % 7 // 6, [0] * 200)
    actual = cluster_near_duplicate_vectors(
        vectors(spark, matrix, labels), label_column="label", capacity=capacity
    ).collect()
    expected = brute_force.cluster_by_cosine(range(len(matrix)), matrix, labels)
    assert len(actual) == len(matrix)
    for row in actual:
        assert (
            row.n_links <= expected[row.vec_id][1]
            and expected[row.component_id][0] == expected[row.vec_id][0]
        )
        assert row.kept == (row.vec_id == row.component_id)
    assert (
        np.mean(
            [(row.component_id, row.n_links) == expected[row.vec_id] for row in actual]
        )
        > 0.97
    )


def test_pairs_are_counted_once_at_low_threshold(spark):
    rng = np.random.default_rng(6)
    base, orthogonal = np.split(np.linalg.qr(rng.standard_normal((64, 64)))[0], 2)
    matrix = np.vstack([base, 0.21 * base + math.sqrt(1 - 0.21**2) * orthogonal])
    actual = cluster_near_duplicate_vectors(
        vectors(spark, matrix, np.zeros(64, int)), min_cosine=0.2
    ).collect()
    assert max(row.n_links for row in actual) == 1
    assert (
        np.mean(
            [(row.n_links, row.component_id) == (1, row.vec_id % 32) for row in actual]
        )
        > 0.9
    )


def test_hash_tables_for_dense_cluster_give_few_candidates_and_high_recall():
    rng, num_rows = np.random.default_rng(9), 50_000
    unit_vectors = generate_cluster(rng, num_rows, cosine=0.7)
    unit_vectors[1000:2000] = partners(unit_vectors[:1000], unit_vectors[2000:3000])
    plan = TablePlan.fit(unit_vectors[-192:], num_rows, 0.93, 0.995)
    centred = unit_vectors - plan.centre
    codes = (
        centred @ learn_directions(centred[-4096:], plan.key_bits * plan.tables, seed=0)
        > 0
    )
    keys = extract_table_keys(codes, plan.key_bits, plan.tables)
    assert sum(
        (sizes * (sizes - 1)).sum() for sizes in map(np.bincount, keys.T)
    ) < 0.1 * num_rows * (num_rows - 1)
    within_radius = (codes[:1000] != codes[1000:2000])[:, :SIGNATURE_BITS].sum(
        axis=1
    ) <= plan.radius
    assert np.mean(within_radius & (keys[:1000] == keys[1000:2000]).any(axis=1)) > 0.99


def test_oversized_buckets_split_on_extra_bits_without_double_counting(
    spark, without_broadcast, monkeypatch
):
    rng, max_sizes = np.random.default_rng(10), []
    matrix = np.vstack(
        [generate_cluster(rng, 500, cosine=0.75), generate_cluster(rng, 1500, cosine=0)]
    )
    matrix = np.vstack([matrix, partners(matrix[::5], matrix[1::5])])

    def spy_table_entries(encoded_df):
        max_sizes.append(
            encoded_df.selectExpr("max(scope_rows)", "max(size(keys))").first()
        )
        return table_entries(encoded_df)

    monkeypatch.setattr(quantisation, "table_entries", spy_table_entries)
    labels = np.zeros(len(matrix), int)
    actual = cluster_near_duplicate_vectors(
        vectors(spark, matrix, labels), capacity=100, split_rows=250
    ).collect()
    assert compute_link_recall(actual, matrix, labels) > 0.97
    assert max_sizes[0][0] == len(matrix) and 250 < max_sizes[1][0] < 700


def test_full_recall_finds_every_link(spark):
    matrix = generate_cluster(np.random.default_rng(11), 400, cosine=0.9, length=16)
    labels = np.arange(400) % 2
    result_df = cluster_near_duplicate_vectors(
        vectors(spark, matrix, labels), label_column="label", recall=1, capacity=64
    )
    assert compute_link_recall(result_df.collect(), matrix, labels) == 1


def test_table_entry_size_is_independent_of_table_count(spark):
    plan = TablePlan.fit(
        np.random.default_rng(7).standard_normal((200, 64)), 10**9, 0.93, 0.995
    )
    encoded_df = spark.range(1).selectExpr(
        "id", "0 AS scope", "'bits' AS signature", f"sequence(1, {plan.tables}) AS keys"
    )
    assert plan.tables > 100
    assert rows_of(table_entries(encoded_df)) == [
        (0, "bits", (0, i, i + 1)) for i in range(plan.tables)
    ]


def test_dedup_query_finds_known_links_in_high_dimensional_vectors(spark, folder):
    rng = np.random.default_rng(12)
    matrix = np.vstack(
        [generate_cluster(rng, 400, cosine, length=768) for cosine in (0, 0.5)]
    )
    matrix = np.vstack([matrix, partners(matrix[::4], matrix[1::4])])
    labels = np.repeat([0, 1, 0, 1], [400, 400, 100, 100])
    vectors(spark, matrix, labels).write.parquet(table_path(folder.path, "embeddings"))
    assert (
        compute_link_recall(
            queries.embedding_dedup(spark, folder.path).collect(), matrix, labels
        )
        > 0.98
    )


def test_rotation_reduces_quantisation_error():
    points = np.random.default_rng(2).standard_normal((500, 16)) * np.linspace(
        0.1, 2, 16
    )
    initial, learnt = (
        learn_rotation(points, np.random.default_rng(3), steps) for steps in (0, 20)
    )
    np.testing.assert_allclose(learnt @ learnt.T, np.eye(16), atol=1e-9)
    assert np.linalg.norm(np.abs(points @ learnt) - 1) < 0.97 * np.linalg.norm(
        np.abs(points @ initial) - 1
    )


def test_invalid_vectors_have_no_links_and_every_vector_length_is_searched(spark):
    result_df = cluster_near_duplicate_vectors(
        table(spark, EMBEDDING_SCHEMA, EDGE_CASE_ROWS), label_column="label"
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (3, 4, 5, 6, *range(10, 22))]
    rare_length_rows = [(vec_id, 2, 7, vec_id == 7) for vec_id in (7, 8, 9)]
    assert rows_of(result_df) == sorted(
        [(1, 1, 1, True), (2, 1, 1, False), *singletons, *rare_length_rows]
    )


@pytest.mark.parametrize("rows", [[], [(1, None, 0)], [(1, [2.0], 0)]])
def test_handles_empty_and_single_row_input(spark, rows):
    vectors_df = table(spark, EMBEDDING_SCHEMA, rows)
    assert rows_of(cluster_near_duplicate_vectors(vectors_df)) == [
        (1, 0, 1, True)
    ] * len(rows)
    assert find_nearest_neighbours(vectors_df, vectors_df).count() == 0


def compute_neighbour_recall(result_df, ids, matrix):
    """Validate the result's ranks and scores, then return the fraction of true neighbours found."""
    actual = defaultdict(list)
    vector_by_id = dict(zip(ids, matrix))
    for query_id, rank, vec_id, score in rows_of(result_df):
        actual[query_id].append((-score, vec_id))
        assert (
            rank == len(actual[query_id])
            and vec_id != query_id
            and score == pytest.approx(vector_by_id[query_id] @ vector_by_id[vec_id])
        )
    expected = brute_force.nearest(
        ids, matrix, [query_id for query_id in ids if query_id % 20 == 0]
    )
    assert actual.keys() == expected.keys() and all(
        len(top_k) == 20 and top_k == sorted(top_k) for top_k in actual.values()
    )
    return np.mean(
        [
            vec_id in expected[query_id]
            for query_id, top_k in actual.items()
            for _, vec_id in top_k
        ]
    )


def test_recall_with_varying_norms_duplicates_and_task_failures(
    spark, folder, without_broadcast
):
    rng = np.random.default_rng(4)
    matrix = rng.standard_normal((6000, 16)) * rng.lognormal(0, 0.4, (6000, 1))
    matrix[::3] = 2 * matrix[1]
    vectors_df = vectors(spark, matrix, np.zeros(6000, int))
    forest = PrefixForest.build(
        inject_task_failures(vectors_df.select("vec_id", "embedding")),
        folder,
        page_values=16 * 250,
    )
    assert (
        compute_neighbour_recall(
            forest.search(vectors_df.filter("vec_id % 20 = 0")), range(6000), matrix
        )
        >= 0.9
    )
    assert forest.entries.count() == 6 * 4001


def test_persisted_forest_is_reused_and_supports_exact_blockwise_search(spark, folder):
    matrix = np.random.default_rng(8).integers(1, 5, (300, 4)).astype(float)
    vectors_df = vectors(spark, matrix, np.zeros(300, int))
    PrefixForest.build(vectors_df, folder, page_values=4 * 10, sample_rows=4)
    written_files = list_parquet_files(folder)
    result_df = PrefixForest.build(vectors_df.limit(0), folder).search(
        vectors_df, recall=1
    )
    true_neighbours = brute_force.nearest(range(300), matrix, range(300))
    expected = [
        (query_id, rank, vec_id)
        for query_id, top_k in true_neighbours.items()
        for rank, vec_id in enumerate(top_k, 1)
    ]
    assert (
        rows_of(result_df, "query_id", "rank", "vec_id") == expected
        and list_parquet_files(folder) == written_files
    )


def test_query_cost_scales_sublinearly_with_cluster_count(spark, folder, tmp_path):
    rng, costs = np.random.default_rng(13), []
    for num_clusters in (40, 400):
        matrix = np.vstack(
            [
                generate_cluster(rng, 100, cosine=0.9, length=32)
                for _ in range(num_clusters)
            ]
        )
        pq.write_table(
            pa.table({"vec_id": range(len(matrix)), "embedding": list(matrix)}),
            tmp_path / str(num_clusters),
        )
        vectors_df = spark.read.parquet(str(tmp_path / str(num_clusters)))
        forest = PrefixForest.build(
            vectors_df, folder / str(num_clusters), page_values=32 * 512
        )
        query_df = vectors_df.filter(f"vec_id % {num_clusters} = 0")
        routes_df = forest.routes(
            select_valid_vectors(query_df),
            forest.effort_for(select_valid_vectors(query_df), 20, 0.96).budget,
        )
        costs.append(
            routes_df.selectExpr(
                "avg(candidates)", f"avg(size(visits)) / {forest.pages.count()}"
            ).first()
        )
    (baseline_candidates, _), (scaled_candidates, page_fraction) = costs
    assert scaled_candidates < 3 * baseline_candidates and page_fraction < 0.1
    assert (
        forest.search(query_df)
        .selectExpr("avg(int(query_id div 100 = vec_id div 100))")
        .first()[0]
        > 0.95
    )


def test_search_expands_until_enough_neighbours_are_found(spark, folder, monkeypatch):
    matrix = generate_cluster(np.random.default_rng(14), 2000, cosine=0, length=8)
    vectors_df = vectors(spark, matrix, np.zeros(2000, int))
    monkeypatch.setattr(PrefixForest, "effort_for", lambda *_: SearchParams(1))
    result_df = PrefixForest.build(vectors_df, folder).search(
        vectors_df.filter("vec_id < 30"), neighbours=300
    )
    assert rows_of(result_df, "query_id", "rank") == [
        (query_id, rank) for query_id in range(30) for rank in range(1, 301)
    ]


def test_score_floor_prunes_candidates_without_changing_results(
    spark, folder, monkeypatch
):
    rng = np.random.default_rng(15)
    matrix = generate_cluster(rng, 4000, cosine=0, length=16)
    vectors_df = vectors(spark, matrix, np.zeros(4000, int))
    forest = PrefixForest.build(vectors_df, folder, page_values=16 * 64)
    query_df = vectors_df.filter("vec_id % 20 = 0")
    score_floor = forest.effort_for(select_valid_vectors(query_df), 20, 0.96).floor
    candidates_df = forest._nearest(
        settle(forest.routes(select_valid_vectors(query_df), math.inf)),
        900,
        settle,
        score_floor,
    )
    assert 20 * 200 <= candidates_df.count() < 100 * 200

    # About half of the queries have too few neighbours scoring above this floor.
    high_floor = np.median(
        np.sort(matrix[::20] @ matrix.T)[:, -21] / np.linalg.norm(matrix[::20], axis=1)
    )
    monkeypatch.setattr(
        PrefixForest, "effort_for", lambda *_: SearchParams(math.inf, high_floor)
    )
    assert compute_neighbour_recall(forest.search(query_df), range(4000), matrix) == 1


def test_search_budget_limits_subtree_height():
    rng = np.random.default_rng(5)
    matrix = np.repeat(np.eye(50), 40, axis=0) + 0.02 * rng.standard_normal((2000, 50))
    index = RoutingIndex.fit(matrix, trees=8, seed=0)
    bit_strings = index.row_strings(matrix)
    index = replace(index, strings=np.sort(bit_strings, axis=None))
    small_subtrees, large_subtrees = (
        index.subtrees(matrix[:1], budget) for budget in (60, 10**6)
    )
    query_strings = index._strings(
        index._margins(np.pad(normalise_rows(matrix[:1]), ((0, 0), (0, 1))))
    )
    same_prefix, probed = (
        np.isin(
            bit_strings >> small_subtrees.heights, prefixes >> small_subtrees.heights
        ).any(axis=1)
        for prefixes in (query_strings, small_subtrees.prefixes)
    )
    assert (
        0 < same_prefix.sum() < 100
        and same_prefix[:40].sum() > 0.8 * same_prefix.sum()
        and probed[:40].all()
        and probed.mean() < 0.1
    )
    assert (large_subtrees.heights, large_subtrees.sampled) == (STRING_BITS, 2000)


def test_small_input_returns_all_candidates_with_ties_broken_by_lowest_id(spark):
    vectors_df = table(spark, EMBEDDING_SCHEMA, EDGE_CASE_ROWS)
    actual = rows_of(
        find_nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id NOT IN (1, 2, 3, 5, 6, 7, 9)")
        )
    )
    assert actual[:5] == [
        (4, 1, 2, 1e150),
        (4, 2, 1, 1),
        (4, 3, 3, 1),
        (4, 4, 5, 1),
        (4, 5, 6, -1),
    ]
    assert actual[5:] == [(8, 1, 9, 2), (8, 2, 7, 1)]


def test_embedding_queries_match_brute_force(spark, sample_tables):
    corpus = str(sample_tables / "sf0.1")
    ids, embeddings, labels = zip(
        *rows_of(queries.read_corpus_table(spark, corpus, "embeddings"))
    )
    assert (
        compute_neighbour_recall(
            queries.embedding_neighbours(spark, corpus), ids, np.array(embeddings)
        )
        >= 0.9
    )
    actual = {
        row.vec_id: (row.component_id, row.n_links)
        for row in queries.embedding_dedup(spark, corpus).collect()
    }
    assert actual == brute_force.cluster_by_cosine(ids, np.array(embeddings), labels)
