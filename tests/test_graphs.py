"""Tests that compare graph algorithms with exact, locally computed reference results."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from footfall.graphs import browsing, communities, components, queries, walks
from footfall.sources.tables import literal_table
from tests.comparing import PRODUCTS_SQL, largest_share, rows_of, fetch_sql_rows

TRANSITIONS_SQL = """
    SELECT source, target, count(*) FROM (
        SELECT click_product_id AS target,
               lag(click_product_id) OVER (PARTITION BY session_id ORDER BY acted_at, click_product_id) AS source
        FROM timed_steps WHERE click_product_id NOTNULL)
    WHERE source <> target GROUP BY ALL"""


@pytest.mark.parametrize("shop", ["unruly_shop", "small_shop"])
def test_pagerank_matches_stationary_distribution(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    node_index = {
        product: i
        for i, (product, _, _) in enumerate(fetch_sql_rows(data_dir, PRODUCTS_SQL))
    }
    num_nodes = len(node_index)
    weights = np.zeros((num_nodes, num_nodes))
    for source, target, weight in fetch_sql_rows(data_dir, TRANSITIONS_SQL):
        weights[node_index[source], node_index[target]] = weight
    row_sums = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        row_sums > 0,
        0.85 * weights / np.maximum(row_sums, 1) + 0.15 / num_nodes,
        1 / num_nodes,
    )
    stationary = np.linalg.matrix_power(transition_matrix, 256)[0]

    products, scores, in_weights, out_weights = zip(
        *rows_of(queries.product_pagerank(spark, data_dir))
    )
    assert list(products) == list(node_index)
    assert (in_weights, out_weights) == (
        tuple(weights.sum(axis=0)),
        tuple(weights.sum(axis=1)),
    )
    np.testing.assert_allclose(scores, stationary, rtol=2e-7)


def test_high_degree_node_edges_are_distributed_across_partitions(
    spark, without_broadcast, settings
):
    settings("spark.sql.shuffle.partitions", 16)
    settings("spark.sql.adaptive.enabled", "false")
    nodes_df = spark.range(10_000).toDF("node")
    flows = walks.Flows(
        nodes_df.selectExpr("0L", "node", "0.5D"), nodes_df, constant="1D"
    )
    initial_df = nodes_df.selectExpr("node", "8D AS value")
    assert largest_share(flows.carrying(initial_df)) < 1 / 5
    assert rows_of(flows.advance(initial_df, 2)) == [
        (node, 3.5) for node in range(10_000)
    ]


def test_connected_components_handles_long_chains_and_high_degree_nodes(spark):
    chain = random.Random(3).sample(range(1000), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(2001, 2500)),
        (3000, 3001),
        (4000, 4000),
    ]
    edges_df = literal_table(
        spark, {"a": "bigint", "b": "bigint"}, [{"a": a, "b": b} for a, b in edges]
    )
    nodes_by_component = defaultdict(set)
    for row in components.connected_components(edges_df).collect():
        nodes_by_component[row.component].add(row.node)
    assert sorted(nodes_by_component.values(), key=min) == [
        set(chain),
        set(range(2000, 2500)),
        {3000, 3001},
    ]


def test_community_modularity_is_at_least_category_modularity(spark, data_dir):
    edges = fetch_sql_rows(data_dir, TRANSITIONS_SQL)
    degrees = Counter()
    for source, target, weight in edges:
        degrees.update({source: weight, target: weight})

    def compute_modularity(labels):
        volumes = Counter()
        for product, degree in degrees.items():
            volumes[labels[product]] += degree
        internal_weight = sum(
            2 * weight
            for source, target, weight in edges
            if labels[source] == labels[target]
        )
        return internal_weight / degrees.total() - sum(
            (volume / degrees.total()) ** 2 for volume in volumes.values()
        )

    rows = queries.product_communities(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(degrees.items())
    members = defaultdict(list)
    for row in rows:
        members[row.community_id, row.community_size].append(row.product_id)
    assert all(
        id_and_size == (min(products), len(products))
        for id_and_size, products in members.items()
    )

    categories = {
        product: (product,) if category is None else category
        for product, _, category in fetch_sql_rows(data_dir, PRODUCTS_SQL)
    }
    assert compute_modularity(
        {row.product_id: row.community_id for row in rows}
    ) >= compute_modularity(categories)


def test_two_cliques_and_isolated_pair_form_three_communities(spark):
    edges = [
        (a, b, 5)
        for start in (0, 10)
        for a in range(start, start + 4)
        for b in range(start, a)
    ]
    edges_df = spark.createDataFrame(
        [*edges, (3, 10, 1), (20, 21, 1)], "source bigint, target bigint, weight bigint"
    )
    result_df = communities.find_communities(browsing.to_undirected_edges(edges_df))
    expected = [
        (product, product // 10 * 10)
        for product in (0, 1, 2, 3, 10, 11, 12, 13, 20, 21)
    ]
    assert rows_of(result_df, "product_id", "community_id") == expected
