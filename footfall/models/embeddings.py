"""Compute product embeddings from click transitions.

Each product's vector is randomly initialized, then iteratively replaced by the weighted mean of its neighbours in the
browsing graph. This is a random projection of the graph's random-walk probabilities (Chen et al., "Fast and accurate
network embeddings via very sparse random projection", 2019). It uses only joins and aggregations, so the vectors never
need to fit on one machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from footfall.functions.columns import named_columns
from footfall.graphs.browsing import (
    get_product_clicks,
    count_product_transitions,
    to_undirected_edges,
)
from footfall.operators.joins import lookup_join
from footfall.operators.sampling import DEFAULT_SEED
from footfall.sources.staging import stage

# A low-weight self-loop keeps isolated products from being dropped and isolated pairs from oscillating.
_SELF_WEIGHT = 0.5


def embed_products(
    actions: DataFrame,
    dimensions: int = 32,
    iterations: int = 4,
    min_clicks: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return L2-normalized embeddings for products with at least ``min_clicks`` clicks.

    Products below the threshold still take part in propagation.
    """
    products = stage(
        get_product_clicks(actions)
        .groupBy("product_id")
        .agg(*named_columns(clicks="count(*)"))
    )
    self_loops = products.selectExpr(
        "product_id AS source", "product_id AS target", f"{_SELF_WEIGHT}D AS weight"
    )
    edges = stage(
        to_undirected_edges(count_product_transitions(actions)).unionByName(self_loops)
    )

    init_expr = f"transform(sequence(1, {dimensions}), axis -> xxhash64({seed:d}, product_id, axis) / pow(2, 63))"
    vectors = stage(products.selectExpr("product_id", f"{init_expr} AS vector"))
    weighted_sum_expr = f"array({', '.join(f'sum(weight * vector[{axis}])' for axis in range(dimensions))})"
    for _ in range(iterations):
        vectors = stage(
            lookup_join(
                edges,
                vectors.withColumnRenamed("product_id", "source"),
                ["source"],
                spread="target",
            )
            .groupBy(*named_columns(product_id="target"))
            .agg(*named_columns(pooled=weighted_sum_expr))
            .selectExpr(
                "*",
                "sqrt(aggregate(pooled, 0D, (total, value) -> total + value * value)) AS norm",
            )
            .selectExpr(
                "product_id", "transform(pooled, value -> value / norm) AS vector"
            )
        )
    return products.filter(f"clicks >= {min_clicks}").join(vectors, "product_id")
