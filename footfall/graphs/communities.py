"""Community detection on the product transition graph, using a parallel variant of the Louvain method."""

from __future__ import annotations

from itertools import count
from operator import itemgetter

from pyspark.sql import DataFrame

from footfall.functions.columns import named_columns, totals
from footfall.operators.joins import lookup_join
from footfall.operators.sampling import DEFAULT_SEED
from footfall.sources.staging import Materializer, stage, workspace


def find_communities(
    edges: DataFrame, min_gain: float = 1e-3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cluster the products from ``browsing.to_undirected_edges`` into communities by optimising modularity.

    Nodes are reassigned until modularity improves by no more than ``min_gain``. The communities then become the nodes
    of the next, much smaller level, until a whole level gains no more than that. Each community is identified by its
    smallest product ID. The result is deterministic for a given ``seed``.
    """
    with workspace(edges.sparkSession) as materialize:
        edges = materialize(edges)
        total_weight = edges.selectExpr("coalesce(sum(weight), 1)").first()[0]
        products = edges.groupBy("source").agg(
            *named_columns(edge_weight="sum(weight)")
        )
        products = products.selectExpr(
            "source AS product_id", "edge_weight", "source AS node"
        )
        for level in count():
            nodes, gain = _optimise_level(
                edges, total_weight, min_gain, f"{seed:d}, {level}", materialize
            )
            products = materialize(_relabel(products, nodes, "node"))
            if gain <= min_gain:
                break
            community_edges = _relabel(
                _relabel(edges, nodes, "source"), nodes, "target"
            )
            edges = materialize(
                community_edges.groupBy("source", "target").agg(*totals("weight"))
            )
        communities = products.groupBy("node").agg(
            *named_columns(community_id="min(product_id)", community_size="count(*)")
        )
        return stage(lookup_join(products, communities, ["node"]).drop("node"))


def _optimise_level(
    edges: DataFrame,
    total_weight: int,
    min_gain: float,
    seeds: str,
    materialize: Materializer,
) -> tuple[DataFrame, float]:
    """Return the best community assignment found for one level and its modularity gain over singleton communities."""
    nodes = edges.groupBy("source").agg(*named_columns(degree="sum(weight)"))
    nodes = materialize(
        nodes.selectExpr("source AS node", "degree", "source AS community")
    )
    history = []
    while (
        len(history) < 3
        or len(history) % 2 == 0
        or history[-1][0] - history[-3][0] > min_gain
    ):
        # Moving neighbours simultaneously can cancel out their gains, so alternate between two halves of the nodes.
        sweep, half = divmod(len(history), 2)
        updated_nodes = materialize(
            _move_nodes(
                edges,
                nodes,
                total_weight,
                f"pmod(xxhash64({seeds}, {sweep}, node), 2) = {half}",
            )
        )
        history.append(
            (
                updated_nodes.selectExpr(
                    f"round(coalesce(sum(worth), 0) / {total_weight}, 9)"
                ).first()[0],
                nodes,
            )
        )
        nodes = updated_nodes.drop("worth")
    modularity, best_assignment = max(history, key=itemgetter(0))
    return best_assignment, modularity - history[0][0]


def _move_nodes(
    edges: DataFrame, nodes: DataFrame, total_weight: int, is_active: str
) -> DataFrame:
    """Assign each active node to the community, its own or a neighbour's, with the highest modularity gain.

    ``worth`` is a node's contribution before the move. It sums to ``total_weight`` times modularity, up to a constant.
    """
    neighbour_edges = edges.filter("source <> target").withColumnRenamed(
        "source", "node"
    )
    neighbour_communities = lookup_join(
        neighbour_edges,
        nodes.selectExpr("node AS target", "community AS option"),
        ["target"],
        spread="node",
    )
    candidates = (
        neighbour_communities.select("node", "option", "weight")
        .union(nodes.selectExpr("node", "community", "0L"))
        .groupBy("node", "option")
        .agg(*totals("weight"))
    )
    volumes = nodes.groupBy(*named_columns(option="community")).agg(
        *named_columns(
            volume="sum(degree)", may_vanish=f"count(*) = 1 AND bool_and({is_active})"
        )
    )
    gain_expr = f"weight - degree / {total_weight} * (volume - IF(option = community, degree, 0))"
    # If two singleton nodes select each other's community, only one may move; otherwise they would just swap.
    is_allowed = (
        f"option = community OR {is_active} AND NOT (may_vanish AND option > community)"
    )
    return (
        lookup_join(
            candidates,
            volumes,
            ["option"],
            skew_like=nodes.selectExpr("community AS option"),
        )
        .join(nodes, "node")
        .filter(is_allowed)
        .groupBy("node", "degree")
        .agg(
            *named_columns(
                community=f"min(struct(-({gain_expr}), option)).option",
                worth=f"sum({gain_expr}) FILTER (WHERE option = community)",
            )
        )
    )


def _relabel(df: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    joined = lookup_join(
        df, nodes.selectExpr(f"node AS {column}", "community"), [column]
    )
    return joined.drop(column).withColumnRenamed("community", column)
