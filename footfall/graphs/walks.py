"""Random walks over the browsing graph.

Both algorithms iterate a linear update over a table of weighted edges: the new value of a ``target`` is the sum, over
its incoming edges, of ``factor`` times the value of the ``source``, plus ``constant``.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from footfall.functions.columns import named_columns, totals
from footfall.functions.kinds import HAS_SESSION, IS_ORDER
from footfall.graphs.browsing import get_product_clicks, count_product_transitions
from footfall.operators.actions import timed
from footfall.operators.joins import hot_key_ways, lookup_join, explode_salts
from footfall.operators.sequences import with_previous_event
from footfall.sources.staging import checkpoint, stage

_STEPS_PER_JOB = 7
_ACCELERATION_HISTORY_SIZE = 8


def pagerank(
    actions: DataFrame, damping: float = 0.85, tolerance: float = 2e-8
) -> DataFrame:
    """Compute each product's PageRank, following a transition with probability ``damping`` and teleporting otherwise.

    Teleportation is uniform, including from dangling nodes. The scores are therefore proportional to the solution of
    ``x = 1 + damping * inflow(x)``, which needs no global aggregation between iterations.
    """
    transitions = checkpoint(count_product_transitions(actions))
    endpoints_expr = "stack(2, target, IF(source IS NULL, 0L, weight), 0L, source, 0L, weight) AS (node, in_weight, out_weight)"
    nodes = stage(
        transitions.selectExpr(endpoints_expr)
        .filter("node IS NOT NULL")
        .groupBy("node")
        .agg(*totals("in_weight", "out_weight"))
    )
    edges = lookup_join(
        transitions,
        nodes.selectExpr("node AS source", "out_weight"),
        ["source"],
        spread="target",
    )
    flows = Flows(
        edges.selectExpr("source", "target", f"{damping}D * weight / out_weight"),
        nodes,
        constant="1D",
    )

    raw_scores = _solve_fixed_point(
        flows, nodes.selectExpr("node", "1D AS value"), tolerance
    )
    total = raw_scores.selectExpr("coalesce(sum(value), 1D)").first()[0]
    return raw_scores.join(nodes, "node").selectExpr(
        "node AS product_id", f"value / {total!r}D AS score", "in_weight", "out_weight"
    )


def compute_order_probabilities(actions: DataFrame, max_moves: int = 20) -> DataFrame:
    """Compute each product's probability of leading to an order in one transition, and within ``max_moves``.

    Transition probabilities come from what followed the product's clicks: a product click, an order or a session exit.
    """
    transitions = checkpoint(_count_transitions_with_orders(actions))
    products = stage(
        transitions.selectExpr(
            "coalesce(target, source) AS node", "target IS NULL AS to_order", "weight"
        )
        .filter("node IS NOT NULL")
        .groupBy("node")
        .agg(
            *named_columns(
                clicks="sum(IF(to_order, 0, weight))",
                orders="sum(IF(to_order, weight, 0))",
            )
        )
        .selectExpr("node", "clicks", "orders / clicks AS direct_chance")
    )
    # Reverse the edges, since probabilities propagate from a transition's target back to its source.
    sources = products.selectExpr("node AS source", "clicks")
    edges = lookup_join(
        transitions.filter("target IS NOT NULL"), sources, ["source"], spread="target"
    )
    flows = Flows(
        edges.selectExpr("target", "source", "weight / clicks"),
        products,
        constant="direct_chance",
    )

    probabilities = products.selectExpr("node", "direct_chance AS value")
    for completed_steps in range(1, max_moves, _STEPS_PER_JOB):
        probabilities = checkpoint(
            flows.advance(
                probabilities, min(_STEPS_PER_JOB, max_moves - completed_steps)
            )
        )
    return products.join(probabilities, "node").selectExpr(
        "node AS product_id", "clicks", "direct_chance", "value AS order_chance"
    )


def _count_transitions_with_orders(actions: DataFrame) -> DataFrame:
    """Count transitions between consecutive session events. A null ``source`` or ``target`` is not a product."""
    clicks = get_product_clicks(actions).selectExpr("*", "false AS is_order")
    orders = timed(actions, HAS_SESSION, IS_ORDER).selectExpr(
        "session_id", "moment", "true AS is_order"
    )
    events = (
        clicks.unionByName(orders, allowMissingColumns=True)
        .groupBy(*clicks.columns)
        .count()
    )
    # Among duplicate events, the first follows the previous event and the rest count as self-transitions.
    sources_expr = (
        "stack(2, previous.product_id, 1L, product_id, count - 1) AS (source, weight)"
    )
    return (
        with_previous_event(events, ["session_id"], ["is_order", "product_id"])
        .selectExpr(sources_expr, "product_id AS target")
        .filter("weight > 0")
        .groupBy("source", "target")
        .agg(*totals("weight"))
    )


class Flows:
    """Edges (source, target, factor), plus a self-loop per node that adds its constant and keeps it in the output.

    To mitigate skew, the outgoing edges of hot keys are salted once, by target. Each iteration then replicates only
    the values of those keys.
    """

    def __init__(self, edges: DataFrame, nodes: DataFrame, constant: str):
        weighted_edges = edges.toDF("node", "target", "factor").selectExpr(
            "*", "0D AS constant"
        )
        self._outgoing = stage(
            weighted_edges.union(nodes.selectExpr("node", "node", "0D", constant))
        )
        self._ways = hot_key_ways(self._outgoing, ["node"])

    def carrying(self, values: DataFrame) -> DataFrame:
        """Join each edge with the ``value`` of its source node."""
        if self._ways is None:
            return self._outgoing.join(values.hint("shuffle_hash"), "node")
        salted = self._outgoing.selectExpr(
            "*", f"CAST(pmod(xxhash64(target), {self._ways}) AS INT) AS salt"
        )
        return salted.join(
            explode_salts(values, self._ways).hint("shuffle_hash"), ["node", "salt"]
        )

    def advance(self, values: DataFrame, steps: int) -> DataFrame:
        """Run several iterations in one query plan, so edges are shuffled once and each step shuffles only values."""
        target, value = named_columns(
            node="target", value="sum(factor * value + constant)"
        )
        for _ in range(steps):
            values = self.carrying(values).groupBy(target).agg(value)
        return values


def _solve_fixed_point(
    flows: Flows, initial_values: DataFrame, tolerance: float, max_jobs: int = 100
) -> DataFrame:
    """Iterate until the relative change at every node is within ``tolerance``, and return the converged values.

    Each job starts from the combination of recent results that minimises the residual (Anderson acceleration), which
    roughly halves the iteration count. Only the residuals' inner products, a few dozen numbers, reach the driver.
    """
    state = initial_values.selectExpr(
        "node", "value", "array() AS results", "array() AS changes"
    )
    for job in range(1, max_jobs + 1):
        history_size = min(job, _ACCELERATION_HISTORY_SIZE)
        result = flows.advance(state.select("node", "value"), _STEPS_PER_JOB).toDF(
            "node", "result"
        )
        state = stage(
            result.join(state, "node").selectExpr(
                "node",
                f"slice(array(result) || results, 1, {history_size}) AS results",
                f"slice(array(result - value) || changes, 1, {history_size}) AS changes",
            )
        )
        gram_exprs = (
            f"sum(changes[{i}] * changes[{j}])"
            for i, j in zip(*np.tril_indices(history_size))
        )
        num_unconverged, gram = state.selectExpr(
            f"count_if(abs(changes[0]) > {tolerance} * abs(results[0]))",
            f"array({', '.join(gram_exprs)})",
        ).first()
        if not num_unconverged:
            return state.selectExpr("node", "results[0] AS value")
        weighted_sum = " + ".join(
            f"{weight!r}D * results[{i}]"
            for i, weight in enumerate(_solve_mixing_weights(gram, history_size))
        )
        state = state.selectExpr("*", f"{weighted_sum} AS value")
    raise RuntimeError(
        f"The walk did not settle within {max_jobs * _STEPS_PER_JOB} steps"
    )


def _solve_mixing_weights(gram: list[float], size: int) -> list[float]:
    """Return weights that sum to 1 and minimise the combined residual, given the Gram matrix's lower triangle."""
    matrix = np.zeros((size, size))
    matrix[np.tril_indices(size)] = matrix.T[np.tril_indices(size)] = gram
    scale = 1 / np.sqrt(matrix.diagonal())
    weights = scale * np.linalg.solve(
        matrix * np.outer(scale, scale) + 1e-12 * np.eye(size), scale
    )
    return (weights / weights.sum()).tolist()
