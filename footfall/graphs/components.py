"""Connected components of accounts linked by shared sessions, directly or transitively."""

from __future__ import annotations

from pyspark.sql import DataFrame

from footfall.functions.columns import named_columns
from footfall.functions.kinds import HAS_SESSION, HAS_USER
from footfall.operators.joins import lookup_join
from footfall.sources.staging import checkpoint, stage


def find_account_groups(actions: DataFrame) -> DataFrame:
    """Group accounts by shared sessions and return every account with its group's smallest user ID and size.

    Each account is linked only to the smallest user ID in its session, which gives the same groups as linking all pairs.
    """
    session_users = checkpoint(
        actions.filter(HAS_USER).select("session_id", "user_id").distinct()
    )
    session_stats = (
        session_users.filter(HAS_SESSION)
        .groupBy("session_id")
        .agg(*named_columns(smallest="min(user_id)", users="count(*)"))
    )
    edges = lookup_join(
        session_users, session_stats.filter("users > 1"), ["session_id"]
    ).selectExpr("smallest AS a", "user_id AS b")

    members = connected_components(edges)
    groups = members.groupBy("component").agg(
        *named_columns(group_id="min(node)", group_size="count(*)")
    )
    linked_users = lookup_join(members, groups, ["component"]).withColumnRenamed(
        "node", "user_id"
    )
    return (
        session_users.select("user_id")
        .distinct()
        .join(linked_users, "user_id", "left")
        .selectExpr(
            "user_id",
            "coalesce(group_id, user_id) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to every ``node`` connected to another by ``edges`` (columns ``a`` and ``b``).

    Uses local contraction (Lacki et al., "Connected components at scale via local contractions", 2018): each node takes
    the label of the node with the smallest hash within two hops, and nodes with equal labels merge. A star of any size
    contracts in one iteration, and a path of n nodes in about log n iterations over a shrinking edge set.
    """
    contractions = []
    while not (edges := checkpoint(_canonicalise_edges(edges))).isEmpty():
        neighbours = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, near)"
        )
        min_hash_label = named_columns(
            component=f"min_by(component, xxhash64({len(contractions)}, component))"
        )
        one_hop = (
            neighbours.toDF("near", "component").groupBy("near").agg(*min_hash_label)
        )
        two_hop = lookup_join(neighbours, stage(one_hop), ["near"], spread="node")
        contractions.append(stage(two_hop.groupBy("node").agg(*min_hash_label)))
        for endpoint, other_endpoint in ("ab", "ba"):
            relabelled = lookup_join(
                edges,
                contractions[-1].toDF(endpoint, "merged"),
                [endpoint],
                spread=other_endpoint,
            )
            edges = relabelled.drop(endpoint).withColumnRenamed("merged", endpoint)

    labels = contractions.pop() if contractions else edges.toDF("node", "component")
    for contraction in reversed(contractions):
        resolved = lookup_join(
            contraction, labels.toDF("component", "final"), ["component"], "left"
        )
        labels = stage(
            resolved.selectExpr("node", "coalesce(final, component) AS component")
        )
    return labels


def _canonicalise_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
