"""Shared helpers for the near-duplicate operators: exact-duplicate grouping, bounded tiling and connected components.

Candidate pairs are generated within *regions*, keyed by an ``area`` and a ``path`` of subdivisions. A region whose
members all have ``side`` set to ``BOTH`` is a self-join; otherwise each ``LEFT`` member is paired with each ``RIGHT``
one. Pairs are never materialised as rows: a tile emits one row per member, with its link count and local component.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import named_columns, over, totals
from footfall.graphs.components import connected_components
from footfall.llm.frames import with_group_totals, with_lookup
from footfall.operators.joins import lookup_join
from footfall.sources.staging import Materializer

BOTH, LEFT, RIGHT = 0, 1, 2
REGION_KEY = ["area", "path"]
TILE_REPORT_SCHEMA = "node long, links long, root long"


def group_exact_duplicates(items: DataFrame, stands_for: str = "1L") -> DataFrame:
    """Replace the ``content`` hash with ``node`` (the smallest ``id`` with that hash) and ``copies`` (the group size).

    Only these representative nodes need to be compared. An item with null content is its own node.
    """
    aggregations = {"node": ("min(id)", "min"), "copies": (f"sum({stands_for})", "sum")}
    singletons = items.filter("content IS NULL").selectExpr(
        "*", "id AS node", f"{stands_for} AS copies"
    )
    return (
        with_group_totals(items, ["content"], "id", **aggregations)
        .unionByName(singletons)
        .drop("content")
    )


def init_regions(members: DataFrame) -> DataFrame:
    """Initialise one self-join region per ``area``."""
    return members.selectExpr("*", "'' AS path", f"{BOTH} AS side")


def with_region_loads(members: DataFrame, weight: str) -> DataFrame:
    """Add each region's ``load``, the sum of its member weights, and drop regions with no candidate pairs."""
    with_loads = with_group_totals(
        members,
        REGION_KEY,
        "id",
        load=(f"sum({weight})", "sum"),
        first_left=(f"min(id) FILTER (WHERE side <> {RIGHT})", "min"),
        last_right=(f"max(id) FILTER (WHERE side <> {LEFT})", "max"),
    )
    return with_loads.filter("first_left <> last_right").drop(
        "first_left", "last_right"
    )


def subdivide_regions(members: DataFrame) -> DataFrame:
    """Assign each row to the subregion that compares its ``own`` partition of the region with the ``other`` one.

    Each pair falls in exactly one subregion, provided that both members have a row for each other's partition.
    """
    is_left = f"if(side = {BOTH}, own < other, side = {LEFT})"
    path = f"concat(path, '/', if({is_left}, concat(own, '-', other), concat(other, '-', own)))"
    side = f"CASE WHEN side = {BOTH} AND own = other THEN {BOTH} WHEN {is_left} THEN {LEFT} ELSE {RIGHT} END"
    return members.withColumns({"path": F.expr(path), "side": F.expr(side)}).drop(
        "own", "other"
    )


def split_into_tiles(members: DataFrame, capacity: int) -> DataFrame:
    """Hash-partition each region into blocks with a ``load`` of about ``capacity``, creating a region per block pair."""
    n_blocks = f"ceil(load / {capacity})"
    own_block = f"pmod(xxhash64(id, path), {n_blocks}) AS own"
    other_block = f"explode(sequence(0, {n_blocks} - 1)) AS other"
    return subdivide_regions(members.selectExpr("*", own_block, other_block)).drop(
        "load"
    )


def split_into_overlapping_blocks(members: DataFrame, capacity: int) -> DataFrame:
    """Hash-partition each region twice, creating a region per block. Their links suffice to connect a dense cluster."""
    replicated = members.selectExpr("*", "explode(array(0, 1)) AS deal")
    block = f"pmod(xxhash64(id, deal), ceil(2 * load / {capacity}))"
    return replicated.selectExpr(
        "area",
        f"concat(path, '/', deal, ':', {block}) AS path",
        f"{BOTH} AS side",
        "id",
    )


def split_into_cross_component_tiles(
    members: DataFrame, components: DataFrame, capacity: int, keep: Materializer
) -> DataFrame:
    """Like ``split_into_tiles``, but skip tiles whose members are known to belong to a single one of the ``components``.

    Members must have a ``weight`` column. A component that fills at least half a block gets dedicated blocks, which are
    paired only with blocks outside that component.
    """
    labelled = keep(
        members.join(components.withColumnRenamed("node", "id"), "id", "left")
    )
    loads = labelled.groupBy(*REGION_KEY, "component").agg(*totals("weight"))
    large_components = keep(
        loads.filter(f"2 * weight >= {capacity}").selectExpr(
            *REGION_KEY, "component", "true AS is_large"
        )
    )
    partitioned = with_lookup(
        labelled, large_components, [*REGION_KEY, "component"], "left"
    ).selectExpr(
        *REGION_KEY,
        "side",
        "id",
        "weight",
        "if(is_large, string(component), '') AS part",
    )
    block_counts = partitioned.groupBy(*REGION_KEY, "part").agg(
        *named_columns(blocks=f"ceil(sum(weight) / {capacity})")
    )
    block_ranges = named_columns(
        last=f"sum(blocks) {over(REGION_KEY, ['part'])} - 1",
        total=f"sum(blocks) {over(REGION_KEY)}",
    )
    with_ranges = with_lookup(
        partitioned,
        keep(block_counts.select("*", *block_ranges)),
        [*REGION_KEY, "part"],
    )
    n_paired_blocks = "if(part = '', total, total - blocks)"
    replicated = with_ranges.filter(f"{n_paired_blocks} > 0").selectExpr(
        "*", f"explode(sequence(1, {n_paired_blocks})) AS step"
    )
    own_block = "last - pmod(xxhash64(id, path), blocks) AS own"
    other_block = "(last + step) % total AS other"
    return subdivide_regions(
        replicated.selectExpr(*REGION_KEY, "side", "id", own_block, other_block)
    )


def get_side_indices(sides: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's left and right sides. For a self-join tile, both are the same array object."""
    left = np.flatnonzero(sides != RIGHT)
    return left, left if sides[0] == BOTH else np.flatnonzero(sides == RIGHT)


def pairs_where(chosen: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a 2 x n array with the row indices of the unique pairs selected by the left-by-right mask ``chosen``."""
    i, j = np.nonzero(np.triu(chosen, 1) if left is right else chosen)
    return np.stack([left[i], right[j]])


def build_tile_report(tile: pa.Table, pairs: np.ndarray) -> pa.Table:
    """Return each linked member's link count, including exact duplicates, and the smallest id in its local component."""
    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    src, dst = pairs.ravel(), pairs[::-1].ravel()
    link_counts = np.bincount(src, copies[dst], len(ids)).astype(np.int64)
    id_order = np.argsort(ids)
    roots = np.argsort(id_order)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[id_order[roots]]
    is_linked = link_counts > 0
    return pa.table(
        {
            "node": ids[is_linked],
            "links": link_counts[is_linked],
            "root": ids[id_order[roots[is_linked]]],
        }
    )


def assign_components(
    items: DataFrame, reports: DataFrame, keep: Materializer
) -> DataFrame:
    """Add ``n_links`` and ``component_id`` (the component's smallest id) to the output of ``group_exact_duplicates``."""
    reports = keep(reports.groupBy("node", "root").agg(*totals("links")))
    labels = connected_components(reports.selectExpr("node AS a", "root AS b"))
    components = with_group_totals(
        labels, ["component"], "node", smallest=("min(node)", "min")
    )
    linked_nodes = keep(
        components.join(reports.groupBy("node").agg(*totals("links")), "node").drop(
            "component"
        )
    )
    return lookup_join(items, linked_nodes, ["node"], "left", spread="id").selectExpr(
        *items.columns,
        "coalesce(links, 0) + copies - 1 AS n_links",
        "coalesce(smallest, node) AS component_id",
    )
