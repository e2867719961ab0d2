"""Exact Jaccard set similarity join using recursive Voronoi partitioning.

Each region is partitioned into cells by assigning every set to its nearest pivot. If two sets within distance e fall
into different cells, the triangle inequality puts each at most 2e further from the other's pivot than from its own.
Each cell is therefore self-joined, and only the sets in that *window* are replicated for joins with another cell (Jacox
and Samet, "Metric space similarity joins", 2008). Spark splits regions until they fit in a task, which then continues
the recursion locally.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.graphs.components import connected_components
from footfall.llm import linking
from footfall.llm.linking import REGION_KEY
from footfall.llm.words import distinct
from footfall.operators.ranking import top_rows
from footfall.sources.staging import Materializer

_NUM_PIVOTS = 8
_BRUTE_FORCE_PAIRS = 32 * 32
# A region that retains more than this fraction of its parent is too dense for pivots, so all its pairs are compared.
_SHRINK_THRESHOLD = 0.75
# A set's weight grows with its size and is rounded up, so a task's load bounds both its row count and its bytes.
_WEIGHT_EXPR = "ceil(size / 2048)"
_MATRIX_CELLS = 1 << 22


def join_areas(
    sets: DataFrame, areas: DataFrame, percent: int, capacity: int, keep: Materializer
) -> DataFrame:
    """Return tile reports for all pairs that share an area and have a Jaccard similarity of at least ``percent``.

    ``sets`` has ``id`` and the distinct ``elements``; ``areas`` has ``id``, ``size``, ``copies`` and a list of
    ``areas``. A pair that shares several areas is reported in the first. Each task gets a load of about ``capacity``.
    """
    return _reports(
        linking.split_into_tiles(
            _partition_into_regions(sets, areas, percent, capacity, keep), capacity
        ),
        sets,
        areas,
        percent,
    )


def connect_areas(
    sets: DataFrame, areas: DataFrame, percent: int, capacity: int, keep: Materializer
) -> DataFrame:
    """Return tile reports with the same connected components as ``join_areas``, but not the same link counts.

    In an oversized region, a first pass compares each set with a few blocks of other sets. Sets connected by that pass
    need not be compared with each other, so a dense cluster takes linear time, and only the sets outside it are
    compared with all others.
    """
    regions = _partition_into_regions(sets, areas, percent, capacity, keep)
    oversized = regions.filter(f"load > {capacity}")
    # A pair may be reported wherever it is compared, so clear the area lists to disable the earlier-area check.
    areas = areas.withColumn("areas", F.slice("areas", 1, 0))
    tiles = regions.filter(f"load <= {capacity}").select(*REGION_KEY, "side", "id")
    if oversized.isEmpty():
        return _reports(tiles, sets, areas, percent)
    first_pass_reports = keep(
        _reports(
            linking.split_into_overlapping_blocks(oversized, capacity),
            sets,
            areas,
            percent,
        )
    )
    components = connected_components(
        first_pass_reports.selectExpr("node AS a", "root AS b")
    )
    tiles = tiles.unionByName(
        linking.split_into_cross_component_tiles(oversized, components, capacity, keep)
    )
    return first_pass_reports.union(_reports(tiles, sets, areas, percent))


def _partition_into_regions(
    sets: DataFrame, areas: DataFrame, percent: int, capacity: int, keep: Materializer
) -> DataFrame:
    """Split regions until they fit in a task or pivots cannot split them further, and return their members."""
    members = linking.init_regions(
        areas.selectExpr("id", "size", "explode(areas) AS area")
    )
    members = members.selectExpr("*", "CAST(NULL AS BIGINT) AS parent_load")
    should_split = f"load > {capacity} AND (parent_load IS NULL OR load <= {_SHRINK_THRESHOLD} * parent_load)"
    leaf_regions = []
    while True:
        members = keep(linking.with_region_loads(members, _WEIGHT_EXPR))
        leaf_members = members.filter(f"NOT ({should_split})")
        leaf_regions.append(
            leaf_members.selectExpr(
                *REGION_KEY, "side", "id", "load", f"{_WEIGHT_EXPR} AS weight"
            )
        )
        if members.filter(should_split).isEmpty():
            return reduce(DataFrame.union, leaf_regions)
        members = keep(
            _split_regions_by_pivot(
                members.filter(should_split), sets, percent, capacity
            )
        )


def _reports(
    tiles: DataFrame, sets: DataFrame, areas: DataFrame, percent: int
) -> DataFrame:
    enriched_tiles = tiles.join(areas.select("id", "copies", "areas"), "id").join(
        sets.select("id", "elements"), "id"
    )
    return enriched_tiles.groupBy(*REGION_KEY).applyInArrow(
        lambda tile: _join_tile(tile, percent), linking.TILE_REPORT_SCHEMA
    )


def _split_regions_by_pivot(
    members: DataFrame, sets: DataFrame, percent: int, capacity: int
) -> DataFrame:
    """Split each region one level. Members are assigned in blocks, with the pivots replicated to every block."""
    num_blocks_expr = f"ceil(load / {capacity})"
    pivots = top_rows(
        members, REGION_KEY, ["xxhash64(id, path)", "id"], _NUM_PIVOTS, "pivot"
    )
    pivots = pivots.selectExpr(
        "*", f"explode(sequence(0, {num_blocks_expr} - 1)) AS block"
    )
    block_rows = members.selectExpr(
        "*", "0 AS pivot", f"pmod(xxhash64(id), {num_blocks_expr}) AS block"
    ).unionByName(pivots)

    def assign_cells(block: pa.Table) -> pa.Table:
        block = block.sort_by("pivot")
        batch = _SetBatch.of(block)
        is_pivot = block["pivot"].to_numpy() > 0
        selected_pivots = _select_pivots(batch.take(np.flatnonzero(is_pivot)), percent)
        cells, windows = _assign_cells_and_windows(
            batch.take(np.flatnonzero(~is_pivot)), selected_pivots, percent
        )
        member_indices, other_cells = np.nonzero(windows)
        replicated = block.select([*REGION_KEY, "side", "id", "size", "load"]).take(
            member_indices
        )
        return replicated.append_column(
            "own", pa.array(cells[member_indices])
        ).append_column("other", pa.array(other_cells))

    grouped = block_rows.join(sets.select("id", "elements"), "id").groupBy(
        *REGION_KEY, "block"
    )
    schema = "area long, path string, side int, id long, size long, load long, own long, other long"
    return linking.subdivide_regions(
        grouped.applyInArrow(assign_cells, schema)
    ).withColumnRenamed("load", "parent_load")


@dataclass(frozen=True)
class _SetBatch:
    """A batch of sets in a task. ``elements`` may omit values unique to one of the task's sets; ``sizes`` count all."""

    ids: np.ndarray
    sizes: np.ndarray
    elements: Sequence[np.ndarray]

    @classmethod
    def of(cls, table: pa.Table) -> _SetBatch:
        elements = [list_scalar.values.to_numpy() for list_scalar in table["elements"]]
        return cls(
            table["id"].to_numpy(),
            np.array([len(values) for values in elements]),
            elements,
        )

    def take(self, rows: Sequence[int]) -> _SetBatch:
        return _SetBatch(
            self.ids[rows], self.sizes[rows], [self.elements[row] for row in rows]
        )

    def without_private_elements(self) -> _SetBatch:
        sorted_elements = np.sort(np.concatenate(self.elements))
        shared = distinct(
            sorted_elements[1:][sorted_elements[1:] == sorted_elements[:-1]]
        )
        return _SetBatch(
            self.ids,
            self.sizes,
            [values[_search_sorted(values, shared)[0]] for values in self.elements],
        )

    def overlaps_and_unions(self, other: _SetBatch) -> tuple[np.ndarray, np.ndarray]:
        overlaps = _intersection_sizes(self.elements, other.elements)
        return overlaps, self.sizes[:, None] + other.sizes - overlaps

    def distances(self, other: _SetBatch) -> np.ndarray:
        return 1 - np.divide(*self.overlaps_and_unions(other))


def _join_tile(tile: pa.Table, percent: int) -> pa.Table:
    sets = _SetBatch.of(tile).without_private_elements()
    left, right = linking.get_side_indices(tile["side"].to_numpy())
    pairs = np.hstack(
        [np.empty((2, 0), np.int64), *_find_similar_pairs(sets, left, right, percent)]
    )
    area = tile["area"][0].as_py()
    earlier_areas = [
        areas[areas < area]
        for areas in (list_scalar.values.to_numpy() for list_scalar in tile["areas"])
    ]
    if pairs.size and any(map(len, earlier_areas)):
        pairs = pairs[
            :,
            _intersection_sizes(earlier_areas, earlier_areas)[pairs[0], pairs[1]] == 0,
        ]
    return linking.build_tile_report(tile, pairs)


def _find_similar_pairs(
    sets: _SetBatch,
    left: np.ndarray,
    right: np.ndarray,
    percent: int,
    parent_pairs: float = np.inf,
) -> Iterator[np.ndarray]:
    """Yield the similar pairs between two arrays of row indices. Pass the same array twice for a self-join."""
    num_pairs = len(left) * len(right)
    if _BRUTE_FORCE_PAIRS < num_pairs <= _SHRINK_THRESHOLD * parent_pairs:
        sampled_indices = np.random.default_rng(num_pairs).permutation(
            np.union1d(left, right)
        )[:_NUM_PIVOTS]
        pivots = _select_pivots(sets.take(sampled_indices), percent)
        left_cells, left_windows = left_assignment = _assign_cells_and_windows(
            sets.take(left), pivots, percent
        )
        right_cells, right_windows = (
            left_assignment
            if left is right
            else _assign_cells_and_windows(sets.take(right), pivots, percent)
        )
        cells = range(len(pivots.ids))
        for i, j in (
            combinations_with_replacement(cells, 2)
            if left is right
            else product(cells, cells)
        ):
            left_subset = left[(left_cells == i) & left_windows[:, j]]
            right_subset = (
                left_subset
                if left is right and i == j
                else right[(right_cells == j) & right_windows[:, i]]
            )
            yield from _find_similar_pairs(
                sets, left_subset, right_subset, percent, num_pairs
            )
    elif num_pairs:
        overlaps, unions = sets.take(left).overlaps_and_unions(sets.take(right))
        yield linking.pairs_where(100 * overlaps >= percent * unions, left, right)


def _window_width(percent: int) -> float:
    """Return twice the maximum distance of a matching pair, plus an epsilon so rounding cannot drop a match."""
    return 2 * (100 - percent) / 100 + 1e-9


def _select_pivots(candidates: _SetBatch, percent: int) -> _SetBatch:
    """Greedily select pivots more than a window width apart. Closer pivots would put every set in the window."""
    is_far_enough = candidates.distances(candidates) > _window_width(percent)
    selected: list[int] = []
    for candidate in range(len(is_far_enough)):
        if is_far_enough[candidate, selected].all():
            selected.append(candidate)
    return candidates.take(selected)


def _assign_cells_and_windows(
    sets: _SetBatch, pivots: _SetBatch, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's nearest pivot, with ties distributed by id, and a mask of cells that may contain a match."""
    distances = sets.distances(pivots)
    excess_distances = distances - distances.min(axis=1, keepdims=True)
    tie_breaker = (
        sets.ids[:, None] % len(pivots.ids) + np.arange(len(pivots.ids))
    ) % len(pivots.ids)
    return np.where(excess_distances == 0, tie_breaker, -1).argmax(
        axis=1
    ), excess_distances <= _window_width(percent)


def _intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute pairwise intersection sizes of the left and right sets by multiplying size-bounded indicator matrices."""
    counts = np.zeros((len(left), len(right)), np.int64)
    if not counts.size:
        return counts
    flat = [np.concatenate(sets) for sets in (left, right)]
    common = np.intersect1d(distinct(flat[0]), distinct(flat[1]), assume_unique=True)
    coordinates = []
    for sets, values in zip((left, right), flat):
        found, columns = _search_sorted(values, common)
        coordinates.append(
            (
                len(sets),
                np.repeat(np.arange(len(sets)), [len(elements) for elements in sets])[
                    found
                ],
                columns,
            )
        )

    chunk_width = max(_MATRIX_CELLS // max(counts.shape), 1)
    for start in range(0, len(common), chunk_width):
        matrices = []
        for num_rows, rows, columns in coordinates:
            in_chunk = (start <= columns) & (columns < start + chunk_width)
            matrices.append(
                np.zeros((num_rows, min(chunk_width, len(common) - start)), np.float32)
            )
            matrices[-1][rows[in_chunk], columns[in_chunk] - start] = 1
        counts += (matrices[0] @ matrices[1].T).astype(np.int64)
    return counts


def _search_sorted(
    values: np.ndarray, ordered: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the values found in a sorted array, and their indices in that array."""
    indices = np.searchsorted(ordered, values)
    found = (
        ordered.take(indices, mode="clip") == values
        if len(ordered)
        else np.zeros(len(values), bool)
    )
    return found, indices[found]
