"""Exact item co-occurrence counts for baskets of any size.

Each basket is a row of ``items`` (distinct integers) and a ``weight``. Identical baskets are aggregated first. Narrow
baskets produce fewer than ``NARROW_LIMIT`` pairs per item, so their pairs scale linearly with the input and are
pre-aggregated before the shuffle. Wide baskets are not exploded into pairs: the co-occurrence matrix is split into
tiles of bounded size and cost, each receiving two slices of a basket's items and emitting only the required cells.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from footfall.functions.columns import named_columns, totals
from footfall.operators.joins import lookup_join, get_shuffle_partitions
from footfall.operators.ranking import top_rows
from footfall.sources.staging import checkpoint

NARROW_LIMIT = 32

_TILE_SIDE = 1024
_TILE_ADDITIONS = 5_000_000


def count_pairs(
    baskets: DataFrame, min_count: int = 1, narrow_limit: int = NARROW_LIMIT
) -> DataFrame:
    """Return pairs ``item`` < ``other`` whose weighted count ``together`` is at least ``min_count`` (1 or more)."""

    def frequent_pairs_mask(
        matrix: np.ndarray, items: np.ndarray, others: np.ndarray
    ) -> np.ndarray:
        return (matrix >= min_count) & (items[:, None] < others)

    return _count(baskets, "<", frequent_pairs_mask, narrow_limit).where(
        f"together >= {min_count:d}"
    )


def top_cooccurring_items(
    baskets: DataFrame, limit: int, narrow_limit: int = NARROW_LIMIT
) -> DataFrame:
    """Return the top ``limit`` co-occurring items for each ``item``, breaking ties by the smaller ``other``."""

    def top_mask(
        matrix: np.ndarray, items: np.ndarray, others: np.ndarray
    ) -> np.ndarray:
        is_candidate = (matrix > 0) & (items[:, None] != others)
        remaining = np.where(is_candidate, matrix, 0)
        for _ in range(limit):
            remaining[np.arange(len(items)), remaining.argmax(axis=1)] = 0
        return is_candidate & (remaining == 0)

    return top_rows(
        _count(baskets, "<>", top_mask, narrow_limit),
        ["item"],
        ["together DESC", "other"],
        limit,
        "pair_rank",
    )


def _count(
    baskets: DataFrame,
    operator: str,
    mask_fn: Callable[..., np.ndarray],
    narrow_limit: int,
) -> DataFrame:
    """Return exact counts for pairs matching ``item <operator> other``, omitting tile cells rejected by ``mask_fn``."""
    multi_item = baskets.where("size(items) > 1")
    merged = checkpoint(
        multi_item.groupBy(*named_columns(items="sort_array(items)")).agg(
            *totals("weight")
        )
    )
    narrow_pairs = (
        merged.where(f"size(items) <= {narrow_limit}")
        .selectExpr("explode(items) AS item", "items", "weight")
        .selectExpr("item", "explode(items) AS other", "weight")
        .where(f"item {operator} other")
        .groupBy("item", "other")
        .agg(*named_columns(together="sum(weight)"))
    )

    wide_baskets = merged.where(f"size(items) > {narrow_limit}")
    exploded_items = wide_baskets.selectExpr(
        "explode(items) AS item", "size(items) AS partners"
    )
    wide_items = checkpoint(exploded_items.groupBy("item").agg(*totals("partners")))
    item_count, addition_count = wide_items.selectExpr(
        "count(*)", "sum(partners)"
    ).first()
    if not item_count:
        return narrow_pairs
    blocks = math.ceil(
        max(item_count / _TILE_SIDE, math.sqrt(addition_count / _TILE_ADDITIONS))
    )

    # A narrow pair's count is final unless both items also occur in wide baskets; then it is added to their tile.
    for side in ("item", "other"):
        item_blocks = wide_items.selectExpr(
            f"item AS {side}", f"{_block('item', blocks)} AS {side}_block"
        )
        narrow_pairs = lookup_join(narrow_pairs, item_blocks, [side], "left")
    in_tile = "item_block IS NOT NULL AND other_block IS NOT NULL"
    narrow_contributions = narrow_pairs.where(in_tile).selectExpr(
        "item_block",
        "other_block",
        "array(item) AS items",
        "array(other) AS others",
        "together AS weight",
    )
    tiled = _sum_tiles(
        _tile_contributions(wide_baskets, blocks).unionByName(narrow_contributions),
        blocks**2,
        mask_fn,
    )
    return tiled.unionByName(
        narrow_pairs.where(f"NOT ({in_tile})").select("item", "other", "together")
    )


def _block(item: str, blocks: int) -> str:
    return f"pmod(xxhash64({item}), {blocks})"


def _tile_contributions(wide_baskets: DataFrame, blocks: int) -> DataFrame:
    """Split baskets into per-tile contributions, each adding ``weight`` to an ``items`` by ``others`` submatrix."""
    used_blocks = f"array_distinct(transform(items, item -> {_block('item', blocks)}))"
    block_items = f"filter(items, item -> {_block('item', blocks)} = block)"
    return (
        wide_baskets.selectExpr(
            f"transform({used_blocks}, block -> struct(block, {block_items})) AS pieces",
            "weight",
        )
        .selectExpr("inline(pieces) AS (item_block, items)", "pieces", "weight")
        .selectExpr(
            "item_block", "items", "inline(pieces) AS (other_block, others)", "weight"
        )
        .groupBy("item_block", "other_block", "items", "others")
        .agg(*totals("weight"))
    )


def _sum_tiles(
    df: DataFrame, tile_count: int, mask_fn: Callable[..., np.ndarray]
) -> DataFrame:
    def aggregate_tile(tile: pd.DataFrame) -> pd.DataFrame:
        items, rows = np.unique(
            np.concatenate(tile["items"].to_list()), return_inverse=True
        )
        others, columns = np.unique(
            np.concatenate(tile["others"].to_list()), return_inverse=True
        )
        heights = tile["items"].map(len).to_numpy()
        widths = tile["others"].map(len).to_numpy()

        # Each item in a contribution adds that contribution's weight across one contiguous slice of `columns`.
        run_lengths = np.repeat(widths, heights)
        run_starts = np.repeat(widths.cumsum() - widths, heights)
        offsets = np.arange(run_lengths.sum()) + np.repeat(
            run_starts + run_lengths - run_lengths.cumsum(), run_lengths
        )
        cells = np.repeat(rows * len(others), run_lengths) + columns[offsets]
        weights = np.repeat(tile["weight"].to_numpy(), heights * widths)
        matrix = (
            np.bincount(cells, weights, len(items) * len(others))
            .astype(np.int64)
            .reshape(len(items), -1)
        )

        row, column = np.nonzero(mask_fn(matrix, items, others))
        return pd.DataFrame(
            {
                "item": items[row],
                "other": others[column],
                "together": matrix[row, column],
            }
        )

    # Tiles are small but compute-heavy, so set the partition count explicitly to stop AQE coalescing them by size.
    block_cols = ("item_block", "other_block")
    tiles = df.repartition(
        min(tile_count, get_shuffle_partitions(df)), *block_cols
    ).groupBy(*block_cols)
    return tiles.applyInPandas(
        aggregate_tile, "item bigint, other bigint, together bigint"
    )
