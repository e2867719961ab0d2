"""Hashing and query routing for an LSH prefix forest.

A tree is a sorted array of hash codes (strings of sign bits), so a subtree is a contiguous range. Each code is prefixed
with its tree index, so a single sorted array can store all trees. A subtree of *height* h contains the codes that
differ only in their last h bits.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import lru_cache
from typing import NamedTuple

import numpy as np

from footfall.llm.blocks import changes, expand_ranges
from footfall.llm.vectors import orthonormalise, row_norms, normalise_rows

STRING_BITS = 48

# In each tree, a query also probes the most likely subtrees reached by flipping some of its lowest-margin bits
# (Lv et al., "Multi-probe LSH", 2007). This replaces many additional trees, each of which would store every row.
_NUM_PROBES = 16
_LOW_MARGIN_BITS = 7
_FLIP_MASKS = (
    np.arange(1 << _LOW_MARGIN_BITS) >> np.arange(_LOW_MARGIN_BITS)[:, None] & 1
)


class Subtrees(NamedTuple):
    """The subtrees to probe per query: the first code of each, their common height, and their sampled code count."""

    prefixes: np.ndarray
    heights: np.ndarray
    sampled: np.ndarray


@dataclass(frozen=True)
class RoutingIndex:
    """Routes queries to index pages for the vectors of one dimensionality.

    Rows are scaled by the maximum norm (``longest``) and augmented with one component that equalises their norms, so a
    smaller distance means a larger inner product (Neyshabur and Srebro, 2015). Each bit is the side of a hyperplane
    through ``centre``. ``strings`` holds a sample's sorted codes, which estimate subtree sizes; every ``per_page``-th
    one starts a page.
    """

    trees: int
    seed: int
    longest: float = 1.0
    centre: np.ndarray | float = 0.0
    strings: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    per_page: int = 1

    @classmethod
    def fit(cls, sample: np.ndarray, trees: int, seed: int) -> RoutingIndex:
        max_norm = float(row_norms(sample).max())
        # Shrink the mean towards the origin, so that centring a small sample does not leave only noise.
        return cls(
            trees,
            seed,
            max_norm,
            _augment_to_unit_norm(sample, max_norm).sum(axis=0) / (len(sample) + 1),
        )

    def row_strings(self, matrix: np.ndarray) -> np.ndarray:
        """Return one hash code per row and tree."""
        return self._strings(self._margins(_augment_to_unit_norm(matrix, self.longest)))

    def pages(self, codes: np.ndarray) -> np.ndarray:
        """Return the page of each hash code. Pages follow code order, and no page spans two trees."""
        return np.searchsorted(self.strings, codes) // self.per_page + (
            codes >> STRING_BITS
        )

    def subtrees(self, queries: np.ndarray, budget: float) -> Subtrees:
        """Select subtrees by ascending all trees from the longest prefix match until they cover ``budget`` sampled codes.

        A query whose subtrees would contain more codes than a full tree falls back to the root of the first tree.
        """
        margins = self._margins(np.pad(normalise_rows(queries), ((0, 0), (0, 1))))
        codes = self._strings(margins)
        heights = self._longest_match(codes)
        pending = np.arange(len(queries))
        while len(pending):
            pending = pending[
                (self._held(codes[pending], heights[pending]) < budget)
                & (heights[pending] < STRING_BITS)
            ]
            heights[pending] += 1

        prefixes = (
            _generate_probes(codes, margins, heights)
            >> heights[:, None]
            << heights[:, None]
        )
        tree_size = len(self.strings) // self.trees
        sample_counts = np.minimum(self._held(prefixes, heights), tree_size)
        prefixes[sample_counts == tree_size], heights[sample_counts == tree_size] = (
            0,
            STRING_BITS,
        )
        return Subtrees(np.sort(prefixes), heights, sample_counts)

    def visits(self, subtrees: Subtrees) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, page and prefix for each page that a subtree overlaps, sorted in that order."""
        query_indices = np.repeat(
            np.arange(len(subtrees.heights)), subtrees.prefixes.shape[1]
        )
        is_distinct = changes(query_indices, subtrees.prefixes.ravel())
        query_indices = query_indices[is_distinct]
        prefixes = subtrees.prefixes.ravel()[is_distinct]
        first_pages = self.pages(prefixes)
        page_counts = (
            self.pages(prefixes + (1 << subtrees.heights[query_indices]) - 1)
            - first_pages
            + 1
        )
        return (
            np.repeat(query_indices, page_counts),
            expand_ranges(first_pages, page_counts),
            np.repeat(prefixes, page_counts),
        )

    def _margins(self, points: np.ndarray) -> np.ndarray:
        """Return the signed hyperplane margin for each point, tree and bit. A positive margin sets the bit."""
        hyperplanes = _generate_hyperplanes(points.shape[1], self.trees, self.seed)
        return ((points - self.centre) @ hyperplanes).reshape(
            len(points), self.trees, STRING_BITS
        )

    def _strings(self, margins: np.ndarray) -> np.ndarray:
        return (margins > 0) @ (1 << np.arange(STRING_BITS)) | np.arange(
            self.trees
        ) << STRING_BITS

    def _longest_match(self, codes: np.ndarray) -> np.ndarray:
        """Return the height of each query's longest prefix match in any tree, always an adjacent sampled code."""
        if not len(self.strings):
            return np.full(len(codes), STRING_BITS)
        positions = np.searchsorted(self.strings, codes)
        differences = np.minimum(
            *(
                codes ^ self.strings.take(indices, mode="clip")
                for indices in (positions - 1, positions)
            )
        )
        return np.frexp(differences.min(axis=1))[1].astype(np.int64)

    def _held(self, codes: np.ndarray, heights: np.ndarray) -> np.ndarray:
        low_bits = (1 << heights[:, None]) - 1
        ends = np.searchsorted(self.strings, codes | low_bits, side="right")
        return (ends - np.searchsorted(self.strings, codes & ~low_bits)).sum(axis=1)


def _generate_probes(
    codes: np.ndarray, margins: np.ndarray, heights: np.ndarray
) -> np.ndarray:
    """Generate each query's probes by flipping the sets of bits above its height with the smallest total margin."""
    flip_costs = np.where(
        np.arange(STRING_BITS) >= heights[:, None, None], np.abs(margins), 1e6
    )
    low_margin_bits = np.argpartition(flip_costs, _LOW_MARGIN_BITS)[
        ..., :_LOW_MARGIN_BITS
    ]
    best_flips = np.argsort(
        np.take_along_axis(flip_costs, low_margin_bits, -1) @ _FLIP_MASKS, kind="stable"
    )[..., :_NUM_PROBES]
    xor_masks = np.take_along_axis((1 << low_margin_bits) @ _FLIP_MASKS, best_flips, -1)
    return (codes[..., None] ^ xor_masks).reshape(len(codes), -1)


@lru_cache(maxsize=8)
def _generate_hyperplanes(components: int, trees: int, seed: int) -> np.ndarray:
    gaussian_matrices = np.random.default_rng(seed).standard_normal(
        (trees, components, STRING_BITS)
    )
    return np.hstack(list(orthonormalise(gaussian_matrices)))


def _augment_to_unit_norm(matrix: np.ndarray, max_norm: float) -> np.ndarray:
    scaled_norms = np.minimum(row_norms(matrix), max_norm)[:, None] / max_norm
    return np.hstack(
        [normalise_rows(matrix) * scaled_norms, np.sqrt(1 - scaled_norms**2)]
    )
