"""Nearest-neighbour search by inner product over a persisted hash-prefix forest (Bawa et al., "LSH Forest", 2005).

Each tree is partitioned by hash prefix into pages of a few thousand rows. A query's subtrees are selected using a small
sample of the trees (see ``prefixes``), and the query is routed only to the pages that contain them. Each page returns
only rows that score high enough to be in the query's overall top k, so results do not grow with the number of pages.
"""

from __future__ import annotations

import json
import math
from bisect import bisect_left
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import named_columns, over
from footfall.llm.blocks import changes
from footfall.llm.frames import prepare_workers, settle, with_lookup, workspace
from footfall.llm.linking import group_exact_duplicates
from footfall.llm.prefixes import STRING_BITS, RoutingIndex
from footfall.llm.vectors import (
    as_matrix,
    iter_groups,
    deduplicate_vectors_by_id,
    row_norms,
    seeded_sample,
    split_batches,
)
from footfall.operators.joins import lookup_join
from footfall.operators.ranking import top_rows
from footfall.sources.folders import Folder, scratch_folder
from footfall.sources.staging import Materializer
from footfall.sources.tables import create_table
from footfall.sources.versioned import build_once

_MAX_TREES = 1 << (62 - STRING_BITS)
_FIT_SAMPLE_ROWS = 4096
_MIN_STRIDE = 16
_TUNING_QUERIES = 256
_PAIRS_PER_BATCH = 1024
_SCORES_PER_BATCH = 1 << 21
_METADATA_FILE = "crowns.json"
_PAGE_KEY = ["length", "page"]
_TILE_KEY = [*_PAGE_KEY, "row_block", "query_block"]


def find_nearest_neighbours(
    rows: DataFrame, queries: DataFrame, neighbours: int = 20, recall: float = 0.96
) -> DataFrame:
    """Build a temporary forest over ``rows`` and run ``PrefixForest.search`` on it."""
    with scratch_folder(rows.sparkSession) as folder:
        return PrefixForest.build(rows, folder).search(queries, neighbours, recall)


class SearchParams(NamedTuple):
    """Tuned parameters for a search.

    ``budget`` is the number of sampled hash strings that a query's subtrees are expanded to cover. ``floor`` is the
    minimum score to return, normalised by the query's norm.
    """

    budget: float
    floor: float = -math.inf


class PrefixForest:
    """An LSH forest index persisted in a folder and reusable across searches.

    Vectors that are null, empty or zero, or have a null or non-finite component, are skipped, as are rows with a null
    id. Vectors of different dimensions are searched separately. Rows are deduplicated by id and other columns are
    ignored. An empty index or query set returns no results.
    """

    def __init__(self, folder: Folder):
        """Open an index written by ``build``."""
        prepare_workers(folder.spark)
        self._crowns = folder.spark.sparkContext.broadcast(
            _ForestMetadata.from_json(folder.read_text(_METADATA_FILE))
        )
        tables = (
            folder.spark.read.parquet((folder / name).path)
            for name in ("entries", "pages", "copies")
        )
        self.entries, self.pages, self._copies = tables

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        folder: Folder,
        trees: int = 6,
        page_values: int = 1 << 18,
        sample_rows: int = 1 << 17,
        seed: int = 0,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> PrefixForest:
        """Index all rows under ``folder``, unless a completed index already exists there.

        Every tree stores each distinct vector once, in pages of about ``page_values`` components. Page boundaries and
        query routing use the hash strings of a 1-in-16 sample of the vectors, reduced to stay within ``sample_rows``.
        """
        if not 0 < trees <= _MAX_TREES:
            raise ValueError(f"A forest has 1 to {_MAX_TREES} trees")

        def write_index(output_folder: Folder) -> None:
            with workspace(folder.spark) as materialize:
                vectors = materialize(
                    select_valid_vectors(rows, id_column, vector_column)
                )
                content_expr = (
                    "struct(length, xxhash64(vector), xxhash64(1, vector)) AS content"
                )
                duplicate_groups = materialize(
                    group_exact_duplicates(vectors.selectExpr("id", content_expr))
                )
                create_table(
                    duplicate_groups.filter("copies > 1").select("node", "id"),
                    output_folder / "copies",
                )
                nodes = materialize(
                    vectors.join(
                        duplicate_groups.filter("id = node"), "id", "left_semi"
                    )
                )
                metadata = _ForestMetadata.fit(
                    nodes, trees, page_values, sample_rows, seed
                )
                entries = (
                    _entries(nodes, metadata)
                    .repartition(*_PAGE_KEY)
                    .sortWithinPartitions("length", "string")
                )
                pages = (
                    create_table(entries, output_folder / "entries")
                    .groupBy(*_PAGE_KEY)
                    .agg(*named_columns(rows="count(*)"))
                )
                create_table(pages, output_folder / "pages")
                output_folder.create_file(_METADATA_FILE, metadata.to_json())

        prepare_workers(folder.spark)
        return cls(build_once(folder, write_index))

    def search(
        self,
        queries: DataFrame,
        neighbours: int = 20,
        recall: float = 0.96,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> DataFrame:
        """Return the nearest ``neighbours`` found per query: ``query_id``, 1-based ``rank``, the id and ``score``.

        The score is the exact inner product in double precision. Ties go to the smaller id, and a query never matches
        its own id. Subtrees are expanded until a sample of the queries reaches ``recall``, and further for queries with
        too few results, so an index with fewer than ``neighbours`` rows returns them all. A ``recall`` of 1 makes the
        search exact.

        ``SearchParams.floor`` never loses results: a query with too few rows above it is retried without a floor.
        """
        if neighbours < 1 or not 0 < recall <= 1:
            raise ValueError(
                "A search needs at least one neighbour, and a recall above 0 and at most 1"
            )
        completed_results = []
        with workspace(queries.sparkSession) as materialize:
            pending_queries = materialize(
                select_valid_vectors(queries, id_column, vector_column)
            )
            budget, floor = self.effort_for(pending_queries, neighbours, recall)
            while True:
                routes = materialize(self.routes(pending_queries, budget))
                matches = settle(self._nearest(routes, neighbours, materialize, floor))
                completed_ids = matches.filter(f"rank = {neighbours:d}").selectExpr(
                    "query_id AS id"
                )
                retryable_routes = (
                    routes
                    if floor > -math.inf
                    else routes.filter(f"height < {STRING_BITS}")
                )
                retry_queries = retryable_routes.join(completed_ids, "id", "left_anti")
                if retry_queries.isEmpty():
                    break
                pending_queries, budget, floor = (
                    materialize(retry_queries.select(pending_queries.columns)),
                    8 * budget,
                    -math.inf,
                )
                completed_results.append(
                    settle(
                        matches.join(
                            pending_queries.selectExpr("id AS query_id"),
                            "query_id",
                            "left_anti",
                        )
                    )
                )
        all_results = reduce(DataFrame.unionByName, completed_results, matches)
        return all_results.select(
            "query_id", "rank", F.col("id").alias(id_column), "score"
        )

    def effort_for(
        self, query_vectors: DataFrame, neighbours: int, recall: float
    ) -> SearchParams:
        """Find the smallest budget that reaches ``recall`` on a sample of the queries from ``select_valid_vectors``.

        The floor is the lowest normalised k-th neighbour score in the sample, minus its distance from the median.
        """
        if recall == 1:
            return SearchParams(math.inf)
        metadata = self._crowns.value
        with workspace(query_vectors.sparkSession) as materialize:
            sample_routes = materialize(
                self.routes(
                    seeded_sample(
                        query_vectors,
                        query_vectors.count(),
                        _TUNING_QUERIES,
                        metadata.seed,
                    ),
                    math.inf,
                )
            )
            exact_neighbours = materialize(
                self._nearest(sample_routes, neighbours, materialize).selectExpr(
                    "query_id", "rank", "score", "node AS id"
                )
            )
            neighbour_entries = self.entries.join(
                F.broadcast(exact_neighbours), "id"
            ).groupBy("query_id", "rank", "score")
            ground_truth = neighbour_entries.agg(
                *named_columns(strings="collect_list(string)")
            ).toArrow()
            tuning_sets = [
                _TuningSet.of(metadata.of(length), queries, ground_truth)
                for (length,), queries in iter_groups(
                    sample_routes.select(query_vectors.columns).toArrow().sort_by("id"),
                    "length",
                )
            ]

        def meets_recall(budget: int) -> bool:
            return sum(
                tuning_set.found(budget) for tuning_set in tuning_sets
            ) >= recall * len(ground_truth)

        budgets = range(
            1,
            max(
                (len(tuning_set.crown.strings) for tuning_set in tuning_sets), default=0
            )
            + 1,
        )
        kth_scores = sorted(
            score
            for tuning_set in tuning_sets
            for score in tuning_set.unit_scores[tuning_set.ranks == neighbours].tolist()
        )
        floor = (
            2 * kth_scores[0] - kth_scores[len(kth_scores) // 2]
            if kth_scores
            else math.nan
        )
        return SearchParams(
            1 + bisect_left(budgets, True, key=meets_recall),
            floor if math.isfinite(floor) else -math.inf,
        )

    def routes(self, query_vectors: DataFrame, budget: float) -> DataFrame:
        """Route queries from ``select_valid_vectors``, adding ``height``, estimated ``candidates`` and ``visits``."""
        broadcast_metadata = self._crowns

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for routing_index, queries in broadcast_metadata.value.pieces(batches):
                subtrees = routing_index.subtrees(as_matrix(queries["vector"]), budget)
                query_indices, pages, prefixes = routing_index.visits(subtrees)
                is_visit_start = changes(query_indices, pages)
                visits = pa.StructArray.from_arrays(
                    [pages[is_visit_start], _to_list_array(prefixes, is_visit_start)],
                    ["page", "prefixes"],
                )
                route_columns = {
                    "height": subtrees.heights,
                    "candidates": subtrees.sampled * broadcast_metadata.value.stride,
                    "visits": _to_list_array(
                        visits, changes(query_indices[is_visit_start])
                    ),
                }
                yield pa.record_batch(
                    dict(zip(queries.schema.names, queries.columns)) | route_columns
                )

        visit_type = "struct<page: long, prefixes: array<long>>"
        return query_vectors.mapInArrow(
            route_batches,
            f"{query_vectors.schema.toDDL()}, height long, candidates long, visits array<{visit_type}>",
        )

    def _nearest(
        self,
        routes: DataFrame,
        neighbours: int,
        materialize: Materializer,
        floor: float = -math.inf,
    ) -> DataFrame:
        """Return the top rows per routed query, each with the ``node`` that represents its vector in the trees."""
        # Fetch one extra row, since a query may match itself.
        limit = neighbours + 1
        rows, visits = (
            side.groupBy(*_TILE_KEY) for side in self._tiles(routes, materialize)
        )
        candidates = rows.cogroup(visits).applyInArrow(
            lambda page, queries: _search_tile(page, queries, limit, floor),
            "query_id long, node long, score double",
        )
        # A dense_rank limit is also applied before the shuffle, and counts a node found in several trees only once.
        ranked = candidates.selectExpr(
            "*", f"dense_rank() {over(['query_id'], ['score DESC', 'node'])} AS place"
        )
        nodes = ranked.filter(f"place <= {limit}").distinct()
        duplicates = top_rows(self._copies, ["node"], ["id"], limit, "turn")
        matches = lookup_join(
            nodes, duplicates, ["node"], "left", keep=materialize, spread="query_id"
        )
        non_self_matches = matches.selectExpr(
            "query_id", "node", "coalesce(id, node) AS id", "score"
        ).filter("id <> query_id")
        return top_rows(
            non_self_matches, ["query_id"], ["score DESC", "id"], neighbours, "rank"
        )

    def _tiles(
        self, routes: DataFrame, materialize: Materializer
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows of the visited pages and the visits, splitting oversized groups into cross-joined blocks."""
        visits = routes.selectExpr("id", "length", "vector", "height", "inline(visits)")
        page_values = self._crowns.value.page_values
        page_stats = visits.groupBy(*_PAGE_KEY).count().join(self.pages, _PAGE_KEY)
        block_counts = named_columns(
            row_blocks=f"ceil(rows * length / {2 * page_values})",
            query_blocks=f"ceil(count * length / {4 * page_values})",
        )
        page_stats = materialize(page_stats.select(*_PAGE_KEY, *block_counts))

        def assign_tiles(
            df: DataFrame, salt_column: str, replica_column: str
        ) -> DataFrame:
            return with_lookup(df, page_stats, _PAGE_KEY).selectExpr(
                *df.columns,
                f"pmod(xxhash64(id), {salt_column}s) AS {salt_column}",
                f"explode(sequence(0, {replica_column}s - 1)) AS {replica_column}",
            )

        return assign_tiles(self.entries, "row_block", "query_block"), assign_tiles(
            visits, "query_block", "row_block"
        )


def select_valid_vectors(
    rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Return the ``id``, ``vector`` and ``length`` of the valid rows, deduplicated by id."""
    vectors = deduplicate_vectors_by_id(
        rows.select(F.col(id_column).cast("long"), vector_column).toDF("id", "vector")
    )
    return vectors.filter("vector IS NOT NULL").withColumn("length", F.size("vector"))


@dataclass(frozen=True)
class _ForestMetadata:
    """Forest settings and a routing index per vector length. Each sampled hash string represents ``stride`` rows."""

    trees: int
    seed: int
    page_values: int
    stride: int
    by_length: Mapping[int, RoutingIndex]

    @classmethod
    def fit(
        cls, nodes: DataFrame, trees: int, page_values: int, sample_rows: int, seed: int
    ) -> _ForestMetadata:
        node_count = nodes.count()
        stride = max(math.ceil(node_count / sample_rows), _MIN_STRIDE)
        samples = iter_groups(
            seeded_sample(nodes, node_count, _FIT_SAMPLE_ROWS, seed).toArrow(), "length"
        )
        fitted_indexes = {
            length: RoutingIndex.fit(as_matrix(sample["vector"]), trees, seed)
            for (length,), sample in samples
        }
        base_metadata = cls(trees, seed, page_values, stride, fitted_indexes)
        populated_indexes = {}
        sampled_entries = _entries(
            nodes.filter(f"pmod(xxhash64({seed:d}, 'crown', id), {stride}) = 0"),
            base_metadata,
        )
        for (length,), entries in iter_groups(
            sampled_entries.select("length", "string").toArrow(), "length"
        ):
            samples_per_page = max(page_values // (length * stride), 1)
            populated_indexes[length] = replace(
                base_metadata.of(length),
                strings=np.sort(entries["string"]),
                per_page=samples_per_page,
            )
        return replace(base_metadata, by_length=fitted_indexes | populated_indexes)

    @classmethod
    def from_json(cls, text: str) -> _ForestMetadata:
        def parse_routing_index(fields: dict) -> RoutingIndex:
            return RoutingIndex(
                **fields
                | {
                    "centre": np.array(fields["centre"]),
                    "strings": np.int64(fields["strings"]),
                }
            )

        fields = json.loads(text)
        return cls(
            **fields
            | {
                "by_length": {
                    int(length): parse_routing_index(index_fields)
                    for length, index_fields in fields["by_length"].items()
                }
            }
        )

    def to_json(self) -> str:
        return json.dumps(
            self,
            default=lambda obj: (
                obj.tolist() if isinstance(obj, np.ndarray) else vars(obj)
            ),
        )

    def of(self, length: int) -> RoutingIndex:
        """Return the routing index for ``length``. Lengths too rare to sample get one page per tree and a full scan."""
        return self.by_length.get(length) or RoutingIndex(self.trees, self.seed)

    def pieces(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[RoutingIndex, pa.RecordBatch]]:
        """Yield small batches of equal-length vectors, each with its routing index."""
        for batch in split_batches(batches):
            for (length,), group in iter_groups(batch, "length"):
                yield self.of(length), group


@dataclass(frozen=True)
class _TuningSet:
    """Equal-length queries, with the query index, hash strings, rank and normalised score of each true neighbour."""

    crown: RoutingIndex
    queries: np.ndarray
    owners: np.ndarray
    strings: np.ndarray
    ranks: np.ndarray
    unit_scores: np.ndarray

    @classmethod
    def of(
        cls, routing_index: RoutingIndex, queries: pa.Table, ground_truth: pa.Table
    ) -> _TuningSet:
        true_neighbours = ground_truth.filter(
            pc.is_in(ground_truth["query_id"], queries["id"].combine_chunks())
        )
        strings = (
            pc.list_flatten(true_neighbours["strings"])
            .to_numpy()
            .reshape(-1, routing_index.trees)
        )
        matrix = as_matrix(queries["vector"])
        query_indices = np.searchsorted(queries["id"], true_neighbours["query_id"])
        unit_scores = (
            true_neighbours["score"].to_numpy() / row_norms(matrix)[query_indices]
        )
        return cls(
            routing_index,
            matrix,
            query_indices,
            strings,
            true_neighbours["rank"].to_numpy(),
            unit_scores,
        )

    def found(self, budget: int) -> int:
        prefixes, heights, _ = (
            values[self.owners] for values in self.crown.subtrees(self.queries, budget)
        )
        in_subtree = (self.strings[:, :, None] ^ prefixes[:, None]) >> heights[
            :, None, None
        ] == 0
        return int(in_subtree.any(axis=(1, 2)).sum())


def _entries(nodes: DataFrame, metadata: _ForestMetadata) -> DataFrame:
    """Return one row per vector and tree, with the vector's hash ``string`` and ``page`` in that tree."""
    broadcast_metadata = nodes.sparkSession.sparkContext.broadcast(metadata)

    def assign_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for routing_index, vectors in broadcast_metadata.value.pieces(batches):
            strings = routing_index.row_strings(as_matrix(vectors["vector"])).ravel()
            locations = pa.StructArray.from_arrays(
                [strings, routing_index.pages(strings)], ["string", "page"]
            )
            yield vectors.append_column(
                "places", _to_list_array(locations, strings >> STRING_BITS == 0)
            )

    with_locations = nodes.mapInArrow(
        assign_pages,
        f"{nodes.schema.toDDL()}, places array<struct<string: long, page: long>>",
    )
    return with_locations.selectExpr(*nodes.columns, "inline(places)")


def _to_list_array(
    values: pa.Array | np.ndarray, is_list_start: np.ndarray
) -> pa.ListArray:
    """Split ``values`` into lists, starting a new list wherever ``is_list_start`` is true."""
    return pa.ListArray.from_arrays(
        np.append(np.flatnonzero(is_list_start), len(is_list_start)), pa.array(values)
    )


def _search_tile(
    page: pa.Table, visits: pa.Table, limit: int, floor: float
) -> pa.Table:
    """Return the top ``limit`` rows in each visit's subtrees within one page, excluding scores below ``floor``."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(page):
        page, batch_size = page.sort_by("string"), max(
            _SCORES_PER_BATCH // len(page), 1
        )
        search_batch = partial(
            _select_top_rows,
            page["id"].to_numpy(),
            page["string"].to_numpy(),
            as_matrix(page["vector"]),
        )
        results += [
            search_batch(visits.slice(start, batch_size), limit, floor)
            for start in range(0, len(visits), batch_size)
        ]
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "node", "score"],
    )


def _select_top_rows(
    ids: np.ndarray,
    strings: np.ndarray,
    matrix: np.ndarray,
    visits: pa.Table,
    limit: int,
    floor: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    queries = as_matrix(visits["vector"])
    prefix_lists = visits["prefixes"].combine_chunks()
    visit_indices = np.repeat(
        np.arange(len(prefix_lists)), prefix_lists.value_lengths()
    )
    prefixes = prefix_lists.flatten().to_numpy()
    starts, ends = np.searchsorted(
        strings,
        [prefixes, prefixes + (1 << visits["height"].to_numpy()[visit_indices])],
    )

    approx_scores = np.full((len(queries), len(ids)), -np.inf)
    order = np.lexsort((ends, starts))
    for group in np.split(
        order, np.flatnonzero(changes(starts[order], ends[order]))[1:]
    ):
        subtree = slice(starts[group[0]], ends[group[0]])
        approx_scores[visit_indices[group], subtree] = np.nan_to_num(
            queries[visit_indices[group]] @ matrix[subtree].T
        )

    # Matrix product rounding depends on position, so rescore rows near or above the cutoff identically in every tile.
    min_scores = floor * row_norms(queries)
    cutoffs = np.fmax(
        np.partition(approx_scores, -min(limit, len(ids)))[:, -min(limit, len(ids))],
        min_scores,
    )
    tolerance = (
        1e-15 * matrix.shape[1] * np.abs(queries).sum(axis=1) * np.abs(matrix).max()
    )
    query_indices, row_indices = np.nonzero(
        (approx_scores >= (cutoffs - tolerance)[:, None]) & (approx_scores > -np.inf)
    )
    batches = np.array_split(
        np.arange(len(row_indices)), len(row_indices) // _PAIRS_PER_BATCH + 1
    )
    scores = np.concatenate(
        [
            (queries[query_indices[batch]] * matrix[row_indices[batch]]).sum(axis=1)
            for batch in batches
        ]
    )
    top_pairs = np.lexsort((ids[row_indices], -scores, query_indices))[
        np.arange(len(query_indices)) - np.searchsorted(query_indices, query_indices)
        < limit
    ]
    top_pairs = top_pairs[~(scores[top_pairs] < min_scores[query_indices[top_pairs]])]
    return (
        visits["id"].to_numpy()[query_indices[top_pairs]],
        ids[row_indices[top_pairs]],
        scores[top_pairs],
    )
