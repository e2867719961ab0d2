"""Near-duplicate embedding detection using iterative quantisation, multi-index Hamming search and cosine reranking.

Vectors are partitioned into *scopes*, initially one per label and dimensionality. Each scope is centred separately
before encoding, and its hash tables are planned for its own size and spread (see ``codes``). A bucket that is still
oversized becomes a new scope and is split recursively on additional bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from footfall.functions.columns import named_columns
from footfall.llm import linking
from footfall.llm.blocks import changes, hash_partitions
from footfall.llm.codes import (
    SIGNATURE_BITS,
    TablePlan,
    hamming_distances,
    extract_table_keys,
    learn_directions,
    unlearnt_directions,
)
from footfall.llm.frames import prepare_workers, settle, with_lookup, workspace
from footfall.llm.linking import REGION_KEY
from footfall.llm.vectors import (
    as_matrix,
    iter_groups,
    deduplicate_vectors_by_id,
    seeded_sample,
    split_batches,
    normalise_rows,
)
from footfall.operators.ranking import top_rows
from footfall.sources.staging import Materializer

_SINGLE_BUCKET_ROWS = 32
_PLANNING_ROWS = 192
_BUNDLE_ENTRIES = 1 << 16
# Rotations are learnt for each dimensionality that makes up at least this fraction of the sample.
_TRAINING_FRACTION = 1 / 8
# A bucket containing more than this fraction of its scope is too dense to split.
_SHRINK_THRESHOLD = 0.75
_PLAN_SIZE_FIELDS = dict.fromkeys(["key_bits", "tables", "radius"], pa.int32())
_PLAN_SCHEMA = pa.schema(
    {"scope": pa.binary(), "centre": pa.list_(pa.float64()), **_PLAN_SIZE_FIELDS}
)


def cluster_near_duplicate_vectors(
    rows: DataFrame,
    min_cosine: float = 0.93,
    label_column: str | None = None,
    recall: float = 0.995,
    sample_rows: int = 4096,
    capacity: int = 1024,
    split_rows: int = 1 << 15,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each vector's id, ``n_links``, ``component_id`` (the smallest id in its connected component) and ``kept``.

    Two vectors are linked if their double-precision cosine similarity is at least ``min_cosine`` and they have the same
    dimensionality and, if ``label_column`` is set, the same label. There are no false positives. A pair exactly at the
    threshold is found with probability ``recall`` in each scope it passes through, and closer pairs with higher
    probability; a ``recall`` of 1 compares all pairs. Codes are learnt from at most ``sample_rows`` vectors, but every
    vector is indexed. Exact duplicates are compared once. Buckets larger than ``split_rows`` are split where possible,
    and those larger than ``capacity`` are compared exhaustively in tiles.

    A vector has no links if its label is null, if it is null, empty or zero, or if it has a null or non-finite
    component. Rows are deduplicated by id, rows with a null id are dropped, other columns are ignored, and empty input
    gives empty output.
    """
    if not (0 < min_cosine <= 1 and 0 < recall <= 1):
        raise ValueError("The cosine and the recall must be above 0 and at most 1")
    label = F.col(label_column) if label_column else F.lit(0)
    input_df = rows.select(
        F.col(id_column).cast("long"),
        label,
        F.when(label.isNotNull(), F.col(vector_column)),
    )
    scope_expr = "unhex(md5(concat(array_size(vector), ':', string(label)))) AS scope"
    content_expr = "if(vector IS NULL, NULL, struct(scope, xxhash64(vector), xxhash64(1, vector))) AS content"
    search = _LshSearch(min_cosine, recall, sample_rows, capacity, split_rows, seed)

    prepare_workers(rows.sparkSession)
    with workspace(rows.sparkSession) as keep:
        vectors = keep(
            deduplicate_vectors_by_id(
                input_df.toDF("id", "label", "vector")
            ).selectExpr("id", "vector", scope_expr)
        )
        duplicate_groups = keep(
            linking.group_exact_duplicates(vectors.selectExpr("id", content_expr))
        )
        nodes = keep(
            vectors.where("vector IS NOT NULL").join(
                duplicate_groups.where("id = node").drop("node"), "id"
            )
        )
        clusters = settle(
            linking.assign_components(
                duplicate_groups,
                reduce(DataFrame.union, search.reports(nodes, keep)),
                keep,
            )
        )
    is_representative = F.col("id") == F.col("component_id")
    return clusters.select(
        F.col("id").alias(id_column),
        "n_links",
        "component_id",
        is_representative.alias("kept"),
    )


@dataclass(frozen=True)
class _LshSearch:
    """LSH search that counts a pair only in the first table where it collides, using each vector's ``earlier`` keys."""

    min_cosine: float
    recall: float
    sample_rows: int
    capacity: int
    split_rows: int
    seed: int

    def reports(self, nodes: DataFrame, keep: Materializer) -> Iterator[DataFrame]:
        """Yield the tile reports for each level of recursive scope splitting."""
        vectors = nodes.select("id", "vector", "copies")
        members = nodes.selectExpr(
            "id", "vector", "scope", "CAST(array() AS ARRAY<INT>) AS earlier"
        )
        for depth in count():
            encoded = keep(self._coded(members, self.seed + depth, keep))
            entries = table_entries(encoded)
            bucket_sizes = (
                entries.groupBy("area", "scope_rows")
                .agg(*named_columns(load="count(*)"))
                .where(f"load > {self.capacity}")
            )
            split_expr = f"load > {self.split_rows} AND load <= {_SHRINK_THRESHOLD} * scope_rows AS splits"
            oversized_buckets = keep(
                bucket_sizes.selectExpr("area", "load", split_expr)
            )
            entries = with_lookup(
                entries.drop("scope_rows"), oversized_buckets, ["area"], "left"
            )

            replica_counts = oversized_buckets.selectExpr(
                f"if(splits, 0, load * ceil(load / {self.capacity})) AS size", "splits"
            )
            entry_counts = replica_counts.union(
                encoded.selectExpr("size(keys)", "false")
            )
            total_entries, any_split = entry_counts.selectExpr(
                "coalesce(sum(size), 0)", "bool_or(splits)"
            ).first()
            shortlisted = self._shortlisted(
                entries.where("splits IS NOT TRUE").drop("splits"), total_entries
            )
            candidates = _with_earlier_keys(shortlisted, encoded).join(vectors, "id")
            yield candidates.groupBy(*REGION_KEY).applyInArrow(
                lambda tile: self._reranked(tile), linking.TILE_REPORT_SCHEMA
            )
            if not any_split:
                return
            split_members = _with_earlier_keys(
                entries.where("splits").select("id", "area"), encoded
            ).join(vectors, "id")
            members = keep(
                split_members.selectExpr(
                    "id", "vector", "unhex(md5(to_json(area))) AS scope", "earlier"
                )
            )

    def _coded(self, members: DataFrame, seed: int, keep: Materializer) -> DataFrame:
        """Replace each member's vector with its ``signature`` and ``keys``, using its scope's table plan."""
        plans = keep(self._plans(members))
        max_bits_expr = f"greatest(max(key_bits * tables), {SIGNATURE_BITS})"
        num_rows, num_bits = plans.selectExpr(
            "coalesce(sum(scope_rows), 0)", max_bits_expr
        ).first()
        members_with_plans = with_lookup(members, plans, ["scope"]).withColumns(
            {
                "length": F.size("vector"),
                "centre": F.expr("coalesce(centre, array_repeat(0D, size(vector)))"),
            }
        )
        sample = (
            seeded_sample(members_with_plans, num_rows, self.sample_rows, seed)
            .select("length", "vector", "centre")
            .toArrow()
        )
        directions_by_dim = {
            dim: learn_directions(_centre_vectors(group), num_bits, seed)
            for (dim,), group in iter_groups(sample, "length")
            if len(group) >= _TRAINING_FRACTION * len(sample)
        }
        broadcast_directions = members.sparkSession.sparkContext.broadcast(
            directions_by_dim
        )
        passthrough_schema = members_with_plans.select(
            "id", "scope", "scope_rows", "earlier", "key_bits", "radius"
        ).schema

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                for (dim, key_bits, num_tables), group in iter_groups(
                    batch, "length", "key_bits", "tables"
                ):
                    directions = broadcast_directions.value.get(dim)
                    codes = (
                        _centre_vectors(group)
                        @ (
                            unlearnt_directions(dim, num_bits, seed)
                            if directions is None
                            else directions
                        )
                        > 0
                    )
                    signatures = pa.array(
                        map(bytes, np.packbits(codes[:, :SIGNATURE_BITS], axis=1)),
                        pa.binary(),
                    )
                    keys = pa.FixedSizeListArray.from_arrays(
                        extract_table_keys(codes, key_bits, num_tables).ravel(),
                        num_tables,
                    )
                    encoded = group.select(passthrough_schema.names).append_column(
                        "signature", signatures
                    )
                    yield encoded.append_column("keys", keys.cast(pa.list_(pa.int32())))

        return members_with_plans.mapInArrow(
            encode, f"{passthrough_schema.toDDL()}, signature binary, keys array<int>"
        )

    def _plans(self, members: DataFrame) -> DataFrame:
        """Return the row count and ``TablePlan`` of each scope."""

        def fit_plan(sample: pa.Table) -> pa.Table:
            num_rows = sample["scope_rows"][0].as_py()
            vectors = as_matrix(sample.sort_by("turn")["vector"])
            plan = TablePlan.fit(vectors, num_rows, self.min_cosine, self.recall)
            return pa.Table.from_pylist(
                [{"scope": sample["scope"][0].as_py(), **asdict(plan)}], _PLAN_SCHEMA
            )

        scope_sizes = members.groupBy("scope").agg(
            *named_columns(scope_rows="count(*)")
        )
        large_scopes = scope_sizes.where(
            F.col("scope_rows")
            > (math.inf if self.recall == 1 else _SINGLE_BUCKET_ROWS)
        )
        samples = top_rows(
            members.drop("earlier"),
            ["scope"],
            ["xxhash64(id)", "id"],
            _PLANNING_ROWS,
            "turn",
        )
        fitted_plans = (
            samples.join(large_scopes, "scope")
            .groupBy("scope")
            .applyInArrow(fit_plan, from_arrow_schema(_PLAN_SCHEMA))
        )
        default_plan = TablePlan.of_one_bucket(self.min_cosine, self.recall)
        return scope_sizes.join(fitted_plans, "scope", "left").fillna(
            {name: getattr(default_plan, name) for name in _PLAN_SIZE_FIELDS}
        )

    def _shortlisted(self, entries: DataFrame, size: int) -> DataFrame:
        """Return the entries with a candidate match in their tile. Most tiles are small, so they are processed in bundles."""
        tiles = linking.split_into_tiles(
            linking.init_regions(entries.fillna({"load": 1})), self.capacity
        )
        bundle_id = F.pmod(
            F.xxhash64(*REGION_KEY),
            F.lit(hash_partitions(tiles, size, _BUNDLE_ENTRIES)),
        )
        return tiles.groupBy(bundle_id).applyInArrow(
            _shortlist_candidates, tiles.schema
        )

    def _reranked(self, tile: pa.Table) -> pa.Table:
        pairs = _find_pairs_within_radius(
            _unpack_signatures(tile), tile["side"].to_numpy(), tile["radius"][0].as_py()
        )
        pairs = _drop_colliding_pairs(as_matrix(tile["earlier"]), pairs)
        unit_vectors = normalise_rows(as_matrix(tile["vector"]))
        return linking.build_tile_report(
            tile,
            pairs[
                :,
                (unit_vectors @ unit_vectors.T)[pairs[0], pairs[1]] >= self.min_cosine,
            ],
        )


def table_entries(encoded: DataFrame) -> DataFrame:
    """Explode each member into one entry per hash table, with its bucket as ``area`` and without its vector or keys."""
    entries = encoded.drop("earlier").selectExpr(
        "* EXCEPT (keys)", "posexplode(keys) AS (table_number, key)"
    )
    return entries.selectExpr(
        "* EXCEPT (scope, table_number, key)",
        "struct(scope, table_number, key) AS area",
    )


def _with_earlier_keys(entries: DataFrame, encoded: DataFrame) -> DataFrame:
    joined = entries.selectExpr("*", "area.scope").join(
        encoded.select("id", "scope", "earlier", "keys"), ["id", "scope"]
    )
    return joined.selectExpr(
        *entries.columns,
        "concat(earlier, slice(keys, 1, area.table_number)) AS earlier",
    )


def _shortlist_candidates(bundle: pa.Table) -> pa.Table:
    """Filter a bundle to the entries that belong to a candidate pair.

    Similar vectors collide in many tables. Signatures contain the first keys, so most pairs are shortlisted only once.
    """
    scopes, table_numbers, keys = bundle["area"].combine_chunks().flatten()
    dictionary_indices = (
        pc.dictionary_encode(column).indices
        for column in (scopes, bundle["path"].combine_chunks())
    )
    tile_keys = [
        column.to_numpy() for column in (table_numbers, keys, *dictionary_indices)
    ]
    order = np.lexsort(tile_keys)
    signatures = _unpack_signatures(bundle)
    sides, radii, key_bits = (
        bundle[name].to_numpy() for name in ("side", "radius", "key_bits")
    )
    is_candidate = np.zeros(len(bundle), bool)
    for start, end in pairwise(
        [
            *np.flatnonzero(changes(*(key[order] for key in tile_keys))).tolist(),
            len(order),
        ]
    ):
        rows, first_row = order[start:end], order[start]
        if (
            len(rows) > 1
            and (
                pairs := _find_pairs_within_radius(
                    signatures[rows], sides[rows], radii[first_row]
                )
            ).size
        ):
            num_tables = min(
                tile_keys[0][first_row], SIGNATURE_BITS // max(key_bits[first_row], 1)
            )
            earlier_keys = extract_table_keys(
                np.unpackbits(signatures[rows].view(np.uint8), axis=1),
                key_bits[first_row],
                num_tables,
            )
            is_candidate[rows[_drop_colliding_pairs(earlier_keys, pairs)]] = True
    return bundle.filter(is_candidate)


def _find_pairs_within_radius(
    signatures: np.ndarray, sides: np.ndarray, radius: int
) -> np.ndarray:
    left, right = linking.get_side_indices(sides)
    return linking.pairs_where(
        hamming_distances(signatures[left], signatures[right]) <= radius, left, right
    )


def _drop_colliding_pairs(keys: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Return the pairs that differ in every column of ``keys``."""
    for table_keys in keys.T:
        pairs = pairs[:, table_keys[pairs[0]] != table_keys[pairs[1]]]
    return pairs


def _unpack_signatures(entries: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(entries["signature"].to_numpy()), np.uint64).reshape(
        len(entries), -1
    )


def _centre_vectors(members: pa.Table | pa.RecordBatch) -> np.ndarray:
    return normalise_rows(as_matrix(members["vector"])) - as_matrix(members["centre"])
