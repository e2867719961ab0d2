"""Near-duplicate detection using the exact Jaccard similarity of word shingles.

Similar pairs are found by the metric-space join in ``voronoi``. Unrelated texts are all at distance 1 from any pivot,
so pivots cannot partition them and every window would contain the whole corpus. The join therefore starts from *areas*:
blocks of documents that share a rare shingle, chosen so that every similar pair has an area in common. Similarity is
never estimated; shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from footfall.functions.columns import named_columns, over
from footfall.llm.frames import (
    TEXT_KEY,
    get_keyed_rows,
    get_keyed_texts,
    prepare_workers,
    restore_columns,
    settle,
    join_texts,
    with_group_totals,
    workspace,
)
from footfall.llm.linking import assign_components, group_exact_duplicates
from footfall.llm.voronoi import connect_areas, join_areas
from footfall.llm.words import (
    distinct,
    hash_ngrams,
    hashes_to_arrow,
    iter_batch_slices,
    hash_words,
)
from footfall.operators.joins import lookup_join
from footfall.sources.staging import Materializer

# The witness sampling rate is this multiple of the largest fraction of unshared shingles a linked document can have.
_WITNESS_SAFETY_FACTOR = 1.4


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    capacity: int = 512,
    count_links: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, ``n_shingles``, ``component_id`` (the smallest id in its cluster) and ``n_links``.

    Each document is reduced to its set of ``shingle_words``-word shingles, with ASCII letters lower-cased; a shorter
    text forms a single shingle. Two documents are linked if their Jaccard similarity is at least ``percent``, and
    clusters are the connected components. Identical and equivalent sets (see ``_filter_overlapping_sets``) are compared
    once. Each task compares about ``capacity`` documents with as many others, or fewer if they are long. Counting links
    in a large group of distinct near duplicates takes quadratic time. With ``count_links=False``, ``n_links`` is
    omitted, the clusters are the same, and such a group takes linear time.

    Null or blank text has an empty set and no links, and long texts are not truncated. Rows are deduplicated by id,
    keeping the text with the smallest hash. Rows with a null id are dropped, other columns are ignored, and empty input
    returns no rows.
    """
    if not 0 < percent <= 100:
        raise ValueError("The similarity must be above 0 and at most 100 percent")
    texts = get_keyed_texts(docs, id_column, text_column)
    prepare_workers(docs.sparkSession)
    with workspace(docs.sparkSession) as materialize:
        with workspace(docs.sparkSession) as materialize_temp:
            profiles = materialize_temp(_profiles(texts, shingle_words, percent))
            canonical_variants = profiles.groupBy("id").agg(
                F.min(F.struct("variant", "size", "content")).alias("chosen")
            )
            documents = materialize(
                group_exact_duplicates(canonical_variants.select("id", "chosen.*"))
            )
            nodes = documents.filter("id = node AND size > 0").drop("node")
            candidates = materialize(_filter_candidate_nodes(nodes, profiles, percent))
        shingle_sets = materialize(
            _shingle_texts(
                join_texts(candidates, texts).dropDuplicates(TEXT_KEY), shingle_words
            )
        )
        set_groups = materialize(
            group_exact_duplicates(
                materialize(
                    _filter_overlapping_sets(shingle_sets, percent, materialize)
                ),
                stands_for="equal_sets",
            )
        )
        leaders = set_groups.filter("id = node")
        similarity_join = join_areas if count_links else connect_areas
        link_results = similarity_join(
            shingle_sets,
            materialize(_assign_areas(leaders)),
            percent,
            capacity,
            materialize,
        )
        clusters = assign_components(
            _merge_identical_sets(documents, set_groups, materialize),
            link_results,
            materialize,
        )
        clusters = settle(clusters.select("id", "size", "component_id", "n_links"))
    clusters = clusters.toDF(id_column, "n_shingles", "component_id", "n_links")
    return clusters if count_links else clusters.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row, with all its columns, for the smallest id in each cluster. Rows with a null id are all kept."""
    clusters = cluster_near_duplicates(
        docs,
        shingle_words,
        percent,
        count_links=False,
        id_column=id_column,
        text_column=text_column,
    )
    canonical_ids = clusters.filter(
        F.col(id_column) == F.col("component_id")
    ).selectExpr("component_id AS id")
    rows = get_keyed_rows(docs, id_column, text_column)
    ranked = rows.join(canonical_ids, "id", "left_semi").selectExpr(
        "row", f"row_number() {over(['id'], ['variant'])} AS turn"
    )
    return restore_columns(
        ranked.filter("turn = 1")
        .select("row")
        .union(rows.filter("id IS NULL").select("row"))
    )


def _compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    return [
        distinct(hash_ngrams(word_hashes, shingle_words))
        for word_hashes in hash_words(pc.ascii_lower(texts))
    ]


def _profiles(texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Compute each text's shingle set ``size``, ``content`` hash and ``witnesses`` (a sample of low-hash shingles)."""
    max_witness_hash = np.uint64(
        min(int(2**64 * _WITNESS_SAFETY_FACTOR * (100 - percent) / 100), 2**64 - 1)
    )

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            batch[batch_slice]
            for batch in batches
            for batch_slice in iter_batch_slices(batch["text"])
        ):
            shingle_sets = _compute_shingle_sets(batch["text"], shingle_words)
            sizes = pa.array([len(shingles) for shingles in shingle_sets], pa.int64())
            content_hashes = pa.array(
                [
                    xxh3_128_digest(shingles) if len(shingles) else None
                    for shingles in shingle_sets
                ],
                pa.binary(),
            )
            witnesses = hashes_to_arrow(
                [shingles[shingles <= max_witness_hash] for shingles in shingle_sets]
            )
            columns = [
                *batch.select(TEXT_KEY).columns,
                sizes,
                content_hashes,
                witnesses,
            ]
            yield pa.record_batch(columns, [*TEXT_KEY, "size", "content", "witnesses"])

    return texts.mapInArrow(
        profile_batches,
        "id long, variant int, size long, content binary, witnesses array<long>",
    )


def _filter_candidate_nodes(
    nodes: DataFrame, profiles: DataFrame, percent: int
) -> DataFrame:
    """Drop nodes with too many unshared witnesses to reach the threshold. This prunes most nodes and loses no links."""
    witnesses = profiles.join(nodes, TEXT_KEY, "left_semi").selectExpr(
        "id", "explode(witnesses) AS shingle"
    )
    id_ranges = witnesses.groupBy("shingle").agg(
        *named_columns(id="min(id)", last="max(id)")
    )
    unshared_counts = (
        id_ranges.filter("id = last")
        .groupBy("id")
        .agg(*named_columns(private="count(*)"))
    )
    candidate_condition = f"100 * (size - coalesce(private, 0)) >= {percent} * size"
    return (
        nodes.join(unshared_counts, "id", "left")
        .filter(candidate_condition)
        .drop("private")
    )


def _shingle_texts(texts: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            batch[batch_slice]
            for batch in batches
            for batch_slice in iter_batch_slices(batch["text"])
        ):
            elements = hashes_to_arrow(
                _compute_shingle_sets(batch["text"], shingle_words)
            )
            yield batch.drop_columns("text").append_column("elements", elements)

    schema = "id long, size long, copies long, elements array<long>"
    return texts.select("id", "size", "copies", "text").mapInArrow(
        shingle_batches, schema
    )


def _filter_overlapping_sets(
    shingle_sets: DataFrame, percent: int, keep: Materializer
) -> DataFrame:
    """Return the sets that share enough shingles to be linked, with their ``rare`` shingles and a ``content`` hash.

    This is prefix filtering: a set shares at least m shingles with any match, and all but its m - 1 most frequent
    shingles count as rare. The least frequent shingle shared by a matching pair is therefore rare in both sets, while
    boilerplate is almost never rare.

    ``content`` is equal for *equivalent* sets: linked sets of the same size that differ only in shingles no other set
    has, such as copies of a page with different timestamps. Any other set is equally similar to all of them, so one can
    represent the whole group.
    """
    shingles = shingle_sets.selectExpr("id", "size", "explode(elements) AS shingle")
    shared_shingles = keep(
        shingles.groupBy("shingle")
        .agg(*named_columns(holders="count(*)"))
        .filter("holders > 1")
    )
    rank_expr = f"row_number() {over(['id'], ['holders DESC', 'shingle'])} AS place"
    fingerprint = "struct(size, bit_xor(xxhash64(1, shingle)) AS high, bit_xor(xxhash64(2, shingle)) AS low)"
    aggregations = named_columns(
        rare=f"collect_list(shingle) FILTER (WHERE 100L * place >= {percent} * size)",
        content=f"if(100 * count(*) >= {percent} * (2 * size - count(*)), {fingerprint}, NULL)",
    )
    ranked = lookup_join(
        shingles, shared_shingles, ["shingle"], spread="id"
    ).selectExpr("*", rank_expr)
    set_summaries = ranked.groupBy("id", "size").agg(*aggregations)
    return set_summaries.filter("size(rare) > 0").join(
        shingle_sets.selectExpr("id", "copies AS equal_sets"), "id"
    )


def _assign_areas(leaders: DataFrame) -> DataFrame:
    """Assign each set its blocking keys (``areas``): per rare shingle, the smallest id of a set in which it is rare."""
    rare_shingles = leaders.selectExpr(
        "id", "size", "copies", "explode(rare) AS shingle"
    )
    with_areas = with_group_totals(
        rare_shingles,
        ["shingle"],
        "id",
        area=("min(id)", "min"),
        last=("max(id)", "max"),
    )
    return (
        with_areas.filter("area < last")
        .groupBy("id", "size", "copies")
        .agg(F.collect_set("area").alias("areas"))
    )


def _merge_identical_sets(
    documents: DataFrame, set_groups: DataFrame, keep: Materializer
) -> DataFrame:
    equivalent_sets = keep(
        set_groups.filter("copies > equal_sets").selectExpr(
            "id AS node", "node AS first_twin", "copies AS twins"
        )
    )
    return lookup_join(
        documents, equivalent_sets, ["node"], "left", spread="id"
    ).selectExpr(
        "id",
        "size",
        "coalesce(first_twin, node) AS node",
        "coalesce(twins, copies) AS copies",
    )
