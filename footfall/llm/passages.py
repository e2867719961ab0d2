"""Cross-document passage deduplication using a sparse suffix array.

Each window of ``min_words`` words selects a *seed*: its minimiser, the n-gram of half the window length with the
smallest hash. Identical windows select the same seed and adjacent windows usually share one, so indexing only the
suffixes that start at a seed (about 1 in 14) still finds every duplicate. Words and seeds are compared by hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import named_columns
from footfall.llm.frames import (
    TEXT_KEY,
    get_keyed_rows,
    get_keyed_texts,
    prepare_workers,
    restore_columns,
    settle,
    join_texts,
    join_results,
    with_group_totals,
    workspace,
)
from footfall.llm.words import (
    distinct,
    hash_ngrams,
    hashes_to_arrow,
    place_factors,
    iter_batch_slices,
    word_count,
    hash_words,
    extract_word_ranges,
)
from footfall.operators.joins import lookup_join
from footfall.sources.staging import Materializer

# ``context`` packs the words after the seed, then those before it, nearest first. The windows that selected the seed
# start ``min_left`` to ``max_left`` words before it.
_SUFFIX_SCHEMA = "id long, variant int, position int, min_left int, max_left int, seed long, context binary"
# A span that also occurs in another document; ``later`` is true if it occurs in one with a smaller id. A row with a
# ``passage`` hash is instead a single window that still has to be matched across batches.
_MATCH_SCHEMA = (
    "id long, variant int, start int, end int, later boolean, seed long, passage long"
)

_WINDOWS_PER_BATCH = 1 << 16


def drop_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that also occur in a document with a smaller id.

    Adds ``n_words`` (before removal) and two arrays of spans with zero-based ``start`` and ``end`` word offsets:
    ``repeated``, the spans that occur in any other document, and ``removed``, the parts of those cut from the text.
    Words are split on whitespace and must match exactly. Repetition within a single document is ignored.

    All rows are returned. Null, empty and short texts are unchanged; a text with all its words removed becomes empty.
    Rows that share an id count as one document, and rows with a null id are excluded from matching. Other columns pass
    through unless they share a name with an output. Long texts are not truncated, and empty input gives empty output.
    """
    if min_words < 2:
        raise ValueError("A passage has at least two words")
    texts = get_keyed_texts(docs, id_column, text_column)
    prepare_workers(docs.sparkSession)
    with workspace(docs.sparkSession) as materialize:
        texts_with_seeds = join_texts(
            _find_shared_seeds(texts, min_words, materialize), texts
        )
        suffixes = materialize(
            texts_with_seeds.mapInArrow(
                partial(_generate_suffix_batches, min_words=min_words), _SUFFIX_SCHEMA
            )
        )
        # Sorting by document too lets range partitioning split identical suffixes, so common passages cause no skew.
        suffix_array = suffixes.orderBy("seed", "context", *TEXT_KEY, "position")
        batch_matches = materialize(
            suffix_array.mapInArrow(
                partial(_matches, min_words=min_words), _MATCH_SCHEMA
            )
        )
        spans = settle(_merge_spans(_resolve_cross_batch_matches(batch_matches)))

    text = F.col("row")[text_column]
    empty_spans = F.array().cast(spans.schema["repeated"].dataType)
    rows = join_results(get_keyed_rows(docs, id_column, text_column), spans)
    rows = rows.withColumn("n_words", word_count(text))
    retained_spans = F.zip_with(
        F.array_prepend("removed.end", 0),
        F.array_append("removed.start", F.col("n_words")),
        _span,
    )
    return restore_columns(
        rows,
        **{
            text_column: F.when(
                F.array_size("removed") > 0, extract_word_ranges(text, retained_spans)
            ).otherwise(text)
        },
        n_words=F.col("n_words"),
        repeated=F.coalesce("repeated", empty_spans),
        removed=F.coalesce("removed", empty_spans),
    )


def _find_shared_seeds(
    texts: DataFrame, min_words: int, materialize: Materializer
) -> DataFrame:
    """Return each document's ``seeds`` that occur in another document. Other seeds cannot match and need no suffixes."""

    @F.arrow_udf("array<long>")
    def extract_seeds(batch: pa.Array) -> pa.Array:
        minimisers = (
            _compute_minimisers(words, min_words) for words in hash_words(batch)
        )
        return hashes_to_arrow(
            [
                distinct(ngram_hashes[positions])
                for ngram_hashes, positions in minimisers
            ]
        )

    seeds = materialize(texts.select(*TEXT_KEY, extract_seeds("text").alias("seeds")))
    seeds = seeds.select(*TEXT_KEY, F.explode("seeds").alias("seed"))
    shared_seeds = materialize(
        seeds.groupBy("seed")
        .agg(*named_columns(shared="min(id) < max(id)"))
        .filter("shared")
        .select("seed")
    )
    matched_seeds = lookup_join(seeds, shared_seeds, ["seed"], "left_semi", spread="id")
    return materialize(
        matched_seeds.groupBy(*TEXT_KEY).agg(F.collect_set("seed").alias("seeds"))
    )


def _compute_minimisers(
    words: np.ndarray, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every seed-length n-gram and the position of each window's minimiser."""
    if len(words) < min_words:
        return words[:0], np.empty(0, np.int64)
    ngram_hashes = hash_ngrams(words, min_words // 2)
    windows = sliding_window_view(ngram_hashes, min_words - min_words // 2 + 1)
    offsets = [
        windows[i : i + _WINDOWS_PER_BATCH].argmin(axis=1)
        for i in range(0, len(windows), _WINDOWS_PER_BATCH)
    ]
    return ngram_hashes, np.concatenate(offsets) + np.arange(len(windows))


def _generate_suffix_batches(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_batch_slices(batch["text"])
    ):
        doc_suffixes = [
            _extract_document_suffixes(words, seeds.values.to_numpy(), min_words)
            for words, seeds in zip(hash_words(batch["text"]), batch["seeds"])
        ]
        doc_keys = batch.select(TEXT_KEY).take(
            np.repeat(
                np.arange(len(doc_suffixes)),
                [len(arrays[0]) for arrays in doc_suffixes],
            )
        )
        *offset_columns, seeds, contexts = map(np.concatenate, zip(*doc_suffixes))
        packed = pa.Array.from_buffers(
            pa.binary(4 * contexts.shape[1]), len(seeds), [None, pa.py_buffer(contexts)]
        )
        yield pa.record_batch(
            [
                *doc_keys.columns,
                *(column.astype(np.int32) for column in offset_columns),
                seeds,
                packed.cast(pa.binary()),
            ],
            [*TEXT_KEY, "position", "min_left", "max_left", "seed", "context"],
        )


def _extract_document_suffixes(
    words: np.ndarray, shared_seeds: np.ndarray, min_words: int
) -> tuple[np.ndarray, ...]:
    """Extract one document's suffixes at ``shared_seeds``, with enough context to cover any window around the seed."""
    ngram_hashes, minimiser_positions = _compute_minimisers(words, min_words)
    positions, first_window, window_counts = np.unique(
        minimiser_positions, return_index=True, return_counts=True
    )
    seeds = ngram_hashes[positions].view(np.int64)
    is_shared = np.isin(seeds, shared_seeds)
    positions, max_left = positions[is_shared], (positions - first_window)[is_shared]
    context_offsets = np.concatenate(
        [
            np.arange(min_words // 2, min_words),
            -1 - np.arange(min_words - min_words // 2),
        ]
    )
    contexts = words.astype(np.uint32).take(
        positions[:, None] + context_offsets, mode="clip"
    )
    return (
        positions,
        max_left - window_counts[is_shared] + 1,
        max_left,
        seeds[is_shared],
        contexts,
    )


def _matches(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield the matches within each suffix array batch, plus the windows whose seed may cross a batch boundary."""
    for batch in batches:
        seeds = batch["seed"].to_numpy()
        contexts = np.frombuffer(
            b"".join(batch["context"].to_pylist()), np.uint32
        ).reshape(len(batch), -1)
        right_context, left_context = np.hsplit(contexts, 2)
        offsets = np.arange(left_context.shape[1] + 1)
        window_mask = (batch["min_left"].to_numpy()[:, None] <= offsets) & (
            offsets <= batch["max_left"].to_numpy()[:, None]
        )
        factors = place_factors(contexts.shape[1]).reshape(2, -1)
        left_hashes = _compute_prefix_hashes(left_context, factors[0])
        shared_mask, later_mask = _extend_matches(
            batch["id"].to_numpy(),
            _compute_lcp_lengths(seeds, right_context),
            left_hashes,
            window_mask,
        )

        for windows, is_later in (
            (later_mask, True),
            (shared_mask & ~later_mask, False),
        ):
            rows = np.flatnonzero(windows.any(axis=1))
            min_left = windows[rows].argmax(axis=1)
            max_left = offsets[-1] - windows[rows, ::-1].argmax(axis=1)
            yield _build_match_batch(
                batch,
                rows,
                max_left,
                min_words - min_left,
                is_later,
                pa.nulls(len(rows), pa.int64()),
            )

        boundary_rows = np.flatnonzero((seeds == seeds[0]) | (seeds == seeds[-1]))
        passage_hashes = (
            left_hashes[boundary_rows]
            + _compute_prefix_hashes(right_context[boundary_rows], factors[1])[:, ::-1]
        ).view(np.int64)
        rows, left = np.nonzero(window_mask[boundary_rows] & ~later_mask[boundary_rows])
        yield _build_match_batch(
            batch,
            boundary_rows[rows],
            left,
            min_words - left,
            False,
            pa.array(passage_hashes[rows, left]),
        )


def _compute_lcp_lengths(seeds: np.ndarray, right_context: np.ndarray) -> np.ndarray:
    """Return each suffix's common prefix length with its predecessor, in words after the seed; -1 if seeds differ."""
    lcp_lengths = np.logical_and.accumulate(
        right_context[1:] == right_context[:-1], axis=1
    ).sum(axis=1)
    return np.concatenate([[-1], np.where(seeds[1:] == seeds[:-1], lcp_lengths, -1)])


def _compute_prefix_hashes(words: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Return the hashes of the first 0, 1, 2, ... words of each row."""
    return np.pad(np.cumsum(words * factors, axis=1), ((0, 0), (1, 0)))


def _extend_matches(
    ids: np.ndarray,
    lcp_lengths: np.ndarray,
    left_hashes: np.ndarray,
    window_mask: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the windows found in any other document and in an earlier one, by suffix and left offset.

    The further a window extends left of the seed, the fewer words must match on the right. Adjacent suffixes with a
    long enough common prefix form a run, and those in a run whose left hashes also match contain the same window.
    """
    shared_mask = np.zeros_like(window_mask)
    later_mask = np.zeros_like(window_mask)
    context_length = window_mask.shape[1] - 1
    for left in np.flatnonzero(window_mask.any(axis=0)):
        run_ids = np.cumsum(lcp_lengths < context_length - left)
        hashes = left_hashes[:, left]
        rows = np.flatnonzero(window_mask[:, left])
        rows = rows[np.lexsort((hashes[rows], run_ids[rows]))]
        is_group_start = np.concatenate(
            [[True], (np.diff(run_ids[rows]) != 0) | (np.diff(hashes[rows]) != 0)]
        )
        group_starts = np.flatnonzero(is_group_start)
        group_ids = np.cumsum(is_group_start) - 1
        min_ids = np.minimum.reduceat(ids[rows], group_starts)
        max_ids = np.maximum.reduceat(ids[rows], group_starts)
        shared_mask[rows, left], later_mask[rows, left] = (min_ids < max_ids)[
            group_ids
        ], min_ids[group_ids] < ids[rows]
    return shared_mask, later_mask


def _build_match_batch(
    suffixes: pa.RecordBatch,
    rows: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    is_later: bool,
    passage_hashes: pa.Array,
) -> pa.RecordBatch:
    ids, variants, positions, seeds = (
        suffixes.select([*TEXT_KEY, "position", "seed"]).take(rows).columns
    )
    start, end = (
        (positions.to_numpy() + offset).astype(np.int32) for offset in (-left, right)
    )
    return pa.record_batch(
        [
            ids,
            variants,
            start,
            end,
            np.full(len(rows), is_later),
            seeds,
            passage_hashes,
        ],
        [*TEXT_KEY, "start", "end", "later", "seed", "passage"],
    )


def _resolve_cross_batch_matches(batch_matches: DataFrame) -> DataFrame:
    """Match the unresolved windows at batch boundaries and union them with the within-batch matches."""
    id_aggregates = {"first": ("min(id)", "min"), "last": ("max(id)", "max")}
    windows = with_group_totals(
        batch_matches.filter("passage IS NOT NULL"),
        ["seed", "passage"],
        "id",
        **id_aggregates,
    )
    resolved = (
        windows.filter("first < last")
        .withColumn("later", F.expr("first < id"))
        .select(batch_matches.columns)
    )
    return batch_matches.filter("passage IS NULL").union(resolved)


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Return each document's ``repeated`` and ``removed`` spans, merging adjacent or overlapping ones."""
    doc_spans = matches.groupBy(*TEXT_KEY).agg(
        F.collect_set(F.struct("start", "end", "later")).alias("spans")
    )
    doc_spans = doc_spans.withColumn("cuts", F.filter("spans", lambda span: span.later))
    doc_spans = doc_spans.withColumns(
        {
            f"{name}_{bound}": F.sort_array(f"{name}.{bound}")
            for name in ("spans", "cuts")
            for bound in ("start", "end")
        }
    )

    def merge_intervals(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(F.get(ends, i - 1) < start, F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(merged_starts, merged_ends, _span)

    return doc_spans.select(
        *TEXT_KEY,
        merge_intervals(F.col("spans_start"), F.col("spans_end")).alias("repeated"),
        merge_intervals(F.col("cuts_start"), F.col("cuts_end")).alias("removed"),
    )


def _span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))
