"""Substring deduplication by level-wise doubling.

A long window of words can only repeat if all the shorter windows inside it do. The corpus is therefore searched for
short repeats first and pruned to the *fragments* made up of them. Only those fragments are searched at twice the
length, and so on, until none remain or the target window length is reached. Any longer repeat is a run of consecutive
target-length windows, so further levels would not remove any more words.

Early levels identify a window by a 32-bit fingerprint within its hash partition, since a collision only retains a
fragment for one more level. The final level uses 64 bits within the partition, which gives about one false positive
per 10^13 windows at any scale.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from footfall.llm.blocks import (
    TOKEN_COLUMNS,
    Block,
    CombinerResult,
    Entries,
    CorpusLookup,
    HashRuns,
    Tokens,
    changes,
    hash_partitions,
    build_blocks,
    expand_ranges,
)
from footfall.llm.frames import (
    TEXT_KEY,
    get_keyed_rows,
    get_keyed_texts,
    prepare_workers,
    restore_columns,
    settle,
    text_or_empty,
    join_results,
    workspace,
)
from footfall.llm.words import hash_ngrams, word_count, extract_word_ranges

_FRAGMENT_DTYPE = np.dtype(
    [("id", "<i8"), ("variant", "<i4"), ("start", "<i4"), ("size", "<i4")]
)
_BLOCK_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "words": pa.int64(),
        "fragments": pa.binary(),
        **TOKEN_COLUMNS,
    }
)
_SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32()})
_REMOVALS_SCHEMA = pa.schema(
    {"id": pa.int64(), "variant": pa.int32(), "removed": pa.list_(_SPAN_TYPE)}
)
_OCCURRENCE_FIELDS = {"name": "<u8", "id": "<i8", "variant": "<i4", "start": "<i4"}


def drop_repeated_substrings(
    docs: DataFrame,
    window_words: int = 20,
    levels: int = 3,
    block_bytes: int = 4 << 20,
    partition_windows: int = 1 << 21,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every window of ``window_words`` words that also occurs earlier in the corpus.

    Occurrences are ordered by id, then by start position in the text. Words are compared without normalisation, and
    duplicates are detected on the original input. Adds ``n_words`` (the input word count) and the ``removed`` spans,
    each with a ``start`` and an exclusive ``end`` as zero-based word offsets. Retained words keep their trailing
    whitespace. The search uses ``levels`` window lengths, each half the next. A task holds ``block_bytes`` of text, a
    single text of any length, or ``partition_windows`` window hashes; none of these three settings affects the result.

    Null, empty and short texts and rows with a null id are unchanged. Duplicate rows count as one document and have
    the same spans removed; different texts with the same id are ordered by hash. Empty input gives empty output.
    Other columns pass through unless their names collide with an output column.
    """
    if window_words < 1 or levels < 1:
        raise ValueError(
            "A window has at least one word, and a search at least one level"
        )
    lengths = sorted({math.ceil(window_words / 2**level) for level in range(levels)})
    prepare_workers(docs.sparkSession)
    removals = _find_spans_to_remove(
        get_keyed_texts(docs, id_column, text_column),
        lengths,
        block_bytes,
        partition_windows,
    )

    text = F.col("row")[text_column]
    joined = join_results(
        get_keyed_rows(docs, id_column, text_column), removals
    ).withColumn("n_words", word_count(text))
    retained_spans = F.expr(
        """zip_with(array_prepend(removed.end, 0), array_append(removed.start, int(n_words)),
                    (first, last) -> struct(first AS start, last AS end))"""
    )
    deduped_text = F.when(F.col("removed").isNull(), text).otherwise(
        extract_word_ranges(text_or_empty(text), retained_spans)
    )
    removed = F.coalesce("removed", F.array().cast(removals.schema["removed"].dataType))
    return restore_columns(
        joined, **{text_column: deduped_text}, n_words=F.col("n_words"), removed=removed
    )


def _find_spans_to_remove(
    texts: DataFrame, lengths: list[int], block_bytes: int, partition_windows: int
) -> DataFrame:
    """Return the ``removed`` spans keyed by ``TEXT_KEY``, omitting texts with nothing to remove."""
    window_words = lengths[-1]
    spark = texts.sparkSession
    with workspace(spark) as materialize:
        result = build_blocks(
            texts,
            block_bytes,
            lambda batch: _Fragments.of_texts(batch, window_words).rows(),
            _BLOCK_SCHEMA,
        )
        for length in lengths:
            blocks = materialize(result)
            (total_words,) = blocks.agg(F.sum("words")).first()
            if not total_words:
                return spark.createDataFrame(
                    _REMOVALS_SCHEMA.empty_table(), from_arrow_schema(_REMOVALS_SCHEMA)
                )
            num_partitions = hash_partitions(blocks, total_words, partition_windows)
            if length < window_words:
                result = _find_repeated_fragments(
                    blocks, length, window_words, num_partitions
                )
            else:
                result = _find_duplicate_window_spans(blocks, length, num_partitions)
        return settle(result.dropDuplicates(TEXT_KEY))


@dataclass(frozen=True)
class _Fragments:
    """Text fragments in corpus order: their concatenated ``tokens`` and their source locations (``places``)."""

    tokens: Tokens
    places: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Table, min_words: int) -> _Fragments:
        """Build one fragment per distinct text with at least ``min_words`` words."""
        texts = texts.sort_by([(name, "ascending") for name in TEXT_KEY])
        texts = texts.filter(changes(*(texts[name].to_numpy() for name in TEXT_KEY)))
        locations = np.zeros(len(texts), _FRAGMENT_DTYPE)
        tokens, locations["size"] = Tokens.split(texts["text"].combine_chunks())
        locations["id"], locations["variant"] = (
            texts[name].to_numpy() for name in TEXT_KEY
        )
        fragments = cls(tokens, locations)
        return fragments.cut_to(fragments.beginnings, locations["size"], min_words)

    @classmethod
    def of(cls, block: Block) -> _Fragments:
        return cls(Tokens.of(block), np.frombuffer(block["fragments"], _FRAGMENT_DTYPE))

    def rows(self, block: int | None = None) -> list[Block]:
        """Serialise the fragments as a single block row, or return an empty list if there are none."""
        row = {
            "block": block,
            "words": len(self.tokens.codes),
            "fragments": self.places.tobytes(),
        }
        return [row | self.tokens.columns()] if len(self.places) else []

    @property
    def beginnings(self) -> np.ndarray:
        return np.cumsum(self.places["size"]) - self.places["size"]

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray, HashRuns]:
        """Return the offsets, hashes and equal-hash runs of all windows that lie within a single fragment."""
        offsets = expand_ranges(self.beginnings, self.places["size"] - length + 1)
        hashes = hash_ngrams(self.tokens.hashes(), length)[offsets]
        return offsets, hashes, HashRuns.of(hashes)

    def locate(self, offsets: np.ndarray) -> np.ndarray:
        """Return the source locations of the words at the given offsets."""
        fragment_starts = self.beginnings
        fragment_indices = np.searchsorted(fragment_starts, offsets, side="right") - 1
        locations = self.places[fragment_indices]
        locations["start"] += offsets - fragment_starts[fragment_indices]
        return locations

    def cut_to(
        self, offsets: np.ndarray, sizes: np.ndarray, min_words: int
    ) -> _Fragments:
        """Extract the given ranges as new fragments, dropping those shorter than ``min_words``."""
        offsets = offsets[sizes >= min_words]
        sizes = sizes[sizes >= min_words]
        locations = self.locate(offsets)
        locations["size"] = sizes
        return _Fragments(self.tokens.take(expand_ranges(offsets, sizes)), locations)


def _find_repeated_fragments(
    blocks: DataFrame, length: int, min_words: int, num_partitions: int
) -> DataFrame:
    """Prune blocks to fragments of at least ``min_words`` words in which every window of ``length`` words repeats."""

    def build_entries(block: Block) -> tuple[np.ndarray, Entries]:
        _, hashes, runs = _Fragments.of(block).windows(length)
        distinct_hashes = hashes[runs.firsts]
        return distinct_hashes, {"name": distinct_hashes}

    def is_duplicated(partition: Entries) -> np.ndarray:
        runs = HashRuns.of(partition["name"].astype(np.uint64) << np.uint64(32))
        return runs.by_position(runs.sizes > 1)

    def deduplicate_entries(entries: Entries, runs: HashRuns) -> CombinerResult:
        return CombinerResult(
            {"name": entries["name"][runs.firsts]},
            settled=runs.by_position(runs.sizes > 1),
        )

    def prune_block(block: Block, in_other_blocks: np.ndarray) -> pa.Table:
        fragments = _Fragments.of(block)
        offsets, _, runs = fragments.windows(length)
        is_repeated = runs.sizes > 1
        is_repeated[in_other_blocks] = True
        offsets = offsets[runs.by_position(is_repeated)]
        fragment_indices = np.searchsorted(fragments.beginnings, offsets, side="right")
        range_starts = np.flatnonzero(
            changes(offsets - np.arange(len(offsets)), fragment_indices)
        )
        pruned = fragments.cut_to(
            offsets[range_starts],
            np.diff(range_starts, append=len(offsets)) + length - 1,
            min_words,
        )
        return pa.Table.from_pylist(pruned.rows(block["block"]), _BLOCK_SCHEMA)

    return CorpusLookup(
        {"name": "<u4"}, build_entries, is_duplicated, deduplicate_entries
    ).ask(blocks, num_partitions, prune_block, _BLOCK_SCHEMA)


def _find_duplicate_window_spans(
    blocks: DataFrame, length: int, num_partitions: int
) -> DataFrame:
    """Return the spans of each text that are covered by windows with an earlier occurrence.

    Only a window's first occurrence in each block needs a corpus lookup; the rest are already known to be duplicates.
    """

    def build_entries(block: Block) -> tuple[np.ndarray, Entries]:
        fragments = _Fragments.of(block)
        offsets, hashes, runs = fragments.windows(length)
        first_offsets = offsets[runs.firsts]
        fingerprints = hash_ngrams(fragments.tokens.hashes(seed=1), length)[
            first_offsets
        ]
        locations = fragments.locate(first_offsets)
        return hashes[runs.firsts], {
            "name": fingerprints,
            **{field: locations[field] for field in (*TEXT_KEY, "start")},
        }

    def has_earlier_occurrence(partition: Entries) -> np.ndarray:
        order = np.lexsort([partition[field] for field in reversed(_OCCURRENCE_FIELDS)])
        occurrence_rank = np.cumsum(
            changes(*(partition[field][order] for field in _OCCURRENCE_FIELDS))
        )
        is_later = np.empty(len(order), bool)
        is_later[order] = occurrence_rank > np.maximum.accumulate(
            occurrence_rank * changes(partition["name"][order])
        )
        return is_later

    def keep_earliest_entries(entries: Entries, runs: HashRuns) -> CombinerResult:
        earliest = {field: entries[field][runs.firsts] for field in _OCCURRENCE_FIELDS}
        mismatches = [
            entries[field] != runs.by_position(values)
            for field, values in earliest.items()
        ]
        return CombinerResult(earliest, settled=np.any(mismatches, axis=0))

    def build_spans(block: Block, seen_earlier: np.ndarray) -> pa.Table:
        fragments = _Fragments.of(block)
        offsets, _, runs = fragments.windows(length)
        return _merge_windows_into_spans(
            fragments.locate(np.delete(offsets, np.delete(runs.firsts, seen_earlier))),
            length,
        )

    return CorpusLookup(
        _OCCURRENCE_FIELDS, build_entries, has_earlier_occurrence, keep_earliest_entries
    ).ask(blocks, num_partitions, build_spans, _REMOVALS_SCHEMA)


def _merge_windows_into_spans(windows: np.ndarray, length: int) -> pa.Table:
    """Merge overlapping or adjacent windows into spans per text. Window locations must be in corpus order."""
    starts = windows["start"]
    is_new_text = changes(*(windows[name] for name in TEXT_KEY))
    is_new_span = is_new_text | (np.diff(starts, prepend=0) > length)
    spans = pa.StructArray.from_arrays(
        [starts[is_new_span], starts[np.roll(is_new_span, -1)] + length],
        type=_SPAN_TYPE,
    )
    removed = pa.ListArray.from_arrays(
        np.append(np.flatnonzero(is_new_text[is_new_span]), len(spans)), spans
    )
    return pa.table(
        [*(windows[name][is_new_text] for name in TEXT_KEY), removed],
        schema=_REMOVALS_SCHEMA,
    )
