"""Collocation extraction: find phrases whose words co-occur far more often than they occur separately.

Most n-grams occur only once, so counting all of them as strings would be wasteful. The first pass builds a
Misra-Gries summary per hash partition. With more counters than the partition's total count divided by the threshold,
it retains every n-gram that reaches the threshold (Agarwal et al., "Mergeable summaries", 2012). The second pass
decodes only these candidates to strings and counts them exactly.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from footfall.functions.columns import named_columns, totals
from footfall.llm.blocks import (
    TOKEN_COLUMNS,
    Block,
    CombinerResult,
    Entries,
    CorpusLookup,
    HashRuns,
    Tokens,
    hash_partitions,
    build_blocks,
)
from footfall.llm.frames import prepare_workers, settle, text_or_empty, workspace
from footfall.llm.words import hash_ngrams
from footfall.operators.joins import lookup_join
from footfall.operators.ranking import top_rows

UNKNOWN_LANGUAGE = "und"
# Phrases never span any of these characters.
PHRASE_DELIMITERS = ".,;:!?\n\x0b\x0c\r"

_DELIMITER_TOKEN = b"."
_NORMALISATION_TABLE = bytes.maketrans(
    (ascii_uppercase + PHRASE_DELIMITERS).encode(),
    ascii_lowercase.encode() + _DELIMITER_TOKEN * len(PHRASE_DELIMITERS),
)
_BLOCK_SCHEMA = pa.schema({"lang": pa.string(), "words": pa.int64(), **TOKEN_COLUMNS})
_COUNTS_SCHEMA = pa.schema(
    {"lang": pa.string(), "phrase": pa.string(), "count": pa.int64()}
)
_PHRASE_KEY = ["lang", "phrase"]


def find_frequent_phrases(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    block_bytes: int = 4 << 20,
    partition_ngrams: int = 1 << 22,
    text_column: str = "text",
    lang_column: str = "lang",
) -> DataFrame:
    """Return each ``phrase`` of up to ``max_words`` words whose exact ``count`` per ``lang`` is at least ``min_count``.

    ASCII letters are lower-cased and words are split on spaces and tabs. Phrases never span ``PHRASE_DELIMITERS``, and
    their words are joined by a single space. Overlapping occurrences are all counted. The empty phrase holds the total
    word count of the language. Each task holds ``block_bytes`` of text, a single text of any length, or the hashes of
    ``partition_ngrams`` n-grams.

    All rows are counted, including duplicates. Null text is treated as empty and a null language as
    ``UNKNOWN_LANGUAGE``. Empty input returns no rows, and other columns are ignored.
    """
    if max_words < 1 or min_count < 1:
        raise ValueError("A phrase has at least one word and one occurrence")

    def extract_entries(block: Block) -> tuple[np.ndarray, Entries]:
        ngrams = _NGrams.of(block, max_words)
        return ngrams.hashes, {"name": ngrams.hashes, "count": ngrams.counts}

    def flag_candidates(partition: Entries) -> np.ndarray:
        # Counts of colliding n-grams are summed, so truncated hashes can cause false positives but no false negatives.
        hashes = partition["name"]
        counts = partition["count"]
        summary = MisraGries.of_stream(
            hashes, counts, capacity=int(counts.sum(dtype=np.int64)) // min_count + 1
        )
        return pc.is_in(hashes, pa.array(summary.may_reach(min_count))).to_numpy(
            zero_copy_only=False
        )

    def combine_counts(entries: Entries, runs: HashRuns) -> CombinerResult:
        # The first pass only checks whether a sum reaches the threshold, so counts can be capped before the shuffle.
        counts = np.add.reduceat(
            entries["count"][runs.order], runs.heads, dtype=np.int64
        )
        return CombinerResult(
            {
                "name": entries["name"][runs.firsts],
                "count": np.minimum(counts, min_count),
            }
        )

    def decode_candidates(block: Block, candidate_indices: np.ndarray) -> pa.Table:
        return _NGrams.of(block, max_words).spelled_out(
            candidate_indices, block["lang"]
        )

    lang = text_or_empty(
        F.coalesce(F.col(lang_column).cast("string"), F.lit(UNKNOWN_LANGUAGE))
    )
    texts = docs.select(
        lang.alias("lang"), text_or_empty(F.col(text_column)).alias("text")
    )
    prepare_workers(docs.sparkSession)
    with workspace(docs.sparkSession) as materialize:
        blocks = materialize(
            build_blocks(texts, block_bytes, _build_language_blocks, _BLOCK_SCHEMA)
        )
        partitions = hash_partitions(
            blocks,
            max_words * (blocks.agg(F.sum("words")).first()[0] or 0),
            partition_ngrams,
        )
        lookup = CorpusLookup(
            {"name": "<u4", "count": "<u4"},
            extract_entries,
            flag_candidates,
            combine_counts,
        )
        block_counts = lookup.ask(
            blocks, partitions, decode_candidates, _COUNTS_SCHEMA
        ).union(blocks.selectExpr("lang", "''", "words"))
        return settle(
            block_counts.groupBy(*_PHRASE_KEY)
            .agg(*totals("count"))
            .filter(F.col("count") >= min_count)
        )


def rank_collocations(
    phrases: DataFrame, limit: int = 2000, nested_percent: int = 50
) -> DataFrame:
    """Return the top ``limit`` multi-word phrases per language from ``find_frequent_phrases``, with a 1-based ``rank``.

    Splitting a phrase with count ``a`` into parts with counts ``l`` and ``r`` scores exactly floor(10^6 a^2 / (l r)).
    The ``score`` is the minimum over all splits, with ties going to the leftmost split. A phrase is dropped if a longer
    phrase containing it has at least ``nested_percent`` of its count. Equal scores are ranked by count, then by UTF-8
    bytes. ``n`` is the total word count of the language. Empty input returns no rows.
    """
    candidates = phrases.filter("contains(phrase, ' ')")
    candidates = candidates.selectExpr(
        *_PHRASE_KEY, "count AS a", "split(phrase, ' ') AS words"
    )
    with workspace(phrases.sparkSession) as materialize:
        scored = _compute_min_split_scores(
            materialize(_drop_nested_phrases(candidates, nested_percent)), phrases
        )
        top_phrases = top_rows(
            scored, ["lang"], ["score DESC", "a DESC", "phrase"], limit, "rank"
        )
        with_word_counts = top_phrases.join(
            phrases.filter("phrase = ''").selectExpr("lang", "count AS n"), "lang"
        )
        return settle(
            with_word_counts.selectExpr(
                "lang", "bigint(rank) AS rank", "phrase", "a", "l", "r", "n", "score"
            )
        )


@dataclass(frozen=True)
class MisraGries:
    """Heavy-hitters summary of 32-bit keys. A key's counter (0 if absent) undercounts it by at most ``error``."""

    names: np.ndarray
    counters: np.ndarray
    error: int = 0

    @classmethod
    def of_stream(
        cls, keys: np.ndarray, counts: np.ndarray, capacity: int
    ) -> MisraGries:
        """Build a summary with ``capacity`` counters and an error of at most ``sum(counts) / (capacity + 1)``."""
        chunk_size = 2 * capacity
        chunks = (
            cls(keys[start : start + chunk_size], counts[start : start + chunk_size])
            for start in range(0, len(keys), chunk_size)
        )
        return reduce(
            lambda summary, chunk: summary.merge(chunk, capacity),
            chunks,
            cls(keys[:0], counts[:0]),
        )

    def merge(self, other: MisraGries, capacity: int) -> MisraGries:
        """Sum the counters by key, then decrement them all until at most ``capacity`` remain positive."""
        keys = np.concatenate([self.names, other.names])
        runs = HashRuns.of(keys.astype(np.uint64) << np.uint64(32))
        sums = np.add.reduceat(
            np.concatenate([self.counters, other.counters], dtype=np.int64)[runs.order],
            runs.heads,
        )
        decrement = (
            int(np.partition(sums, -capacity - 1)[-capacity - 1])
            if len(sums) > capacity
            else 0
        )
        is_retained = sums > decrement
        return MisraGries(
            keys[runs.firsts][is_retained],
            sums[is_retained] - decrement,
            self.error + other.error + decrement,
        )

    def may_reach(self, min_count: int) -> np.ndarray:
        """Return all keys that may occur at least ``min_count`` times. ``min_count`` must exceed ``error``."""
        return self.names[self.counters + self.error >= min_count]


def _build_language_blocks(texts: pa.Table) -> list[Block]:
    """Tokenise texts into one block per language. Delimiters are separate tokens, and one is appended to each text."""
    texts_by_lang: dict[str, list[bytes]] = {}
    for lang, text in zip(
        texts["lang"].to_pylist(), texts["text"].cast(pa.large_binary()).to_pylist()
    ):
        texts_by_lang.setdefault(lang, []).append(
            text.translate(_NORMALISATION_TABLE) + _DELIMITER_TOKEN
        )
    blocks = []
    for lang, lang_texts in texts_by_lang.items():
        joined = b"".join(lang_texts)
        tokens, _ = Tokens.split(
            pa.array(
                [joined.replace(_DELIMITER_TOKEN, b" " + _DELIMITER_TOKEN + b" ")],
                pa.large_string(),
            )
        )
        if word_count := len(tokens.codes) - joined.count(_DELIMITER_TOKEN):
            blocks.append({"lang": lang, "words": word_count, **tokens.columns()})
    return blocks


@dataclass(frozen=True)
class _NGrams:
    """A block's distinct n-grams sorted by 64-bit hash, each with its count, length and one occurrence's offset."""

    tokens: Tokens
    hashes: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, block: Block, max_words: int) -> _NGrams:
        tokens = Tokens.of(block)
        token_hashes = tokens.hashes(seed=xxh3_64_intdigest(block["lang"].encode()))
        delimiter_cumsum = np.concatenate(
            [[0], np.cumsum(tokens.codes == tokens.vocabulary.index(_DELIMITER_TOKEN))]
        )
        lengths = np.arange(1, min(max_words, len(token_hashes)) + 1, dtype=np.int32)
        starts = [
            np.flatnonzero(delimiter_cumsum[length:] == delimiter_cumsum[:-length])
            for length in lengths.tolist()
        ]
        hashes = np.concatenate(
            [
                hash_ngrams(token_hashes, length)[offsets]
                for length, offsets in zip(lengths.tolist(), starts)
            ]
        )
        runs = HashRuns.of(hashes)
        first_indices, lengths = runs.firsts, np.repeat(
            lengths, [len(offsets) for offsets in starts]
        )
        return cls(
            tokens,
            hashes[first_indices],
            runs.sizes,
            lengths[first_indices],
            np.concatenate(starts)[first_indices],
        )

    def spelled_out(self, indices: np.ndarray, lang: str) -> pa.Table:
        vocabulary = pa.array(self.tokens.vocabulary, pa.string())
        tables = [_COUNTS_SCHEMA.empty_table()]
        for length in range(1, self.lengths.max() + 1):
            ngram_indices = indices[self.lengths[indices] == length]
            words = (
                vocabulary.take(
                    self.tokens.codes[self.offsets[ngram_indices] + position]
                )
                for position in range(length)
            )
            columns = [
                pa.repeat(lang, len(ngram_indices)),
                pc.binary_join_element_wise(*words, " "),
                self.counts[ngram_indices],
            ]
            tables.append(pa.table(columns, schema=_COUNTS_SCHEMA))
        return pa.concat_tables(tables)


def _drop_nested_phrases(candidates: DataFrame, nested_percent: int) -> DataFrame:
    """Drop phrases contained in a longer phrase that has at least ``nested_percent`` of their count.

    Checking one-word extensions is enough, since any longer extension contains one that is at least as frequent.
    """
    subphrases_expr = "transform(array(1, 2), at -> array_join(slice(words, at, size(words) - 1), ' '))"
    subphrases = candidates.filter("size(words) > 2").selectExpr(
        "lang", "a", f"explode({subphrases_expr}) AS phrase"
    )
    with_parent_counts = candidates.join(
        subphrases.groupBy(*_PHRASE_KEY).agg(*named_columns(around="max(a)")),
        _PHRASE_KEY,
        "left",
    )
    return with_parent_counts.filter(
        f"around IS NULL OR 100 * around < {nested_percent:d} * a"
    ).drop("around")


def _compute_min_split_scores(candidates: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return the lowest-scoring split of each candidate.

    Each part is at least as frequent as the whole phrase, so its count is always present in ``phrases``.
    """
    splits = candidates.selectExpr("*", "explode(sequence(1, size(words) - 1)) AS cut")
    parts_expr = "array(array_join(slice(words, 1, cut), ' '), array_join(slice(words, cut + 1, size(words)), ' '))"
    parts = splits.selectExpr(
        *_PHRASE_KEY, "a", "cut", f"posexplode({parts_expr}) AS (side, part)"
    )
    counts = phrases.selectExpr("lang", "phrase AS part", "count")
    part_counts = lookup_join(
        parts, counts, ["lang", "part"], spread="phrase"
    ).repartition(*_PHRASE_KEY)
    split_counts = part_counts.groupBy(*_PHRASE_KEY, "a", "cut").agg(
        *named_columns(l="min_by(count, side)", r="max_by(count, side)")
    )

    phrase_count, left_count, right_count = (
        f"CAST({name} AS DECIMAL(18, 0))" for name in "alr"
    )
    min_split_expr = f"min(struct((1000000 * {phrase_count} * {phrase_count}) div ({left_count} * {right_count}) AS score, cut, l, r))"
    return (
        split_counts.groupBy(*_PHRASE_KEY, "a")
        .agg(*named_columns(lowest=min_split_expr))
        .select(*_PHRASE_KEY, "a", "lowest.*")
    )
