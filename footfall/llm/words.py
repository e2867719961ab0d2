"""Word tokenization helpers: Spark expressions and executor-side word hashing."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

# Word delimiters: exactly the characters matched by \s in Spark regular expressions.
WHITE_SPACE = " \t\n\x0b\x0c\r"

_SLICE_BYTES = 1 << 20


def word_count(text: Column) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def extract_word_ranges(text: Column, ranges: Column) -> Column:
    """Concatenate the words in each zero-based ``[start, end)`` range, preserving their whitespace."""

    def concat_ranges(words: Column) -> Column:
        return F.concat_ws(
            "",
            F.flatten(
                F.transform(
                    ranges, lambda r: F.slice(words, r.start + 1, r.end - r.start)
                )
            ),
        )

    # Wrap in a single-element array so Spark tokenizes the text once rather than once per range.
    return F.transform(
        F.array(F.regexp_extract_all(text, F.lit(r"\G\s*+\S+\s*"), 0)), concat_ranges
    )[0]


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices covering roughly 1 MiB of text each, to bound the memory used by intermediate results."""
    sizes = pc.binary_length(texts).to_numpy()
    boundaries = (
        np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // _SLICE_BYTES)) + 1
    )
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def hash_words(
    texts: pa.Array,
    tokenize: Callable[[pa.Array], pa.ListArray] = pc.ascii_split_whitespace,
) -> Iterator[np.ndarray]:
    """Yield an array of 64-bit word hashes for each text, in word order."""
    for chunk in iter_batch_slices(texts):
        tokens = tokenize(texts[chunk])
        is_nonempty = pc.greater(pc.binary_length(tokens.values), 0)
        words = tokens.values.filter(is_nonempty).cast(pa.binary()).dictionary_encode()
        vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[words.indices.to_numpy()]
        word_offsets = np.concatenate(
            [[0], np.cumsum(is_nonempty.to_numpy(zero_copy_only=False))]
        )
        for start, end in pairwise(word_offsets[tokens.offsets.to_numpy()].tolist()):
            yield hashes[start:end]


def hash_ngrams(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each n-gram of ``length`` words. Shorter input produces one hash, and empty input produces none."""
    return (
        np.correlate(word_hashes, place_factors(length)[: len(word_hashes)])
        if len(word_hashes)
        else word_hashes
    )


@cache
def place_factors(length: int) -> np.ndarray:
    """Return a fixed odd multiplier per n-gram position. An n-gram hash is their dot product with the word hashes."""
    return np.array(
        [xxh3_64_intdigest(b"", seed=position) | 1 for position in range(length)],
        np.uint64,
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``np.unique`` on hashes."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def hashes_to_arrow(hash_arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Arrays of 64-bit hashes as one Arrow column of type ``array<bigint>``."""
    offsets = np.cumsum([0, *map(len, hash_arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.concatenate([np.empty(0, np.uint64), *hash_arrays]).view(np.int64)
    )
