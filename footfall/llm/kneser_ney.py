"""Interpolated Kneser-Ney bigram models for two text classes, with backoff to a shared model.

Each class discounts its bigram counts and its continuation counts. The mass removed from both classes is pooled to
build the shared model, itself a Kneser-Ney bigram model. An n-gram that is rare in a class therefore gets a similar
probability under both, and adds no noise to the difference between their likelihoods.

The discount is 1 plus ``contrast`` times the count expected from the n-gram's frequency in the other class. A contrast
of 0 gives standard Kneser-Ney models. Singleton n-grams are discounted to zero at every level, so need not be stored.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bit width of a word hash. A bigram key packs two word hashes together. Word 0 is the start-of-text token.
WORD_BITS = 31
WORD_MASK = (1 << WORD_BITS) - 1


class NGramCounts(NamedTuple):
    """Sorted ``keys``, per-class ``counts`` for each key, and per-class ``totals`` that include unlisted keys."""

    keys: np.ndarray
    counts: np.ndarray
    totals: np.ndarray

    def discounted(self, contrast: float) -> np.ndarray:
        """Return the discounted counts per class, plus a third column with the shared model's discounted remainder."""
        class_totals = np.maximum(self.totals, 1)
        expected_counts = (self.counts[:, ::-1] + 1) * (
            class_totals / class_totals[::-1]
        )
        discounted_counts = np.maximum(self.counts - 1 - contrast * expected_counts, 0)
        return np.column_stack(
            [
                discounted_counts,
                np.maximum((self.counts - discounted_counts).sum(axis=1) - 1, 0),
            ]
        )


@dataclass(frozen=True)
class _LookupTable:
    """Maps sorted keys to a value for each class and the shared model. The last row is the default for missing keys."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray, default: float) -> _LookupTable:
        non_default = (values != default).any(axis=1)
        rows = np.vstack([values[non_default], [default] * 3], dtype=np.float32)
        return cls(np.append(keys[non_default], np.iinfo(np.int64).max), rows)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        encoded = pa.array(keys).dictionary_encode()
        unique_keys = encoded.dictionary.to_numpy()
        idx = np.searchsorted(self.keys, unique_keys)
        return self.values.take(
            np.where(self.keys[idx] == unique_keys, idx, -1), axis=0
        ).take(encoded.indices, axis=0)


@dataclass(frozen=True)
class LanguageModels:
    """Discounted probabilities and backoff weights at each n-gram order, for both classes and the shared model."""

    bigrams: _LookupTable
    bigram_backoff: _LookupTable
    words: _LookupTable
    word_backoff: np.ndarray

    @classmethod
    def from_counts(
        cls,
        bigrams: NGramCounts,
        contexts: NGramCounts,
        continuations: NGramCounts,
        contrast: float,
    ) -> LanguageModels:
        """Build the models. ``contexts`` counts bigrams by first word, ``continuations`` distinct bigrams by second word."""
        bigram_counts = bigrams.discounted(contrast)
        context_idx = np.searchsorted(contexts.keys, bigrams.keys >> WORD_BITS)
        retained_mass = np.column_stack(
            [
                np.bincount(context_idx, column, len(contexts.keys))
                for column in bigram_counts.T
            ]
        )
        context_totals = _append_shared_total(contexts.counts, retained_mass)
        word_counts = continuations.discounted(contrast)
        word_totals = _append_shared_total(
            continuations.totals, word_counts.sum(axis=0)
        )
        return cls(
            _LookupTable.of(
                bigrams.keys, bigram_counts / context_totals[context_idx], 0.0
            ),
            _LookupTable.of(contexts.keys, 1 - retained_mass / context_totals, 1.0),
            _LookupTable.of(continuations.keys, word_counts / word_totals, 0.0),
            1 - word_counts.sum(axis=0) / word_totals,
        )

    def probabilities(self, bigrams: np.ndarray) -> np.ndarray:
        """Return P(second word | first word) for each bigram and class."""
        p_bigram = self.bigrams[bigrams]
        p_word = self.words[bigrams & WORD_MASK]
        backoff = self.bigram_backoff[bigrams >> WORD_BITS]
        p_shared = p_bigram[:, 2:] + backoff[:, 2:] * (
            p_word[:, 2:] + self.word_backoff[2] / (1 << WORD_BITS)
        )
        return p_bigram[:, :2] + backoff[:, :2] * (
            p_word[:, :2] + self.word_backoff[:2] * p_shared
        )


def get_bigram_keys(word_hashes: np.ndarray) -> np.ndarray:
    """Return the key of the bigram ending at each of a text's hashed words."""
    bigrams = word_hashes & np.uint64(WORD_MASK)
    bigrams[1:] |= bigrams[:-1] << np.uint64(WORD_BITS)
    return bigrams


def _append_shared_total(totals: np.ndarray, retained: np.ndarray) -> np.ndarray:
    """Append the mass removed by discounting to the class totals. Values are at least 1 to avoid division by zero."""
    return np.maximum(
        np.concatenate(
            [totals, (totals - retained[..., :2]).sum(axis=-1, keepdims=True)], axis=-1
        ),
        1,
    )
