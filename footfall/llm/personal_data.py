"""Personal data (PII) detection using weak supervision, with no labelled examples.

The labelers vote on every candidate span in the corpus. Expectation-maximisation uses their agreement to estimate each
labeler's reliability per PII type (see ``label_model``). The resulting soft labels train the span classifier, which
also uses features that no labeler votes on (Ratner et al., "Data programming", 2016).
"""

from __future__ import annotations

from bisect import bisect
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from footfall.llm.frames import prepare_workers, text_or_empty
from footfall.llm.label_model import PERSONAL, PRIOR_SPANS, LabelModel
from footfall.llm.labelers import PII_TYPES, LABELERS, CandidateSpan, candidates
from footfall.llm.logistic import fit_logistic, sigmoid

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "base": pa.bool_(),
            "chance": pa.float64(),
        }
    )
)
_PII_TYPE_INDEX = {pii_type.name: index for index, pii_type in enumerate(PII_TYPES)}
_LENGTH_BUCKETS = (10, 14, 20, 32)
# A span's feature pattern is its PII type, then these codes: each vote plus one, length bucket, digit ratio bucket.
_RADIXES = (*[3] * len(LABELERS), len(_LENGTH_BUCKETS) + 1, 3)
_PATTERN_SHAPE = (len(PII_TYPES), *_RADIXES)


@dataclass(frozen=True)
class SpanClassifier:
    """Estimated labeler reliabilities and logistic regression coefficients for each PII type."""

    label_models: dict[str, LabelModel]
    coefficients: np.ndarray

    def chance(self, span: CandidateSpan) -> float:
        type_index, *feature_codes = _pattern(span)
        return float(
            sigmoid(
                _one_hot_encode(np.array([feature_codes]))
                @ self.coefficients[type_index]
            )[0]
        )


def fit_span_classifier(docs: DataFrame, text_column: str = "text") -> SpanClassifier:
    """Fit the classifier on all candidate spans. A PII type with no candidates falls back to its vote priors.

    Spans with the same votes and features are indistinguishable to the model, so Spark only counts feature patterns.
    There are fewer than 90,000 of them regardless of corpus size.
    """

    def count_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(
            _pattern(span)
            for batch in batches
            for text in batch[0]
            for span in candidates(text.as_py())
        )
        patterns = pa.array(list(counter), pa.list_(pa.int8()))
        span_counts = pa.array(list(counter.values()), pa.int64())
        yield pa.record_batch([patterns, span_counts], ["pattern", "spans"])

    prepare_workers(docs.sparkSession)
    partial_counts = docs.select(text_or_empty(F.col(text_column)).alias("text"))
    partial_counts = partial_counts.mapInArrow(
        count_patterns, "pattern array<tinyint>, spans long"
    )
    pattern_counts = np.zeros(_PATTERN_SHAPE)
    for pattern, span_count in partial_counts.groupBy("pattern").sum("spans").collect():
        pattern_counts[tuple(pattern)] = span_count

    feature_codes = np.indices(_RADIXES).reshape(len(_RADIXES), -1).T
    votes = feature_codes[:, : len(LABELERS)]
    features = _one_hot_encode(feature_codes)
    models, coefficients = {}, []
    for pii_type, counts in zip(PII_TYPES, pattern_counts.reshape(len(PII_TYPES), -1)):
        models[pii_type.name] = LabelModel.fit(
            votes[counts > 0], counts[counts > 0], pii_type
        )
        # Additive smoothing gives unseen patterns a small weight, so the classifier follows the votes on them.
        weights = counts + PRIOR_SPANS / len(counts)
        coefficients.append(
            fit_logistic(
                features,
                models[pii_type.name].posterior(votes)[:, PERSONAL],
                weights,
                0.01,
            )
        )
    return SpanClassifier(models, np.array(coefficients))


def find_personal_data(
    docs: DataFrame,
    classifier: SpanClassifier,
    min_probability: float = 0.6,
    text_column: str = "text",
) -> DataFrame:
    """Add PII ``spans`` to each document: ``kind``, ``start``, ``end`` (code points, exclusive), ``base``, ``chance``.

    Base spans are the well-formed email, IP, card and phone matches, and are always reported. Any other candidate is
    included if it scores at least ``min_probability`` and is not already fully covered. Spans are sorted by start
    offset, then by type in ``labelers.PII_TYPES`` order.

    Each row is scanned in full and independently, with no shuffle, so duplicate rows and null ids have no effect.
    Null or empty text has no spans, and empty input gives empty output. Other columns pass through, but an existing
    ``spans`` column is overwritten.
    """

    @F.arrow_udf(from_arrow_type(_SPANS_TYPE))
    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_spans(text.as_py(), classifier, min_probability) for text in texts],
            _SPANS_TYPE,
        )

    prepare_workers(docs.sparkSession)
    return docs.withColumn("spans", detect_spans(text_or_empty(F.col(text_column))))


def _spans(
    text: str, classifier: SpanClassifier, min_probability: float
) -> list[tuple]:
    detected_spans = []
    coverage_mask = bytearray(len(text))
    for span in sorted(
        candidates(text), key=lambda span: (not span.is_base, span.start - span.end)
    ):
        probability = classifier.chance(span)
        if span.is_base or (
            probability >= min_probability and 0 in coverage_mask[span.start : span.end]
        ):
            coverage_mask[span.start : span.end] = b"\x01" * len(span.value)
            detected_spans.append(
                (span.kind.name, span.start, span.end, span.is_base, probability)
            )
    return sorted(
        detected_spans, key=lambda span: (span[1], _PII_TYPE_INDEX[span[0]], span[2])
    )


def _pattern(span: CandidateSpan) -> tuple[int, ...]:
    votes = (labeler(span) + 1 for labeler in LABELERS)
    digit_ratio_bucket = round(2 * sum(map(str.isdigit, span.value)) / len(span.value))
    return (
        _PII_TYPE_INDEX[span.kind.name],
        *votes,
        bisect(_LENGTH_BUCKETS, len(span.value)),
        digit_ratio_bucket,
    )


def _one_hot_encode(feature_codes: np.ndarray) -> np.ndarray:
    """Return one indicator column for each value of each categorical feature."""
    return np.hstack(
        [feature_codes[:, [i]] == np.arange(radix) for i, radix in enumerate(_RADIXES)]
    ).astype(float)
