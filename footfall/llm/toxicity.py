"""Toxicity scoring with two Kneser-Ney models (see ``kneser_ney``), one for toxic and one for ordinary text."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.columns import named_columns, over, totals
from footfall.llm.frames import (
    carrying,
    prepare_workers,
    restore_columns,
    text_or_empty,
    workspace,
)
from footfall.llm.kneser_ney import (
    WORD_BITS,
    WORD_MASK,
    NGramCounts,
    LanguageModels,
    get_bigram_keys,
)
from footfall.llm.logistic import fit_logistic
from footfall.llm.words import (
    distinct,
    hash_ngrams,
    hashes_to_arrow,
    iter_batch_slices,
    hash_words,
)

CLASSES = ("ordinary", "toxic")

# A quarter of the examples are held out for calibration. Count columns that exclude them use the trial prefix.
_IS_CALIBRATION_ROW = "pmod(draw, 4) = 0"
_TRIAL_PREFIX = "trial_"
_BIGRAM, _CONTEXT, _CONTINUATION = range(3)


@dataclass(frozen=True)
class ToxicityModel:
    """The two language models and a linear calibration that maps their log-likelihood difference to log-odds."""

    languages: LanguageModels
    slope: float = 0.0
    intercept: float = -math.inf

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return the mean log-likelihood per word for each text and class, or 0 for texts with no words."""
        bigrams_per_text = [
            get_bigram_keys(words) for words in hash_words(texts, _tokenise)
        ]
        lengths = np.array([len(bigrams) for bigrams in bigrams_per_text])
        log_probs = np.log(
            self.languages.probabilities(
                np.concatenate(bigrams_per_text).view(np.int64)
            )
        )
        means = np.zeros((len(bigrams_per_text), len(CLASSES)))
        has_words = lengths > 0
        means[has_words] = (
            np.add.reduceat(log_probs, (np.cumsum(lengths) - lengths)[has_words])
            / lengths[has_words, None]
        )
        return means


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    max_bytes: int = 128 << 20,
    contrast: float = 4.0,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit on a seeded sample of whole labelled texts, capped at ``max_documents`` and ``max_bytes`` per class.

    Every n-gram in the sample is counted, so model size is bounded only by the sample. Bigrams count once per document,
    and most duplicate documents count once. The score is calibrated on a held-out quarter of the sample using models
    trained on the rest; the final models are then trained on the full sample. For ``contrast``, see ``kneser_ney``.

    ``labels`` maps ids to 1 (toxic) or 0. Other labels, null labels and null ids are ignored, and 1 takes precedence
    when labels conflict. If the calibration set is missing either class, the model scores every text 0.
    """
    texts = docs.select(
        F.col(id_column).alias("id"), text_or_empty(F.col(text_column)).alias("text")
    )
    doc_labels = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")
    )
    doc_labels = (
        doc_labels.filter("label IN (0, 1)")
        .groupBy("id")
        .agg(*named_columns(label="max(label)"))
    )

    prepare_workers(docs.sparkSession)
    with workspace(docs.sparkSession) as materialize:
        sampled_ids = materialize(
            _sample_ids_per_label(
                materialize(doc_labels.join(texts.select("id"), "id", "left_semi")),
                max_documents,
                seed,
            )
        )
        examples = _limit_to_byte_budget(
            materialize(
                _deduplicate_examples(texts.join(F.broadcast(sampled_ids), "id"), seed)
            ),
            max_bytes,
        )
        counts = materialize(_build_count_table(examples))
        calibration = _fit_calibration(
            examples.filter(_IS_CALIBRATION_ROW),
            _build_language_models(counts, _TRIAL_PREFIX, contrast),
        )
        return ToxicityModel(_build_language_models(counts, "", contrast), *calibration)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``score`` (0 to 1), ``toxic_log_likelihood`` and ``ordinary_log_likelihood`` columns to the documents.

    The score is the probability that the text is toxic, based on the difference between the per-word log-likelihoods.
    It depends only on the full text, so duplicate rows get the same score. All three columns are 0 for texts that are
    null or have no words. Empty input gives empty output. Other columns pass through unless their names collide with
    an output column.
    """
    prepare_workers(docs.sparkSession)
    with_likelihoods = carrying(
        docs,
        per_word=_compute_log_likelihoods(
            docs.sparkSession, model, text_or_empty(F.col(text_column))
        ),
    )
    toxic = F.col("per_word.toxic")
    ordinary = F.col("per_word.ordinary")
    probability = 1 / (1 + F.exp(-(model.slope * (toxic - ordinary) + model.intercept)))
    return restore_columns(
        with_likelihoods,
        score=F.when(ordinary < 0, probability).otherwise(0.0),
        toxic_log_likelihood=toxic,
        ordinary_log_likelihood=ordinary,
    )


def _tokenise(texts: pa.Array) -> pa.ListArray:
    return pc.split_pattern_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN]+")


def _compute_log_likelihoods(
    spark: SparkSession, model: ToxicityModel, text: Column
) -> Column:
    broadcast_model = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<ordinary: double, toxic: double>")
    def log_likelihoods_udf(texts: pa.Array) -> pa.Array:
        means = np.vstack(
            [
                broadcast_model.value.log_likelihoods(texts[batch_slice])
                for batch_slice in iter_batch_slices(texts)
            ]
        )
        return pa.StructArray.from_arrays(list(means.T), CLASSES)

    return log_likelihoods_udf(text)


def _sample_ids_per_label(doc_labels: DataFrame, limit: int, seed: int) -> DataFrame:
    """Sample the ``limit`` ids with the lowest seeded hash per label. Only about twice that many are sorted."""
    label_counts = dict(doc_labels.groupBy("label").count().collect())
    sample_key = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1 << 53)) / (1 << 53)

    def sample_ids(label: int) -> DataFrame:
        candidates = doc_labels.filter(f"label = {label}").filter(
            sample_key * label_counts.get(label, 0) < 2 * limit + 30
        )
        return candidates.orderBy(sample_key, "id").limit(limit)

    return sample_ids(0).union(sample_ids(1))


def _deduplicate_examples(examples: DataFrame, seed: int) -> DataFrame:
    """Keep one text per label and ``draw``, a key derived from the minimum shingle hash that near-duplicates share."""

    @F.arrow_udf("array<long>")
    def min_hash_udf(texts: pa.Array) -> pa.Array:
        return hashes_to_arrow(
            [np.sort(hash_ngrams(words, 16))[:1].copy() for words in hash_words(texts)]
        )

    sample_key = F.xxhash64(F.lit(seed), min_hash_udf("text")).alias("draw")
    return (
        examples.select("label", "text", sample_key)
        .groupBy("label", "draw")
        .agg(F.min("text").alias("text"))
    )


def _limit_to_byte_budget(examples: DataFrame, max_bytes: int) -> DataFrame:
    """Keep each label's first examples in ``draw`` order, up to a total of ``max_bytes``."""
    cumulative_bytes = examples.selectExpr(
        "label",
        "draw",
        f"sum(octet_length(text)) {over(['label'], ['draw'])} AS filled",
    )
    for label, cutoff in (
        cumulative_bytes.filter(f"filled > {max_bytes:d}")
        .groupBy("label")
        .min("draw")
        .collect()
    ):
        examples = examples.filter(f"label <> {label} OR draw < {cutoff}")
    return examples


def _build_count_table(examples: DataFrame) -> DataFrame:
    """Aggregate per-class counts by ``level`` and ``key``, both with and without the calibration examples."""

    @F.arrow_udf("array<long>")
    def distinct_bigrams_udf(texts: pa.Array) -> pa.Array:
        return hashes_to_arrow(
            [distinct(get_bigram_keys(words)) for words in hash_words(texts, _tokenise)]
        )

    bigrams = examples.select(
        "label",
        F.expr(_IS_CALIBRATION_ROW).alias("calibrates"),
        F.explode(distinct_bigrams_udf("text")).alias("key"),
    )
    count_exprs = {
        name: f"count_if(label = {label})" for label, name in enumerate(CLASSES)
    }
    count_exprs |= {
        _TRIAL_PREFIX + name: f"count_if(label = {label} AND NOT calibrates)"
        for label, name in enumerate(CLASSES)
    }
    counts_sql = ", ".join(count_exprs)
    indicators_sql = ", ".join(f"least({name}, 1L)" for name in count_exprs)
    stack_expr = f"""stack(3,
        {_BIGRAM}, key, {counts_sql},
        {_CONTEXT}, shiftright(key, {WORD_BITS}), {counts_sql},
        {_CONTINUATION}, key & {WORD_MASK}, {indicators_sql}) AS (level, key, {counts_sql})"""
    stacked = (
        bigrams.groupBy("key").agg(*named_columns(**count_exprs)).selectExpr(stack_expr)
    )
    return (
        stacked.filter(f"level <> {_BIGRAM} OR ordinary + toxic > 1")
        .groupBy("level", "key")
        .agg(*totals(*count_exprs))
    )


def _build_language_models(
    count_table: DataFrame, prefix: str, contrast: float
) -> LanguageModels:
    counts = count_table.selectExpr(
        "level", "key", *(f"int({prefix}{name}) AS {name}" for name in CLASSES)
    )
    totals_by_level = {
        level: class_totals
        for level, *class_totals in counts.groupBy("level")
        .agg(*totals(*CLASSES))
        .collect()
    }

    def collect_counts(level: int, totals_level: int) -> NGramCounts:
        rows = (
            counts.filter(f"level = {level} AND ordinary + toxic > 1")
            .drop("level")
            .toArrow()
            .sort_by("key")
        )
        class_counts = np.column_stack([rows[name].to_numpy() for name in CLASSES])
        return NGramCounts(
            rows["key"].to_numpy(),
            class_counts,
            np.array(totals_by_level.get(totals_level, [0, 0])),
        )

    level_pairs = [
        (_BIGRAM, _CONTEXT),
        (_CONTEXT, _CONTEXT),
        (_CONTINUATION, _CONTINUATION),
    ]
    return LanguageModels.from_counts(
        *(collect_counts(*pair) for pair in level_pairs), contrast
    )


def _fit_calibration(
    holdout: DataFrame, language_models: LanguageModels
) -> tuple[float, float]:
    """Fit a logistic regression of held-out labels on log-likelihood margins and return its slope and intercept."""
    log_likelihoods = _compute_log_likelihoods(
        holdout.sparkSession, ToxicityModel(language_models), F.col("text")
    )
    labelled_margins = holdout.select(
        "label", (log_likelihoods.toxic - log_likelihoods.ordinary).alias("margin")
    )
    sorted_table = labelled_margins.toArrow().sort_by(
        [("margin", "ascending"), ("label", "ascending")]
    )
    labels, margins = (column.to_numpy() for column in sorted_table.columns)
    if len(set(labels)) < len(CLASSES):
        return 0.0, -math.inf
    scale = np.abs(margins).mean() or 1.0
    ones = np.ones(len(margins))
    slope, intercept = fit_logistic(
        np.column_stack([margins / scale, ones]), labels, ones, ridge=1.0
    )
    return float(slope / scale), float(intercept)
