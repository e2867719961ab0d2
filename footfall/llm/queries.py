"""Queries that run each corpus operator with production settings over a full table in a data directory.

Results are compact reports, with digests in place of the texts and token ids that the operators return.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.columns import named_columns
from footfall.llm.auditing import audit_filters, evaluate_quality_filters
from footfall.llm.bpe import Vocabulary, encode
from footfall.llm.collocations import rank_collocations, find_frequent_phrases
from footfall.llm.forest import PrefixForest
from footfall.llm.frames import settle, text_or_empty
from footfall.llm.jaccard import cluster_near_duplicates
from footfall.llm.lines import drop_shared_lines
from footfall.llm.mixing import plan_mixture
from footfall.llm.passages import drop_repeated_passages
from footfall.llm.personal_data import find_personal_data, fit_span_classifier
from footfall.llm.quantisation import cluster_near_duplicate_vectors
from footfall.llm.substrings import drop_repeated_substrings
from footfall.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from footfall.llm.warc import read_archive, write_archive
from footfall.llm.words import word_count
from footfall.operators.joins import lookup_join
from footfall.sources.folders import output_folder
from footfall.sources.shop import table_path

FILTER_LETTERS = {
    "A": "too_short",
    "B": "repetitive",
    "C": "shouting",
    "D": "has_symbols",
    "E": "is_copy",
}
SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.5
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop shared boilerplate lines and report each document's line counts and a digest of the remaining text."""
    deduplicated = drop_shared_lines(_read_texts(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", _sha256(F.col("text")).alias("kept_sha256")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans as ``kind:start:end``, with counts and a digest of the base spans."""

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    def count_base_spans(pii_type: str) -> Column:
        return (
            F.size(F.filter("base", lambda span: span.kind == pii_type))
            .cast("long")
            .alias(f"n_{pii_type}")
        )

    docs = _read_texts(spark, data_dir)
    docs_with_spans = find_personal_data(docs, fit_span_classifier(docs))
    return docs_with_spans.withColumn(
        "base", F.filter("spans", lambda span: span.base)
    ).select(
        "doc_id",
        *map(count_base_spans, ("email", "ip", "card", "phone")),
        _sha256(format_spans(F.col("base"))).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size("spans").cast("long").alias("n_spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity probability and whether its label was held out of training."""
    docs = _read_texts(spark, data_dir)
    return score_toxicity(docs, train_toxicity_model(docs, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count, with digests of its token ids and the bytes decoded from them."""
    return encode(
        _read_texts(spark, data_dir), vocabulary(tokenizer_dir), round_trip=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document, including repeats, for a mixture 1.5 times the corpus size."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sizes = settle(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    )
    plan = plan_mixture(sizes, SOURCE_WEIGHTS, size=F.col("size"))
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        _count_span_words("spans").alias("taken"),
        "source",
    )


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard similarity threshold of 0.8."""
    return cluster_near_duplicates(_read_texts(spark, data_dir))


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, then read it back and return each record's metadata."""
    archive_dir = output_folder(spark, "warc", output_dir)
    write_archive(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return read_archive(archive_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 50+ words across documents; report spans, word counts and a digest of the remaining text."""
    return drop_repeated_passages(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _count_span_words("repeated").alias("n_repeated_words"),
        _count_span_words("removed").alias("n_removed_words"),
        F.concat_ws(
            ",",
            F.transform(
                "repeated", lambda span: F.concat_ws(":", span.start, span.end)
            ),
        ).alias("spans"),
        _sha256(F.col("text")).alias("kept_sha256"),
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate vectors within each label, using a cosine similarity threshold of 0.93."""
    return cluster_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), label_column="label"
    )


def embedding_neighbours(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index all vectors and find the top 20 neighbours by inner product for every 20th vector id."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    forest = PrefixForest.build(vectors, output_folder(spark, "forest", output_dir))
    return forest.search(vectors.filter("vec_id % 20 = 0"))


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per source what each ordering of the five text filters removes, including good and toxic text counts."""
    labels = read_corpus_table(spark, data_dir, "labels").groupBy("doc_id")
    labels = settle(
        labels.agg(
            *named_columns(good="bool_or(quality = 1)", toxic="bool_or(toxic = 1)")
        )
    )
    filter_results = evaluate_quality_filters(
        read_corpus_table(spark, data_dir, "documents").select(
            "doc_id", "source", "text"
        )
    )
    return audit_filters(
        lookup_join(filter_results, labels, ["doc_id"], "left"),
        fails={
            letter: F.col(flag_column) for letter, flag_column in FILTER_LETTERS.items()
        },
        part=F.col("source"),
        tracked={"good_lost": F.col("good"), "toxic_lost": F.col("toxic")},
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 20-word substrings; report each document's word counts and a digest of the remaining text."""
    normalised_text = F.trim(F.regexp_replace("text", r"\s{2,}|[^\S ]", " "))
    return drop_repeated_substrings(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _count_span_words("removed").alias("n_removed"),
        _sha256(normalised_text).alias("kept_sha256"),
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 bigram and trigram collocations per language, among those occurring at least ten times."""
    return rank_collocations(
        find_frequent_phrases(read_corpus_table(spark, data_dir, "documents"))
    )


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, table))


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on ``docs`` using the labels in ``data_dir``, excluding the 20% holdout set."""
    return fit_toxicity(
        docs,
        read_corpus_table(docs.sparkSession, data_dir, "labels").filter(
            ~_is_held_out()
        ),
    )


def vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the production vocabulary from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return Vocabulary.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / VOCABULARY_FILE
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _sha256(text: Column) -> Column:
    return F.sha2(text_or_empty(text), 256)


def _count_span_words(spans_column: str) -> Column:
    return F.aggregate(
        spans_column,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
