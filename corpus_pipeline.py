"""Corpus preprocessing pipeline: toxicity filtering, line and near-duplicate removal, source mixing and tokenization.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All stages but the last
return the ``documents`` schema, recomputing ``n_chars`` for modified texts and dropping any extra columns. Empty input
produces empty output, and every stage processes the full text regardless of its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import queries
from footfall.llm.bpe import encode
from footfall.llm.frames import settle, workspace
from footfall.llm.jaccard import drop_near_duplicates
from footfall.llm.lines import drop_shared_lines
from footfall.llm.mixing import plan_mixture, materialise_mixture
from footfall.llm.toxicity import score_toxicity

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep rows with a toxicity score strictly below 0.5. Duplicate rows are kept or dropped together.

    Null and empty texts are kept. If a class has too few labels to calibrate the score, all rows are kept.
    """
    scored = score_toxicity(
        docs.select(DOCUMENT_COLUMNS), queries.train_toxicity_model(docs, sf_dir)
    )
    return scored.filter(F.col("score") < queries.TOXICITY_THRESHOLD).select(
        DOCUMENT_COLUMNS
    )


def without_shared_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines found in at least three documents, keeping them only in the document with the largest id.

    No rows are dropped. Duplicate rows count as one document and have the same lines removed. Null and empty texts
    and rows with a null id are unchanged.
    """
    return _recompute_n_chars(drop_shared_lines(_add_bytes_before(docs)))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, breaking ties by the smallest text hash.

    The 0.8 similarity threshold is inclusive. Blank and null texts never match, and rows with a null id are kept.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents deterministically by source weight, returning one row per draw with the original id.

    Duplicate rows count separately, and a null source is treated as its own source. Texts with no words are dropped.
    """
    return _recompute_n_chars(
        materialise_mixture(
            plan_mixture(_add_bytes_before(docs), queries.SOURCE_WEIGHTS)
        )
    )


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and flag whether it round-trips. Null text is treated as empty; duplicate rows are kept."""
    return encode(
        docs.select("doc_id", "text", "lang", "source"),
        queries.vocabulary(),
        round_trip=True,
    ).select(
        "doc_id",
        "lang",
        "source",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias(
            "round_trip"
        ),
    )


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_shared_lines),
    ("jaccard_join", without_near_duplicates),
    ("source_mix", mixed_sources),
    ("byte_bpe", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each output to shared storage."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with workspace(spark) as materialize:
        for _, stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return settle(final_stage(spark, docs, sf_dir))


def _add_bytes_before(docs: DataFrame) -> DataFrame:
    return docs.select(*DOCUMENT_COLUMNS, F.octet_length("text").alias("bytes_before"))


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    text_changed = F.octet_length("text") != F.col("bytes_before")
    n_chars = F.when(text_changed, F.length("text")).otherwise(F.col("n_chars"))
    return docs.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)
