"""Test the corpus pipeline end to end. A nonsense word stands in for toxic language."""

import random

import pytest

import corpus_pipeline
from footfall.sources.shop import table_path
from footfall.sources.staging import stage
from tests.comparing import rows_of
from tests.llm import brute_force
from tests.llm.corpora import apply_random_edits, generate_words, table

DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
FOOTER = "This footer is on many pages."


def write_corpus(spark, folder, texts, toxic_ids=()):
    rows = [
        (
            doc_id,
            text,
            None,
            f"s{len(text) % 2}" if text else None,
            text and len(text) or None,
        )
        for doc_id, text in texts
    ]
    labels = [(doc_id, int(doc_id in toxic_ids)) for doc_id, _ in texts]
    table(spark, DOCUMENT_SCHEMA, rows).write.parquet(
        table_path(folder.path, "documents")
    )
    table(spark, {"doc_id": "bigint", "toxic": "int"}, labels).write.parquet(
        table_path(folder.path, "labels")
    )
    return spark.read.parquet(table_path(folder.path, "documents"))


def test_each_stage_processes_previous_stage_output(spark, folder, vocabulary):
    rng = random.Random(1)
    toxic_ids = set(range(0, 100, 4))
    words_by_doc = {doc_id: generate_words(rng, 150, 300) for doc_id in range(100)}
    for doc_id in toxic_ids:
        words_by_doc[doc_id][::30] = ["grimble"] * 5
    texts = [
        (doc_id, " ".join(words) + f"\n{FOOTER}" * (doc_id <= 20))
        for doc_id, words in words_by_doc.items()
    ]
    texts += [
        (100, " ".join(apply_random_edits(rng, words_by_doc[1], 1))),
        (101, None),
        (102, ""),
        (None, "no id"),
        texts[50],
    ]
    texts += [(103, " ".join(generate_words(rng, 100_000, 300)))]

    docs_df = write_corpus(spark, folder, texts, toxic_ids)
    outputs = []
    for _, transform in corpus_pipeline.STAGES:
        assert outputs == [] or docs_df.dtypes == list(DOCUMENT_SCHEMA.items())
        docs_df = stage(transform(spark, docs_df, folder.path))
        outputs.append(docs_df.collect())
    non_toxic, trimmed, deduplicated, mixed, encoded = outputs

    assert {row.doc_id for row in non_toxic} == {
        doc_id for doc_id, _ in texts
    } - toxic_ids
    assert len(trimmed) == len(non_toxic) and [
        row.doc_id for row in trimmed if FOOTER in (row.text or "")
    ] == [19]
    assert len(deduplicated) == len(trimmed) - 2
    assert {row.doc_id for row in trimmed} - {row.doc_id for row in deduplicated} == {
        100
    }
    assert all(row.n_chars == len(row.text) for row in trimmed + mixed if row.text)
    words_before, words_after = (
        sum(len(brute_force.words(row.text)) for row in rows)
        for rows in (deduplicated, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=32)
    reference_encode = brute_force.build_bpe_encoder(vocabulary).encode_ordinary
    assert sorted(row.token_ids for row in encoded) == sorted(
        reference_encode(row.text) for row in mixed
    )
    assert all(row.round_trip for row in encoded)
    assert rows_of(corpus_pipeline.run(spark, folder.path)) == rows_of(docs_df)


def test_empty_input(spark, folder, vocabulary):
    write_corpus(spark, folder, [])
    assert corpus_pipeline.run(spark, folder.path).count() == 0
