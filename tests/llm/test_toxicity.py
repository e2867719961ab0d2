"""Test toxicity scoring. Nonsense words stand in for toxic language."""

import random
import zlib

import numpy as np
import pytest

from footfall.llm import queries
from footfall.llm.kneser_ney import WORD_BITS, WORD_MASK
from footfall.llm.toxicity import fit_toxicity, score_toxicity
from footfall.sources.shop import table_path
from tests.comparing import rows_of
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    collect_and_check_passthrough,
    generate_words,
    table,
)

LABEL_SCHEMA = {"doc_id": "bigint", "toxic": "int"}


def example(rng, is_toxic):
    """Generate a sample text. Both classes use "soggy" and "biscuit", but only toxic texts use them in that order."""
    words = generate_words(rng, 60, vocabulary=300)
    for pos in (10, 30, 50):
        words[pos] = rng.choice(
            ["Grimble,", "snarf!", "soggy biscuit"]
            if is_toxic
            else ["biscuit soggy", "a", "b"]
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(doc_id, example(rng, doc_id % 4 == 0)) for doc_id in range(400)] + [
        (400, None),
        (401, ""),
        (None, "grimble"),
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(410)] + [
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
    ]
    return fit_toxicity(
        documents(spark, rows + rows[:1] * 200), table(spark, LABEL_SCHEMA, labels)
    )


def test_classifies_unseen_texts_by_words_and_word_order(spark, model):
    rng = random.Random(2)
    texts = {doc_id: example(rng, doc_id % 2) for doc_id in range(200)} | {
        200: "biscuit soggy",
        201: "soggy biscuit",
    }
    rows = collect_and_check_passthrough(score_toxicity(documents(spark, texts), model))
    assert [row.score >= 0.5 for row in rows] == [row.doc_id % 2 for row in rows]


def test_language_model_probabilities_sum_to_one(model):
    language_models = model.languages
    known_words = np.union1d(
        language_models.words.keys[:-1], language_models.bigrams.keys[:-1] & WORD_MASK
    )
    for context in (*language_models.bigram_backoff.keys[:20], 12345):
        *known_probs, unknown_prob = language_models.probabilities(
            context << WORD_BITS | np.append(known_words, 54321)
        )
        assert sum(known_probs) + (
            (1 << WORD_BITS) - len(known_words)
        ) * unknown_prob == pytest.approx([1, 1], abs=1e-4)


@pytest.mark.parametrize("contrast", [0, 4])
def test_log_likelihoods_match_reference(spark, contrast):
    rng = random.Random(4)
    texts = {doc_id: example(rng, doc_id % 3 == 0) for doc_id in range(90)}
    labels_df = table(
        spark, LABEL_SCHEMA, [(doc_id, int(doc_id % 3 == 0)) for doc_id in texts]
    )
    texts_by_class = [
        [texts[doc_id] for doc_id in texts if (doc_id % 3 == 0) == is_toxic]
        for is_toxic in (False, True)
    ]
    reference_model = brute_force.fit_kneser_ney(texts_by_class, contrast)
    unseen_df = documents(
        spark, {0: example(rng, True), 1: example(rng, False), 2: "Nothing known, w7!"}
    )
    for row in score_toxicity(
        unseen_df, fit_toxicity(documents(spark, texts), labels_df, contrast=contrast)
    ).collect():
        assert [row.ordinary_log_likelihood, row.toxic_log_likelihood] == pytest.approx(
            reference_model(row.text), rel=1e-6
        )


def test_training_sample_respects_max_bytes(spark):
    texts = {
        doc_id: f"own{doc_id:02} a own{doc_id:02} b own{doc_id:02}"
        for doc_id in range(100)
    }
    labels_df = table(spark, LABEL_SCHEMA, [(doc_id, doc_id % 2) for doc_id in texts])
    model = fit_toxicity(
        documents(spark, texts), labels_df, max_bytes=10 * len(texts[0])
    )
    assert len(model.languages.words.keys[:-1]) == 2 * 10 + len(["a", "b"])


def test_held_out_labels_do_not_affect_scores(spark, corpus, folder):
    held_out_expr = "crc32(string(doc_id)) % 5 = 0"
    flipped_labels_df = queries.read_corpus_table(spark, corpus, "labels").selectExpr(
        "doc_id", f"toxic ^ int({held_out_expr}) AS toxic"
    )
    flipped_labels_df.write.parquet(table_path(folder.path, "labels"))
    queries.read_corpus_table(spark, corpus, "documents").write.parquet(
        table_path(folder.path, "documents")
    )
    before, after = (
        rows_of(queries.toxicity_scores(spark, data_dir), "doc_id", "score")
        for data_dir in (corpus, folder.path)
    )
    assert before == after and max(score for _, score in before) > 0.5


def test_handles_edge_cases_and_toxicity_at_end_of_long_text(spark, model):
    non_toxic_text = " ".join(generate_words(random.Random(3), 400_000, vocabulary=300))
    rows = [
        (0, None),
        (1, ""),
        (2, "?!"),
        (3, non_toxic_text),
        (4, non_toxic_text + " snarf" * 30_000),
        (None, "snarf"),
        (None, "snarf"),
    ]
    scored_df = score_toxicity(
        documents(spark, rows).selectExpr("*", "'stale' AS score"), model
    )
    scores = [score for _, score in rows_of(scored_df, "doc_id", "score")]
    assert (
        scores[0] == scores[1] > 0.5
        and scores[2:5] == [0, 0, 0]
        and scores[5] < 0.5 < scores[6]
    )


@pytest.mark.parametrize("texts", [{}, {1: "grimble", 2: "snarf"}])
def test_scores_are_zero_when_training_data_lacks_a_class(spark, texts):
    docs_df = documents(spark, texts)
    model = fit_toxicity(
        docs_df, table(spark, LABEL_SCHEMA, [(1, 1), (2, 1)]), max_documents=1
    )
    assert rows_of(score_toxicity(docs_df, model), "score") == [(0.0,)] * len(texts)


def test_held_out_accuracy(spark, sample_tables):
    corpus = str(sample_tables / "sf0.1")
    labels_df = queries.read_corpus_table(spark, corpus, "labels")
    predictions = (
        queries.toxicity_scores(spark, corpus).join(labels_df, "doc_id").toPandas()
    )
    assert (
        predictions.held_out
        == [zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in predictions.doc_id]
    ).all()
    positive_rates = predictions[predictions.held_out].groupby("toxic").predicted.mean()
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01
