"""Test sparse suffix array deduplication against a brute-force index of all word windows."""

import random

import pytest

from footfall.llm import frames, queries
from footfall.llm.passages import drop_repeated_passages
from footfall.operators import joins
from tests.comparing import rows_of
from tests.llm import brute_force
from tests.llm.corpora import documents, collect_and_check_passthrough, generate_words


def expand_spans(spans):
    return {pos for start, end in spans for pos in range(start, end)}


@pytest.mark.parametrize("min_words, batch_rows", [(2, 10_000), (9, 10_000), (12, 7)])
def test_finds_all_repeats_across_batch_boundaries(
    spark, settings, without_broadcast, min_words, batch_rows
):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    rng = random.Random(min_words)
    # With a two-word vocabulary, suffixes with the same right context but a different left context sort between matches.
    shared_words = generate_words(rng, 20)
    vocab_size = 60 if min_words == 2 else 2
    texts = {
        doc_id: " ".join(
            generate_words(rng, rng.randint(0, 50), vocab_size)
            + shared_words * (doc_id % 3)
        )
        for doc_id in range(60)
    }
    texts |= {60: "ha " * 40, 61: "ha " * 15, 62: "ho " * 40}
    expected = brute_force.find_repeated_word_positions(texts, min_words)
    rows = collect_and_check_passthrough(
        drop_repeated_passages(documents(spark, texts), min_words)
    )
    assert {
        row.doc_id: (expand_spans(row.repeated), expand_spans(row.removed))
        for row in rows
    } == expected
    for row in rows:
        indexed_words = enumerate(texts[row.doc_id].split())
        assert row.text.split() == [
            word for pos, word in indexed_words if pos not in expected[row.doc_id][1]
        ]


def test_handles_edge_cases_and_min_length_boundary(spark):
    rng = random.Random(1)
    words = generate_words(rng, 50)
    long_text = " ".join(generate_words(rng, 400_000))
    passage = " ".join(words)
    short_passage = " ".join(words[:49])
    rows = [
        (None, passage),
        (0, None),
        (1, ""),
        (2, f"{long_text} {passage}"),
        (3, " é\n" + "\t".join(words) + "  end"),
    ]
    cleaned_df = drop_repeated_passages(
        documents(spark, rows + [(4, passage), (4, passage), (4, short_passage)])
    )
    assert rows_of(cleaned_df, "doc_id", "text", "n_words", "repeated", "removed") == [
        (None, passage, 50, [], []),
        (0, None, 0, [], []),
        (1, "", 0, [], []),
        (2, f"{long_text} {passage}", 400_050, [(400_000, 400_050)], []),
        (3, " é\nend", 52, [(1, 51)], [(1, 51)]),
        *[(4, "", 50, [(0, 50)], [(0, 50)])] * 2,
        (4, short_passage, 49, [], []),
    ]


def test_empty_input(spark):
    assert drop_repeated_passages(documents(spark, [])).count() == 0


@pytest.mark.parametrize("as_if_huge", [False, True])
def test_query_counts_repeated_and_removed_words(
    spark, corpus, corpus_texts, settings, monkeypatch, as_if_huge
):
    if as_if_huge:
        settings("spark.sql.autoBroadcastJoinThreshold", -1)
        monkeypatch.setattr(frames, "_BROADCAST_IDS", 0)
        monkeypatch.setattr(frames, "_HASHED_BYTES", 0)
        monkeypatch.setattr(joins, "hot_key_ways", lambda df, on: "3")
    expected = [
        (doc_id, *map(len, positions))
        for doc_id, positions in sorted(
            brute_force.find_repeated_word_positions(corpus_texts).items()
        )
    ]
    assert (
        rows_of(
            queries.passage_dedup(spark, corpus),
            "doc_id",
            "n_repeated_words",
            "n_removed_words",
        )
        == expected
    )
