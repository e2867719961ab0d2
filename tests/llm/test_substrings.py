"""Test substring deduplication against a brute-force set of all previously seen windows."""

import random

import numpy as np
import pytest

from footfall.llm import queries, substrings
from footfall.llm.blocks import HashRuns
from footfall.llm.substrings import drop_repeated_substrings
from tests.comparing import assert_matches_sql, rows_of
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    collect_and_check_passthrough,
    generate_words,
    inject_task_failures,
)


def outcome(rows):
    return {
        row.doc_id: (
            [pos for span in row.removed for pos in range(*span)],
            brute_force.words(row.text),
        )
        for row in rows
    }


@pytest.fixture
def words_by_level(monkeypatch):
    original_hash_partitions = substrings.hash_partitions
    word_counts = []

    def record_word_count(blocks, n_words, limit):
        word_counts.append(n_words)
        return original_hash_partitions(blocks, n_words, limit)

    monkeypatch.setattr(substrings, "hash_partitions", record_word_count)
    return word_counts


def test_query_matches_sql(spark, corpus):
    assert assert_matches_sql(
        queries.substring_dedup, queries.substring_dedup(spark, corpus), corpus
    )


@pytest.mark.parametrize("length, block_bytes", [(20, 3000), (3, 1 << 20)])
def test_handles_duplicates_overlaps_periodic_texts_and_task_failures(
    spark, without_broadcast, either_route, length, block_bytes
):
    rng = random.Random(length)
    page = generate_words(rng, 150)
    word_lists = [page] * 40 + [
        apply_random_edits(rng, page, rng.randint(1, 12)) for _ in range(30)
    ]
    word_lists += [
        generate_words(rng, 9)
        + page[start : start + rng.randint(17, 23)]
        + generate_words(rng, 9)
        for start in range(0, 120, 4)
    ]
    word_lists += [
        generate_words(rng, period) * (50 // period + 1)
        for period in (1, 2, 7, 19, 20, 21, 40)
    ]
    word_lists += [
        generate_words(rng, rng.randint(1, 300), vocabulary=2) for _ in range(30)
    ]
    texts = dict(
        zip(rng.sample(range(-300, 300), len(word_lists)), map(" ".join, word_lists))
    )
    docs_df = inject_task_failures(documents(spark, texts).select("doc_id", "text"))
    cleaned_df = drop_repeated_substrings(
        docs_df, length, block_bytes=block_bytes, partition_windows=500
    )
    assert outcome(cleaned_df.collect()) == brute_force.deduplicate_substrings(
        texts, length
    )


def test_handles_edge_cases_whitespace_and_long_text(spark, words_by_level):
    rng = random.Random(1)
    words = generate_words(rng, 400_000, vocabulary=10**6)
    duplicate_text = " ".join(generate_words(rng, 30))
    passage = "\t".join(words[-20:])
    rows = [
        (None, passage),
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, duplicate_text),
        (4, duplicate_text),
        (5, " ".join(words)),
    ]
    rows += [
        (6, f" é\n\n{passage}\x0b🎁 "),
        (6, f" é\n\n{passage}\x0b🎁 "),
        (7, passage.upper()),
    ]
    docs_df = documents(spark, rows).selectExpr("*", "'stale' AS removed")
    actual = sorted(
        collect_and_check_passthrough(
            drop_repeated_substrings(docs_df, block_bytes=100)
        ),
        key=lambda row: row.doc_id or 0,
    )
    assert [(row.doc_id, row.text) for row in actual] == [
        *rows[:7],
        (6, " é\n\n🎁 "),
        (6, " é\n\n🎁 "),
        rows[-1],
    ]
    assert [row.n_words for row in actual] == [20, 0, 0, 0, 30, 30, 400_000, 22, 22, 20]
    assert [(row.doc_id, *span) for row in actual for span in row.removed] == [
        (6, 1, 21)
    ] * 2
    assert (
        words_by_level[0] > 400_000
        and len(words_by_level) == 3
        and max(words_by_level[1:]) < 200
    )


def test_doubling_stops_when_no_candidate_fragments_remain(spark, words_by_level):
    words = generate_words(random.Random(2), 40, vocabulary=10**6)
    # Every 5-gram of the first text is repeated, but no 10-gram is.
    fragmented_text = " ".join(
        f"{' '.join(words[start : start + 5])} gap{start}" for start in range(36)
    )
    cleaned_df = drop_repeated_substrings(
        documents(spark, {1: " ".join(words), 2: fragmented_text})
    )
    assert rows_of(cleaned_df, "removed") == [([],)] * 2 and words_by_level == [256, 40]


def test_hash_runs_distinguish_hashes_differing_only_in_low_bits():
    hashes = np.array([2**40, 2**40 + 1, 2**40, 7 << 50, 7 << 50], np.uint64)
    runs = HashRuns.of(hashes)
    assert (
        runs.by_position(hashes[runs.firsts]) == hashes
    ).all() and runs.sizes.tolist() == [1, 1, 1, 2]


def test_empty_input(spark):
    assert drop_repeated_substrings(documents(spark, [])).count() == 0
