"""Test phrase mining against a brute-force count of all n-grams."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from footfall.llm import queries
from footfall.llm.collocations import (
    MisraGries,
    rank_collocations,
    find_frequent_phrases,
)
from tests.comparing import assert_matches_sql, rows_of
from tests.llm import brute_force
from tests.llm.corpora import generate_words, table, inject_task_failures

DOCUMENT_SCHEMA = {"text": "string", "lang": "string"}
STREAMS = strategies.lists(
    strategies.tuples(strategies.integers(0, 40), strategies.integers(1, 4)), min_size=1
)


def test_query_matches_sql(spark, corpus):
    assert assert_matches_sql(
        queries.phrase_collocations, queries.phrase_collocations(spark, corpus), corpus
    )


@pytest.mark.parametrize("max_words, min_count, limit", [(3, 10, 2000), (4, 3, 25)])
def test_handles_locally_rare_phrases_ties_and_task_failures(
    spark, without_broadcast, either_route, max_words, min_count, limit
):
    rng = random.Random(max_words)
    fragments = [
        *"abcdeÉ🎁～",
        "New York",
        "new\tyork City",
        "la la la",
        "x y z",
        *".,;:!?\n\x0b\x0c\r",
    ]
    rows = [
        (
            " ".join(rng.choices(fragments, k=40) + generate_words(rng, 20)),
            rng.choice(["en", "en", "und", None, ""]),
        )
        for _ in range(200)
    ]
    rows += [("just enough", "xx")] * min_count + [("one short", "xx")] * (
        min_count - 1
    )
    rng.shuffle(rows)
    docs_df = inject_task_failures(
        table(spark, DOCUMENT_SCHEMA, rows).select(*DOCUMENT_SCHEMA)
    )
    phrases_df = find_frequent_phrases(
        docs_df, max_words, min_count, block_bytes=1500, partition_ngrams=2000
    )
    counts = brute_force.count_phrases(rows, max_words)
    assert rows_of(phrases_df) == sorted(
        (lang, " ".join(phrase), n)
        for lang in counts
        for phrase, n in counts[lang].items()
        if n >= min_count
    )
    assert rows_of(
        rank_collocations(phrases_df, limit)
    ) == brute_force.find_collocations(rows, max_words, min_count, limit)


def test_handles_edge_cases_and_phrase_at_end_of_long_text(spark):
    long_text = (
        " ".join(generate_words(random.Random(1), 300_000, vocabulary=10**8))
        + ". the end" * 10
    )
    rows = [
        (None, None),
        ("", "en"),
        ("?! \t.", "de"),
        (long_text, "en"),
        *[("the", "en"), ("end", "en")] * 10,
    ]
    docs_df = table(spark, DOCUMENT_SCHEMA, rows).selectExpr(
        "*", "1 AS phrase", "2 AS count", "3 AS block"
    )
    assert rows_of(rank_collocations(find_frequent_phrases(docs_df))) == [
        ("en", 1, "the end", 10, 20, 20, 300_040, 250_000)
    ]


def test_scores_are_exact_beyond_64_bits(spark):
    large_count = 3 * 10**14
    counts = [
        ("en", "", 4 * large_count),
        ("en", "x", large_count),
        ("en", "y", large_count + 1),
        ("en", "x y", large_count),
    ]
    phrases_df = table(
        spark, {"lang": "string", "phrase": "string", "count": "bigint"}, counts
    )
    assert rows_of(rank_collocations(phrases_df), "score") == [(999_999,)]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(STREAMS, STREAMS, strategies.integers(1, 15))
def test_merged_summaries_respect_capacity_and_retain_heavy_hitters(
    left_stream, right_stream, threshold
):
    exact_counts = Counter(
        key for key, count in left_stream + right_stream for _ in range(count)
    )
    capacity = exact_counts.total() // threshold + 1
    left, right = (
        MisraGries.of_stream(*np.array(stream, np.uint32).T, capacity)
        for stream in (left_stream, right_stream)
    )
    merged = left.merge(right, capacity)
    counters = dict(zip(merged.names.tolist(), merged.counters.tolist()))
    assert len(counters) <= capacity and merged.error < threshold
    assert all(
        0 <= count - counters.get(key, 0) <= merged.error
        for key, count in exact_counts.items()
    )
    assert {key for key, count in exact_counts.items() if count >= threshold} <= set(
        merged.may_reach(threshold).tolist()
    )


def test_empty_input(spark):
    assert (
        rank_collocations(
            find_frequent_phrases(table(spark, DOCUMENT_SCHEMA, []))
        ).count()
        == 0
    )
