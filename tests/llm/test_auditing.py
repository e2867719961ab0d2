"""Test the filter audit against a brute-force evaluation of every filter order."""

import random

import pytest
from pyspark.sql import functions as F

from footfall.llm import queries
from footfall.llm.auditing import (
    PackedCounters,
    audit_filters,
    evaluate_quality_filters,
)
from tests.comparing import assert_matches_sql, rows_of
from tests.llm import brute_force
from tests.llm.corpora import collect_and_check_passthrough, generate_words, table

DOCUMENT_SCHEMA = {"doc_id": "bigint", "text": "string", "source": "string"}
FILTER_COLUMNS = queries.FILTER_LETTERS


def run_filter_audit(flags_df):
    tracked = {
        "good_lost": F.col("doc_id") % 2 == 0,
        "toxic_lost": F.col("doc_id") % 3 == 0,
    }
    return audit_filters(
        flags_df,
        {letter: F.col(name) for letter, name in FILTER_COLUMNS.items()},
        F.col("source"),
        tracked,
    )


def test_query_matches_sql(spark, corpus):
    assert (
        assert_matches_sql(
            queries.filter_audit, queries.filter_audit(spark, corpus), corpus
        )
        % 600
        == 0
    )


def test_handles_thresholds_duplicates_and_edge_cases(spark, without_broadcast):
    rng = random.Random(1)
    unique_words = [f"w{i:03}" for i in range(100)]
    texts = [
        None,
        "",
        " \x0b",
        " ".join(unique_words[:49]),
        "\t".join(unique_words[:50]),
        "a b " * 30,
        "50% OFF",
    ]
    texts += [
        " ".join(unique_words[:n_distinct] + unique_words[:1] * (100 - n_distinct))
        for n_distinct in (64, 65)
    ]
    texts += ["Z" * n_upper + "É🎁" * 40 + "x" * (20 - n_upper) for n_upper in (5, 6)]
    texts += [" ".join(generate_words(rng, 60)) for _ in range(10)]
    rows = [
        (doc_id, rng.choice(texts), rng.choice(["a", "b", "", None]))
        for doc_id in range(-20, 100)
    ]
    rows += [
        (None, texts[4], "a"),
        rows[0],
        (500, " ".join(generate_words(rng, 300_000, 10**9)) + "|", "long"),
    ]

    flags_df = evaluate_quality_filters(
        table(spark, DOCUMENT_SCHEMA, rows).selectExpr(
            "*", "1 AS is_copy", "2 AS mask", "3 AS part"
        )
    )
    assert (
        len(collect_and_check_passthrough(flags_df)) == len(rows)
        and "text" not in flags_df.columns
    )
    assert rows_of(run_filter_audit(flags_df)) == brute_force.compute_filter_audit(
        rows, range(-20, 501, 2), range(-21, 501, 3)
    )


def test_supports_custom_filters_and_null_predicates(spark):
    fail_conditions = {
        "odd": F.col("id") % 2 == 1,
        "large": F.when(F.col("id") > 6, True),
    }
    assert rows_of(
        audit_filters(spark.range(10), fail_conditions, F.lit(None), separator=">")
    ) == [
        ("", "large>odd", 1, 7, 3, 0, 1, 4),
        ("", "large>odd", 2, 4, 3, 2, 3, 8),
        ("", "odd>large", 1, 5, 5, 0, 3, 8),
        ("", "odd>large", 2, 4, 1, 2, 1, 4),
    ]


def test_packed_counters_hold_large_counts_and_detect_overflow():
    counters = PackedCounters(filters=5, tracked=2)
    large_count = 2**63 // 120 // 128
    unit_totals = counters.unpack(counters.total((mask, 1) for mask in range(128)))
    assert (
        counters.unpack(counters.total((mask, large_count) for mask in range(128)))
        == large_count * unit_totals
    ).all()
    with pytest.raises(OverflowError):
        counters.total([(1, 2**63 // 119)])


def test_empty_input(spark):
    assert (
        run_filter_audit(
            evaluate_quality_filters(table(spark, DOCUMENT_SCHEMA, []))
        ).count()
        == 0
    )
