"""Test personal data (PII) detection. All names, addresses, numbers and keys are synthetic."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from footfall.llm import labelers, queries
from footfall.llm.label_model import (
    AGAINST,
    LOOK_ALIKE,
    PERSONAL,
    UNRELATED,
    LabelModel,
)
from footfall.llm.personal_data import find_personal_data, fit_span_classifier
from tests.llm import brute_force
from tests.llm.corpora import documents, collect_and_check_passthrough

LONG_KEY = "sk-" + random.Random(0).randbytes(1000).hex()
EXPECTED_MATCHES = {
    "🎁 write to ann.lee@example.com.": [("email", "ann.lee@example.com", True)],
    "or ann [at] example [dot] org": [("email", "ann [at] example [dot] org", False)],
    "login from 203.0.113.7": [("ip", "203.0.113.7", True)],
    "and 2001:db8::8a2e:7334": [("ip", "2001:db8::8a2e:7334", False)],
    "4111 1111 1111 1111": [("card", "4111 1111 1111 1111", True)],
    "a mistyped card 4929 5512 3487 9001": [("card", "4929 5512 3487 9001", False)],
    "call +1 (202) 555-0147": [("phone", "+1 (202) 555-0147", True)],
    "or (202) 555-0199": [("phone", "(202) 555-0199", False)],
    "SSN 123-45-6789": [("ssn", "123-45-6789", False)],
    "IBAN GB82WEST12345698765432": [("iban", "GB82WEST12345698765432", False)],
    'token = "0123456789abcdef0fedcba987654321"': [
        ("secret", "0123456789abcdef0fedcba987654321", False)
    ],
    f"see {LONG_KEY}": [("secret", LONG_KEY, False)],
    "signed by Dr Maria Weber today": [("name", "Maria Weber", False)],
    "commit 0123456789abcdef0fedcba987654321, order 7301234567890124, version 1.2.3.456": [],
    "The General Public License of 2024-03-10 at 10:30:45, The The, 12 34 56 and Green Tea": [],
    "parcel 4929551234879001 left": [],
    "": [],
    None: [],
}


def test_classifier_finds_spans_missed_by_base_patterns_and_ignores_lookalikes(spark):
    docs_df = documents(
        spark, [(None, text) for text in EXPECTED_MATCHES] * 2
    ).selectExpr("*", "'stale' AS spans")
    rows = collect_and_check_passthrough(
        find_personal_data(docs_df, fit_span_classifier(docs_df))
    )
    assert len(rows) == 2 * len(EXPECTED_MATCHES)
    assert {
        row.text: [(s.kind, row.text[s.start : s.end], s.base) for s in row.spans]
        for row in rows
    } == EXPECTED_MATCHES


TEXT_FRAGMENTS = [
    *"aé@.- +(01",
    "255",
    "256",
    "0007",
    "x.y",
    "1.2.3.4",
    "4111 1111 1111 1111",
]


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(
    strategies.lists(strategies.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)
)
def test_base_spans_match_reference_patterns(text):
    actual = [
        (span.kind.name, span.start, span.end)
        for span in labelers.candidates(text)
        if span.is_base
    ]
    assert sorted(actual) == sorted(brute_force.find_candidate_spans(text))


def test_query_reports_all_base_spans(spark, corpus, corpus_texts):
    rows = queries.personal_data_spans(spark, corpus).collect()
    assert (
        len(rows) == len(corpus_texts)
        and 0 < sum(bool(row.spans) for row in rows) < len(rows) / 5
    )
    for row in rows:
        base_spans = brute_force.find_candidate_spans(corpus_texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in base_spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in base_spans)
            for kind in ("email", "ip", "card", "phone")
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))


def test_label_model_recovers_class_priors_and_error_rates_without_labels():
    rng = np.random.default_rng(0)
    error_rates = np.array(
        [[0.02, 0.05, 0.1, 0.2, 0.3, 0.1], [0.2, 0.15, 0.4, 0.05, 0.02, 0.6]]
    )
    is_personal = rng.random((60_000, 1)) < 0.2
    is_wrong = rng.random((60_000, 6)) < np.where(is_personal, *error_rates)
    votes = np.where(rng.random((60_000, 6)) < 0.7, 2 * (is_personal != is_wrong), 1)
    model = LabelModel.fit(
        *np.unique(votes, axis=0, return_counts=True), labelers.EMAIL
    )
    assert model.shares == pytest.approx([0.2, 0, 0.8], abs=0.01)
    assert model.rates[[PERSONAL, UNRELATED], :, [0, 2]] == pytest.approx(
        0.7 * error_rates, abs=0.02
    )


def test_added_spans_have_high_precision_and_recall_with_many_card_lookalikes(spark):
    rng = random.Random(1)

    def generate_card_number(passes_luhn):
        prefix = f"4{rng.randrange(10**14):014}"
        return next(
            prefix + digit
            for digit in "0123456789"
            if bool(brute_force.find_candidate_spans(prefix + digit)) == passes_luhn
        )

    expected = {f"my card {generate_card_number(False)}": "card" for _ in range(30)}
    expected |= {f"try (202) 555-{suffix:04}": "phone" for suffix in range(100, 150)}
    expected |= {f"token: {rng.randbytes(20).hex()}": "secret" for _ in range(50)}
    expected |= {f"see ghp_{rng.randbytes(18).hex()}": "secret" for _ in range(50)}
    other_texts = [
        f"{rng.choice(['my card', 'it is'])} {generate_card_number(True)}"
        for _ in range(300)
    ]
    other_texts += [
        f"parcel {generate_card_number(False)} left" for _ in range(3000)
    ] + [f"row {10**7 + i}" for i in range(3000)]
    other_texts += [f"file {rng.randbytes(20).hex()}" for _ in range(1000)]

    docs_df = documents(spark, list(enumerate([*expected, *other_texts])))
    classifier = fit_span_classifier(docs_df)
    rows = find_personal_data(docs_df, classifier).collect()
    added_spans = {
        (row.text, span.kind) for row in rows for span in row.spans if not span.base
    }
    assert len(added_spans & expected.items()) >= 0.98 * max(
        len(added_spans), len(expected)
    )
    card_model = classifier.label_models["card"]
    luhn_index = labelers.LABELERS.index(labelers.by_check)
    assert (
        card_model.shares[LOOK_ALIKE] > 0.4
        and card_model.rates[PERSONAL, luhn_index, AGAINST] < 0.2
    )


def test_classifier_fit_on_empty_input_scans_long_text_without_truncation(spark):
    empty_df = documents(spark, [])
    classifier = fit_span_classifier(empty_df)
    assert find_personal_data(empty_df, classifier).count() == 0
    text = (
        " ; ".join(
            fragment * 200_000
            for fragment in ("a", "1", "1 ", "a.", "A", "a-", "+", "Ab")
        )
        + " ann@example.com"
    )
    (row,) = find_personal_data(documents(spark, {1: text}), classifier).collect()
    assert [span[:3] for span in row.spans] == [("email", len(text) - 15, len(text))]
