"""Test backtracking BPE against a reference library that uses pairwise merges."""

import base64
import hashlib
import random
import sys
from dataclasses import replace

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings, strategies

from footfall.llm import queries
from footfall.llm.bpe import Codec, Vocabulary, decode, encode
from footfall.llm.splitting import split_texts
from tests.comparing import rows_of
from tests.llm import brute_force
from tests.llm.corpora import documents, collect_and_check_passthrough, table


@pytest.fixture(scope="module")
def codec(vocabulary):
    return Codec(vocabulary)


@pytest.fixture(scope="module")
def merge(vocabulary):
    return brute_force.build_bpe_encoder(vocabulary).encode_ordinary


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    strategies.text() | strategies.text("aes't 1=\n\r\x1c\x85\xa0é火🎁", max_size=200)
)
def test_encoding_matches_reference_and_round_trips(codec, merge, text):
    ids = codec.encode(pa.array([text]))
    assert ids.to_pylist() == [merge(text)]
    assert codec.decode(ids).to_pylist() == [text.encode()]


@pytest.mark.parametrize("character_class", [r"\p{L}+", r"\p{N}+", r"\s+"])
def test_character_classes_match_reference_for_all_code_points(
    vocabulary, character_class
):
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    reference = brute_force.build_bpe_encoder(
        replace(vocabulary, pattern=character_class)
    )
    (pieces,) = split_texts(pa.array([all_chars]), regex.compile(character_class))
    assert not set("".join(pieces)) ^ set(
        reference.decode(reference.encode_ordinary(all_chars))
    )


def test_letters_from_newer_unicode_versions_are_treated_as_symbols(codec, merge):
    texts = ["it\u088f's", "plain's", "\U000323b0'll 1\U00011de0't"]
    assert codec.encode(pa.array(texts)).to_pylist() == [merge(text) for text in texts]


def test_pattern_with_capture_groups_preserves_text(vocabulary):
    grouped_vocabulary = replace(vocabulary, pattern=r"'(s|t)|\w+|\W")
    expected = brute_force.build_bpe_encoder(grouped_vocabulary).encode_ordinary(
        "it's here"
    )
    assert Codec(grouped_vocabulary).encode(pa.array(["it's here"])).to_pylist() == [
        expected
    ]


@pytest.mark.parametrize("seed", range(20))
def test_handles_arbitrary_rank_order_and_unreachable_tokens(seed):
    rng = random.Random(seed)
    multibyte_tokens = dict.fromkeys(
        bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(80)
    )
    tokens = [*(bytes([byte]) for byte in range(256)), *multibyte_tokens]
    vocabulary = Vocabulary(
        b"\n".join(
            b"%s %d" % (base64.b64encode(token), rank)
            for rank, token in enumerate(tokens)
        )
    )
    texts = ["".join(rng.choices("aabc", k=rng.randint(1, 40))) for _ in range(200)]
    expected = brute_force.build_bpe_encoder(vocabulary).encode_ordinary_batch(
        texts, num_threads=1
    )
    assert Codec(vocabulary).encode(pa.array(texts)).to_pylist() == expected


def test_encodes_long_word_in_linear_time(codec, merge):
    word = "".join(random.Random(1).choices("aeinst", k=400_000))
    assert codec.encode(pa.array([word[:5000], "a" * 5001])).to_pylist() == [
        merge(word[:5000]),
        merge("a" * 5001),
    ]
    assert codec.decode(codec.encode(pa.array([word]))).to_pylist() == [word.encode()]


def test_handles_edge_cases(spark, vocabulary, merge):
    rows = [
        (None, "<|endoftext|>"),
        (1, None),
        (2, ""),
        (3, "a"),
        (3, "a"),
        (4, "a long text " * 300_000),
        (5, "."),
    ]
    encoded_df = encode(
        documents(spark, rows).coalesce(1).selectExpr("*", "'stale' AS token_ids"),
        vocabulary,
    )
    actual = [
        (row.doc_id, row.token_ids, row.decoded)
        for row in collect_and_check_passthrough(decode(encoded_df, vocabulary))
    ]
    assert actual == [
        (doc_id, merge(text or ""), (text or "").encode()) for doc_id, text in rows
    ]
    assert encode(documents(spark, []), vocabulary).count() == 0


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    token_ids_df = table(
        spark,
        {"token_ids": "array<int>"},
        [(None,), ([0, None],), ([-1],), ([10**6],), ([],)],
    )
    assert rows_of(decode(token_ids_df, vocabulary), "decoded") == [(None,)] * 4 + [
        (b"",)
    ]


def test_query_hashes_token_ids_and_decoded_bytes(spark, corpus, corpus_texts, merge):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [
        (doc_id, len(ids := merge(text)), digest(",".join(map(str, ids))), digest(text))
        for doc_id, text in sorted(corpus_texts.items())
    ]
    assert rows_of(queries.bpe_round_trip(spark, corpus)) == expected
