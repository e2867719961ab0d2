"""Test weighted mixing of data sources."""

import random
from collections import Counter

import pytest

from footfall.llm import queries
from footfall.llm.mixing import plan_mixture, allocate_sainte_lague, materialise_mixture
from tests.comparing import largest_share, rows_of
from tests.llm import brute_force
from tests.llm.corpora import collect_and_check_passthrough, generate_words, table

DOCUMENT_SCHEMA = {"doc_id": "bigint", "source": "string", "text": "string"}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = ["hot"] * 8 + ["Zed", "", "é", "～", "🎁", None]
    random_rows = [
        (doc_id, rng.choice(sources), " ".join(generate_words(rng, rng.randint(1, 60))))
        for doc_id in range(600)
    ]
    edge_cases = [
        (None, "hot", " a\tb\n"),
        (600, "wordless", None),
        (601, "hot", ""),
        (602, "é", "x " * 9000),
    ]
    return random_rows + random_rows[:20] + edge_cases


def test_sainte_lague_allocates_seats_by_highest_quotient(spark):
    rng = random.Random(2)
    elections = [
        (
            {
                party: rng.choice([0, 1, 3, 5, 5, 90, 10_000]) + (party == 0)
                for party in range(n_parties)
            },
            seats,
        )
        for n_parties in (1, 2, 7, 40)
        for seats in (0, 1, 5, 37, 2000)
    ]
    party_rows = [
        (election_id, *party, seats)
        for election_id, (votes, seats) in enumerate(elections)
        for party in votes.items()
    ]
    parties_df = spark.createDataFrame(
        party_rows, "election int, party int, votes long, seats long"
    )
    assert rows_of(
        allocate_sainte_lague(parties_df, ["election"], "party", "votes"),
        "election",
        "party",
        "seats",
    ) == [
        (election_id, *allocation)
        for election_id, election in enumerate(elections)
        for allocation in brute_force.highest_quotients(*election).items()
    ]


def test_each_source_meets_target_within_one_block_per_shard(
    spark, rows, without_broadcast, settings
):
    settings("spark.sql.shuffle.partitions", 12)
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sizes, sampled_words = Counter(), Counter()
    for _, source, text in rows:
        sizes[source] += len(brute_force.words(text))
    sorted_sources = [*sorted(sizes.keys() - {None}), None]
    targets = brute_force.compute_mix_targets(
        sizes, dict(zip(sorted_sources, [5, 2, 1] * 3))
    )

    plan_df = plan_mixture(
        table(spark, DOCUMENT_SCHEMA, rows), [5, 2, 1], block_words=4, shard_words=500
    )
    plan_rows = collect_and_check_passthrough(plan_df)
    assert (
        len(plan_rows) == len(rows)
        and largest_share(plan_df.where("source = 'hot'")) < 1 / 3
    )
    for row in plan_rows:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            max(
                Counter(pos for span in row.spans for pos in range(*span)).values(),
                default=0,
            )
            <= 2
        )
    texts = {doc_id: text for doc_id, _, text in rows}
    for row in collect_and_check_passthrough(materialise_mixture(plan_df)):
        assert row.text in texts[row.doc_id]
        sampled_words[row.source] += len(brute_force.words(row.text))
    assert all(
        abs(sampled_words[source] - target) <= 4 * (sizes[source] // 500 + 1)
        for source, target in targets.items()
    )


def test_mixture_is_deterministic_per_seed_and_excludes_unlisted_sources(spark, rows):
    def mix(docs_df, seed):
        return rows_of(
            materialise_mixture(
                plan_mixture(docs_df, {"hot": 3, None: 1}, share=0.2, seed=seed)
            ),
            *DOCUMENT_SCHEMA,
        )

    baseline = mix(table(spark, DOCUMENT_SCHEMA, rows), seed=1)
    assert (
        mix(table(spark, DOCUMENT_SCHEMA, rows[::-1]).repartition(5), seed=1)
        == baseline
        != mix(table(spark, DOCUMENT_SCHEMA, rows), 2)
    )
    assert {source for _, source, _ in baseline} == {"hot", None}


@pytest.mark.parametrize("few", [[], [(1, None, None), (2, "a", " ")]])
def test_samples_nothing_from_empty_or_blank_input(spark, few):
    assert rows_of(
        plan_mixture(table(spark, DOCUMENT_SCHEMA, few), [1]), "size", "target", "spans"
    ) == [(0, 0.0, [])] * len(few)


def test_query_upsamples_corpus_to_150_percent(spark, corpus, corpus_texts):
    mix = queries.source_mix(spark, corpus).toPandas()
    sizes = {
        doc_id: len(brute_force.words(text)) for doc_id, text in corpus_texts.items()
    }
    assert dict(zip(mix.doc_id, mix["size"])) == sizes
    source_totals = mix.groupby("source").agg({"taken": "sum", "target": "first"})
    assert source_totals.target.sum() == pytest.approx(1.5 * mix["size"].sum())
    assert (mix.taken <= 2 * mix["size"]).all() and (
        (source_totals.taken - source_totals.target).abs() <= 16
    ).all()
