"""Approximate results match exact results within their error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import combinations

import pytest

from footfall.sketches import keywords, lookalikes, queries, reach
from tests.comparing import rows_of, fetch_sql_rows


def test_category_reach(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir,
        """SELECT click_category_id, grain, date_trunc(grain, acted_at)::DATE, count(*),
                  count(DISTINCT user_id), count(DISTINCT nullif(session_id, ''))
           FROM actions, (VALUES ('day'), ('week'), ('month')) grains (grain)
           WHERE click_category_id NOTNULL AND acted_at NOTNULL GROUP BY ALL""",
    )
    estimates = {
        row[:4]: row[4:]
        for row in queries.approx_category_reach(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact)
    for row in exact:
        for estimate, count in zip(estimates[row[:4]], row[4:]):
            assert estimate == pytest.approx(count, rel=0.05, abs=2 if count else 0)


def test_audience_overlap(spark, data_dir):
    audiences = fetch_sql_rows(
        data_dir,
        """SELECT category_id, list_distinct(list(user_id))
           FROM shop_ranking LEFT JOIN actions ON category_id = click_category_id
           WHERE category_rank <= 10 GROUP BY 1 ORDER BY 1""",
    )
    estimates = {
        row[:2]: row[2:]
        for row in queries.approx_audience_overlap(spark, data_dir).collect()
    }
    assert len(estimates) == 45
    for (a, users_a), (b, users_b) in combinations(audiences, 2):
        union_size = len({*users_a, *users_b})
        intersection_size = len(set(users_a) & set(users_b))
        assert estimates[a, b] == pytest.approx(
            (union_size, intersection_size), abs=0.05 * union_size + 2
        )


def test_audience_overlap_when_cardinality_exceeds_sketch_size(spark):
    clicks_df = spark.range(300_000).selectExpr(
        "IF(id < 200000, 1L, 2L) AS click_category_id",
        "IF(id < 200000, id, id - 50000) AS user_id",
        "array(3L) AS order_category_ids",
        "CAST(NULL AS ARRAY<BIGINT>) AS pay_category_ids",
    )
    estimates = {
        row[:2]: row[2:] for row in reach.estimate_audience_overlap(clicks_df).collect()
    }
    assert estimates[1, 2] == pytest.approx((250_000, 50_000), abs=7500)
    assert estimates[2, 3] == pytest.approx((100_000, 0), rel=0.03)


def test_session_quantiles(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir,
        """SELECT start_time::DATE, measure, list_sort(list(value))
           FROM all_sessions UNPIVOT (value FOR measure IN (visit_length, step_length))
           WHERE start_time NOTNULL GROUP BY ALL""",
    )
    estimates = {
        row[:2]: row
        for row in queries.approx_session_quantiles(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact)
    for day, measure, values in exact:
        row, rank_tolerance = estimates[day, measure], 0.002 * len(values) + 1
        assert (row.sessions, row.max_value) == (len(values), values[-1])
        for quantile, value in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert value in values
            assert (
                bisect_left(values, value) + 1 - rank_tolerance
                <= quantile * len(values)
                <= bisect_right(values, value) + rank_tolerance
            )


def test_session_preview(spark, data_dir):
    exact = fetch_sql_rows(
        data_dir,
        """SELECT measure, band, count(*),
                  count(*) FILTER (IF(measure = 'visit_length', visit_length, step_length) BETWEEN low AND high)
           FROM all_sessions JOIN bands ON true GROUP BY ALL""",
    )
    estimates = {
        row[:2]: row[2:]
        for row in queries.approx_session_stats_preview(spark, data_dir).collect()
    }
    assert len(estimates) == 15
    for measure, band, session_count, band_count in exact:
        sample_size, proportion, margin_of_error = estimates[measure, band]
        assert sample_size == pytest.approx(
            session_count / 10, abs=1.5 * math.sqrt(session_count)
        )
        assert proportion == pytest.approx(
            band_count / session_count, abs=2 / math.sqrt(sample_size)
        )
        assert margin_of_error == pytest.approx(
            1.96 * math.sqrt(proportion * (1 - proportion) / sample_size)
        )


def test_heavy_hitter_keywords(spark, data_dir):
    counts_sql = "SELECT search_keyword, count(*) FROM actions WHERE search_keyword <> '' GROUP BY 1"
    counts = dict(fetch_sql_rows(data_dir, counts_sql))
    total = sum(counts.values())
    heavy_hitters = {
        (keyword, count, total)
        for keyword, count in counts.items()
        if 1000 * count >= total
    }
    assert (
        set(queries.approx_heavy_keywords(spark, data_dir).collect()) == heavy_hitters
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_finds_heavy_hitter_at_threshold_despite_long_tail(
    spark, without_broadcast, partitions
):
    ids_df = spark.range(100_000, numPartitions=partitions)
    searches_df = ids_df.selectExpr(
        "IF(id % 1000 = 0, 'tea', string(id)) AS search_keyword"
    )
    assert keywords.find_heavy_hitter_keywords(searches_df).collect() == [
        ("tea", 100, 100_000)
    ]


def test_lookalikes_have_high_recall_and_no_false_positives(spark, data_dir):
    clicks_sql = "SELECT user_id, list_distinct(list(click_category_id)) FROM actions WHERE user_id NOTNULL GROUP BY 1"
    category_sets = {
        user: set(categories)
        for user, categories in fetch_sql_rows(data_dir, clicks_sql)
        if len(categories) >= 3
    }
    actual = defaultdict(list)
    for row in sorted(
        queries.lookalike_users(spark, data_dir).collect(),
        key=lambda row: row.match_rank,
    ):
        actual[row.user_id].append((-row.similarity, row.other_user_id))
        assert row.match_rank == len(actual[row.user_id])

    assert actual and actual.keys() <= category_sets.keys()
    max_matches = 0
    for user, user_set in category_sets.items():
        candidates = (
            (-len(user_set & other_set) / len(user_set | other_set), other)
            for other, other_set in category_sets.items()
            if other != user
        )
        true_matches = {match for match in candidates if -match[0] >= 0.25}
        assert actual[user] == sorted(true_matches & set(actual[user]))
        assert len(actual[user]) <= 5
        max_matches += min(5, len(true_matches))
    assert sum(map(len, actual.values())) >= 0.98 * max_matches


@pytest.mark.parametrize("users", [300, 3000])
def test_candidate_pairs_per_user_are_bounded_under_skew(
    spark, without_broadcast, users
):
    clicks_df = spark.range(4 * users).selectExpr(
        "id div 4 AS user_id",
        "IF(id div 4 % 3 = 0, id % 4, pmod(hash(id), 40)) AS click_category_id",
    )
    query_users_df = lookalikes.build_category_sets(clicks_df).selectExpr(
        "*", "true AS seeks"
    )
    pair_counts_df = (
        lookalikes.pair_sorted_neighbours(query_users_df, range(3))
        .groupBy("user_id")
        .count()
    )
    assert rows_of(pair_counts_df, "count(*)", "max(count)") == [
        (users, 3 * 2 * lookalikes.NEIGHBOURS_EACH_WAY)
    ]
