"""Tests for user history features, search autocomplete and traffic alerts."""

import re
import unicodedata
from collections import defaultdict
from datetime import date, datetime, timedelta
from fractions import Fraction

import pytest

from footfall.behaviour import queries, traffic
from footfall.operators.sequences import with_running
from footfall.sources.versioned import read_current_table
from tests.comparing import assert_matches_sql, largest_share, rows_of, fetch_sql_rows
from tests.shops import action, write_dataset

START = datetime(2024, 3, 15, 12)
SECONDS_PER_WEEK = 604800


@pytest.mark.parametrize(
    "query", [queries.session_user_history, queries.category_traffic_alerts]
)
def test_matches_reference_sql_on_realistic_data(spark, medium_shop, query):
    assert assert_matches_sql(query, query(spark, medium_shop), medium_shop) > 0


@pytest.mark.parametrize(
    "query",
    [
        queries.session_user_history,
        queries.search_suggestions,
        queries.category_traffic_alerts,
    ],
)
def test_empty_log_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_dataset(tmp_path)).count() == 0


def test_lookback_window_includes_lower_bound_and_excludes_session_start(
    spark, tmp_path
):
    def make_action(seconds_ago, session_id, user_id=1, **columns):
        return action(
            session_id, user_id, str(START - timedelta(seconds=seconds_ago)), **columns
        )

    log = [
        make_action(
            SECONDS_PER_WEEK + 1, "lapsed", click_category_id=1, order_category_ids="1"
        ),
        *[make_action(SECONDS_PER_WEEK, "edge", click_category_id=2)] * 2,
        make_action(500, None, click_category_id=2),
        make_action(400, "guest", user_id=None, click_category_id=3),
        make_action(7, "", click_category_id=0),
        make_action(0, "twin", click_category_id=4),
        make_action(0, "now"),
        make_action(-5, "now", order_category_ids="1"),
    ]
    history_df = queries.session_user_history(spark, write_dataset(tmp_path, log)).drop(
        "user_id", "start_time"
    )
    assert rows_of(history_df) == [
        ("edge", 1, 1, 1, 1, 1, 1),
        ("lapsed", None, None, 0, 0, 0, 0),
        ("now", 7, SECONDS_PER_WEEK + 1, 4, 0, 1, 2),
        ("twin", 7, SECONDS_PER_WEEK + 1, 4, 0, 1, 2),
    ]


def test_running_totals_partition_skewed_key_by_day(spark, settings):
    settings("spark.sql.shuffle.partitions", 16)
    settings("spark.sql.adaptive.enabled", "false")
    events_df = spark.range(-5000, 5000).selectExpr(
        "1 AS user_id", "id * 1000 AS moment", "1L AS seen", "id AS latest"
    )
    running_df = with_running(events_df, ["user_id"], seen="sum", latest="max")
    assert (
        running_df.filter(
            "seen = moment / 1000 + 5001 AND latest = moment / 1000"
        ).count()
        == 10_000
    )
    assert largest_share(running_df.filter("seen > 0")) < 0.2


def compute_expected_completions(data_dir):
    sessions = defaultdict(set)
    searches_sql = "SELECT search_keyword, session_id FROM actions WHERE search_keyword <> '' AND session_id <> ''"
    for keyword, session_id in fetch_sql_rows(data_dir, searches_sql):
        sessions[
            re.sub(
                "[ \t\r\n]+", " ", unicodedata.normalize("NFKC", keyword).lower()
            ).strip(" ")
        ].add(session_id)

    def iter_completions(prefix, terms):
        if prefix:
            yield from (
                (prefix, i + 1, term, len(sessions[term]), len(terms))
                for i, term in enumerate(terms[:10])
            )
        if not prefix or len(terms) > 1:
            for child_prefix in {term[: len(prefix) + 1] for term in terms} - {prefix}:
                yield from iter_completions(
                    child_prefix,
                    [term for term in terms if term.startswith(child_prefix)],
                )

    candidates = (
        term for term, session_ids in sessions.items() if term and len(session_ids) >= 3
    )
    return sorted(
        iter_completions(
            "", sorted(candidates, key=lambda term: (-len(sessions[term]), term))
        )
    )


def test_completions_match_reference_prefix_traversal(spark, data_dir):
    assert (
        rows_of(queries.search_suggestions(spark, data_dir))
        == compute_expected_completions(data_dir)
        != []
    )


def test_prefix_expansion_stops_at_single_candidate(spark, tmp_path, folder, tea_shop):
    long_term = "tea " + "🎁" * 200_000
    spellings = [
        ["Ｔea", " tea\n", "TEA", "tea"],
        ["tea  pot"] * 3,
        [long_term] * 3,
        ["rare"] * 2,
        [" "] * 3,
    ]
    log = [
        action(f"s{i}", 1, "never", search_keyword=keyword)
        for keywords in spellings
        for i, keyword in enumerate(keywords)
    ]
    completions_df = queries.search_suggestions(
        spark, write_dataset(tmp_path / "data", log * 2), folder.path
    )
    assert rows_of(
        completions_df.filter("suggestion_rank = 1"),
        "prefix",
        "suggestion",
        "sessions",
        "candidates",
    ) == [
        *((prefix, "tea", 4, 3) for prefix in ("t", "te", "tea")),
        ("tea ", "tea pot", 3, 2),
        ("tea p", "tea pot", 3, 1),
        ("tea 🎁", long_term, 3, 1),
    ]
    queries.search_suggestions(spark, tea_shop, folder.path)
    assert read_current_table(folder / "completions").count() == 0


def test_no_alert_at_exact_threshold_or_for_sitewide_traffic_growth(
    spark, tmp_path, folder
):
    def make_clicks(day, session_counts):
        time = f"2024-01-{day:02d} 9:00:00"
        return [
            action(f"s{category}-{n}", 1, time, click_category_id=category)
            for category, count in enumerate(session_counts)
            for n in range(count)
        ]

    # At 3x baseline traffic, expected session counts are 3, 3, 15, 15 and 0, with tolerances of 6, 6, 12, 12 and 3.
    log = [
        row for day in range(1, 15, 2) for row in make_clicks(day, [1, 1, 5, 5])
    ] + make_clicks(20, [9, 10, 3, 2, 12])
    result = queries.category_traffic_alerts(
        spark, write_dataset(tmp_path / "data", log * 2), folder.path
    )
    cases = [
        (9, 3, "usual"),
        (10, 3, "surge"),
        (3, 15, "usual"),
        (2, 15, "drop"),
        (12, 0, "surge"),
    ]
    assert rows_of(result) == [
        (date(2024, 1, 20), category, sessions, 36, expected, label)
        for category, (sessions, expected, label) in enumerate(cases)
    ]
    assert rows_of(read_current_table(folder / "alerts"), "category_id") == [
        (1,),
        (3,),
        (4,),
    ]


@pytest.mark.parametrize("threshold", [Fraction(3), Fraction("2.5")])
def test_anomaly_labels_are_exact_for_billions_of_sessions(spark, threshold):
    expected = 10**10 - 1
    total = 10**11 + 3
    tolerance = int(threshold * 10**5)
    counts = [
        0,
        expected - tolerance - 1,
        expected - tolerance,
        expected + tolerance,
        expected + tolerance + 1,
        total,
    ]
    rows = [(sessions, total, (expected, total)) for sessions in counts]
    daily_df = spark.createDataFrame(
        rows, "sessions long, day_sessions long, usual struct<part: long, whole: long>"
    )
    labels = ["drop", "drop", "usual", "usual", "surge", "surge"]
    assert rows_of(
        daily_df, "sessions", traffic._build_anomaly_expr(threshold)
    ) == list(zip(counts, labels))
