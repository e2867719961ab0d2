"""Tests for the product catalog, spelling map, retargeting list and proposed tasks, using hand-computed cases."""

import random
from collections import Counter
from datetime import date, datetime

import pytest

from footfall.behaviour.queries import retargeting_list
from footfall.operators import joins
from footfall.operators.tasks import parse_tasks
from footfall.plans.queries import (
    cohort_conversion_test,
    cohort_period_comparison,
    discover_cohorts,
)
from footfall.sources.versioned import read_current_table
from footfall.upkeep.queries import derive_product_catalog, keyword_spelling_map
from tests.comparing import rows_of
from tests.shops import SAMPLE_LOG, SAMPLE_USERS, action, task, write_dataset


def test_catalog_assigns_majority_category_and_reports_mismatches(
    spark, tmp_path, folder
):
    log = [
        {
            "click_product_id": 0,
            "click_category_id": 9,
            "action_time": "2024-01-02 9:00:00",
        },
        {
            "order_product_ids": "0,x,5",
            "order_category_ids": "7,3",
            "pay_product_ids": "0,6",
            "pay_category_ids": "7",
        },
    ]
    action_time = datetime(2024, 1, 2, 9)
    assert rows_of(
        derive_product_catalog(
            spark, write_dataset(tmp_path / "shop", log), folder.path
        )
    ) == [
        (0, 7, [9], 3, 1, 1, action_time, action_time),
        (5, 3, [], 1, 0, 0, None, None),
        (6, None, [], 1, 0, 1, None, None),
    ]
    mismatches_df = read_current_table(folder / "misfiled")
    assert rows_of(
        mismatches_df, "product_id", "kind", "named_category_id", "category_id"
    ) == [(0, "click", 9, 7)]


def spellings(spark, path, search_counts):
    data_dir = write_dataset(
        path,
        [{"search_keyword": keyword} for keyword in Counter(search_counts).elements()],
    )
    return {row.keyword: row for row in keyword_spelling_map(spark, data_dir).collect()}


def test_spelling_correction_requires_min_length_frequency_and_matching_digits(
    spark, tmp_path
):
    search_counts = {
        "teapot": 8,
        " \uff34eapot\n": 2,
        "taepot": 2,
        "teapots": 3,
        "teapot2": 1,
        "🎁eapot": 1,
        " ": 1,
    }
    spelling_map = spellings(
        spark,
        tmp_path,
        search_counts | {"tea": 50, "teas": 1, "x" * 3000: 5, "x" * 2999: 1},
    )
    assert {
        keyword: row.spelling
        for keyword, row in spelling_map.items()
        if row.spelling != keyword
    } == {
        **dict.fromkeys([" \uff34eapot\n", "taepot", "🎁eapot"], "teapot"),
        " ": "",
        "x" * 2999: "x" * 3000,
    }
    assert spelling_map["taepot"] == ("taepot", 2, "taepot", "teapot", 10)


def test_long_keywords_are_matched_in_linear_time_without_truncation(spark, tmp_path):
    padding = "".join(random.Random(6).choices("abcé", k=40_000))
    canonical = f"{padding}xy{padding}"
    transposed = f"{padding}yx{padding}"
    two_edits = f"{padding}yx{padding}z"
    spelling_map = spellings(
        spark, tmp_path, {canonical: 5, transposed: 1, two_edits: 1}
    )
    assert [
        spelling_map[keyword].spelling_searches
        for keyword in (canonical, transposed, two_edits)
    ] == [5, 5, 1]


@pytest.mark.parametrize("hot_key_ways", [None, "3"])
def test_spelling_map_matches_brute_force_search(
    spark, tmp_path, without_broadcast, monkeypatch, hot_key_ways
):
    monkeypatch.setattr(joins, "hot_key_ways", lambda df, on: hot_key_ways)
    rng, alphabet = random.Random(5), "ab1"
    counts = {
        "".join(rng.choices(alphabet, k=rng.randint(3, 6))): rng.choice([1, 5, 30])
        for _ in range(400)
    }

    def correct_spelling(word):
        splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
        edits = {
            head + char + tail[skip:]
            for head, tail in splits
            for char in ["", *alphabet]
            for skip in (0, 1)
        }
        edits |= {head + tail[1::-1] + tail[2:] for head, tail in splits}
        candidates = (
            edit
            for edit in edits
            if min(len(edit), len(word)) >= 4 and edit.count("1") == word.count("1")
        )
        frequent_candidates = (
            edit for edit in candidates if counts.get(edit, 0) >= 5 * counts[word]
        )
        return min(
            frequent_candidates, key=lambda edit: (-counts[edit], edit), default=word
        )

    actual = spellings(spark, tmp_path, counts)
    assert {word: row.spelling for word, row in actual.items()} == {
        word: correct_spelling(word) for word in counts
    }


def test_retargeting_stops_after_purchase_or_account_deletion(spark, tmp_path, folder):
    def make_action(hour, session, **columns):
        return action(session, 1, f"2024-01-01 {hour}:00:00", **columns)

    log = [
        make_action(hour, f"s{hour}", click_product_id=product)
        for hour in (1, 2, 3)
        for product in (7, 8, 9)
    ]
    log += [
        make_action(1, None, order_product_ids="8"),
        make_action(2, "s2", pay_product_ids="9"),
    ]
    first_ts, second_ts, third_ts = (datetime(2024, 1, 1, hour) for hour in (1, 2, 3))
    retargeting_df = retargeting_list(
        spark, write_dataset(tmp_path / "open", log, SAMPLE_USERS), folder.path
    )
    assert rows_of(retargeting_df) == [
        (1, 1, 7, 3, first_ts, third_ts),
        (1, 2, 8, 2, second_ts, third_ts),
    ]

    deletion = {
        "change_id": 1,
        "changed_at": third_ts,
        "change_type": "delete",
        "user_id": 1,
    }
    retargeting_list(
        spark,
        write_dataset(tmp_path / "closed", log, SAMPLE_USERS, changes=[deletion]),
        folder.path,
    )
    assert read_current_table(folder / "reminders").count() == 0


def test_cohort_with_exactly_2x_lift_becomes_runnable_task(spark, tmp_path, folder):
    users = [{"user_id": 1, "age": 34, "city": "a,b"}, {"user_id": 2}]
    action_time = "2024-01-01 9:00:00"
    log = [
        action(f"a{i}", 1, action_time, search_keyword="tea", order_category_ids="1")
        for i in range(20)
    ]
    log += [
        action(f"b{i}", 2, action_time, search_keyword="cup" if i else "tea")
        for i in range(20)
    ]
    assert rows_of(
        discover_cohorts(
            spark, write_dataset(tmp_path / "shop", log, users), folder.path
        )
    ) == [
        ("", "30", "", "", "", "", 20, 1, 20, 2.0),
        ("", "30", "", "", "tea", "", 20, 1, 20, 2.0),
    ]
    proposed_df = parse_tasks(read_current_table(folder / "proposed_tasks"))
    assert rows_of(
        proposed_df, "status", "end_date", "start_age", "end_age", "keywords"
    ) == [
        ("ok", date(2024, 1, 1), 30, 39, None),
        ("ok", date(2024, 1, 1), 30, 39, ["tea"]),
    ]


def test_conversion_standard_errors_are_clustered_by_user(spark, tea_shop):
    # Task 2's users have residuals of -1/4 and 1/4; the only other user has a residual of 0.
    assert rows_of(cohort_conversion_test(spark, tea_shop)) == [
        (1, 3, 0, 1 / 3, None, None, None, "untestable"),
        (2, 2, 1, 0.5, 0.0, 0.5, pytest.approx(0.125**0.5), "unclear"),
    ]


def test_open_ended_period_ends_at_last_log_date_and_empty_period_returns_no_rows(
    spark, tmp_path
):
    tasks = [
        task(1, startDate="2019-02-28"),
        task(2, startDate="2019-03-01"),
        task(3, startDate="0001-01-01"),
    ]
    rows = rows_of(
        cohort_period_comparison(
            spark, write_dataset(tmp_path, SAMPLE_LOG, SAMPLE_USERS, tasks)
        )
    )
    metrics_by_key = {row[:3]: row[3:] for row in rows}
    assert Counter(task_id for task_id, _, _ in metrics_by_key) == {
        1: 15 + 4,
        3: 15 + 4,
    }
    assert metrics_by_key[1, "step_length", "1_3"] == (
        1,
        3,
        1,
        1,
        0,
        1.0,
        0.33,
        None,
        None,
    )
    assert metrics_by_key[1, "category", "12"] == (1, 3, 0, 2, -2, None, None, None, 2)
    assert metrics_by_key[3, "step_length", "4_6"] == (
        3,
        0,
        2,
        0,
        2,
        0.67,
        None,
        None,
        None,
    )
