"""Tests for session analysis, using cases that can be checked by hand."""

import random
from datetime import date, timedelta

import pytest

from footfall.operators import cohorts, sampling
from footfall.operators.tasks import TaskBatch, parse_tasks, iter_task_batches
from footfall.plans import queries
from footfall.plans.analysis import Analysis, ReportSettings
from footfall.sources import results
from footfall.sources.shop import Shop, read_table
from tests.comparing import assert_matches_sql, rows_of, fetch_sql_rows
from tests.shops import (
    SAMPLE_DATE_RANGE,
    SAMPLE_LOG,
    SAMPLE_USERS,
    action,
    task,
    write_dataset,
)


@pytest.fixture(scope="module")
def analysis(spark, tea_shop):
    inputs = Shop.in_folder(spark, tea_shop)
    return Analysis(inputs, TaskBatch.of_task(inputs.tasks, 1))


def test_sessions_are_clipped_to_date_range_and_require_known_user(analysis):
    assert rows_of(analysis.cohort, "session_id", "visit_length", "step_length") == [
        ("s1", 3, 4),
        ("s2", 30, 4),
        ("s3", 0, 1),
    ]


def test_zero_duration_session_counts_in_total_but_not_in_duration_buckets(analysis):
    stats = analysis.rows_of(results.STATS).first().asDict()
    expected_ratios = {"1s_3s": 0.33, "10s_30s": 0.33, "1_3": 0.33, "4_6": 0.67}
    assert {name: value for name, value in stats.items() if value} == {
        "task_id": 1,
        "session_count": 3,
        **expected_ratios,
    }


def test_ranks_top_categories_and_sessions(analysis):
    assert rows_of(analysis.top_categories) == [
        (1, 1, 1, 3, 1, 0),
        (1, 2, 12, 2, 0, 0),
        (1, 3, 2, 0, 2, 1),
    ]
    assert rows_of(analysis.top_sessions.drop("task_id")) == [
        (1, 1, "s2", 2),
        (1, 2, "s1", 1),
        (12, 1, "s1", 1),
        (12, 2, "s3", 1),
    ]


def test_substring_values_are_not_treated_as_duplicates(analysis):
    assert rows_of(analysis.rows_of(results.SAMPLE)) == [
        (1, "s1", "2019-02-27 07:00:00", "tea,teapot", "1,12"),
        (1, "s2", "2019-02-27 09:59:45", None, "1"),
        (1, "s3", "2019-02-27 10:30:00", None, "12"),
    ]


def test_detail_rows_repeat_for_each_ranking_and_for_the_sample(analysis):
    tables = (results.SAMPLE_DETAILS, results.TOP_DETAILS, results.DETAILS)
    assert [analysis.rows_of(table).count() for table in tables] == [9, 13, 22]


def test_each_filter_selects_expected_sessions(spark, tmp_path):
    cases = [
        ({"startAge": "10", "endAge": "50"}, "s1 s2"),
        ({"startAge": "11", "endage": "51"}, "s2 s3"),
        ({"startAge": "50"}, "s1 s2 s3"),
        ({"professionals": "teacher,pilot"}, "s1 s3"),
        ({"cities": "city2"}, "s2 s3"),
        ({"cities": "City2, city2"}, ""),
        ({"sex": "female"}, "s2"),
        ({"keywords": "tea"}, "s1"),
        ({"keywords": "te"}, ""),
        ({"categoryIds": "1"}, "s1 s2"),
        ({"categoryIds": "2,7"}, ""),
        ({"categoryIds": "none"}, ""),
        ({"categoryIds": "12", "cities": "city2"}, "s3"),
    ]
    tasks = [
        task(task_id, **SAMPLE_DATE_RANGE, **filters)
        for task_id, (filters, _) in enumerate(cases)
    ]
    inputs = Shop.in_folder(
        spark, write_dataset(tmp_path, SAMPLE_LOG, SAMPLE_USERS, tasks)
    )
    (batch,) = iter_task_batches(inputs.tasks)
    expected = [
        (task_id, session_id)
        for task_id, (_, session_ids) in enumerate(cases)
        for session_id in session_ids.split()
    ]
    assert rows_of(Analysis(inputs, batch).cohort, "task_id", "session_id") == expected


def test_invalid_tasks_are_classified_by_error_type(spark, unruly_shop):
    parsed_df = parse_tasks(Shop.in_folder(spark, unruly_shop).tasks)
    statuses = [status for _, status in rows_of(parsed_df, "task_id", "status")]
    assert (
        statuses
        == ["ok"] * 10
        + ["bad_age"]
        + ["bad_json"] * 2
        + ["bad_date"] * 2
        + ["bad_json"] * 5
    )


def test_parameter_uses_first_array_element_verbatim(spark):
    cases = {
        '"keywords":[1.50]': ("ok", ["1.50"], None, None),
        '"cities":[12345678.9,1e400]': ("ok", None, ["12345678.9"], None),
        '"sex":["male",{"a":1,"a":2}]': ("ok", None, None, "male"),
        '"sex" : [ {"a\\"]":\n[-0, true]} ]': (
            "ok",
            None,
            None,
            '{"a\\"]":\n[-0, true]}',
        ),
        '"sex":[false],"keywords":["a\\":\\"b"]': ("ok", ['a":"b'], None, "false"),
        '"sex":"[1]"': ("bad_json", None, None, None),
        '"sex":[1.5.0]': ("bad_json", None, None, None),
    }
    task_rows = [
        (task_id, f'{{"startDate":["2024-03-10"],{json_field}}}')
        for task_id, json_field in enumerate(cases)
    ]
    parsed_df = parse_tasks(
        spark.createDataFrame(task_rows, "task_id bigint, task_param string")
    )
    assert [
        row[1:]
        for row in rows_of(parsed_df, "task_id", "status", "keywords", "cities", "sex")
    ] == [*cases.values()]


def test_cohorts_are_independent_of_task_batching(spark, unruly_shop):
    inputs = Shop.in_folder(spark, unruly_shop)
    batches = list(iter_task_batches(inputs.tasks, size=4))
    assert [batch.ids for batch in batches] == [[1, 2, 3, 4], [5, 6, 7, 8], [9, 10]]
    cohort_dfs = (
        cohorts.select_cohort(
            cohorts.evaluate_session_filters(inputs.log, inputs.users, batch)
        )
        for batch in batches
    )
    actual = [
        row
        for df in cohort_dfs
        for row in rows_of(df, "task_id", "session_id", "step_length")
    ]
    assert actual == fetch_sql_rows(
        unruly_shop, "SELECT task_id, session_id, step_length FROM cohort ORDER BY ALL"
    )


def test_skew_handling_covers_hot_session_outside_cohort(
    spark, tmp_path, without_broadcast
):
    bot_rows = [action("robot", None, "2019-02-27 8:00:00")] * 3000
    inputs = Shop.in_folder(
        spark,
        write_dataset(
            tmp_path,
            SAMPLE_LOG + bot_rows,
            SAMPLE_USERS,
            [task(1, **SAMPLE_DATE_RANGE)],
        ),
    )
    cohort_rows_df = Analysis(inputs, TaskBatch.of_task(inputs.tasks, 1)).cohort_rows()
    bot_hash = spark.range(1).selectExpr("xxhash64('robot')").first()[0]
    assert (
        str(bot_hash) in cohort_rows_df._jdf.queryExecution().optimizedPlan().toString()
    )
    assert cohort_rows_df.count() == 9


def make_cohort_with_start_times(spark, start_times):
    rows = [(1, f"s{i}", start_time) for i, start_time in enumerate(start_times)]
    df = spark.createDataFrame(rows, "task_id bigint, session_id string, time string")
    return df.selectExpr("*", "CAST(time AS TIMESTAMP_NTZ) AS start_time")


def test_quotas_use_exact_arithmetic(spark):
    cohort_df = make_cohort_with_start_times(
        spark, ["2024-01-01 08:00:00"] * 29 + ["2024-01-01 09:00:00"] * 71 + [None]
    )
    assert rows_of(
        sampling.compute_hourly_quotas(cohort_df, 100), "start_hour", "quota"
    ) == [(8, 29), (9, 71)]


def test_only_full_sample_is_nonempty_when_days_exceed_sample_size(spark):
    cohort_df = make_cohort_with_start_times(
        spark, [f"{date(2024, 1, 1) + timedelta(days)} 08:00:00" for days in range(101)]
    )
    assert sampling.draw_cohort_sample(cohort_df, 100, seed=1).count() == 0
    assert rows_of(sampling.draw_full_sample(cohort_df, 100), "session_id") == sorted(
        (f"s{day}",) for day in range(100)
    )


def test_sample_depends_on_seed_not_partitioning(spark, small_shop):
    def draw_sample(inputs, seed):
        return rows_of(
            Analysis(
                inputs, TaskBatch.of_task(inputs.tasks, 1), ReportSettings(20, seed)
            ).drawn_sessions
        )

    inputs = Shop.in_folder(spark, small_shop)
    repartitioned_inputs = Shop(
        lambda table: read_table(spark, small_shop, table).repartition(5)
    )
    assert (
        draw_sample(repartitioned_inputs, 1)
        == draw_sample(inputs, 1)
        != draw_sample(inputs, 2)
    )
