"""Tests for streaming tables with interruptions, restarts and late-arriving data."""

from datetime import datetime
from pathlib import Path

import pytest

from footfall.operators.tasks import TaskError
from footfall.sources import schemas
from footfall.sources.shop import table_path
from footfall.sources.versioned import CommitLog, VersionedTable
from footfall.streaming import feed, queries
from tests.comparing import assert_matches_sql, rows_of
from tests.shops import SAMPLE_LOG, SAMPLE_USERS, action, task, write_rows
from tests.stopping import stop_at


@pytest.mark.parametrize(
    "query, owner, step, call",
    [
        # Each failure is injected in the second micro-batch, between table writes if there are several. The first
        # commit log entry records the input files, or the first three record the tasks, users and input files.
        (queries.stream_ingest_feed, feed, "replace_partitions", 4),
        (queries.stream_session_summary, CommitLog, "record", 3),
        (queries.stream_session_stats, CommitLog, "record", 5),
        (queries.stream_trending_keywords, CommitLog, "record", 3),
        (queries.stream_task_cohorts, CommitLog, "record", 9),
        (queries.stream_task_reports, CommitLog, "record", 9),
    ],
)
def test_interrupted_stream_resumes_without_data_loss_or_double_counting(
    spark, unruly_shop, folder, query, owner, step, call
):
    with stop_at(owner, step, call):
        query(spark, unruly_shop, folder.path)
    assert [path.name for path in Path(folder.path).rglob("commits/[0-9]*")] == ["0"]
    assert_matches_sql(query, query(spark, unruly_shop, folder.path), unruly_shop)
    assert len(list(Path(folder.path).rglob("commits/[0-9]*"))) >= 3


@pytest.fixture
def arrive(spark, tmp_path, folder):
    """Return a function that appends a log file, runs a streaming query until caught up, and returns its result."""
    data_dir = tmp_path / "data"
    write_rows(table_path(data_dir, schemas.USERS), schemas.USERS, SAMPLE_USERS)
    tasks = [task(1, startDate="2024-01-01", keywords="tea", sex="female")]
    write_rows(table_path(data_dir, schemas.TASKS), schemas.TASKS, tasks)
    log_dir = Path(table_path(data_dir, schemas.LOG))

    def append_and_run(query, *rows):
        write_rows(
            log_dir / f"{len(list(log_dir.glob('*')))}.parquet", schemas.LOG, rows
        )
        return query(spark, str(data_dir), folder.path)

    return append_and_run


def test_session_enters_cohort_with_earlier_actions_and_can_exit(arrive):
    def ingest_and_get_counts(user_id, **columns):
        result_df = arrive(
            queries.stream_task_cohorts,
            action("s", user_id, "2024-01-01 9:00:00", **columns),
        )
        return rows_of(result_df, "session_count", "users", "action_rows")

    assert ingest_and_get_counts(2, click_category_id=1) == [(0, 0, 0)]
    assert ingest_and_get_counts(None, search_keyword="tea") == [(1, 1, 2)]
    assert ingest_and_get_counts(1) == [(0, 0, 0)]


def test_late_arriving_payment_retracts_unpaid_orders_within_payment_window(arrive):
    times = ("9:09:59", "9:10:00", "9:40:01")
    orders = [
        action("s", 1, f"2024-01-01 {time}", order_product_ids="10,9") for time in times
    ]
    assert arrive(queries.stream_unpaid_orders, *orders).count() == 3
    unpaid_df = arrive(
        queries.stream_unpaid_orders,
        action("t", 1, "2024-01-01 9:40:00", pay_product_ids="9,10"),
    )
    assert rows_of(unpaid_df) == [
        (1, datetime(2024, 1, 1, 9, *time), "9,10", 2) for time in [(9, 59), (40, 1)]
    ]


def test_late_arriving_click_triggers_burst_alert(arrive):
    clicks = [
        action("s", 1, f"2024-01-01 9:00:{second:02d}", click_category_id=second % 2)
        for second in range(20)
    ]
    next_week_click = action("s", 1, "2024-01-08 9:00:00", click_category_id=0)
    assert (
        arrive(queries.stream_click_bursts, next_week_click, *clicks[1:]).count() == 0
    )
    assert rows_of(arrive(queries.stream_click_bursts, clicks[0])) == [
        ("s", datetime(2024, 1, 1, 9), 1, 20, 2)
    ]


def test_category_enters_top_n_with_full_click_count(arrive):
    clicks = [
        action("s", 1, "2024-01-01 9:00:00", click_category_id=category)
        for category in range(12)
    ]
    assert rows_of(
        arrive(queries.stream_hourly_top_categories, *clicks), "category_id"
    ) == [(n,) for n in range(10)]
    ranking_df = arrive(queries.stream_hourly_top_categories, clicks[11])
    expected = [(1, 11, 2), *((category + 2, category, 1) for category in range(9))]
    assert (
        rows_of(ranking_df, "category_rank", "category_id", "click_count") == expected
    )


def test_categories_and_sessions_reenter_top_n_when_top_session_exits_cohort(arrive):
    def make_session_clicks(session_id, *categories):
        time = "2024-01-01 9:00:00"
        return [
            action(
                session_id, 2, time, search_keyword="tea", click_category_id=category
            )
            for category in categories
        ]

    other_clicks = [
        row for i in range(10) for row in make_session_clicks(f"s{i}", 0, i)
    ]
    before_df = arrive(
        queries.stream_task_reports,
        *other_clicks,
        *make_session_clicks("leader", 0, 0, 0, 99, 99),
    )
    assert rows_of(
        before_df.filter("session_id IN ('leader', 's9')"), "category_id", "session_id"
    ) == [
        (0, "leader"),
        (99, "leader"),
    ]
    after_df = arrive(
        queries.stream_task_reports, action("leader", 1, "2024-01-01 9:00:01")
    )
    assert rows_of(after_df.filter("session_id IN ('leader', 's9')")) == [
        (1, 1, 0, 11, 0, 0, 10, "s9", 1),
        (1, 10, 9, 1, 0, 0, 1, "s9", 1),
    ]


def test_single_input_file_is_split_into_micro_batches(arrive, folder):
    assert rows_of(
        arrive(queries.stream_session_summary, *SAMPLE_LOG), "sum(step_length)"
    ) == [(len(SAMPLE_LOG),)]
    assert len(list(Path(folder.path).rglob("commits/[0-9]*"))) == 3


def test_rejects_restart_with_different_tasks(spark, arrive, tea_shop, folder):
    arrive(queries.stream_task_cohorts, SAMPLE_LOG[0])
    with pytest.raises(TaskError, match="belongs to other tasks"):
        queries.stream_task_cohorts(spark, tea_shop, folder.path)


@pytest.mark.parametrize(
    "query", [queries.stream_session_stats, queries.stream_task_cohorts]
)
def test_small_batch_avoids_full_table_scan(arrive, monkeypatch, settings, query):
    settings("spark.sql.adaptive.enabled", "false")
    arrive(query, *(action(f"old{i}", 2, "2024-01-01 9:00:00") for i in range(3000)))
    arrive(query, action("recent", 2, "2024-01-02 9:00:00"))
    original_read = VersionedTable.read
    rows_scanned = []

    def read_with_scan_metrics(table, keys=None):
        df = original_read(table, keys)
        if keys is not None and "session_id" in keys.columns:
            df.collect()
            table_scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
            rows_scanned.append(table_scan.metrics().apply("numOutputRows").value())
        return df

    monkeypatch.setattr(VersionedTable, "read", read_with_scan_metrics)
    arrive(
        query,
        action("recent", 2, "2024-01-02 9:00:01"),
        action("new", 2, "2024-01-02 9:00:01"),
    )
    assert rows_scanned == [1]


def test_non_string_json_values_in_string_fields_are_preserved_verbatim(spark):
    values = [
        "1.50",
        "1e2",
        "12345678.90",
        "1e400",
        "-0",
        "12",
        "true",
        '[1.0, {"a" :"\\u00e9]"}]',
    ]
    payloads = [
        f'{{"user_id": 7, "search_keyword": {value}, "session_id": "a\\"\\n"}}'
        for value in values
    ]
    payloads += ['{"user_id": 7.0}', '{"search_keyword": 1.5.0}']
    messages = [
        (message_id, None, payload) for message_id, payload in enumerate(payloads)
    ]
    decoded_df = feed.decode(
        spark.createDataFrame(
            messages, schemas.to_ddl(schemas.INPUT_TABLES[schemas.FEED])
        )
    )
    valid_rows = rows_of(
        decoded_df.filter("reason IS NULL"),
        "message_id",
        "search_keyword",
        "user_id",
        "session_id",
    )
    assert valid_rows == [
        (message_id, value, 7, 'a"\n') for message_id, value in enumerate(values)
    ]
