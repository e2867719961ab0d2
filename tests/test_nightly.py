"""Tests for the nightly refresh pipeline: parity with reference SQL and recovery from interruptions."""

import json
from datetime import datetime

import pytest

from footfall.crosscheck import get_reference_sql, prepend_ctes
from footfall.plans import nightly, runs
from footfall.plans.nightly import PublishedSnapshot, NightlyRefresh, RefreshError
from footfall.plans.queries import nightly_refresh
from footfall.sources import schemas
from footfall.sources.shop import Shop, table_path
from footfall.streaming.queries import stream_ingest_feed
from footfall.upkeep import accounts, quality
from footfall.upkeep.queries import user_info_upsert
from tests.comparing import connect, list_parquet_files, rows_of, fetch_sql_rows
from tests.shops import (
    SAMPLE_DATE_RANGE,
    SAMPLE_LOG,
    SAMPLE_USERS,
    action,
    task,
    write_rows,
    write_dataset,
)
from tests.stopping import stop_at

ACTION_COLUMNS_SQL = ", ".join(schemas.ACTION_COLUMNS)
REFRESHED_LOG_SQL = f"""
    WITH arrived AS (SELECT * FROM user_visit_action UNION ALL SELECT load_date, {ACTION_COLUMNS_SQL} FROM landed WHERE accepted),
    owned AS (SELECT *, coalesce(user_id, min(user_id) FILTER (session_id <> '') OVER (PARTITION BY session_id)) AS who
              FROM (SELECT min(date) AS date, {ACTION_COLUMNS_SQL} FROM arrived GROUP BY ALL))
    SELECT * EXCLUDE (who) FROM owned
    WHERE (who IN (SELECT user_id FROM last_changes WHERE change_type = 'delete')) IS NOT TRUE"""
OVERVIEW_SQL = """
    SELECT task_id, coalesce(category_rank, 0), category_id, coalesce(top.click_count, 0), coalesce(order_count, 0),
           coalesce(pay_count, 0), coalesce(sum(best_sessions.click_count), 0), session_count
    FROM result_sizes LEFT JOIN (SELECT * FROM cohort_ranking WHERE category_rank <= 10) top USING (task_id)
    LEFT JOIN best_sessions USING (task_id, category_id) GROUP BY ALL ORDER BY 1, 2"""


def make_message(message_id, payload):
    return {
        "message_id": message_id,
        "received_at": datetime(2019, 2, 27, 23),
        "payload": json.dumps(payload),
    }


CLICK_MESSAGE = make_message(
    1, action("s5", 1, "2019-02-27 22:00:00", click_category_id=12)
)


@pytest.fixture
def tea_night(tmp_path):
    """Dataset with a new click delivered twice, a duplicate log row, a malformed message and a delete for user 3."""
    feed = [
        CLICK_MESSAGE,
        CLICK_MESSAGE,
        make_message(2, SAMPLE_LOG[2]),
        make_message(3, "no object"),
    ]
    delete_event = {
        "change_id": 1,
        "changed_at": datetime(2019, 2, 28),
        "change_type": "delete",
        "user_id": 3,
    }
    tasks = [
        task(1, **SAMPLE_DATE_RANGE),
        task(2, startDate="2020-01-01"),
        task(3, startDate="soon"),
    ]
    return write_dataset(
        tmp_path / "data", SAMPLE_LOG, SAMPLE_USERS, tasks, feed, [delete_event]
    )


def test_published_tables_match_reference_sql(
    spark, unruly_shop, tmp_path, folder, without_broadcast
):
    input_files = list_parquet_files(unruly_shop)
    expected_dir = tmp_path / "expected"
    expected_dir.mkdir()
    connection = connect(unruly_shop)
    connection.execute(
        f"CREATE TABLE landed AS {get_reference_sql(stream_ingest_feed)}"
    )
    sql_by_table = {
        schemas.LOG: prepend_ctes(REFRESHED_LOG_SQL),
        schemas.USERS: get_reference_sql(user_info_upsert),
    }
    for table, statement in (
        sql_by_table | {schemas.TASKS: "FROM analysis_task"}
    ).items():
        connection.execute(f"COPY ({statement}) TO '{table_path(expected_dir, table)}'")

    overview_df = nightly_refresh(spark, unruly_shop, folder.path)
    snapshot = PublishedSnapshot(folder)
    assert rows_of(overview_df.drop(*nightly.REFRESH_METRICS)) == fetch_sql_rows(
        expected_dir, OVERVIEW_SQL
    )
    assert rows_of(runs.get_result_sizes(snapshot.results)) == sorted(
        fetch_sql_rows(expected_dir, "SELECT * FROM result_sizes")
    )
    assert rows_of(snapshot.log) == rows_of(
        Shop.in_folder(spark, str(expected_dir)).log
    )
    assert rows_of(snapshot.users) == rows_of(
        Shop.in_folder(spark, str(expected_dir)).users
    )
    assert all(snapshot.figures[name] > 0 for name in nightly.REFRESH_METRICS)
    assert list_parquet_files(unruly_shop) == input_files
    assert not any(
        file.parent.name.startswith(("landed", "distinct"))
        for file in list_parquet_files(folder)
    )


def test_refresh_resumes_after_interruptions_and_publishes_once(
    spark, tea_night, folder
):
    with stop_at(accounts, "erase", call=1):
        nightly_refresh(spark, tea_night, folder.path)
    completed_files = list_parquet_files(folder)
    with stop_at(runs, "store_results", call=1):
        nightly_refresh(spark, tea_night, folder.path)
    new_tables = {
        file.parent.stem
        for file in list_parquet_files(folder) - completed_files
        if file.is_file()
    }
    assert new_tables == {schemas.LOG, schemas.USERS, "task_journal"}
    with pytest.raises(FileNotFoundError):
        PublishedSnapshot(folder)

    metrics = (2, 1, 1, 11, 2)
    expected = [
        (1, 1, 1, 3, 1, 0, 3, 3),
        (1, 2, 12, 2, 0, 0, 2, 3),
        (1, 3, 2, 0, 2, 1, 0, 3),
        (2, 0, None, *[0] * 5),
    ]
    assert rows_of(nightly_refresh(spark, tea_night, folder.path)) == [
        row + metrics for row in expected
    ]
    published_files = list_parquet_files(folder)
    assert rows_of(nightly_refresh(spark, tea_night, folder.path)) == [
        row + metrics for row in expected
    ]
    assert list_parquet_files(folder) == published_files
    assert rows_of(
        PublishedSnapshot(folder).rejected_messages, "message_id", "reason"
    ) == [(3, "payload is not one JSON object")]
    assert rows_of(
        PublishedSnapshot(folder).rejected_tasks(), "task_id", "left(reason, 8)"
    ) == [(3, "bad_date")]


def test_readers_have_snapshot_isolation(tea_night, folder):
    def get_counts(snapshot):
        return snapshot.log.count(), rows_of(snapshot.overview(), "max(session_count)")

    first_snapshot = NightlyRefresh(tea_night, folder).run()
    next_feed = [CLICK_MESSAGE, make_message(9, action("s6", 2, "2019-02-27 22:30:00"))]
    write_rows(table_path(tea_night, schemas.FEED), schemas.FEED, next_feed)
    with stop_at(NightlyRefresh, "_verify", call=1):
        NightlyRefresh(tea_night, folder).run()
    assert get_counts(PublishedSnapshot(folder)) == (11, [(3,)])
    assert get_counts(NightlyRefresh(tea_night, folder).run()) == (12, [(4,)])
    assert get_counts(first_snapshot) == (11, [(3,)])


def test_refresh_with_data_loss_is_not_published(tea_night, folder, monkeypatch):
    original_deduplicate = quality.without_copies

    def lossy_deduplicate(log_df, **kwargs):
        return original_deduplicate(log_df, **kwargs).filter("session_id <> 's4'")

    monkeypatch.setattr(quality, "without_copies", lossy_deduplicate)
    with pytest.raises(RefreshError, match="10 log rows instead of 11"):
        NightlyRefresh(tea_night, folder).run()
    with pytest.raises(FileNotFoundError):
        PublishedSnapshot(folder)


def test_refresh_handles_empty_input(spark, tmp_path):
    data_dir = write_dataset(tmp_path / "data", tasks=[task(1, **SAMPLE_DATE_RANGE)])
    assert rows_of(nightly_refresh(spark, data_dir)) == [(1, 0, None, *[0] * 10)]
