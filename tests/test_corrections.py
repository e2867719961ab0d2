"""Tests for backfills: stale result detection, the corrected log and task reruns."""

from datetime import datetime

import pytest

from footfall.plans import corrections, queries
from footfall.sources import results, schemas
from footfall.sources.folders import Folder
from footfall.sources.results import ResultStore
from footfall.sources.shop import Shop, table_folder
from footfall.sources.versioned import CommitLog
from tests.comparing import connect, list_parquet_files, rows_of, fetch_sql_rows
from tests.shops import (
    SAMPLE_DATE_RANGE,
    SAMPLE_LOG,
    SAMPLE_USERS,
    action,
    task,
    write_dataset,
)
from tests.stopping import stop_at

MONDAY = datetime(2019, 3, 4)
TUESDAY = datetime(2019, 3, 5)


@pytest.fixture
def recovering_shop(tmp_path):
    """Write a dataset where backfill records 2 and 3 load as task 1's Tuesday run starts; task 2 is unaffected."""
    backfill_rows = [
        action(
            "s3",
            3,
            "2019-02-27 10:31:00",
            click_category_id=12,
            record_id=1,
            loaded_at=MONDAY,
        ),
        action(
            "s3",
            3,
            "2019-02-27 10:31:00",
            click_category_id=12,
            record_id=2,
            loaded_at=TUESDAY,
        ),
        action(
            "s5",
            1,
            "2019-02-27 12:00:00",
            click_category_id=8,
            record_id=3,
            loaded_at=TUESDAY,
        ),
    ]
    runs = [
        {"run_id": 7, "task_id": 1, "started_at": MONDAY, "outcome": "done"},
        {"run_id": 5, "task_id": 1, "started_at": TUESDAY, "outcome": "done"},
        {
            "run_id": 9,
            "task_id": 1,
            "started_at": datetime(2019, 3, 6),
            "outcome": "failed",
        },
        {"run_id": 8, "task_id": 2, "started_at": MONDAY, "outcome": "done"},
    ]
    tasks = [task(1, **SAMPLE_DATE_RANGE), task(2, startDate="2019-02-28")]
    return write_dataset(
        tmp_path / "shop",
        SAMPLE_LOG,
        SAMPLE_USERS,
        tasks,
        backfill=backfill_rows * 2,
        runs=runs,
    )


def test_only_stale_tasks_are_listed_and_rerun(
    spark, recovering_shop, tea_shop, folder
):
    assert rows_of(
        queries.task_result_staleness(spark, recovering_shop, folder.path)
    ) == [(1, 5, TUESDAY, TUESDAY, 11, 2, 1, 1)]
    rerun_df = corrections.rerun_stale_tasks(
        Shop.in_folder(spark, recovering_shop), ResultStore(folder)
    )
    assert (
        rows_of(rerun_df, "task_id")
        == rows_of(ResultStore(folder).read(results.STATS), "task_id")
        == [(1,)]
    )
    assert queries.task_result_staleness(spark, tea_shop, folder.path).count() == 0


def test_backfill_reports_changes_and_preserves_other_tasks(
    spark, recovering_shop, folder
):
    queries.run_task(spark, recovering_shop, 2, folder.path)
    other_task_files = list_parquet_files(folder)
    assert rows_of(queries.apply_backfill(spark, recovering_shop, folder.path)) == [
        (1, 1, 1, 3, 1, 0, 2, 3, 1, 0, 3, 4, 3, 14),
        (1, 2, 3, 0, 2, 1, 4, 0, 2, 1, 3, 4, 3, 14),
        (1, 8, None, None, None, None, 3, 1, 0, 0, 3, 4, 3, 14),
        (1, 12, 2, 2, 0, 0, 1, 4, 0, 0, 3, 4, 3, 14),
    ]
    assert other_task_files < list_parquet_files(folder)


def test_backfilled_rankings_match_full_recompute(
    spark, unruly_shop, folder, tmp_path, without_broadcast
):
    def fetch_records(sql):
        with connect(unruly_shop) as connection:
            return connection.sql(sql).to_arrow_table().to_pylist()

    backfill_rows = fetch_records("SELECT DISTINCT * FROM action_backfill")
    log = fetch_records("FROM user_visit_action") + backfill_rows
    full_dir = write_dataset(
        tmp_path / "whole",
        log,
        fetch_records("FROM user_info"),
        fetch_records("FROM analysis_task"),
    )
    report_df = queries.apply_backfill(spark, unruly_shop, folder.path).cache()
    count_sql = "SELECT task_id, count(*) FROM range_rows GROUP BY 1"
    affected_ids = tuple(
        task_id
        for task_id, _ in set(fetch_sql_rows(full_dir, count_sql))
        - set(fetch_sql_rows(unruly_shop, count_sql))
    )
    ranking_sql = f"""SELECT task_id, category_id, category_rank, click_count, order_count, pay_count FROM cohort_ranking
                  WHERE category_rank <= 10 AND task_id IN {affected_ids} ORDER BY ALL"""
    for version, data_dir in {"old": unruly_shop, "new": full_dir}.items():
        metric_columns = (
            f"{version}_{name}" for name in ("rank", "clicks", "orders", "payments")
        )
        actual = rows_of(
            report_df.filter(f"{version}_rank > 0"),
            "task_id",
            "category_id",
            *metric_columns,
        )
        assert actual == fetch_sql_rows(data_dir, ranking_sql)
    assert report_df.first().log_rows == len(log)


@pytest.mark.parametrize("owner, step", [(CommitLog, "record"), (Folder, "hand_over")])
def test_interrupted_or_repeated_load_applies_rows_exactly_once(
    spark, recovering_shop, folder, owner, step
):
    inputs = Shop.in_folder(spark, recovering_shop)
    log = corrections.CorrectedLog(folder, inputs.log)
    initial_files = list_parquet_files(table_folder(folder, schemas.LOG))
    with stop_at(owner, step, call=2):
        log.catch_up(inputs.backfill)
    corrected_df = corrections.CorrectedLog(folder, inputs.log).catch_up(
        inputs.backfill, loads=1
    )
    assert rows_of(corrected_df) == rows_of(
        inputs.log.union(inputs.backfill.select(inputs.log.columns))
    )
    assert {
        path.parent.name
        for path in list_parquet_files(table_folder(folder, schemas.LOG))
        ^ initial_files
    } == {"date=2019-02-27"}


def test_backfill_refuses_to_overwrite_input_log(spark, recovering_shop):
    with pytest.raises(FileExistsError):
        queries.apply_backfill(spark, recovering_shop, recovering_shop)
