"""Tests for stored task results after reruns, interruptions and task failures."""

from urllib.parse import urlparse

import pytest
from pyspark import TaskContext

from footfall.operators.tasks import TaskError
from footfall.plans import queries, runs
from footfall.sources import results, schemas
from footfall.sources.folders import Folder, shared_root
from footfall.sources.results import ResultStore
from footfall.sources.shop import Shop, read_table
from tests.comparing import assert_matches_sql, list_parquet_files, rows_of
from tests.shops import SAMPLE_LOG, SAMPLE_USERS, task, write_dataset
from tests.stopping import stop_at


def read_result_tables(store, condition="true"):
    return {
        table.name: rows_of(store.read(table).filter(condition))
        for table in results.RESULT_TABLES
    }


@pytest.mark.parametrize(
    "task_id, message",
    [(3, "Task 3 cannot run: startDate"), (99, "There is no task 99")],
)
def test_invalid_or_unknown_task_writes_nothing(
    spark, tea_shop, folder, task_id, message
):
    with pytest.raises(TaskError, match=message):
        queries.run_task(spark, tea_shop, task_id, folder.path)
    assert not folder.exists()


def test_rerun_overwrites_only_its_own_rows_even_with_empty_result(
    spark, tea_shop, folder, tmp_path
):
    store = ResultStore(folder)
    queries.run_task_queue(spark, tea_shop, folder.path)
    initial_results = read_result_tables(store)
    other_task_results = read_result_tables(store, "task_id = 1")
    assert all(
        len(initial_results[name]) > len(rows) > 0
        for name, rows in other_task_results.items()
    )

    queries.run_task(spark, tea_shop, 2, folder.path)
    assert read_result_tables(store) == initial_results

    empty_cohort_dir = write_dataset(
        tmp_path / "changed",
        SAMPLE_LOG,
        SAMPLE_USERS,
        [task(2, startDate="2030-01-01")],
    )
    assert queries.run_task(spark, empty_cohort_dir, 2, folder.path).count() == 0
    other_task_results[results.STATS.name].append((2, 0, *[None] * 15))
    assert read_result_tables(store) == other_task_results


def test_detail_reports_do_not_overwrite_each_other(spark, tea_shop, folder):
    sampled_rows = rows_of(
        queries.sampled_session_details(spark, tea_shop, output_dir=folder.path)
    )
    top_rows = rows_of(queries.top_session_details(spark, tea_shop, folder.path))
    assert (
        rows_of(
            queries.sampled_session_details(spark, tea_shop, output_dir=folder.path)
        )
        == sampled_rows
    )
    assert ResultStore(folder).read(results.DETAILS).count() == len(sampled_rows) + len(
        top_rows
    )


def test_write_errors_are_raised(spark, tea_shop, tmp_path):
    (tmp_path / "file").write_text("in the way")
    with pytest.raises(Exception, match="(?i)mkdirs|not a directory"):
        runs.run_one(
            Shop.in_folder(spark, tea_shop),
            1,
            ResultStore(Folder(spark, str(tmp_path / "file"))),
        )


def test_spark_task_retries_do_not_change_results(spark, small_shop, folder):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost, for the test")

    def read_flaky_table(table):
        df = read_table(spark, small_shop, table)
        return (
            df.mapInArrow(fail_on_first_attempt, df.schema)
            if table == schemas.LOG
            else df
        )

    assert assert_matches_sql(
        queries.run_task,
        runs.run_one(Shop(read_flaky_table), 2, ResultStore(folder)),
        small_shop,
    )


def test_resumed_queue_matches_uninterrupted_run(spark, tea_shop, folder):
    inputs = Shop.in_folder(spark, tea_shop)
    store = ResultStore(folder)
    with stop_at(ResultStore, "replace", call=len(results.ALL_PARTS) + 3):
        runs.run_queue(inputs, store, batch_size=1)
    journal = rows_of(
        runs.read_journal(store), "task_id", "outcome", "split(reason, ':')[0]"
    )
    assert journal == [(1, "done", None), (3, "rejected", "bad_date")]
    completed_task_files = {
        path for path in list_parquet_files(folder) if "task_id=1" in path.parts
    }

    assert_matches_sql(queries.run_task_queue, runs.run_queue(inputs, store), tea_shop)
    assert len(completed_task_files) >= len(
        results.ALL_PARTS
    ) and completed_task_files <= list_parquet_files(folder)
    assert runs.read_journal(store).count() == 3


def test_task_scans_log_three_times_and_cleans_up_staging_files(
    spark, unruly_shop, folder, without_broadcast
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    inputs = Shop.in_folder(spark, unruly_shop)
    staging_dir = urlparse(shared_root(spark)).path
    staged_before = list_parquet_files(staging_dir)
    overview_df = runs.run_one(
        inputs.with_log(inputs.log.mapInArrow(count_rows, inputs.log.schema)),
        2,
        ResultStore(folder),
    )
    assert assert_matches_sql(queries.run_task, overview_df, unruly_shop)
    assert rows_read.value == 3 * inputs.log.count()
    assert list_parquet_files(staging_dir) <= staged_before
