"""Tests for catalog tables, versioned tables and the shared staging directory."""

from types import SimpleNamespace

import pytest

from footfall.operators.tasks import TaskBatch
from footfall.sources import catalog, schemas
from footfall.sources.folders import Folder, shared_root
from footfall.sources.shop import Shop, table_path
from footfall.sources.staging import staged
from footfall.sources.versioned import (
    CommitLog,
    VersionedTable,
    build_once,
    read_current_table,
    replace_table,
)
from tests.comparing import list_parquet_files, rows_of
from tests.stopping import stop_at


def test_reloading_date_overwrites_only_its_partition(spark, tea_shop, folder):
    source = Shop.in_folder(spark, tea_shop)
    catalog.load_warehouse(source.log, source.users, "reloaded", folder)
    second_day_df = source.log.filter("date = '2019-02-28'")
    warehouse = catalog.load_warehouse(
        second_day_df.union(second_day_df), source.users, "reloaded", folder
    )
    assert warehouse.log.dtypes == source.log.dtypes
    assert rows_of(warehouse.log) == rows_of(source.log.union(second_day_df))
    assert rows_of(warehouse.users) == rows_of(source.users)


def test_task_date_range_prunes_partitions(spark, tea_shop, folder):
    source = Shop.in_folder(spark, tea_shop)
    warehouse = catalog.load_warehouse(source.log, source.users, "pruned", folder)
    (out_of_range_file,) = list_parquet_files(folder / schemas.LOG / "date=2019-02-28")
    out_of_range_file.write_text("damaged on purpose: reading this file would fail")
    assert (
        len(TaskBatch.of_task(source.tasks, 1).in_range(warehouse.log).collect()) == 10
    )


def test_schema_mismatch_is_reported_before_writing(spark, tea_shop, folder):
    source = Shop.in_folder(spark, tea_shop)
    users_df = source.users.selectExpr(
        "* EXCEPT (age, city)", "CAST(age AS STRING) AS age", "city AS town"
    )
    with pytest.raises(
        schemas.SchemaMismatch,
        match="city is missing; town is not expected; age is string",
    ):
        catalog.load_warehouse(source.log, users_df, "mismatched", folder)
    assert not folder.exists()


def test_date_partitioned_log_preserves_date_strings(spark, tea_shop, folder):
    log_df = Shop.in_folder(spark, tea_shop).log
    log_df.write.partitionBy("date").parquet(table_path(folder.path, schemas.LOG))
    stored_df = catalog.read_with_inferred_schema(spark, folder.path, schemas.LOG)
    assert rows_of(schemas.enforce_schema(stored_df, schemas.LOG)) == rows_of(log_df)


def test_versioned_table_keeps_latest_rows_per_key(spark, folder):
    def open_table():
        return VersionedTable(
            folder, {"key": "bigint", "value": "int"}, ["key"], fan_in=2
        )

    expected = {}
    for batch_id in range(4):
        open_table().upsert(
            spark.range(batch_id, batch_id + 2).selectExpr(
                "id AS key", f"{batch_id} AS value"
            ),
            batch_id,
        )
        expected |= {batch_id: batch_id, batch_id + 1: batch_id}
        assert rows_of(open_table().read()) == sorted(expected.items())

    with stop_at(CommitLog, "record", call=1):
        open_table().upsert(spark.range(9).selectExpr("id AS key", "-1 AS value"), 4)
    assert (open_table().progress, rows_of(open_table().read())) == (
        3,
        sorted(expected.items()),
    )
    assert rows_of(open_table().read(spark.range(2).toDF("key"))) == [(0, 0), (1, 1)]


def test_versioned_table_compacts_small_parts_and_deletes_only_its_own_files(
    spark, folder
):
    def upsert_key(table, key):
        table.upsert(spark.range(key, key + 1, numPartitions=1).toDF("key"), key)

    upsert_key(VersionedTable(folder, {"key": "bigint"}, ["key"]), 0)
    previous_run_files = list_parquet_files(folder)
    table = VersionedTable(folder, {"key": "bigint"}, ["key"], fan_in=2)
    for key in range(1, 8):
        upsert_key(table, key)
    large_part_files = set(table.read().inputFiles())
    for key in range(8, 12):
        upsert_key(table, key)
    assert rows_of(table.read()) == [(key,) for key in range(12)]
    assert large_part_files < set(
        table.read().inputFiles()
    ) and previous_run_files < list_parquet_files(folder)
    assert {
        path.parent.name.partition("-")[0] for path in list_parquet_files(folder)
    } == {"v1", "v8", "v10", "v11", "v12"}


def test_replace_table_accepts_empty_dataframe(spark, folder):
    assert replace_table(spark.range(3), folder).count() == 3
    replace_table(spark.range(0), folder)
    assert (read_current_table(folder).dtypes, read_current_table(folder).count()) == (
        [("id", "bigint")],
        0,
    )


def test_commit_log_rejects_concurrent_writer(folder):
    first = CommitLog(folder)
    second = CommitLog(folder)
    first.record(writer="first")
    with pytest.raises(FileExistsError):
        second.record(writer="second")
    assert CommitLog(folder).note == {"writer": "first"}


def test_build_once_reruns_only_incomplete_builds(folder):
    attempts = []
    with pytest.raises(ZeroDivisionError):
        build_once(folder, lambda output_dir: 1 / 0)
    assert [
        build_once(folder, attempts.append),
        build_once(folder, attempts.append),
    ] == attempts * 2


def test_staged_context_cleans_up_only_its_own_files(spark):
    with staged(spark.range(3)) as outer_df:
        with staged(outer_df) as inner_df:
            files = [Folder(spark, path) for path in inner_df.inputFiles()]
            assert files and all(
                shared_root(spark).removeprefix("file:") in file.path for file in files
            )
        assert not any(file.exists() for file in files)
        assert outer_df.count() == 3


def test_shared_root_has_no_local_fallback_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        shared_root(make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(make_cluster_session({}))
