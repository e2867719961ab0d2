"""Tests that the cost of an incremental load or micro-batch scales with its input, not with the stored data."""

import os
from pathlib import Path

import pytest

from footfall.operators.tasks import iter_task_batches
from footfall.sources import lookups, schemas, versioned
from footfall.sources.listing import fingerprint, compute_stats_by_date
from footfall.sources.lookups import LookupTable, look_up
from footfall.sources.shop import Shop, table_path
from footfall.sources.versioned import VersionedTable
from footfall.streaming import cohorts
from footfall.streaming.inputs import stream_table
from footfall.streaming.reports import StreamingReports
from footfall.upkeep import loads, queries
from tests.comparing import assert_matches_sql, rows_of, count_scanned_rows
from tests.shops import action, task, write_rows, write_dataset


@pytest.fixture
def small_files(monkeypatch):
    monkeypatch.setattr(lookups, "ROWS_PER_SLOT", 200)
    monkeypatch.setattr(versioned, "ROWS_PER_INDEXED_FILE", 100)


@pytest.fixture
def static_plans(settings):
    settings("spark.sql.adaptive.enabled", "false")


def test_lookup_scans_only_matching_buckets_for_any_table_size(
    spark, folder, small_files, static_plans
):
    sizes = (0, 150, 700, 6000)
    for size in sizes:
        LookupTable.write(
            spark.range(size).selectExpr("id", f"{size} AS size"),
            ["id"],
            folder / str(size),
        )
    tables = [LookupTable(folder / str(size)) for size in sizes]
    assert [table.slots for table in tables] == [1, 1, 4, 32]

    matched_df = look_up(
        tables, spark.createDataFrame([(7,), (7,), (699,), (-1,), (None,)], "id bigint")
    )
    assert rows_of(matched_df) == [
        (7, 150),
        (7, 700),
        (7, 6000),
        (699, 700),
        (699, 6000),
    ]
    assert count_scanned_rows(look_up(tables[-1:], spark.range(2))) < 6000 / 10
    assert look_up(tables, spark.range(0)).count() == 0


def test_indexed_table_returns_latest_rows_after_compaction(spark, folder, small_files):
    def open_table():
        return VersionedTable(
            folder,
            {"id": "bigint", "used": "int"},
            ["id"],
            fan_in=3,
            clustered_by="used",
        )

    for step in range(5):
        open_table().upsert(
            spark.range(0, 900, step + 1).selectExpr("id", f"{step} AS used"),
            progress=step,
        )
    open_table().upsert(open_table().read().limit(0), progress=5)
    keys_df = spark.createDataFrame([(1,), (6,), (8,), (10,), (900,)], "id int")
    assert rows_of(open_table().read(keys_df)) == [(1, 0), (6, 2), (8, 3), (10, 4)]
    assert rows_of(open_table().history("int")) == [(step,) for step in range(6)]


def test_incremental_load_reads_only_files_of_updated_sessions(
    spark, tmp_path, folder, small_files, static_plans, monkeypatch
):
    old_actions = [
        action(f"s{n}", n, f"2024-01-{1 + n // 200:02d} 9:{n % 60:02d}:00")
        for n in range(4000)
    ]
    new_actions = [
        action(f"s{n}", n, "2024-01-21 9:00:00") for n in (5, *range(3950, 4500))
    ]
    data_dir = write_dataset(tmp_path / "data", old_actions + new_actions)
    log_df = Shop.in_folder(spark, data_dir).log
    table = loads.SessionTable(folder)
    table.catch_up(log_df.filter("date < '2024-01-21'"), loads=2)
    original_read = VersionedTable.read
    scanned_counts = []

    def spy_read(self, keys=None):
        if keys is not None:
            scanned_counts.append(count_scanned_rows(original_read(self, keys)))
        return original_read(self, keys)

    monkeypatch.setattr(VersionedTable, "read", spy_read)
    assert (
        assert_matches_sql(
            queries.session_table_merge, table.catch_up(log_df), data_dir
        )
        == 4500
    )
    assert len(scanned_counts) == 1 and 51 <= scanned_counts[0] <= 4000 / 10


def test_loads_all_dates_in_batches(spark, tmp_path, folder, monkeypatch):
    monkeypatch.setattr(loads, "DATES_PER_LOAD", 10)
    dates = [None, "", *(f"damaged {i}" for i in range(33))]
    data_dir = write_dataset(
        tmp_path / "data",
        [action("s", 1, "2024-01-01 9:00:00") | {"date": date} for date in dates],
    )
    assert rows_of(
        queries.session_table_merge(spark, data_dir, folder.path), "step_length"
    ) == [(35,)]
    assert len(list(Path(folder.path, "_ledger").glob("*.json"))) == 4


def test_file_stats_are_cached_until_file_changes(spark, tmp_path, folder):
    log_dir = Path(table_path(tmp_path, schemas.LOG))

    def write_file(name, num_rows, day, mtime):
        write_rows(
            log_dir / name,
            schemas.LOG,
            [action("s", 1, f"2024-01-0{day} 9:00:00")] * num_rows,
        )
        os.utime(log_dir / name, (mtime, mtime))

    def get_counts_and_fingerprint():
        counts = rows_of(compute_stats_by_date(str(tmp_path), folder), "date", "rows")
        return counts, fingerprint(spark, str(tmp_path), [schemas.LOG])

    write_file("first one.parquet", 2, day=1, mtime=1000)
    write_file("empty.parquet", 0, day=1, mtime=1000)
    counts, initial_fingerprint = get_counts_and_fingerprint()
    assert counts == [("2024-01-01", 2)]

    # Corrupt the file but preserve its size and mtime, so any attempt to reread it would fail.
    (log_dir / "first one.parquet").write_bytes(
        b"x" * (log_dir / "first one.parquet").stat().st_size
    )
    os.utime(log_dir / "first one.parquet", (1000, 1000))
    assert get_counts_and_fingerprint() == (counts, initial_fingerprint)
    write_file("second.parquet", 3, day=2, mtime=2000)
    assert get_counts_and_fingerprint()[0] == [("2024-01-01", 2), ("2024-01-02", 3)]

    write_file("first one.parquet", 4, day=2, mtime=3000)
    counts, final_fingerprint = get_counts_and_fingerprint()
    assert counts == [("2024-01-02", 7)] and final_fingerprint != initial_fingerprint


@pytest.mark.parametrize("kind", [cohorts.LiveCohorts, StreamingReports])
def test_small_batch_scans_few_user_rows(
    spark, tmp_path, folder, small_files, static_plans, monkeypatch, kind
):
    users = [{"user_id": user_id, "sex": "female"} for user_id in range(6000)]
    log = [action("s", 77, "2024-01-01 9:00:00", click_category_id=4)]
    data_dir = write_dataset(
        tmp_path / "data", log, users, [task(1, startDate="2024-01-01", sex="female")]
    )
    inputs = Shop.in_folder(spark, data_dir)
    scanned_counts = []

    def spy_look_up(tables, keys):
        scanned_counts.append(count_scanned_rows(look_up(tables, keys)))
        return look_up(tables, keys)

    monkeypatch.setattr(cohorts, "look_up", spy_look_up)
    (tasks,) = iter_task_batches(inputs.tasks)
    kind(folder, tasks, inputs.users)
    # After a restart, the source user table is no longer needed.
    result = kind(folder, tasks, inputs.users.limit(0)).catch_up(
        stream_table(data_dir, schemas.LOG, folder / "_input")
    )
    assert rows_of(
        result, "session_count" if kind is cohorts.LiveCohorts else "session_clicks"
    ) == [(1,)]
    assert scanned_counts and max(scanned_counts) < 6000 / 20
