"""Incremental tables match a full rebuild after corrections, erasures and rolled-back loads."""

import pytest

from footfall.sources import versioned
from footfall.sources.listing import count_and_checksum_aggs
from footfall.sources.shop import Shop
from footfall.sources.versioned import CommitLog, VersionedTable
from footfall.upkeep import loads, queries
from tests.comparing import (
    assert_matches_sql,
    list_parquet_files,
    rows_of,
    count_scanned_rows,
)
from tests.shops import SAMPLE_LOG, action, write_dataset
from tests.stopping import stop_at

parametrize_incremental_tables = pytest.mark.parametrize(
    "table, query",
    [
        (loads.SessionTable, queries.session_table_merge),
        (loads.DailyCategoryTable, queries.category_daily_restatement),
    ],
)


def test_tombstone_hides_key_until_older_parts_are_compacted(spark, folder):
    def open_table():
        columns = {"id": "bigint", "used": "int"}
        return VersionedTable(
            folder,
            columns,
            ["id"],
            fan_in=2,
            clustered_by="used",
            deleted_if="used < 0",
        )

    updates = [
        [(1, 0), (2, None), (9, -1)],
        [(3, 0)],
        [(4, 0)],
        [(5, 0)],
        [(1, -1), (3, -1)],
        [(3, 7)],
        [],
        [],
    ]
    expected, tombstone_counts = {}, []
    for rows in updates:
        open_table().upsert(
            spark.createDataFrame(rows, "id bigint, used int"), progress=None
        )
        expected = {
            key: used for key, used in (expected | dict(rows)).items() if used != -1
        }
        assert (
            rows_of(open_table().read())
            == rows_of(open_table().read(spark.range(10)))
            == sorted(expected.items())
        )
        tombstone_counts.append(open_table().keys_where("used < 0").count())
    assert tombstone_counts == [0, 0, 0, 0, 2, 1, 1, 0]


def test_checksum_ignores_row_order_but_detects_moved_nulls_and_changed_duplicates(
    spark,
):
    groups = {
        "one": [(1, None), (2, 2)],
        "reversed": [(2, 2), (1, None)],
        "moved": [(None, 1), (2, 2)],
    }
    groups |= {"pair": [(3, 3)] * 2, "other pair": [(4, 4)] * 2}
    df = spark.createDataFrame(
        [(name, *row) for name in groups for row in groups[name]],
        "name string, a int, b int",
    )
    checksums = dict(
        rows_of(
            df.groupBy("name").agg(*count_and_checksum_aggs(["a", "b"])),
            "name",
            "checksum",
        )
    )
    assert (
        checksums["one"] == checksums["reversed"] and len(set(checksums.values())) == 4
    )


@parametrize_incremental_tables
def test_erasure_propagates_after_interrupted_load(
    spark, unruly_shop, folder, table, query
):
    table_dir = folder / "table"
    erased_dir = (folder / "erased").path
    before = rows_of(query(spark, unruly_shop, table_dir.path))
    queries.erase_closed_accounts(spark, unruly_shop, erased_dir)
    with pytest.raises(loads.LoadError, match="allow losses"):
        query(spark, erased_dir, table_dir.path)
    with stop_at(CommitLog, "record", call=2):
        table(table_dir, allow_losses=True).follow(erased_dir, loads=2)
    after = query(spark, erased_dir, table_dir.path, allow_losses=True)
    assert assert_matches_sql(query, after, erased_dir) and rows_of(after) != before


@parametrize_incremental_tables
def test_detects_corrections_with_unchanged_row_count(
    spark, tmp_path, tea_shop, folder, table, query
):
    table(folder).follow(tea_shop, loads=1)
    # Move the second day's only row to another session and day, and rename session s4.
    moved_row = SAMPLE_LOG[8] | {
        "session_id": "s1",
        "user_id": 0,
        "action_time": "2019-02-26 1:00:00",
    }
    corrected_dir = write_dataset(
        tmp_path / "new",
        [
            *SAMPLE_LOG[:8],
            moved_row,
            SAMPLE_LOG[9],
            SAMPLE_LOG[10] | {"session_id": "s5"},
        ],
    )
    assert assert_matches_sql(
        query, table(folder).follow(corrected_dir, loads=1), corrected_dir
    )


@parametrize_incremental_tables
def test_reordered_rows_and_unused_column_changes_do_not_trigger_reload(
    spark, tmp_path, tea_shop, folder, table, query
):
    table(folder).follow(tea_shop, loads=1)
    files_before = list_parquet_files(folder) - list_parquet_files(folder / "_files")
    rewritten_dir = write_dataset(
        tmp_path / "new", [row | {"page_id": 7} for row in reversed(SAMPLE_LOG)]
    )
    assert assert_matches_sql(query, table(folder).follow(rewritten_dir), rewritten_dir)
    table(folder).catch_up(Shop.in_folder(spark, rewritten_dir).log)
    assert (
        list_parquet_files(folder) - list_parquet_files(folder / "_files")
        == files_before
    )


@parametrize_incremental_tables
def test_withdrawn_dates_are_fully_removed_and_can_be_reloaded(
    spark, tmp_path, folder, table, query
):
    undated_rows = [
        action(session_id, 0, "2019-03-05 9:00:00", click_category_id=3)
        | {"date": None}
        for session_id in ("s1", "s9")
    ]
    full_dir = write_dataset(tmp_path / "whole", SAMPLE_LOG + undated_rows)
    first_day_dir = write_dataset(
        tmp_path / "first", [row for row in SAMPLE_LOG if row["date"] == "2019-02-27"]
    )
    table(folder).follow(full_dir, loads=1)
    table(folder).withdraw([None, "2019-02-28", "never loaded"])
    assert assert_matches_sql(query, table(folder).read(), first_day_dir)
    assert rows_of(table(folder).applied(), "date", "rows") == [("2019-02-27", 10)]
    assert assert_matches_sql(query, table(folder).follow(full_dir, loads=1), full_dir)


def test_correction_reads_sessions_of_affected_date_and_writes_only_changed_sessions(
    spark, tmp_path, folder, settings, monkeypatch
):
    settings("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr(versioned, "ROWS_PER_INDEXED_FILE", 100)
    log = [
        action(f"s{n}", n, f"2024-01-{1 + n // 200:02d} 9:{n % 60:02d}:00")
        for n in range(4000)
    ]
    table = loads.SessionTable(folder, allow_losses=True)
    files_before = set(
        table.follow(write_dataset(tmp_path / "old", log), loads=1).inputFiles()
    )
    rows_scanned = []

    def with_scan_metrics(method):
        def wrapper(versioned_table, *args):
            rows_scanned.extend(
                count_scanned_rows(method(versioned_table, arg)) for arg in args
            )
            return method(versioned_table, *args)

        return wrapper

    for name in ("read", "keys_where"):
        monkeypatch.setattr(
            VersionedTable, name, with_scan_metrics(getattr(VersionedTable, name))
        )
    corrected_dir = write_dataset(
        tmp_path / "new", [*log[:2050], log[2050] | {"user_id": -1}, *log[2052:]]
    )
    result_df = table.follow(corrected_dir)
    assert (
        assert_matches_sql(queries.session_table_merge, result_df, corrected_dir)
        == 3999
    )
    assert len(rows_scanned) == 2 and all(
        200 <= row_count <= 4000 / 10 for row_count in rows_scanned
    )
    written_df = spark.read.parquet(*(set(result_df.inputFiles()) - files_before))
    assert rows_of(written_df, "session_id", "user_id") == [
        ("s2050", -1),
        ("s2051", None),
    ]


def test_rejects_table_without_checksums(folder):
    CommitLog(folder / "_ledger").record(
        parts={}, progress=[{"date": "2024-01-01", "rows": 1}]
    )
    with pytest.raises(loads.LoadError, match="without checksums"):
        loads.SessionTable(folder)
