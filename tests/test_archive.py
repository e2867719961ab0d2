"""Tests for archiving old sessions from the live log and erasing accounts from both tiers."""

from datetime import date
from pathlib import Path

import pytest

from footfall import cli
from footfall.plans.queries import run_task
from footfall.sources.shop import Shop
from footfall.sources.versioned import CommitLog
from footfall.upkeep import archive, queries
from footfall.upkeep.accounts import ErasureError
from footfall.upkeep.archive import ArchivedLog, ArchiveError
from tests.comparing import assert_matches_sql, list_parquet_files, rows_of
from tests.shops import action, write_dataset
from tests.stopping import stop_at


@pytest.fixture
def log(spark, unruly_shop):
    return Shop.in_folder(spark, unruly_shop).log


def test_archives_whole_sessions_by_latest_known_date(spark, tmp_path, folder):
    old_time = "2024-03-03 23:59:59"
    recent_time = "2024-03-04 0:00:00"
    invalid_time = "some time"
    archived_rows = [
        *[action("old", 1, old_time)] * 2,
        action("old", 1, invalid_time),
        action("dated", 1, recent_time) | {"date": "2024-03-03"},
        action("timed", 1, old_time) | {"date": ""},
        action("", 1, old_time),
        action(None, 1, old_time),
    ]
    live_rows = [
        action("across", 2, old_time),
        action("across", 2, recent_time),
        action("late", 2, old_time) | {"date": "2024-03-04"},
        action("OLD", 2, invalid_time),
        action("", 2, recent_time),
        action(None, 2, invalid_time),
    ]
    log_df = Shop.in_folder(
        spark, write_dataset(tmp_path / "data", archived_rows + live_rows)
    ).log
    ArchivedLog(folder, log_df).move_sessions_before(date(2024, 3, 4))
    assert rows_of(ArchivedLog(folder).archive()) == rows_of(
        log_df.filter("user_id = 1")
    )
    assert rows_of(ArchivedLog(folder).live()) == rows_of(log_df.filter("user_id = 2"))


def test_archiving_is_incremental_idempotent_and_recovers_from_failure(
    spark, unruly_shop, log, folder
):
    ArchivedLog(folder, log).move_sessions_before(date(2024, 3, 1))
    initial_files = set(ArchivedLog(folder).archive().inputFiles())
    with stop_at(CommitLog, "record", call=1):
        queries.archive_old_sessions(spark, unruly_shop, folder.path)
    assert rows_of(ArchivedLog(folder).whole()) == rows_of(log)

    queries.archive_old_sessions(spark, unruly_shop, folder.path)
    written_files = list_parquet_files(folder)
    rerun_df = queries.archive_old_sessions(
        spark, unruly_shop, folder.path, date(2024, 3, 2)
    )
    assert_matches_sql(queries.archive_old_sessions, rerun_df, unruly_shop)
    assert list_parquet_files(folder) == written_files
    assert initial_files and initial_files < set(
        ArchivedLog(folder).archive().inputFiles()
    )
    assert rows_of(ArchivedLog(folder).whole()) == rows_of(log)


def test_new_loads_are_appended_once_and_archived_on_next_run(unruly_shop, log, folder):
    first_df, second_df = (
        log.filter(f"pmod(hash(session_id), 2) = {bucket}") for bucket in range(2)
    )
    ArchivedLog(folder, first_df).move_sessions_before(queries.DEFAULT_CUTOFF)
    for _ in range(2):
        ArchivedLog(folder).add(second_df, "second")
    ArchivedLog(folder).move_sessions_before(queries.DEFAULT_CUTOFF)
    assert_matches_sql(
        queries.archive_old_sessions, ArchivedLog(folder).sizes(), unruly_shop
    )


@pytest.mark.parametrize(
    "fault, complaint",
    [
        (lambda df: df.distinct(), "in number"),
        (lambda df: df.replace("", None, "date"), "in content"),
    ],
)
def test_failed_reconciliation_leaves_live_log_unchanged(
    log, folder, monkeypatch, fault, complaint
):
    with_tier = archive._with_tier
    monkeypatch.setattr(archive, "_with_tier", lambda *args: fault(with_tier(*args)))
    with pytest.raises(ArchiveError, match=complaint):
        ArchivedLog(folder, log).move_sessions_before(queries.DEFAULT_CUTOFF)
    assert ArchivedLog(folder, log).live().count() == log.count()


def test_task_reads_both_tiers(spark, unruly_shop, log, folder):
    ArchivedLog(folder / "log", log).move_sessions_before(date(2024, 3, 11))
    path_args = [
        "--archive",
        (folder / "log").path,
        "--output-dir",
        folder.path,
        "--save",
        (folder / "overview").path,
    ]
    assert cli.main(["task", "2", "--data", unruly_shop, *path_args]) == 0
    assert (
        assert_matches_sql(
            run_task, spark.read.parquet((folder / "overview").path), unruly_shop
        )
        > 0
    )


OLD = "2024-03-01 8:00:00"
RECENT = "2024-03-09 8:00:00"


@pytest.fixture
def tiered(spark, tmp_path, folder):
    """Build an archive with two later loads. Session "late" is anonymous in the archive but has user 1 in the live log."""
    loads = {
        "first": [
            action("late", None, OLD),
            *[action("shared", user_id, OLD) for user_id in (2, 3, 3, None)],
        ],
        "second": [
            action("late", 1, RECENT),
            action("", 1, RECENT),
            action("", None, RECENT) | {"date": ""},
        ],
        "third": [action("other", 4, RECENT)],
    }
    load_dfs = {
        name: Shop.in_folder(spark, write_dataset(tmp_path / name, rows)).log
        for name, rows in loads.items()
    }
    ArchivedLog(folder, load_dfs.pop("first")).move_sessions_before(date(2024, 3, 4))
    for name, load_df in load_dfs.items():
        ArchivedLog(folder).add(load_df, name)
    return folder


def make_accounts_df(spark, *user_ids):
    return spark.sql(
        f"SELECT explode(CAST(array({', '.join(map(str, user_ids))}) AS ARRAY<BIGINT>)) AS user_id"
    )


def test_erasure_rewrites_only_affected_files(spark, tiered):
    def get_active_files():
        return {Path(path).name for path in ArchivedLog(tiered).whole().inputFiles()}

    initial_files = get_active_files()
    ArchivedLog(tiered).erase(make_accounts_df(spark, 1, 3, 3, 99, "NULL"))
    assert rows_of(ArchivedLog(tiered).archive(), "session_id", "user_id") == [
        ("shared", None),
        ("shared", 2),
    ]
    assert rows_of(ArchivedLog(tiered).live(), "date", "user_id") == [
        ("", None),
        ("2024-03-09", 4),
    ]
    assert len(initial_files) == 3 and len(initial_files & get_active_files()) == 1
    assert {
        Path(file.path).name
        for file in ArchivedLog(tiered).superseded_files().collect()
    } == initial_files - get_active_files()

    written_files = list_parquet_files(tiered)
    ArchivedLog(tiered).erase(make_accounts_df(spark, 1, 3))
    assert list_parquet_files(tiered) == written_files

    ArchivedLog(tiered).erase(make_accounts_df(spark, 1, 2))
    assert ArchivedLog(tiered).archive().isEmpty()
    assert rows_of(ArchivedLog(tiered).erased()) == [(1, 2, 1), (2, 0, 2), (3, 0, 2)]


def test_erasure_replaces_individual_files_within_a_directory(spark, tmp_path, folder):
    log_df = Shop.in_folder(
        spark,
        write_dataset(tmp_path / "data", [action(f"s{n}", n, OLD) for n in range(3)]),
    ).log
    ArchivedLog(folder, log_df.repartitionByRange(3, "user_id")).erase(
        make_accounts_df(spark, 0)
    )
    ArchivedLog(folder).erase(make_accounts_df(spark, 2))
    assert rows_of(ArchivedLog(folder).whole()) == rows_of(log_df.filter("user_id = 1"))
    assert ArchivedLog(folder).superseded_files().count() == 2


def test_erasure_is_atomic_on_commit_or_validation_failure(spark, tiered, monkeypatch):
    initial_rows = rows_of(ArchivedLog(tiered).whole())
    create_log = archive.create_exact_log
    with stop_at(CommitLog, "record", call=1):
        ArchivedLog(tiered).erase(make_accounts_df(spark, 4))
    monkeypatch.setattr(
        archive,
        "create_exact_log",
        lambda df, location: create_log(df.distinct(), location),
    )
    with pytest.raises(ErasureError):
        ArchivedLog(tiered).erase(make_accounts_df(spark, 2))
    assert (
        rows_of(ArchivedLog(tiered).whole()) == initial_rows
        and ArchivedLog(tiered).erased().isEmpty()
    )


def test_empty_log_has_empty_tiers(spark, tmp_path, folder):
    assert (
        queries.archive_old_sessions(
            spark, write_dataset(tmp_path / "data"), folder.path
        ).count()
        == 0
    )
    assert (
        queries.apply_retention(spark, str(tmp_path / "data"), folder.path).count() == 0
    )
    with pytest.raises(FileNotFoundError):
        ArchivedLog(folder / "elsewhere")
