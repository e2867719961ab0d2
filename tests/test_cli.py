"""Tests for the command-line interface."""

import pytest

from footfall import cli
from footfall.registry import all_queries
from footfall.sources.schemas import TASKS
from footfall.sources.shop import table_path
from tests.comparing import rows_of
from tests.shops import SAMPLE_LOG, write_dataset


def test_task_runs_by_id_against_catalog_tables(spark, tea_shop, folder, capsys):
    db_args = ["--database", "commanded", "--output-dir"]
    assert (
        cli.main(
            [
                "query",
                "load_catalog_tables",
                "--data",
                tea_shop,
                *db_args,
                (folder / "tables").path,
            ]
        )
        == 0
    )
    assert (
        cli.main(
            [
                "task",
                "1",
                "--tasks-file",
                table_path(tea_shop, TASKS),
                *db_args,
                folder.path,
            ]
        )
        == 0
    )
    assert "top_session_clicks" in capsys.readouterr().out
    assert rows_of(
        spark.read.parquet((folder / "top10_category").path), "category_id"
    ) == [(1,), (2,), (12,)]


def test_unknown_task_exits_with_error(spark, tea_shop, folder, capsys):
    assert (
        cli.main(["task", "99", "--data", tea_shop, "--output-dir", folder.path]) == 1
    )
    assert "There is no task 99" in capsys.readouterr().err


def test_cli_options_are_passed_to_query(spark, tea_shop, folder):
    args = [
        "query",
        "full_size_session_sample",
        "--data",
        tea_shop,
        "--sample-size",
        "2",
        "--save",
        folder.path,
    ]
    assert cli.main(args) == 0
    assert spark.read.parquet(folder.path).count() == 2


def test_merge_deletes_rows_only_with_allow_losses_flag(
    spark, tea_shop, tmp_path, folder, capsys
):
    args = ["query", "session_table_merge", "--output-dir", folder.path, "--data"]
    save_path = str(tmp_path / "saved")
    truncated_dir = write_dataset(tmp_path / "shorter", SAMPLE_LOG[:-1])
    assert [cli.main([*args, tea_shop]), cli.main([*args, truncated_dir])] == [0, 1]
    assert "2019-02-27 have left the log" in capsys.readouterr().err
    assert cli.main([*args, truncated_dir, "--allow-losses", "--save", save_path]) == 0
    assert rows_of(spark.read.parquet(save_path), "session_id") == [
        ("s1",),
        ("s2",),
        ("s3",),
    ]


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    assert set(all_queries()) <= set(capsys.readouterr().out.split())
