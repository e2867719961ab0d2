"""Tests for maintenance job output, reruns and recovery from interruptions."""

import pytest

from footfall.plans.queries import load_catalog_tables
from footfall.sources import schemas
from footfall.sources.shop import Shop, read_table, table_folder
from footfall.sources.versioned import CommitLog
from footfall.upkeep import accounts, loads, quality, queries
from tests.comparing import (
    assert_matches_sql,
    list_parquet_files,
    rows_of,
    count_scanned_rows,
    fetch_sql_rows,
)
from tests.shops import SAMPLE_USERS, action, write_rows, write_dataset
from tests.stopping import stop_at


@pytest.fixture
def shop(spark, unruly_shop):
    return Shop.in_folder(spark, unruly_shop)


def read_output_log(folder):
    return Shop.in_folder(folder.spark, folder.path).log


def test_union_of_valid_and_quarantined_rows_equals_input(spark, shop, folder):
    quality.audit(shop.log, shop.users, folder)
    quarantine_df = spark.read.parquet((folder / "quarantine").path)
    assert rows_of(
        read_output_log(folder).union(quarantine_df.select(shop.log.columns))
    ) == rows_of(shop.log)
    assert {
        reason for (reason,) in rows_of(quarantine_df, "explode_outer(reasons)")
    } == set(quality.FAULT_CONDITIONS)


def test_deduplicate_removes_duplicates_and_never_overwrites_output(shop, folder):
    quality.deduplicate(shop.log, folder)
    deduplicated_df = read_output_log(folder)
    assert (
        quality.without_copies(deduplicated_df).count()
        == deduplicated_df.count()
        < shop.log.count()
    )
    with pytest.raises(Exception, match="already exists"):
        quality.deduplicate(deduplicated_df, folder)


@pytest.mark.parametrize(
    "job",
    [
        queries.dedupe_action_log,
        queries.action_quality_audit,
        queries.erase_closed_accounts,
    ],
)
def test_output_log_matches_raw_schema(spark, tea_shop, folder, job):
    job(spark, tea_shop, folder.path)
    if not table_folder(folder, schemas.USERS).exists():
        write_rows(
            table_folder(folder, schemas.USERS).path, schemas.USERS, SAMPLE_USERS
        )
    load_summary_df = load_catalog_tables(spark, folder.path)
    assert rows_of(load_summary_df, "load_date", "action_rows") == [
        ("2019-02-27", 10),
        ("2019-02-28", 1),
    ]


@pytest.mark.parametrize(
    "job", [queries.action_quality_audit, queries.erase_closed_accounts]
)
def test_unpartitioned_log_supports_data_skipping_by_date(
    spark, tmp_path, folder, settings, job
):
    settings("spark.sql.adaptive.enabled", "false")
    daily_actions = [action("s", 1, f"2024-01-0{day} 9:00:00") for day in range(1, 8)]
    job(spark, write_dataset(tmp_path / "data", daily_actions * 30_000), folder.path)
    assert (
        30_000
        <= count_scanned_rows(
            read_output_log(folder).filter("date = '2024-01-04'").select("date")
        )
        <= 210_000 / 3
    )


def test_deduplicated_log_is_partitioned_by_date(spark, tea_shop, folder):
    queries.dedupe_action_log(spark, tea_shop, folder.path)
    (out_of_range_file,) = list_parquet_files(
        table_folder(folder, schemas.LOG) / "date=2019-02-28"
    )
    out_of_range_file.write_text("damaged on purpose: reading this file would fail")
    assert len(read_output_log(folder).filter("date <= '2019-02-27'").collect()) == 10


@pytest.mark.parametrize(
    "table, query",
    [
        (loads.SessionTable, queries.session_table_merge),
        (loads.DailyCategoryTable, queries.category_daily_restatement),
    ],
)
def test_loads_are_idempotent_resumable_and_independent_of_batching(
    shop, unruly_shop, folder, table, query
):
    table(folder).apply(shop.log, ["2024-03-10", None])
    files_before = list_parquet_files(folder)
    table(folder).apply(shop.log, ["2024-03-10", None])
    assert list_parquet_files(folder) == files_before

    with stop_at(CommitLog, "record", call=1):
        table(folder).apply(shop.log, ["2024-03-09", "2024-03-12"])
    assert rows_of(table(folder).applied(), "date") == [(None,), ("2024-03-10",)]

    pending_df = shop.log.filter("date <> '2024-03-10'")
    assert_matches_sql(query, table(folder).catch_up(pending_df, loads=2), unruly_shop)


@pytest.mark.parametrize(
    "table, query",
    [
        (loads.SessionTable, queries.session_table_merge),
        (loads.DailyCategoryTable, queries.category_daily_restatement),
    ],
)
def test_incremental_load_includes_new_dates_null_dates_and_late_rows(
    shop, unruly_shop, folder, table, query
):
    late_condition = "date <=> '2024-03-11' OR (date IS NULL OR date = '2024-03-09') AND hash(session_id, page_id) > 0"
    assert len(rows_of(shop.log.filter(late_condition).select("date").distinct())) == 3
    initial_df = shop.log.filter(f"NOT ({late_condition})")
    table(folder).catch_up(initial_df, loads=1)
    assert_matches_sql(query, table(folder).catch_up(shop.log, loads=2), unruly_shop)
    with pytest.raises(loads.LoadError, match="2024-03-09 have left the log"):
        table(folder).catch_up(initial_df)


def test_load_rewrites_only_affected_days(spark, tea_shop, folder):
    table = loads.DailyCategoryTable(folder)
    log_df = Shop.in_folder(spark, tea_shop).log
    table.apply(log_df, ["2019-02-27"])
    first_day_files = list_parquet_files(folder / "daily")
    table.apply(log_df, ["2019-02-28"])
    assert first_day_files and first_day_files < list_parquet_files(folder / "daily")


def test_user_upsert_handles_out_of_order_and_duplicate_batches(
    shop, unruly_shop, folder
):
    newer_df, older_df = (
        shop.user_changes.filter(f"changed_at {operator} TIMESTAMP_NTZ'2024-03-10'")
        for operator in (">", "<=")
    )
    for batch_df in (newer_df, older_df, older_df):
        accounts.UserTable(folder, shop.users).apply(batch_df)
    assert_matches_sql(
        queries.user_info_upsert,
        accounts.UserTable(folder, shop.users).read(),
        unruly_shop,
    )


def test_erasure_leaves_other_rows_unchanged(spark, shop, unruly_shop, folder):
    accounts.erase(shop.log, shop.users, shop.user_changes, folder)
    closed_accounts_sql = (
        "(SELECT user_id FROM last_changes WHERE change_type = 'delete')"
    )
    expected_sql = {
        schemas.USERS: f"SELECT * FROM user_info WHERE user_id NOT IN {closed_accounts_sql}",
        schemas.LOG: f"""SELECT log.* FROM user_visit_action log LEFT JOIN all_sessions USING (session_id)
                         WHERE (coalesce(log.user_id, all_sessions.user_id) IN {closed_accounts_sql}) IS NOT TRUE""",
    }
    for table, statement in expected_sql.items():
        retained_rows = rows_of(read_table(spark, folder.path, table))
        assert sorted(retained_rows, key=repr) == sorted(
            fetch_sql_rows(unruly_shop, statement), key=repr
        )


def test_verify_erasure_detects_under_and_over_deletion(spark):
    before_df = spark.range(4).toDF("user_id")
    erased_df = spark.range(1).selectExpr("id AS user_id", "1L AS erased_rows")
    accounts.verify_erasure(before_df, before_df.filter("user_id > 0"), erased_df)
    with pytest.raises(accounts.ErasureError, match="still have rows"):
        accounts.verify_erasure(before_df, before_df.filter("user_id < 3"), erased_df)
    with pytest.raises(accounts.ErasureError, match="by -1"):
        accounts.verify_erasure(before_df, before_df.filter("user_id > 1"), erased_df)


def test_erasure_distributes_skewed_user_across_partitions(
    spark, shop, folder, without_broadcast, settings
):
    settings("spark.sql.shuffle.partitions", 16)
    settings("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(30_000, numPartitions=12).selectExpr(
        "IF(id % 2 = 0, 100, 100 + id) AS user_id", "'' AS date"
    )
    accounts.erase(
        shop.log.limit(0).unionByName(skewed_df, allowMissingColumns=True),
        shop.users,
        shop.user_changes,
        folder,
    )
    rows_per_file = [
        row_count
        for _, row_count in read_output_log(folder)
        .groupBy("_metadata.file_name")
        .count()
        .collect()
    ]
    assert sum(rows_per_file) == 30_000 and max(rows_per_file) < 30_000 / 4
