"""Scalability tests: shuffle volume, broadcasts and partition sizes as the log grows."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from footfall.behaviour import history, retargeting
from footfall.operators.tasks import iter_task_batches
from footfall.plans import analysis
from footfall.plans.corrections import CorrectedLog
from footfall.plans.queries import load_catalog_tables
from footfall.sketches import lookalikes
from footfall.sources import sizing
from footfall.sources.schemas import LOG
from footfall.sources.shop import Shop, table_path
from footfall.streaming.reports import StreamingReports
from footfall.upkeep import quality
from footfall.upkeep.archive import ArchivedLog
from footfall.upkeep.queries import (
    action_quality_audit,
    archive_old_sessions,
    erase_closed_accounts,
)
from footfall.upkeep.spellings import build_spelling_map
from tests import comparing
from tests.shops import action, write_rows

FILES, ROWS = 12, 6000


@pytest.fixture
def busy_shop(tmp_path):
    """Synthetic two-day log split across many files. Each of 150 users has two sessions with identical clicks."""
    data_dir = tmp_path / "busy"
    rows_per_file = ROWS // FILES

    def make_click(index):
        session, step = divmod(index, 20)
        time = f"2024-03-0{3 + session // 150} {session % 24}:30:{step:02d}"
        fields = {
            "click_category_id": session % 150 + step % 5,
            "click_product_id": step % 5,
        }
        return action(
            f"s{session}",
            session % 150,
            time,
            search_keyword="teapot" if index else "teapto",
            **fields,
        )

    for offset in range(0, ROWS, rows_per_file):
        write_rows(
            f"{table_path(data_dir, LOG)}/{offset}.parquet",
            LOG,
            map(make_click, range(offset, offset + rows_per_file)),
        )
    other_tables = {
        "user_info": [{"user_id": user_id} for user_id in range(150)],
        "user_info_change": [
            {"change_id": 1, "changed_at": 0, "change_type": "delete", "user_id": 0}
        ],
        "analysis_task": [
            {"task_id": task_id, "task_param": '{"startDate": ["2024-03-01"]}'}
            for task_id in range(10)
        ],
    }
    for table, rows in other_tables.items():
        write_rows(table_path(data_dir, table), table, rows)
    return str(data_dir)


@pytest.fixture
def shop(spark, busy_shop):
    return Shop.in_folder(spark, busy_shop)


def test_edit_patterns_are_never_broadcast(shop):
    spellings_df = build_spelling_map(shop.log)
    assert [row.spelling for row in spellings_df.collect()] == ["teapot", "teapot"]
    plan = spellings_df._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and "head#" in line]
    assert joins and not any("Broadcast" in join for join in joins)


@pytest.fixture
def one_large_task(settings, monkeypatch):
    """Configure Spark to default to a single partition, with a target task size far below the size of the log."""
    settings("spark.sql.files.minPartitionNum", 1)
    settings("spark.sql.shuffle.partitions", 1)
    monkeypatch.setattr(sizing, "TASK_BYTES", 4096)


def measure_calls(monkeypatch, target, name, metric_fn) -> list:
    """Spy on ``target.name`` and return a list that records ``metric_fn`` of each call's first argument."""
    original, measurements = getattr(target, name), []

    def spy(df, *args, **kwargs):
        measurements.append(metric_fn(df))
        return original(df, *args, **kwargs)

    monkeypatch.setattr(target, name, spy)
    return measurements


def count_shuffled_rows(df) -> int:
    """Execute the DataFrame and return the total shuffle records written. Requires AQE to be disabled."""

    def sum_shuffle_records(node):
        records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return records + sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def test_deduplication_shuffles_full_rows_only_for_candidate_duplicates(shop, settings):
    settings("spark.sql.adaptive.enabled", "false")
    deduped_df = quality.without_copies(
        shop.log.union(shop.log.filter("session_id = 's7'"))
    )
    assert count_shuffled_rows(deduped_df) < ROWS / 20
    assert comparing.rows_of(deduped_df) == comparing.rows_of(shop.log)


def test_hash_collisions_do_not_merge_distinct_rows(shop, monkeypatch):
    monkeypatch.setattr(quality, "row_hash", lambda columns: "xxhash64(user_id % 2)")
    deduped_df = quality.without_copies(
        shop.log.union(shop.log.filter("session_id = 's7'")), counted=True
    )
    assert comparing.rows_of(deduped_df, "count(*)", "sum(copies)") == [(ROWS, 20)]


def test_bounded_tasks_restores_spark_conf_on_error(
    spark, shop, settings, one_large_task
):
    settings("spark.sql.files.maxPartitionBytes", "1g")
    original_conf = spark.conf.getAll
    with pytest.raises(RuntimeError), sizing.bounded_tasks(shop.log):
        assert comparing.largest_share(shop.log) == 1 / FILES
        raise RuntimeError
    assert spark.conf.getAll == original_conf


def test_fetched_rows_are_repartitioned_before_fan_out(
    shop, one_large_task, monkeypatch
):
    monkeypatch.setattr(analysis, "_FETCHED_BYTES_PER_TASK", 512)
    (run,) = analysis.iter_analyses(shop)
    assert comparing.largest_share(run.top_details()) < 1 / 3
    assert run.top_details().count() == 20 * run.top_sessions.count()


def test_retargeting_parallelism_scales_with_log_size(
    shop, one_large_task, monkeypatch
):
    partition_shares = measure_calls(
        monkeypatch, retargeting, "lookup_join", comparing.largest_share
    )
    candidates_df = retargeting.find_retargeting_candidates(
        shop.actions, shop.users.select("user_id")
    )
    assert comparing.rows_of(
        candidates_df, "count(*)", "max(product_rank)", "min(sessions)"
    ) == [(750, 5, 2)]
    assert max(partition_shares) < 1 / 3


def test_streaming_reports_shuffle_each_part_once_for_all_tasks(
    shop, folder, settings, without_broadcast
):
    settings("spark.sql.adaptive.enabled", "false")
    (tasks,) = iter_task_batches(shop.tasks)
    reports = StreamingReports(folder, tasks, shop.users)
    shuffle_counts = []
    changes_df = reports.changes(shop.log).localCheckpoint().coalesce(2)

    def materialize(df):
        shuffle_counts.append(count_shuffled_rows(df))
        return df.sparkSession.createDataFrame(df.toArrow(), df.schema)

    _, parts_df = reports._before_and_after(changes_df, materialize)
    assert sum(shuffle_counts) <= changes_df.count()
    members_df = parts_df.selectExpr("*", "sequence(0L, 9L) AS tasks")
    deltas_df = reports._moves(members_df.limit(0), members_df)
    assert (
        count_shuffled_rows(deltas_df)
        <= parts_df.count()
        == deltas_df.count() / len(tasks.ids)
    )


def test_lookalike_search_parallelism_scales_with_log_size(
    shop, one_large_task, monkeypatch
):
    partition_shares = measure_calls(
        monkeypatch, lookalikes, "_matches", comparing.largest_share
    )
    assert comparing.rows_of(
        lookalikes.find_lookalikes(shop.log), "count(DISTINCT user_id)"
    ) == [(150,)]
    assert max(partition_shares) < 1 / 3


def test_date_clustered_log_is_deduplicated_without_shuffle(shop, folder, settings):
    settings("spark.sql.files.minPartitionNum", FILES)
    assert comparing.rows_of(
        quality.deduplicate(shop.log, folder), "sum(kept_rows)"
    ) == [(ROWS,)]
    deduped_df = Shop.in_folder(folder.spark, folder.path).log
    assert [pq.read_metadata(file).num_rows for file in deduped_df.inputFiles()] == [
        ROWS // FILES
    ] * FILES


def test_unclustered_log_is_repartitioned_by_date(shop, folder, settings):
    settings("spark.sql.files.minPartitionNum", FILES)
    unclustered_df = shop.log.selectExpr(
        "right(action_time, 2) AS date", "* EXCEPT (date)"
    )
    assert comparing.rows_of(
        quality.deduplicate(unclustered_df, folder), "count(*)", "sum(kept_rows)"
    ) == [(20, ROWS)]
    assert len(Shop.in_folder(folder.spark, folder.path).log.inputFiles()) == 20


def assert_sorted_in_small_chunks(log_df, expected_rows: int) -> None:
    dates_per_file = [
        pq.read_table(file, columns=["date"])["date"].to_pylist()
        for file in log_df.inputFiles()
    ]
    assert (
        sum(map(len, dates_per_file)) == expected_rows
        and max(map(len, dates_per_file)) <= ROWS / FILES
    )
    assert all(dates == sorted(dates) for dates in dates_per_file)


def test_erasure_sorts_log_in_small_partitions(
    spark, busy_shop, folder, one_large_task
):
    erase_closed_accounts(spark, busy_shop, folder.path)
    assert_sorted_in_small_chunks(Shop.in_folder(spark, folder.path).log, ROWS - 40)


def test_audit_sorts_log_in_small_partitions(spark, busy_shop, folder, one_large_task):
    action_quality_audit(spark, busy_shop, folder.path)
    assert_sorted_in_small_chunks(Shop.in_folder(spark, folder.path).log, ROWS)


def test_date_clustered_log_is_copied_without_shuffle(shop, folder, settings):
    settings("spark.sql.files.minPartitionNum", FILES)
    copied_df = CorrectedLog(folder, shop.log).read()
    assert [pq.read_metadata(file).num_rows for file in copied_df.inputFiles()] == [
        ROWS // FILES
    ] * FILES
    assert comparing.rows_of(copied_df) == comparing.rows_of(shop.log)


def test_retention_sorts_both_tiers_in_small_partitions(shop, folder, one_large_task):
    log = ArchivedLog(folder, shop.log)
    log.move_sessions_before(date(2024, 3, 4))
    log.erase(shop.users.filter("user_id % 10 = 0"))
    assert_sorted_in_small_chunks(log.whole(), ROWS * 9 // 10)


def test_changes_between_session_starts_are_preaggregated(shop, monkeypatch):
    row_counts = measure_calls(
        monkeypatch, history, "with_running", lambda df: df.count()
    )
    returning_df = history.build_session_history_features(shop.actions).filter(
        "week_sessions = 1"
    )
    assert (
        comparing.rows_of(returning_df, "week_clicks", "week_categories")
        == [(20, 5)] * 150
    )
    assert row_counts[0] < ROWS / 5


def test_archiving_sorts_log_in_small_partitions(shop, folder, one_large_task):
    log = ArchivedLog(folder, shop.log)
    log.move_sessions_before(date(2024, 3, 4))
    assert_sorted_in_small_chunks(log.live(), ROWS // 2)
    assert_sorted_in_small_chunks(log.archive(), ROWS // 2)


@pytest.mark.parametrize("job", [action_quality_audit, load_catalog_tables])
@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_users_are_looked_up_once_per_date_in_small_partitions(
    spark, busy_shop, settings, one_large_task, monkeypatch, job, broadcast_limit
):
    settings("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    df_class = type(spark.range(0))
    join_stats = measure_calls(
        monkeypatch,
        df_class,
        "join",
        lambda df: (df.count(), comparing.largest_share(df)),
    )
    comparing.assert_matches_sql(job, job(spark, busy_shop), busy_shop)
    ((row_count, max_partition_share),) = join_stats
    assert row_count == 2 * 150 and max_partition_share < 1 / 2


def test_audit_never_broadcasts_users(shop, folder, monkeypatch):
    original_join, plans = quality.lookup_join, []

    def spy_join(*args, **kwargs):
        joined_df = original_join(*args, **kwargs)
        plans.append(joined_df._jdf.queryExecution().executedPlan().toString())
        return joined_df

    monkeypatch.setattr(quality, "lookup_join", spy_join)
    quality.audit(shop.log, shop.users, folder)
    (plan,) = plans
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_tier_count_parallelism_scales_with_log_size(
    spark, busy_shop, shop, folder, one_large_task
):
    log = ArchivedLog(folder, shop.log)
    sc = spark.sparkContext
    log.move_sessions_before(date(2024, 3, 4))
    sc.setLocalProperty("spark.jobGroup.id", folder.path)
    try:
        tier_sizes = log.sizes().toArrow()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    comparing.assert_matches_sql(archive_old_sessions, tier_sizes, busy_shop)

    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(folder.path)
        for stage in tracker.getJobInfo(job).stageIds
    }
    stages = filter(None, map(tracker.getStageInfo, sorted(stage_ids)))
    scan_tasks, reduce_tasks, *_ = (
        stage.numCompletedTasks for stage in stages if stage.numCompletedTasks
    )
    assert scan_tasks >= FILES and reduce_tasks > 1
