"""Tests for physical plan properties that keep the jobs fast on large inputs."""

import re

import pytest

from footfall.behaviour import queries as behaviour
from footfall.operators import cohorts
from footfall.operators.tasks import iter_task_batches
from footfall.plans import queries as tasks
from footfall.plans import steps
from footfall.sources import staging
from footfall.sources.shop import Shop
from footfall.upkeep import queries as upkeep


@pytest.fixture
def plan(spark, tea_shop, settings):
    settings("spark.sql.maxMetadataStringLength", 10_000)
    return (
        lambda query: query(spark, tea_shop)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


def count_shuffles(plan_text):
    return len(re.findall(r"\bExchange \w+", plan_text))


def test_all_cohorts_share_single_pruned_scan(plan):
    plan_text = plan(tasks.task_cohort)
    (scan,) = re.findall(r"FileScan.*user_visit_action.*", plan_text)
    assert re.search(
        r"PushedFilters: [^\]]*GreaterThanOrEqual\(date,2019-02-27\)", scan
    )
    assert "order_product_ids" not in scan and "page_id" not in scan
    assert not re.search("NestedLoop|Cartesian|Python", plan_text)


@pytest.mark.parametrize("query", [tasks.task_cohort, steps.sessions_with_users])
def test_users_are_scanned_and_joined_once_before_task_join(
    plan, without_broadcast, monkeypatch, query
):
    original_create_table = staging.create_table
    staged_plans = []

    def spy_create_table(df, folder):
        staged_plans.append(plan(lambda *_: df))
        return original_create_table(df, folder)

    monkeypatch.setattr(staging, "create_table", spy_create_table)
    final_plan = plan(query)
    all_plans = "\n".join([*staged_plans, final_plan])
    assert len(re.findall(r"FileScan.*user_info", all_plans)) == 1
    assert len(re.findall(r"FileScan.*user_visit_action", all_plans)) == 1
    assert len(re.findall("SortMergeJoin|ShuffledHashJoin", all_plans)) == 1
    assert final_plan.index("BroadcastHashJoin [period") < final_plan.index("Exchange")


def test_cohorts_use_fixed_width_hash_aggregation(plan):
    plan_text = plan(tasks.task_cohort)
    assert count_shuffles(plan_text) == 2
    assert not re.search("ObjectHashAggregate|SortAggregate", plan_text)


def test_session_user_join_does_not_fan_out_per_task(
    spark, medium_shop, without_broadcast
):
    inputs = Shop.in_folder(spark, medium_shop)
    staged_dfs = []

    def materialize(df):
        staged_dfs.append(staging.stage(df))
        return staged_dfs[-1]

    (batch,) = iter_task_batches(inputs.tasks)
    evaluated_df = cohorts.evaluate_session_filters(
        inputs.log, inputs.users, batch, materialize
    )
    session_count = evaluated_df.select("session_id").distinct().count()
    assert (
        session_count <= staged_dfs[0].count() < 1.1 * session_count
        and evaluated_df.count() > 5 * session_count
    )


def test_sessions_are_partially_aggregated_before_single_shuffle(plan):
    plan_text = plan(upkeep.session_summary)
    assert count_shuffles(plan_text) == 1
    assert plan_text.index("Exchange") < plan_text.index("partial_min")


@pytest.mark.parametrize("query", [upkeep.normalize_actions, upkeep.category_touches])
def test_narrow_transformations_use_one_scan_and_no_shuffle(plan, query):
    plan_text = plan(query)
    assert (plan_text.count("FileScan"), count_shuffles(plan_text)) == (1, 0)


def test_top_n_limit_is_applied_before_shuffle(plan):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial", plan(behaviour.top_sessions_every_category)
    )


def test_timestamps_are_parsed_once(plan):
    assert plan(behaviour.weekly_retention).count("RLIKE") == 1
