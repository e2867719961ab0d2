"""Compare cohorts with each other, with the previous period and with overall traffic."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, Row

from footfall.functions.columns import named_columns, totals
from footfall.functions.fractions import fraction_digits, rounded_ratio
from footfall.functions.kinds import IS_CLICK, ACTION_TYPE_COUNTS
from footfall.operators.actions import get_date_range
from footfall.operators.categories import CATEGORY_ORDER, TOP_LIMIT
from footfall.operators.cohorts import IS_MEMBER
from footfall.operators.distribution import unpivot_bands
from footfall.operators.joins import lookup_join
from footfall.operators.pairs import count_pairs
from footfall.operators.ranking import rank_in_groups, top_rows
from footfall.operators.tasks import BATCH_SIZE, TaskBatch, iter_task_batches
from footfall.plans.analysis import Analysis
from footfall.sources import results
from footfall.sources.shop import Shop
from footfall.sources.staging import checkpoint, stage
from footfall.sources.tables import literal_table

_PERIODS = ("current", "previous")


def compute_cohort_overlap(cohort: DataFrame, task_ids: Sequence[int]) -> DataFrame:
    """Count the users and sessions shared by the cohorts of each pair of ``task_ids``.

    Members with the same set of tasks are aggregated first, so pairs are generated per task combination rather than
    per member.
    """
    all_tasks = literal_table(
        cohort.sparkSession,
        {"items": "array<bigint>", "weight": "bigint"},
        [{"items": list(task_ids), "weight": 1}],
    )

    def count_shared(id_col: str, alias: str) -> DataFrame:
        memberships = (
            cohort.groupBy(id_col)
            .agg(*named_columns(items="collect_set(task_id)", weight="1L"))
            .drop(id_col)
        )
        # Add a dummy member of every task so that pairs with no overlap still appear, then subtract it.
        pairs = count_pairs(memberships.unionByName(all_tasks))
        return pairs.selectExpr(
            "item AS task_a", "other AS task_b", f"together - 1 AS {alias}"
        )

    user_counts = cohort.groupBy("task_id").agg(
        *named_columns(users="count(DISTINCT user_id)")
    )
    return (
        count_shared("user_id", "shared_users")
        .join(count_shared("session_id", "shared_sessions"), ["task_a", "task_b"])
        .join(user_counts.toDF("task_a", "users_a"), "task_a", "left")
        .join(user_counts.toDF("task_b", "users_b"), "task_b", "left")
        .fillna(0)
        .selectExpr(
            "task_a",
            "task_b",
            "users_a",
            "users_b",
            "shared_users",
            "shared_sessions",
            "try_divide(shared_users, users_a + users_b - shared_users) AS jaccard",
        )
    )


def category_lift(
    analysis: Analysis, min_clicks: int = 5, limit: int = TOP_LIMIT
) -> DataFrame:
    """Return the categories with the highest click lift for each task's cohort.

    ``lift`` is a category's share of the cohort's clicks divided by its share of all clicks in the date range.
    """
    tasks = analysis.tasks
    category = named_columns(category_id="click_category_id")
    per_period = (
        tasks.in_range(analysis.shop.log)
        .filter(IS_CLICK)
        .groupBy("period", *category)
        .count()
    )
    in_range = tasks.fan_out(per_period).selectExpr(
        "task_id", "category_id", "count AS range_clicks"
    )
    in_cohort = (
        analysis.cohort_rows()
        .filter(IS_CLICK)
        .select("task_id", *category, *named_columns(cohort_clicks="1L"))
    )

    sums = totals("cohort_clicks", "range_clicks")
    combined = in_range.unionByName(in_cohort, allowMissingColumns=True)
    clicks = checkpoint(combined.groupBy("task_id", "category_id").agg(*sums))
    baseline = clicks.groupBy("task_id").agg(
        *named_columns(cohort_share="sum(cohort_clicks) / sum(range_clicks)")
    )

    share_order = [
        f"{digits} DESC" for digits in fraction_digits("cohort_clicks", "range_clicks")
    ]
    eligible = clicks.filter(f"cohort_clicks >= {min_clicks:d}")
    ranked = top_rows(
        eligible,
        ["task_id"],
        [*share_order, "cohort_clicks DESC", "category_id"],
        limit,
        "lift_rank",
    )
    return ranked.join(baseline, "task_id").selectExpr(
        "task_id",
        "lift_rank",
        "category_id",
        "cohort_clicks",
        "range_clicks",
        "cohort_clicks / range_clicks / cohort_share AS lift",
    )


def conversion_test(analysis: Analysis, z_score: float = 1.96) -> DataFrame:
    """Test whether each cohort's order conversion rate differs from that of other known sessions in its date range.

    Sessions from the same user are not independent, so the standard error is clustered by user.
    """
    groups = {"cohort": IS_MEMBER, "rest": f"NOT ({IS_MEMBER})"}
    counts = {
        f"{group}_visits": f"count_if({predicate})"
        for group, predicate in groups.items()
    }
    counts |= {
        f"{group}_orders": f"count_if({predicate} AND orders > 0)"
        for group, predicate in groups.items()
    }
    sessions = analysis.screened_sessions(orders=ACTION_TYPE_COUNTS["orders"]).filter(
        "known"
    )
    users = analysis.keep(
        sessions.groupBy("task_id", "user_id").agg(*named_columns(**counts))
    )

    sizes = {f"{group}_sessions": f"sum({group}_visits)" for group in groups}
    rates = {
        f"{group}_rate": f"try_divide(sum({group}_orders), sum({group}_visits))"
        for group in groups
    }
    overall = stage(
        users.groupBy("task_id").agg(*named_columns(**sizes, **rates)),
        max_rows=len(analysis.tasks.ids),
    )
    residuals = " - ".join(
        f"({group}_orders - {group}_visits * {group}_rate) / {group}_sessions"
        for group in groups
    )
    standard_errors = (
        lookup_join(
            users,
            overall.filter("cohort_sessions > 0 AND rest_sessions > 0"),
            ["task_id"],
        )
        .groupBy("task_id")
        .agg(*named_columns(standard_error=f"sqrt(sum(pow({residuals}, 2)))"))
    )
    verdict = f"""CASE WHEN standard_error IS NULL THEN 'untestable'
        WHEN difference > {z_score}D * standard_error THEN 'higher'
        WHEN difference < -{z_score}D * standard_error THEN 'lower' ELSE 'unclear' END"""
    return (
        analysis.tasks.frame.join(
            overall.join(standard_errors, "task_id", "left"), "task_id", "left"
        )
        .fillna(0, list(sizes))
        .selectExpr(
            "task_id",
            *sizes,
            *rates,
            "cohort_rate - rest_rate AS difference",
            "standard_error",
        )
        .selectExpr("*", f"{verdict} AS verdict")
    )


def compare_with_previous_period(shop: Shop, limit: int = TOP_LIMIT) -> DataFrame:
    """Compare each task's bands and top categories with the preceding period of equal length, using the same filters.

    Open-ended tasks end on the log's last valid date. Both periods run as tasks in one batch to share its scans.
    """
    _, last_date = get_date_range(shop.log)
    batches = iter_task_batches(shop.tasks, BATCH_SIZE // len(_PERIODS))
    return reduce(
        DataFrame.unionByName,
        (_compare_periods(shop, batch, last_date, limit) for batch in batches),
    )


def _compare_periods(
    shop: Shop, tasks: TaskBatch, last_date: date | None, limit: int
) -> DataFrame:
    subtasks, mapping_rows = [], []
    for task in tasks.rows:
        for side, start, end in _periods(task.start_date, task.end_date or last_date):
            mapping_rows.append(
                {"task_id": len(subtasks), "task": task.task_id, "side": side}
            )
            subtasks.append(
                Row(
                    **task.asDict()
                    | {"task_id": len(subtasks), "start_date": start, "end_date": end}
                )
            )
    analysis = Analysis(
        shop,
        TaskBatch(tasks.spark, subtasks),
        tables=[results.STATS, results.TOP_CATEGORIES],
    )

    bands = unpivot_bands(stage(analysis.band_counts(), max_rows=len(subtasks)))
    ranking = rank_in_groups(
        stage(analysis.category_counts()), ["task_id"], CATEGORY_ORDER, "rank"
    )
    ratio = rounded_ratio("sessions", "session_count")
    category_cols = named_columns(
        measure="'category'", item="string(category_id)", count="click_count"
    )
    metrics = bands.select(
        "task_id", "measure", *named_columns(item="band", count="sessions", ratio=ratio)
    )
    metrics = metrics.unionByName(
        ranking.select("task_id", "rank", *category_cols), allowMissingColumns=True
    )

    def pivot_periods(
        df: DataFrame, group_cols: Sequence[str], *values: str
    ) -> DataFrame:
        mapping = literal_table(
            tasks.spark,
            {"task_id": "bigint", "task": "bigint", "side": "string"},
            mapping_rows,
        )
        aggs = {
            f"{side}_{name}": f"max(IF(side = '{side}', {name}, NULL))"
            for name in values
            for side in _PERIODS
        }
        return (
            lookup_join(df, mapping, ["task_id"])
            .groupBy(*named_columns(task_id="task"), *group_cols)
            .agg(*named_columns(**aggs))
        )

    session_counts = pivot_periods(
        bands.selectExpr("task_id", "session_count AS sessions"), [], "sessions"
    )
    return (
        pivot_periods(metrics, ["measure", "item"], "count", "ratio", "rank")
        .filter(
            f"measure <> 'category' OR least(current_rank, previous_rank) <= {limit:d}"
        )
        .fillna(0, ["current_count", "previous_count"])
        .join(session_counts, "task_id")
        .selectExpr(
            "task_id",
            "measure",
            "item",
            *(
                f"{side}_{value}"
                for value in ("sessions", "count")
                for side in _PERIODS
            ),
            "current_count - previous_count AS count_change",
            *(f"{side}_{value}" for value in ("ratio", "rank") for side in _PERIODS),
        )
    )


def _periods(start: date, end: date | None) -> list[tuple[str, date, date]]:
    """Return the current and previous periods, clamped to ``date.min``, or ``[]`` if the range is empty or open."""
    if end is None or end < start:
        return []
    if start == date.min:
        return [("current", start, end), ("previous", date.max, date.min)]
    previous_start = date.fromordinal(
        max(start.toordinal() - (end - start).days - 1, 1)
    )
    return [
        ("current", start, end),
        ("previous", previous_start, start - timedelta(days=1)),
    ]
