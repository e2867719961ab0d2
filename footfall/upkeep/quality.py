"""Data quality checks for malformed, duplicate and late-arriving rows in the action log."""

from __future__ import annotations

from pyspark.sql import DataFrame

from footfall.functions.clock import epoch_to_date
from footfall.functions.columns import named_columns, over, row_hash, totals
from footfall.functions.kinds import DISTINCT_SESSIONS, HAS_SESSION, HAS_USER, LOAD_DATE
from footfall.functions.parsing import id_list, valid_date, parse_timestamp
from footfall.operators.actions import ID_LISTS, timed
from footfall.operators.joins import lookup_join, split_by_bloom_filter
from footfall.sources.folders import Folder
from footfall.sources.schemas import ACTION_COLUMNS, LOG
from footfall.sources.shop import table_folder
from footfall.sources.sizing import bounded_tasks
from footfall.sources.staging import stage, workspace
from footfall.sources.tables import create_exact_log, create_log, needs_date_repartition

# SQL predicates by rejection reason. A raw row that matches any of them is quarantined.
FAULT_CONDITIONS = {
    "no_session": f"({HAS_SESSION}) IS NOT TRUE",
    "bad_time": f"{parse_timestamp('action_time')} IS NULL",
    "bad_list": " OR ".join(
        f"size({id_list(name)}) < size(split({name}, ','))" for name in ID_LISTS
    ),
}


def audit(log: DataFrame, users: DataFrame, folder: Folder) -> DataFrame:
    """Write valid rows to the log in ``folder`` and invalid rows to ``quarantine``; return error counts per load date.

    Rows are written unchanged, with every failed check listed in ``reasons`` for quarantined rows. Unknown users and
    clicks missing either a category or a product are counted as warnings only.
    """
    reason_exprs = ", ".join(
        f"IF({condition}, '{reason}', NULL)"
        for reason, condition in FAULT_CONDITIONS.items()
    )
    is_invalid = " OR ".join(FAULT_CONDITIONS.values())
    accepted = create_exact_log(
        log.filter(f"({is_invalid}) IS NOT TRUE"), table_folder(folder, LOG)
    )
    rejected = log.filter(is_invalid).selectExpr(
        "*", f"array_compact(array({reason_exprs})) AS reasons"
    )
    written = accepted.unionByName(
        create_exact_log(rejected, folder / "quarantine"), allowMissingColumns=True
    )
    counts = count_by_load_date(
        written,
        users,
        **{
            reason: f"count_if(array_contains(reasons, '{reason}'))"
            for reason in FAULT_CONDITIONS
        },
        rejected_rows="count(reasons)",
        half_click="count_if((click_category_id IS NULL) <> (click_product_id IS NULL))",
    )
    return counts.select(
        "load_date",
        "action_rows",
        *FAULT_CONDITIONS,
        "rejected_rows",
        "unknown_user",
        "half_click",
    )


def count_by_load_date(
    log: DataFrame, users: DataFrame, **count_exprs: str
) -> DataFrame:
    """Aggregate ``action_rows``, ``count_exprs``, ``known_user_rows`` and ``unknown_user`` per load date.

    The last two count rows whose user id is present in or missing from ``users``. ``count_exprs`` must be additive.
    Each user is looked up once per date, and the result is materialized eagerly in tasks of bounded size.
    """
    count_exprs = {"action_rows": "count(*)", **count_exprs}
    # Force a sort-merge join: Spark estimates the ids by their on-disk size, far below a broadcast's memory per task.
    known_users = users.selectExpr("user_id", "true AS is_known").hint("merge")
    with workspace(log.sparkSession) as materialize, bounded_tasks(
        log.select("user_id").union(users.select("user_id"))
    ):
        per_user = log.groupBy("user_id", *named_columns(load_date=LOAD_DATE)).agg(
            *named_columns(**count_exprs)
        )
        user_match_aggs = named_columns(
            known_user_rows="sum(IF(is_known, action_rows, 0))",
            unknown_user=f"sum(IF({HAS_USER} AND is_known IS NULL, action_rows, 0))",
        )
        joined = lookup_join(
            per_user, known_users, ["user_id"], "left", keep=materialize
        )
        return stage(
            joined.groupBy("load_date").agg(*totals(*count_exprs), *user_match_aggs)
        )


def without_copies(log: DataFrame, counted: bool = False) -> DataFrame:
    """Deduplicate on all columns except ``date``, keeping the earliest date.

    If ``counted`` is set, ``copies`` holds the number of duplicates removed. For most rows only a hash is shuffled.
    Candidate duplicates are compared in full, so hash collisions never merge distinct rows. Duplicates are combined
    map-side, before the shuffle.
    """
    hashed = log.selectExpr("*", f"{row_hash(ACTION_COLUMNS)} AS action_hash")
    with bounded_tasks(log):
        candidates, unique_rows = split_by_bloom_filter(
            hashed,
            hashed.groupBy("action_hash").count().filter("count > 1"),
            "action_hash",
        )
    # Put session_id first so that most comparisons short-circuit on the first column.
    dedup_keys = dict.fromkeys(["session_id", *ACTION_COLUMNS])
    merged = candidates.groupBy(*dedup_keys).agg(
        *named_columns(date="min(date)", copies="count(*) - 1")
    )
    deduplicated = unique_rows.select(
        *log.columns, *named_columns(copies="0L")
    ).unionByName(merged.hint("rebalance", "date"))
    return deduplicated if counted else deduplicated.drop("copies")


def deduplicate(log: DataFrame, folder: Folder) -> DataFrame:
    """Write the deduplicated log to ``folder`` and return input, kept and removed row counts per load date."""
    deduplicated = without_copies(log)
    written = create_log(
        (
            deduplicated.hint("rebalance", "date")
            if needs_date_repartition(log)
            else deduplicated
        ),
        table_folder(folder, LOG),
    )
    return (
        log.selectExpr("date", "false AS is_kept")
        .union(written.selectExpr("date", "true"))
        .groupBy(*named_columns(load_date=LOAD_DATE))
        .agg(
            *named_columns(
                input_rows="count_if(NOT is_kept)", kept_rows="count_if(is_kept)"
            )
        )
        .selectExpr("*", "input_rows - kept_rows AS removed_rows")
    )


def compute_arrival_delays(actions: DataFrame) -> DataFrame:
    """Count actions and sessions by event date and days late, with the cumulative share of that date's actions."""
    delays = (
        timed(actions)
        .groupBy(
            "date", "session_id", *named_columns(action_day=epoch_to_date("moment"))
        )
        .count()
        .selectExpr("*", f"datediff({valid_date('date')}, action_day) AS days_late")
        .filter("days_late IS NOT NULL")
        .groupBy("action_day", "days_late")
        .agg(*named_columns(actions="sum(count)", sessions=DISTINCT_SESSIONS))
    )
    cumulative_window = over(["action_day"], ["days_late"])
    day_window = over(["action_day"])
    return delays.selectExpr(
        "*",
        f"sum(actions) {cumulative_window} / sum(actions) {day_window} AS complete_share",
    )
