"""Names and schemas of the input tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

LOG = "user_visit_action"
USERS = "user_info"
TASKS = "analysis_task"
FEED = "action_feed"
USER_CHANGES = "user_info_change"
BACKFILL = "action_backfill"
TASK_RUNS = "task_run"

ACTION_COLUMNS = {
    "user_id": "bigint",
    "session_id": "string",
    "page_id": "bigint",
    "action_time": "string",
    "search_keyword": "string",
    "click_category_id": "bigint",
    "click_product_id": "bigint",
    "order_category_ids": "string",
    "order_product_ids": "string",
    "pay_category_ids": "string",
    "pay_product_ids": "string",
}
PROFILE_COLUMNS = {
    "age": "int",
    "professional": "string",
    "city": "string",
    "sex": "string",
}
USER_COLUMNS = {
    "user_id": "bigint",
    "username": "string",
    "name": "string",
    **PROFILE_COLUMNS,
}

INPUT_TABLES = {
    LOG: {"date": "string", **ACTION_COLUMNS},
    USERS: USER_COLUMNS,
    TASKS: {
        "task_id": "bigint",
        "task_name": "string",
        "create_time": "string",
        "start_time": "string",
        "finish_time": "string",
        "task_type": "string",
        "task_status": "string",
        "task_param": "string",
    },
    FEED: {"message_id": "bigint", "received_at": "timestamp_ntz", "payload": "string"},
    USER_CHANGES: {
        "change_id": "bigint",
        "changed_at": "timestamp_ntz",
        "change_type": "string",
        **USER_COLUMNS,
    },
    BACKFILL: {
        "record_id": "bigint",
        "loaded_at": "timestamp_ntz",
        "date": "string",
        **ACTION_COLUMNS,
    },
    TASK_RUNS: {
        "run_id": "bigint",
        "task_id": "bigint",
        "started_at": "timestamp_ntz",
        "finished_at": "timestamp_ntz",
        "outcome": "string",
    },
}


class SchemaMismatch(ValueError):
    """Raised when a table does not match its declared schema."""


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def enforce_schema(df: DataFrame, table: str, allow_others: bool = False) -> DataFrame:
    """Select the columns declared for ``table`` in schema order, or raise ``SchemaMismatch`` listing every mismatch."""
    expected = INPUT_TABLES[table]
    actual = dict(df.dtypes)
    errors = [f"{name} is missing" for name in expected if name not in actual]
    errors += [
        f"{name} is not expected"
        for name in actual
        if name not in expected and not allow_others
    ]
    errors += [
        f"{name} is {actual[name]} instead of {data_type}"
        for name, data_type in expected.items()
        if actual.get(name, data_type) != data_type
    ]
    if errors:
        raise SchemaMismatch(
            f"{table} does not match its declared schema: {'; '.join(errors)}"
        )
    return df.selectExpr(*expected)
