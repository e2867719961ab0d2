"""Parse the raw log into typed actions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from footfall.functions.clock import to_epoch_seconds
from footfall.functions.columns import prevent_pushdown
from footfall.functions.kinds import HAS_SESSION
from footfall.functions.parsing import id_list, valid_date, parse_timestamp
from footfall.sources.schemas import ACTION_COLUMNS

ID_LISTS = (
    "order_category_ids",
    "order_product_ids",
    "pay_category_ids",
    "pay_product_ids",
)

_PARSE_EXPRS = {
    "action_time": parse_timestamp("action_time"),
    "search_keyword": "nullif(search_keyword, '')",
    **{name: id_list(name) for name in ID_LISTS},
}


def parse_log(log: DataFrame) -> DataFrame:
    """Parse timestamps and id lists and convert empty keywords to null, preserving all rows and other columns.

    Spark's column pruning skips parsing for unused columns, so every job can start from here.
    """
    return log.selectExpr(
        *(
            f"{_PARSE_EXPRS[name]} AS {name}" if name in _PARSE_EXPRS else name
            for name in log.columns
        )
    )


def normalize(log: DataFrame) -> DataFrame:
    """Return the typed actions that belong to a session, with ``load_date`` parsed as a date."""
    return parse_log(log.filter(HAS_SESSION)).selectExpr(
        f"{valid_date('date')} AS load_date", *ACTION_COLUMNS
    )


def timed(actions: DataFrame, *conditions: str) -> DataFrame:
    """Return actions that match all conditions and have a valid timestamp, converted to epoch seconds in ``moment``."""
    if conditions:
        actions = actions.filter(
            " AND ".join(f"({condition})" for condition in conditions)
        )
    parsed = actions.selectExpr(
        "* EXCEPT (action_time)",
        f"{prevent_pushdown(to_epoch_seconds('action_time'))} AS moment",
    )
    return parsed.filter("moment IS NOT NULL")


def get_date_range(log: DataFrame) -> tuple[date | None, date | None]:
    """Return the earliest and latest valid load dates in the log."""
    date_expr = valid_date("date")
    return tuple(
        log.select("date")
        .distinct()
        .selectExpr(f"min({date_expr})", f"max({date_expr})")
        .first()
    )
