"""Streaming alerts for unpaid orders and click bursts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from footfall.behaviour.payments import get_checkout_events
from footfall.functions.clock import MINUTE, floor_to, epoch_to_timestamp
from footfall.functions.columns import named_columns
from footfall.functions.kinds import HAS_SESSION, IS_CLICK
from footfall.operators.actions import timed, parse_log
from footfall.sources.folders import Folder
from footfall.streaming.live import LiveTable, upsert_once


class UnpaidOrders(LiveTable):
    """Orders with no payment by the same user for the same products within ``grace_seconds``.

    Event time is split into tumbling windows (``span``) of ``grace_seconds``. An order is paid if the last payment in
    its window is at or after the order time, or the first payment in the next window is within the grace period. The
    state per window is therefore two payment timestamps and the distinct order timestamps, regardless of arrival
    order. A late-arriving payment retracts an alert by rewriting its window.
    """

    _KEY = {"user_id": "bigint", "product_ids": "string", "span": "bigint"}

    def __init__(self, folder: Folder, grace_seconds: int = 30 * MINUTE):
        super().__init__(folder)
        self._grace = grace_seconds
        self._spans = self._table(
            "unpaid", {**self._KEY, "unpaid": "array<bigint>"}, list(self._KEY)
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        window_start = floor_to("moment", self._grace)
        grace_seconds = self._grace
        is_paid = f"last_payment >= placed OR next_payment <= placed + {grace_seconds}"
        return (
            get_checkout_events(parse_log(stream))
            .selectExpr(
                "*",
                f"explode(IF(is_order, array({window_start}), array({window_start}, {window_start} - {grace_seconds}))) AS span",
            )
            .groupBy(*self._KEY)
            .agg(
                *named_columns(
                    orders="collect_set(IF(is_order, moment, NULL))",
                    last_payment=f"max(IF(NOT is_order AND span = {window_start}, moment, NULL))",
                    next_payment=f"min(IF(span < {window_start}, moment, NULL))",
                )
            )
            .filter("size(orders) > 0")
            .selectExpr(
                *self._KEY,
                f"filter(orders, placed -> ({is_paid}) IS NOT TRUE) AS unpaid",
            )
        )

    def apply(self, updates: DataFrame, batch_id: int) -> None:
        upsert_once(self._spans, updates, batch_id)

    def read(self) -> DataFrame:
        orders = self._spans.read().selectExpr("*", "explode(unpaid) AS placed")
        return orders.selectExpr(
            "user_id",
            f"{epoch_to_timestamp('placed')} AS order_time",
            "product_ids",
            "size(split(product_ids, ',')) AS articles",
        )


class ClickBursts(LiveTable):
    """One-minute windows in which a session has at least ``min_clicks`` clicks. Late data can add or update alerts."""

    _KEY = {"session_id": "string", "minute_start": "timestamp_ntz"}

    def __init__(self, folder: Folder, min_clicks: int = 20):
        super().__init__(folder)
        self._min_clicks = min_clicks
        columns = {
            **self._KEY,
            **dict.fromkeys(["user_id", "clicks", "categories"], "bigint"),
        }
        self._alerts = self._table("alerts", columns, list(self._KEY))

    def changes(self, stream: DataFrame) -> DataFrame:
        return (
            timed(parse_log(stream), HAS_SESSION, IS_CLICK)
            .groupBy(
                "session_id",
                *named_columns(
                    minute_start=epoch_to_timestamp(floor_to("moment", MINUTE))
                ),
            )
            .agg(
                *named_columns(
                    user_id="min(user_id)",
                    clicks="count(*)",
                    categories="size(collect_set(click_category_id))",
                )
            )
            .filter(f"clicks >= {self._min_clicks}")
        )

    def apply(self, updates: DataFrame, batch_id: int) -> None:
        upsert_once(self._alerts, updates, batch_id)

    def read(self) -> DataFrame:
        return self._alerts.read()
