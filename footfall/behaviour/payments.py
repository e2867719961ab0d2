"""Order-to-payment matching, including payments made in a later session."""

from __future__ import annotations

from pyspark.sql import DataFrame

from footfall.functions.clock import DAY, MINUTE, epoch_to_date
from footfall.functions.columns import named_columns, over, totals
from footfall.functions.kinds import HAS_USER
from footfall.functions.parsing import join_array
from footfall.operators.actions import timed
from footfall.operators.sequences import with_latest_marker


def get_checkout_events(actions: DataFrame) -> DataFrame:
    """Return users' timestamped orders and payments, with an ``is_order`` flag and a sorted ``product_ids`` key."""
    events = actions.filter(HAS_USER).selectExpr(
        "user_id",
        "action_time",
        "stack(2, true, order_product_ids, false, pay_product_ids) AS (is_order, products)",
    )
    return timed(events, "size(products) > 0").selectExpr(
        "user_id",
        f"{join_array('sort_array(products)')} AS product_ids",
        "moment",
        "is_order",
    )


def compute_payment_lag(actions: DataFrame) -> DataFrame:
    """Compute daily paid order counts and lag, matching each order to the user's next payment for the same products."""
    # Negate timestamps so that a backward as-of lookup finds each order's next payment.
    events = (
        get_checkout_events(actions)
        .groupBy("user_id", "product_ids", *named_columns(moment="-moment"))
        .agg(
            *named_columns(
                orders="count_if(is_order)", pays="nullif(bool_or(NOT is_order), false)"
            )
        )
    )
    lags = (
        with_latest_marker(events, ["user_id", "product_ids"], "pays")
        .filter("orders > 0")
        .groupBy(
            *named_columns(
                order_day=epoch_to_date("-moment"), lag="moment - latest.moment"
            )
        )
        .agg(*totals("orders"))
        .selectExpr("*", "IF(lag IS NULL, 0, orders) AS paid")
    )
    # Compute the exact median from a daily histogram, which has one row per distinct lag rather than per order.
    histogram = lags.selectExpr(
        "*",
        f"sum(paid) {over(['order_day'], ['lag'])} AS so_far",
        f"sum(paid) {over(['order_day'])} AS all_paid",
    )
    lower = "min(IF(2 * so_far >= all_paid, lag, NULL))"
    upper = "min(IF(2 * so_far > all_paid, lag, NULL))"
    return histogram.groupBy("order_day").agg(
        *named_columns(
            orders="sum(orders)",
            paid_orders="sum(paid)",
            paid_within_30m=f"sum(IF(lag <= {30 * MINUTE}, orders, 0))",
            paid_within_24h=f"sum(IF(lag <= {DAY}, orders, 0))",
            median_lag_seconds=f"({lower} + {upper}) / 2",
        )
    )
