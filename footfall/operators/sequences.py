"""Skew-resistant window operations over the events of a session or an account.

A window partitioned only by key would sort a very long bot session or a shared account in one task. These operators
split each key's events into time slices, process the slices in parallel, and carry one or two rows per slice across
slice boundaries. The event time is in ``moment``; callers deduplicate events first so duplicates cannot skew a slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from footfall.functions.clock import DAY, MINUTE, floor_to
from footfall.functions.columns import named_columns, over
from footfall.sources.staging import checkpoint

SLICE_SECONDS = 10 * MINUTE

_SLICE = floor_to("moment", SLICE_SECONDS)


def with_previous_event(
    events: DataFrame, key: Sequence[str], tiebreakers: Sequence[str]
) -> DataFrame:
    """Add ``previous``: the ``moment`` and ``tiebreakers`` of the key's preceding event, or null for the first event.

    Events are ordered by ``moment`` and then by ``tiebreakers``, and must be unique on these columns within a key.
    """
    order_cols = ["moment", *tiebreakers]
    lag = f"lag(struct({', '.join(order_cols)}))"
    window = over([*key, _SLICE], order_cols)
    flagged = events.selectExpr(
        "*", f"{lag} {window} AS neighbour", f"lead(moment) {window} IS NULL AS is_last"
    )

    within_slice = flagged.filter("neighbour IS NOT NULL").selectExpr(
        *events.columns, "neighbour AS previous"
    )
    boundaries = flagged.filter("neighbour IS NULL OR is_last")
    cross_slice = boundaries.selectExpr(
        "*", f"{lag} {over(key, order_cols)} AS previous"
    ).filter("neighbour IS NULL")
    return within_slice.unionByName(cross_slice.drop("neighbour", "is_last"))


def with_latest_marker(
    events: DataFrame, key: Sequence[str], marker_col: str
) -> DataFrame:
    """Add ``latest``: the ``moment`` and value of the key's last non-null ``marker_col`` at or before each event.

    This is an as-of join within one DataFrame. A key may have only one marker value per ``moment``. ``latest`` is null
    until the first marker.
    """
    marker_struct = f"IF({marker_col} IS NULL, NULL, struct(moment, {marker_col}))"
    window_spec = [*key, "slice"], ["moment", f"{marker_col} IS NULL"]
    filled = checkpoint(
        events.selectExpr("*", f"{_SLICE} AS slice").selectExpr(
            "*",
            f"last({marker_struct}, true) {over(*window_spec, 'ROWS UNBOUNDED PRECEDING')} AS latest",
            f"lead(moment) {over(*window_spec)} IS NULL AS is_last",
        )
    )
    preceding_window = over(
        key, ["slice"], "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    carryover = filled.filter("is_last").selectExpr(
        *key, "slice", f"last(latest, true) {preceding_window} AS latest"
    )
    # Only events before the first marker in their slice need a value from an earlier slice.
    unfilled = filled.filter("latest IS NULL").drop("latest")
    cross_slice = unfilled.join(
        carryover.filter("latest IS NOT NULL"), [*key, "slice"], "left"
    )
    return (
        filled.filter("latest IS NOT NULL")
        .unionByName(cross_slice)
        .select(*events.columns, "latest")
    )


def with_running(
    events: DataFrame, key: Sequence[str], **aggregations: str
) -> DataFrame:
    """Replace the given columns with their running ``sum``, ``min`` or ``max`` per key, including the current event.

    ``with_running(events, ["user_id"], clicks="sum")`` returns each user's cumulative clicks. A key may have only one
    event per ``moment``. The input is read twice, so it should be materialized.
    """

    def agg_columns(window: str = "") -> list[Column]:
        return named_columns(
            **{name: f"{func}({name}) {window}" for name, func in aggregations.items()}
        )

    sliced = events.selectExpr("*", f"{floor_to('moment', DAY)} AS slice")
    preceding_window = over(
        key, ["slice"], "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    carryover = (
        sliced.groupBy(*key, "slice")
        .agg(*agg_columns())
        .select(*key, "slice", *agg_columns(preceding_window))
    )
    # Carryover rows have a null moment, so they sort before the events in their slice.
    combined = sliced.unionByName(carryover, allowMissingColumns=True)
    other_cols = (name for name in events.columns if name not in aggregations)
    running_window = over([*key, "slice"], ["moment"], "ROWS UNBOUNDED PRECEDING")
    return (
        combined.select(*other_cols, *agg_columns(running_window))
        .filter("moment IS NOT NULL")
        .select(events.columns)
    )
