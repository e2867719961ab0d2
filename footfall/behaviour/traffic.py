"""Anomaly detection for daily category traffic."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame

from footfall.functions.clock import epoch_to_date
from footfall.functions.columns import named_columns
from footfall.functions.kinds import HAS_SESSION, IS_CLICK
from footfall.operators.actions import timed
from footfall.operators.joins import lookup_join
from footfall.operators.ranking import rank_all
from footfall.sources.staging import stage

# Must be odd so that the median is a single day's share.
HISTORY_DAYS = 7


def detect_traffic_anomalies(actions: DataFrame, threshold: float = 3) -> DataFrame:
    """Return the actual ``sessions`` with clicks, the ``expected`` count and a ``verdict`` per day and category.

    The baseline is the category's median share of sessions with clicks over the previous seven days that had clicks,
    so shop-wide changes are not flagged. A deviation above ``threshold * sqrt(expected + 1)`` is a ``surge`` or a
    ``drop``; anything else is ``usual``. The first seven days are excluded, as are categories with neither actual nor
    expected sessions. Data for later days never changes an earlier day's rows.
    """
    counts = stage(_count_daily_sessions(actions))
    daily_totals = counts.filter("category_id IS NULL").selectExpr(
        "action_day", "sessions AS day_sessions"
    )
    days = stage(rank_all(daily_totals, ["action_day"], "day_number"))
    shares = lookup_join(
        counts.filter("category_id IS NOT NULL"),
        days,
        ["action_day"],
        spread="category_id",
    )

    # Explode each share to the days whose lookback window includes it. Missing shares are zero and would sort last.
    desc_comparator = f"(one, other) -> int(sign({_multiply_as_decimal('other.part', 'one.whole')} - {_multiply_as_decimal('one.part', 'other.whole')}))"
    prior_shares = "collect_list(IF(ahead > 0, struct(sessions AS part, day_sessions AS whole), NULL))"
    median = f"coalesce(get(array_sort({prior_shares}, {desc_comparator}), {HISTORY_DAYS // 2}), struct(0L AS part, 1L AS whole))"
    baselines = (
        shares.selectExpr("*", f"explode(sequence(0, {HISTORY_DAYS})) AS ahead")
        .groupBy("category_id", *named_columns(judged_day="day_number + ahead"))
        .agg(*named_columns(usual=median, sessions="max(IF(ahead = 0, sessions, 0))"))
        .filter("sessions > 0 OR usual.part > 0")
    )
    evaluated_days = days.filter(f"day_number > {HISTORY_DAYS}").withColumnRenamed(
        "day_number", "judged_day"
    )
    return lookup_join(
        baselines, evaluated_days, ["judged_day"], spread="category_id"
    ).select(
        "action_day",
        "category_id",
        "sessions",
        "day_sessions",
        *named_columns(
            expected="double(day_sessions) * usual.part / usual.whole",
            verdict=_build_anomaly_expr(Fraction(str(threshold))),
        ),
    )


def _count_daily_sessions(actions: DataFrame) -> DataFrame:
    """Count distinct ``sessions`` with clicks per day and category. A null category holds the overall daily count."""
    clicks = timed(actions, HAS_SESSION, IS_CLICK).groupBy(
        *named_columns(action_day=epoch_to_date("moment")), "session_id"
    )
    session_categories = clicks.agg(
        *named_columns(categories="collect_set(click_category_id)")
    )
    exploded = session_categories.selectExpr(
        "action_day", "explode(array_append(categories, bigint(NULL))) AS category_id"
    )
    return exploded.groupBy("action_day", "category_id").agg(
        *named_columns(sessions="count(*)")
    )


def _build_anomaly_expr(threshold: Fraction) -> str:
    """Build the ``verdict`` expression, squaring both sides and clearing denominators to be exact at the boundary."""
    expected = _multiply_as_decimal("day_sessions", "usual.part")
    deviation = f"({_multiply_as_decimal('sessions', 'usual.whole')} - {expected})"
    scaled_deviation = f"({deviation} * {threshold.denominator})"
    bound = f"({expected} + usual.whole) * usual.whole * {threshold.numerator**2}"
    # A square that overflows becomes null and counts as an anomaly, since it far exceeds any bound.
    return f"IF(try_multiply({scaled_deviation}, {scaled_deviation}) <= {bound}, 'usual', IF({deviation} > 0, 'surge', 'drop'))"


def _multiply_as_decimal(left: str, right: str) -> str:
    return f"CAST({left} AS DECIMAL(38, 0)) * {right}"
