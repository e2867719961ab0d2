"""Forecast next week's daily clicks per category."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from footfall.functions.clock import epoch_to_date
from footfall.functions.columns import named_columns, totals
from footfall.functions.kinds import IS_CLICK
from footfall.models.store import ModelStore
from footfall.operators.actions import timed
from footfall.sources.staging import checkpoint

_DAYS_PER_WEEK = 7
_HALF_LIFE_DAYS = 28


def forecast_clicks(actions: DataFrame, cutoff: date, store: ModelStore) -> DataFrame:
    """Save and return daily forecast, actual and prior-week clicks per known category for the week from ``cutoff``.

    Each forecast is the site-wide baseline for that weekday times the category's share of clicks. The baseline is a
    weighted median, which is robust to spikes such as sale days. The share is pooled over all past days because daily
    counts per category are noisy. Both use the full history, exponentially decayed from its last day with a four-week
    half-life.
    """
    daily = checkpoint(
        timed(actions, IS_CLICK)
        .groupBy(
            *named_columns(
                category_id="click_category_id",
                ahead=f"datediff({epoch_to_date('moment')}, DATE'{cutoff}')",
            )
        )
        .agg(*named_columns(clicks="count(*)"))
    )
    last_day_offset = (
        daily.filter("ahead < 0").selectExpr("coalesce(max(ahead), 0)").first()[0]
    )
    weight = f"pow(2, (ahead - {last_day_offset}) / {_HALF_LIFE_DAYS})"
    daily = daily.selectExpr("*", f"IF(ahead < 0, clicks * {weight}, NULL) AS faded")
    median_exprs = (
        f"coalesce(percentile(IF(pmod(ahead, {_DAYS_PER_WEEK}) = {day}, clicks, NULL), 0.5, ceil(1e9 * {weight})), 0)"
        for day in range(_DAYS_PER_WEEK)
    )
    history = daily.filter("ahead < 0").groupBy("ahead").agg(*totals("clicks", "faded"))
    baselines, decayed_total = history.selectExpr(
        f"array({', '.join(median_exprs)})", "sum(faded)"
    ).first()

    def sum_clicks_on(day_offset: int) -> str:
        return f"sum(IF(ahead = {day_offset}, clicks, 0))"

    structs = (
        f"""struct(date_add(DATE'{cutoff}', {day}) AS forecast_day,
                   sum(faded) * {baseline / (decayed_total or 1)!r}D AS forecast_clicks,
                   {sum_clicks_on(day)} AS actual_clicks, {sum_clicks_on(day - _DAYS_PER_WEEK)} AS last_week_clicks)"""
        for day, baseline in enumerate(baselines)
    )
    weekly = daily.groupBy("category_id").agg(
        *named_columns(is_known="min(ahead) < 0", days=f"array({', '.join(structs)})")
    )
    forecast = store.table(
        "forecast", weekly.filter("is_known").selectExpr("category_id", "inline(days)")
    )
    metrics = named_columns(
        absolute_error="sum(abs(forecast_clicks - actual_clicks))",
        last_week_absolute_error="sum(abs(last_week_clicks - actual_clicks))",
    )
    store.record(**forecast.agg(*metrics).first().asDict())
    return forecast
