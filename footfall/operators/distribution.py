"""Session distribution across duration and depth buckets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from footfall.functions.bands import BUCKETS
from footfall.functions.columns import named_columns
from footfall.functions.fractions import rounded_ratio

BAND_COUNT_COLUMNS = ("session_count", *(bucket.name for bucket in BUCKETS))


def count_bands(sessions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per group, with its total ``session_count`` and one count column per bucket."""
    bucket_aggs = {bucket.name: f"count_if({bucket.test})" for bucket in BUCKETS}
    return sessions.groupBy(*by).agg(
        *named_columns(session_count="count(*)", **bucket_aggs)
    )


def compute_band_ratios(counts: DataFrame) -> DataFrame:
    """Convert bucket counts to fractions of all sessions, rounded to two decimals; null if there are no sessions."""
    ratio_exprs = (
        f"{rounded_ratio(bucket.name, 'session_count')} AS {bucket.name}_ratio"
        for bucket in BUCKETS
    )
    return counts.selectExpr(*_group_columns(counts), "session_count", *ratio_exprs)


def unpivot_bands(counts: DataFrame) -> DataFrame:
    """Unpivot bucket counts into one row per ``measure`` and ``band``, including empty buckets."""
    stack_args = ", ".join(
        f"'{bucket.measure}', '{bucket.label}', {bucket.name}" for bucket in BUCKETS
    )
    stack_expr = f"stack({len(BUCKETS)}, {stack_args}) AS (measure, band, sessions)"
    return counts.selectExpr(*_group_columns(counts), stack_expr, "session_count")


def _group_columns(counts: DataFrame) -> list[str]:
    return [name for name in counts.columns if name not in BAND_COUNT_COLUMNS]
