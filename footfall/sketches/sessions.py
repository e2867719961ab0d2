"""Approximate statistics for session duration and depth."""

from __future__ import annotations

from pyspark.sql import DataFrame

from footfall.functions.columns import named_columns
from footfall.operators.distribution import unpivot_bands, count_bands
from footfall.operators.sampling import DEFAULT_SEED
from footfall.operators.sessions import aggregate_sessions, with_start_slot

# The relative rank error of a quantile is at most 1 / _ACCURACY.
_ACCURACY = 10_000


def estimate_daily_quantiles(actions: DataFrame) -> DataFrame:
    """Compute the approximate p50, p90 and p99 and the exact maximum of session duration and depth per start day."""
    measures = "stack(2, 'visit_length', visit_length, 'step_length', step_length) AS (measure, value)"
    quantiles = f"percentile_approx(value, array(0.5, 0.9, 0.99), {_ACCURACY})"
    return (
        with_start_slot(aggregate_sessions(actions))
        .selectExpr("start_day", measures)
        .groupBy("start_day", "measure")
        .agg(
            *named_columns(
                sessions="count(*)",
                p50=f"{quantiles}[0]",
                p90=f"{quantiles}[1]",
                p99=f"{quantiles}[2]",
                max_value="max(value)",
            )
        )
    )


def estimate_band_ratios(
    actions: DataFrame, fraction: float = 0.1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate band ratios and their 95% margins of error from a sampled ``fraction`` of sessions.

    Sampling by a hash of the session id keeps sessions intact and drops the other rows before parsing and shuffling.
    """
    sampled = actions.filter(
        f"xxhash64({seed:d}, session_id) / pow(2, 64) + 0.5 < {fraction}"
    )
    estimate = "try_divide(sessions, session_count)"
    return unpivot_bands(count_bands(aggregate_sessions(sampled))).selectExpr(
        "measure",
        "band",
        "session_count AS sampled_sessions",
        f"{estimate} AS share_estimate",
        f"1.96D * sqrt(try_divide({estimate} * (1 - {estimate}), session_count)) AS margin",
    )
