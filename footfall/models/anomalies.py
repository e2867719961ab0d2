"""Unsupervised anomaly scoring for sessions.

A feature's surprisal is the negative log of its empirical tail probability, the fraction of sessions with a value at
least as extreme. A session's score is the sum over its features (Li et al., "ECOD: unsupervised outlier detection
using empirical cumulative distribution functions", 2022). The model consists of one small histogram per feature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from footfall.functions.columns import named_columns, over
from footfall.functions.kinds import ACTION_TYPE_COUNTS
from footfall.operators.sessions import aggregate_sessions
from footfall.sources.staging import checkpoint

# Integer bucket per feature, with a width of 0.25 on a log2 scale for depth and pace, and 0.05 for action type ratios.
# Pace and the ratios are smoothed with pseudocounts so that very short sessions do not become outliers by chance.
ANOMALY_FEATURES = {
    "depth": "floor(4 * log2(step_length))",
    "pace": "floor(4 * log2((visit_length + 60) / (step_length + 1)))",
    **{
        action_type: f"floor(20 * {action_type} / (step_length + 5))"
        for action_type in ACTION_TYPE_COUNTS
    },
}


def score_sessions(actions: DataFrame) -> DataFrame:
    """Return each session's metrics, ``anomaly_score`` and top contributing feature (``main_trait``)."""
    sessions = checkpoint(
        aggregate_sessions(actions, **ACTION_TYPE_COUNTS).drop("start_time", "end_time")
    )
    surprisal_exprs = _build_surprisal_exprs(sessions)
    structs = ", ".join(
        f"struct({expr} AS surprise, '{name}' AS trait)"
        for name, expr in surprisal_exprs.items()
    )
    return sessions.selectExpr(
        "*",
        f"{' + '.join(surprisal_exprs.values())} AS anomaly_score",
        f"greatest({structs}).trait AS main_trait",
    )


def _build_surprisal_exprs(sessions: DataFrame) -> dict[str, str]:
    """Build a SQL surprisal lookup for each feature. A feature has at most a few hundred buckets to collect."""
    stack_args = ", ".join(
        f"'{feature}', {bucket_expr}"
        for feature, bucket_expr in ANOMALY_FEATURES.items()
    )
    left_tail, right_tail, total = (
        f"sum(count) {over(['trait'], order)}"
        for order in (["level"], ["level DESC"], [])
    )
    lookup_tables = dict(
        sessions.selectExpr(
            f"stack({len(ANOMALY_FEATURES)}, {stack_args}) AS (trait, level)"
        )
        .filter("level IS NOT NULL")
        .groupBy("trait", "level")
        .count()
        .selectExpr(
            "trait",
            "level",
            f"ln({total} / least({left_tail}, {right_tail})) AS surprise",
        )
        .groupBy("trait")
        .agg(*named_columns(surprises="collect_list(struct(level, surprise))"))
        .collect()
    )

    def build_lookup_expr(feature: str) -> str:
        entries = ", ".join(
            f"{bucket}L, {surprisal!r}D" for bucket, surprisal in lookup_tables[feature]
        )
        return (
            f"coalesce(try_element_at(map({entries}), {ANOMALY_FEATURES[feature]}), 0)"
        )

    return {
        feature: build_lookup_expr(feature) if feature in lookup_tables else "0D"
        for feature in ANOMALY_FEATURES
    }
