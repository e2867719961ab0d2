"""Cluster sessions into segments by duration and activity."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import named_columns
from footfall.functions.kinds import ACTION_TYPE_COUNTS
from footfall.models.store import ModelStore
from footfall.operators.sampling import DEFAULT_SEED
from footfall.operators.sessions import aggregate_sessions
from footfall.sources.staging import checkpoint

MEASURES = ("visit_length", *ACTION_TYPE_COUNTS)

_NUM_RESTARTS = 3


def segment_sessions(
    actions: DataFrame,
    store: ModelStore,
    num_segments: int = 6,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign a ``segment`` to each timestamped session using k-means on log-transformed, standardised ``MEASURES``.

    The size and mean values of each segment are written to the ``segments`` table.
    """
    timed_sessions = aggregate_sessions(actions, **ACTION_TYPE_COUNTS).filter(
        "start_time IS NOT NULL"
    )
    sessions = checkpoint(timed_sessions.select("session_id", *MEASURES))
    has_variance_expr = " OR ".join(f"min({name}) < max({name})" for name in MEASURES)
    if sessions.selectExpr(has_variance_expr).first()[0] or store.has_model():
        features_df = sessions.withColumn("logarithms", _log_feature_vector())
        model = store.model(
            PipelineModel, lambda: _train(features_df, num_segments, seed)
        )
        segmented = model.transform(features_df).select(*sessions.columns, "segment")
    else:
        segmented = sessions.selectExpr("*", "0 AS segment")

    mean_aggs = {f"mean_{name}": f"avg({name})" for name in MEASURES}
    store.table(
        "segments",
        segmented.groupBy("segment").agg(
            *named_columns(sessions="count(*)", **mean_aggs)
        ),
    )
    return segmented


def _train(features_df: DataFrame, num_segments: int, seed: int) -> PipelineModel:
    """Fit k-means on distinct points weighted by session count: equivalent to using all sessions, with fewer rows."""
    scaler = StandardScaler(
        inputCol="logarithms", outputCol="features", withMean=True
    ).fit(features_df)
    distinct_points = (
        features_df.groupBy(*MEASURES)
        .agg(*named_columns(sessions="count(*)"))
        .withColumn("logarithms", _log_feature_vector())
    )
    weighted_points = checkpoint(
        scaler.transform(distinct_points).select("features", "sessions")
    )
    kmeans = KMeans(
        k=num_segments,
        weightCol="sessions",
        predictionCol="segment",
        maxIter=100,
        tol=0.02,
    )
    candidate_models = (
        kmeans.setSeed(seed + restart).fit(weighted_points)
        for restart in range(_NUM_RESTARTS)
    )
    return PipelineModel(
        [scaler, min(candidate_models, key=lambda model: model.summary.trainingCost)]
    )


def _log_feature_vector() -> Column:
    return array_to_vector(F.array(*map(F.log1p, MEASURES)))
