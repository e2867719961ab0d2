"""Estimate user age from clicked categories."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from footfall.functions.columns import named_columns
from footfall.functions.kinds import HAS_USER, IS_CLICK
from footfall.models.store import ModelStore
from footfall.sources.staging import checkpoint
from footfall.sources.tables import literal_table

YOUNGEST, OLDEST = 1, 110

# Total ridge penalty. It is divided by the number of training users, so regularization weakens with more data.
_REGULARIZATION = 80.0


def estimate_ages(actions: DataFrame, users: DataFrame, store: ModelStore) -> DataFrame:
    """Save and return ``estimated_age`` for users with clicks whose age is ``missing`` or in the ``holdout`` set.

    Users with a valid age and an ID divisible by five are held out for evaluation.
    """
    # Log-scale the term frequency of each category to limit the influence of shared accounts and bots.
    interests = (
        actions.filter(f"{HAS_USER} AND {IS_CLICK}")
        .groupBy("user_id", "click_category_id")
        .count()
        .groupBy("user_id")
        .agg(
            *named_columns(
                interests="flatten(collect_list(array_repeat(click_category_id, int(log2(count)) + 1)))"
            )
        )
    )
    role_expr = "CASE WHEN known_age IS NULL THEN 'missing' WHEN user_id % 5 = 0 THEN 'holdout' ELSE 'training' END"
    ages = users.selectExpr(
        "user_id", f"IF(age BETWEEN {YOUNGEST} AND {OLDEST}, age, NULL) AS known_age"
    )
    dataset = checkpoint(
        interests.join(ages, "user_id").selectExpr("*", f"{role_expr} AS role")
    )

    train_df = dataset.filter("role = 'training'").select("interests", "known_age")
    count, mean_age = train_df.selectExpr(
        "count(*)", f"coalesce(avg(known_age), {(YOUNGEST + OLDEST) // 2})"
    ).first()
    model = store.model(PipelineModel, lambda: _train(train_df, count, mean_age))

    predictions = model.transform(dataset.filter("role <> 'training'")).selectExpr(
        "user_id",
        "role",
        "known_age",
        f"least(greatest(prediction, {YOUNGEST}), {OLDEST}) AS estimated_age",
    )
    estimates = store.table("estimated_ages", predictions)
    metrics = named_columns(
        holdout_users="count(known_age)",
        holdout_error="sqrt(avg(pow(estimated_age - known_age, 2)))",
        mean_age_error=f"sqrt(avg(pow({mean_age}D - known_age, 2)))",
    )
    store.record(**estimates.agg(*metrics).first().asDict())
    return estimates


def _train(train_df: DataFrame, count: int, mean_age: float) -> PipelineModel:
    if not count:
        dummy = {"interests": [], "known_age": mean_age}
        train_df = literal_table(
            train_df.sparkSession,
            {"interests": "array<bigint>", "known_age": "double"},
            [dummy],
        )
    stages = [
        HashingTF(inputCol="interests", outputCol="counts", numFeatures=2**15),
        Normalizer(inputCol="counts", outputCol="features"),
        LinearRegression(
            labelCol="known_age",
            regParam=_REGULARIZATION / max(count, 1),
            standardization=False,
            maxIter=30,
            tol=1e-4,
        ),
    ]
    return Pipeline(stages=stages).fit(train_df)
