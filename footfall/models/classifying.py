"""Train and evaluate binary classifiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import named_columns
from footfall.sources.tables import literal_table

_SCORE_BINS = 10_000


def train_classifier(
    examples: DataFrame, features: Sequence[str], label: str
) -> LogisticRegressionModel:
    """Fit a logistic regression from numeric feature expressions and a boolean label expression.

    One all-zero example per class is added so that training also succeeds on single-class or empty input.
    """
    dummy_rows = [
        {"values": [0.0] * len(features), "label": class_label}
        for class_label in (0.0, 1.0)
    ]
    train_df = examples.selectExpr(
        f"{_feature_array_expr(features)} AS values",
        f"CAST({label} AS DOUBLE) AS label",
    ).union(
        literal_table(
            examples.sparkSession,
            {"values": "array<double>", "label": "double"},
            dummy_rows,
        )
    )
    estimator = LogisticRegression(
        regParam=1e-3, maxIter=25, tol=1e-4, probabilityCol="chances"
    )
    return estimator.fit(train_df.withColumn("features", array_to_vector("values")))


def with_probability(
    model: LogisticRegressionModel, df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add the predicted ``probability`` of the positive class."""
    predictions = model.transform(
        df.withColumn(
            "features", array_to_vector(F.expr(_feature_array_expr(features)))
        )
    )
    return predictions.select(
        *df.columns, vector_to_array("chances")[1].alias("probability")
    )


def measure(predictions: DataFrame, label: str) -> dict[str, float | None]:
    """Return the example count, actual and predicted positive rates, and ROC AUC.

    AUC is approximated from a fine-grained ``probability`` histogram, using one aggregation and no distributed sort.
    """
    bins = predictions.groupBy(
        *named_columns(bin=f"floor(probability * {_SCORE_BINS})")
    ).agg(
        *named_columns(
            yes=f"count_if({label})",
            no=f"count_if(NOT {label})",
            expected="sum(probability)",
        )
    )
    positives = negatives = probability_sum = concordant_pairs = 0.0
    for row in sorted(bins.limit(_SCORE_BINS + 1).collect()):
        concordant_pairs += row.yes * (negatives + row.no / 2)
        positives = positives + row.yes
        negatives = negatives + row.no
        probability_sum = probability_sum + row.expected
    total = positives + negatives
    return {
        "cases": total,
        "true_share": positives / total if total else None,
        "predicted_share": probability_sum / total if total else None,
        "area_under_roc": (
            concordant_pairs / (positives * negatives)
            if positives and negatives
            else None
        ),
    }


def _feature_array_expr(features: Sequence[str]) -> str:
    return f"CAST(array({', '.join(features)}) AS ARRAY<DOUBLE>)"
