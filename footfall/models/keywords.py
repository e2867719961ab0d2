"""Classify search keywords into product categories.

A keyword's features are its full text, its words and its character 3-grams and 4-grams, so unseen spellings share
features with known ones. Each feature votes for its most frequent category, weighted by how reliably it predicted that
category in training. The model is a table with one row per feature (the ``clue`` column).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from footfall.functions.clock import MINUTE, day_start_seconds
from footfall.functions.columns import named_columns, totals
from footfall.functions.kinds import HAS_SESSION, IS_CLICK, IS_SEARCH
from footfall.models.store import ModelStore
from footfall.operators.actions import timed
from footfall.operators.joins import lookup_join
from footfall.operators.sequences import with_latest_marker
from footfall.sources.staging import checkpoint


def predict_categories(
    actions: DataFrame, cutoff: date, store: ModelStore
) -> DataFrame:
    """Predict a category for each keyword searched on or after ``cutoff`` and count correctly classified searches."""
    examples = checkpoint(label_searches(actions, cutoff))
    votes = store.model_table(lambda: learn_votes(examples.filter("is_past")))

    holdout = examples.filter("NOT is_past")
    report = checkpoint(
        holdout.join(
            classify_keywords(holdout.select("keyword").distinct(), votes),
            "keyword",
            "left",
        )
        .groupBy("keyword", "predicted_category_id")
        .agg(
            *totals("examples"),
            *named_columns(
                correct="sum(IF(category_id = predicted_category_id, examples, 0))"
            ),
        )
        .select("keyword", "examples", "predicted_category_id", "correct")
    )
    metrics = named_columns(
        examples="sum(examples)", accuracy="sum(correct) / sum(examples)"
    )
    store.record(**report.agg(*metrics).first().asDict())
    return report


def label_searches(
    actions: DataFrame, cutoff: date, attribution_window: int = 5 * MINUTE
) -> DataFrame:
    """Label searches and count ``examples`` per keyword and category on each side of ``cutoff``.

    The label is the category of the session's next click within ``attribution_window`` seconds.
    """
    # Negate timestamps so that an as-of lookup finds the first click at least one second after each search.
    searches = timed(actions, HAS_SESSION, IS_SEARCH).groupBy(
        "session_id", *named_columns(moment="-(moment + 1)", keyword="search_keyword")
    )
    clicks = timed(actions, HAS_SESSION, IS_CLICK).groupBy(
        "session_id", *named_columns(moment="-moment")
    )
    events = searches.count().unionByName(
        clicks.agg(*named_columns(category_id="min(click_category_id)")),
        allowMissingColumns=True,
    )
    return (
        with_latest_marker(events, ["session_id"], "category_id")
        .filter(
            f"keyword IS NOT NULL AND moment - latest.moment < {attribution_window}"
        )
        .groupBy(
            "keyword",
            "latest.category_id",
            *named_columns(is_past=f"-moment - 1 < {day_start_seconds(cutoff)}"),
        )
        .agg(*named_columns(examples="sum(count)"))
    )


def learn_votes(examples: DataFrame) -> DataFrame:
    """Return the most frequent ``category_id`` and the vote weight (``strength``) for each feature (``clue``)."""
    return (
        _explode_keyword_features(examples)
        .groupBy("clue", "category_id")
        .agg(*totals("examples"))
        .groupBy("clue")
        .agg(
            *named_columns(
                category_id="min(struct(-examples, category_id)).category_id",
                # Use a decimal so that vote totals do not depend on summation order.
                strength="CAST(pow(max(examples) / (sum(examples) + 1), 2) AS DECIMAL(8, 7))",
            )
        )
    )


def classify_keywords(keywords: DataFrame, votes: DataFrame) -> DataFrame:
    """Return the ``predicted_category_id`` for each distinct ``keyword`` by weighted vote."""
    return (
        lookup_join(_explode_keyword_features(keywords), votes, ["clue"])
        .groupBy("keyword", "category_id")
        .agg(*totals("strength"))
        .groupBy("keyword")
        .agg(
            *named_columns(
                predicted_category_id="min(struct(-strength, category_id)).category_id"
            )
        )
    )


def _explode_keyword_features(rows: DataFrame) -> DataFrame:
    """Explode to one row per keyword feature. A shared empty-string feature ensures every keyword gets a prediction."""
    normalized_text = (
        r"regexp_replace(concat(' ', lower(keyword), ' '), r'[^\p{L}\p{M}\p{N}]+', ' ')"
    )
    tokens = (
        f"regexp_extract_all(text, '(?=({pattern}))', 1)"
        for pattern in (" [^ ]+ ", ".[^ ].", ".[^ ]{2}.")
    )
    features = f"array_distinct(concat(array('', text), {', '.join(tokens)}))"
    return rows.selectExpr("*", f"{normalized_text} AS text").selectExpr(
        *rows.columns, f"explode({features}) AS clue"
    )
