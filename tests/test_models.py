"""Model tests: row coverage, holdout performance, data leakage and reuse of saved models."""

from collections import defaultdict
from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from footfall.models import (
    ages,
    keywords,
    propensity,
    queries,
    recommending,
    returning,
    segments,
)
from footfall.models.store import ModelStore
from footfall.sources.shop import Shop
from tests.comparing import PRODUCTS_SQL, rows_of, fetch_sql_rows
from tests.shops import action, write_dataset

CUTOFF = date(2024, 3, 11)


@pytest.fixture
def has_signal(data_dir, medium_shop):
    """Whether to check model quality. The edge-case dataset is random, so only its output rows are checked."""
    return data_dir == medium_shop


def read_stored_table(folder, table) -> pd.DataFrame:
    (path,) = Path(folder.path).glob(f"runs/*/{table}")
    return pd.read_parquet(path)


def quality(folder) -> dict:
    return dict(read_stored_table(folder, "quality").itertuples(index=False))


def area_under_roc(labels, probabilities) -> float:
    pos_scores = probabilities[labels].to_numpy()[:, None]
    neg_scores = probabilities[~labels].to_numpy()
    return ((pos_scores > neg_scores) + (pos_scores == neg_scores) / 2).mean()


def test_order_propensity(spark, data_dir, has_signal, folder):
    result = queries.order_propensity(spark, data_dir, output_dir=folder.path)
    assert rows_of(result, "session_id", "ordered_later") == fetch_sql_rows(
        data_dir,
        f"""SELECT session_id, bool_or(order_category_ids NOTNULL AND acted_at >= start_time + INTERVAL 60 SECOND)
            FROM timed_steps JOIN all_sessions USING (session_id)
            WHERE start_time >= '{CUTOFF}' GROUP BY 1 ORDER BY 1""",
    )
    scored_pdf = result.toPandas()
    auc = area_under_roc(scored_pdf.ordered_later, scored_pdf.probability)
    assert quality(folder)["area_under_roc"] == pytest.approx(auc, abs=1e-3)
    if has_signal:
        assert auc > 0.63
        assert scored_pdf.probability.mean() == pytest.approx(
            scored_pdf.ordered_later.mean(), abs=0.03
        )


def test_user_return_prediction(spark, data_dir, has_signal):
    result = queries.user_return_prediction(spark, data_dir)
    assert rows_of(result, "user_id", "active_days", "returned") == fetch_sql_rows(
        data_dir,
        f"""SELECT user_id, count(DISTINCT action_day) FILTER (action_day < '{CUTOFF}') AS days,
                   bool_or(action_day - DATE '{CUTOFF}' BETWEEN 0 AND 6)
            FROM user_steps GROUP BY 1 HAVING days > 0 ORDER BY 1""",
    )
    scored_pdf = result.toPandas()
    assert scored_pdf.probability.between(0, 1).all()
    if has_signal:
        assert area_under_roc(scored_pdf.returned, scored_pdf.probability) > 0.7


def test_future_rows_do_not_leak_into_predictions(spark, small_shop, folder):
    actions_df = Shop.in_folder(spark, small_shop).actions

    def score(predict_fn, df, store_name):
        return {
            row[0]: row.probability
            for row in predict_fn(df, CUTOFF, ModelStore(folder / store_name)).collect()
        }

    history_df = actions_df.where(f"action_time < TIMESTAMP_NTZ'{CUTOFF}'")
    full_log_scores = score(returning.predict_returns, actions_df, "all")
    assert score(returning.predict_returns, history_df, "past") == pytest.approx(
        full_log_scores
    )

    ((session_id, as_of),) = fetch_sql_rows(
        small_shop,
        f"""SELECT session_id, start_time + INTERVAL 60 SECOND FROM all_sessions
            WHERE start_time >= '{CUTOFF}' AND orders > 0 AND visit_length > 60 ORDER BY start_time LIMIT 1""",
    )
    as_of_scores = score(
        propensity.predict_orders,
        actions_df.where(f"action_time < TIMESTAMP_NTZ'{as_of}'"),
        "mark",
    )
    assert as_of_scores[session_id] == pytest.approx(
        score(propensity.predict_orders, actions_df, "whole")[session_id]
    )


def test_recommendations_are_unseen_ranked_and_complete(
    spark, data_dir, has_signal, folder
):
    train_clicks = defaultdict(set)
    holdout_clicks = defaultdict(set)
    recs = defaultdict(list)
    sql = f"SELECT user_id, click_product_id, acted_at < '{CUTOFF}' FROM user_steps WHERE click_product_id NOTNULL"
    for user, product, is_train in fetch_sql_rows(data_dir, sql):
        (train_clicks if is_train else holdout_clicks)[user].add(product)
    for user, rank, product, score in rows_of(
        queries.product_recommendations(spark, data_dir, output_dir=folder.path)
    ):
        recs[user].append((-score, product))
        assert rank == len(recs[user])

    catalogue = set().union(*train_clicks.values())
    hits = []
    assert recs.keys() <= train_clicks.keys()
    for user, seen in train_clicks.items():
        products = {product for _, product in recs[user]}
        assert recs[user] == sorted(recs[user])
        assert (
            len(recs[user])
            == len(products & (catalogue - seen))
            == min(10, len(catalogue - seen))
        )
        if user in holdout_clicks:
            hits.append(bool(products & holdout_clicks[user]))
    assert quality(folder)["hit_rate"] == pytest.approx(np.mean(hits))
    if has_signal:
        assert quality(folder)["hit_rate"] > quality(folder)["popularity_hit_rate"]


def test_keyword_categories(spark, data_dir, has_signal):
    train_labels = set()
    holdout_labels = defaultdict(list)
    for keyword, label, is_train in fetch_sql_rows(
        data_dir,
        f"""SELECT search_keyword, (
                SELECT first(click_category_id ORDER BY acted_at, click_category_id) FROM timed_steps
                WHERE session_id = asked.session_id AND click_category_id NOTNULL
                  AND date_diff('second', asked.acted_at, acted_at) BETWEEN 1 AND 300) AS label, acted_at < '{CUTOFF}'
            FROM timed_steps asked WHERE search_keyword <> ''""",
    ):
        if label is not None and is_train:
            train_labels.add(label)
        elif label is not None:
            holdout_labels[keyword].append(label)

    rows = queries.keyword_category_model(spark, data_dir).collect()
    assert sorted(row.keyword for row in rows) == sorted(holdout_labels)
    for keyword, examples, predicted, correct in rows:
        assert predicted in train_labels
        assert (examples, correct) == (
            len(holdout_labels[keyword]),
            holdout_labels[keyword].count(predicted),
        )
    if has_signal:
        assert sum(row.correct for row in rows) >= 0.68 * sum(
            row.examples for row in rows
        )


def test_session_segments(spark, data_dir, has_signal, folder):
    sessions_pdf = queries.session_segments(spark, data_dir, folder.path).toPandas()
    feature_cols = list(segments.MEASURES)
    sql = f"SELECT session_id, {', '.join(feature_cols)} FROM all_sessions WHERE start_time NOTNULL ORDER BY 1"
    assert sorted(
        sessions_pdf.drop(columns="segment").itertuples(index=False)
    ) == fetch_sql_rows(data_dir, sql)

    features = np.log1p(sessions_pdf[feature_cols])
    features = (features - features.mean()) / features.std()
    residuals = features - features.groupby(sessions_pdf.segment).transform("mean")
    assert sessions_pdf.groupby(feature_cols).segment.nunique().max() == 1
    segment_sizes = (
        read_stored_table(folder, "segments").set_index("segment").sessions.to_dict()
    )
    assert (
        segment_sizes == sessions_pdf.segment.value_counts().to_dict()
        and segment_sizes.keys() == set(range(6))
    )
    if has_signal:
        assert (residuals**2).to_numpy().sum() < 0.3 * (features**2).to_numpy().sum()


def test_age_model_beats_mean_baseline_without_holdout_leakage(
    spark, data_dir, has_signal, folder
):
    estimates = rows_of(queries.estimate_missing_age(spark, data_dir, folder.path))
    assert [row[:3] for row in estimates] == fetch_sql_rows(
        data_dir,
        """SELECT user_id, IF(usable, 'holdout', 'missing'), IF(usable, age, NULL)
           FROM (SELECT *, age BETWEEN 1 AND 110 AS usable FROM user_info)
           SEMI JOIN (FROM actions WHERE click_category_id NOTNULL) USING (user_id)
           WHERE usable IS NOT TRUE OR user_id % 5 = 0 ORDER BY 1""",
    )
    rmse = np.sqrt(
        np.mean([(estimate - age) ** 2 for _, _, age, estimate in estimates if age])
    )
    assert quality(folder)["holdout_error"] == pytest.approx(rmse)

    inputs = Shop.in_folder(spark, data_dir)
    masked_users_df = inputs.users.selectExpr(
        "user_id", "IF(user_id % 5 = 0, 99, age) AS age"
    )
    masked_estimates = rows_of(
        ages.estimate_ages(inputs.log, masked_users_df, ModelStore(folder / "blind"))
    )
    assert [row[3] for row in masked_estimates] == pytest.approx(
        [row[3] for row in estimates]
    )
    if has_signal:
        assert rmse < 0.97 * quality(folder)["mean_age_error"]


def test_age_model_beats_mean_baseline_by_five_percent_on_large_holdout(
    spark, large_shop
):
    holdout_pdf = queries.estimate_missing_age(spark, large_shop).toPandas().dropna()
    actual_ages = holdout_pdf.iloc[:, 2]
    estimates = holdout_pdf.iloc[:, 3]
    assert len(holdout_pdf) >= 1000
    assert np.sqrt(((estimates - actual_ages) ** 2).mean()) <= 0.95 * actual_ages.std(
        ddof=0
    )


def test_embedding_nearest_neighbours_share_category(spark, data_dir, has_signal):
    products = [row for row in fetch_sql_rows(data_dir, PRODUCTS_SQL) if row[1] >= 5]
    rows = rows_of(queries.product_embeddings(spark, data_dir))
    assert [row[:2] for row in rows] == [row[:2] for row in products]

    vectors = np.array([row[2] for row in rows])
    categories = np.array([row[2] for row in products])
    assert vectors.shape[1] == 32
    np.testing.assert_allclose(np.linalg.norm(vectors, axis=1), 1)
    neighbours = np.argsort(3 * np.eye(len(rows)) - vectors @ vectors.T, axis=1)[:, :5]
    if has_signal:
        assert (categories[neighbours] == categories[:, None]).mean() > 0.7


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir, has_signal):
    result = queries.category_click_forecast(spark, data_dir)
    assert rows_of(result.drop("forecast_clicks")) == fetch_sql_rows(
        data_dir,
        f"""SELECT click_category_id, day, count(*) FILTER (action_day = day), count(*) FILTER (action_day = day - 7)
            FROM actions, (SELECT DATE '{CUTOFF}' + range::INT AS day FROM range(7))
            WHERE click_category_id NOTNULL GROUP BY 1, 2 HAVING min(action_day) < '{CUTOFF}' ORDER BY 1, 2""",
    )
    daily_pdf = result.toPandas()
    assert (daily_pdf.forecast_clicks >= 0).all()
    abs_errors = (
        daily_pdf[["forecast_clicks", "last_week_clicks"]]
        .sub(daily_pdf.actual_clicks, axis=0)
        .abs()
        .sum()
    )
    if has_signal:
        assert abs_errors.forecast_clicks < 0.8 * abs_errors.last_week_clicks


def test_forecast_uses_old_history_and_ignores_outlier_day(spark, tmp_path):
    days = [
        day
        for day in range(1, 29)
        for _ in range(50 if day == 16 else (day - 1) % 7 + 1)
    ]
    data_dir = write_dataset(
        tmp_path,
        [
            action("s", 1, f"2024-01-{day:02d} 9:00:00", click_category_id=4)
            for day in days
        ],
    )
    forecast = rows_of(
        queries.category_click_forecast(spark, data_dir),
        "forecast_day",
        "forecast_clicks",
    )
    assert [clicks for _, clicks in forecast] == pytest.approx([1, 2, 3, 4, 5, 6, 7])


def test_bot_sessions_have_higher_anomaly_scores(spark, data_dir, has_signal):
    scored_pdf = queries.session_anomaly_scores(spark, data_dir).toPandas()
    assert [(len(scored_pdf),)] == fetch_sql_rows(
        data_dir, "SELECT count(*) FROM all_sessions"
    )
    assert np.isfinite(scored_pdf.anomaly_score).all()
    is_bot = (scored_pdf.step_length > 60) & ~scored_pdf.visit_length.between(
        2 * scored_pdf.step_length, 86400
    )
    if has_signal:
        assert area_under_roc(is_bot, scored_pdf.anomaly_score) > 0.98


@pytest.mark.parametrize(
    "query, module, training",
    [
        (queries.order_propensity, propensity, "train_classifier"),
        (queries.user_return_prediction, returning, "train_classifier"),
        (queries.product_recommendations, recommending, "learn_catalogue"),
        (queries.keyword_category_model, keywords, "learn_votes"),
        (queries.session_segments, segments, "_train"),
        (queries.estimate_missing_age, ages, "_train"),
    ],
)
def test_rerun_reuses_saved_model(
    spark, unruly_shop, folder, monkeypatch, query, module, training
):
    first = rows_of(query(spark, unruly_shop, output_dir=folder.path))
    monkeypatch.setattr(module, training, None)
    assert first and rows_of(query(spark, unruly_shop, output_dir=folder.path)) == [
        pytest.approx(row) for row in first
    ]


@pytest.mark.parametrize(
    "query",
    [queries.order_propensity, queries.session_segments, queries.estimate_missing_age],
)
def test_scores_single_session_without_training_data(spark, tmp_path, query):
    data_dir = write_dataset(
        tmp_path,
        [action("s", 5, f"{CUTOFF} 9:00:00", click_category_id=1)],
        [{"user_id": 5}],
    )
    (row,) = query(spark, data_dir).collect()
    assert np.isfinite(row[-1])
