"""Test pooled models against brute-force reference fits and holdout data."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from earshot.learning import churn, gap_mixture, pooled, segments
from earshot.operators.audience import active_days
from earshot.plans import learning
from earshot.plans.inputs import (
    IS_CLEAN_SQL,
    WITH_DATED_SESSIONS,
    WITH_SERIES,
    load_dated_log,
    load_filled_user_days,
)
from earshot.plans.learning import DEFAULT_CUTOFF
from tests.support import assert_same_rows, day, make_df, collect_sorted_rows, run_sql


def test_lag_regression_matches_least_squares(spark, data_dir):
    sql = f"""{WITH_SERIES}
        SELECT 1 AS intercept, lag(y, 1) OVER w AS lag_1, lag(y, 2) OVER w AS lag_2,
            lag(y, 7) OVER w AS lag_7, (isodow(date) > 5)::INT AS weekend, y
        FROM series WINDOW w AS (PARTITION BY user_id ORDER BY t) QUALIFY t >= 7"""
    examples = run_sql(sql, data_dir).to_pandas()
    features = examples.drop(columns="y")
    expected = dict(zip(features, np.linalg.lstsq(features, examples.y)[0]))
    rows = collect_sorted_rows(learning.pooled_lag_regression(spark, data_dir))
    assert {term: value for term, value, _ in rows} == pytest.approx(
        expected, abs=1e-10
    )
    assert {count for *_, count in rows} == {len(examples)}


def test_lag_regression_without_unique_solution_is_empty(spark):
    linear_df = make_df(
        spark,
        [("u", day(n), n) for n in range(40)],
        "user_id string, date date, y bigint",
    )
    assert collect_sorted_rows(pooled.lag_regression(linear_df, ["user_id"], "y")) == []


def test_next_day_model_outperforms_two_week_moving_average(spark, large_data_dir):
    result = learning.pooled_next_day_model(spark, large_data_dir)
    sql = f"""{WITH_SERIES}
        SELECT user_id, date, y AS actual_sessions, avg(y) OVER w AS baseline_sessions FROM series
        WINDOW w AS (PARTITION BY user_id ORDER BY t ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
        QUALIFY t >= 14 AND date >= DATE '{DEFAULT_CUTOFF}'"""
    assert_same_rows(result.drop("predicted_sessions"), run_sql(sql, large_data_dir))
    actual, baseline, predicted = np.array(
        [row[2:] for row in collect_sorted_rows(result)]
    ).T
    assert predicted.min() >= 0
    assert np.mean((predicted - actual) ** 2) < np.mean((baseline - actual) ** 2)


def test_next_day_model_has_no_target_leakage(spark, data_dir):
    daily_df = (
        load_filled_user_days(spark, data_dir)
        .withColumnRenamed("total_session_count", "y")
        .checkpoint()
    )
    perturbed_df = daily_df.withColumn(
        "y", when(col("date") < DEFAULT_CUTOFF, col("y")).otherwise(50)
    )
    original_predictions, perturbed_predictions = (
        pooled.next_day_predictions(series, ["user_id"], "y", DEFAULT_CUTOFF)
        .where(col("date") == DEFAULT_CUTOFF)
        .drop("actual")
        for series in (daily_df, perturbed_df)
    )
    assert_same_rows(original_predictions, perturbed_predictions)


def area_under_roc(scores, labels):
    pairwise_diffs = scores[labels].to_numpy()[:, None] - scores[~labels].to_numpy()
    return np.mean((pairwise_diffs > 0) + (pairwise_diffs == 0) / 2)


def test_churn_model_outperforms_idle_days_and_constant_baselines(
    spark, large_data_dir
):
    result = learning.churn_prediction(spark, large_data_dir)
    sql = f"""{WITH_DATED_SESSIONS}
        SELECT user_id, min(age) FILTER (age > 0) AS idle_days,
            NOT bool_or(age BETWEEN -29 AND 0) AS churned
        FROM (SELECT *, DATE '{DEFAULT_CUTOFF}' - date AS age FROM user_days)
        GROUP BY user_id HAVING idle_days <= 28"""
    assert_same_rows(result.drop("churn_probability"), run_sql(sql, large_data_dir))
    users = result.toPandas()
    assert area_under_roc(users.churn_probability, users.churned) > area_under_roc(
        users.idle_days, users.churned
    )
    assert np.mean((users.churn_probability - users.churned) ** 2) < users.churned.var(
        ddof=0
    )


def test_churn_probabilities_ignore_future_plays(spark, data_dir):
    activity_df = active_days(*load_dated_log(spark, data_dir)).checkpoint()
    full_history_scores, pre_cutoff_scores = (
        churn.churn_probabilities(history_df, DEFAULT_CUTOFF).drop("churned")
        for history_df in (activity_df, activity_df.where(col("date") < DEFAULT_CUTOFF))
    )
    assert_same_rows(full_history_scores, pre_cutoff_scores)


def test_models_learn_from_small_training_sets(spark):
    seasonal_df = make_df(
        spark,
        [("u", day(n), 9 * (n % 7 == 5)) for n in range(77)],
        "user_id string, date date, y bigint",
    )
    preds = pooled.next_day_predictions(
        seasonal_df, ["user_id"], "y", day(70)
    ).toPandas()
    assert ((preds.predicted - preds.actual) ** 2).mean() < 0.1 * (
        (preds.baseline - preds.actual) ** 2
    ).mean()

    days_by_user = {
        "regular": range(100),
        "left": [65],
        "also left": [50],
        "newcomer": [99],
    }
    rows = [
        (user, day(n), 1)
        for user, day_offsets in days_by_user.items()
        for n in day_offsets
    ]
    scored_df = churn.churn_probabilities(
        make_df(spark, rows, "user_id string, date date, play_count bigint"), day(100)
    )
    probabilities = dict(
        collect_sorted_rows(scored_df.select("user_id", "churn_probability"))
    )
    assert probabilities["newcomer"] > 2 * probabilities["regular"]


def test_recommendations_exclude_played_artists_and_outperform_popularity_baseline(
    spark, large_data_dir
):
    sql = f"""SELECT user_id, artist_id, min(ts) < DATE '{DEFAULT_CUTOFF}' FROM plays
        WHERE {IS_CLEAN_SQL} AND ts IS NOT NULL AND artist_id IS NOT NULL GROUP BY ALL"""
    train_artists = defaultdict(set)
    holdout_artists = defaultdict(set)
    for user, artist, is_before_cutoff in collect_sorted_rows(
        run_sql(sql, large_data_dir)
    ):
        (train_artists if is_before_cutoff else holdout_artists)[user].add(artist)
    listener_counts = Counter(
        artist for artists in train_artists.values() for artist in artists
    )
    popular_artists = sorted(
        listener_counts, key=lambda artist: (-listener_counts[artist], artist)
    )
    recommendations = (
        learning.artist_recommendations(spark, large_data_dir)
        .toPandas()
        .sort_values("suggestion_rank")
    )
    assert set(recommendations.user_id) == set(train_artists)
    model_hits = baseline_hits = 0
    for user, recs in recommendations.groupby("user_id"):
        candidates = [
            artist for artist in popular_artists if artist not in train_artists[user]
        ]
        assert list(recs.suggestion_rank) == list(
            range(1, min(len(candidates), 10) + 1)
        )
        assert (
            recs.artist_id.is_unique
            and set(recs.artist_id) <= set(candidates)
            and recs.score.is_monotonic_decreasing
        )
        model_hits += len(holdout_artists[user] & set(recs.artist_id))
        baseline_hits += len(holdout_artists[user] & set(candidates[:10]))
    assert model_hits > 1.3 * baseline_hits


def test_listeners_are_assigned_to_nearest_centroid(spark, data_dir):
    users = (
        learning.listener_segments(spark, data_dir).toPandas().sort_values("user_id")
    )
    sql = f"""{WITH_DATED_SESSIONS}
        SELECT user_id, list(first_second % 86400 // 21600 + 4 * (isodow(date) > 5)::INT)
        FROM sessions GROUP BY user_id HAVING count(*) >= 10"""
    shares = np.array(
        [
            np.bincount(p, minlength=8) / len(p)
            for _, p in collect_sorted_rows(run_sql(sql, data_dir))
        ]
    )
    np.testing.assert_allclose(np.stack(users.shares), shares)
    centroids = np.array(
        [shares[users.segment == segment_id].mean(axis=0) for segment_id in range(4)]
    )
    distances = np.linalg.norm(shares[:, None] - centroids, axis=2)
    np.testing.assert_array_equal(users.segment, distances.argmin(axis=1))
    np.testing.assert_allclose(users.distance, distances.min(axis=1))


@pytest.mark.parametrize("kinds", [1, 4, 5])
def test_listeners_with_identical_features_share_one_segment(spark, kinds):
    shares = [np.eye(8)[0]] * 300 + list(np.eye(8)[:kinds])
    users = make_df(
        spark,
        list(enumerate(s.tolist() for s in shares)),
        "user_id int, shares array<double>",
    )
    assignments = collect_sorted_rows(
        segments.segment_listeners(users).select("shares", "segment").distinct()
    )
    assert len(assignments) == kinds and {segment for _, segment in assignments} == set(
        range(min(kinds, 4))
    )


def test_binned_gap_mixture_matches_unbinned_fit(spark, data_dir):
    sql = f"{WITH_DATED_SESSIONS} SELECT gap FROM labelled WHERE gap > 0"
    gaps = run_sql(sql, data_dir)["gap"].to_numpy()
    log_gaps = np.log(gaps)
    responsibilities = np.array([gaps > 1200, gaps <= 1200], dtype=float)
    for _ in range(500):
        component_size = responsibilities.sum(axis=1, keepdims=True)
        mean = (responsibilities * log_gaps).sum(axis=1, keepdims=True) / component_size
        variance = (responsibilities * (log_gaps - mean) ** 2).sum(
            axis=1, keepdims=True
        ) / component_size
        density = (
            component_size
            / np.sqrt(variance)
            * np.exp(-((log_gaps - mean) ** 2) / (2 * variance))
        )
        responsibilities = density / density.sum(axis=0)
    rows = collect_sorted_rows(learning.session_gap_mixture(spark, data_dir))
    assert [row[0] for row in rows] == ["between", "within"]
    expected = np.hstack([component_size / len(log_gaps), mean, np.sqrt(variance)])
    np.testing.assert_allclose([row[1:] for row in rows], expected, rtol=1e-5)


def test_gap_mixture_applies_variance_floor_and_requires_both_components(spark):
    gaps = make_df(
        spark, [(0, 9), (1200, 3), (5000, 1)], "gap_sec bigint, gap_count bigint"
    )
    actual = [row[1:] for row in collect_sorted_rows(gap_mixture.fit_gap_mixture(gaps))]
    np.testing.assert_allclose(
        actual, [(0.25, np.log(5000), 0.01), (0.75, np.log(1200), 0.01)]
    )
    assert (
        collect_sorted_rows(gap_mixture.fit_gap_mixture(gaps.where("gap_sec <= 1200")))
        == []
    )


def test_next_song_prediction_outperforms_transition_count_baseline(spark, data_dir):
    sql = f"""{WITH_DATED_SESSIONS}
        SELECT lag(track_id) OVER (PARTITION BY user_id, session_no ORDER BY place) AS source,
            track_id, date
        FROM labelled QUALIFY source <> track_id"""
    transition_counts = defaultdict(Counter)
    holdout_pairs = []
    for source, target, date in collect_sorted_rows(run_sql(sql, data_dir)):
        if date < DEFAULT_CUTOFF:
            transition_counts[source][target] += 1
        else:
            holdout_pairs.append((source, target))
    baseline = {
        (source, t)
        for source, counts in transition_counts.items()
        for t, _ in counts.most_common(10)
    }
    rows = collect_sorted_rows(learning.next_song_prediction(spark, data_dir))
    assert [row[:2] for row in rows] == [
        (s, rank) for s in sorted(transition_counts) for rank in range(1, 11)
    ]
    predicted = {(source, target) for source, _, target in rows if source != target}
    assert len(predicted) == len(rows) and baseline <= predicted
    assert sum(pair in predicted for pair in holdout_pairs) > sum(
        pair in baseline for pair in holdout_pairs
    )
