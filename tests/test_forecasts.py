"""Test the remaining forecast models on exact patterns, and all fitted models on held-out listening data."""

import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, concat_ws, lit, unix_micros

from earshot.forecasting.additive import level_weekday_forecast
from earshot.forecasting.arima_math import COEFFICIENTS
from earshot.forecasting.changepoints import changepoint_forecast
from earshot.forecasting.hierarchy import reconcile, reconciled_forecast
from earshot.forecasting.listeners import forecast_sessions, pack_user_series
from earshot.operators.cleaning import filter_dated_plays
from earshot.operators.daily import user_daily_sessions
from earshot.plans import forecasts
from earshot.plans.incremental import forecast_from_stored_models, refresh_forecasts
from earshot.plans.inputs import load_dated_log
from earshot.plans.rankings import TOP_USER_BY_SESSIONS_SQL
from earshot.plans.series import DAILY_SESSION_DURATION_SQL, DAILY_SESSIONS_FILLED_SQL
from earshot.sources.tables import read_table
from tests import gaussian
from tests.awkward_tables import write_tables
from tests.support import (
    WEEKLY_PATTERN,
    timestamp_at,
    day,
    make_df,
    make_packed_series,
    collect_series,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture(scope="module")
def listening(data_dir):
    series = collect_series(
        run_sql(DAILY_SESSIONS_FILLED_SQL, data_dir), "total_session_count"
    )
    return {user: values[0] for user, values in series.items()}


def test_every_user_gets_90_day_forecast_with_ordered_bounds(
    spark, data_dir, listening
):
    columns = ["lower_bound", "forecasted_sessions", "upper_bound", "is_fallback"]
    result = collect_series(forecasts.user_forecasts(spark, data_dir), *columns)
    assert result.keys() == listening.keys()
    for user, (lower, mean, upper, is_fallback) in result.items():
        assert (
            len(mean) == 90 and ((0 <= lower) & (lower <= mean) & (mean <= upper)).all()
        )
        assert is_fallback.all() or len(listening[user]) >= 22
    long_series_fallbacks = [
        result[user][3, 0] for user, y in listening.items() if len(y) >= 90
    ]
    assert np.mean(long_series_fallbacks) < 0.05


def test_forecasts_do_not_diverge_and_long_series_match_fitted_model(
    spark, large_data_dir
):
    series = collect_series(
        run_sql(DAILY_SESSIONS_FILLED_SQL, large_data_dir), "total_session_count"
    )
    result = collect_series(
        forecasts.user_forecasts(spark, large_data_dir), "forecasted_sessions"
    )
    assert all(result[user].max() <= 3 * y.max() for user, y in series.items())
    within_one_stddev = []
    for model in (
        forecasts.seasonal_model_fit(spark, large_data_dir)
        .where("series_days BETWEEN 90 AND 120")
        .collect()
    ):
        means, stddevs = gaussian.forecast(
            series[model.user_id][0], [model[n] for n in COEFFICIENTS], 90
        )
        within_one_stddev.append(
            (abs(result[model.user_id][0] - means.clip(0)) <= stddevs).all()
        )
    assert len(within_one_stddev) >= 20 and np.mean(within_one_stddev) >= 0.9


def test_backtests_beat_seasonal_naive_baseline(spark, data_dir, listening):
    errors = collect_series(forecasts.user_backtests(spark, data_dir), "absolute_error")
    scores = collect_sorted_rows(forecasts.backtest_mae(spark, data_dir))
    assert [row[0] for row in scores] == sorted(
        u for u, y in listening.items() if len(y) > 30
    )
    for user, train_days, mae, naive_mae in scores:
        train, test = np.split(listening[user], [-30])
        expected_naive_mae = (
            np.abs(np.resize(train[-7:], 30) - test).mean() if train_days >= 7 else None
        )
        assert (train_days, mae, naive_mae) == pytest.approx(
            (len(train), errors[user].mean(), expected_naive_mae)
        )
    mae, naive_mae = np.sum([row[2:] for row in scores if row[1] >= 60], axis=0)
    assert mae < naive_mae


def test_top_user_backtest_matches_filtered_user_backtests(spark, data_dir, listening):
    ((user, _),) = collect_sorted_rows(run_sql(TOP_USER_BY_SESSIONS_SQL, data_dir))
    backtest_df = forecasts.top_user_backtest(spark, data_dir)
    assert collect_sorted_rows(backtest_df) == collect_sorted_rows(
        forecasts.user_backtests(spark, data_dir).where(col("user_id") == user)
    )
    np.testing.assert_array_equal(
        collect_series(backtest_df, "actual_sessions")[user][0], listening[user][-30:]
    )


def test_every_estimable_series_is_stored_with_its_likelihood(
    spark, data_dir, listening
):
    models = forecasts.seasonal_model_fit(spark, data_dir).collect()
    estimable = {
        user
        for user, y in listening.items()
        if len(y) >= 22 and gaussian.difference_series(y).any()
    }
    assert {model.user_id for model in models} == estimable
    for model in models:
        expected = gaussian.log_likelihood(
            listening[model.user_id], [model[n] for n in COEFFICIENTS]
        )
        assert (model.log_likelihood, model.sigma2) == pytest.approx(expected, abs=1e-4)


@pytest.fixture(scope="module")
def series_without_and_with_feed(spark, data_dir):
    plays, profiles = load_dated_log(spark, data_dir)
    delay_sec = (unix_micros("received_at") - unix_micros("ts")) / 1e6
    feed = read_table(spark, data_dir, "play_feed").where(
        delay_sec.between(0, 30 * 86400)
    )
    return [
        pack_user_series(
            user_daily_sessions(filter_dated_plays(log), profiles=profiles)
        ).checkpoint()
        for log in (plays, plays.union(feed.select(plays.columns)))
    ]


def test_reuses_stored_models_unchanged_and_fits_only_missing_users(
    spark, data_dir, tmp_path, series_without_and_with_feed
):
    series = series_without_and_with_feed[1]
    coefficients = [0.3, -0.95, 0.1, -0.9]
    histories = {
        user: history
        for user, _, history in collect_sorted_rows(series)[::2]
        if len(history) >= 200
    }
    schema = "user_id string, " + ", ".join(f"{name} double" for name in COEFFICIENTS)
    model_dir = tmp_path / forecasts.MODEL_TABLE
    make_df(spark, [(user, *coefficients) for user in histories], schema).write.parquet(
        str(model_dir)
    )
    original_files = {path: path.read_bytes() for path in model_dir.iterdir()}

    result = collect_series(
        forecast_from_stored_models(spark, data_dir, str(tmp_path)),
        "forecasted_sessions",
    )
    expected = collect_series(forecast_sessions(series), "forecasted_sessions")
    expected |= {
        user: [gaussian.forecast(y, coefficients, 90)[0].clip(0)]
        for user, y in histories.items()
    }
    assert histories and result.keys() == expected.keys()
    for user in result:
        np.testing.assert_allclose(result[user], expected[user], atol=1e-6)
    assert {path: path.read_bytes() for path in model_dir.iterdir()} == original_files


def test_refreshed_forecasts_match_full_refit(
    spark, data_dir, series_without_and_with_feed
):
    old_df, new_df = series_without_and_with_feed
    old_series = {user: series for user, *series in collect_sorted_rows(old_df)}
    means = collect_series(forecast_sessions(new_df), "forecasted_sessions")
    report = collect_sorted_rows(refresh_forecasts(spark, data_dir))
    for row, (user, *series) in zip(report, collect_sorted_rows(new_df), strict=True):
        action = (
            "new"
            if user not in old_series
            else "kept" if old_series[user] == series else "refit"
        )
        assert row == (
            user,
            action,
            series[0] + datetime.timedelta(1),
            pytest.approx(means[user].sum()),
        )


def test_holiday_effect_is_positive_for_largest_country(spark, data_dir):
    forecast_pdf = forecasts.country_holiday_forecast(spark, data_dir).toPandas()
    holidays = set(
        collect_sorted_rows(
            run_sql("SELECT country, holiday_date FROM holidays", data_dir)
        )
    )
    assert forecast_pdf.is_holiday.tolist() == [
        pair in holidays for pair in zip(forecast_pdf.country, forecast_pdf.date)
    ]
    assert set(forecast_pdf.groupby("country").size()) == {90}
    assert forecast_pdf.holiday_effect[forecast_pdf.forecasted_sessions.idxmax()] > 0


def test_prediction_intervals_cover_most_actuals_and_widen_with_horizon(
    spark, data_dir, listening
):
    steps = (
        forecasts.forecast_interval_coverage(spark, data_dir).orderBy("step").toPandas()
    )
    assert steps.step.tolist() == list(range(1, 31))
    assert set(steps.series_count) == {sum(len(y) >= 52 for y in listening.values())}
    assert (
        steps.coverage.mean() > 0.8
        and steps.mean_width.iloc[-1] > steps.mean_width.iloc[0]
    )


def test_order_selection_ranks_nested_models_consistently(spark, data_dir, listening):
    scores = (
        forecasts.model_order_selection(spark, data_dir)
        .toPandas()
        .set_index("candidate")
    )
    for user, user_scores in scores.groupby("user_id"):
        assert user_scores.index[user_scores.is_chosen].tolist() == [
            user_scores.aic.idxmin()
        ]
        assert user_scores.aic["none"] == pytest.approx(
            2 - 2 * gaussian.log_likelihood(listening[user], [0] * 4)[0]
        )
        assert (
            max(user_scores.aic["ar"], user_scores.aic["ma"])
            <= user_scores.aic["none"] + 4 + 1e-6
        )
        assert (
            user_scores.aic["full"]
            <= min(user_scores.aic["ar"], user_scores.aic["ma"]) + 4 + 2
        )


def test_order_volume_forecast_is_close_to_historical_mean(spark, data_dir):
    sql = """SELECT o_orderpriority, count(*) / date_diff('day', min(o_orderdate), max(o_orderdate))
        FROM orders GROUP BY 1"""
    forecast_df = forecasts.order_volume_forecast(spark, data_dir)
    result = collect_series(forecast_df, "forecasted_orders", key="o_orderpriority")
    assert {key: means.mean() for key, means in result.items()} == pytest.approx(
        dict(collect_sorted_rows(run_sql(sql, data_dir))), rel=0.15
    )


def test_recovers_and_extrapolates_piecewise_trend_seasonality_and_holidays(spark):
    t, holidays = np.arange(290), [30, 100, 170, 220]
    trend = 5 + 0.1 * t - 0.15 * np.maximum(t - 70, 0) + 0.08 * np.maximum(t - 140, 0)
    y = trend + np.resize(WEEKLY_PATTERN, 290) + 3 * np.isin(t, holidays)
    noisy = y + np.random.default_rng(0).normal(0, 0.3, 290)
    series = make_packed_series(spark, {"exact": y[:200], "noisy": noisy[:200]})
    forecast_df = changepoint_forecast(series.withColumn("holiday_days", lit(holidays)))
    result = collect_series(
        forecast_df, "mean", "trend_per_day", "changepoint_count", "holiday_effect"
    )
    expected = np.broadcast_arrays(y[200:], 0.03, 2, 3)
    np.testing.assert_allclose(result["exact"], expected, atol=1e-6)
    np.testing.assert_allclose(result["noisy"], expected, atol=0.6)


@pytest.mark.parametrize(
    "bends",
    [[1461], [1462], [97, 215, 330, 436, 561, 677, 790, 913, 1020, 1139, 1251, 1377]],
)
def test_detects_exact_changepoints_in_long_series(spark, bends):
    t = np.arange(1590)
    y = 50 + sum(
        (-1) ** n * (0.2 + 0.01 * n) * np.maximum(t - changepoint, 0)
        for n, changepoint in enumerate(bends)
    )
    forecast_df = changepoint_forecast(
        make_packed_series(spark, {"u": y[:1500]}).withColumn("holiday_days", lit([-1]))
    )
    expected = np.broadcast_arrays(y[1500:], len(bends))
    np.testing.assert_allclose(
        collect_series(forecast_df, "mean", "changepoint_count")["u"],
        expected,
        atol=1e-6,
    )


def test_holiday_affects_only_forecasts_for_its_country(spark, tmp_path):
    holidays = [10, 33, 58, 80]
    plays = [
        (user, timestamp_at(n * 86400 + k * 5000), None, None, "t", "n")
        for user, days in {"north": 70, "south": 70, "new": 3}.items()
        for n in range(days)
        for k in range(5 if n in holidays else 2)
    ]
    profiles = [
        (user, None, None, user.title(), None) for user in ("north", "south", "new")
    ]
    tables = write_tables(
        tmp_path,
        plays=plays,
        profiles=profiles,
        holidays=[("North", day(n), "") for n in holidays],
    )
    forecast_df = forecasts.changepoint_trend_forecast(spark, tables).checkpoint()
    result = collect_series(forecast_df, "forecasted_sessions", "holiday_effect")
    np.testing.assert_allclose(
        result["north"], [2 + 3 * (np.arange(70, 160) == 80), [3] * 90], atol=1e-6
    )
    np.testing.assert_allclose(result["south"][1], 0, atol=1e-9)
    assert dict(collect_sorted_rows(forecast_df.select("user_id", "model_terms"))) == {
        "north": "full",
        "south": "full",
        "new": "level",
    }


def test_changepoint_forecast_beats_seasonal_naive_baseline(spark, listening):
    long_series = {user: y for user, y in listening.items() if len(y) >= 90}
    train_df = make_packed_series(
        spark, {user: y[:-30] for user, y in long_series.items()}
    )
    forecast_df = changepoint_forecast(
        train_df.withColumn("holiday_days", lit([-1])), 30
    )
    result = collect_series(forecast_df, "mean", "stddev")
    actual = np.array([y[-30:] for y in long_series.values()])
    seasonal_naive = np.array([np.resize(y[-37:-30], 30) for y in long_series.values()])
    mean, stddev = np.stack([result[user] for user in long_series], axis=1)
    assert np.mean((mean.clip(0) - actual) ** 2) < np.mean(
        (seasonal_naive - actual) ** 2
    )
    assert np.mean(np.abs(mean - actual) <= 1.96 * stddev) > 0.8


def test_model_comparison_scores_all_models_on_same_holdout(spark, data_dir, listening):
    scores = forecasts.forecast_model_comparison(spark, data_dir).toPandas()
    predicted = collect_series(
        forecasts.user_backtests(spark, data_dir), "predicted_sessions"
    )
    assert set(scores.user_id) == {
        user for user, y in listening.items() if len(y) >= 58
    }
    for user, user_scores in scores.set_index("model").groupby("user_id"):
        train, test = np.split(listening[user], [-30])
        means = {
            "recent_mean": train[-28:].mean(),
            "last_week": np.resize(train[-7:], 30),
            "seasonal_arima": predicted[user][0].clip(0),
        }
        for model, mean in means.items():
            assert user_scores.mae[model] == pytest.approx(np.abs(test - mean).mean())
        assert len(user_scores) == 4 and user_scores.mae[
            user_scores.is_best
        ].tolist() == [user_scores.mae.min()]


def test_missing_dates_are_not_treated_as_zero(spark):
    days = [n for n in range(90) if n % 5]
    rows = [("constant", day(n), 600.0) for n in days if n % 7 != 3]
    rows += [("weekly", day(n), 100.0 * WEEKLY_PATTERN[n % 7]) for n in days]
    rows += [("silent", day(n), 0.0) for n in days] + [
        ("rare", day(n), 1.0) for n in days[:27]
    ]
    observed_df = make_df(spark, rows, "user_id string, date date, seconds double")
    result = collect_series(
        level_weekday_forecast(observed_df, ["user_id"], "seconds"), "mean", "stddev"
    )
    assert sorted(result) == ["constant", "silent", "weekly"]
    weekly = 100 * np.resize(WEEKLY_PATTERN, 180)[90:]
    for user, expected in {"constant": 600, "silent": 0, "weekly": weekly}.items():
        np.testing.assert_allclose(result[user][0], expected, atol=1e-9)
        np.testing.assert_allclose(result[user][1], 0, atol=1e-4)


def test_duration_forecasts_stay_near_recent_durations(spark, data_dir):
    history = collect_series(
        run_sql(DAILY_SESSION_DURATION_SQL, data_dir), "avg_duration_sec"
    )
    result = collect_series(
        forecasts.session_duration_forecast(spark, data_dir), "forecasted_duration_sec"
    )
    assert set(result) == {
        user for user, values in history.items() if values.size >= 28
    }
    ratios = np.array(
        [result[user][0, :28].mean() / history[user][0, -28:].mean() for user in result]
    )
    assert np.mean((ratios > 0.5) & (ratios < 2)) >= 0.9


def test_reconciled_forecast_extrapolates_weekly_patterns_per_country_and_total(spark):
    patterns = {"North": WEEKLY_PATTERN, None: [0, 0, 2, 1, 0, 0, 0]}
    rows = [
        (c, day(n), p[n % 7])
        for c, p in patterns.items()
        for n in range(28)
        if p[n % 7]
    ]
    forecast_df = reconciled_forecast(
        make_df(spark, rows, "country string, date date, n bigint"), "country", "n"
    )
    result = collect_series(
        forecast_df.withColumn("key", concat_ws(" ", "level", "country")),
        "mean",
        key="key",
    )
    expected = {"country North": patterns["North"], "country": patterns[None]}
    for key, pattern in (expected | {"total": np.add(*patterns.values())}).items():
        np.testing.assert_allclose(result[key][0], np.resize(pattern, 90), atol=1e-9)


def test_reconciliation_adjusts_forecasts_in_proportion_to_variance(spark):
    rows = [
        ("total", day(0), 16.0, 1.0),
        ("a", day(0), 4.0, 1.0),
        ("b", day(0), 6.0, 2.0),
    ]
    reconciled_df = reconcile(
        make_df(spark, rows, "level string, date date, mean double, stddev double")
    )
    assert dict(
        collect_sorted_rows(reconciled_df.select("level", "mean"))
    ) == pytest.approx({"total": 15, "a": 5, "b": 10})


def test_country_forecasts_sum_to_total(spark, data_dir):
    forecast_pdf = forecasts.reconciled_forecasts(spark, data_dir).toPandas()
    sums = forecast_pdf.pivot_table(
        "forecasted_sessions", "date", "level", aggfunc="sum"
    )
    assert (
        len(sums) == 90
        and forecast_pdf.forecasted_sessions.min() >= 0
        and sums.total.min() > 0
    )
    np.testing.assert_allclose(sums.country, sums.total, atol=1e-9)
