"""Test seasonal ARIMA against a brute-force Gaussian reference, known coefficients and exact patterns."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import concat, lit

from earshot.forecasting import arima, running
from earshot.forecasting.arima_math import COEFFICIENTS
from earshot.forecasting.holidays import holiday_forecast
from earshot.forecasting.listeners import (
    USER_KEYS,
    backtest_sessions,
    forecast_sessions,
)
from tests import gaussian
from tests.support import (
    WEEKLY_PATTERN,
    day,
    make_df,
    make_packed_series,
    collect_series,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def counts():
    rng = np.random.default_rng(7)
    return {
        f"u{days}": rng.poisson(np.resize(WEEKLY_PATTERN, days))
        for days in (22, 33, 64, 150)
    }


def test_fit_reports_exact_likelihood_and_beats_grid_search(spark, counts):
    models = arima.fit_models(make_packed_series(spark, counts), USER_KEYS).collect()
    assert len(models) == len(counts)
    for model in models:
        y, coefficients = counts[model.user_id], [model[name] for name in COEFFICIENTS]
        assert model.series_days == len(y) and max(map(abs, coefficients)) < 1
        reported = (model.log_likelihood, model.sigma2)
        assert reported == pytest.approx(
            gaussian.log_likelihood(y, coefficients), abs=1e-5
        )
        grid = product([-0.9, -0.1, 0.6], repeat=4)
        assert model.log_likelihood >= max(
            gaussian.log_likelihood(y, point)[0] for point in grid
        )


def test_stored_model_forecasts_match_gaussian_reference_and_refit(spark, counts):
    series = make_packed_series(spark, counts)
    models = arima.fit_models(series, USER_KEYS).checkpoint()
    forecast_df = arima.forecast(arima.with_models(series, models, USER_KEYS), 20)
    assert collect_sorted_rows(forecast_df) == collect_sorted_rows(
        arima.forecast(series, 20)
    )
    actual = collect_series(forecast_df, "mean", "stddev")
    for model in models.collect():
        expected = gaussian.forecast(
            counts[model.user_id], [model[n] for n in COEFFICIENTS], 20
        )
        np.testing.assert_allclose(actual[model.user_id], expected, atol=1e-6)


def test_recovers_known_coefficients_and_orders(spark):
    true_params = {
        "full": (0.6, 0.4, -0.5, -0.6),
        "ar": (0.6, 0, -0.5, 0),
        "ma": (0, -0.6, 0, 0.6),
    }
    series = make_packed_series(
        spark,
        {name: gaussian.simulate(c, 1500, seed=3) for name, c in true_params.items()},
    )
    fitted_params = (
        arima.fit_models(series.filter("user_id = 'full'"), USER_KEYS)
        .select(*COEFFICIENTS)
        .first()
    )
    assert tuple(fitted_params) == pytest.approx(true_params["full"], abs=0.07)
    selected_df = (
        arima.select_orders(series, USER_KEYS)
        .filter("is_chosen")
        .select("user_id", "candidate")
    )
    assert collect_sorted_rows(selected_df) == [
        (name, name) for name in sorted(true_params)
    ]


def test_forecast_is_independent_of_other_series(spark, counts):
    rng = np.random.default_rng(1)
    other_counts = {
        f"other{n}": rng.poisson(2, rng.integers(1, 190)) for n in range(60)
    }
    combined = collect_series(
        arima.forecast(make_packed_series(spark, counts | other_counts)),
        "mean",
        "stddev",
    )
    for name, baseline in collect_series(
        arima.forecast(make_packed_series(spark, counts)), "mean", "stddev"
    ).items():
        np.testing.assert_array_equal(baseline, combined[name])


@pytest.mark.parametrize("days", [22, 100])
def test_extrapolates_weekly_seasonality_with_linear_trend_exactly(spark, days):
    y = np.resize(WEEKLY_PATTERN, days + 90) + 2 * np.arange(days + 90)
    rows = collect_sorted_rows(
        forecast_sessions(make_packed_series(spark, {"u": y[:days]}))
    )
    assert rows == [
        ("u", day(n), y[n], y[n], y[n], False) for n in range(days, days + 90)
    ]


def test_forecasts_are_clipped_at_zero_but_backtests_are_not(spark):
    declining = np.maximum(40 - np.arange(60), 1)
    assert (
        collect_series(
            forecast_sessions(make_packed_series(spark, {"u": declining[:30]})),
            "upper_bound",
        )["u"].min()
        == 0
    )
    assert (
        collect_series(
            backtest_sessions(make_packed_series(spark, {"u": declining})),
            "predicted_sessions",
        )["u"].min()
        == -19
    )


def test_backtest_requires_training_data_and_does_not_leak_holdout(spark, counts):
    y = counts["u150"]
    series = {
        "a": y,
        "b": np.concatenate([y[:-30], y[-30:] + 50]),
        "30": y[:30],
        "31": y[:31],
    }
    predicted = collect_series(
        backtest_sessions(make_packed_series(spark, series)), "predicted_sessions"
    )
    assert sorted(predicted) == ["31", "a", "b"]
    np.testing.assert_array_equal(predicted["a"], predicted["b"])


def test_short_and_unfittable_series_fall_back_without_affecting_others(spark, counts):
    overflowing = counts["u33"] * 1e200
    series = {"day": [4], "week": range(10), "huge": overflowing, "fine": counts["u33"]}
    actual = collect_series(
        arima.forecast(make_packed_series(spark, series), 8), "mean", "is_fallback"
    )
    assert actual["day"].tolist() == [[4] * 8, [True] * 8]
    assert actual["week"].tolist() == [[3, 4, 5, 6, 7, 8, 9, 3], [True] * 8]
    weekday_means = overflowing[-21:].reshape(3, 7).mean(axis=0)
    np.testing.assert_allclose(
        actual["huge"], [np.resize(weekday_means, 8), [True] * 8]
    )
    assert not actual["fine"][1].any()


def test_estimates_and_forecasts_constant_holiday_effect(spark):
    holidays = [3, 30, 31, 65, 100]
    calendar = [("North", day(n)) for n in holidays * 2] + [("South", day(100))]
    weekly = np.resize(WEEKLY_PATTERN, 160)
    with_holidays = weekly + 5 * np.isin(np.arange(160), holidays)
    series = make_packed_series(
        spark,
        {"North": with_holidays[:70], "South": weekly[:70], "Brief": weekly[:55]},
        "country",
    )
    forecast_df = holiday_forecast(
        series, make_df(spark, calendar, "country string, holiday_date date")
    )
    actual = collect_series(
        forecast_df, "mean", "holiday_effect", "is_holiday", key="country"
    )
    is_holiday = np.arange(70, 160) == 100
    assert sorted(actual) == ["North", "South"]
    np.testing.assert_allclose(
        actual["North"], [with_holidays[70:], [5] * 90, is_holiday], atol=1e-9
    )
    np.testing.assert_allclose(
        actual["South"], [weekly[70:], [0] * 90, is_holiday], atol=1e-9
    )


def test_divergent_forecast_falls_back_but_steady_trend_does_not(spark):
    trend = 2 * np.arange(25) + np.random.default_rng(0).normal(0, 0.5, 25)
    series = make_packed_series(
        spark, {"returning": [1] + [0] * 60 + [1], "climbing": trend}
    )
    actual = collect_series(arima.forecast(series), "mean", "is_fallback")
    assert actual["returning"][1].all() and 0 < actual["returning"][0].max() < 1
    assert not actual["climbing"][1].any() and actual["climbing"][
        0, -1
    ] == pytest.approx(228, rel=0.1)


def test_incremental_model_forecasts_match_full_history_forecasts(spark, counts):
    full_history = counts | {
        "returning": [1] + [0] * 60 + [1],
        "regular": np.resize(WEEKLY_PATTERN, 50),
        "brief": [2] * 12,
    }
    models = make_packed_series(
        spark, {name: y[:-9] for name, y in full_history.items()}
    )
    models = models.withColumns(
        {name: lit(None).cast("array<double>") for name in ("coefficients", "state")}
    )
    for days in (slice(-9, -8), slice(-8, None)):
        batch_df = make_packed_series(
            spark, {name: y[days] for name, y in full_history.items()}
        ).selectExpr("user_id", "history AS fresh")
        updated_df = running.update_models(models).join(batch_df, "user_id")
        models = (
            updated_df.withColumn("history", concat("history", "fresh"))
            .select(models.columns)
            .checkpoint()
        )
    actual_df = running.update_models(models).checkpoint()
    expected_df = arima.extend(
        make_packed_series(spark, full_history).join(
            actual_df.select("user_id", "coefficients"), "user_id"
        )
    )
    for actual, expected in zip(
        *[df.orderBy("user_id").collect() for df in (actual_df, expected_df)],
        strict=True,
    ):
        np.testing.assert_allclose(
            [actual.means, actual.stddevs],
            [expected.means, expected.stddevs],
            atol=1e-6,
        )
        assert actual.is_fallback == expected.is_fallback
        assert (
            actual.user_id in ("regular", "brief")
            or len(actual.history) == running.RETAINED_HISTORY_DAYS
        )
