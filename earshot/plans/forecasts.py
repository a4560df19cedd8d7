"""Queries that fit, backtest and apply forecasting models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from earshot.forecasting import additive, arima, baselines, evaluation
from earshot.forecasting.changepoints import changepoint_forecast
from earshot.forecasting.hierarchy import reconciled_forecast
from earshot.forecasting.holidays import holiday_forecast, with_holidays
from earshot.forecasting.listeners import (
    USER_KEYS,
    backtest_sessions,
    forecast_sessions,
    pack_user_series,
)
from earshot.functions.clock import epoch_seconds, utc_date
from earshot.functions.numeric import bounded_forecast, floor_at_zero
from earshot.jobs.top_user_forecast import publish_backtest
from earshot.operators import daily
from earshot.operators.daily import SESSION_COUNT
from earshot.operators.profiles import user_attributes
from earshot.operators.series import DEFAULT_HOLDOUT_DAYS, fill_calendar, pack_series
from earshot.plans.inputs import (
    WITH_SERIES,
    load_complete_log,
    load_dated_log,
    load_dated_sessions,
    load_filled_country_days,
    load_filled_user_days,
    load_packed_user_days,
)
from earshot.runtime import get_work_folder
from earshot.sources.csv_reports import publish_csv
from earshot.sources.parquet import publish_parquet
from earshot.sources.tables import read_table

SUPPLIED_COEFFICIENTS = {"ar": 0.2, "ma": -0.7, "seasonal_ar": 0.1, "seasonal_ma": -0.8}
MODEL_TABLE = "seasonal-models"


def _load_backtest_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user series with enough history to fit a model after excluding the holdout."""
    has_enough_history = size("history") >= arima.MIN_FIT_DAYS + DEFAULT_HOLDOUT_DAYS
    return load_packed_user_days(spark, data_dir).filter(has_enough_history)


def user_forecasts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit one model per user and write 90-day session forecasts with 95% intervals to Parquet."""
    forecasts = forecast_sessions(load_packed_user_days(spark, data_dir))
    return publish_parquet(forecasts, get_work_folder(spark, "user-forecasts", output))


def user_backtests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backtest each user's model on a 30-day holdout and write the results to CSV."""
    backtests = backtest_sessions(load_packed_user_days(spark, data_dir))
    return publish_csv(backtests, get_work_folder(spark, "user-backtests", output))


def top_user_backtest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the 30-day backtest for the user with the most sessions to CSV and log its error."""
    plays, profiles = load_complete_log(spark, data_dir)
    series = pack_user_series(daily.top_user_daily_sessions(plays, profiles=profiles))
    return publish_backtest(
        series, get_work_folder(spark, "top-user-backtest", output)
    ).rows


def backtest_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each user's model with a weekly seasonal naive baseline by 30-day holdout MAE."""
    return evaluation.errors_by_series(
        arima.backtest(load_packed_user_days(spark, data_dir)), USER_KEYS
    )


def forecast_interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% prediction interval coverage and error at each step of a 30-day horizon."""
    return evaluation.coverage_by_step(
        arima.backtest(_load_backtest_series(spark, data_dir))
    )


def seasonal_model_fit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and store each user's seasonal ARIMA coefficients for reuse by ``arima.with_models``."""
    models = arima.fit_models(load_packed_user_days(spark, data_dir), USER_KEYS)
    return publish_parquet(models, get_work_folder(spark, MODEL_TABLE, output))


def model_order_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each user's seasonal ARIMA order by AIC instead of using a fixed order."""
    return arima.select_orders(load_packed_user_days(spark, data_dir), USER_KEYS)


def _supplied_model_sql(holdout_days: int, horizon: int) -> str:
    """Return recursive SQL that applies the fixed-coefficient model day by day; lag lists are newest first."""
    return f"""{WITH_SERIES},
packed AS (
    SELECT user_id, min(date) AS first_date, list(y::DOUBLE ORDER BY t) AS actual,
        count(*) - {holdout_days} AS n
    FROM series GROUP BY user_id HAVING count(*) - {holdout_days} >= 22),
walk AS (
    SELECT user_id, 8 AS day, list_reverse(actual[:8]) AS y, repeat([0::DOUBLE], 8) AS w,
        repeat([0::DOUBLE], 8) AS e, 0::DOUBLE AS squares
    FROM packed
    UNION ALL
    SELECT user_id, day + 1, [carried + expected + miss] || y[:7], [expected + miss] || w[:7],
        [miss] || e[:7], squares + miss * miss
    FROM (
        SELECT *, y[1] + y[7] - y[8] AS carried,
            0.2 * w[1] + 0.1 * w[7] - 0.02 * w[8] - 0.7 * e[1] - 0.8 * e[7] + 0.56 * e[8] AS expected,
            if(day < n, actual[day + 1] - carried - expected, 0) AS miss
        FROM walk JOIN packed USING (user_id) WHERE day < n + {horizon})),
ahead AS (
    SELECT user_id, first_date + day - 1 AS date, day - n AS step, y[1] AS mean,
        squares / (n - 8) AS sigma2, actual[day] AS actual
    FROM walk JOIN packed USING (user_id) WHERE day > n)"""


def forecast_fixed_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 90 days using ``SUPPLIED_COEFFICIENTS`` for each user with enough history."""
    series = load_packed_user_days(spark, data_dir).filter(
        size("history") >= arima.MIN_FIT_DAYS
    )
    series_with_coefficients = arima.with_coefficients(series, SUPPLIED_COEFFICIENTS)
    return forecast_sessions(series_with_coefficients, exact=False).drop("is_fallback")


FORECAST_FIXED_PARAMS_SQL = f"""{_supplied_model_sql(0, 90)},
impulse AS (
    SELECT 0 AS k, [1, 0, 0, 0, 0, 0, 0, 0]::DOUBLE[] AS w
    UNION ALL
    SELECT k + 1, [0.2 * w[1] + 0.1 * w[7] - 0.02 * w[8]
        + CASE k + 1 WHEN 1 THEN -0.7 WHEN 7 THEN -0.8 WHEN 8 THEN 0.56 ELSE 0 END] || w[:7]
    FROM impulse WHERE k < 89),
growth AS (
    SELECT step, sum(response * response) OVER (ORDER BY step) AS factor
    FROM (SELECT a.k + 1 AS step, sum(b.w[1] * ((a.k - b.k) // 7 + 1)) AS response
          FROM impulse a JOIN impulse b ON b.k <= a.k GROUP BY a.k))
SELECT user_id, date, greatest(mean, 0) AS forecasted_sessions,
    greatest(mean - 1.959964 * sqrt(sigma2 * factor), 0) AS lower_bound,
    greatest(mean + 1.959964 * sqrt(sigma2 * factor), 0) AS upper_bound
FROM ahead JOIN growth USING (step)"""


def backtest_fixed_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate ``SUPPLIED_COEFFICIENTS`` by backtesting on each user's last 30 days."""
    series_with_coefficients = arima.with_coefficients(
        _load_backtest_series(spark, data_dir), SUPPLIED_COEFFICIENTS
    )
    return backtest_sessions(series_with_coefficients, exact=False)


BACKTEST_FIXED_PARAMS_SQL = f"""{_supplied_model_sql(30, 30)}
SELECT user_id, date, actual::BIGINT AS actual_sessions, mean AS predicted_sessions,
    abs(actual - mean) AS absolute_error
FROM ahead"""


def rolling_origin_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate four baseline forecasts per user over three rolling-origin folds."""
    return baselines.rolling_origin_errors(
        load_packed_user_days(spark, data_dir), USER_KEYS
    )


ROLLING_ORIGIN_BASELINES_SQL = f"""{WITH_SERIES},
folded AS (
    SELECT *, (n - 30 * fold)::INT AS train_days, t % 7 AS weekday
    FROM (SELECT *, unnest([1, 2, 3]) AS fold FROM series) WHERE train_days >= 7),
overall AS (
    SELECT user_id, fold, arg_max(y, t)::DOUBLE AS last_value, avg(y) AS mean
    FROM folded WHERE t < train_days GROUP BY ALL),
weekly AS (
    SELECT user_id, fold, weekday, arg_max(y, t)::DOUBLE AS last_week, avg(y) AS weekday_mean
    FROM folded WHERE t < train_days GROUP BY ALL),
tested AS (
    FROM folded JOIN overall USING (user_id, fold) JOIN weekly USING (user_id, fold, weekday)
    WHERE t >= train_days AND t < train_days + 30)
SELECT user_id, fold, method, train_days, avg(abs(y - predicted)) AS mae
FROM tested UNPIVOT (predicted FOR method IN (last_value, last_week, mean, weekday_mean))
GROUP BY ALL"""


def trend_weekday_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each user's daily sessions with a linear trend and day-of-week effects."""
    forecasts = additive.trend_weekday_forecast(
        load_filled_user_days(spark, data_dir), USER_KEYS, SESSION_COUNT
    )
    forecast_col = floor_at_zero(col("mean")).alias("forecasted_sessions")
    return forecasts.select(*USER_KEYS, "date", forecast_col, "trend_per_day")


TREND_WEEKDAY_FORECAST_SQL = f"""{WITH_SERIES},
centres AS (
    SELECT user_id, t % 7 AS weekday, avg(t) AS mean_t, avg(y) AS mean_y
    FROM series WHERE n >= 28 GROUP BY ALL),
ahead AS (
    SELECT s.user_id, min(date) AS first_date, regr_slope(y - mean_y, t - mean_t) AS slope,
        count(*) + unnest(range(90)) AS future_t
    FROM series s JOIN centres c ON s.user_id = c.user_id AND t % 7 = weekday GROUP BY s.user_id)
SELECT a.user_id, first_date + future_t::INT AS date,
    greatest(mean_y + slope * (future_t - mean_t), 0) AS forecasted_sessions, slope AS trend_per_day
FROM ahead a JOIN centres c ON a.user_id = c.user_id AND future_t % 7 = weekday"""


def _load_series_with_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    plays, profiles = load_dated_log(spark, data_dir)
    series = pack_user_series(daily.user_daily_sessions(plays))
    series_with_country = series.join(user_attributes(profiles, "country"), "user_id")
    return with_holidays(series_with_country, read_table(spark, data_dir, "holidays"))


def changepoint_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each user's sessions with a piecewise linear trend plus day-of-week and holiday effects."""
    forecasts = changepoint_forecast(_load_series_with_holidays(spark, data_dir))
    diagnostic_cols = [
        "trend_per_day",
        "changepoint_count",
        "holiday_effect",
        "model_terms",
    ]
    return forecasts.select(
        *USER_KEYS, "date", *bounded_forecast("forecasted_sessions"), *diagnostic_cols
    )


def forecast_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the forecast accuracy of seasonal ARIMA, changepoint and baseline models per user."""
    return evaluation.compare_models(
        _load_series_with_holidays(spark, data_dir), USER_KEYS
    )


def session_duration_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 90 days of average session duration for users with at least 28 active days."""
    durations = daily.daily_session_duration(load_dated_sessions(spark, data_dir))
    forecasts = additive.level_weekday_forecast(
        durations, USER_KEYS, "avg_duration_sec"
    )
    return forecasts.select(
        *USER_KEYS, "date", *bounded_forecast("forecasted_duration_sec")
    )


def country_holiday_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 90 days of sessions per country, with public holidays as an exogenous regressor."""
    series = pack_series(
        load_filled_country_days(spark, data_dir), ["country"], SESSION_COUNT
    )
    return holiday_forecast(series, read_table(spark, data_dir, "holidays")).select(
        "country",
        "date",
        "is_holiday",
        "holiday_effect",
        *bounded_forecast("forecasted_sessions"),
    )


def reconciled_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 90 days of sessions overall and per country, reconciled so countries sum to the total."""
    plays, profiles = load_dated_log(spark, data_dir)
    user_days_with_country = daily.user_daily_sessions(plays).join(
        user_attributes(profiles, "country"), "user_id"
    )
    country_daily_sessions = daily.total_daily_sessions(
        user_days_with_country, "country"
    )
    reconciled = reconciled_forecast(country_daily_sessions, "country", SESSION_COUNT)
    return reconciled.withColumnRenamed("mean", "forecasted_sessions")


def order_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily order counts per priority, reusing the per-key seasonal ARIMA model."""
    keys = ["o_orderpriority"]
    orders = read_table(spark, data_dir, "orders").filter(
        col("o_orderpriority").isNotNull()
    )
    date_col = utc_date(epoch_seconds(orders, "o_orderdate")).alias("date")
    daily_orders = fill_calendar(orders.groupBy(*keys, date_col).count(), keys, "count")
    forecasts = arima.forecast(pack_series(daily_orders, keys, "count"))
    return forecasts.select(*keys, "date", *bounded_forecast("forecasted_orders"))
