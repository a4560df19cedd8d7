"""Forecasts and backtests of daily sessions per user, in their published schemas."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from earshot.forecasting import arima
from earshot.functions.numeric import bounded_forecast
from earshot.operators.daily import SESSION_COUNT
from earshot.operators.series import (
    DEFAULT_HOLDOUT_DAYS,
    DEFAULT_HORIZON_DAYS,
    fill_calendar,
    pack_series,
    unpack_forecasts,
)

USER_KEYS = ("user_id",)
SESSION_FORECAST_SCHEMA = (
    "user_id string, date date, forecasted_sessions double, lower_bound double, "
    "upper_bound double, is_fallback boolean"
)


def pack_user_series(daily_counts: DataFrame) -> DataFrame:
    """Pack users' daily session counts into gap-free series."""
    return pack_series(
        fill_calendar(daily_counts, USER_KEYS, SESSION_COUNT), USER_KEYS, SESSION_COUNT
    )


def forecast_sessions(
    series: DataFrame, horizon: int = DEFAULT_HORIZON_DAYS, exact: bool = True
) -> DataFrame:
    """Forecast packed user series with seasonal ARIMA and format the result with ``to_forecast_table``."""
    return to_forecast_table(arima.extend(series, horizon, exact))


def to_forecast_table(packed_forecasts: DataFrame) -> DataFrame:
    """Explode packed user forecasts into ``SESSION_FORECAST_SCHEMA`` rows, with values floored at 0."""
    forecasts = unpack_forecasts(packed_forecasts)
    return forecasts.select(
        *USER_KEYS, "date", *bounded_forecast("forecasted_sessions"), "is_fallback"
    )


def backtest_sessions(
    series: DataFrame, holdout_days: int = DEFAULT_HOLDOUT_DAYS, exact: bool = True
) -> DataFrame:
    """Return the actual sessions, unfloored prediction and absolute error for each holdout date."""
    return arima.backtest(series, holdout_days, exact).select(
        *USER_KEYS,
        "date",
        col("actual").cast("long").alias("actual_sessions"),
        col("mean").alias("predicted_sessions"),
        "absolute_error",
    )
