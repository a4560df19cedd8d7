"""Forecast daily session counts for the users with the most sessions."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg

from earshot.forecasting.listeners import (
    backtest_sessions,
    forecast_sessions,
    pack_user_series,
)
from earshot.operators.cleaning import filter_complete_plays
from earshot.operators.daily import top_user_daily_sessions
from earshot.operators.series import DEFAULT_HOLDOUT_DAYS, DEFAULT_HORIZON_DAYS
from earshot.operators.sessions import DEFAULT_GAP_SEC
from earshot.runtime import materialize
from earshot.sources.csv_reports import publish_csv
from earshot.sources.tsv import read_plays, read_profiles

_log = logging.getLogger(__name__)


class BacktestReport(NamedTuple):
    """Published backtest rows and their mean absolute error (None if the backtest was skipped)."""

    rows: DataFrame
    mae: float | None


class ForecastJobResult(NamedTuple):
    """The job's backtest and forecast reports."""

    backtest: BacktestReport
    forecast: DataFrame


def _sort_for_report(df: DataFrame) -> DataFrame:
    """Rebalance by user and sort by user and date, producing one file unless the report is large."""
    return df.hint("rebalance", "user_id").sortWithinPartitions("user_id", "date")


def publish_backtest(
    series: DataFrame, path: str, holdout_days: int = DEFAULT_HOLDOUT_DAYS
) -> BacktestReport:
    """Backtest packed user series, write the results as CSV and log the mean absolute error.

    If the history is too short, this logs a warning and writes a header-only file, so that stale
    output from an earlier run is not mistaken for the current result.
    """
    results = publish_csv(
        _sort_for_report(backtest_sessions(series, holdout_days)), path
    )
    mae = results.agg(avg("absolute_error")).first()[0]
    if mae is None:
        _log.warning(
            "Skipped the backtest: it needs over %d days of history.", holdout_days
        )
    else:
        _log.info(
            "Mean absolute error over the last %d days: %.4f sessions.",
            holdout_days,
            mae,
        )
    return BacktestReport(results, mae)


def run(
    spark: SparkSession,
    plays_path: str,
    profiles_path: str,
    output_path: str,
    gap_sec: int = DEFAULT_GAP_SEC,
    holdout_days: int = DEFAULT_HOLDOUT_DAYS,
    horizon_days: int = DEFAULT_HORIZON_DAYS,
    users: int = 1,
    iso_times: bool = False,
) -> ForecastJobResult:
    """Fit separate backtest and forecast models for each of the top ``users`` users by session count.

    The reports are written as CSV to ``<output_path>/backtest`` and ``<output_path>/forecast``.
    """
    plays = filter_complete_plays(read_plays(spark, plays_path, iso_times))
    profiles = read_profiles(spark, profiles_path)
    daily_sessions = top_user_daily_sessions(plays, users, gap_sec, profiles=profiles)
    series = materialize(pack_user_series(daily_sessions))
    backtest = publish_backtest(series, f"{output_path}/backtest", holdout_days)
    forecast = _sort_for_report(
        forecast_sessions(series, horizon_days).drop("is_fallback")
    )
    return ForecastJobResult(backtest, publish_csv(forecast, f"{output_path}/forecast"))
