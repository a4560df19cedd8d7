"""Persisted forecasts that are refitted only for users whose daily series changed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from earshot.forecasting.listeners import (
    SESSION_FORECAST_SCHEMA,
    forecast_sessions,
    pack_user_series,
)
from earshot.incremental.daily import DailySessionStore
from earshot.operators.series import DEFAULT_HORIZON_DAYS
from earshot.sources.parquet import VersionedTable


class ForecastStore:
    """Daily session forecasts per user, stored with the counts they were fitted on."""

    def __init__(
        self, spark: SparkSession, path: str, horizon: int = DEFAULT_HORIZON_DAYS
    ):
        self.days = DailySessionStore(spark, f"{path}/daily_sessions")
        self.table = VersionedTable(
            spark, f"{path}/forecasts", SESSION_FORECAST_SCHEMA, ["user_id"]
        )
        self.horizon = horizon

    def build(self, plays: DataFrame) -> None:
        """Write the counts and forecasts for cleaned, timestamped plays as version 0."""
        self.days.build(plays)
        self.table.replace(
            0, forecast_sessions(pack_user_series(self.days.counts(1)), self.horizon)
        )

    def apply(self, version: int, batch: DataFrame) -> None:
        """Apply a batch and replace all forecast rows for users whose counts changed."""
        self.table.require_in_step(self.days.table, version)
        self.days.apply(version, batch)
        changed_users = self.days.changes_in(version).select("user_id")
        series = pack_user_series(self.days.counts(version + 1, matching=changed_users))
        self.table.upsert(version, forecast_sessions(series, self.horizon))

    def report(self, version: int) -> DataFrame:
        """Summarize each user's forecast as of ``version`` and label it ``new``, ``refit`` or ``kept``."""

        def flag_users(forecasts: DataFrame, flag_col: str) -> DataFrame:
            return (
                forecasts.select("user_id").distinct().withColumn(flag_col, lit(True))
            )

        action = (
            when(col("known").isNull(), "new")
            .when(col("fitted"), "refit")
            .otherwise("kept")
        )
        return (
            self.table.read(before=version + 1)
            .groupBy("user_id")
            .agg(
                F.min("date").alias("first_forecast_date"),
                F.sum("forecasted_sessions").alias("forecast_total"),
            )
            .join(
                flag_users(self.table.read(before=version), "known"), "user_id", "left"
            )
            .join(
                flag_users(self.table.written_in(version), "fitted"), "user_id", "left"
            )
            .select(
                "user_id",
                action.alias("action"),
                "first_forecast_date",
                "forecast_total",
            )
        )
