"""Streaming jobs that monitor and update forecasts from the live feed."""

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, unix_seconds, weekday
from pyspark.sql.streaming import DataStreamWriter

from earshot.forecasting import running
from earshot.forecasting.listeners import (
    SESSION_FORECAST_SCHEMA,
    USER_KEYS,
    to_forecast_table,
)
from earshot.functions.clock import SECONDS_PER_DAY
from earshot.incremental.daily import DailySessionStore
from earshot.operators.daily import SESSION_COUNT, total_daily_sessions
from earshot.operators.series import DEFAULT_HORIZON_DAYS, append_days
from earshot.sources.parquet import VersionedTable
from earshot.streaming.feed import FeedJob
from earshot.streaming.sessions import DailySessionStream

_EPOCH = datetime.date(1970, 1, 1)
_MODEL_SCHEMA = (
    "user_id string, last_date date, history array<double>, coefficients array<double>, state array<double>, "
    "means array<double>, stddevs array<double>, is_fallback boolean"
)


@dataclass(kw_only=True)
class ForecastMonitor(DailySessionStream):
    """Compare each date's total sessions with ``expected``, seven values from Monday to Sunday.

    A date is flagged as an alert if its relative deviation from the expected value exceeds
    ``tolerance``. Its row is written when its first plays arrive and updated as more follow.
    """

    expected: list[float]
    tolerance: float = 0.25

    @property
    def verdicts(self) -> VersionedTable:
        """Actual sessions, expected sessions and the alert flag for each date."""
        schema = "date date, actual_sessions bigint, expected_sessions double, is_alert boolean"
        return self.table("verdicts", schema, ["date"])

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the counts changed by a batch, then the alert status of the affected dates."""
        super().publish(batch_df, batch_id)
        affected_dates = self.days.table.written_in(batch_id).select("date")
        actual = col(SESSION_COUNT)
        expected = get(lit(self.expected), weekday("date"))
        alert_status = total_daily_sessions(
            self.days.counts(batch_id + 1, matching=affected_dates)
        ).select(
            "date",
            actual.alias("actual_sessions"),
            expected.alias("expected_sessions"),
            (F.abs(actual - expected) > self.tolerance * expected).alias("is_alert"),
        )
        self.verdicts.upsert(batch_id, alert_status)

    def result(self) -> DataFrame:
        """Return the actual and expected sessions and the alert flag for each date."""
        return self.verdicts.read()


@dataclass(kw_only=True)
class ForecastUpdateStream(FeedJob):
    """Update every user's seasonal model as days close, and republish the forecasts.

    A day closes once the latest arrival time has passed its end by the allowed lateness. Every series
    is then extended to that day, zero-filled for inactive users, so all forecasts start on the first
    open day. Coefficients are estimated once per user, as soon as their own series is long enough.
    After that a model is a fixed-size state that is updated incrementally (see ``running``).
    Forecasts that do not come from the user's own fit are flagged with ``is_fallback``.
    """

    horizon: int = DEFAULT_HORIZON_DAYS

    @property
    def days(self) -> DailySessionStore:
        """The combined daily session counts of the historical log and the feed."""
        return DailySessionStore(
            self.spark, f"{self.folder}/daily_sessions", self.gap_sec, period_days=14
        )

    @property
    def models(self) -> VersionedTable:
        """One row per user: the model as of the last closed day, as returned by ``running.update_models``."""
        return self.table("models", _MODEL_SCHEMA)

    @property
    def forecasts(self) -> VersionedTable:
        """The published forecasts. ``as_of`` is the last day of data that they are based on."""
        return self.table("forecasts", f"{SESSION_FORECAST_SCHEMA}, as_of date")

    def prepare(self, plays: DataFrame, feed_start_sec: int | None = None) -> None:
        """Fit models and publish forecasts from the log's clean, timestamped plays before the stream first starts.

        The models cover the days that are closed at ``feed_start_sec`` (epoch seconds), which defaults
        to the time of the log's last play. Later days in the log are included once they close.
        """
        self.days.build(plays)
        if feed_start_sec is None:
            feed_start_sec = plays.agg(unix_seconds(F.max("ts"))).first()[0]
        self._advance(0, feed_start_sec)

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        return {"forecasts": source.writeStream.foreachBatch(self._take_in)}

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        self.days.apply(batch_id + 1, self.admitted(batch_df))
        self._advance(
            batch_id + 1, batch_df.agg(unix_seconds(F.max("received_at"))).first()[0]
        )

    def _advance(self, version: int, now_sec: int | None) -> None:
        """Update the models and forecasts with any new days that have closed by ``now_sec``."""
        if now_sec is None:
            return
        last_closed_date = _EPOCH + datetime.timedelta(
            days=(now_sec - self.max_delay_sec) // SECONDS_PER_DAY - 1
        )
        models = self.models.read(before=version).drop(
            "means", "stddevs", "is_fallback"
        )
        (last_model_date,) = models.select("last_date").first() or (None,)
        if last_model_date is None:
            counts = self.days.counts(version + 1)
        elif last_model_date < last_closed_date:
            counts = self.days.counts(
                version + 1, since_sec=(last_model_date - _EPOCH).days * SECONDS_PER_DAY
            )
            counts = counts.filter(col("date") > last_model_date)
        else:
            return
        series = append_days(
            models,
            counts.filter(col("date") <= last_closed_date),
            USER_KEYS,
            SESSION_COUNT,
            lit(last_closed_date),
        )
        self.models.replace(version, running.update_models(series, self.horizon))
        forecasts = to_forecast_table(self.models.read(before=version + 1))
        self.forecasts.replace(
            version, forecasts.withColumn("as_of", lit(last_closed_date))
        )

    def result(self) -> DataFrame:
        """Return the latest forecasts."""
        return self.forecasts.read()
