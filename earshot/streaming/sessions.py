"""Streaming sessionization and daily session counts for the live feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, session_window, unix_seconds
from pyspark.sql.streaming import DataStreamWriter

from earshot.incremental.daily import DailySessionStore
from earshot.operators.sessions import span_duration, span_timestamps
from earshot.runtime import list_paths
from earshot.streaming.feed import FeedJob, StatefulFeedJob

_SESSION_SCHEMA = (
    "user_id string, session_start timestamp, session_end timestamp, "
    "session_duration_sec bigint, track_count bigint"
)


class SessionStream(StatefulFeedJob):
    """Append each session to a table as soon as no play within the allowed lateness can change it.

    Each task pre-aggregates its plays into partial sessions before the shuffle, so a shared account
    sends only a few rows to the state store. Session windows are end-exclusive, so the gap is padded
    by half a second: a pause of exactly ``gap_sec`` continues the session.
    """

    def tuning(self) -> dict[str, str]:
        """Enable pre-shuffle session merging, and no-data micro-batches so sessions close without new input."""
        return super().tuning() | {
            "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
            "spark.sql.streaming.noDataMicroBatches.enabled": "true",
        }

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        sessions = source.groupBy(
            "user_id", session_window("played_at", f"{self.gap_sec}.5 seconds")
        ).count()
        return {"sessions": self.append_to("sessions", self._describe(sessions))}

    def _describe(self, windows: DataFrame) -> DataFrame:
        bounds = {
            "first_second": unix_seconds("session_window.start"),
            "last_second": unix_seconds("session_window.end") - self.gap_sec,
        }
        return windows.withColumns(bounds).select(
            "user_id",
            *span_timestamps(),
            span_duration().alias("session_duration_sec"),
            col("count").alias("track_count"),
        )

    def closed_sessions(self) -> DataFrame:
        """Return the finalized sessions."""
        return self.appended("sessions", _SESSION_SCHEMA)

    def open_sessions(self) -> DataFrame:
        """Read the open sessions from the state store without closing them."""
        checkpoint_dir = self.progress_folder("sessions")
        if not list_paths(self.spark, checkpoint_dir, "commits/[0-9]*"):
            return self.closed_sessions().limit(0)
        return self._describe(
            self.spark.read.format("statestore").load(checkpoint_dir).select("value.*")
        )

    def result(self) -> DataFrame:
        """Return all closed and open sessions. Read it while the job is stopped for a consistent snapshot."""
        return self.closed_sessions().unionByName(self.open_sessions())


class DailySessionStream(FeedJob):
    """Maintain a table of session counts per user and UTC date, including open sessions.

    The table is the job's only state. It stores just the session boundaries for each user and date,
    and each batch reads only the dates that it has plays on.
    """

    @property
    def days(self) -> DailySessionStore:
        """The stored counts by user and date."""
        return DailySessionStore(
            self.spark, f"{self.folder}/counts", self.gap_sec, period_days=1
        )

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        return {"counts": source.writeStream.foreachBatch(self.publish)}

    def publish(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the session counts for the users and dates affected by a batch."""
        self.days.apply(batch_id, self.admitted(batch_df))

    def result(self) -> DataFrame:
        """Return the session counts by user and date."""
        return self.days.counts()
