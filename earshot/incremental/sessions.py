"""An incremental session table in which new and late-arriving plays create, extend and merge sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    sequence,
    struct,
    unix_seconds,
    when,
)

from earshot.functions.clock import SECONDS_PER_DAY, epoch_day
from earshot.incremental.play_log import PlayLog, StagedBatch
from earshot.operators.relational import join_lookup
from earshot.operators.sessions import (
    DEFAULT_GAP_SEC,
    aggregate_activity_slots,
    build_session_spans,
    compute_session_upserts,
    span_timestamps,
)
from earshot.runtime import materialize
from earshot.sources.parquet import VersionedTable

SESSION_KEYS = ("user_id", "session_start")

_PLAY_SCHEMA = "user_id string, ts timestamp, track_id string, track_name string"
_SESSION_SCHEMA = (
    "user_id string, session_start timestamp, session_end timestamp, track_count bigint"
)


class SessionStore:
    """Sessions built from clean, timestamped plays, stored with a play log for deduplication.

    Sessions are partitioned by start time, so a batch reads only the periods that contain or just
    precede its plays. The few sessions longer than a day go in a partition that every batch reads.
    """

    def __init__(self, spark: SparkSession, path: str, gap_sec: int = DEFAULT_GAP_SEC):
        is_long = (
            unix_seconds("session_end") - unix_seconds("session_start")
            > SECONDS_PER_DAY
        )
        self.log = PlayLog(spark, f"{path}/plays", _PLAY_SCHEMA)
        self.table = VersionedTable(
            spark,
            f"{path}/sessions",
            _SESSION_SCHEMA,
            SESSION_KEYS,
            "session_start",
            timeless=is_long,
        )
        self.gap_sec = gap_sec

    def build(self, plays: DataFrame) -> None:
        """Write the plays and their sessions as version 0."""
        self.log.build(plays)
        sessions = build_session_spans(self.log.plays(before=1), self.gap_sec)
        self.table.replace(
            0, sessions.select("user_id", *span_timestamps(), "track_count")
        )

    def apply(self, version: int, batch: DataFrame | StagedBatch) -> None:
        """Write the session inserts, updates and deletes for a batch of plays.

        Merging needs only a stored session's bounds and track count, so new plays are merged with
        nearby sessions without sessionizing old plays again. When several batches are pending,
        it is cheaper to stage them with ``log.stage`` first.
        """
        self.table.require_in_step(self.log.table, version)
        new_spans = materialize(
            aggregate_activity_slots(self.log.merge(version, batch), self.gap_sec)
        )
        changes = compute_session_upserts(
            new_spans, self._sessions_near(new_spans, version), self.gap_sec
        )
        self.table.upsert(
            version, changes.select("*", *span_timestamps()), remove=col("is_absorbed")
        )

    def _sessions_near(self, new_spans: DataFrame, version: int) -> DataFrame:
        """Return stored session spans within ``gap_sec`` of the new spans' time range per user and day."""
        since = col("first_second") - self.gap_sec
        until = col("last_second") + self.gap_sec
        search_ranges = new_spans.groupBy("user_id", epoch_day("first_second")).agg(
            F.min(since).alias("since"), F.max(until).alias("until")
        )
        start_days = new_spans.withColumn(
            "day", explode(sequence(epoch_day(since) - 1, epoch_day(until)))
        )
        starts = start_days.select(
            "user_id", (col("day") * SECONDS_PER_DAY).alias("session_start")
        )
        # Sessions longer than a day are stored in the null-period partition.
        periods = explode(array(self.table.period_of(starts), lit(None))).alias(
            "period"
        )
        stored_spans = self.table.read(
            version, starts.select("user_id", periods), during=starts
        ).select(
            "user_id",
            unix_seconds("session_start").alias("first_second"),
            unix_seconds("session_end").alias("last_second"),
            "track_count",
        )
        overlaps = (col("last_second") >= col("since")) & (
            col("first_second") <= col("until")
        )
        return join_lookup(
            stored_spans, search_ranges, ["user_id"], "left_semi", overlaps
        )


def diff_sessions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the ``insert``, ``update`` and ``delete`` rows that turn ``old`` into ``new``."""

    def pack_values(sessions: DataFrame, alias: str) -> DataFrame:
        return sessions.select(
            *SESSION_KEYS, struct("session_end", "track_count").alias(alias)
        )

    before, after = col("old"), col("new")
    action = (
        when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    return (
        pack_values(old, "old")
        .join(pack_values(new, "new"), list(SESSION_KEYS), "full")
        .filter(~before.eqNullSafe(after))
        .select(
            *SESSION_KEYS,
            action.alias("action"),
            coalesce(after, before).alias("shown"),
        )
        .select(*SESSION_KEYS, "action", "shown.*")
    )
