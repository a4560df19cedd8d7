"""Song rankings updated incrementally from the live feed."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit
from pyspark.sql.streaming import DataStreamWriter

from earshot.operators.rankings import DEFAULT_SESSIONS, DEFAULT_SONGS, song_order
from earshot.operators.relational import broadcast_if_small, join_lookup, top_per_group
from earshot.operators.sessions import (
    SONG,
    aggregate_activity_slots,
    compute_session_upserts,
    span_aggregates,
)
from earshot.runtime import materialize
from earshot.sources.parquet import VersionedTable
from earshot.streaming.feed import StatefulFeedJob

_SONG_COUNT_SCHEMA = "track_id string, track_name string, play_count bigint"
_SESSION_COLUMNS = ("user_id", "first_second", "last_second", "track_count")
_SESSION_SCHEMA = (
    "user_id string, first_second bigint, last_second bigint, track_count bigint"
)
_MIN_EPOCH_SEC = -(2**40)


@dataclass(kw_only=True)
class TrendingSongStream(StatefulFeedJob):
    """Publish the top ``songs`` of every sliding window, including windows that are still open."""

    songs: int = DEFAULT_SONGS
    window: str = "24 hours"
    slide: str = "6 hours"

    @property
    def charts(self) -> VersionedTable:
        """The published charts; an upsert replaces all rows of a window."""
        schema = f"window_start timestamp, song_rank int, {_SONG_COUNT_SCHEMA}"
        return self.table("charts", schema, ["window_start"])

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        window_counts = (
            source.groupBy(F.window("played_at", self.window, self.slide), *SONG)
            .agg(count("*").alias("play_count"))
            .select(col("window.start").alias("window_start"), *SONG, "play_count")
        )
        return {
            "charts": window_counts.writeStream.outputMode("update").foreachBatch(
                self._publish
            )
        }

    def _publish(self, updated_counts: DataFrame, batch_id: int) -> None:
        """Merge the updated play counts into the charts of the affected windows.

        Counts only increase, so the only candidates are songs already on the chart or updated in this batch.
        """

        def rank_top_songs(counts: DataFrame) -> DataFrame:
            return top_per_group(
                counts, ["window_start"], song_order(), self.songs, "song_rank"
            )

        top_updates = materialize(rank_top_songs(updated_counts))
        candidates = (
            self.charts.read(
                before=batch_id, matching=top_updates.select("window_start")
            )
            .unionByName(top_updates)
            .groupBy("window_start", *SONG)
            .agg(F.max("play_count").alias("play_count"))
        )
        self.charts.upsert(batch_id, rank_top_songs(candidates))

    def result(self) -> DataFrame:
        """Return every window's chart."""
        return self.charts.read()


@dataclass(kw_only=True)
class LongestSessionSongStream(StatefulFeedJob):
    """Publish the top ``songs`` within the ``sessions`` sessions with the most plays, open or closed.

    Each batch appends its per-song play counts, upserts the affected sessions, and ranks one row per
    open session against the candidates in ``contenders``: the longest sessions overall and the longest
    closed ones. Closed candidates are tracked separately because two open sessions may still merge.
    Song counts are aggregated only for candidates, and historical plays are reread only when a session
    becomes a candidate.
    """

    songs: int = DEFAULT_SONGS
    sessions: int = DEFAULT_SESSIONS

    @property
    def pieces(self) -> VersionedTable:
        """Partial play counts per batch, user, slot and song. ``second`` is the time of the first play."""
        return self.table(
            "pieces",
            f"user_id string, second bigint, {_SONG_COUNT_SCHEMA}",
            time="second",
        )

    @property
    def spans(self) -> VersionedTable:
        """One row per session, partitioned by its end time, which never decreases."""
        return self.table(
            "spans", _SESSION_SCHEMA, ["user_id", "first_second"], "last_second"
        )

    @property
    def contenders(self) -> VersionedTable:
        """One row per candidate session and song. Sessions that ended before ``closed_before`` are final."""
        return self.table(
            "contenders",
            f"{_SESSION_SCHEMA}, {_SONG_COUNT_SCHEMA}, closed_before bigint",
        )

    @property
    def ranking(self) -> VersionedTable:
        """The published ranking."""
        return self.table("ranking", _SONG_COUNT_SCHEMA)

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        return {"ranking": source.writeStream.foreachBatch(self._publish)}

    def _publish(self, plays: DataFrame, batch_id: int) -> None:
        batch_slots = materialize(
            aggregate_activity_slots(plays, self.gap_sec, ["user_id", *SONG])
        )
        latest_play_sec = batch_slots.agg(F.max("last_second")).first()[0]
        if latest_play_sec is None:
            return
        partial_counts = batch_slots.withColumnsRenamed(
            {"first_second": "second", "track_count": "play_count"}
        )
        self.pieces.upsert(batch_id, partial_counts)
        self._update_contenders(
            batch_id,
            batch_slots.groupBy("user_id", "slot").agg(*span_aggregates()),
            latest_play_sec,
        )
        candidates = self.contenders.read(before=batch_id + 1)
        top_sessions = broadcast_if_small(
            self._longest(candidates.select(*_SESSION_COLUMNS).distinct()),
            self.sessions,
        )
        counts = (
            candidates.join(top_sessions, list(_SESSION_COLUMNS))
            .groupBy(*SONG)
            .agg(F.sum("play_count").alias("play_count"))
        )
        self.ranking.replace(batch_id, counts.orderBy(*song_order()).limit(self.songs))

    def _update_contenders(
        self, batch_id: int, batch_slots: DataFrame, latest_play_sec: int
    ) -> None:
        prev_counts = self.contenders.read(before=batch_id)
        session_end = col("last_second")
        prev_candidates = prev_counts.select(*_SESSION_COLUMNS).distinct()
        (prev_cutoff,) = prev_counts.select("closed_before").first() or (
            _MIN_EPOCH_SEC,
        )
        prev_open_sessions = self.spans.read(batch_id, since_sec=prev_cutoff).filter(
            session_end >= prev_cutoff
        )
        affected_sessions = prev_open_sessions.join(batch_slots, "user_id", "left_semi")
        self.spans.upsert(
            batch_id,
            compute_session_upserts(batch_slots, affected_sessions, self.gap_sec),
            remove=col("is_absorbed"),
        )

        cutoff = max(prev_cutoff, latest_play_sec - self.max_delay_sec - self.gap_sec)
        eligible = (
            self.spans.read(batch_id + 1, since_sec=prev_cutoff)
            .filter(session_end >= prev_cutoff)
            .union(prev_candidates.filter(session_end < prev_cutoff))
        )
        candidates = materialize(
            self._longest(eligible)
            .union(self._longest(eligible.filter(session_end < cutoff)))
            .distinct()
        )

        song_counts = [
            prev_counts.withColumn("second", col("first_second")),
            self.pieces.written_in(batch_id),
        ]
        non_candidates = prev_open_sessions.join(
            prev_candidates, list(_SESSION_COLUMNS), "left_anti"
        ).selectExpr("user_id", "first_second AS second")
        backfill_start_sec = (
            self._within(non_candidates, candidates).agg(F.min("second")).first()[0]
        )
        if backfill_start_sec is not None:
            song_counts.append(
                self._within(
                    self.pieces.read(batch_id, since_sec=backfill_start_sec),
                    prev_candidates,
                    "left_anti",
                )
            )
        song_counts = reduce(
            DataFrame.union,
            [df.select("user_id", "second", *SONG, "play_count") for df in song_counts],
        )
        totals = (
            self._within(song_counts, candidates)
            .groupBy(*_SESSION_COLUMNS, *SONG)
            .agg(F.sum("play_count").alias("play_count"))
        )
        self.contenders.replace(
            batch_id, totals.withColumn("closed_before", lit(cutoff))
        )

    def _longest(self, sessions: DataFrame) -> DataFrame:
        return sessions.orderBy(desc("track_count"), "user_id", "first_second").limit(
            self.sessions
        )

    def _within(
        self, df: DataFrame, candidates: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Range-join each row to the user's candidate session that contains its ``second``."""
        in_session = col("second").between(col("first_second"), col("last_second"))
        return join_lookup(
            df,
            broadcast_if_small(candidates, 2 * self.sessions),
            ["user_id"],
            how,
            in_session,
        )

    def result(self) -> DataFrame:
        """Return the ranking."""
        return self.ranking.read()
