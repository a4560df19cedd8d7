"""Queries for sessionization and for evaluating the inactivity gap threshold."""

from pyspark.sql import DataFrame, SparkSession

from earshot.functions.clock import SECONDS_PER_HOUR
from earshot.operators import diagnostics, labelled, sequences, sessions
from earshot.operators.cleaning import filter_complete_plays
from earshot.operators.sessions import SONG
from earshot.plans.inputs import (
    WITH_DATED_SESSIONS,
    WITH_SESSIONS,
    load_complete_log,
    load_dated_log,
    session_tables_sql,
)
from earshot.runtime import materialize, get_work_folder
from earshot.sources.parquet import publish_parquet
from earshot.sources.tables import read_table


def sessionize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each clean play to a session; a gap of over 20 minutes starts a new session."""
    plays, profiles = load_complete_log(spark, data_dir)
    return sessions.sessionize(plays.select("user_id", "ts", *SONG), profiles=profiles)


SESSIONIZE_SQL = f"""{WITH_SESSIONS}
SELECT user_id, ts, track_id, track_name, session_no, user_id || '_' || session_no AS session_key
FROM labelled"""


def session_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one row per session with its start, end, duration, play count and distinct song count."""
    session_summary = sessions.summarize_sessions(sessionize(spark, data_dir))
    return publish_parquet(session_summary, get_work_folder(spark, "sessions", output))


SESSION_TABLE_SQL = f"""{WITH_SESSIONS}
SELECT user_id, session_no, user_id || '_' || session_no AS session_key,
    to_timestamp(min(second)) AS session_start, to_timestamp(max(second)) AS session_end,
    max(second) - min(second) AS session_duration_sec, count(*) AS track_count,
    count(DISTINCT (track_id, track_name)) AS song_count
FROM labelled GROUP BY user_id, session_no"""


def sessionize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize a generic event log (numeric IDs, timezone-naive timestamps) with a six-hour gap threshold."""
    events = filter_complete_plays(
        read_table(spark, data_dir, "events"), required=("user_id", "ts")
    )
    return sessions.sessionize(events, gap_sec=6 * SECONDS_PER_HOUR)


SESSIONIZE_EVENTS_SQL = """
WITH timed AS (
    SELECT *, epoch(date_trunc('second', ts)) AS second FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL),
gaps AS (SELECT *, second - lag(second) OVER (PARTITION BY user_id ORDER BY second) AS gap FROM timed)
SELECT event_id, ts, user_id, event_type, value, props,
    sum(coalesce(gap > 21600, true)::INT)
        OVER (PARTITION BY user_id ORDER BY second)::BIGINT AS session_no,
    user_id || '_' || session_no AS session_key
FROM gaps"""


def longest_event_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events in the 50 longest sessions by duration, using their assigned session labels."""
    return labelled.longest_sessions(
        materialize(sessionize_events(spark, data_dir)), by="duration"
    )


LONGEST_EVENT_SESSIONS_SQL = f"""
WITH labelled AS ({SESSIONIZE_EVENTS_SQL})
FROM labelled SEMI JOIN (
    SELECT user_id, session_no FROM labelled GROUP BY user_id, session_no
    ORDER BY date_trunc('second', max(ts)) - date_trunc('second', min(ts)) DESC, user_id, session_no
    LIMIT 50
) USING (user_id, session_no)"""


def gap_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare session statistics across six gap thresholds to evaluate the 20-minute default."""
    plays, profiles = load_dated_log(spark, data_dir)
    return diagnostics.sweep_gap_limits(plays, profiles=profiles)


GAP_THRESHOLD_SWEEP_SQL = f"""{WITH_DATED_SESSIONS},
limits AS (SELECT unnest([300, 600, 1200, 1800, 3600, 21600]) AS gap_sec),
renumbered AS (
    SELECT gap_sec, user_id, second,
        sum(coalesce(gap > gap_sec, true)::INT) OVER (PARTITION BY gap_sec, user_id ORDER BY place) AS k
    FROM (SELECT *, unnest((SELECT list(gap_sec) FROM limits)) AS gap_sec FROM labelled)),
sized AS (
    SELECT gap_sec, count(*) AS n, max(second) - min(second) AS duration
    FROM renumbered GROUP BY gap_sec, user_id, k)
SELECT gap_sec, count(n) AS session_count, count(n) FILTER (n = 1) AS single_play_sessions,
    max(n) AS max_track_count, avg(duration) AS avg_duration_sec
FROM limits LEFT JOIN sized USING (gap_sec) GROUP BY gap_sec"""


def play_gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of gaps between plays in one-minute buckets to help choose a gap threshold."""
    plays, profiles = load_dated_log(spark, data_dir)
    return diagnostics.gap_histogram(
        sequences.compute_play_gaps(plays, profiles=profiles)
    )


PLAY_GAP_HISTOGRAM_SQL = f"""{WITH_DATED_SESSIONS}
SELECT *, sum(gap_count) OVER (ORDER BY gap_minutes) / sum(gap_count) OVER () AS cumulative_share
FROM (SELECT least(ceil(gap / 60), 121)::INT AS gap_minutes, count(*) AS gap_count
      FROM labelled WHERE gap IS NOT NULL GROUP BY ALL)"""


def cleaning_effect_on_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's sessions that are lost or split when plays without a song are dropped."""
    plays = read_table(spark, data_dir, "plays")
    profiles = read_table(spark, data_dir, "profiles")
    return diagnostics.cleaning_effect(plays, profiles=profiles)


_RAW_PLAYS_SQL = (
    "FROM plays WHERE ts IS NOT NULL AND user_id IN (SELECT user_id FROM profiles)"
)
CLEANING_EFFECT_ON_SESSIONS_SQL = f"""{WITH_DATED_SESSIONS},
{session_tables_sql(_RAW_PLAYS_SQL, "raw_")}
SELECT user_id, count(*) AS raw_sessions, sum(parts)::BIGINT AS clean_sessions,
    count(*) FILTER (parts = 0) AS lost_sessions, count(*) FILTER (parts > 1) AS split_sessions
FROM (
    SELECT r.user_id, count(c.user_id) AS parts
    FROM raw_sessions r LEFT JOIN sessions c
        ON c.user_id = r.user_id AND c.first_second BETWEEN r.first_second AND r.last_second
    GROUP BY r.user_id, r.session_no)
GROUP BY user_id"""


def repeat_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find songs played five or more times in a row, which can dominate the longest sessions."""
    plays, profiles = load_dated_log(spark, data_dir)
    return sequences.find_repeat_loops(plays, profiles=profiles)


REPEAT_LOOPS_SQL = f"""{WITH_DATED_SESSIONS},
runs AS (
    SELECT *, place - row_number() OVER (PARTITION BY user_id, track_id, track_name ORDER BY place) AS run
    FROM labelled)
SELECT user_id, track_id, track_name, to_timestamp(min(second)) AS loop_start,
    to_timestamp(max(second)) AS loop_end, count(*) AS play_count,
    min(track_count) AS session_track_count
FROM runs JOIN sessions USING (user_id, session_no)
GROUP BY user_id, session_no, track_id, track_name, run HAVING count(*) >= 5"""


def song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count track-to-track transitions within sessions."""
    plays, profiles = load_dated_log(spark, data_dir)
    return sequences.count_track_transitions(plays, profiles=profiles)


SONG_TRANSITIONS_SQL = f"""{WITH_DATED_SESSIONS}
SELECT a.track_id, b.track_id AS next_track_id, count(*) AS transition_count,
    count(DISTINCT (a.user_id, a.session_no)) AS session_count,
    count(*) / sum(count(*)) OVER (PARTITION BY a.track_id) AS share
FROM labelled a JOIN labelled b
    ON a.user_id = b.user_id AND a.session_no = b.session_no AND a.place + 1 = b.place
GROUP BY a.track_id, b.track_id"""
