"""Queries that replay the recorded feed through a streaming job and return its final result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_seconds

from earshot.forecasting.baselines import recent_weekday_means
from earshot.operators.daily import SESSION_COUNT, total_daily_sessions
from earshot.plans.inputs import (
    IS_CLEAN_SQL,
    load_slot_boundaries,
    session_tables_sql,
    user_days,
)
from earshot.plans.rankings import SELECT_TOP_SONGS_IN_LONGEST_SESSIONS
from earshot.runtime import get_work_folder
from earshot.sources.tables import read_table
from earshot.streaming.charts import LongestSessionSongStream, TrendingSongStream
from earshot.streaming.feed import FeedJob, replay
from earshot.streaming.forecasts import ForecastMonitor, ForecastUpdateStream
from earshot.streaming.ingest import CleanPlayStream
from earshot.streaming.sessions import DailySessionStream, SessionStream


def _replay_feed(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    kind: type[FeedJob],
    **options,
) -> DataFrame:
    feed, profiles = (
        read_table(spark, data_dir, name) for name in ("play_feed", "profiles")
    )
    folder = get_work_folder(spark, kind.__name__, output)
    return replay(kind(spark, folder, profiles, **options), feed)


def stream_clean_plays(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the feed, drop incomplete plays and unknown users, and quarantine late rows."""
    return _replay_feed(spark, data_dir, output, CleanPlayStream)


STREAM_CLEAN_PLAYS_SQL = f"""
SELECT DISTINCT user_id, ts, track_id, track_name FROM play_feed
WHERE {IS_CLEAN_SQL} AND epoch_us(received_at) - epoch_us(ts) BETWEEN 0 AND 86400000000"""
_WITH_FEED_SESSIONS = f"WITH {session_tables_sql(STREAM_CLEAN_PLAYS_SQL)}"


def stream_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize the feed incrementally, allowing plays to arrive up to a day late."""
    return _replay_feed(spark, data_dir, output, SessionStream)


STREAM_SESSIONS_SQL = f"""{_WITH_FEED_SESSIONS}
SELECT user_id, to_timestamp(first_second) AS session_start, to_timestamp(last_second) AS session_end,
    duration AS session_duration_sec, track_count
FROM sessions"""


def stream_daily_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each user's daily session counts from the feed."""
    return _replay_feed(spark, data_dir, output, DailySessionStream)


STREAM_DAILY_SESSIONS_SQL = f"{_WITH_FEED_SESSIONS} FROM user_days"


def stream_top_songs_in_longest_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the top 10 songs in the feed's 50 longest sessions by play count."""
    return _replay_feed(spark, data_dir, output, LongestSessionSongStream)


STREAM_TOP_SONGS_IN_LONGEST_SESSIONS_SQL = (
    _WITH_FEED_SESSIONS + SELECT_TOP_SONGS_IN_LONGEST_SESSIONS
)


def stream_trending_songs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank the feed's top 10 songs over 24-hour sliding windows with a six-hour slide."""
    return _replay_feed(spark, data_dir, output, TrendingSongStream)


STREAM_TRENDING_SONGS_SQL = f"""{_WITH_FEED_SESSIONS},
windowed AS (
    SELECT *, to_timestamp((floor(second / 21600) - unnest(range(4))) * 21600) AS window_start
    FROM labelled)
SELECT window_start, row_number() OVER w::INT AS song_rank, track_id, track_name, play_count
FROM (SELECT window_start, track_id, track_name, count(*) AS play_count FROM windowed GROUP BY ALL)
WINDOW w AS (PARTITION BY window_start ORDER BY play_count DESC, track_id, track_name)
QUALIFY song_rank <= 10"""


def stream_forecast_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flag feed dates whose session count deviates by over 25% from the log's recent weekday mean."""
    daily_totals = total_daily_sessions(user_days(spark, data_dir))
    expected = recent_weekday_means(daily_totals, SESSION_COUNT)
    return _replay_feed(spark, data_dir, output, ForecastMonitor, expected=expected)


STREAM_FORECAST_MONITOR_SQL = f"""{_WITH_FEED_SESSIONS},
{session_tables_sql(f"FROM plays WHERE {IS_CLEAN_SQL} AND ts IS NOT NULL", "log_")},
usual AS (
    SELECT isodow(date) AS weekday, sum(total_session_count) / 8 AS mean FROM log_user_days
    WHERE date > (SELECT max(date) FROM log_user_days) - 56 GROUP BY ALL)
SELECT date, actual_sessions, coalesce(mean, 0) AS expected_sessions,
    abs(actual_sessions - expected_sessions) > expected_sessions / 4 AS is_alert
FROM (SELECT date, sum(total_session_count)::BIGINT AS actual_sessions FROM user_days GROUP BY ALL)
LEFT JOIN usual ON isodow(date) = weekday"""


def stream_forecast_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a model per user on the log, then update the models and forecasts as each feed day is finalized."""
    feed, profiles = (
        read_table(spark, data_dir, name) for name in ("play_feed", "profiles")
    )
    job = ForecastUpdateStream(
        spark, get_work_folder(spark, "forecast-updates", output), profiles
    )
    feed_start_sec = feed.agg(unix_seconds(F.min("received_at"))).first()[0]
    job.prepare(load_slot_boundaries(spark, data_dir), feed_start_sec)
    return replay(job, feed)
