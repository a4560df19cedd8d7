"""Queries that rank sessions, songs, artists and users."""

from pyspark.sql import DataFrame, SparkSession

from earshot.operators import rankings
from earshot.operators.cleaning import filter_known_users
from earshot.operators.graphs import compute_pagerank
from earshot.operators.profiles import user_countries
from earshot.operators.sequences import count_track_changes
from earshot.operators.sessions import SONG
from earshot.plans.inputs import (
    COUNTRY_OF_SQL,
    IS_CLEAN_SQL,
    WITH_DATED_SESSIONS,
    WITH_SESSIONS,
    load_complete_log,
    load_dated_log,
)


def _longest_session_plays_sql(length_col: str) -> str:
    return f"""labelled SEMI JOIN (
    FROM sessions ORDER BY {length_col} DESC NULLS LAST, user_id, session_no LIMIT 50
) USING (user_id, session_no)"""


def top_songs_in_longest_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 10 most played songs within the 50 sessions that have most plays."""
    return rankings.top_songs(longest_sessions_by_track_count(spark, data_dir))


SELECT_TOP_SONGS_IN_LONGEST_SESSIONS = f"""
SELECT track_id, track_name, count(*) AS play_count FROM {_longest_session_plays_sql("track_count")}
GROUP BY ALL ORDER BY play_count DESC, track_id, track_name LIMIT 10"""
TOP_SONGS_IN_LONGEST_SESSIONS_SQL = WITH_SESSIONS + SELECT_TOP_SONGS_IN_LONGEST_SESSIONS


def longest_sessions_by_track_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all plays in the 50 longest sessions by track count."""
    plays, profiles = load_complete_log(spark, data_dir)
    return rankings.get_longest_session_plays(
        plays.select("user_id", "ts", *SONG), profiles=profiles
    )


LONGEST_SESSIONS_BY_TRACK_COUNT_SQL = f"""{WITH_SESSIONS}
SELECT user_id, ts, track_id, track_name, user_id || '_' || session_no AS session_key
FROM {_longest_session_plays_sql("track_count")}"""


def longest_sessions_by_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all plays in the 50 longest sessions by duration."""
    plays, profiles = load_complete_log(spark, data_dir)
    song_plays = plays.select("user_id", "ts", *SONG)
    return rankings.get_longest_session_plays(
        song_plays, by="duration", profiles=profiles
    )


LONGEST_SESSIONS_BY_DURATION_SQL = f"""{WITH_SESSIONS}
SELECT user_id, ts, track_id, track_name, user_id || '_' || session_no AS session_key
FROM {_longest_session_plays_sql("duration")}"""


def top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 10 most played songs of the whole clean log."""
    return rankings.top_songs(filter_known_users(*load_complete_log(spark, data_dir)))


TOP_SONGS_SQL = f"""
SELECT track_id, track_name, count(*) AS play_count FROM plays WHERE {IS_CLEAN_SQL}
GROUP BY ALL ORDER BY play_count DESC, track_id, track_name LIMIT 10"""


def top_user_by_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user with the most sessions, who may differ from the user with the most plays."""
    plays, profiles = load_complete_log(spark, data_dir)
    return rankings.top_users(plays, profiles=profiles)


TOP_USER_BY_SESSIONS_SQL = f"""{WITH_SESSIONS}
SELECT user_id, count(*) AS session_count FROM sessions
GROUP BY ALL ORDER BY session_count DESC, user_id LIMIT 1"""


def top_artists_in_longest_sessions_by_duration(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Rank the 10 most played artists in the 50 longest sessions by duration."""
    plays, profiles = load_dated_log(spark, data_dir)
    return rankings.top_artists(
        rankings.get_longest_session_plays(plays, by="duration", profiles=profiles)
    )


TOP_ARTISTS_IN_LONGEST_SESSIONS_BY_DURATION_SQL = f"""{WITH_DATED_SESSIONS}
SELECT artist_id, artist_name, count(*) AS play_count,
    count(DISTINCT (user_id, session_no)) AS session_count
FROM {_longest_session_plays_sql("duration")} WHERE artist_name IS NOT NULL
GROUP BY ALL ORDER BY play_count DESC, artist_name, artist_id NULLS FIRST LIMIT 10"""


def top_songs_in_longest_sessions_per_country(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Rank the top 10 songs in each country's 50 longest sessions by track count."""
    plays, profiles = load_dated_log(spark, data_dir)
    country_lookup = user_countries(profiles)
    return rankings.top_songs_in_longest_sessions_by_group(
        plays, country_lookup, "country"
    )


TOP_SONGS_IN_LONGEST_SESSIONS_PER_COUNTRY_SQL = f"""{WITH_DATED_SESSIONS},
chosen AS (
    SELECT country, user_id, session_no FROM sessions JOIN {COUNTRY_OF_SQL} USING (user_id)
    WHERE country IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY country ORDER BY track_count DESC, user_id, first_second) <= 50)
SELECT country,
    row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, track_id, track_name)::INT AS song_rank,
    track_id, track_name, count(*) AS play_count
FROM labelled JOIN chosen USING (user_id, session_no)
GROUP BY country, track_id, track_name QUALIFY song_rank <= 10"""


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 10 songs per week, with distinct listener counts and the previous week's rank."""
    return rankings.build_weekly_chart(*load_dated_log(spark, data_dir))


WEEKLY_SONG_CHART_SQL = f"""{WITH_DATED_SESSIONS},
counts AS (
    SELECT date_trunc('week', date)::DATE AS week_start, track_id, track_name,
        count(*) AS play_count, count(DISTINCT user_id) AS listener_count
    FROM labelled GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER w::INT AS song_rank FROM counts
    WINDOW w AS (PARTITION BY week_start ORDER BY play_count DESC, track_id, track_name))
SELECT a.week_start, a.song_rank, a.track_id, a.track_name, a.play_count, a.listener_count,
    b.song_rank AS previous_rank
FROM ranked a LEFT JOIN ranked b
    ON b.week_start = a.week_start - 7 AND b.track_id = a.track_id AND b.track_name = a.track_name
WHERE a.song_rank <= 10"""


def song_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over in-session track transitions; back-to-back repeats do not inflate scores."""
    plays, profiles = load_dated_log(spark, data_dir)
    scores = compute_pagerank(count_track_changes(plays, profiles=profiles))
    return scores.withColumnRenamed("node", "track_id")
