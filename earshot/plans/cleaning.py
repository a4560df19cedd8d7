"""Data cleaning and repair queries for the play log."""

from pyspark.sql import DataFrame, SparkSession

from earshot.operators import catalogue, cleaning
from earshot.operators.profiles import parse_profiles
from earshot.operators.sequences import deduplicate_resubmissions
from earshot.plans.inputs import IS_CLEAN_SQL, WITH_DATED_SESSIONS, load_dated_log
from earshot.sources.tables import read_table


def clean_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop plays with a null user ID, track ID or track name, or with no matching profile."""
    plays = read_table(spark, data_dir, "plays")
    profiles = read_table(spark, data_dir, "profiles")
    return cleaning.clean_plays(plays, profiles)


CLEAN_PLAYS_SQL = f"SELECT * FROM plays WHERE {IS_CLEAN_SQL}"


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays by month and cleaning outcome (kept, or the reason they were dropped)."""
    plays = read_table(spark, data_dir, "plays")
    profiles = read_table(spark, data_dir, "profiles")
    return cleaning.audit_cleaning(plays, profiles)


CLEANING_AUDIT_SQL = """
SELECT date_trunc('month', ts AT TIME ZONE 'UTC')::DATE AS month,
    CASE WHEN user_id IS NULL THEN 'null_user'
         WHEN track_id IS NULL THEN 'null_track_id'
         WHEN track_name IS NULL THEN 'null_track_name'
         WHEN is_known THEN 'kept' ELSE 'unknown_user' END AS outcome,
    count(*) AS play_count, count(DISTINCT user_id) AS user_count
FROM (SELECT *, user_id IN (SELECT user_id FROM profiles) AS is_known FROM plays)
GROUP BY ALL"""


def typed_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw string profiles into one typed row per user for joins and aggregations."""
    return parse_profiles(read_table(spark, data_dir, "profiles"))


TYPED_PROFILES_SQL = """
SELECT user_id,
    min(lower(trim(gender, ' '))) FILTER (trim(gender, ' ') IN ('m', 'M', 'f', 'F')) AS gender,
    min(try_cast(age AS INT)) FILTER (regexp_full_match(age, ' *[0-9]{1,3} *')) AS age,
    min(nullif(trim(country, ' '), '')) AS country,
    min(try_strptime(trim(signup, ' '), '%b %d, %Y')::DATE)
        FILTER (regexp_full_match(signup, ' *[A-Z][a-z]{2} [0-9]{1,2}, [0-9]{4} *')) AS signup_date,
    count(*) AS profile_rows
FROM profiles WHERE user_id IS NOT NULL GROUP BY user_id"""


def drop_resubmitted_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate plays that occur within ten seconds of the user's previous play of the same song."""
    return deduplicate_resubmissions(
        cleaning.filter_known_users(*load_dated_log(spark, data_dir))
    )


DROP_RESUBMITTED_PLAYS_SQL = f"""{WITH_DATED_SESSIONS},
flagged AS (
    SELECT *, coalesce(second - lag(second) OVER w > 10, true) AS is_original FROM labelled
    WINDOW w AS (PARTITION BY user_id, track_id, track_name ORDER BY place)),
chained AS (
    SELECT *, max(second) FILTER (is_original) OVER w AS original FROM flagged
    WINDOW w AS (PARTITION BY user_id, track_id, track_name ORDER BY place))
SELECT user_id, to_timestamp(original) AS ts, track_id, track_name, count(*) AS report_count
FROM chained GROUP BY ALL"""

_WITH_NORMALIZED_NAMES = """
WITH RECURSIVE named AS (
    SELECT lower(trim(artist_name, ' ')) AS artist_key, lower(trim(track_name, ' ')) AS track_key,
        track_id, count(*) AS n
    FROM plays WHERE artist_key <> '' AND track_key <> '' GROUP BY ALL)"""


def recover_track_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer missing track IDs by matching on artist and track name, so cleaning drops fewer plays."""
    return catalogue.recover_track_ids(read_table(spark, data_dir, "plays"))


RECOVER_TRACK_IDS_SQL = f"""{_WITH_NORMALIZED_NAMES}
SELECT artist_key, track_key, sum(n) FILTER (track_id IS NULL)::BIGINT AS missing_plays,
    count(track_id) AS candidate_count,
    first(track_id ORDER BY track_id IS NULL, n DESC, track_id) AS track_id
FROM named GROUP BY artist_key, track_key HAVING missing_plays > 0"""


def song_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group track IDs that refer to the same song, so rankings can combine their play counts."""
    return catalogue.identity_groups(read_table(spark, data_dir, "plays"))


SONG_IDENTITY_GROUPS_SQL = f"""{_WITH_NORMALIZED_NAMES},
links AS (
    SELECT DISTINCT a.track_id AS here, b.track_id AS there
    FROM named a JOIN named b USING (artist_key, track_key) WHERE a.track_id <> b.track_id),
tracks AS (SELECT track_id, count(*) AS n FROM plays WHERE track_id IS NOT NULL GROUP BY ALL),
reach AS (
    SELECT track_id, track_id AS here FROM tracks
    UNION SELECT track_id, there FROM reach JOIN links USING (here))
SELECT track_id, group_id, count(*) OVER w AS group_size, sum(n) OVER w::BIGINT AS group_plays
FROM (SELECT track_id, min(here) AS group_id FROM reach GROUP BY ALL) JOIN tracks USING (track_id)
WINDOW w AS (PARTITION BY group_id)"""


def top_songs_after_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 10 songs after ID recovery, entity resolution and deduplication, with their prior ranks."""
    plays = read_table(spark, data_dir, "plays")
    profiles = read_table(spark, data_dir, "profiles")
    return catalogue.chart_after_repair(plays, profiles)


TOP_SONGS_AFTER_REPAIR_SQL = f"""
WITH groups AS ({SONG_IDENTITY_GROUPS_SQL}),
grouped AS (
    SELECT user_id, epoch(date_trunc('second', ts)) AS second, group_id, track_name
    FROM plays p
    LEFT JOIN ({RECOVER_TRACK_IDS_SQL}) r
        ON artist_key = lower(trim(artist_name, ' ')) AND track_key = lower(trim(track_name, ' '))
    JOIN groups g ON g.track_id = coalesce(p.track_id, r.track_id)),
titles AS (
    SELECT group_id, track_name FROM grouped WHERE track_name IS NOT NULL GROUP BY group_id, track_name
    QUALIFY row_number() OVER (PARTITION BY group_id ORDER BY count(*) DESC, track_name) = 1),
originals AS (
    SELECT group_id FROM grouped WHERE user_id IN (SELECT user_id FROM profiles)
    QUALIFY coalesce(second - lag(second) OVER (PARTITION BY user_id, group_id ORDER BY second) > 10, true)),
plain AS (
    SELECT track_id, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, track_id, track_name) AS place
    FROM plays WHERE {IS_CLEAN_SQL} GROUP BY track_id, track_name),
earlier AS (
    SELECT group_id, min(place)::INT AS rank_before, max(n) AS play_count_before
    FROM plain JOIN groups USING (track_id) GROUP BY group_id)
SELECT row_number() OVER (ORDER BY play_count DESC, group_id)::INT AS song_rank, group_id AS track_id,
    track_name, play_count, rank_before, play_count_before
FROM (SELECT group_id, count(*) AS play_count FROM originals GROUP BY group_id)
JOIN titles USING (group_id) LEFT JOIN earlier USING (group_id)
QUALIFY song_rank <= 10"""
