"""Audience queries: listener counts, demographics and activity patterns."""

from pyspark.sql import DataFrame, SparkSession

from earshot.operators import audience, sketches
from earshot.operators.cleaning import filter_known_users
from earshot.operators.profiles import user_attributes
from earshot.operators.sessions import build_session_spans
from earshot.plans.inputs import (
    WITH_DATED_SESSIONS,
    load_complete_log,
    load_dated_log,
    load_dated_sessions,
)
from earshot.runtime import get_work_folder
from earshot.sources.parquet import publish_parquet


def user_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's sessions, plays, durations, active days and longest streak."""
    return audience.summarize_users(load_dated_sessions(spark, data_dir))


USER_SESSION_SUMMARY_SQL = f"""{WITH_DATED_SESSIONS},
streaks AS (
    SELECT user_id, count(*) AS days, min(date) AS first_date, max(date) AS last_date
    FROM (SELECT *, date - row_number() OVER (PARTITION BY user_id ORDER BY date)::INT AS streak
          FROM user_days)
    GROUP BY user_id, streak)
FROM (
    SELECT user_id, count(*) AS session_count, sum(track_count)::BIGINT AS play_count,
        max(track_count) AS max_track_count, avg(duration) AS avg_duration_sec
    FROM sessions GROUP BY ALL)
JOIN (
    SELECT user_id, sum(days)::BIGINT AS active_days, min(first_date) AS first_date,
        max(last_date) AS last_date, max(days) AS longest_streak_days
    FROM streaks GROUP BY ALL) USING (user_id)"""


def weekday_hour_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate session starts by weekday and hour, showing the seasonality that the weekly models assume."""
    return audience.weekday_hour_profile(load_dated_sessions(spark, data_dir))


WEEKDAY_HOUR_SESSIONS_SQL = f"""{WITH_DATED_SESSIONS}
SELECT (i // 24 + 1)::INT AS weekday, (i % 24)::INT AS hour, count(user_id) AS session_count,
    count(DISTINCT user_id) AS user_count, avg(track_count) AS avg_track_count
FROM range(168) week(i) LEFT JOIN sessions
    ON i = (isodow(date) - 1) * 24 + (first_second - epoch(date)::BIGINT) // 3600
GROUP BY i"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly cohort retention: the share of each cohort that starts sessions in later months."""
    return audience.cohort_retention(load_dated_sessions(spark, data_dir))


COHORT_RETENTION_SQL = f"""{WITH_DATED_SESSIONS},
members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_users
    FROM (SELECT user_id, date_trunc('month', min(date))::DATE AS cohort_month
          FROM sessions GROUP BY user_id))
SELECT cohort_month, date_diff('month', cohort_month, date)::INT AS months_since, cohort_users,
    count(DISTINCT user_id) AS active_users, count(*) AS session_count,
    count(DISTINCT user_id) / cohort_users AS retention
FROM sessions JOIN members USING (user_id) GROUP BY 1, 2, 3"""


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's peak number of concurrent sessions and when it was first reached."""
    return audience.peak_concurrency(load_dated_sessions(spark, data_dir))


PEAK_CONCURRENT_SESSIONS_SQL = f"""{WITH_DATED_SESSIONS},
moments AS (
    SELECT date, first_second AS second FROM sessions
    UNION SELECT date, epoch(date)::BIGINT FROM user_days)
SELECT m.date, count(*) AS peak_sessions, to_timestamp(second) AS peak_at
FROM moments m JOIN sessions ON second BETWEEN first_second AND last_second
GROUP BY m.date, second
QUALIFY row_number() OVER (PARTITION BY m.date ORDER BY count(*) DESC, second) = 1"""


def session_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session counts and median duration by gender and country, with subtotals."""
    plays, profiles = load_dated_log(spark, data_dir)
    attributes = user_attributes(profiles, "gender", "country")
    return audience.demographic_breakdown(build_session_spans(plays), attributes)


SESSION_DEMOGRAPHICS_SQL = f"""{WITH_DATED_SESSIONS}
SELECT ['both', 'gender', 'country', 'all'][grouping(gender, country) + 1] AS level, gender, country,
    count(DISTINCT user_id) AS user_count, count(*) AS session_count,
    sum(track_count)::BIGINT AS play_count, median(duration) AS median_duration_sec
FROM sessions
JOIN (SELECT user_id, min(gender) AS gender, min(country) AS country FROM profiles GROUP BY user_id)
    USING (user_id)
GROUP BY CUBE (gender, country) HAVING count(*) > 0"""


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact rolling 1-, 7- and 28-day active user counts for every date."""
    return audience.rolling_active_users(
        audience.active_days(*load_dated_log(spark, data_dir))
    )


ROLLING_ACTIVE_USERS_SQL = f"""{WITH_DATED_SESSIONS},
calendar AS (SELECT min(date) + unnest(range(max(date) - min(date) + 1))::INT AS date FROM user_days)
SELECT c.date, count(DISTINCT user_id) FILTER (d.date = c.date) AS users_1d,
    count(DISTINCT user_id) FILTER (d.date > c.date - 7) AS users_7d,
    count(DISTINCT user_id) AS users_28d
FROM calendar c LEFT JOIN user_days d ON d.date BETWEEN c.date - 27 AND c.date GROUP BY c.date"""


def approx_distinct_listeners(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily sketches and merge them into approximate distinct user and song counts per period."""
    daily_sketches = sketches.build_daily_audience_sketches(
        filter_known_users(*load_dated_log(spark, data_dir))
    )
    stored_sketches = publish_parquet(
        daily_sketches, get_work_folder(spark, "audience-sketches", output)
    )
    return sketches.roll_up_audience(stored_sketches)


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's 50th, 90th and 99th percentiles of session duration and track count."""
    return sketches.estimate_monthly_session_quantiles(
        load_dated_sessions(spark, data_dir)
    )


def approx_heavy_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the songs with at least 0.1% of all plays, with memory use independent of catalogue size."""
    return sketches.find_frequent_songs(
        filter_known_users(*load_complete_log(spark, data_dir))
    )
