"""Queries that build daily session time series and run pre-forecast diagnostics."""

from pyspark.sql import DataFrame, SparkSession

from earshot.forecasting.listeners import USER_KEYS
from earshot.operators import daily, series
from earshot.operators.daily import SESSION_COUNT
from earshot.operators.profiles import with_local_date
from earshot.operators.sessions import get_slot_boundaries
from earshot.plans.inputs import (
    COUNTRY_OF_SQL,
    WITH_DATED_SESSIONS,
    WITH_SERIES,
    WITH_SESSIONS,
    load_complete_log,
    load_dated_log,
    load_dated_sessions,
    load_filled_country_days,
    fill_calendar_sql,
    load_filled_user_days,
)
from earshot.sources.tables import read_table

# An account shared by many devices.
DEFAULT_USER = "u_00000042"


def daily_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all users' sessions per UTC date; a session that crosses midnight counts on both dates."""
    plays, profiles = load_complete_log(spark, data_dir)
    return daily.total_daily_sessions(
        daily.user_daily_sessions(plays, profiles=profiles)
    )


DAILY_SESSIONS_SQL = f"""{WITH_SESSIONS}
SELECT date, count(DISTINCT (user_id, session_no)) AS total_session_count FROM labelled GROUP BY ALL"""


def daily_sessions_for_user(
    spark: SparkSession, data_dir: str, user_id: str = DEFAULT_USER
) -> DataFrame:
    """Count the given user's sessions per UTC date, ordered by date."""
    plays, profiles = load_complete_log(spark, data_dir)
    return daily.daily_sessions_of(plays, user_id, profiles=profiles)


DAILY_SESSIONS_FOR_USER_SQL = f"""{WITH_SESSIONS}
SELECT date, total_session_count FROM user_days WHERE user_id = '{DEFAULT_USER}' ORDER BY date NULLS FIRST"""


def top_user_daily_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per date for the user with the most sessions."""
    plays, profiles = load_complete_log(spark, data_dir)
    return daily.top_user_daily_sessions(plays, profiles=profiles)


TOP_USER_DAILY_SESSIONS_SQL = f"""{WITH_SESSIONS}
FROM user_days
WHERE user_id = (SELECT user_id FROM sessions GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1)"""


def daily_sessions_local_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per date in each user's local time."""
    plays, profiles = load_dated_log(spark, data_dir)
    localized_plays = with_local_date(
        get_slot_boundaries(plays), profiles, read_table(spark, data_dir, "countries")
    )
    return daily.total_daily_sessions(daily.user_daily_sessions(localized_plays))


DAILY_SESSIONS_LOCAL_DATE_SQL = f"""{WITH_DATED_SESSIONS}
SELECT DATE '1970-01-01' + floor((second + 60 * coalesce(utc_offset_min, 0)) / 86400)::INT AS date,
    count(DISTINCT (user_id, session_no)) AS total_session_count
FROM labelled JOIN {COUNTRY_OF_SQL} USING (user_id) LEFT JOIN countries USING (country)
GROUP BY 1"""


def daily_sessions_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's gap-filled series of daily session counts, used as forecast input."""
    return load_filled_user_days(spark, data_dir)


DAILY_SESSIONS_FILLED_SQL = f"""{WITH_SERIES}
SELECT user_id, date, y AS total_session_count FROM series"""


def daily_session_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's daily series of average session duration."""
    return daily.daily_session_duration(load_dated_sessions(spark, data_dir))


DAILY_SESSION_DURATION_SQL = f"""{WITH_DATED_SESSIONS}
SELECT user_id, date, count(*) AS started_sessions, avg(duration) AS avg_duration_sec
FROM sessions GROUP BY ALL"""


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each user's series chronologically into a training set and a 30-day holdout."""
    return series.holdout_split(load_filled_user_days(spark, data_dir), USER_KEYS)


HOLDOUT_SPLIT_SQL = f"""{WITH_SERIES}
SELECT user_id, date, y AS total_session_count, if(t >= n - 30, 'test', 'train') AS split
FROM series WHERE n > 30"""


def series_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of each user's series at lags 1 to 14 to check for weekly seasonality."""
    return series.autocorrelation(
        load_filled_user_days(spark, data_dir), USER_KEYS, SESSION_COUNT
    )


SERIES_AUTOCORRELATION_SQL = f"""{WITH_SERIES},
centred AS (
    SELECT user_id, t, n, y - avg(y) OVER w AS d, n * var_pop(y) OVER w AS squares
    FROM series WHERE n >= 28 WINDOW w AS (PARTITION BY user_id))
SELECT a.user_id, lag_days::INT AS lag_days, a.n::INT AS series_days,
    sum(a.d * b.d) / nullif(min(a.squares), 0) AS autocorrelation
FROM (SELECT *, unnest(range(1, 15)) AS lag_days FROM centred) a
JOIN centred b ON a.user_id = b.user_id AND a.t - lag_days = b.t
GROUP BY 1, 2, 3"""


def daily_session_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outages and spikes in each country's daily session counts that could distort a forecast."""
    daily_counts = load_filled_country_days(spark, data_dir)
    flagged = series.flag_anomalies(daily_counts, ["country"], SESSION_COUNT)
    return flagged.withColumnRenamed("expected", "expected_sessions")


DAILY_SESSION_ANOMALIES_SQL = f"""{WITH_DATED_SESSIONS},
country_days AS (
    SELECT country, date, sum(total_session_count) AS total_session_count
    FROM user_days JOIN {COUNTRY_OF_SQL} USING (user_id)
    WHERE country IS NOT NULL GROUP BY ALL),
series AS ({fill_calendar_sql("country_days", "country")})
SELECT a.country, a.date, a.y AS total_session_count, median(b.y) AS expected_sessions,
    mad(b.y::DOUBLE) AS spread, abs(a.y - expected_sessions) > 4 * greatest(spread, 1) AS is_anomaly
FROM (SELECT *, unnest(range(7, 57, 7)) AS back FROM series WHERE t >= 56) a
JOIN series b ON a.country = b.country AND a.t - back = b.t
GROUP BY a.country, a.date, a.y"""
