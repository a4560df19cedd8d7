"""Shared query inputs, as DataFrame loaders and common table expressions (CTEs)."""

from pyspark.sql import DataFrame, SparkSession

from earshot.forecasting.listeners import USER_KEYS, pack_user_series
from earshot.operators.cleaning import filter_complete_plays, filter_dated_plays
from earshot.operators.daily import (
    SESSION_COUNT,
    total_daily_sessions,
    user_daily_sessions,
)
from earshot.operators.profiles import user_countries
from earshot.operators.series import fill_calendar
from earshot.operators.sessions import build_session_spans, get_slot_boundaries
from earshot.sources.tables import read_table


def load_complete_log(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return ``(plays, profiles)``, keeping plays with a non-null user and song."""
    plays = filter_complete_plays(read_table(spark, data_dir, "plays"))
    return plays, read_table(spark, data_dir, "profiles")


def load_dated_log(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return ``(plays, profiles)``, keeping plays with a non-null user, song and timestamp."""
    plays = filter_dated_plays(read_table(spark, data_dir, "plays"))
    return plays, read_table(spark, data_dir, "profiles")


def load_dated_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session spans built from known users' timestamped plays."""
    plays, profiles = load_dated_log(spark, data_dir)
    return build_session_spans(plays, profiles=profiles)


def load_slot_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the plays needed for known users' daily session counts, without shuffling the full log."""
    plays, profiles = load_dated_log(spark, data_dir)
    return get_slot_boundaries(plays, profiles=profiles)


def user_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session counts per known user and active date."""
    plays, profiles = load_dated_log(spark, data_dir)
    return user_daily_sessions(plays, profiles=profiles)


def load_filled_user_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``user_days`` with gaps zero-filled between each user's first and last active date."""
    return fill_calendar(user_days(spark, data_dir), USER_KEYS, SESSION_COUNT)


def load_packed_user_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same counts as ``load_filled_user_days``, packed into one array per user."""
    return pack_user_series(user_days(spark, data_dir))


def load_filled_country_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-filled daily session counts per country, excluding users without a country."""
    plays, profiles = load_dated_log(spark, data_dir)
    user_days_with_country = user_daily_sessions(plays).join(
        user_countries(profiles), "user_id"
    )
    return fill_calendar(
        total_daily_sessions(user_days_with_country, "country"),
        ["country"],
        SESSION_COUNT,
    )


def session_tables_sql(source_sql: str, prefix: str = "", gap_sec: int = 1200) -> str:
    """Return SQL that sessionizes ``source_sql``, splitting on inactivity gaps longer than ``gap_sec``.

    Defines the CTEs ``labelled`` (one row per play), ``sessions`` and ``user_days``, each named with ``prefix``.
    """
    return f"""
{prefix}labelled AS (
    SELECT *, DATE '1970-01-01' + floor(second / 86400)::INT AS date,
        sum(coalesce(gap > {gap_sec}, true)::INT)
            OVER (PARTITION BY user_id ORDER BY place)::BIGINT AS session_no
    FROM (
        SELECT *, row_number() OVER w AS place, second - lag(second) OVER w AS gap
        FROM (SELECT *, epoch(date_trunc('second', ts))::BIGINT AS second FROM ({source_sql}))
        WINDOW w AS (PARTITION BY user_id ORDER BY second NULLS FIRST, track_id, track_name))),
{prefix}sessions AS (
    SELECT user_id, session_no, min(second) AS first_second, max(second) AS last_second,
        max(second) - min(second) AS duration, min(date) AS date, count(*) AS track_count
    FROM {prefix}labelled GROUP BY ALL),
{prefix}user_days AS (
    SELECT user_id, date, count(DISTINCT session_no) AS total_session_count
    FROM {prefix}labelled GROUP BY ALL)"""


def fill_calendar_sql(daily_table: str, key: str) -> str:
    """Return SQL that zero-fills ``daily_table``, with value ``y``, 0-based day index ``t`` and series length ``n``."""
    return f"""
    SELECT {key}, calendar.date, t, n, coalesce(total_session_count, 0)::BIGINT AS y
    FROM (
        SELECT *, first_date + t::INT AS date
        FROM (SELECT {key}, min(date) AS first_date, max(date) - min(date) + 1 AS n,
                  unnest(range(max(date) - min(date) + 1)) AS t
              FROM {daily_table} GROUP BY {key})) calendar
    LEFT JOIN {daily_table} USING ({key}, date)"""


IS_CLEAN_SQL = "track_id IS NOT NULL AND track_name IS NOT NULL AND user_id IN (SELECT user_id FROM profiles)"
COUNTRY_OF_SQL = (
    "(SELECT user_id, min(country) AS country FROM profiles GROUP BY user_id)"
)
WITH_SESSIONS = "WITH RECURSIVE" + session_tables_sql(
    f"FROM plays WHERE {IS_CLEAN_SQL}"
)
WITH_DATED_SESSIONS = "WITH RECURSIVE" + session_tables_sql(
    f"FROM plays WHERE {IS_CLEAN_SQL} AND ts IS NOT NULL"
)
WITH_SERIES = (
    f"{WITH_DATED_SESSIONS},\nseries AS ({fill_calendar_sql('user_days', 'user_id')})"
)
