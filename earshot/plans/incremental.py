"""Queries that build a stored table, update it incrementally in batches, and report the changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from earshot.forecasting.arima import with_models
from earshot.forecasting.listeners import USER_KEYS, forecast_sessions, pack_user_series
from earshot.functions.clock import SECONDS_PER_DAY, arrived_within
from earshot.incremental.daily import DailySessionStore, diff_session_counts
from earshot.incremental.forecasts import ForecastStore
from earshot.incremental.play_log import PlayLog
from earshot.incremental.profiles import (
    CleanPlayLog,
    ProfileStore,
    get_users_after_changes,
)
from earshot.incremental.sessions import SessionStore, diff_sessions
from earshot.operators.cleaning import filter_dated_plays, filter_known_users
from earshot.operators.daily import user_daily_sessions, with_date
from earshot.operators.profile_history import profile_versions, sessions_by_version
from earshot.plans.forecasts import MODEL_TABLE
from earshot.plans.inputs import (
    IS_CLEAN_SQL,
    load_dated_log,
    load_slot_boundaries,
    session_tables_sql,
)
from earshot.runtime import list_paths, get_work_folder
from earshot.sources.deliveries import split_by_arrival, split_by_range
from earshot.sources.parquet import publish_parquet
from earshot.sources.tables import read_table

# Forecasts ignore feed rows with a longer arrival delay, since a bad timestamp would extend a series' date range.
MAX_FORECAST_DELAY_SEC = 30 * SECONDS_PER_DAY


def _load_clean_deliveries(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Return the clean, timestamped plays in each batch of the feed."""
    feed, profiles = (
        read_table(spark, data_dir, name) for name in ("play_feed", "profiles")
    )
    return [
        filter_known_users(filter_dated_plays(batch), profiles)
        for batch in split_by_arrival(feed)
    ]


def merge_feed_into_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge overlapping and late-arriving batches into the stored log, and count plays added per date."""
    play_log = PlayLog(spark, get_work_folder(spark, "play-log", output))
    play_log.build(read_table(spark, data_dir, "plays"))
    batches = split_by_arrival(read_table(spark, data_dir, "play_feed"))
    merged = play_log.plays(before=1).withColumn("is_added", lit(False))
    for version, batch in enumerate(play_log.stage(batches), start=1):
        merged = merged.union(
            play_log.merge(version, batch).withColumn("is_added", lit(True))
        )
    agg_exprs = [
        count("*").alias("play_count"),
        count_if("is_added").alias("added_count"),
    ]
    return with_date(merged).groupBy("date").agg(*agg_exprs)


MERGE_FEED_INTO_LOG_SQL = """
SELECT (ts AT TIME ZONE 'UTC')::DATE AS date, count(*) AS play_count,
    count(*) FILTER (is_added) AS added_count
FROM (
    SELECT DISTINCT *, false AS is_added FROM plays
    UNION ALL
    SELECT *, true FROM (SELECT * EXCLUDE (feed_id, received_at) FROM play_feed EXCEPT FROM plays))
GROUP BY ALL"""


def _distinct_plays_sql(table: str) -> str:
    return f"""SELECT DISTINCT user_id, ts, track_id, track_name FROM {table}
        WHERE {IS_CLEAN_SQL} AND ts IS NOT NULL"""


_OLD_PLAYS_SQL = _distinct_plays_sql("plays")
_WITH_OLD_AND_NEW = f"""WITH {session_tables_sql(_OLD_PLAYS_SQL, "old_")},
{session_tables_sql(f"{_OLD_PLAYS_SQL} UNION {_distinct_plays_sql('play_feed')}", "new_")}"""


def upsert_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert stored sessions from new and late-arriving plays, and return the net changes."""
    store = SessionStore(spark, get_work_folder(spark, "session-store", output))
    store.build(filter_known_users(*load_dated_log(spark, data_dir), bulk=True))
    for version, batch in enumerate(
        store.log.stage(_load_clean_deliveries(spark, data_dir)), start=1
    ):
        store.apply(version, batch)
    return diff_sessions(*store.table.changed_since(0))


UPSERT_SESSIONS_SQL = f"""{_WITH_OLD_AND_NEW}
SELECT user_id, to_timestamp(first_second) AS session_start,
    CASE WHEN o.track_count IS NULL THEN 'insert'
         WHEN n.track_count IS NULL THEN 'delete' ELSE 'update' END AS action,
    to_timestamp(coalesce(n.last_second, o.last_second)) AS session_end,
    coalesce(n.track_count, o.track_count) AS track_count
FROM old_sessions o FULL JOIN new_sessions n USING (user_id, first_second)
WHERE o.last_second IS DISTINCT FROM n.last_second OR o.track_count <> n.track_count"""


def refresh_daily_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update stored daily session counts from new and late-arriving plays, and return the changed counts."""
    store = DailySessionStore(
        spark, get_work_folder(spark, "daily-session-store", output)
    )
    store.build(load_slot_boundaries(spark, data_dir))
    for version, batch in enumerate(_load_clean_deliveries(spark, data_dir), start=1):
        store.apply(version, batch)
    return diff_session_counts(*store.table.changed_since(0))


REFRESH_DAILY_SESSIONS_SQL = f"""{_WITH_OLD_AND_NEW}
SELECT user_id, date, coalesce(o.total_session_count, 0) AS old_count,
    n.total_session_count AS new_count
FROM new_user_days n LEFT JOIN old_user_days o USING (user_id, date) WHERE old_count <> new_count"""


def _load_on_time_feed(
    spark: SparkSession, data_dir: str, max_delay_sec: int = MAX_FORECAST_DELAY_SEC
) -> DataFrame:
    return filter_dated_plays(read_table(spark, data_dir, "play_feed")).filter(
        arrived_within(max_delay_sec)
    )


def refresh_forecasts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store forecasts for all users, then refit and replace them only for users affected by the feed."""
    profiles = read_table(spark, data_dir, "profiles")
    store = ForecastStore(spark, get_work_folder(spark, "forecast-store", output))
    store.build(load_slot_boundaries(spark, data_dir))
    store.apply(1, filter_known_users(_load_on_time_feed(spark, data_dir), profiles))
    return store.report(1)


def forecast_from_stored_models(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_delay_sec: int = MAX_FORECAST_DELAY_SEC,
) -> DataFrame:
    """Forecast from the log and the feed using stored models, fitting only for users without one.

    Models written by ``seasonal_model_fit`` under ``output`` are read but never modified. A feed
    row is included only if it arrived 0 to ``max_delay_sec`` seconds after its event time, since a
    single bad timestamp could otherwise extend a series by decades.
    """
    plays, profiles = load_dated_log(spark, data_dir)
    all_plays = plays.unionByName(
        _load_on_time_feed(spark, data_dir, max_delay_sec).select(plays.columns)
    )
    series = pack_user_series(user_daily_sessions(all_plays, profiles=profiles))
    model_dir = get_work_folder(spark, MODEL_TABLE, output)
    if list_paths(spark, model_dir, "*.parquet"):
        series = with_models(series, spark.read.parquet(model_dir), USER_KEYS)
    return forecast_sessions(series)


def apply_profile_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge out-of-order upserts and deletes into the profile store, and return the current profiles."""
    store = ProfileStore(spark, get_work_folder(spark, "profile-store", output))
    store.build(read_table(spark, data_dir, "profiles"))
    batches = split_by_range(
        read_table(spark, data_dir, "profile_changes"), col("change_id")
    )
    for version, batch in enumerate(batches, start=1):
        store.apply(version, batch)
    return store.profiles()


_WITH_LAST_CHANGES = """
WITH last_changes AS (
    FROM profile_changes WHERE user_id IS NOT NULL AND change_kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, change_id DESC) = 1)"""
APPLY_PROFILE_CHANGES_SQL = f"""{_WITH_LAST_CHANGES}
SELECT user_id, gender, age, country, signup, changed_at FROM last_changes WHERE change_kind = 'upsert'
UNION
SELECT *, NULL FROM profiles ANTI JOIN last_changes USING (user_id) WHERE user_id IS NOT NULL"""


def reclean_after_profile_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add or remove users' plays in the stored clean log when their profiles are created or deleted."""
    plays = read_table(spark, data_dir, "plays")
    profiles = read_table(spark, data_dir, "profiles")
    clean_log = CleanPlayLog(spark, get_work_folder(spark, "clean-log", output))
    clean_log.build(plays, profiles)
    changes = read_table(spark, data_dir, "profile_changes")
    return clean_log.reclean(1, plays, get_users_after_changes(profiles, changes))


RECLEAN_AFTER_PROFILE_CHANGES_SQL = f"""{_WITH_LAST_CHANGES}
SELECT user_id, if(change_kind = 'upsert', 'admitted', 'removed') AS action,
    count(track_id || track_name) AS play_count
FROM last_changes LEFT JOIN plays USING (user_id)
WHERE (change_kind = 'upsert') <> (user_id IN (SELECT user_id FROM profiles WHERE user_id IS NOT NULL))
GROUP BY ALL"""


def profile_history_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store SCD Type 2 profile history, and attribute each session to the version valid at its start."""
    plays, feed, profiles, changes = (
        read_table(spark, data_dir, name)
        for name in ("plays", "play_feed", "profiles", "profile_changes")
    )
    history = publish_parquet(
        profile_versions(profiles, changes),
        get_work_folder(spark, "profile-history", output),
    )
    all_plays = (
        filter_dated_plays(plays.union(feed.select(plays.columns)))
        .drop("artist_id", "artist_name")
        .distinct()
    )
    country_history = history.select("user_id", "country", "valid_from", "valid_to")
    return sessions_by_version(all_plays, country_history).drop("valid_to")


PROFILE_HISTORY_SESSIONS_SQL = f"""
WITH states AS (
    SELECT user_id, changed_at AS valid_from, changed_at AS since, change_kind, country
    FROM profile_changes WHERE change_kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY user_id, changed_at ORDER BY change_id DESC) = 1
    UNION ALL
    SELECT user_id, NULL, '-infinity'::TIMESTAMPTZ, 'upsert', min(country) FROM profiles GROUP BY user_id),
versioned AS (
    FROM (SELECT user_id, ts, track_id, track_name FROM plays
          UNION SELECT user_id, ts, track_id, track_name FROM play_feed) p
    ASOF JOIN (SELECT * RENAME (user_id AS holder) FROM states) ON user_id = holder AND ts >= since
    WHERE change_kind = 'upsert' AND ts IS NOT NULL AND track_id IS NOT NULL AND track_name IS NOT NULL),
{session_tables_sql("FROM versioned")}
SELECT user_id, to_timestamp(min(second)) AS session_start, to_timestamp(max(second)) AS session_end,
    count(*) AS track_count, first(country ORDER BY ts) AS country, first(valid_from ORDER BY ts) AS valid_from
FROM labelled GROUP BY user_id, session_no"""
