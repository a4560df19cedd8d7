"""Count sessions per day. A session counts on every date on which it has a play."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    desc,
    inline,
    sort_array,
    struct,
    when,
)

from earshot.functions.clock import epoch_seconds, utc_date
from earshot.operators.sessions import (
    DEFAULT_GAP_SEC,
    build_session_slots,
    span_duration,
)

SESSION_COUNT = "total_session_count"


def with_date(plays: DataFrame) -> DataFrame:
    """Add ``date``, the UTC date of ``ts``, unless the column already exists."""
    if "date" in plays.columns:
        return plays
    return plays.withColumn("date", utc_date(epoch_seconds(plays)))


def _aggregate_user_days(
    plays: DataFrame, gap_sec: int, profiles: DataFrame | None
) -> DataFrame:
    """Return each user's active dates with their session count and highest session number."""
    slots = build_session_slots(
        with_date(plays), gap_sec, profiles=profiles, split_by=["date"]
    )
    session_count = when(col("slot").isNull(), col("track_count")).otherwise(1)
    return (
        slots.select("user_id", "date", "session_no", session_count.alias("sessions"))
        .distinct()
        .groupBy("user_id", "date")
        .agg(
            F.sum("sessions").alias(SESSION_COUNT),
            F.max("session_no").alias("last_session_no"),
        )
    )


def user_daily_sessions(
    plays: DataFrame,
    gap_sec: int = DEFAULT_GAP_SEC,
    *,
    profiles: DataFrame | None = None,
) -> DataFrame:
    """Count each user's sessions per active date; plays without a timestamp count under a null date.

    If ``plays`` has a ``date`` column, such as a local date, it is used instead of the UTC date.
    It does not affect session boundaries.
    """
    return _aggregate_user_days(plays, gap_sec, profiles).drop("last_session_no")


def daily_sessions_of(
    plays: DataFrame,
    user_id: object,
    gap_sec: int = DEFAULT_GAP_SEC,
    *,
    profiles: DataFrame | None = None,
) -> DataFrame:
    """Return one user's ``user_daily_sessions`` in date order, or no rows for an unknown user."""
    user_plays = plays.filter(col("user_id") == user_id)
    return (
        user_daily_sessions(user_plays, gap_sec, profiles=profiles)
        .drop("user_id")
        .orderBy("date")
    )


def total_daily_sessions(user_days: DataFrame, *group_cols: str) -> DataFrame:
    """Sum users' daily counts per group and date. This is exact because each session has one user."""
    return user_days.groupBy(*group_cols, "date").agg(
        F.sum(SESSION_COUNT).alias(SESSION_COUNT)
    )


def top_user_daily_sessions(
    plays: DataFrame,
    limit: int = 1,
    gap_sec: int = DEFAULT_GAP_SEC,
    *,
    profiles: DataFrame | None = None,
) -> DataFrame:
    """Return daily counts for the top ``limit`` users by session count, breaking ties by ``user_id``.

    Each user's daily counts are collected into an array before ranking, one element per date, so
    ranking users and counting their daily sessions take a single pass over the plays.
    """
    return (
        _aggregate_user_days(plays, gap_sec, profiles)
        .groupBy("user_id")
        .agg(
            F.max("last_session_no").alias("session_count"),
            collect_list(struct("date", SESSION_COUNT)).alias("days"),
        )
        .orderBy(desc("session_count"), "user_id")
        .limit(limit)
        .select("user_id", inline(sort_array("days")))
    )


def daily_session_duration(sessions: DataFrame) -> DataFrame:
    """Average the duration of session spans per user and UTC start date."""
    return sessions.groupBy("user_id", utc_date("first_second").alias("date")).agg(
        count("*").alias("started_sessions"),
        avg(span_duration()).alias("avg_duration_sec"),
    )
