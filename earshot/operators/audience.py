"""Audience and listening activity reports, built from session spans (see ``sessions.build_session_spans``)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    floor,
    get,
    greatest,
    grouping_id,
    lead,
    least,
    lit,
    min_by,
    month,
    sequence,
    stack,
    struct,
    timestamp_seconds,
    weekday,
    when,
    year,
    zeroifnull,
)

from earshot.functions.clock import (
    SECONDS_PER_DAY,
    DAYS_PER_WEEK,
    epoch_day,
    utc_date,
    utc_hour,
    utc_month,
)
from earshot.operators.daily import with_date
from earshot.operators.profiles import known_users
from earshot.operators.sessions import run_start_flag, span_duration
from earshot.runtime import materialize

_DAY_HOURS = 24


def summarize_users(sessions: DataFrame) -> DataFrame:
    """Summarize each user's sessions, active dates and longest streak of active dates.

    Every date from a session's first play to its last counts as active, which is exact as long as
    the sessions were built with an inactivity gap of at most a day.
    """
    first_day = epoch_day("first_second")
    last_day = epoch_day("last_second")
    user_window = Window.partitionBy("user_id").orderBy("first_second")
    streak_no = F.sum(run_start_flag(["user_id"], first_day, last_day, 1)).over(
        user_window
    )
    streaks = (
        sessions.withColumn("streak_no", streak_no)
        .groupBy("user_id", "streak_no")
        .agg(
            count("*").alias("sessions"),
            F.sum("track_count").alias("plays"),
            F.max("track_count").alias("most_plays"),
            F.sum(span_duration()).alias("seconds"),
            utc_date(F.min("first_second")).alias("first_date"),
            utc_date(F.max("last_second")).alias("last_date"),
        )
    )
    streak_days = datediff("last_date", "first_date").cast("long") + 1
    return streaks.groupBy("user_id").agg(
        F.sum("sessions").alias("session_count"),
        F.sum("plays").alias("play_count"),
        F.max("most_plays").alias("max_track_count"),
        (F.sum("seconds") / F.sum("sessions")).alias("avg_duration_sec"),
        F.sum(streak_days).alias("active_days"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.max(streak_days).alias("longest_streak_days"),
    )


def weekday_hour_profile(sessions: DataFrame) -> DataFrame:
    """Count session starts in each of the 168 UTC hours of the week; Monday is weekday 1."""
    hour_of_week = weekday(utc_date("first_second")) * _DAY_HOURS + utc_hour(
        "first_second"
    )
    hourly_stats = (
        sessions.groupBy("user_id", hour_of_week.alias("id"))
        .agg(count("*").alias("sessions"), F.sum("track_count").alias("plays"))
        .groupBy("id")
        .agg(
            F.sum("sessions").alias("session_count"),
            count("*").alias("user_count"),
            (F.sum("plays") / F.sum("sessions")).alias("avg_track_count"),
        )
    )
    all_hours = sessions.sparkSession.range(
        0, DAYS_PER_WEEK * _DAY_HOURS, numPartitions=1
    )
    return all_hours.join(broadcast(hourly_stats), "id", "left").select(
        (floor(col("id") / _DAY_HOURS) + 1).cast("int").alias("weekday"),
        (col("id") % _DAY_HOURS).cast("int").alias("hour"),
        zeroifnull("session_count").alias("session_count"),
        zeroifnull("user_count").alias("user_count"),
        "avg_track_count",
    )


def cohort_retention(sessions: DataFrame) -> DataFrame:
    """Compute monthly retention from session starts, with cohorts defined by each user's first month."""

    def to_month_index(name: str) -> Column:
        return year(name) * 12 + month(name)

    months_since = (to_month_index("month") - to_month_index("cohort_month")).alias(
        "months_since"
    )
    activity = (
        sessions.groupBy("user_id", utc_month("first_second").alias("month"))
        .count()
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
        .groupBy("cohort_month", months_since)
        .agg(count("*").alias("active_users"), F.sum("count").alias("session_count"))
    )
    cohort_users = F.max("active_users").over(Window.partitionBy("cohort_month"))
    return activity.select(
        "cohort_month",
        "months_since",
        cohort_users.alias("cohort_users"),
        "active_users",
        "session_count",
        (col("active_users") / cohort_users).alias("retention"),
    )


def peak_concurrency(sessions: DataFrame) -> DataFrame:
    """Find each UTC date's peak number of concurrent sessions and the first second it is reached.

    Sessions are split at midnight and converted to +1 and -1 deltas, which are summed per second. The
    running sum for a date thus covers at most 86,401 rows.
    """
    days = sequence(epoch_day("first_second"), epoch_day("last_second"))
    day_start = col("day") * SECONDS_PER_DAY
    start_second = greatest("first_second", day_start)
    end_second = least(col("last_second") + 1, day_start + SECONDS_PER_DAY)
    deltas = stack(lit(2), start_second, lit(1), end_second, lit(-1)).alias(
        "second", "step"
    )
    return (
        sessions.withColumn("day", explode(days))
        .select("day", deltas)
        .groupBy("day", "second")
        .agg(F.sum("step").alias("step"))
        .withColumn(
            "open", F.sum("step").over(Window.partitionBy("day").orderBy("second"))
        )
        .groupBy("day")
        .agg(
            F.max("open").alias("peak_sessions"),
            min_by("second", struct(-col("open"), "second")).alias("second"),
        )
        .select(
            utc_date(day_start).alias("date"),
            "peak_sessions",
            timestamp_seconds("second").alias("peak_at"),
        )
    )


def demographic_breakdown(sessions: DataFrame, attributes: DataFrame) -> DataFrame:
    """Aggregate sessions by ``gender`` and ``country``, by each alone, and overall.

    ``attributes`` has one row per user. The median duration is exact. It is computed from a histogram
    with one row per distinct duration, so no task has to hold all of a group's sessions.
    """
    count_cols = ["users", "sessions", "plays"]
    level = get(lit(["both", "gender", "country", "all"]), grouping_id().cast("int"))
    histogram = (
        sessions.join(attributes, "user_id")
        .groupBy("gender", "country", span_duration().alias("duration"))
        .agg(
            count_if(col("session_no") == 1).alias("users"),
            count("*").alias("sessions"),
            F.sum("track_count").alias("plays"),
        )
        .groupingSets(
            [
                ["duration", *dimensions]
                for dimensions in (["gender", "country"], ["gender"], ["country"], [])
            ],
            "duration",
            "gender",
            "country",
        )
        .agg(level.alias("level"), *[F.sum(name).alias(name) for name in count_cols])
    )
    group_cols = ["level", "gender", "country"]
    duration_window = Window.partitionBy(*group_cols).orderBy("duration")
    full_window = duration_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = F.sum("sessions").over(duration_window)
    total = F.sum("sessions").over(full_window)
    is_median_bin = (2 * cumulative >= total) & (
        2 * (cumulative - col("sessions")) <= total
    )
    return (
        histogram.withColumn("middle", when(is_median_bin, col("duration")))
        .groupBy(*group_cols)
        .agg(
            F.sum("users").alias("user_count"),
            F.sum("sessions").alias("session_count"),
            F.sum("plays").alias("play_count"),
            avg("middle").alias("median_duration_sec"),
        )
    )


def active_days(plays: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return one row per known user and date with a play, with that day's ``play_count``."""
    user_days = (
        with_date(plays).groupBy("user_id", "date").agg(count("*").alias("play_count"))
    )
    return user_days.join(known_users(profiles), "user_id", "left_semi")


def rolling_active_users(
    user_days: DataFrame, windows: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Return the exact count of distinct users active in the trailing ``n`` days, as ``users_<n>d``.

    On any date a user is counted only via their latest active day, which is valid until their next
    one. Active days are pre-aggregated by validity length. That leaves at most ``max(windows)`` rows
    per date, so later steps scale with the number of dates rather than the number of users.
    """

    def count_active_users(days: int) -> Column:
        is_active = col("age") < least("stands", lit(days))
        return F.sum(when(is_active, col("count")).otherwise(0)).alias(f"users_{days}d")

    next_date = lead("date").over(Window.partitionBy("user_id").orderBy("date"))
    validity_days = least(datediff(next_date, "date"), lit(max(windows))).alias(
        "stands"
    )
    user_counts = materialize(
        user_days.select("date", validity_days).groupBy("date", "stands").count()
    )
    date_bounds = user_counts.agg(
        F.min("date").alias("first"), F.max("date").alias("last")
    )
    offsets = explode(sequence(lit(0), datediff("last", "first"))).alias("offset")
    date_spine = date_bounds.select("first", offsets).select(
        date_add("first", "offset").alias("date")
    )
    active_counts = (
        user_counts.withColumn("age", explode(sequence(lit(0), col("stands") - 1)))
        .groupBy(date_add("date", "age").alias("date"))
        .agg(*map(count_active_users, windows))
    )
    return date_spine.join(active_counts, "date", "left").fillna(0)
