"""Rank sessions, songs, artists and users. Every ranking has a total order, so it is deterministic."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_distinct,
    date_add,
    desc,
    explode,
    least,
    lit,
    sequence,
    struct,
    trunc,
    when,
)

from earshot.functions.clock import DAYS_PER_WEEK, epoch_seconds, utc_date
from earshot.operators.cleaning import filter_known_users
from earshot.operators.relational import broadcast_if_small, join_lookup, top_per_group
from earshot.operators.sessions import (
    DEFAULT_GAP_SEC,
    SONG,
    session_key,
    build_session_slots,
    build_session_spans,
    span_duration,
)
from earshot.runtime import materialize

DEFAULT_SESSIONS = 50
DEFAULT_SONGS = 10

# Maximum number of user ids worth inlining in an IN filter.
_MAX_LISTED_USERS = 1000

LengthMetric = Literal["track_count", "duration"]


def length_order(by: LengthMetric, track_count: Column, duration: Column) -> Column:
    """Return the descending sort expression for the given session length metric."""
    metrics = {"track_count": track_count, "duration": duration}
    if by not in metrics:
        raise ValueError(f"Sessions are ranked by one of {list(metrics)}, not {by!r}.")
    return metrics[by].desc_nulls_last()


def song_order() -> list[Column | str]:
    """Return the chart order: play count descending, then track id and track name."""
    return [desc("play_count"), *SONG]


def song_counts(plays: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count plays per song. Songs are keyed by id and name, so each spelling is counted separately."""
    return plays.groupBy(*group_cols, *SONG).agg(count("*").alias("play_count"))


def top_songs(plays: DataFrame, limit: int = DEFAULT_SONGS) -> DataFrame:
    """Return the most played songs in chart order."""
    return song_counts(plays).orderBy(*song_order()).limit(limit)


def top_artists(sessionized: DataFrame, limit: int = DEFAULT_SONGS) -> DataFrame:
    """Return the most played artists and their distinct session counts, excluding null artist names."""
    return (
        sessionized.filter(col("artist_name").isNotNull())
        .groupBy("artist_id", "artist_name")
        .agg(
            count("*").alias("play_count"),
            count_distinct("session_key").alias("session_count"),
        )
        .orderBy(desc("play_count"), "artist_name", "artist_id")
        .limit(limit)
    )


def top_users(
    plays: DataFrame,
    limit: int = 1,
    gap_sec: int = DEFAULT_GAP_SEC,
    *,
    profiles: DataFrame | None = None,
) -> DataFrame:
    """Return the top users by ``session_count``, breaking ties by ``user_id``."""
    return (
        build_session_slots(plays, gap_sec, profiles=profiles)
        .groupBy("user_id")
        .agg(F.max("session_no").alias("session_count"))
        .orderBy(desc("session_count"), "user_id")
        .limit(limit)
    )


def longest_session_spans(
    plays: DataFrame,
    limit: int = DEFAULT_SESSIONS,
    by: LengthMetric = "track_count",
    gap_sec: int = DEFAULT_GAP_SEC,
    *,
    profiles: DataFrame | None = None,
) -> DataFrame:
    """Return the spans of the ``limit`` longest sessions, breaking ties by user id, then session number."""
    is_undated = col("first_second").isNull()
    undated_session_numbers = when(
        is_undated, sequence(lit(1), least("track_count", lit(limit)))
    )
    return (
        build_session_spans(plays, gap_sec, profiles=profiles)
        .withColumn(
            "session_no",
            explode(undated_session_numbers.otherwise(array("session_no"))),
        )
        .withColumn("track_count", when(is_undated, 1).otherwise(col("track_count")))
        .orderBy(
            length_order(by, col("track_count"), span_duration()),
            "user_id",
            "session_no",
        )
        .limit(limit)
    )


def get_longest_session_plays(
    plays: DataFrame,
    limit: int = DEFAULT_SESSIONS,
    by: LengthMetric = "track_count",
    gap_sec: int = DEFAULT_GAP_SEC,
    *,
    profiles: DataFrame | None = None,
) -> DataFrame:
    """Return every play in the ``longest_session_spans``, with its ``session_key`` added.

    Sessions are ranked eagerly from their slots. The top sessions' user ids and bounds then filter a
    second scan, which can skip other users' row groups, and the plays themselves are never shuffled.
    """
    top_sessions = longest_session_spans(plays, limit, by, gap_sec, profiles=profiles)
    plays = plays.drop("session_no", "session_key")
    if limit <= _MAX_LISTED_USERS:
        arrow_table = top_sessions.toArrow()
        top_sessions = plays.sparkSession.createDataFrame(
            arrow_table, top_sessions.schema
        )
        if not arrow_table["user_id"].null_count:
            plays = plays.filter(
                col("user_id").isin(arrow_table["user_id"].unique().to_pylist())
            )
    else:
        top_sessions = materialize(top_sessions)
    quotas = (
        top_sessions.filter(col("first_second").isNull())
        .groupBy("user_id")
        .agg(count("*").alias("_quota"))
    )
    return (
        _filter_plays_in_sessions(plays, broadcast_if_small(top_sessions, limit))
        .unionByName(
            _get_first_undated_plays(plays, broadcast_if_small(quotas, limit), limit)
        )
        .select(*plays.columns, session_key().alias("session_key"))
    )


def add_song_ranks(counts: DataFrame, selected_songs: DataFrame) -> DataFrame:
    """Add the global ``song_rank`` to ``selected_songs``, a small subset of the song ``counts``.

    Counts the songs ranked at or above each selected song to avoid sorting all songs in one task.
    """
    sort_key = struct((-col("play_count")).alias("fewer_plays"), *SONG)
    selected_keys = selected_songs.agg(collect_set(sort_key)).scalar()
    matches = counts.withColumn("marks", selected_keys).select(
        explode(F.filter("marks", lambda selected_key: sort_key <= selected_key)).alias(
            "standing"
        )
    )
    ranks = matches.groupBy("standing").agg(count("*").cast("int").alias("song_rank"))
    return selected_songs.join(ranks, sort_key == col("standing"), "left").drop(
        "standing"
    )


def _filter_plays_in_sessions(
    plays: DataFrame, sessions: DataFrame, *extra_cols: str
) -> DataFrame:
    """Keep the plays inside the given session spans, adding ``session_no`` and ``extra_cols``."""
    bounds = sessions.select(
        "user_id", "session_no", "first_second", "last_second", *extra_cols
    )
    is_in_session = epoch_seconds(plays).between(
        col("first_second"), col("last_second")
    )
    matched = join_lookup(plays, bounds, ["user_id"], condition=is_in_session)
    return matched.drop("first_second", "last_second")


def _get_first_undated_plays(
    plays: DataFrame, quotas: DataFrame, limit: int
) -> DataFrame:
    """Return each user's first ``_quota`` plays without a timestamp, numbered in ``session_no``.

    Single-play sessions are rarely among the longest, so ``quotas`` is usually empty and Spark then
    skips this scan.
    """
    undated_plays = join_lookup(
        plays.filter(epoch_seconds(plays).isNull()), quotas, ["user_id"]
    )
    order = [name for name in SONG if name in plays.columns] or ["user_id"]
    ranked_plays = top_per_group(undated_plays, ["user_id"], order, limit, "session_no")
    return ranked_plays.filter(col("session_no") <= col("_quota")).drop("_quota")


def top_songs_in_longest_sessions_by_group(
    plays: DataFrame,
    user_groups: DataFrame,
    group_col: str,
    session_limit: int = DEFAULT_SESSIONS,
    song_limit: int = DEFAULT_SONGS,
    gap_sec: int = DEFAULT_GAP_SEC,
) -> DataFrame:
    """Return the top songs in each user group's longest sessions, measured by track count.

    ``user_groups`` has one row per user with ``user_id`` and ``group_col``. The number of groups is
    unbounded, so the top sessions are materialized and Spark picks the join strategy from their size.
    """
    spans = build_session_spans(plays, gap_sec).join(user_groups, "user_id")
    order = [desc("track_count"), "user_id", "session_no"]
    top_sessions = materialize(
        top_per_group(spans, [group_col], order, session_limit, "session_rank")
    )
    counts = song_counts(
        _filter_plays_in_sessions(plays, top_sessions, group_col), [group_col]
    )
    chart = top_per_group(counts, [group_col], song_order(), song_limit, "song_rank")
    return chart.select(group_col, "song_rank", *SONG, "play_count")


def build_weekly_chart(
    plays: DataFrame, profiles: DataFrame, limit: int = DEFAULT_SONGS
) -> DataFrame:
    """Return known users' top songs per UTC week, with listener counts and the previous week's rank.

    Distinct counts are expensive, so a second scan counts listeners for charted songs only.
    """
    key_cols = ["week_start", *SONG]
    plays = plays.withColumn(
        "week_start", trunc(utc_date(epoch_seconds(plays)), "week")
    )
    counts = materialize(
        song_counts(filter_known_users(plays, profiles), ["week_start"])
    )
    chart = materialize(
        top_per_group(counts, ["week_start"], song_order(), limit, "song_rank")
    )
    listener_counts = (
        filter_known_users(join_lookup(plays, chart, key_cols, "left_semi"), profiles)
        .groupBy(*key_cols)
        .agg(count_distinct("user_id").alias("listener_count"))
    )
    return (
        chart.join(listener_counts, key_cols)
        .join(_get_previous_week_ranks(counts, chart), key_cols, "left")
        .select(
            "week_start",
            "song_rank",
            *SONG,
            "play_count",
            "listener_count",
            "previous_rank",
        )
    )


def _get_previous_week_ranks(counts: DataFrame, chart: DataFrame) -> DataFrame:
    """Return each charted song's rank among all songs played in the previous week.

    Counts the songs ranked at or above each charted song to avoid sorting a whole week in one task.
    """
    previous_week = counts.select(
        date_add("week_start", DAYS_PER_WEEK).alias("week_start"),
        *SONG,
        struct((-col("play_count")).alias("fewer_plays"), *SONG).alias("standing"),
    )
    charted_songs = materialize(
        previous_week.join(chart, ["week_start", *SONG], "left_semi")
    )
    all_sort_keys = previous_week.select("week_start", col("standing").alias("rival"))
    ranks_at_or_above = col("rival") <= col("standing")
    return (
        join_lookup(
            all_sort_keys, charted_songs, ["week_start"], condition=ranks_at_or_above
        )
        .groupBy("week_start", *SONG)
        .agg(count("*").cast("int").alias("previous_rank"))
    )
