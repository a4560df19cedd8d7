"""Sessionize plays without sorting all of a user's plays in a single task.

A session is a run of one user's plays in which each starts at most ``gap_sec`` after the previous
one, with timestamps truncated to seconds. An undated play (null timestamp) is its own session.

Time is bucketed into *slots* of ``gap_sec + 1`` seconds. Two plays in one slot cannot be more than
``gap_sec`` apart, so a slot never contains two sessions, and only its first second, last second and
play count are needed. Spark partially aggregates these before the shuffle. The per-user window then
runs over at most 72 slots per day at the default gap, even for heavily skewed users such as shared
accounts.

A *span* is any row with ``first_second``, ``last_second`` and ``track_count`` whose plays belong
to one session: a slot, a partial session, or a complete session.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    least,
    lit,
    sequence,
    size,
    spark_partition_id,
    struct,
    timestamp_seconds,
    when,
    xxhash64,
)

from earshot.functions.clock import epoch_seconds
from earshot.operators.profiles import known_users
from earshot.operators.relational import require_columns
from earshot.runtime import materialize

DEFAULT_GAP_SEC = 1200
SONG = ("track_id", "track_name")

_COPIES_PER_CHUNK = 10_000


def slot_index(second: Column, gap_sec: int) -> Column:
    """Return the index of the slot that contains an epoch second."""
    if gap_sec < 0:
        raise ValueError(f"The session gap cannot be negative, got {gap_sec}.")
    return floor(second / (gap_sec + 1))


def session_key(user: str = "user_id") -> Column:
    """Return the session key, formatted as ``<user>_<session_no>``."""
    return concat(col(user).cast("string"), lit("_"), col("session_no").cast("string"))


def span_duration() -> Column:
    """Return the seconds from a span's first play to its last."""
    return col("last_second") - col("first_second")


def span_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge a session's spans into a single span."""
    return [
        F.min("first_second").alias("first_second"),
        F.max("last_second").alias("last_second"),
        F.sum("track_count").alias("track_count"),
    ]


def span_timestamps() -> list[Column]:
    """Return a span's bounds as the timestamps ``session_start`` and ``session_end``."""
    return [
        timestamp_seconds("first_second").alias("session_start"),
        timestamp_seconds("last_second").alias("session_end"),
    ]


def aggregate_activity_slots(
    plays: DataFrame,
    gap_sec: int = DEFAULT_GAP_SEC,
    keys: Sequence[str] = ("user_id",),
    *,
    time: str = "ts",
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate plays into one span per key and ``slot``. Undated plays share a null slot."""
    require_columns(plays, *keys, time)
    second = col("_second")
    return (
        plays.withColumn("_second", epoch_seconds(plays, time))
        .groupBy(*keys, slot_index(second, gap_sec).alias("slot"))
        .agg(
            F.min(second).alias("first_second"),
            F.max(second).alias("last_second"),
            count("*").alias("track_count"),
            *aggregates,
        )
    )


def run_start_flag(
    keys: Sequence[str], start: Column, end: Column, gap: int | Column
) -> Column:
    """Return 1 if a span's ``start`` is more than ``gap`` after every preceding ``end``, else 0."""
    span_window = Window.partitionBy(*keys).orderBy("first_second")
    max_previous_end = F.max(end).over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return when(start - max_previous_end <= gap, 0).otherwise(1)


def number_spans(
    spans: DataFrame,
    gap_sec: int | Column = DEFAULT_GAP_SEC,
    keys: Sequence[str] = ("user_id",),
) -> DataFrame:
    """Add ``session_no`` to spans, which may overlap.

    An undated span represents one session per play. It sorts first and is assigned the highest of
    those session numbers.
    """
    start = col("first_second")
    end = col("last_second")
    session_increment = when(start.isNull(), col("track_count")).otherwise(
        run_start_flag(keys, start, end, gap_sec)
    )
    running_window = Window.partitionBy(*keys).orderBy("first_second")
    return spans.withColumn("session_no", F.sum(session_increment).over(running_window))


def merge_spans(
    spans: DataFrame,
    gap_sec: int | Column = DEFAULT_GAP_SEC,
    keys: Sequence[str] = ("user_id",),
) -> DataFrame:
    """Merge each key's spans into complete sessions, numbered by ``session_no``."""
    return (
        number_spans(spans, gap_sec, keys)
        .groupBy(*keys, "session_no")
        .agg(*span_aggregates())
    )


def compute_session_upserts(
    new_spans: DataFrame, stored: DataFrame, gap_sec: int = DEFAULT_GAP_SEC
) -> DataFrame:
    """Merge ``new_spans`` into the adjacent ``stored`` sessions and return the new or changed sessions.

    Each session yields one upsert row keyed by its ``first_second``, plus a tombstone row
    (``is_absorbed``) for every other stored ``first_second`` that it supersedes.
    """
    spans = new_spans.unionByName(
        stored.withColumn("old_start", col("first_second")), allowMissingColumns=True
    )
    start = explode(array_union(array("first_second"), "old_starts"))
    return (
        number_spans(spans, gap_sec)
        .groupBy("user_id", "session_no")
        .agg(
            *span_aggregates(),
            count("*").alias("spans"),
            collect_list("old_start").alias("old_starts"),
        )
        .filter(col("spans") > size("old_starts"))
        .withColumn("start", start)
        .select(
            *(
                "user_id",
                col("start").alias("first_second"),
                "last_second",
                "track_count",
            ),
            (col("start") != col("first_second")).alias("is_absorbed"),
        )
    )


def get_slot_boundaries(
    plays: DataFrame,
    gap_sec: int = DEFAULT_GAP_SEC,
    *,
    profiles: DataFrame | None = None,
) -> DataFrame:
    """Return the first and last timestamp in each slot of dated plays, as ``user_id`` and ``ts``.

    These rows yield the same sessions as the full input and, for gaps under a day, cover the same dates
    in any time zone. If ``profiles`` is given, only known users are kept.
    """
    slots = _filter_known_users(
        aggregate_activity_slots(plays, gap_sec), profiles, "user_id"
    )
    boundaries = array_distinct(array(*span_timestamps()))
    return slots.select("user_id", explode(boundaries).alias("ts"))


def build_session_slots(
    plays: DataFrame,
    gap_sec: int = DEFAULT_GAP_SEC,
    *,
    profiles: DataFrame | None = None,
    user: str = "user_id",
    time: str = "ts",
    split_by: Sequence[str] = (),
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Return each user's slots with their session number.

    If ``profiles`` is given, only known users are kept. The filter runs on the slots and reuses the
    shuffle needed for session numbering, which avoids shuffling the raw plays by user.
    ``split_by`` lists extra grouping columns, such as a date, that split a slot into separate rows.
    """
    slots = aggregate_activity_slots(
        plays, gap_sec, [user, *split_by], time=time, aggregates=aggregates
    )
    return number_spans(_filter_known_users(slots, profiles, user), gap_sec, [user])


def _filter_known_users(
    summaries: DataFrame, profiles: DataFrame | None, user: str
) -> DataFrame:
    if profiles is None:
        return summaries
    return summaries.join(known_users(profiles).toDF(user), user, "left_semi")


def build_session_spans(
    plays: DataFrame,
    gap_sec: int = DEFAULT_GAP_SEC,
    *,
    profiles: DataFrame | None = None,
) -> DataFrame:
    """Return one span per ``user_id`` and ``session_no``.

    A user's undated plays, if any, are grouped into one span with null bounds.
    """
    slots = build_session_slots(plays, gap_sec, profiles=profiles)
    return slots.groupBy("user_id", "session_no").agg(*span_aggregates())


def sessionize(
    plays: DataFrame,
    gap_sec: int = DEFAULT_GAP_SEC,
    *,
    profiles: DataFrame | None = None,
    user: str = "user_id",
    time: str = "ts",
) -> DataFrame:
    """Add ``session_no`` and ``session_key`` to every row, preserving its other columns.

    A user's sessions are numbered from 1: undated plays first (ordered by song if the input has
    song columns), then the rest by time. If ``profiles`` is given, only known users' rows are returned.
    Otherwise all rows are returned, and those with a null user get null session columns.

    Raises:
        ValueError: if the ``user`` or ``time`` column is missing.
    """
    require_columns(plays, user, time)
    plays = plays.drop("session_no", "session_key")
    second = epoch_seconds(plays, time)
    session_lookup = build_session_slots(
        plays, gap_sec, profiles=profiles, user=user, time=time
    ).select(user, col("slot").alias("_slot"), "session_no")
    is_undated = second.isNull() & col(user).isNotNull()
    plays_with_slot = plays.filter(~is_undated).withColumn(
        "_slot", slot_index(second, gap_sec)
    )
    dated_df = plays_with_slot.join(
        session_lookup, [user, "_slot"], "left" if profiles is None else "inner"
    )
    undated_df = _number_undated(plays.filter(is_undated), user, profiles)
    sessionized_df = dated_df.select(*plays.columns, "session_no").unionByName(
        undated_df
    )
    return sessionized_df.withColumn("session_key", session_key(user))


def _number_undated(
    undated_df: DataFrame, user: str, profiles: DataFrame | None
) -> DataFrame:
    """Number each user's rows from 1 in song order, distributing the work across tasks.

    Duplicate rows are counted instead of sorted. The distinct rows are range-partitioned by the full sort
    key and materialized; each partition is numbered separately and offset by the preceding row counts.
    """
    sort_cols = [user, *(name for name in SONG if name in undated_df.columns), "_tie"]
    copies = col("_copies")
    row_counts = undated_df.groupBy(*undated_df.columns).agg(
        count("*").alias("_copies")
    )
    tiebreaker = xxhash64(struct(*undated_df.columns).cast("string"))
    partitioned_df = row_counts.withColumn("_tie", tiebreaker).repartitionByRange(
        *sort_cols
    )
    distinct_df = materialize(partitioned_df.withColumn("_range", spark_partition_id()))

    def count_preceding_rows(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return (
            F.sum(copies).over(window.rowsBetween(Window.unboundedPreceding, 0))
            - copies
        )

    partition_offsets = (
        distinct_df.groupBy(user, "_range")
        .agg(F.sum(copies).alias("_copies"))
        .transform(_filter_known_users, profiles, user)
        .select(
            user,
            "_range",
            count_preceding_rows([user], ["_range"]).alias("_range_start"),
        )
    )
    indexed_df = distinct_df.withColumn(
        "_place", count_preceding_rows([user, "_range"], sort_cols)
    )
    offset = col("_range_start") + col("_place")
    # Explode in two stages with a shuffle in between, so heavily duplicated rows are spread across tasks.
    chunks = indexed_df.join(partition_offsets, [user, "_range"]).select(
        *undated_df.columns,
        (offset + copies).alias("_last"),
        explode(sequence(offset + 1, offset + copies, lit(_COPIES_PER_CHUNK))).alias(
            "_from"
        ),
    )
    session_numbers = sequence(
        "_from", least("_last", col("_from") + _COPIES_PER_CHUNK - 1)
    )
    return chunks.repartition(user, "_from").select(
        *undated_df.columns, explode(session_numbers).alias("session_no")
    )


def summarize_sessions(sessionized_df: DataFrame) -> DataFrame:
    """Aggregate the output of ``sessionize`` to one row per session with its bounds, duration and counts."""
    second = epoch_seconds(sessionized_df)
    song_spans = sessionized_df.groupBy("user_id", "session_no", *SONG).agg(
        F.min(second).alias("first_second"),
        F.max(second).alias("last_second"),
        count("*").alias("track_count"),
    )
    return (
        song_spans.groupBy("user_id", "session_no")
        .agg(*span_aggregates(), count("*").alias("song_count"))
        .select(
            "user_id",
            "session_no",
            session_key().alias("session_key"),
            *span_timestamps(),
            span_duration().alias("session_duration_sec"),
            "track_count",
            "song_count",
        )
    )
