"""Measure how sensitive sessionization is to the gap threshold and to upstream cleaning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    explode,
    inline,
    lag,
    lead,
    least,
    lit,
    struct,
    when,
)

from earshot.functions.clock import epoch_seconds
from earshot.operators.sessions import (
    DEFAULT_GAP_SEC,
    run_start_flag,
    build_session_slots,
)
from earshot.runtime import materialize, size_tasks_by_rows

CANDIDATE_GAPS_SEC = (300, 600, 1200, 1800, 3600, 21600)


def _sessions_by_gap(slots: DataFrame, gaps_sec: Sequence[int]) -> DataFrame:
    """Return ``gap_sec``, ``track_count`` and ``duration`` of every session under each gap threshold.

    A single window pass over each user's slots tracks the current session start for every threshold.
    Each session's metrics come from its last slot, which avoids a sort or aggregation per threshold.
    """
    start = col("first_second")
    end = col("last_second")
    cumulative_plays = col("plays_so_far")
    user_window = Window.partitionBy("user_id").orderBy(start)
    running_window = user_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def at_session_start(value: Column, gap: int) -> Column:
        return F.max(when(col("pause_before") <= gap, None).otherwise(value)).over(
            running_window
        )

    def build_session_struct(gap: int) -> Column:
        return struct(
            lit(gap).alias("gap_sec"),
            (
                cumulative_plays
                - at_session_start(cumulative_plays - col("track_count"), gap)
            ).alias("track_count"),
            (end - at_session_start(start, gap)).alias("duration"),
        )

    slots_with_gaps = slots.withColumns(
        {
            "pause_before": start - lag(end).over(user_window),
            "pause_after": lead(start).over(user_window) - end,
            "plays_so_far": F.sum("track_count").over(running_window),
        }
    )
    return (
        slots_with_gaps.select(
            "pause_after", array(*map(build_session_struct, gaps_sec)).alias("sessions")
        )
        .select("pause_after", inline("sessions"))
        .filter(col("pause_after").isNull() | (col("pause_after") > col("gap_sec")))
        .drop("pause_after")
    )


def sweep_gap_limits(
    plays: DataFrame,
    gaps_sec: Sequence[int] = CANDIDATE_GAPS_SEC,
    *,
    profiles: DataFrame | None = None,
) -> DataFrame:
    """Compute session statistics for dated plays under each gap threshold.

    A larger threshold can only merge sessions, so slots are built once for the smallest and reused.
    """
    gaps_sec = sorted(set(gaps_sec))
    gap_col = explode(lit(gaps_sec)).alias("gap_sec")
    summary = (
        _sessions_by_gap(
            build_session_slots(plays, min(gaps_sec), profiles=profiles), gaps_sec
        )
        .groupBy("gap_sec")
        .agg(
            count("*").alias("session_count"),
            count_if(col("track_count") == 1).alias("single_play_sessions"),
            F.max("track_count").alias("max_track_count"),
            avg("duration").alias("avg_duration_sec"),
        )
    )
    with size_tasks_by_rows(plays):
        summary = materialize(summary)
    thresholds = plays.sparkSession.range(0, 1, numPartitions=1).select(gap_col)
    full_summary = thresholds.join(broadcast(summary), "gap_sec", "left")
    return full_summary.fillna(0, ["session_count", "single_play_sessions"])


def gap_histogram(gaps: DataFrame, max_minutes: int = 120) -> DataFrame:
    """Bin the output of ``sequences.compute_play_gaps`` by minute (rounded up), with cumulative shares.

    Longer gaps go into the overflow bin ``max_minutes + 1``, which bounds the rows in the running sum.
    """
    minutes = least(ceil(col("gap_sec") / 60), lit(max_minutes + 1)).cast("int")
    bins = gaps.groupBy(minutes.alias("gap_minutes")).agg(
        F.sum("gap_count").alias("gap_count")
    )
    running_window = Window.orderBy("gap_minutes")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = F.sum("gap_count").over(running_window) / F.sum("gap_count").over(
        full_window
    )
    return bins.withColumn("cumulative_share", share)


def cleaning_effect(
    plays: DataFrame,
    gap_sec: int = DEFAULT_GAP_SEC,
    *,
    profiles: DataFrame | None = None,
) -> DataFrame:
    """Count each user's sessions that are lost or split by dropping plays with a null track id or name.

    Each slot records its bounds with and without those plays, so one pass builds both sets of
    sessions.
    """
    second = epoch_seconds(plays)
    clean_second = when(
        col("track_id").isNotNull() & col("track_name").isNotNull(), second
    )
    start = col("first_clean")
    end = col("last_clean")
    slots = build_session_slots(
        plays.filter(second.isNotNull()),
        gap_sec,
        profiles=profiles,
        aggregates=[
            F.min(clean_second).alias("first_clean"),
            F.max(clean_second).alias("last_clean"),
        ],
    )
    clean_start_flag = when(start.isNull(), 0).otherwise(
        run_start_flag(["user_id"], start, end, gap_sec)
    )
    return (
        slots.withColumn("opens_clean", clean_start_flag)
        .groupBy("user_id", "session_no")
        .agg(F.sum("opens_clean").alias("parts"))
        .groupBy("user_id")
        .agg(
            count("*").alias("raw_sessions"),
            F.sum("parts").alias("clean_sessions"),
            count_if(col("parts") == 0).alias("lost_sessions"),
            count_if(col("parts") > 1).alias("split_sessions"),
        )
    )
