"""Operators over consecutive plays: gaps, transitions, repeat loops and resubmissions.

Plays are ordered by second and then by song. They are shuffled once and sorted within range partitions
(``part``) of a user's history. Most users have one partition. Skewed users are split into many, and each
range bound carries its play and session to the adjacent partitions. All input rows must have a timestamp.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    get,
    inline,
    lag,
    lead,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    timestamp_seconds,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from earshot.functions.clock import epoch_seconds
from earshot.operators.profiles import known_users
from earshot.operators.relational import join_lookup
from earshot.operators.sessions import (
    DEFAULT_GAP_SEC,
    SONG,
    aggregate_activity_slots,
    merge_spans,
    build_session_slots,
    slot_index,
)
from earshot.runtime import materialize, default_task_count, task_count_for_rows

_CUTS_PER_TASK = 8
# Task counts and range bounds are planned from a 1-in-N sample. This affects partitioning, never results.
_PLANNING_STRIDE = 100
# Use an IN filter for up to this many skewed users, so predicate pushdown can skip other users' data.
_MAX_NAMED_USERS = 1000
_PART = ["user_id", "part"]


def compute_play_gaps(
    plays: DataFrame, *, profiles: DataFrame | None = None
) -> DataFrame:
    """Return the seconds between users' consecutive plays as ``gap_sec`` and ``gap_count``.

    A gap length can occur in multiple rows; callers sum ``gap_count`` over their own bins.
    """
    distinct_seconds = sort_array(collect_set(epoch_seconds(plays))).alias("seconds")
    slots = build_session_slots(plays, profiles=profiles, aggregates=[distinct_seconds])
    previous_slot_end = lag("last_second").over(
        Window.partitionBy("user_id").orderBy("first_second")
    )
    seconds = col("seconds")

    def build_gap(length: Column, count: Column) -> Column:
        return struct(
            length.cast("long").alias("gap_sec"), count.cast("long").alias("gap_count")
        )

    def compute_preceding_gap(second: Column, index: Column) -> Column:
        return build_gap(
            second - coalesce(get(seconds, index - 1), "slot_before"), lit(1)
        )

    zero_gaps = build_gap(lit(0), col("track_count") - size(seconds))
    return (
        slots.withColumn("slot_before", previous_slot_end)
        .select(
            inline(array_append(transform(seconds, compute_preceding_gap), zero_gaps))
        )
        .filter(col("gap_sec").isNotNull() & (col("gap_count") > 0))
    )


def _partition_window(columns: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*_PART).orderBy("second", *columns)


def _sample_by_hash(df: DataFrame, stride: int) -> DataFrame:
    return df.filter(xxhash64(*df.columns) % stride == 0)


def _filter_by_users(df: DataFrame, users: DataFrame) -> DataFrame:
    user_ids = [row.user_id for row in users.head(_MAX_NAMED_USERS + 1)]
    if len(user_ids) <= _MAX_NAMED_USERS:
        return df.filter(col("user_id").isin(user_ids))
    return df.join(broadcast(users), "user_id", "left_semi")


def _compute_range_bounds(
    events: DataFrame, sample: DataFrame, step: Column, gap_sec: int, stride: int
) -> DataFrame:
    """Return the last ``step`` and its session for each ``part`` of a skewed user, except the final one.

    One in ``stride`` steps is sampled, so users are split in proportion to their share of the data.
    Bounds are selected from ``sample``, which must be hash-sampled with a divisor of ``stride``.
    """
    sampled_steps = _sample_by_hash(sample, stride).distinct()
    user_steps = sampled_steps.groupBy("user_id").agg(
        sort_array(collect_list(step)).alias("steps")
    )
    bounds = materialize(
        user_steps.filter(size("steps") > 1).select(
            "user_id", posexplode("steps").alias("part", "step")
        )
    )
    skewed_events = _filter_by_users(
        events, bounds.filter(col("part") == 0).select("user_id")
    )
    session_window = Window.partitionBy("user_id", "session_no")
    slots = build_session_slots(skewed_events, gap_sec, time="second").select(
        "user_id",
        "slot",
        "session_no",
        F.sum("track_count").over(session_window).alias("session_track_count"),
    )
    bounds_with_slot = bounds.withColumn(
        "slot", slot_index(col("step.second"), gap_sec)
    )
    return materialize(
        slots.join(broadcast(bounds_with_slot), ["user_id", "slot"]).drop("slot")
    )


def _assign_range_partition(
    steps: DataFrame, step: Column, most_cuts: int
) -> DataFrame:
    """Replace ``cuts`` with ``part``, the number of range bounds below the step, using binary search."""
    part = col("part")
    steps = steps.withColumn("part", lit(0))
    for stride in (2**bit for bit in reversed(range(most_cuts.bit_length()))):
        exceeds_bound = get("cuts", part + stride - 1) < step
        steps = steps.withColumn(
            "part", when(exceeds_bound, part + stride).otherwise(part)
        )
    return steps.drop("cuts")


def _build_session_steps(
    plays: DataFrame, columns: Sequence[str], gap_sec: int, profiles: DataFrame | None
) -> DataFrame:
    """Return the distinct (user, second, ``columns``) steps of every session.

    Each step has its row count (``copies``), ``session_no``, ``session_track_count`` and
    ``previous``: the preceding step as a struct, null at the start of a session. ``is_cut`` flags
    the few sessions that may cross a partition boundary.
    """
    events = plays.select("user_id", epoch_seconds(plays).alias("second"), *columns)
    events = events.filter(col("user_id").isNotNull() & col("second").isNotNull())
    sample = materialize(_sample_by_hash(events, _PLANNING_STRIDE))
    step = struct("second", *columns)
    sample_count = sample.count()
    task_count = max(
        default_task_count(plays.sparkSession),
        task_count_for_rows(sample_count * _PLANNING_STRIDE),
    )
    stride = _PLANNING_STRIDE * (sample_count // (_CUTS_PER_TASK * task_count) + 1)
    bounds = _compute_range_bounds(events, sample, step, gap_sec, stride)
    user_bounds = broadcast(
        bounds.groupBy("user_id").agg(sort_array(collect_list("step")).alias("cuts"))
    )
    steps = (
        events.join(user_bounds, "user_id", "left")
        .transform(_assign_range_partition, step, bounds.count())
        .repartition(task_count, *_PART)
        .groupBy(*events.columns, "part")
        .agg(F.count("*").alias("copies"))
    )
    if profiles is not None:
        part_ids = explode(sequence(lit(0), zeroifnull(array_size("cuts")))).alias(
            "part"
        )
        known_user_parts = (
            known_users(profiles)
            .join(user_bounds, "user_id", "left")
            .select("user_id", part_ids)
        )
        steps = steps.join(known_user_parts.hint("shuffle_hash"), _PART)

    bound = struct("step", "session_no", "session_track_count")
    lower_bounds = bounds.select(
        "user_id", (col("part") + 1).alias("part"), bound.alias("lower")
    )
    upper_bounds = bounds.select(*_PART, bound.alias("upper"))
    previous = coalesce(lag(step).over(_partition_window(columns)), "lower.step")
    session_no = col("session_no")
    running_window = _partition_window(columns).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    session_start_count = count_if(col("previous").isNull()).over(running_window)
    boundary_size = coalesce(
        when(session_no == col("lower.session_no"), col("lower.session_track_count")),
        when(session_no == col("upper.session_no"), col("upper.session_track_count")),
    )
    local_size = F.sum("copies").over(Window.partitionBy(*_PART, "session_no"))
    return (
        steps.join(broadcast(lower_bounds), _PART, "left")
        .withColumn("previous", previous)
        .withColumn(
            "previous",
            when(col("second") - col("previous.second") <= gap_sec, col("previous")),
        )
        .withColumn("session_no", zeroifnull("lower.session_no") + session_start_count)
        .join(broadcast(upper_bounds), _PART, "left")
        .withColumns(
            {
                "is_cut": boundary_size.isNotNull(),
                "session_track_count": coalesce(boundary_size, local_size),
            }
        )
        .drop("lower", "upper")
    )


def count_track_changes(
    plays: DataFrame,
    gap_sec: int = DEFAULT_GAP_SEC,
    *,
    profiles: DataFrame | None = None,
) -> DataFrame:
    """Count transitions from a ``source`` track to a different ``target`` track.

    Rows with a null ``source`` count the sessions that start with ``target``, so every played track
    appears as a target at least once.
    """
    return (
        _build_session_steps(plays, ["track_id"], gap_sec, profiles)
        .select(
            col("previous.track_id").alias("source"), col("track_id").alias("target")
        )
        .filter(~col("source").eqNullSafe(col("target")))
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )


def count_track_transitions(
    plays: DataFrame,
    gap_sec: int = DEFAULT_GAP_SEC,
    *,
    profiles: DataFrame | None = None,
) -> DataFrame:
    """Count track-to-track transitions within sessions, including self-transitions.

    ``share`` is the pair's fraction of all outgoing transitions from ``track_id``.
    """

    def build_transition(source_col: str, count: Column) -> Column:
        return struct(
            col(source_col).alias("source"), count.cast("long").alias("moves")
        )

    transitions = array(
        build_transition("previous.track_id", lit(1)),
        build_transition("track_id", col("copies") - 1),
    )
    # Count single-partition sessions locally. Only boundary sessions (at most one per bound) need their keys shuffled.
    boundary_sessions = collect_set(
        when(col("is_cut"), struct("user_id", "session_no"))
    )
    session_cols = [*_PART, "session_no", "is_cut"]
    pair_counts = materialize(
        _build_session_steps(plays, ["track_id"], gap_sec, profiles)
        .select(
            *session_cols, col("track_id").alias("next_track_id"), inline(transitions)
        )
        .filter(col("source").isNotNull() & (col("moves") > 0))
        .groupBy(*session_cols, col("source").alias("track_id"), "next_track_id")
        .agg(F.sum("moves").alias("moves"))
        .groupBy("track_id", "next_track_id")
        .agg(
            F.sum("moves").alias("transition_count"),
            (count_if(~col("is_cut")) + size(boundary_sessions)).alias("session_count"),
        )
    )
    outgoing_totals = pair_counts.groupBy("track_id").agg(
        F.sum("transition_count").alias("leaving")
    )
    share = (col("transition_count") / col("leaving")).alias("share")
    return join_lookup(pair_counts, outgoing_totals, ["track_id"]).select(
        *pair_counts.columns, share
    )


def find_repeat_loops(
    plays: DataFrame,
    min_plays: int = 5,
    gap_sec: int = DEFAULT_GAP_SEC,
    *,
    profiles: DataFrame | None = None,
) -> DataFrame:
    """Find runs of at least ``min_plays`` consecutive plays of one song within a session.

    Run segments are first computed per partition. Segment 0 continues a run from the previous partition.
    Short segments that touch neither partition boundary are complete runs, so they are filtered out early.
    """
    is_same_song = struct(
        *[col("previous")[name].alias(name) for name in SONG]
    ) == struct(*SONG)
    run_keys = ["user_id", "session_no", "session_track_count", *SONG]
    segments = (
        _build_session_steps(plays, SONG, gap_sec, profiles)
        .withColumns(
            {
                "piece": F.sum(when(is_same_song, 0).otherwise(1)).over(
                    _partition_window(SONG)
                ),
                "ends_part": lead("second").over(_partition_window(SONG)).isNull(),
            }
        )
        .groupBy(*run_keys, "part", "piece")
        .agg(
            F.min("second").alias("first_second"),
            F.max("second").alias("last_second"),
            F.sum("copies").alias("plays"),
            F.max("ends_part").alias("ends_part"),
        )
        .filter((col("piece") == 0) | col("ends_part") | (col("plays") >= min_plays))
    )
    run_no = count_if(col("piece") > 0).over(
        Window.partitionBy(*run_keys).orderBy("first_second")
    )
    return (
        segments.withColumn("run_no", run_no)
        .groupBy(*run_keys, "run_no")
        .agg(
            timestamp_seconds(F.min("first_second")).alias("loop_start"),
            timestamp_seconds(F.max("last_second")).alias("loop_end"),
            F.sum("plays").alias("play_count"),
        )
        .filter(col("play_count") >= min_plays)
        .select(
            "user_id",
            *SONG,
            "loop_start",
            "loop_end",
            "play_count",
            "session_track_count",
        )
    )


def deduplicate_resubmissions(plays: DataFrame, within_sec: int = 10) -> DataFrame:
    """Deduplicate plays of the same user and song at most ``within_sec`` apart, keeping the first.

    Each run of duplicates is treated as a short-gap session keyed by user and song, so even the hottest
    key yields under 8,000 slots a day at the default gap. ``ts`` is truncated to seconds, and
    ``report_count`` is the number of submissions merged into the row.
    """
    keys = ["user_id", *SONG]
    submission_groups = merge_spans(
        aggregate_activity_slots(plays, within_sec, keys), within_sec, keys
    )
    return submission_groups.select(
        "user_id",
        timestamp_seconds("first_second").alias("ts"),
        *SONG,
        col("track_count").alias("report_count"),
    )
