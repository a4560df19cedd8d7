"""Test sessionization against handwritten cases and a sequential reference implementation."""

import datetime
from collections import Counter
from itertools import groupby, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, count_distinct, explode, lit, when

from earshot.operators import sequences
from earshot.operators.cleaning import clean_plays, filter_complete_plays
from earshot.operators.daily import user_daily_sessions
from earshot.operators.sessions import sessionize
from tests.support import (
    SONG_PLAY_SCHEMA,
    timestamp_at,
    day,
    make_df,
    collect_sorted_rows,
)


def make_plays(spark, *seconds):
    rows = [
        ("u", None if s is None else timestamp_at(s), f"t{i}", "Song")
        for i, s in enumerate(seconds)
    ]
    return make_df(spark, rows, SONG_PLAY_SCHEMA)


@pytest.mark.parametrize(
    ("seconds", "numbers"),
    [
        ([0, 1199, 2399, 3600], [1, 1, 1, 2]),
        ([0.1, 1200.9], [1, 1]),
        ([0.9, 1201.0], [1, 2]),
        ([0, 5000.7, 5000.2], [1, 2, 2]),
        ([1, None, 0, None], [3, 1, 3, 2]),
    ],
)
def test_session_numbers(spark, seconds, numbers):
    sessionized_df = sessionize(make_plays(spark, *seconds)).select(
        "track_id", "session_key"
    )
    assert [key for _, key in collect_sorted_rows(sessionized_df)] == [
        f"u_{session_no}" for session_no in numbers
    ]


@pytest.mark.parametrize("missing", ["user_id", "ts"])
def test_missing_column_error_includes_column_name(spark, missing):
    with pytest.raises(ValueError, match=missing):
        sessionize(make_plays(spark, 0).drop(missing))


def test_negative_gap_is_rejected(spark):
    with pytest.raises(ValueError, match="negative"):
        sessionize(make_plays(spark, 0), gap_sec=-1)


@pytest.mark.parametrize(
    ("kind", "times"),
    [
        ("bigint", [-1, 1199, 2400]),
        ("double", [-0.5, 1199.9, 2400.0]),
        (
            "string",
            [
                "2024-03-04 00:00:00",
                "2024-03-04T00:20:00Z",
                "2024-03-04T02:40:01+02:00",
            ],
        ),
        # The test Spark session's time zone has a DST gap from 02:00 to 03:00 on this date.
        (
            "timestamp_ntz",
            [datetime.datetime(2024, 3, 10, *t) for t in [(1, 50), (2, 10), (3, 10)]],
        ),
    ],
)
def test_supports_other_time_types_and_custom_column_names(spark, kind, times):
    events = make_df(spark, [(0, time) for time in times], f"visitor int, seen {kind}")
    sessionized_df = sessionize(events, user="visitor", time="seen")
    assert [row[-1] for row in collect_sorted_rows(sessionized_df)] == [
        "0_1",
        "0_1",
        "0_2",
    ]


def test_null_user_rows_are_retained_with_null_session(spark):
    null_user_plays = make_plays(spark, 0, None).withColumn(
        "user_id", lit(None).cast("string")
    )
    assert (
        collect_sorted_rows(
            sessionize(null_user_plays).select("session_no", "session_key")
        )
        == [(None, None)] * 2
    )


def test_dropping_incomplete_play_splits_session(spark):
    plays = make_plays(spark, 0, 900, 1800).replace("t1", None, "track_id")
    assert collect_sorted_rows(
        sessionize(filter_complete_plays(plays)).select("session_no")
    ) == [(1,), (2,)]


def test_cleaning_accepts_unparsed_timestamps_and_is_idempotent(spark):
    rows = [
        ("u", "noon", "t", "n"),
        (None, "", "t", "n"),
        ("u", "", None, "n"),
        ("v", "", "t", "n"),
    ]
    plays = make_df(
        spark, rows, "user_id string, ts string, track_id string, track_name string"
    )
    profiles = make_df(spark, [("u",), ("u",), (None,)], "user_id string")
    cleaned_df = clean_plays(plays, profiles)
    assert (
        collect_sorted_rows(cleaned_df)
        == collect_sorted_rows(clean_plays(cleaned_df, profiles))
        == rows[:1]
    )


def test_duplicate_null_timestamp_plays_get_distinct_session_numbers(spark):
    plays = make_plays(spark, None, None, 0).withColumn(
        "copy", explode(array_repeat(lit(0), 12_345))
    )
    grouped_by_track = sessionize(plays).groupBy("track_id")
    result = grouped_by_track.agg(
        F.min("session_no"), F.max("session_no"), count_distinct("session_no")
    )
    assert collect_sorted_rows(result) == [
        ("t0", 1, 12_345, 12_345),
        ("t1", 12_346, 24_690, 12_345),
        ("t2", 24_691, 24_691, 1),
    ]


def test_session_is_counted_on_each_date_with_plays(spark):
    plays = make_plays(spark, 86400 - 300, 86400 + 300, 3 * 86400)
    assert collect_sorted_rows(user_daily_sessions(plays, gap_sec=5 * 86400)) == [
        ("u", day(0), 1),
        ("u", day(1), 1),
        ("u", day(3), 1),
    ]


def test_existing_date_column_takes_precedence(spark):
    date_override = when(col("track_id") == "t1", lit(day(8))).otherwise(lit(day(9)))
    plays = make_plays(spark, 0, 1000, 2000, 9000).withColumn("date", date_override)
    assert collect_sorted_rows(user_daily_sessions(plays)) == [
        ("u", day(8), 1),
        ("u", day(9), 2),
    ]


PLAYS_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from("ab"),
        st.integers(-15, 25),
        st.sampled_from("xxy"),
        st.just("n"),
    ),
    min_size=8,
    max_size=50,
)


def reference_sessions(plays, gap):
    sessions = []
    for play in sorted(plays):
        if (
            not sessions
            or sessions[-1][-1][0] != play[0]
            or play[1] - sessions[-1][-1][1] > gap
        ):
            sessions.append([])
        sessions[-1].append(play)
    return sessions


@pytest.fixture(scope="module", autouse=True)
def cut_few_plays_too():
    """Use every play for partition planning, so small inputs are partitioned like large ones."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(sequences, "_PLANNING_STRIDE", 1)
        yield


@settings(max_examples=8, deadline=None, derandomize=True)
@given(PLAYS_STRATEGY, st.integers(0, 5))
def test_slot_based_operators_match_sequential_reference(spark, plays, gap):
    plays_df = make_df(
        spark, plays, "user_id string, ts bigint, track_id string, track_name string"
    )
    sessions = reference_sessions(plays, gap)

    expected = [
        (*play, session_no)
        for _, user_sessions in groupby(sessions, key=lambda session: session[0][0])
        for session_no, session in enumerate(user_sessions, start=1)
        for play in session
    ]
    assert (
        collect_sorted_rows(sessionize(plays_df, gap).drop("session_key")) == expected
    )

    transitions = Counter(
        (a[2], b[2]) for session in sessions for a, b in pairwise(session)
    )
    assert {
        row[:2]: row[2]
        for row in collect_sorted_rows(sequences.count_track_transitions(plays_df, gap))
    } == transitions

    runs = [
        (len(list(run)), len(s))
        for s in sessions
        for _, run in groupby(s, key=lambda p: p[2])
    ]
    loops = sequences.find_repeat_loops(plays_df, 3, gap).select(
        "play_count", "session_track_count"
    )
    assert collect_sorted_rows(loops) == sorted(run for run in runs if run[0] >= 3)


@pytest.mark.parametrize("gap", [1, 5, 100])
def test_session_is_counted_once_when_skewed_user_spans_partitions(spark, gap):
    skewed_plays = [
        ("u", n // 2 + 3 * (n // 40) + 20 * (n // 300), f"t{n // 7 % 3}", "n")
        for n in range(1500)
    ]
    plays = [*skewed_plays, ("v", 0, "t0", "n"), ("v", 1, "t1", "n")]
    unknown_user_plays = [
        (user, *play[1:]) for user in ("w", None) for play in skewed_plays[:500]
    ]
    plays_df = make_df(
        spark,
        plays + unknown_user_plays,
        "user_id string, ts bigint, track_id string, track_name string",
    )
    profiles = make_df(spark, zip("uuv"), "user_id string")
    sessions = reference_sessions(plays, gap)

    transitions = [
        Counter((a[2], b[2]) for a, b in pairwise(session)) for session in sessions
    ]
    expected = [
        (*pair, count, sum(pair in session_pairs for session_pairs in transitions))
        for pair, count in sum(transitions, Counter()).items()
    ]
    assert collect_sorted_rows(
        sequences.count_track_transitions(plays_df, gap, profiles=profiles).drop(
            "share"
        )
    ) == sorted(expected)

    runs = [
        (len(list(run)), len(s))
        for s in sessions
        for _, run in groupby(s, key=lambda p: p[2])
    ]
    loops = sequences.find_repeat_loops(plays_df, 5, gap, profiles=profiles).select(
        "play_count", "session_track_count"
    )
    assert collect_sorted_rows(loops) == sorted(run for run in runs if run[0] >= 5)


@pytest.mark.parametrize("stride, named_users", [(1, 0), (1, 1000), (10**9, 1000)])
def test_edge_case_transitions_are_independent_of_partitioning(
    spark, monkeypatch, stride, named_users
):
    monkeypatch.setattr(sequences, "_PLANNING_STRIDE", stride)
    monkeypatch.setattr(sequences, "_MAX_NAMED_USERS", named_users)
    events = [
        (0, "a"),
        (0, "a"),
        (0, "b"),
        (1, None),
        (2, "a"),
        (3, "b"),
        (9, "a"),
        (10, "b"),
        (None, "a"),
    ]
    plays = [(user, *event) for user in ("u", "", None) for event in events]
    plays_df = make_df(spark, plays, "user_id string, ts bigint, track_id string")
    expected = [("a", "a", 2, 2, 0.25), ("a", "b", 6, 4, 0.75), ("b", None, 2, 2, 1.0)]
    assert (
        collect_sorted_rows(sequences.count_track_transitions(plays_df, 1)) == expected
    )
