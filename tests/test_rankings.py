"""Test session, song and user rankings on raw and sessionized plays."""

import pytest
from pyspark.sql.functions import unix_seconds

from earshot.operators import daily, labelled, rankings
from earshot.operators.relational import MAX_BROADCAST_ROWS
from earshot.operators.sessions import sessionize
from earshot.plans.inputs import load_complete_log
from tests.support import (
    SONG_PLAY_SCHEMA,
    assert_same_rows,
    timestamp_at,
    day,
    make_df,
    collect_sorted_rows,
)


@pytest.fixture
def short_sessions(spark):
    rows = [
        ("a", None, "t2", "n"),
        ("a", None, "t1", "n"),
        ("a", None, "t2", "n"),
        ("a", timestamp_at(0), "t3", "n"),
        ("b", timestamp_at(0), "t4", "n"),
        ("b", timestamp_at(60.5), "t4", "n"),
    ]
    return make_df(spark, rows, SONG_PLAY_SCHEMA)


@pytest.mark.parametrize(
    ("by", "expected"),
    [
        ("track_count", [("a_1", "t1"), ("a_2", "t2"), ("b_1", "t4"), ("b_1", "t4")]),
        ("duration", [("a_1", "t1"), ("a_4", "t3"), ("b_1", "t4"), ("b_1", "t4")]),
    ],
)
@pytest.mark.parametrize("as_seconds", [False, True])
def test_null_timestamp_sessions_fill_remaining_ranks(
    short_sessions, by, expected, as_seconds
):
    plays = (
        short_sessions.withColumn("ts", unix_seconds("ts"))
        if as_seconds
        else short_sessions
    )
    result = rankings.get_longest_session_plays(plays, 3, by)
    assert collect_sorted_rows(result.select("session_key", "track_id")) == expected


def test_limit_above_broadcast_threshold_returns_all_plays(short_sessions):
    result = rankings.get_longest_session_plays(short_sessions, MAX_BROADCAST_ROWS + 1)
    assert_same_rows(result, sessionize(short_sessions).drop("session_no"))


def test_ties_are_broken_numerically_by_session_number(spark):
    plays = make_df(
        spark,
        [("u", timestamp_at(5000 * n), "t", "n") for n in range(12)],
        SONG_PLAY_SCHEMA,
    )
    assert collect_sorted_rows(
        rankings.get_longest_session_plays(plays, 2).select("session_key")
    ) == [("u_1",), ("u_2",)]


def test_unknown_ranking_metric_is_rejected(short_sessions):
    with pytest.raises(ValueError, match="loudness"):
        rankings.get_longest_session_plays(short_sessions, by="loudness")


def test_top_songs_counts_name_variants_separately_and_breaks_ties(spark):
    songs = [("t2", "b")] * 2 + [("t1", "a"), ("t1", "A"), ("t3", "c")]
    result = rankings.top_songs(
        make_df(spark, songs, "track_id string, track_name string"), 2
    )
    assert [tuple(row) for row in result.collect()] == [("t2", "b", 2), ("t1", "A", 1)]


def test_sessionized_rankings_require_only_session_key_and_timestamp(spark):
    rows = [("s1", 0), ("s1", 50), ("s1", 100), ("s2", 0), ("s2", 300), ("s3", 7)]
    plays = make_df(spark, rows, "session_key string, ts bigint")
    assert (
        collect_sorted_rows(labelled.longest_sessions(plays.drop("ts"), 1))
        == [("s1",)] * 3
    )
    assert (
        collect_sorted_rows(labelled.longest_sessions(plays, 1, "duration"))
        == rows[3:5]
    )


def test_sessionized_daily_counts_for_all_users_and_user_id_zero(spark):
    rows = [
        (0, timestamp_at(0), "a"),
        (0, timestamp_at(9), "a"),
        (0, timestamp_at(9000), "b"),
        (0, timestamp_at(86400), "c"),
        (1, timestamp_at(86400), "d"),
    ]
    plays = make_df(spark, rows, "user_id int, ts timestamp, session_key string")
    assert collect_sorted_rows(labelled.daily_sessions(plays)) == [
        (day(0), 2),
        (day(1), 2),
    ]
    assert collect_sorted_rows(labelled.daily_sessions(plays, user_id=0)) == [
        (day(0), 2),
        (day(1), 1),
    ]
    assert collect_sorted_rows(labelled.top_users(plays)) == [(0, 3)]


def test_sessionized_and_raw_plays_produce_same_results(spark, awkward_dir):
    plays, profiles = load_complete_log(spark, awkward_dir)
    sessionized_df = sessionize(plays, profiles=profiles).checkpoint()
    assert_same_rows(
        labelled.longest_sessions(sessionized_df).drop("session_no"),
        rankings.get_longest_session_plays(plays, profiles=profiles),
    )
    assert_same_rows(
        labelled.top_users(sessionized_df, 3),
        rankings.top_users(plays, 3, profiles=profiles),
    )
    assert_same_rows(
        labelled.daily_sessions(sessionized_df),
        daily.total_daily_sessions(daily.user_daily_sessions(plays, profiles=profiles)),
    )
