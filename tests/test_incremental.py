"""Test that incremental tables match a full rebuild regardless of batch order or crashes."""

import pytest
from pyspark.sql.functions import unix_seconds, xxhash64

from earshot.forecasting.listeners import forecast_sessions, pack_user_series
from earshot.incremental.daily import DailySessionStore
from earshot.incremental.forecasts import ForecastStore
from earshot.incremental.play_log import PlayLog
from earshot.incremental.profiles import (
    CleanPlayLog,
    ProfileStore,
    get_users_after_changes,
)
from earshot.incremental.sessions import SessionStore, diff_sessions
from earshot.operators.cleaning import clean_plays, filter_dated_plays
from earshot.operators.daily import user_daily_sessions
from earshot.operators.sessions import build_session_spans, span_timestamps
from earshot.plans.incremental import (
    APPLY_PROFILE_CHANGES_SQL,
    RECLEAN_AFTER_PROFILE_CHANGES_SQL,
)
from earshot.sources.deliveries import split_by_range
from earshot.sources.tables import read_table
from tests.support import (
    SONG_PLAY_SCHEMA,
    SimulatedStop,
    assert_same_rows,
    timestamp_at,
    day,
    make_df,
    collect_sorted_rows,
    run_sql,
    retry_until_done,
)

pytestmark = pytest.mark.usefixtures("stop_after_every_write")


@pytest.fixture
def old_and_new(spark, awkward_dir):
    """Return the initial plays, two out-of-order batches, and their deduplicated union."""
    columns = ["user_id", "ts", "track_id", "track_name"]
    plays = filter_dated_plays(read_table(spark, awkward_dir, "plays")).select(columns)
    feed = filter_dated_plays(read_table(spark, awkward_dir, "play_feed"))
    batches = split_by_range(feed, xxhash64("feed_id"), 2)
    return plays, batches, plays.union(feed.select(columns)).distinct()


def make_plays(spark, **seconds_by_user):
    rows = [
        (user, timestamp_at(second), "t", "n")
        for user, seconds in seconds_by_user.items()
        for second in seconds
    ]
    return make_df(spark, rows, SONG_PLAY_SCHEMA)


def test_redelivered_batch_adds_no_duplicates(spark, tmp_path):
    schema = "ts timestamp, a string, b string"
    # Spark's hash skips nulls, so the first two rows have the same hash.
    existing = (timestamp_at(0), "x", None)
    colliding = (timestamp_at(0), None, "x")
    all_null = (None, None, None)
    log = PlayLog(spark, str(tmp_path), schema)
    retry_until_done(log.build, make_df(spark, [existing, existing], schema))
    batch = make_df(spark, [existing, colliding, all_null, all_null], schema)
    assert collect_sorted_rows(retry_until_done(log.merge, 1, batch)) == [
        all_null,
        colliding,
    ]
    assert collect_sorted_rows(retry_until_done(log.merge, 2, batch)) == []
    assert log.plays().count() == 3


@pytest.mark.parametrize("is_built", [True, False])
def test_staged_batches_insert_new_plays_exactly_once_across_restart(
    spark, tmp_path, is_built
):
    schema = "ts timestamp, a string, b string"
    existing = (timestamp_at(0), "x", None)
    colliding = (timestamp_at(0), None, "x")
    new = (timestamp_at(90 * 86400), "", "")
    null_ts = (None, "x", None)
    all_null = (None, None, None)
    before_1970 = (timestamp_at(-60 * 365 * 86400), "x", "y")
    history = [null_ts, before_1970, existing]
    log = PlayLog(spark, str(tmp_path / "a log"), schema)
    if is_built:
        retry_until_done(log.build, make_df(spark, history, schema))
    batch_rows = [
        [*history, new, new],
        [],
        [existing, new, all_null, all_null],
        [all_null, colliding, null_ts],
    ]
    backlog = [make_df(spark, rows, schema) for rows in batch_rows]
    retry_until_done(log.merge, 1, log.stage(backlog)[0])
    inserted = [
        collect_sorted_rows(retry_until_done(log.merge, *args))
        for args in enumerate(log.stage(backlog), start=1)
    ]
    assert inserted == [
        [new] if is_built else [*history, new],
        [],
        [all_null],
        [colliding],
    ]
    assert log.plays().count() == 6 and log.stage([]) == []


def test_sessions_match_full_rebuild(spark, tmp_path, old_and_new):
    plays, batches, all_plays = old_and_new
    store = SessionStore(spark, str(tmp_path))
    retry_until_done(store.build, plays)
    for version, batch in enumerate([*batches, batches[0]], start=1):
        retry_until_done(store.apply, version, batch)
    rebuilt_df = build_session_spans(all_plays).select(
        "user_id", *span_timestamps(), "track_count"
    )
    assert_same_rows(store.table.read(), rebuilt_df)
    assert store.table.written_in(3).isEmpty()


def test_late_play_merges_two_sessions(spark, tmp_path):
    session_store = SessionStore(spark, f"{tmp_path}/s")
    daily_store = DailySessionStore(spark, f"{tmp_path}/d")
    for store in (session_store, daily_store):
        retry_until_done(store.build, make_plays(spark, u=[0, 2400], v=[0]))
        retry_until_done(store.apply, 1, make_plays(spark, u=[1200], v=[0]))
    assert collect_sorted_rows(
        diff_sessions(*session_store.table.changed_since(0))
    ) == [
        ("u", timestamp_at(0), "update", timestamp_at(2400), 3),
        ("u", timestamp_at(2400), "delete", timestamp_at(2400), 1),
    ]
    assert collect_sorted_rows(daily_store.changes_in(1)) == [("u", day(0), 2, 1)]


def test_late_play_extends_sessions_across_partition_boundary(spark, tmp_path):
    store = SessionStore(spark, str(tmp_path))
    period_sec = store.table.period_days * 86400
    boundary = -int(timestamp_at(0).timestamp()) % period_sec
    multiday_offsets = range(boundary - 3 * 86400, boundary + 3 * 86400, 1200)
    retry_until_done(
        store.build,
        make_plays(
            spark,
            earlier=[0, boundary - 600],
            later=[boundary + 600],
            long=multiday_offsets,
        ),
    )
    late_plays = make_plays(
        spark,
        earlier=[boundary + 600] * 2,
        later=[boundary - 600],
        long=[multiday_offsets[-1] + 1200],
    )
    retry_until_done(store.apply, 1, *store.log.stage([late_plays]))
    assert collect_sorted_rows(diff_sessions(*store.table.changed_since(0))) == [
        (
            "earlier",
            timestamp_at(boundary - 600),
            "update",
            timestamp_at(boundary + 600),
            2,
        ),
        (
            "later",
            timestamp_at(boundary - 600),
            "insert",
            timestamp_at(boundary + 600),
            2,
        ),
        (
            "later",
            timestamp_at(boundary + 600),
            "delete",
            timestamp_at(boundary + 600),
            1,
        ),
        (
            "long",
            timestamp_at(multiday_offsets[0]),
            "update",
            timestamp_at(multiday_offsets[-1] + 1200),
            len(multiday_offsets) + 1,
        ),
    ]


def test_partially_applied_batch_cannot_be_skipped(spark, tmp_path):
    store = SessionStore(spark, str(tmp_path))
    with pytest.raises(SimulatedStop):
        store.apply(1, make_plays(spark, u=[0]))
    with pytest.raises(ValueError, match="Version 1 stopped midway"):
        store.apply(2, make_plays(spark, u=[60]))


def test_daily_counts_match_full_rebuild(spark, tmp_path, old_and_new):
    plays, batches, all_plays = old_and_new
    store = DailySessionStore(spark, str(tmp_path))
    retry_until_done(store.build, plays)
    for version, batch in enumerate([*batches, batches[0]], start=1):
        retry_until_done(store.apply, version, batch)
    assert_same_rows(store.counts(), user_daily_sessions(all_plays))


def test_refits_only_changed_users_and_removes_stale_dates(spark, tmp_path):
    history = [n * n * 3001 for n in range(30)]
    plays = make_plays(spark, idle=history, same=history, later=history)
    feed = make_plays(spark, same=[history[-1] + 5], later=[40 * 86400], fresh=[0])
    store = ForecastStore(spark, str(tmp_path))
    retry_until_done(store.build, plays)
    retry_until_done(store.apply, 1, feed)
    actions = dict(collect_sorted_rows(store.report(1).select("user_id", "action")))
    assert actions == {"idle": "kept", "same": "kept", "later": "refit", "fresh": "new"}
    refitted_df = forecast_sessions(
        pack_user_series(user_daily_sessions(plays.union(feed)))
    )
    assert collect_sorted_rows(store.table.read()) == collect_sorted_rows(refitted_df)


def test_profiles_are_independent_of_arrival_order(spark, tmp_path, awkward_dir):
    changes = read_table(spark, awkward_dir, "profile_changes")
    reversed_batches = split_by_range(changes, -unix_seconds("changed_at"), 3)
    store = ProfileStore(spark, str(tmp_path))
    retry_until_done(store.build, read_table(spark, awkward_dir, "profiles"))
    for version, batch in enumerate([*reversed_batches, changes], start=1):
        retry_until_done(store.apply, version, batch)
    assert_same_rows(store.profiles(), run_sql(APPLY_PROFILE_CHANGES_SQL, awkward_dir))
    assert store.table.written_in(4).isEmpty()


def test_clean_log_matches_full_rebuild_with_updated_profiles(
    spark, tmp_path, awkward_dir
):
    plays, profiles, changes = (
        read_table(spark, awkward_dir, name)
        for name in ("plays", "profiles", "profile_changes")
    )
    log = CleanPlayLog(spark, str(tmp_path))
    users = get_users_after_changes(profiles, changes)
    retry_until_done(log.build, plays, profiles)
    report_df = retry_until_done(log.reclean, 1, plays, users)
    assert {action for _, action, _ in collect_sorted_rows(report_df)} == {
        "admitted",
        "removed",
    }
    assert_same_rows(report_df, run_sql(RECLEAN_AFTER_PROFILE_CHANGES_SQL, awkward_dir))
    assert collect_sorted_rows(retry_until_done(log.reclean, 2, plays, users)) == []
    assert_same_rows(log.table.read(), clean_plays(plays, users))
