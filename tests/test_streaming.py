"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size

from earshot.forecasting import arima, running
from earshot.forecasting.listeners import USER_KEYS, forecast_sessions
from earshot.operators.daily import SESSION_COUNT, user_daily_sessions
from earshot.operators.series import fill_calendar, pack_series
from earshot.plans import streams
from earshot.plans.inputs import load_dated_log
from earshot.sources.tables import FEED_SCHEMA, read_table
from earshot.sources.text_files import read_lines_stream
from earshot.streaming import base
from earshot.streaming.base import StreamingJob
from earshot.streaming.charts import LongestSessionSongStream
from earshot.streaming.feed import replay, read_feed_stream
from earshot.streaming.forecasts import ForecastUpdateStream
from earshot.streaming.ingest import CleanPlayStream, PlayFileStream, QuarantiningLoader
from earshot.streaming.sessions import DailySessionStream, SessionStream
from tests import gaussian
from tests.support import (
    SONG_PLAY_SCHEMA,
    assert_same_rows,
    timestamp_at,
    day,
    make_df,
    make_packed_series,
    collect_series,
    collect_sorted_rows,
    run_sql,
    retry_until_done,
)

DAY = 86400


@pytest.fixture
def profiles(spark):
    return make_df(spark, [(user,) for user in "uvw"], "user_id string")


def land_plays(job, *plays):
    """Append (user, event time, arrival time, track) tuples to the job's landing directory."""
    rows = [
        (0, timestamp_at(received), user, timestamp_at(ts), None, None, track, "n")
        for user, ts, received, track in plays
    ]
    make_df(job.spark, rows, FEED_SCHEMA).coalesce(1).write.parquet(
        f"{job.folder}/landing", mode="append"
    )


def land_and_process_plays(job, *plays):
    """Append plays to the landing directory and process them, resuming from the job's checkpoint."""
    land_plays(job, *plays)
    retry_until_done(job.catch_up, read_feed_stream(job.spark, f"{job.folder}/landing"))


@pytest.mark.parametrize(
    "name",
    [
        "stream_daily_sessions",
        "stream_forecast_monitor",
        "stream_top_songs_in_longest_sessions",
        "stream_trending_songs",
    ],
)
@pytest.mark.usefixtures("stop_after_every_write")
def test_recovers_from_failure_after_every_write(spark, awkward_dir, monkeypatch, name):
    catch_up = StreamingJob.catch_up
    monkeypatch.setattr(
        StreamingJob, "catch_up", lambda *args: retry_until_done(catch_up, *args)
    )
    expected = run_sql(getattr(streams, f"{name.upper()}_SQL"), awkward_dir)
    assert_same_rows(getattr(streams, name)(spark, awkward_dir), expected)


@pytest.mark.parametrize("name", ["stream_clean_plays", "stream_sessions"])
def test_recovers_from_failure_between_sink_write_and_checkpoint_commit(
    spark, awkward_dir, monkeypatch, name
):
    catch_up = StreamingJob.catch_up

    def delete_last_commit_and_resume(job, source):
        catch_up(job, source)
        for commits_dir in Path(job.folder).glob("progress/*/commits"):
            last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
            (commits_dir / str(last_batch_id)).unlink()
        catch_up(job, source)

    monkeypatch.setattr(StreamingJob, "catch_up", delete_last_commit_and_resume)
    expected = run_sql(getattr(streams, f"{name.upper()}_SQL"), awkward_dir)
    assert_same_rows(getattr(streams, name)(spark, awkward_dir), expected)


@pytest.mark.parametrize("deliveries", [1, 6])
def test_sessions_do_not_depend_on_batch_sizes(
    spark, awkward_dir, tmp_path, deliveries
):
    job = SessionStream(
        spark, str(tmp_path), read_table(spark, awkward_dir, "profiles")
    )
    result = replay(job, read_table(spark, awkward_dir, "play_feed"), deliveries)
    assert_same_rows(result, run_sql(streams.STREAM_SESSIONS_SQL, awkward_dir))


def test_sessions_match_reference_sql_with_cluster_config(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(base, "_ON_ONE_MACHINE", base._ON_A_CLUSTER)
    expected = run_sql(streams.STREAM_SESSIONS_SQL, awkward_dir)
    assert_same_rows(streams.stream_sessions(spark, awkward_dir), expected)


def test_session_stays_open_until_watermark_passes_session_gap(
    spark, tmp_path, profiles
):
    job = SessionStream(spark, str(tmp_path), profiles)
    land_and_process_plays(job, ("u", 0, 0, "t"), ("v", DAY + 1200, DAY + 1200, "t"))
    assert job.closed_sessions().isEmpty()
    land_and_process_plays(
        job, ("u", 1200, DAY + 1200, "t"), ("v", DAY + 2403, DAY + 2403, "t")
    )
    assert collect_sorted_rows(job.closed_sessions()) == [
        ("u", timestamp_at(0), timestamp_at(1200), 1200, 2)
    ]
    assert [row[0] for row in collect_sorted_rows(job.open_sessions())] == ["v", "v"]


def test_any_incoming_record_closes_expired_sessions(spark, tmp_path, profiles):
    job = SessionStream(spark, str(tmp_path), profiles)
    land_and_process_plays(job, ("u", 0, 0, "t"), ("v", 1, 1, "t"))
    land_and_process_plays(job, ("stranger", 0, DAY + 1201, "t"))
    assert collect_sorted_rows(job.closed_sessions()) == [
        ("u", timestamp_at(0), timestamp_at(0), 0, 1)
    ]


@pytest.mark.parametrize("kind", [CleanPlayStream, DailySessionStream])
def test_new_profiles_are_loaded_while_running_and_after_restart(spark, tmp_path, kind):
    def append_profile(user):
        make_df(spark, [(user,)], "user_id string").write.parquet(
            f"{tmp_path}/profiles", mode="append"
        )

    append_profile("first")
    job = kind(spark, f"{tmp_path}/job", spark.read.parquet(f"{tmp_path}/profiles"))
    land_plays(job, ("first", 0, 0, "t"))
    queries = job.start(
        read_feed_stream(spark, f"{job.folder}/landing"),
        processingTime="200 milliseconds",
    )
    queries[0].processAllAvailable()
    append_profile("second")
    land_plays(job, ("second", 1, 1, "t"))
    for query in queries:
        query.processAllAvailable()
        query.stop()
    append_profile("third")
    land_and_process_plays(job, ("third", 2, 2, "t"))
    assert collect_sorted_rows(job.result().select("user_id")) == [
        ("first",),
        ("second",),
        ("third",),
    ]


def test_drops_duplicates_and_quarantines_late_or_future_dated_rows(
    spark, tmp_path, profiles
):
    job = CleanPlayStream(spark, str(tmp_path), profiles)
    land_and_process_plays(
        job, ("u", 0.5, 1, "t"), ("u", 300 * DAY, 2, "ahead"), ("v", DAY, DAY, "t")
    )
    land_and_process_plays(
        job, ("u", 0.5, DAY, "t"), ("u", 0, DAY, "t"), ("u", 0, DAY + 0.001, "late")
    )
    assert [row[:2] for row in collect_sorted_rows(job.result())] == [
        ("u", timestamp_at(0)),
        ("u", timestamp_at(0.5)),
        ("v", timestamp_at(DAY)),
    ]
    reasons = collect_sorted_rows(job.set_aside().select("track_id", "reason"))
    assert reasons == [("ahead", "dated_ahead"), ("late", "too_late")]


def test_session_entering_top_n_includes_its_earlier_plays(spark, tmp_path, profiles):
    job = LongestSessionSongStream(spark, str(tmp_path), profiles, sessions=1)
    land_and_process_plays(
        job, ("u", 0, 0, "led"), ("u", 1, 1, "led"), ("v", DAY - 5, DAY, "early")
    )
    land_and_process_plays(
        job, ("v", DAY + 1, DAY + 1, "late"), ("v", DAY + 2, DAY + 2, "late")
    )
    assert collect_sorted_rows(job.result()) == [("early", "n", 1), ("late", "n", 2)]


def test_closed_session_reenters_top_n_when_two_open_sessions_merge(
    spark, tmp_path, profiles
):
    job = LongestSessionSongStream(spark, str(tmp_path), profiles, sessions=2)
    old_plays = [("u", n * 5000, n * 5000, f"old{n}") for n in range(4)]
    land_and_process_plays(
        job,
        *old_plays,
        *[("v", 5 * DAY + n, 5 * DAY + n, "new") for n in (0, 1, 2000, 2001)],
    )
    assert collect_sorted_rows(job.result()) == [("new", "n", 4)]
    land_and_process_plays(job, ("v", 5 * DAY + 1000, 6 * DAY, "new"))
    assert collect_sorted_rows(job.result()) == [("new", "n", 5), ("old0", "n", 1)]
    assert collect_sorted_rows(job.contenders.read().select("track_id")) == [
        ("new",),
        ("old0",),
        ("old1",),
    ]


@pytest.mark.usefixtures("stop_after_every_write")
def test_models_update_on_closed_days_without_refitting(spark, tmp_path, profiles):
    y = 1 + np.random.default_rng(2).poisson(2, 40)
    historical_plays = [
        ("u", timestamp_at(n * DAY + k * 5000), "t", "n")
        for n, count in enumerate(y)
        for k in range(count)
    ]
    job = ForecastUpdateStream(spark, str(tmp_path), profiles)
    retry_until_done(job.prepare, make_df(spark, historical_plays, SONG_PLAY_SCHEMA))
    coefficients = job.models.read().first()["coefficients"]
    assert (
        coefficients
        == arima.extend(make_packed_series(spark, {"u": y[:38]})).first()[
            "coefficients"
        ]
    )

    last_history_day_play = ("u", 40 * DAY - 5000, 40 * DAY, "t")
    land_and_process_plays(
        job,
        last_history_day_play,
        ("u", 40 * DAY, 40 * DAY, "t"),
        ("v", 41 * DAY, 42 * DAY - 1, "t"),
    )
    assert collect_sorted_rows(job.result().select("user_id", "as_of").distinct()) == [
        ("u", day(39))
    ]

    land_and_process_plays(
        job, ("u", 41 * DAY - 1, 42 * DAY - 1, "t"), ("u", 43 * DAY, 44 * DAY, "t")
    )
    horizon_df = (
        job.result().groupBy("user_id", "as_of").agg(F.min("date"), F.count("*"))
    )
    assert collect_sorted_rows(horizon_df) == [
        (user, day(42), day(43), 90) for user in "uv"
    ]
    expected = gaussian.forecast([*y[:-1], y[-1] + 1, 2, 0, 0], coefficients, 90)[
        0
    ].clip(0)
    np.testing.assert_allclose(
        collect_series(job.result(), "forecasted_sessions")["u"][0], expected, atol=1e-6
    )


def test_returning_user_gets_bounded_fallback_forecast(spark, tmp_path, profiles):
    job = ForecastUpdateStream(spark, str(tmp_path), profiles)
    job.prepare(
        make_df(spark, [("u", timestamp_at(0), "t", "n")], SONG_PLAY_SCHEMA),
        int(timestamp_at(200 * DAY).timestamp()),
    )
    land_and_process_plays(
        job, ("u", 201 * DAY, 201 * DAY, "t"), ("v", 203 * DAY, 203 * DAY, "t")
    )
    means, is_fallback = collect_series(
        job.result(), "forecasted_sessions", "is_fallback"
    )["u"]
    assert 0 < means.max() < 1 and is_fallback.all()


def test_incremental_forecasts_match_batch_forecasts(spark, awkward_dir, tmp_path):
    (as_of,) = (
        streams.stream_forecast_updates(spark, awkward_dir, str(tmp_path))
        .select("as_of")
        .first()
    )
    plays, profiles = load_dated_log(spark, awkward_dir)
    job = ForecastUpdateStream(spark, str(tmp_path / "forecast-updates"), profiles)
    feed = job.admitted(read_table(spark, awkward_dir, "play_feed"))
    daily_df = user_daily_sessions(
        plays.select(feed.columns).union(feed), profiles=profiles
    )
    dense_df = fill_calendar(
        daily_df.filter(col("date") <= as_of), USER_KEYS, SESSION_COUNT, end=lit(as_of)
    )
    models = job.models.read()
    columns = ["forecasted_sessions", "upper_bound", "is_fallback"]
    series = pack_series(dense_df, USER_KEYS, SESSION_COUNT).join(
        models.select(*USER_KEYS, "coefficients"), "user_id"
    )
    actual = collect_series(job.result(), *columns)
    expected = collect_series(forecast_sessions(series), *columns)
    assert actual.keys() == expected.keys()
    for user in actual:
        np.testing.assert_allclose(actual[user], expected[user], atol=1e-6)
    assert (
        models.agg(F.max(size("history"))).first()[0] == running.RETAINED_HISTORY_DAYS
    )


@pytest.mark.usefixtures("stop_after_every_write")
def test_each_landing_file_is_loaded_once(spark, tmp_path):
    # The malformed lines are synthetic test data.
    valid_line = "u\t2024-03-04T00:00:00Z\t\t\tt\tn"
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for name, lines in {
        "a.tsv": [valid_line, valid_line, "u\tsoon"],
        "b.tsv": [" ", valid_line],
    }.items():
        (landing_dir / name).write_text("\n".join(lines))
        for _ in range(2):
            loader = QuarantiningLoader(spark, str(tmp_path / "strict"))
            stream = PlayFileStream(spark, str(tmp_path / "lenient"))
            for job in (loader, stream):
                retry_until_done(
                    job.catch_up, read_lines_stream(spark, str(landing_dir))
                )
    assert (
        collect_sorted_rows(loader.plays.read().select("ts"))
        == [(timestamp_at(0),)] * 3
    )
    assert collect_sorted_rows(loader.quarantine.read()) == [
        ("a.tsv", "u\tsoon", "field_count"),
        ("b.tsv", " ", "blank"),
    ]
    assert collect_sorted_rows(stream.result().select("ts")) == [
        (None,),
        *[(timestamp_at(0),)] * 3,
    ]
