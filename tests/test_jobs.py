"""Test jobs end to end through the CLI, from input files to output."""

import csv
import logging
import shutil

import pyarrow.parquet as pq
import pytest

from earshot.cli import main
from tests.support import WEEKLY_PATTERN, timestamp_at, day

pytestmark = pytest.mark.usefixtures("spark")


def run(work_dir, command, plays, *options):
    lines = [
        f"{user}\t{timestamp_at(s):%Y-%m-%dT%H:%M:%SZ}\t\t\t{track}\tSong, {track}"
        for user, s, track in plays
    ]
    (work_dir / "plays.tsv").write_text("\n".join(lines))
    (work_dir / "profiles.tsv").write_text("#id\tgender\tage\tcountry\tsignup\nu\nv\n")
    main(
        [
            command,
            *(str(work_dir / name) for name in ("plays.tsv", "profiles.tsv", "out")),
            *options,
        ]
    )


def report(output_dir):
    """Read a directory of CSV part files with a standard CSV reader and return the header and records."""
    parts = [
        list(csv.reader(part.read_text().splitlines()))
        for part in sorted(output_dir.glob("*.csv"))
    ]
    return parts[0][0], [record for part in parts for record in part[1:]]


def make_weekly_plays(days):
    return [
        ("u", n * 86400 + k * 5000, "t")
        for n in range(days)
        for k in range(WEEKLY_PATTERN[n % 7])
    ]


def test_top_songs_are_written_in_order_and_overwritten_on_rerun(tmp_path):
    plays = [
        ("u", 0, "a"),
        ("u", 60, "b"),
        ("u", 120, "b"),
        ("v", 0, "c"),
        ("v", 5, "c"),
    ]
    plays += [("stranger", n, "d") for n in range(9)]
    run(tmp_path, "top-songs", plays, "--sessions", "1")
    header, records = report(tmp_path / "out" / "top_songs")
    assert header == ["track_id", "track_name", "play_count"]
    assert records == [["b", "Song, b", "2"], ["a", "Song, a", "1"]]
    run(tmp_path, "top-songs", plays, "--sessions", "1", "--gap-sec", "30")
    assert report(tmp_path / "out" / "top_songs")[1] == [["c", "Song, c", "2"]]


def test_forecast_job_runs_backtest_unless_history_is_too_short(tmp_path, caplog):
    caplog.set_level(logging.INFO, "earshot")
    run(
        tmp_path,
        "forecast",
        make_weekly_plays(60) + [("v", n, "t") for n in range(500)],
    )
    header, backtest = report(tmp_path / "out" / "backtest")
    assert header == [
        "user_id",
        "date",
        "actual_sessions",
        "predicted_sessions",
        "absolute_error",
    ]
    assert [record[1] for record in backtest] == [str(day(n)) for n in range(30, 60)]
    assert "0.0000 sessions" in caplog.text
    header, forecast = report(tmp_path / "out" / "forecast")
    assert header == [
        "user_id",
        "date",
        "forecasted_sessions",
        "lower_bound",
        "upper_bound",
    ]
    assert forecast == [
        ["u", str(day(n)), *[f"{WEEKLY_PATTERN[n % 7]}.0"] * 3] for n in range(60, 150)
    ]

    run(tmp_path, "forecast", make_weekly_plays(30), "--horizon-days", "5")
    assert "Skipped the backtest" in caplog.text
    assert report(tmp_path / "out" / "backtest")[1] == []
    assert len(report(tmp_path / "out" / "forecast")[1]) == 5


def test_lists_and_runs_builtin_queries(tmp_path, data_dir, capsys):
    main(["list"])
    assert "top_songs: Rank the 10 most played songs" in capsys.readouterr().out
    main(["query", "top_songs", data_dir, "--output-path", str(tmp_path)])
    assert pq.read_table(tmp_path / "top_songs").num_rows == 10


def test_daily_sessions_query_filters_by_user_id(tmp_path, awkward_dir):
    for user, is_known in {"u ": True, "stranger": False}.items():
        main(
            [
                "query",
                "daily_sessions_for_user",
                awkward_dir,
                "--user-id",
                user,
                "--output-path",
                str(tmp_path),
            ]
        )
        dates = (
            pq.read_table(tmp_path / "daily_sessions_for_user")["date"]
            .drop_null()
            .to_pylist()
        )
        assert bool(dates) == is_known and dates == sorted(dates)


def test_load_and_stream_commands_ingest_landing_files(tmp_path, data_dir, capsys):
    tsv_dir = tmp_path / "files"
    feed_dir = tmp_path / "feed"
    for landing_dir in (tsv_dir, feed_dir):
        landing_dir.mkdir()
    (tsv_dir / "a.tsv").write_text("u\t2024-03-04T00:00:00Z\t\t\tt\tn")
    shutil.copy(f"{data_dir}/play_feed.parquet", feed_dir)
    main(["load", str(tsv_dir), str(tmp_path / "loaded")])
    assert "accepted" in capsys.readouterr().out
    main(
        [
            "stream",
            "daily-sessions",
            str(feed_dir),
            f"{data_dir}/profiles.parquet",
            str(tmp_path / "daily"),
        ]
    )
    assert "2024-07" in capsys.readouterr().out
