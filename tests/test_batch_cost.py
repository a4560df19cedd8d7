"""Test job I/O cost: rows read and written for a small batch must not depend on history size."""

from collections import Counter
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from earshot.incremental.sessions import SessionStore
from earshot.plans.cleaning import top_songs_after_repair
from earshot.plans.incremental import merge_feed_into_log, upsert_sessions
from earshot.plans.sessions import song_transitions
from earshot.runtime import settings
from earshot.sources.tables import FEED_SCHEMA
from earshot.streaming.charts import LongestSessionSongStream
from earshot.streaming.forecasts import ForecastMonitor, ForecastUpdateStream
from tests.support import timestamp_at, make_df

DAY = 86400
USERS = [f"u{number}" for number in range(20)]


@pytest.fixture
def scanned(spark, monkeypatch):
    """Record the files selected after partition pruning by each scan that feeds a Parquet write."""
    original_write = DataFrameWriter.parquet
    files = []

    def record_and_write(writer, *args, **kwargs):
        with settings(
            spark, {"spark.sql.optimizer.dynamicPartitionPruning.enabled": "false"}
        ):
            leaves = writer._df._jdf.queryExecution().sparkPlan().collectLeaves()
        for leaf in (leaves.apply(index) for index in range(leaves.size())):
            if leaf.getClass().getSimpleName() == "FileSourceScanExec":
                selected = leaf.selectedPartitions().toPartitionArray()
                files.extend(
                    unquote(urlparse(part.urlEncodedPath()).path) for part in selected
                )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return files


def feed(spark, users, seconds):
    return make_df(
        spark,
        [
            (0, timestamp_at(t), user, timestamp_at(t), None, None, "t", "n")
            for user in users
            for t in seconds
        ],
        FEED_SCHEMA,
    )


def get_job_steps(name, spark, work_dir):
    """Return a job's callables for the initial load and for one incremental batch."""
    profiles = make_df(spark, zip(USERS), "user_id string")
    if name == "session store":
        store = SessionStore(spark, work_dir)
        return store.build, lambda plays: store.apply(1, plays)
    if name == "forecast updates":
        job = ForecastUpdateStream(spark, work_dir, profiles, horizon=1)
        return job.prepare, lambda plays: job._take_in(plays, 0)
    publish = {
        "monitor": ForecastMonitor(
            spark, work_dir, profiles, expected=[1.0] * 7
        ).publish,
        "top songs": LongestSessionSongStream(
            spark, work_dir, profiles, sessions=5
        )._publish,
    }[name]
    return lambda plays: publish(plays, 0), lambda plays: publish(plays, 1)


@pytest.mark.parametrize(
    "name, days",
    [("session store", 30), ("forecast updates", 30), ("monitor", 3), ("top songs", 3)],
)
def test_batch_cost_is_independent_of_history_size(
    spark, tmp_path, scanned, name, days
):
    costs = []
    for history_days in (days, 10 * days):
        work_dir = tmp_path / str(history_days)
        build, apply = get_job_steps(name, spark, str(work_dir))
        build(feed(spark, USERS, range(-history_days * DAY, 0, DAY // 4)))
        existing_files = set(work_dir.rglob("*.parquet"))
        scanned.clear()
        apply(feed(spark, USERS[-2:], [-DAY // 4 + 60, 60]))
        read_files = [path for path in scanned if path.startswith(str(work_dir))]
        written_files = set(work_dir.rglob("*.parquet")) - existing_files
        costs.append(
            [
                sum(pq.read_metadata(path).num_rows for path in files)
                for files in (read_files, written_files)
            ]
        )
    assert min(costs[0]) > 0 and costs[1] == costs[0]


def max_scan_count(scanned, path_fragment):
    return max(Counter(path for path in scanned if path_fragment in path).values())


def test_feed_merge_scans_each_batch_and_stored_log_once(
    spark, awkward_dir, tmp_path, scanned
):
    merge_feed_into_log(spark, awkward_dir, str(tmp_path))
    assert max_scan_count(scanned, "/play-log/snapshots/") == 1
    assert (
        max_scan_count(scanned, "/play_feed.parquet")
        == len(list(tmp_path.glob("play-log/changes/*/version=*")))
        == 3
    )


def test_session_upsert_avoids_redundant_scans(spark, awkward_dir, tmp_path, scanned):
    upsert_sessions(spark, awkward_dir, str(tmp_path)).write.parquet(
        f"{tmp_path}/result"
    )
    # Existing plays are scanned for sessionization and lookup; existing sessions for three batches and the report.
    assert max_scan_count(scanned, "/plays/snapshots/") == 2
    assert max_scan_count(scanned, "/sessions/snapshots/") <= 4
    assert max_scan_count(scanned, "/play_feed.parquet") == 3
    assert max_scan_count(scanned, "/plays/changes/era=0/version=3/") == 1


@pytest.mark.parametrize("user, scans", [("'shared'", 3), ("string(id)", 2)])
def test_transitions_plan_in_one_scan_and_rescan_only_for_skewed_users(
    spark, tmp_path, scanned, monkeypatch, user, scans
):
    plays = spark.range(5000, numPartitions=1).selectExpr(
        f"{user} AS user_id",
        "timestamp_seconds(id) AS ts",
        "'t' AS track_id",
        "'n' AS track_name",
    )
    plays.write.parquet(f"{tmp_path}/plays.parquet")
    plays.select("user_id").write.parquet(f"{tmp_path}/profiles.parquet")
    original_count = type(plays).count
    monkeypatch.setattr(
        type(plays),
        "count",
        lambda df: scanned.extend(df.inputFiles()) or original_count(df),
    )
    song_transitions(spark, str(tmp_path))
    assert sum("/plays.parquet/" in path for path in scanned) == scans


def test_top_songs_after_repair_scans_plays_twice(spark, awkward_dir, scanned):
    top_songs_df = top_songs_after_repair(spark, awkward_dir)
    assert (
        sum(
            path.endswith("plays.parquet")
            for path in [*scanned, *top_songs_df.inputFiles()]
        )
        == 2
    )
