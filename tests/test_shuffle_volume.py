"""Test the shuffle volume of jobs whose lookup tables are too large to broadcast."""

from contextlib import suppress
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, nullif, timestamp_seconds

from earshot.incremental.play_log import PlayLog
from earshot.operators import relational
from earshot.operators.sequences import count_track_transitions
from earshot.plans.incremental import upsert_sessions
from earshot.runtime import settings
from tests.support import SONG_PLAY_SCHEMA, make_df, collect_sorted_rows


@pytest.fixture
def plays(spark):
    """Return plays for 40 users, with long synthetic track IDs designed to compress poorly."""
    return spark.range(0, 40_000, numPartitions=2).selectExpr(
        "'u' || (id div 1000) AS user_id",
        "timestamp_seconds(id * 10) AS ts",
        "sha2(string(id % 1000), 512) || sha2(string(-1 - id % 1000), 512) AS track_id",
        "string(id % 1000) AS track_name",
    )


@pytest.fixture
def times_shuffled(spark, plays):
    """Return a function that runs an action and reports its shuffle bytes relative to a full shuffle of ``plays``."""
    local_dirs = list(
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def get_shuffle_file_sizes():
        file_sizes = {}
        for path in (
            path
            for local_dir in local_dirs
            for path in Path(local_dir).glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                file_sizes[path] = path.stat().st_size
        return file_sizes

    def measure_shuffle_bytes(action):
        existing_files = get_shuffle_file_sizes()
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            action()
        return sum(
            size
            for path, size in get_shuffle_file_sizes().items()
            if path not in existing_files
        )

    repartitioned_df = plays.repartition("user_id")
    baseline_bytes = measure_shuffle_bytes(repartitioned_df.toArrow)
    return lambda action: measure_shuffle_bytes(action) / baseline_bytes


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(10_000).select(nullif("id", lit(0)).alias("id"))
    keys_df = make_df(spark, [(None,), (7,), (7,), (9000,), (-5,)], "id int")
    assert collect_sorted_rows(relational.apply_bloom_filter(df, keys_df)) == [
        (None,),
        (7,),
        (9000,),
    ]


def test_play_log_is_shuffled_once_on_build_and_not_on_merge(
    spark, tmp_path, plays, times_shuffled
):
    play_log = PlayLog(spark, str(tmp_path), SONG_PLAY_SCHEMA)
    existing_plays = plays.filter("unix_seconds(ts) % 1990 = 0")
    new_plays = existing_plays.withColumn("track_name", lit("other"))
    assert times_shuffled(lambda: play_log.build(plays)) < 1.3
    assert (
        times_shuffled(lambda: play_log.merge(1, existing_plays.union(new_plays))) < 0.1
    )
    assert collect_sorted_rows(
        play_log.table.written_in(1).drop("fingerprint")
    ) == collect_sorted_rows(new_plays)


def test_upsert_sessions_shuffles_plays_once(spark, tmp_path, plays, times_shuffled):
    late_plays = plays.filter("unix_seconds(ts) % 10000 = 0").withColumn(
        "track_name", lit("other")
    )
    plays.write.parquet(f"{tmp_path}/plays.parquet")
    late_plays.withColumn("received_at", timestamp_seconds(lit(0))).write.parquet(
        f"{tmp_path}/play_feed.parquet"
    )
    late_plays.select(nullif("user_id", lit("u0")).alias("user_id")).write.parquet(
        f"{tmp_path}/profiles.parquet"
    )
    changes = []
    assert (
        times_shuffled(
            lambda: changes.extend(upsert_sessions(spark, str(tmp_path)).collect())
        )
        < 1.3
    )
    actual = sorted((row.user_id, row.action, row.track_count) for row in changes)
    assert actual == sorted((f"u{i}", "update", 1001) for i in range(1, 40))


def test_transitions_shuffle_plays_once_then_only_track_pairs(plays, times_shuffled):
    transitions = []
    assert (
        times_shuffled(
            lambda: transitions.extend(
                count_track_transitions(plays, profiles=plays).collect()
            )
        )
        < 1.6
    )
    assert [row[2:] for row in transitions] == [(40, 40, 1.0)] * 999
