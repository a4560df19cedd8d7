"""Test the physical plan properties that determine whether a query scales on a cluster."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5, spark_partition_id, when

from earshot.operators import cleaning
from earshot.operators.cleaning import filter_known_users
from earshot.operators.rankings import longest_session_spans
from earshot.operators.sequences import _build_session_steps
from earshot.operators.sessions import aggregate_activity_slots, sessionize
from earshot.plans import rankings, series, sessions
from earshot.plans.inputs import load_complete_log
from earshot.runtime import settings
from earshot.sources.tsv import read_plays
from earshot.streaming.feed import read_feed_stream
from earshot.streaming.ingest import CleanPlayStream
from tests.support import assert_same_rows, make_df, collect_sorted_rows

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
TINY_PARTITIONS = NO_BROADCAST | {
    "spark.sql.shuffle.partitions": "24",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}
UNCOALESCED_PARTITIONS = TINY_PARTITIONS | {
    "spark.sql.adaptive.coalescePartitions.enabled": "false"
}


def executed_plan(df):
    df.toArrow()
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
        return df._jdf.queryExecution().executedPlan().finalPhysicalPlan().toString()


def get_shuffle_inputs(plan):
    return set(
        re.findall(
            r"Exchange hashpartitioning.*\n[^A-Z]*(\w+)",
            plan.split("== Initial Plan ==")[0],
        )
    )


@pytest.fixture
def lopsided(spark):
    """Return skewed plays where half the rows share one user and one timestamp."""
    is_hot_key = col("id") % 2 == 0
    return spark.range(0, 60_000, numPartitions=6).select(
        when(is_hot_key, -1).otherwise(col("id") % 3001).alias("user_id"),
        when(is_hot_key, 0).otherwise(col("id")).alias("ts"),
        md5(col("id").cast("string")).alias("track_id"),
    )


def test_slot_count_is_bounded_by_time_range_not_play_count(spark):
    single_day_plays = spark.range(500_000).select(
        lit("u").alias("user_id"), (col("id") % 86400).alias("ts")
    )
    assert aggregate_activity_slots(single_day_plays).count() == 72


def test_stream_handles_user_skew_automatically_and_deduplicates(
    spark, lopsided, tmp_path
):
    plans = []

    class PlanCapturingStream(CleanPlayStream):
        def admitted(self, batch):
            plans.append(executed_plan(super().admitted(batch).distinct()))
            return super().admitted(batch)

    plays = lopsided.selectExpr(
        "string(user_id)",
        "timestamp_seconds(ts) AS ts",
        "left(track_id, 3) AS track_id",
    )
    plays.withColumns({"received_at": col("ts"), "track_name": lit("n")}).write.parquet(
        f"{tmp_path}/feed"
    )
    with settings(spark, TINY_PARTITIONS):
        PlanCapturingStream(spark, f"{tmp_path}/job", plays.select("user_id")).catch_up(
            read_feed_stream(spark, f"{tmp_path}/feed")
        )
    assert "skew=true" in plans[0] and not re.search("Python|Arrow", plans[0])
    assert (
        spark.read.parquet(f"{tmp_path}/job/admitted/0").dropna().count()
        == plays.distinct().count()
    )


def test_skewed_slot_steps_are_sorted_across_partitions(spark, lopsided):
    with settings(spark, UNCOALESCED_PARTITIONS):
        steps = _build_session_steps(lopsided, ["track_id"], 1200, None).filter(
            "user_id = -1"
        )
        steps = steps.select(
            "track_id", col("previous.track_id").alias("before"), spark_partition_id()
        ).collect()
    tracks, previous_tracks, partition_ids = zip(*sorted(steps))
    assert previous_tracks == (None, *tracks[:-1]) and len(tracks) == 30_000
    assert max(Counter(partition_ids).values()) < 5000


def test_null_timestamp_plays_with_common_prefix_are_numbered_across_partitions(spark):
    plays = spark.range(20_000).selectExpr(
        "'u' AS user_id", "timestamp(NULL) AS ts", "'trk_' || id AS track_id"
    )
    with settings(spark, UNCOALESCED_PARTITIONS):
        sessionized_df = sessionize(plays)
    assert [
        row[1]
        for row in collect_sorted_rows(sessionized_df.select("track_id", "session_no"))
    ] == list(range(1, 20_001))
    range_counts = (
        spark.read.parquet(*sessionized_df.inputFiles()).groupBy("_range").count()
    )
    assert range_counts.agg(F.max("count")).first()[0] < 2000


def test_sessionize_uses_skew_join_for_skewed_slot(spark, lopsided):
    with settings(spark, TINY_PARTITIONS):
        assert "skew=true" in executed_plan(sessionize(lopsided))


def test_cleaning_uses_skew_join_even_before_per_user_aggregation(spark, lopsided):
    known_user_plays = filter_known_users(
        lopsided, spark.range(-1, 3000).toDF("user_id")
    )
    with settings(spark, TINY_PARTITIONS):
        assert "skew=true" in executed_plan(
            known_user_plays.groupBy("user_id").agg(F.max("track_id"))
        )


def test_bulk_cleaning_deduplicates_users_before_join(spark, monkeypatch):
    plays = make_df(spark, zip(["u", "u", "stranger", "", None]), "user_id string")
    profiles = make_df(spark, zip(["u", "u", "", None]), "user_id string")
    plans = []
    monkeypatch.setattr(
        cleaning, "materialize", lambda df: plans.append(df._jdf.queryExecution()) or df
    )
    assert collect_sorted_rows(filter_known_users(plays, profiles, bulk=True)) == [
        ("",),
        ("u",),
        ("u",),
    ]
    assert re.search(r"Join.*\n\W*Aggregate", plans[0].optimizedPlan().toString())


def test_session_ranking_shuffles_only_aggregates_and_rescans_only_selected_users(
    spark, data_dir
):
    plays, profiles = load_complete_log(spark, data_dir)
    with settings(spark, NO_BROADCAST):
        spans_plan = executed_plan(longest_session_spans(plays, profiles=profiles))
        top_songs_plan = executed_plan(
            rankings.top_songs_in_longest_sessions(spark, data_dir)
        )
    assert (
        get_shuffle_inputs(spans_plan)
        == get_shuffle_inputs(top_songs_plan)
        == {"HashAggregate"}
    )
    assert (
        "TakeOrderedAndProject(limit=50" in spans_plan
        and "artist_name" not in spans_plan + top_songs_plan
    )
    assert top_songs_plan.count("FileScan") == 1 and "In(user_id" in top_songs_plan


def test_user_filter_is_pushed_below_tsv_parsing(spark, tmp_path):
    (tmp_path / "plays.tsv").write_text("u\t2024-03-04T00:00:00Z\t\t\tt\tn")
    plan = (
        read_plays(spark, str(tmp_path))
        .filter("user_id = 'chosen'")
        ._jdf.queryExecution()
        .optimizedPlan()
    )
    assert "chosen" in plan.toString().split("Generate")[1]


def test_local_date_query_aggregates_plays_before_shuffle(spark, data_dir):
    with settings(spark, NO_BROADCAST):
        plan = executed_plan(series.daily_sessions_local_date(spark, data_dir))
    assert plan.count("plays.parquet") == 1
    assert "partial_min" in plan.split("plays.parquet")[0].rsplit("Exchange", 1)[1]


def test_sessionize_scans_plays_twice_after_materializing_null_timestamp_rows(
    spark, data_dir
):
    with settings(spark, NO_BROADCAST):
        assert (
            executed_plan(sessions.sessionize(spark, data_dir)).count("plays.parquet")
            == 2
        )


def test_gap_filling_and_holdout_split_reuse_user_partitioning(spark, data_dir):
    with settings(spark, NO_BROADCAST):
        plan = executed_plan(series.holdout_split(spark, data_dir))
    assert plan.count("Exchange hashpartitioning") == 3


@pytest.mark.parametrize(
    "query", [sessions.sessionize, sessions.repeat_loops, series.daily_sessions]
)
def test_session_queries_run_in_jvm_and_push_down_filters(spark, data_dir, query):
    plan = executed_plan(query(spark, data_dir))
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)
    assert "IsNotNull(track_name)" in plan and "artist_name" not in plan


def test_user_filter_is_pushed_down_to_every_plays_scan(spark, data_dir):
    plays, _ = load_complete_log(spark, data_dir)
    plan = executed_plan(sessionize(plays).filter(col("user_id") == "u_00000042"))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert scans and all("EqualTo(user_id,u_00000042)" in scan for scan in scans)


@pytest.mark.parametrize("query", [sessions.sessionize, sessions.song_transitions])
def test_results_are_recomputed_after_shuffle_output_loss(spark, awkward_dir, query):
    result = query(spark, awkward_dir)
    expected = result.toArrow()
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(result, expected)
