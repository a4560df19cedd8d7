"""Test sketch estimates against exact results, including inputs that exceed sketch capacity."""

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, col, date_add, lit, when

from earshot.operators import sketches
from earshot.plans import audience
from earshot.plans.files import SONG_COUNTS_CSV_EXPORT_SQL
from earshot.plans.inputs import WITH_DATED_SESSIONS
from tests.support import day, collect_sorted_rows, run_sql


def test_distinct_counts_per_period(spark, data_dir):
    sql = f"""{WITH_DATED_SESSIONS}
        SELECT level, if(level = 'all', min(date), period), count(*), count(DISTINCT user_id),
            count(DISTINCT (track_id, track_name))
        FROM (SELECT *, unnest(['day', 'month', 'all']) AS level,
                  unnest([date, date_trunc('month', date)::DATE, NULL]) AS period FROM labelled)
        GROUP BY level, period"""
    actual = collect_sorted_rows(audience.approx_distinct_listeners(spark, data_dir))
    expected = collect_sorted_rows(run_sql(sql, data_dir))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    np.testing.assert_allclose(
        [row[3:] for row in actual], [row[3:] for row in expected], rtol=0.05
    )


def test_high_cardinality_estimates_are_unaffected_by_duplicates(spark):
    plays = spark.range(120_000).select(
        (col("id") % 50_000).cast("string").alias("user_id"),
        date_add(lit(day(0)), (col("id") % 3).cast("int")).alias("date"),
        col("id").cast("string").alias("track_id"),
        lit("").alias("track_name"),
    )
    estimates, estimates_with_duplicates = (
        collect_sorted_rows(
            sketches.roll_up_audience(sketches.build_daily_audience_sketches(df)).drop(
                "play_count"
            )
        )
        for df in (plays.coalesce(1), plays.union(plays).repartition(7))
    )
    assert estimates == estimates_with_duplicates
    assert estimates[0][2:] == pytest.approx((50_000, 120_000), rel=0.05)


def test_quantiles_are_within_rank_error_bound(spark, data_dir):
    sql = f"""{WITH_DATED_SESSIONS}
        SELECT date_trunc('month', date)::DATE, list_sort(list(duration)), list_sort(list(track_count))
        FROM sessions GROUP BY 1"""
    values_by_month = {
        month: values for month, *values in collect_sorted_rows(run_sql(sql, data_dir))
    }
    rows = collect_sorted_rows(audience.approx_session_quantiles(spark, data_dir))
    assert [row[:2] for row in rows] == [
        (month, p) for month in values_by_month for p in (50, 90, 99)
    ]
    for month, percentile, count, *estimates in rows:
        for values, estimate in zip(values_by_month[month], estimates):
            ranks = np.flatnonzero(np.array(values) == estimate) + 1
            assert count == len(values)
            assert np.abs(ranks - count * percentile / 100).min() <= 0.001 * count + 1


def assert_frequent_songs(approximate, exact):
    counts = {row[:2]: row[2] for row in collect_sorted_rows(exact)}
    total = sum(counts.values())
    rows = collect_sorted_rows(approximate)
    assert {song for song, n in counts.items() if n >= 0.001 * total} <= {
        row[:2] for row in rows
    }
    for *song, estimate, total_plays in rows:
        assert total_plays == total and counts[tuple(song)] >= 0.0008 * total
        assert abs(estimate - counts[tuple(song)]) <= 0.0002 * total


@pytest.mark.parametrize("tables", ["awkward_dir", "data_dir"])
def test_frequent_songs_are_within_error_bounds(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    exact = run_sql(SONG_COUNTS_CSV_EXPORT_SQL, input_dir)
    assert_frequent_songs(audience.approx_heavy_songs(spark, input_dir), exact)


def test_frequent_songs_when_cardinality_exceeds_sketch_capacity(spark):
    heavy_hitter_id = when(col("id") % 1000 < 3, -(col("id") % 1000)).when(
        col("id") % 1300 == 7, -7
    )
    plays = spark.range(0, 300_000, numPartitions=3).select(
        coalesce(heavy_hitter_id, "id").cast("string").alias("track_id"),
        lit("a:b").alias("track_name"),
    )
    assert_frequent_songs(
        sketches.find_frequent_songs(plays), plays.groupBy(*plays.columns).count()
    )
