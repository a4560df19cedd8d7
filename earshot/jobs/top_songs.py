"""Rank the most played songs in the longest listening sessions."""

from pyspark.sql import DataFrame, SparkSession

from earshot.operators.cleaning import filter_complete_plays
from earshot.operators.rankings import (
    DEFAULT_SESSIONS,
    DEFAULT_SONGS,
    LengthMetric,
    get_longest_session_plays,
    top_songs,
)
from earshot.operators.sessions import DEFAULT_GAP_SEC
from earshot.sources.csv_reports import publish_csv
from earshot.sources.tsv import read_plays, read_profiles


def run(
    spark: SparkSession,
    plays_path: str,
    profiles_path: str,
    output_path: str,
    gap_sec: int = DEFAULT_GAP_SEC,
    sessions: int = DEFAULT_SESSIONS,
    songs: int = DEFAULT_SONGS,
    by: LengthMetric = "track_count",
    iso_times: bool = False,
) -> DataFrame:
    """Write the ranking, most played first, as CSV to ``<output_path>/top_songs``."""
    plays = filter_complete_plays(read_plays(spark, plays_path, iso_times))
    profiles = read_profiles(spark, profiles_path)
    longest_session_plays = get_longest_session_plays(
        plays, sessions, by, gap_sec, profiles=profiles
    )
    return publish_csv(
        top_songs(longest_session_plays, songs), f"{output_path}/top_songs"
    )
