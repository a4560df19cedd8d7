"""Queries that read and write text files. Raw exports are first unpacked from their archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from earshot.jobs import top_songs, top_user_forecast
from earshot.operators.cleaning import is_complete, filter_known_users
from earshot.operators.daily import with_date
from earshot.operators.rankings import song_counts
from earshot.plans.inputs import IS_CLEAN_SQL, load_complete_log, session_tables_sql
from earshot.plans.rankings import SELECT_TOP_SONGS_IN_LONGEST_SESSIONS
from earshot.runtime import get_work_folder
from earshot.sources import tsv
from earshot.sources.csv_reports import publish_csv
from earshot.sources.tables import read_table
from earshot.sources.text_files import unpack_lines, read_lines_stream
from earshot.streaming.ingest import PlayFileStream, QuarantiningLoader


def _unpack_archive(spark: SparkSession, data_dir: str, table_name: str) -> str:
    folder = get_work_folder(spark, table_name)
    unpack_lines(read_table(spark, data_dir, table_name), folder)
    return folder


def read_plays_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read headerless play files into the typed six-column schema, tolerating malformed lines."""
    return tsv.read_plays(spark, _unpack_archive(spark, data_dir, "play_lines"))


_PLAY_TIME_SQL = r"""
    CASE WHEN regexp_full_match(f[2], '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
         THEN try_strptime(f[2], '%Y-%m-%dT%H:%M:%SZ') AT TIME ZONE 'UTC' END"""
READ_PLAYS_TSV_SQL = rf"""
SELECT nullif(f[1], '') AS user_id, {_PLAY_TIME_SQL} AS ts, nullif(f[3], '') AS artist_id,
    nullif(f[4], '') AS artist_name, nullif(f[5], '') AS track_id, nullif(f[6], '') AS track_name
FROM (SELECT string_split(line_text, chr(9)) AS f FROM play_lines
      WHERE regexp_matches(line_text, '\S'))"""


def read_profiles_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read profile files using their header row, keeping every column as a string."""
    return tsv.read_profiles(spark, _unpack_archive(spark, data_dir, "profile_lines"))


READ_PROFILES_TSV_SQL = r"""
SELECT nullif(f[1], '') AS user_id, nullif(f[2], '') AS gender, nullif(f[3], '') AS age,
    nullif(f[4], '') AS country, nullif(f[5], '') AS signup
FROM (SELECT string_split(line_text, chr(9)) AS f FROM profile_lines
      WHERE regexp_matches(line_text, '\S'))
WHERE f[:5] <> ['#id', 'gender', 'age', 'country', 'signup']"""


def load_plays_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load play files once into a typed table, quarantine invalid lines, and count outcomes per file."""
    loader = QuarantiningLoader(spark, get_work_folder(spark, "play-load"))
    loader.catch_up(
        read_lines_stream(spark, _unpack_archive(spark, data_dir, "play_lines"))
    )
    return loader.result()


LOAD_PLAYS_WITH_QUARANTINE_SQL = f"""
SELECT file_name,
    CASE WHEN trim(line_text, ' ') = '' THEN 'blank'
         WHEN len(f) <> 6 THEN 'field_count'
         WHEN {_PLAY_TIME_SQL} IS NULL THEN 'bad_time'
         WHEN '' IN (f[1], f[5], f[6]) THEN 'missing_required' ELSE 'accepted' END AS verdict,
    count(*) AS line_count
FROM (SELECT *, string_split(line_text, chr(9)) AS f FROM play_lines) GROUP BY ALL"""


def stream_play_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest incoming play files exactly once, and return total and complete play counts per date."""
    stream = PlayFileStream(spark, get_work_folder(spark, "play-files"))
    stream.catch_up(
        read_lines_stream(spark, _unpack_archive(spark, data_dir, "play_lines"))
    )
    agg_exprs = [
        count("*").alias("play_count"),
        count_if(is_complete()).alias("complete_count"),
    ]
    return with_date(stream.result()).groupBy("date").agg(*agg_exprs)


STREAM_PLAY_FILES_SQL = f"""
SELECT (ts AT TIME ZONE 'UTC')::DATE AS date, count(*) AS play_count,
    count(user_id || track_id || track_name) AS complete_count
FROM ({READ_PLAYS_TSV_SQL}) GROUP BY ALL"""


def song_counts_csv_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write play counts per song to CSV and return the rows read back from the output."""
    counts = song_counts(filter_known_users(*load_complete_log(spark, data_dir)))
    return publish_csv(counts, get_work_folder(spark, "song-counts", output))


SONG_COUNTS_CSV_EXPORT_SQL = f"""
SELECT track_id, track_name, count(*) AS play_count FROM plays WHERE {IS_CLEAN_SQL} GROUP BY ALL"""


def top_songs_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank the top 10 songs in the 50 longest sessions, end to end from raw files to CSV."""
    plays_dir, profiles_dir = (
        _unpack_archive(spark, data_dir, name)
        for name in ("play_lines", "profile_lines")
    )
    return top_songs.run(
        spark, plays_dir, profiles_dir, get_work_folder(spark, "top-songs", output)
    )


TOP_SONGS_JOB_SQL = f"""
WITH profiles AS ({READ_PROFILES_TSV_SQL}),
{session_tables_sql(f"FROM ({READ_PLAYS_TSV_SQL}) WHERE {IS_CLEAN_SQL}")}
{SELECT_TOP_SONGS_IN_LONGEST_SESSIONS}"""


def top_user_forecast_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backtest and forecast the user with the most sessions, end to end from raw files to CSV."""
    plays_dir, profiles_dir = (
        _unpack_archive(spark, data_dir, name)
        for name in ("play_lines", "profile_lines")
    )
    output = get_work_folder(spark, "top-user-forecast", output)
    return top_user_forecast.run(spark, plays_dir, profiles_dir, output).forecast
