"""Command-line interface for the two report jobs, the streaming jobs and the predefined queries."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from earshot.jobs import top_songs, top_user_forecast
from earshot.operators.rankings import DEFAULT_SESSIONS, DEFAULT_SONGS, LengthMetric
from earshot.operators.series import DEFAULT_HOLDOUT_DAYS, DEFAULT_HORIZON_DAYS
from earshot.operators.sessions import DEFAULT_GAP_SEC
from earshot.plans import all_queries
from earshot.sources.parquet import publish_parquet
from earshot.sources.text_files import read_lines_stream
from earshot.streaming.base import StreamingJob
from earshot.streaming.charts import LongestSessionSongStream, TrendingSongStream
from earshot.streaming.feed import read_feed_stream
from earshot.streaming.ingest import CleanPlayStream, QuarantiningLoader
from earshot.streaming.sessions import DailySessionStream, SessionStream

_FEED_JOBS = {
    "clean-plays": CleanPlayStream,
    "sessions": SessionStream,
    "daily-sessions": DailySessionStream,
    "trending-songs": TrendingSongStream,
    "top-songs": LongestSessionSongStream,
}


def _get_spark_session() -> SparkSession:
    """Return the SparkSession configured by ``spark-submit`` or the cluster defaults."""
    return SparkSession.builder.appName("earshot").getOrCreate()


def _run_top_songs(**options) -> None:
    """Rank the most played songs in the longest listening sessions."""
    top_songs.run(_get_spark_session(), **options).show(
        options["songs"], truncate=False
    )


def _run_forecast(**options) -> None:
    """Backtest and forecast daily session counts for the users with the most sessions."""
    top_user_forecast.run(_get_spark_session(), **options).forecast.show(truncate=False)


def _load(landing_path: str, job_path: str, every: str | None) -> None:
    """Ingest each incoming play file into a typed table exactly once, quarantining invalid lines."""
    spark = _get_spark_session()
    _execute_stream_job(
        QuarantiningLoader(spark, job_path),
        read_lines_stream(spark, landing_path),
        every,
    )


def _run_stream(
    job: str,
    landing_path: str,
    profiles_path: str,
    job_path: str,
    every: str | None,
    **options,
) -> None:
    """Run a streaming job over the live feed's Parquet files."""
    spark = _get_spark_session()
    streaming_job = _FEED_JOBS[job](
        spark, job_path, spark.read.parquet(profiles_path), **options
    )
    _execute_stream_job(streaming_job, read_feed_stream(spark, landing_path), every)


def _execute_stream_job(
    job: StreamingJob, source_df: DataFrame, every: str | None
) -> None:
    if every is None:
        job.catch_up(source_df)
        job.result().show()
    else:
        job.start(source_df, processingTime=every)
        job.spark.streams.awaitAnyTermination()


def _list_queries() -> None:
    """List the predefined queries and their descriptions."""
    for name, query in all_queries().items():
        print(f"{name}: {query.__doc__}")


def _run_query(name: str, data_dir: str, output_path: str | None, **options) -> None:
    """Run a predefined query on a directory of Parquet tables."""
    query = all_queries()[name]
    if unknown_options := options.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(f"{name} takes no {', '.join(unknown_options)}.")
    result_df = query(_get_spark_session(), data_dir, **options)
    if output_path is not None:
        result_df = publish_parquet(result_df, f"{output_path}/{name}")
    result_df.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="earshot", description="Listening-session analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable[..., None]) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    top_songs_cmd = add_command("top-songs", _run_top_songs)
    forecast_cmd = add_command("forecast", _run_forecast)
    for cmd in (top_songs_cmd, forecast_cmd):
        cmd.add_argument(
            "plays_path", help="play file or folder, tab-separated, no header"
        )
        cmd.add_argument("profiles_path", help="profile file or folder, with a header")
        cmd.add_argument(
            "output_path", help="folder below which the CSV reports are put"
        )
        cmd.add_argument("--gap-sec", type=int, default=DEFAULT_GAP_SEC)
        cmd.add_argument(
            "--iso-times",
            action="store_true",
            help="accept fractions, offsets and no zone",
        )
    top_songs_cmd.add_argument("--sessions", type=int, default=DEFAULT_SESSIONS)
    top_songs_cmd.add_argument("--songs", type=int, default=DEFAULT_SONGS)
    top_songs_cmd.add_argument(
        "--by", choices=get_args(LengthMetric), default="track_count"
    )
    forecast_cmd.add_argument("--holdout-days", type=int, default=DEFAULT_HOLDOUT_DAYS)
    forecast_cmd.add_argument("--horizon-days", type=int, default=DEFAULT_HORIZON_DAYS)
    forecast_cmd.add_argument("--users", type=int, default=1)

    load_cmd = add_command("load", _load)
    stream_cmd = add_command("stream", _run_stream)
    load_cmd.add_argument(
        "landing_path", help="folder in which tab-separated play files arrive"
    )
    stream_cmd.add_argument("job", choices=_FEED_JOBS)
    stream_cmd.add_argument(
        "landing_path", help="folder in which the feed's files arrive"
    )
    stream_cmd.add_argument("profiles_path", help="Parquet table of profiles")
    stream_cmd.add_argument("--gap-sec", type=int, default=DEFAULT_GAP_SEC)
    for streaming_cmd in (load_cmd, stream_cmd):
        streaming_cmd.add_argument(
            "job_path", help="folder for the job's tables and saved progress"
        )
        streaming_cmd.add_argument(
            "--every", help="keep running at this interval, such as '1 minute'"
        )

    add_command("list", _list_queries)
    query_cmd = add_command("query", _run_query)
    query_cmd.add_argument(
        "name", choices=all_queries(), metavar="name", help="as shown by 'list'"
    )
    query_cmd.add_argument(
        "data_dir", help="folder with plays.parquet, profiles.parquet and so on"
    )
    query_cmd.add_argument(
        "--output-path", help="store the result as the Parquet table <path>/<name>"
    )
    query_cmd.add_argument(
        "--user-id",
        default=argparse.SUPPRESS,
        help="the user for daily_sessions_for_user",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("earshot").setLevel(logging.INFO)
    options.pop("run")(**options)
