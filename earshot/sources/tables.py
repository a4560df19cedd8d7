"""Schemas and a Parquet reader for the input tables."""

from pyspark.sql import DataFrame, SparkSession

PLAY_SCHEMA = (
    "user_id string, ts timestamp, artist_id string, artist_name string, "
    "track_id string, track_name string"
)
PROFILE_SCHEMA = (
    "user_id string, gender string, age string, country string, signup string"
)
FEED_SCHEMA = f"feed_id bigint, received_at timestamp, {PLAY_SCHEMA}"
LINE_SCHEMA = "line_id bigint, file_name string, line_text string"

_SCHEMAS = {
    "plays": PLAY_SCHEMA,
    "profiles": PROFILE_SCHEMA,
    "play_feed": FEED_SCHEMA,
    "profile_changes": f"change_id bigint, changed_at timestamp, change_kind string, {PROFILE_SCHEMA}",
    "play_lines": LINE_SCHEMA,
    "profile_lines": LINE_SCHEMA,
    "countries": "country string, utc_offset_min int",
    "holidays": "country string, holiday_date date, holiday_name string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or folder ``<data_dir>/<name>.parquet``, inferring the schema if none is declared."""
    reader = spark.read.schema(_SCHEMAS[name]) if name in _SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")
