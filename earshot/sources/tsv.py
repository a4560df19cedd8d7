"""Readers for TSV exports of plays and profiles.

The exports are unquoted, so tab is the only special character: a title that starts with a quote
does not consume the following fields. A malformed line does not affect other lines. Extra fields
are dropped, and empty, missing or unparsable fields become null.

Timestamps are formatted like ``2024-03-05T18:04:09Z``. With ``iso_times``, the readers also accept
fractional seconds, and the ``Z`` may be omitted or replaced by a UTC offset.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    explode,
    get,
    lit,
    sort_array,
    split,
    substring_index,
)
from pyspark.sql.types import DataType, StructType, TimestampType

from earshot.functions.clock import parse_instant, parse_iso_instant
from earshot.functions.text import null_if_empty
from earshot.operators.relational import join_lookup
from earshot.sources.tables import PLAY_SCHEMA
from earshot.sources.text_files import read_lines

PROFILE_HEADER = ("#id", "gender", "age", "country", "signup")


def split_fields(lines: DataFrame) -> DataFrame:
    """Split ``line_text`` on tabs into a ``fields`` array column, keeping trailing empty fields."""
    # Without explode, the optimizer would inline the split and re-evaluate it in every downstream filter.
    return lines.withColumn("fields", explode(array(split("line_text", "\t"))))


def typed_fields(schema: str | StructType, iso_times: bool = False) -> list[Column]:
    """Return column expressions that cast ``fields`` to ``schema`` by position."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    parse_time = parse_iso_instant if iso_times else parse_instant

    def cast_field(position: int, data_type: DataType) -> Column:
        # Read the first field from the raw line so that filters on it can be pushed down below the split.
        text = null_if_empty(
            get("fields", position)
            if position
            else substring_index("line_text", "\t", 1)
        )
        return (
            parse_time(text)
            if isinstance(data_type, TimestampType)
            else text.try_cast(data_type)
        )

    return [
        cast_field(position, field.dataType).alias(field.name)
        for position, field in enumerate(struct_type)
    ]


def _split_nonblank_lines(lines: DataFrame) -> DataFrame:
    return split_fields(lines.filter(col("line_text").rlike(r"(?U)\S")))


def parse_by_position(
    lines: DataFrame, schema: str | StructType, iso_times: bool = False
) -> DataFrame:
    """Parse each non-blank line into a row of ``schema``. Also supports streaming DataFrames."""
    return _split_nonblank_lines(lines).select(*typed_fields(schema, iso_times))


def parse_by_header(lines: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Parse lines into the string columns ``column_names``, using each file's header for field order.

    A header is a line that starts with exactly those names, in any order. It is recognized
    anywhere in its file, so concatenated exports are supported. Files without a header are read
    in the order of ``column_names``.
    """
    records = _split_nonblank_lines(lines)
    leading_fields = F.slice("fields", 1, len(column_names))
    expected_header = lit(list(column_names))
    is_header = sort_array(leading_fields) == sort_array(expected_header)
    headers = (
        records.filter(is_header)
        .groupBy("file_name")
        .agg(F.min(leading_fields).alias("header"))
    )

    def extract_field(name: str) -> Column:
        position = (
            array_position(coalesce("header", expected_header), name).cast("int") - 1
        )
        return null_if_empty(get("fields", position)).alias(name)

    data_rows = join_lookup(records.filter(~is_header), headers, ["file_name"], "left")
    return data_rows.select(*[extract_field(name) for name in column_names])


def read_tsv(
    spark: SparkSession,
    path: str,
    schema: str | StructType | None = None,
    iso_times: bool = False,
) -> DataFrame:
    """Read headerless TSV files using ``schema``; if omitted, read string columns named by the first line."""
    lines = read_lines(spark, path)
    if schema is not None:
        return parse_by_position(lines, schema, iso_times)
    header = _split_nonblank_lines(lines).first()
    if header is None:
        raise ValueError(f"Found no header line in {path}.")
    return parse_by_header(lines, header["fields"])


def read_plays(spark: SparkSession, path: str, iso_times: bool = False) -> DataFrame:
    """Read headerless play files into the typed six-column schema."""
    return read_tsv(spark, path, PLAY_SCHEMA, iso_times)


def read_profiles(spark: SparkSession, path: str) -> DataFrame:
    """Read profile files into string columns using their headers, renaming ``#id`` to ``user_id``."""
    profiles = parse_by_header(read_lines(spark, path), PROFILE_HEADER)
    return profiles.withColumnRenamed("#id", "user_id")
