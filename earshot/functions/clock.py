"""UTC time arithmetic on whole epoch seconds, independent of the session time zone."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_from_unix_date,
    floor,
    hour,
    lit,
    minute,
    pmod,
    second,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)
from pyspark.sql.types import DateType, NumericType, StringType, TimestampNTZType

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
DAYS_PER_WEEK = 7

# Matches timestamps such as 2024-03-05T18:04:09Z. Year 0000 is rejected as invalid.
_INSTANT_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"
_ISO_TIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?"


def epoch_seconds(df: DataFrame, time_col: str = "ts") -> Column:
    """Convert a time column of ``df`` to epoch seconds, dropping fractional seconds.

    The column may hold timestamps, dates, epoch seconds or ISO 8601 strings. Timestamps without a
    time zone are interpreted as UTC.
    """
    time = col(time_col)
    data_type = df.schema[time_col].dataType
    if isinstance(data_type, NumericType):
        return floor(time).cast("long")
    if isinstance(data_type, DateType):
        return utc_midnight_seconds(time)
    if isinstance(data_type, TimestampNTZType):
        second_of_day = hour(time) * SECONDS_PER_HOUR + minute(time) * 60 + second(time)
        return utc_midnight_seconds(time.cast("date")) + second_of_day
    if isinstance(data_type, StringType):
        time = coalesce(
            concat(time, lit("Z")).try_cast("timestamp"), time.try_cast("timestamp")
        )
    return unix_seconds(time)


def utc_midnight_seconds(date: Column | datetime.date) -> Column:
    """Return midnight UTC on ``date`` in epoch seconds."""
    return unix_date(lit(date)).cast("long") * SECONDS_PER_DAY


def epoch_day(epoch_sec: Column | str) -> Column:
    """Convert epoch seconds to whole UTC days since 1970-01-01."""
    epoch_sec = col(epoch_sec) if isinstance(epoch_sec, str) else epoch_sec
    return floor(epoch_sec / SECONDS_PER_DAY)


def utc_date(epoch_sec: Column | str) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(epoch_day(epoch_sec).cast("int"))


def utc_month(epoch_sec: Column | str) -> Column:
    """Return the first date of the UTC month containing ``epoch_sec``."""
    return trunc(utc_date(epoch_sec), "month")


def utc_hour(epoch_sec: Column | str) -> Column:
    """Extract the UTC hour (0 to 23) from epoch seconds."""
    return floor(pmod(epoch_sec, lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR).cast("int")


def is_weekend(date: Column | str) -> Column:
    """Return whether a date is a Saturday or a Sunday."""
    return weekday(date) >= 5


def parse_instant(text: Column) -> Column:
    """Parse a timestamp formatted exactly like ``2024-03-05T18:04:09Z``; return null otherwise."""
    return when(text.rlike(_INSTANT_PATTERN), text.try_cast("timestamp"))


def parse_iso_instant(text: Column) -> Column:
    """Like ``parse_instant``, but allow up to six fractional digits and an optional ``Z`` or offset (default UTC)."""
    zoned_text = when(text.rlike(rf"{_ISO_TIME_PATTERN}(Z|[+-]\d\d(:?\d\d)?)\z"), text)
    return zoned_text.when(
        text.rlike(rf"{_ISO_TIME_PATTERN}\z"), concat(text, lit("Z"))
    ).try_cast("timestamp")


def arrived_within(max_delay_sec: int) -> Column:
    """Return whether a feed row was received 0 to ``max_delay_sec`` seconds after its event time."""
    delay_micros = unix_micros("received_at") - unix_micros("ts")
    return delay_micros.between(0, max_delay_sec * 1_000_000)
