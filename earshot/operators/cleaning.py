"""Filter out plays that are invalid for analysis, and audit why they were dropped."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from earshot.functions.clock import epoch_seconds, utc_month
from earshot.operators.profiles import known_users
from earshot.operators.relational import (
    broadcast_if_small,
    join_lookup,
    require_columns,
)
from earshot.runtime import materialize

REQUIRED_FIELDS = ("user_id", "track_id", "track_name")


def is_complete(required: Sequence[str] = REQUIRED_FIELDS) -> Column:
    """Return a predicate that checks all required fields are non-null. Empty strings pass."""
    return reduce(and_, [col(name).isNotNull() for name in required], lit(True))


def filter_complete_plays(
    plays: DataFrame, required: Sequence[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Keep the plays that have all required fields."""
    require_columns(plays, *required)
    return plays.filter(is_complete(required))


def filter_dated_plays(plays: DataFrame) -> DataFrame:
    """Keep the complete plays that also have a timestamp."""
    return filter_complete_plays(plays, (*REQUIRED_FIELDS, "ts"))


def filter_known_users(
    df: DataFrame, profiles: DataFrame, *, bulk: bool = False
) -> DataFrame:
    """Keep the rows whose user has a profile. Duplicate profiles do not duplicate rows.

    With ``bulk``, a first pass over the ids finds the unknown users. If there are few, a broadcast
    anti join drops their rows without shuffling the input, regardless of the number of profiles.
    """
    if not bulk:
        return join_lookup(df, known_users(profiles), ["user_id"], "left_semi")
    users = df.select("user_id").distinct()
    # Spark would push an anti join below the distinct, and look up every row instead of every user.
    flagged_users = users.join(
        known_users(profiles).withColumn("_is_known", lit(True)), "user_id", "left"
    )
    unknown_users = materialize(
        flagged_users.filter(col("_is_known").isNull()).select("user_id")
    )
    return join_lookup(
        df,
        broadcast_if_small(unknown_users, unknown_users.count()),
        ["user_id"],
        "left_anti",
    )


def clean_plays(
    plays: DataFrame, profiles: DataFrame, required: Sequence[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Drop incomplete plays and plays of unknown users; all columns pass through unchanged."""
    return filter_known_users(filter_complete_plays(plays, required), profiles)


def audit_cleaning(plays: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count plays and users per UTC month and outcome: ``kept`` or the first matching drop reason."""
    drop_reason = (
        when(col("user_id").isNull(), "null_user")
        .when(col("track_id").isNull(), "null_track_id")
        .when(col("track_name").isNull(), "null_track_name")
    )
    user_counts = plays.groupBy(
        "user_id",
        utc_month(epoch_seconds(plays)).alias("month"),
        drop_reason.alias("defect"),
    ).count()
    user_status = known_users(profiles).withColumn("standing", lit("kept"))
    outcome = coalesce("defect", "standing", lit("unknown_user"))
    return (
        user_counts.join(user_status, "user_id", "left")
        .groupBy("month", outcome.alias("outcome"))
        .agg(F.sum("count").alias("play_count"), count("user_id").alias("user_count"))
    )
