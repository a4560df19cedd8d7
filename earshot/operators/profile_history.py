"""Build SCD Type 2 profile history and attribute sessions to the version valid at their start."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, lead, lit, max_by, min_by, struct

from earshot.operators.profiles import filter_identified_users, user_attributes
from earshot.operators.relational import join_lookup
from earshot.operators.sessions import (
    DEFAULT_GAP_SEC,
    build_session_slots,
    span_timestamps,
    span_aggregates,
)


def profile_versions(profiles: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each profile version, valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).

    A null bound is unbounded. The ``profiles`` snapshot applies until a user's first change. An upsert
    starts a new version and a delete only closes the current one. Among changes with the same
    timestamp, the highest ``change_id`` takes precedence.
    """
    attribute_cols = profiles.drop("user_id").columns
    deduped_changes = (
        filter_identified_users(changes)
        .filter(col("change_kind").isin("upsert", "delete"))
        .groupBy("user_id", col("changed_at").alias("valid_from"))
        .agg(max_by(struct("change_kind", *attribute_cols), "change_id").alias("last"))
        .select("user_id", "valid_from", "last.*")
    )
    valid_to = lead("valid_from").over(
        Window.partitionBy("user_id").orderBy("valid_from")
    )
    return (
        deduped_changes.unionByName(
            user_attributes(profiles, *attribute_cols), allowMissingColumns=True
        )
        .withColumn("valid_to", valid_to)
        .filter(~col("change_kind").eqNullSafe("delete"))
        .select("user_id", *attribute_cols, "valid_from", "valid_to")
    )


def sessions_by_version(
    plays: DataFrame, versions: DataFrame, gap_sec: int = DEFAULT_GAP_SEC
) -> DataFrame:
    """Sessionize the dated plays that match a profile version in a point-in-time join.

    Returns ``user_id``, the session's bounds and ``track_count``, and the columns of the version
    that was valid at the session's first play.
    """
    ts = col("ts")
    is_valid = (coalesce("valid_from", ts) <= ts) & coalesce(
        ts < col("valid_to"), lit(True)
    )
    versioned_plays = join_lookup(
        plays.select("user_id", "ts"), versions, ["user_id"], condition=is_valid
    )
    version = struct(*versions.drop("user_id").columns)
    return (
        build_session_slots(
            versioned_plays, gap_sec, aggregates=[min_by(version, ts).alias("version")]
        )
        .groupBy("user_id", "session_no")
        .agg(*span_aggregates(), min_by("version", "first_second").alias("version"))
        .select("user_id", *span_timestamps(), "track_count", "version.*")
    )
