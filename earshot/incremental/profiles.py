"""A profile table that handles out-of-order changes, and the clean play log that depends on it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from earshot.operators.cleaning import clean_plays
from earshot.operators.profiles import filter_identified_users, known_users
from earshot.sources.parquet import VersionedTable
from earshot.sources.tables import PLAY_SCHEMA, PROFILE_SCHEMA

_PROFILE_FIELDS = ("gender", "age", "country", "signup")
_VERSION_COLUMNS = ("changed_at", "change_id")
_STORED_SCHEMA = (
    f"{PROFILE_SCHEMA}, changed_at timestamp, change_id bigint, change_kind string"
)


def last_changes(changes: DataFrame) -> DataFrame:
    """Return each user's latest upsert or delete, ordered by ``changed_at`` and then ``change_id``."""
    return (
        filter_identified_users(changes)
        .filter(col("change_kind").isin("upsert", "delete"))
        .groupBy("user_id")
        .agg(
            F.max(struct(*_VERSION_COLUMNS, "change_kind", *_PROFILE_FIELDS)).alias(
                "last"
            )
        )
        .select("user_id", "last.*")
    )


def get_users_after_changes(profiles: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the ``user_id`` values that have a profile once all ``changes`` are applied."""
    return (
        known_users(profiles)
        .join(last_changes(changes), "user_id", "full")
        .filter(~col("change_kind").eqNullSafe("delete"))
        .select("user_id")
    )


class ProfileStore:
    """Profiles stored with the timestamp and ID of their latest change.

    Deletes are stored as tombstones, so that an older upsert that arrives late cannot restore
    a deleted profile.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, _STORED_SCHEMA, ["user_id"])

    def build(self, profiles: DataFrame) -> None:
        """Write the deduplicated profiles that have a user ID as version 0."""
        null_change_columns = {
            name: lit(None) for name in (*_VERSION_COLUMNS, "change_kind")
        }
        self.table.replace(
            0,
            filter_identified_users(profiles)
            .distinct()
            .withColumns(null_change_columns),
        )

    def apply(self, version: int, changes: DataFrame) -> None:
        """Upsert each user's latest incoming change, unless one at least as recent is stored."""
        stored_versions = (
            self.table.read(before=version, matching=changes.select("user_id"))
            .filter(col("change_id").isNotNull())
            .select("user_id", struct(*_VERSION_COLUMNS).alias("stored"))
        )
        is_newer = col("stored").isNull() | (struct(*_VERSION_COLUMNS) > col("stored"))
        self.table.upsert(
            version,
            last_changes(changes)
            .join(stored_versions, "user_id", "left")
            .filter(is_newer),
        )

    def profiles(self) -> DataFrame:
        """Return the current, non-deleted profiles; ``changed_at`` is null for those never changed."""
        existing = self.table.read().filter(~col("change_kind").eqNullSafe("delete"))
        return existing.select("user_id", *_PROFILE_FIELDS, "changed_at")


class CleanPlayLog:
    """A table of clean plays, stored with the table of known users used to filter them."""

    def __init__(self, spark: SparkSession, path: str):
        self.users = VersionedTable(
            spark, f"{path}/users", "user_id string", ["user_id"]
        )
        self.table = VersionedTable(spark, f"{path}/plays", PLAY_SCHEMA, ["user_id"])

    def build(self, plays: DataFrame, profiles: DataFrame) -> None:
        """Clean ``plays`` with ``profiles`` and write the result as version 0."""
        self.users.replace(0, known_users(profiles))
        self.table.replace(0, clean_plays(plays, self.users.read(before=1)))

    def reclean(self, version: int, plays: DataFrame, profiles: DataFrame) -> DataFrame:
        """Sync the log with new ``profiles``, updating only users who were added or removed.

        Returns those users with their ``action`` (``admitted`` or ``removed``) and ``play_count``.
        """
        self.table.require_in_step(self.users, version)
        old_users = self.users.read(before=version)
        new_users = known_users(profiles)
        added = new_users.join(old_users, "user_id", "anti")
        removed = old_users.join(new_users, "user_id", "anti")
        is_removed = col("action") == "removed"
        self.users.upsert(version, _build_changelog(added, removed), remove=is_removed)

        added = self.users.written_in(version)
        removed = self.users.removed_in(version)
        self.table.upsert(
            version,
            _build_changelog(clean_plays(plays, added), removed),
            remove=is_removed,
        )

        changed_plays = self.table.written_in(version).unionByName(
            self.table.read(version, matching=removed)
        )
        play_counts = changed_plays.groupBy("user_id").agg(
            count("*").alias("play_count")
        )
        return (
            _build_changelog(added, removed)
            .join(play_counts, "user_id", "left")
            .fillna(0, ["play_count"])
        )


def _build_changelog(added: DataFrame, removed: DataFrame) -> DataFrame:
    return added.withColumn("action", lit("admitted")).unionByName(
        removed.withColumn("action", lit("removed")), allowMissingColumns=True
    )
