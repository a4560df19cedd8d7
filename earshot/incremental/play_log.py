"""A persisted, deduplicated play log that handles redelivered and late-arriving plays."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import every, lit
from pyspark.sql.types import StructType

from earshot.operators.relational import apply_bloom_filter
from earshot.runtime import materialize, size_tasks_by_rows
from earshot.sources.parquet import VersionedTable
from earshot.sources.tables import PLAY_SCHEMA

_LOOKUP_KEYS = ("ts", "fingerprint")


class StagedBatch(NamedTuple):
    """A batch's ``plays``, plus the candidate duplicates for its whole backlog stored up to version ``as_of``."""

    plays: DataFrame
    similar: DataFrame
    as_of: int


class PlayLog:
    """Plays deduplicated on all columns of ``schema``, using null-safe equality."""

    def __init__(self, spark: SparkSession, path: str, schema: str = PLAY_SCHEMA):
        self.table = VersionedTable(
            spark, path, f"{schema}, fingerprint int", time="ts"
        )
        self._identity = StructType.fromDDL(schema).names

    def plays(self, before: int | None = None) -> DataFrame:
        """Return the currently stored plays, or the snapshot preceding version ``before``."""
        return self.table.read(before).drop("fingerprint")

    def build(self, plays: DataFrame) -> None:
        """Write the deduplicated plays as version 0."""
        with size_tasks_by_rows(plays):
            self.table.replace(0, self._fingerprinted(plays), distinct=True)

    def stage(self, backlog: Sequence[DataFrame]) -> list[StagedBatch]:
        """Stage pending batches for ``merge``, scanning each batch and the stored log only once.

        A few late plays can force a batch to scan most time partitions of the log. Staged batches share
        that scan, and each then checks only the versions added since. The log is not modified.
        """
        if not backlog:
            return []
        batches = [materialize(self._fingerprinted(batch)) for batch in backlog]
        keys = reduce(DataFrame.union, batches).select(*_LOOKUP_KEYS)
        as_of = self.table.latest_version()
        # Plays in partitions missing from the log cannot match and would only enlarge the Bloom filter.
        period = self.table.period_of(keys)
        candidate_keys = keys.filter(
            period.isNull() | period.isin(self.table.stored_periods())
        )
        candidates = materialize(
            self.table.read(before=as_of + 1, matching=materialize(candidate_keys))
        )
        return [StagedBatch(plays, candidates, as_of) for plays in batches]

    def merge(self, version: int, batch: DataFrame | StagedBatch) -> DataFrame:
        """Insert the batch's plays that are not already in the log, and return them.

        The log scan is filtered by timestamp and row hash, so only candidate duplicates are shuffled.
        Candidates are then compared on all columns, so hash collisions cannot cause data loss.
        """
        if isinstance(batch, StagedBatch):
            incoming = batch.plays
            added_since_staging = self.table.written_between(
                batch.as_of, version, during=incoming
            )
            candidates = apply_bloom_filter(
                batch.similar.union(added_since_staging), incoming.select(*_LOOKUP_KEYS)
            )
        else:
            incoming = self._fingerprinted(batch)
            candidates = self.table.read(
                before=version, matching=incoming.select(*_LOOKUP_KEYS)
            )
        combined = incoming.withColumn("_is_new", lit(True)).union(
            candidates.withColumn("_is_new", lit(False))
        )
        new_plays = (
            combined.groupBy(*self._identity)
            .agg(every("_is_new").alias("_is_new"))
            .filter("_is_new")
        )
        self.table.upsert(version, self._fingerprinted(new_plays))
        return self.table.written_in(version).drop("fingerprint")

    def _fingerprinted(self, plays: DataFrame) -> DataFrame:
        return plays.select(
            *self._identity, F.hash(*self._identity).alias("fingerprint")
        )
