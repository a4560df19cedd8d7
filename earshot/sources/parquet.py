"""Parquet tables that support full overwrites or incremental batch upserts."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, floor, lit, when
from pyspark.sql.types import StructType

from earshot.functions.clock import SECONDS_PER_DAY, epoch_seconds
from earshot.operators.relational import join_lookup, apply_bloom_filter
from earshot.runtime import check_safe_to_overwrite, list_paths

_SNAPSHOTS = "snapshots"
_MERGED = "merged"
_CHANGES = "changes"
_ERA_VERSIONS = 256
_MARK_SUCCESS = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def publish_parquet(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as Parquet to ``folder``, overwriting any previous table, and read it back."""
    check_safe_to_overwrite(df.sparkSession, folder, ".parquet")
    df.write.parquet(folder, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(folder)


class _Version(NamedTuple):
    number: int
    kind: str
    path: str


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read Parquet table: a snapshot plus one folder of changed rows per later batch.

    Each batch writes only the rows it changes, regardless of their age, and always to a new folder.
    The version is committed once Spark writes its ``_SUCCESS`` marker. A job that fails midway
    therefore leaves the table unchanged and is safe to retry: a committed version is not
    written twice. Only one writer is supported at a time, and versions must be ascending.

    A version's rows for a key replace all earlier rows for that key. Without ``keys``, the table
    is append-only. Every ``compact_every`` versions, the latest changes are compacted into one
    folder, so no row is rewritten twice. A table with keys and no ``time`` does not grow over
    time, so it is compacted into a full snapshot instead.

    If a ``time`` column is set, rows are partitioned into periods of ``period_days``, and lookups
    prune partitions they do not need. Rows with a null time or flagged by ``timeless`` are
    never pruned.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str] = ()
    time: str | None = None
    period_days: int = 28
    timeless: Column | bool = False
    compact_every: int = 256

    def read(
        self,
        before: int | None = None,
        matching: DataFrame | None = None,
        during: DataFrame | None = None,
        since_sec: int | None = None,
    ) -> DataFrame:
        """Return the current rows, or the rows as they were prior to version ``before``.

        ``matching`` filters the result with a semi join on all of its columns. A Bloom filter is
        applied during the scan, so a large lookup does not shuffle the whole table.
        ``during`` must contain the ``time`` column and limits the read to the partitions covering
        those times. ``since_sec`` limits it to the partitions from that epoch second onward.
        """
        versions = self._versions(before)
        df = stored_df = self._load(versions)
        if during is None and matching is not None and self.time in matching.columns:
            during = matching
        if versions and (during is not None or since_sec is not None):
            df = stored_df = stored_df.filter(self._reached(during, since_sec))
        if matching is not None:
            df = join_lookup(
                apply_bloom_filter(df, matching),
                matching.distinct(),
                matching.columns,
                "left_semi",
            )
        return self._present(self._current(df, stored_df, versions))

    def changed_since(self, version: int) -> tuple[DataFrame, DataFrame]:
        """Return the rows as of ``version`` and the current rows for keys upserted since that version."""
        changes = self._changes(after=version)
        changes_df = self._load(changes)
        changed_keys = changes_df.select(*self.keys)
        if changes == [v for v in self._versions() if v.number > version]:
            # With no later snapshot or compaction, the changes alone contain the current rows for these keys.
            current_df = self._present(self._current(changes_df, changes_df, changes))
        else:
            current_df = self.read(matching=changed_keys)
        return self.read(version + 1, changed_keys), current_df

    def written_in(self, version: int) -> DataFrame:
        """Return the rows upserted in ``version``."""
        return self._present(self._load(self._changes(version - 1, version + 1)))

    def written_between(self, after: int, before: int, during: DataFrame) -> DataFrame:
        """Return the rows upserted strictly between two versions, in the partitions covering ``during``."""
        versions = self._changes(after, before)
        df = self._load(versions)
        return self._present(df.filter(self._reached(during, None)) if versions else df)

    def removed_in(self, version: int) -> DataFrame:
        """Return the keys deleted by the upsert in ``version``."""
        return (
            self._load(self._changes(version - 1, version + 1))
            .filter("is_removal")
            .select(*self.keys)
        )

    def latest_version(self) -> int:
        """Return the latest committed version, or -1 if the table has never been written."""
        return max((version.number for version in self._versions()), default=-1)

    def period_of(self, df: DataFrame) -> Column:
        """Return the ``period`` partition value for the ``time`` column of ``df``."""
        return self._period(epoch_seconds(df, self.time))

    def stored_periods(self) -> list[int]:
        """Return the stored ``period`` values, parsed from the partition folder names."""
        listings = [
            list_paths(self.spark, version.path, "period=*[0-9]")
            for version in self._versions()
        ]
        return sorted(
            {int(path.rsplit("=", 1)[1]) for paths in listings for path in paths}
        )

    def require_in_step(self, source: "VersionedTable", version: int) -> None:
        """Reject ``version`` if this table has not yet applied an earlier version of its upstream ``source``."""
        source_version = source.latest_version()
        if self.latest_version() < source_version < version:
            raise ValueError(
                f"Version {source_version} stopped midway; apply it again before {version}."
            )

    def replace(self, version: int, df: DataFrame, distinct: bool = False) -> None:
        """Write ``df`` as a full snapshot at ``version``, deduplicating it if ``distinct`` is set."""
        self._write(_SNAPSHOTS, version, df, False, distinct)

    def upsert(
        self, version: int, df: DataFrame, remove: Column | bool = False
    ) -> None:
        """Upsert ``df``, replacing all earlier rows for its keys; ``remove`` flags keys to delete."""
        self._write(_CHANGES, version, df, remove)
        if version and version % self.compact_every == 0:
            self.compact()

    def compact(self) -> None:
        """Compact the latest changes into one folder, so later versions do not need the individual folders."""
        changes = [version for version in self._versions() if version.kind == _CHANGES]
        if changes and self.keys and not self.time:
            self.replace(changes[-1].number, self.read())
        elif changes:
            df = self._load(changes)
            self._write(
                _MERGED,
                changes[-1].number,
                self._current(df, df, changes),
                col("is_removal"),
            )

    def _current(
        self, df: DataFrame, stored_df: DataFrame, versions: Sequence[_Version]
    ) -> DataFrame:
        """Drop rows of ``df`` whose key has a later version in ``stored_df``, which is loaded from ``versions``."""
        if not self.keys or len(versions) < 2:
            return df
        changes_df = stored_df.filter(col("version") > versions[0].number)
        latest_versions = changes_df.groupBy(*self.keys).agg(
            F.max("version").alias("newest")
        )
        return join_lookup(
            df, latest_versions, self.keys, "left_anti", col("version") < col("newest")
        )

    def _write(
        self,
        kind: str,
        version: int,
        df: DataFrame,
        remove: Column | bool,
        distinct: bool = False,
    ) -> None:
        parent = f"{kind}/era={version // _ERA_VERSIONS}"
        if self._finished(f"{parent}/version={version}"):
            return
        if version < max(self.latest_version(), 0):
            raise ValueError(
                f"Version {version} is older than the table in {self.folder}."
            )
        columns = [
            col(f.name).cast(f.dataType) for f in StructType.fromDDL(self.schema)
        ]
        df = df.select(*columns, lit(remove).alias("is_removal"))
        partition_cols = []
        if self.time:
            period = when(
                ~lit(self.timeless), self._period(epoch_seconds(df, self.time))
            )
            df = df.withColumn("period", period)
            partition_cols = ["period"]
        if distinct:
            # A single shuffle handles deduplication and partitioning, and clusters similar rows for better compression.
            df = df.repartitionByRange(
                *partition_cols, *StructType.fromDDL(self.schema).names
            ).distinct()
        elif partition_cols:
            df = df.hint("rebalance", *partition_cols)
        path = f"{self.folder}/{parent}/version={version}/attempt={uuid.uuid4()}"
        df.write.option(_MARK_SUCCESS, True).parquet(
            path, partitionBy=partition_cols, compression="zstd"
        )

    def _period(self, epoch_sec: Column) -> Column:
        return floor(epoch_sec / (self.period_days * SECONDS_PER_DAY))

    def _reached(self, during: DataFrame | None, since_sec: int | None) -> Column:
        period = col("period")
        partition_filter = lit(True)
        if during is not None:
            periods = during.agg(
                collect_set(self._period(epoch_seconds(during, self.time)))
            )
            partition_filter &= period.isin(periods.first()[0])
        if since_sec is not None:
            partition_filter &= period >= self._period(lit(since_sec))
        return partition_filter | period.isNull()

    def _load(self, versions: Sequence[_Version]) -> DataFrame:
        schema = f"{self.schema}, is_removal boolean, era bigint, version bigint, attempt string, period bigint"
        dfs = [
            self.spark.read.schema(schema)
            .option("basePath", f"{self.folder}/{kind}")
            .parquet(*[version.path for version in group])
            for kind, group in groupby(versions, lambda version: version.kind)
        ]
        df = reduce(
            DataFrame.unionByName,
            dfs or [self.spark.createDataFrame([], schema).limit(0)],
        )
        return df.drop("era", "attempt")

    def _versions(self, before: int | None = None) -> list[_Version]:
        """Return the versions that make up the table prior to version ``before``, oldest first.

        Versions are grouped into ``era`` partitions, and the search stops at the latest snapshot's era.
        """
        base_versions = []
        for era in reversed(self._eras(_SNAPSHOTS)):
            if base_versions := self._finished(
                f"{_SNAPSHOTS}/era={era}/*", before=before
            )[-1:]:
                break
        base_versions += self._finished(
            f"{_MERGED}/*/*", base_versions[-1].number if base_versions else -1, before
        )
        return base_versions + self._changes(
            base_versions[-1].number if base_versions else -1, before
        )

    def _changes(self, after: int, before: int | None = None) -> list[_Version]:
        eras = ",".join(
            str(era)
            for era in self._eras(_CHANGES)
            if era >= (after + 1) // _ERA_VERSIONS
        )
        return (
            self._finished(f"{_CHANGES}/era={{{eras}}}/*", after, before)
            if eras
            else []
        )

    def _eras(self, kind: str) -> list[int]:
        return sorted(
            int(path.rsplit("=", 1)[1])
            for path in list_paths(self.spark, self.folder, f"{kind}/era=*")
        )

    def _finished(
        self, pattern: str, after: int = -1, before: int | None = None
    ) -> list[_Version]:
        """Return the sorted committed versions matching ``pattern``, strictly between ``after`` and ``before``."""
        committed = {}
        for marker in list_paths(
            self.spark, self.folder, f"{pattern}/attempt=*/_SUCCESS"
        ):
            kind, _, name = marker.split("/")[-5:-2]
            number = int(name.removeprefix("version="))
            if after < number and (before is None or number < before):
                committed[number] = _Version(
                    number, kind, marker.removesuffix("/_SUCCESS")
                )
        return sorted(committed.values())

    @staticmethod
    def _present(df: DataFrame) -> DataFrame:
        return df.filter(~col("is_removal")).drop("is_removal", "version", "period")
