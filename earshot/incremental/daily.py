"""Persisted daily session counts, updated incrementally for late-arriving plays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    inline,
    sort_array,
    struct,
    zeroifnull,
)

from earshot.operators.daily import SESSION_COUNT, with_date
from earshot.operators.sessions import (
    DEFAULT_GAP_SEC,
    aggregate_activity_slots,
    merge_spans,
)
from earshot.sources.parquet import VersionedTable

DAY_KEYS = ("user_id", "date")

_SCHEMA = (
    f"user_id string, date date, {SESSION_COUNT} bigint, "
    "spans array<struct<first_second: bigint, last_second: bigint>>"
)


class DailySessionStore:
    """Session counts per user and date, built from cleaned, timestamped plays.

    Each row also stores its session boundaries within that date. These are enough to apply a late
    play, which may add a session or merge two, and duplicate plays cannot change them. The table
    therefore needs neither historical plays nor a record of previously processed batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        gap_sec: int = DEFAULT_GAP_SEC,
        period_days: int = 28,
    ):
        self.table = VersionedTable(spark, path, _SCHEMA, DAY_KEYS, "date", period_days)
        self.gap_sec = gap_sec

    def counts(
        self,
        before: int | None = None,
        matching: DataFrame | None = None,
        since_sec: int | None = None,
    ) -> DataFrame:
        """Return the session counts without ``spans``. Arguments are passed to ``VersionedTable.read``."""
        return self.table.read(before, matching, since_sec=since_sec).drop("spans")

    def build(self, plays: DataFrame) -> None:
        """Write the session counts for ``plays`` as version 0."""
        self.table.replace(
            0,
            self._days(
                aggregate_activity_slots(with_date(plays), self.gap_sec, DAY_KEYS)
            ),
        )

    def apply(self, version: int, batch: DataFrame) -> None:
        """Upsert the row for each user and date that has plays in the batch."""
        batch = with_date(batch)
        existing = self.table.read(before=version, matching=batch.select(*DAY_KEYS))
        spans = aggregate_activity_slots(batch, self.gap_sec, DAY_KEYS).unionByName(
            existing.select(*DAY_KEYS, inline("spans")), allowMissingColumns=True
        )
        self.table.upsert(version, self._days(spans))

    def changes_in(self, version: int) -> DataFrame:
        """Return ``diff_session_counts`` for the batch applied as ``version``."""
        upserted = self.table.written_in(version)
        return diff_session_counts(
            self.counts(version, upserted.select(*DAY_KEYS)), upserted
        )

    def _days(self, spans: DataFrame) -> DataFrame:
        bounds = sort_array(collect_list(struct("first_second", "last_second")))
        sessions_by_day = merge_spans(spans, self.gap_sec, DAY_KEYS).groupBy(*DAY_KEYS)
        return sessions_by_day.agg(
            count("*").alias(SESSION_COUNT), bounds.alias("spans")
        )


def diff_session_counts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return ``old_count`` and ``new_count`` where they differ. New plays never remove an active date."""
    old_counts = old.select(*DAY_KEYS, col(SESSION_COUNT).alias("old_count"))
    return (
        new.join(old_counts, list(DAY_KEYS), "left")
        .select(
            *DAY_KEYS,
            zeroifnull("old_count").alias("old_count"),
            col(SESSION_COUNT).alias("new_count"),
        )
        .filter(col("old_count") != col("new_count"))
    )
