"""Read, filter and replay the live feed of plays."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_seconds, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from earshot.functions.clock import SECONDS_PER_DAY, arrived_within
from earshot.operators.cleaning import filter_dated_plays, filter_known_users
from earshot.operators.sessions import DEFAULT_GAP_SEC
from earshot.runtime import list_paths, write_atomically
from earshot.sources.deliveries import DEFAULT_DELIVERIES, split_by_arrival
from earshot.sources.tables import FEED_SCHEMA
from earshot.streaming.base import StreamingJob

PLAY_KEY_COLUMNS = ("user_id", "ts", "track_id", "track_name")


def read_feed_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream feed rows from the Parquet files in ``folder`` and its subdirectories."""
    return spark.readStream.schema(FEED_SCHEMA).parquet(
        folder, recursiveFileLookup=True
    )


@dataclass
class FeedJob(StreamingJob):
    """A job over the feed's valid plays that arrive at most ``max_delay_sec`` after their event time.

    Lateness is evaluated per row from ``received_at``, so the result does not depend on micro-batch
    boundaries. Batches must arrive in ``received_at`` order. The file listing of ``profiles`` is
    refreshed for every batch, so new users are included from the first batch after they sign up.
    """

    profiles: DataFrame
    max_delay_sec: int = SECONDS_PER_DAY
    gap_sec: int = DEFAULT_GAP_SEC

    def admitted(self, batch_df: DataFrame) -> DataFrame:
        """Filter a micro-batch to the valid, on-time plays of known users."""
        on_time_plays = (
            filter_dated_plays(batch_df)
            .filter(arrived_within(self.max_delay_sec))
            .select(*PLAY_KEY_COLUMNS)
        )
        return filter_known_users(on_time_plays, self._current_users())

    def _current_users(self) -> DataFrame:
        users = self.profiles.select("user_id")
        view_name = f"profiles_{uuid.uuid4().hex}"
        users.createTempView(view_name)
        users.sparkSession.catalog.refreshTable(view_name)
        users.sparkSession.catalog.dropTempView(view_name)
        return users


class StatefulFeedJob(FeedJob):
    """A feed job whose ``writers`` receive filtered, deduplicated plays with a watermark on ``played_at``.

    A stateful query cannot split a skewed join on a hot account, deduplicate before its shuffle, or
    pick up new profiles. A stateless ingestion query therefore handles those steps and stages each
    batch in the ``admitted`` directory, which is the source for the stateful queries.
    """

    def start(self, source: DataFrame, **trigger: str | bool) -> list[StreamingQuery]:
        """Start the ingestion query, then the job's downstream queries."""
        (ingest_query,) = self._launch(
            {"intake": source.writeStream.foreachBatch(self.take_in)}, trigger
        )
        if trigger.get("availableNow"):
            ingest_query.awaitTermination()
        reader = self.spark.readStream.schema(source.select(*PLAY_KEY_COLUMNS).schema)
        return [
            ingest_query,
            *super().start(
                self._distinct(reader.parquet(f"{self.folder}/admitted/*")), **trigger
            ),
        ]

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        """Stage a batch's filtered, deduplicated plays together with a heartbeat row.

        The heartbeat has a null ``user_id`` and the batch's latest arrival time as its ``ts``.
        """
        if not list_paths(self.spark, self.folder, f"admitted/{batch_id}"):
            heartbeat = batch_df.agg(F.max("received_at").alias("ts")).dropna()
            staged_df = (
                self.admitted(batch_df)
                .distinct()
                .unionByName(heartbeat, allowMissingColumns=True)
            )
            write_atomically(
                staged_df, f"{self.folder}/drafts", f"{self.folder}/admitted/{batch_id}"
            )

    def _distinct(self, staged_df: DataFrame) -> DataFrame:
        """Add ``played_at`` (``ts`` truncated to seconds) and deduplicate redelivered plays.

        Event time never exceeds arrival time, so the heartbeats drive the watermark. It lags by just
        over the allowed lateness, which evicts state promptly without dropping any play.
        """
        with_event_time = staged_df.withColumn(
            "played_at", timestamp_seconds(unix_seconds("ts"))
        )
        # Referencing the watermarked column blocks predicate pushdown, so heartbeats still advance the watermark.
        is_play = col("user_id").isNotNull() | col("played_at").isNull()
        plays = with_event_time.withWatermark(
            "played_at", f"{self.max_delay_sec}.25 seconds"
        ).filter(is_play)
        return plays.dropDuplicates([*PLAY_KEY_COLUMNS, "played_at"])


def replay(
    job: FeedJob, recorded_feed: DataFrame, num_deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Run a job over a recorded feed, for a backfill or a test run, and return its result.

    The feed is written to the landing directory one arrival interval at a time, and the job resumes
    from its checkpoint for each. An interrupted replay is safe to rerun.
    """
    landing_dir = f"{job.folder}/landing"
    for index, delivery in enumerate(split_by_arrival(recorded_feed, num_deliveries)):
        if not list_paths(job.spark, landing_dir, f"{index}/_SUCCESS"):
            delivery.write.parquet(f"{landing_dir}/{index}", mode="append")
        job.catch_up(read_feed_stream(job.spark, landing_dir))
    return job.result()
