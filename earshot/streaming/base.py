"""Base class for streaming jobs: output directory, checkpointing, and long-running or one-off execution."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from earshot.runtime import settings, default_task_count
from earshot.sources.parquet import VersionedTable

# A query copies the session config on startup, so jobs must not start concurrently.
_STARTING = threading.Lock()

_STREAMING = "spark.sql.streaming"
_CLASSES = "org.apache.spark.sql.execution.streaming"

# A day of plays is too much state for the heap. RocksDB keeps it on disk and checkpoints only changes.
_ON_A_CLUSTER = {
    f"{_STREAMING}.stateStore.providerClass": f"{_CLASSES}.state.RocksDBStateStoreProvider",
    f"{_STREAMING}.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On a local disk the default file manager spawns several shell commands per state file,
# and Hadoop already maintains checksums.
_ON_ONE_MACHINE = {
    f"{_STREAMING}.checkpointFileManagerClass": (
        f"{_CLASSES}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    f"{_STREAMING}.checkpoint.fileChecksum.enabled": "false",
}


@dataclass
class StreamingJob(ABC):
    """A job that writes its output and checkpoints under ``folder``, which must be on shared storage.

    A new instance with the same folder resumes from the last checkpoint. Every sink is either
    Spark's file sink or a ``VersionedTable`` versioned by batch ID, so retrying a batch after a
    failure is idempotent.
    """

    spark: SparkSession
    folder: str

    @abstractmethod
    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the stream writers for ``source``, keyed by sink names that are stable across restarts."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output for all data processed so far."""

    def tuning(self) -> dict[str, str]:
        """Return the job's default Spark config. Values set on the session take precedence."""
        is_local = self.spark.sparkContext.master.split("[")[0] == "local"
        return (_ON_ONE_MACHINE if is_local else _ON_A_CLUSTER) | {
            "spark.sql.shuffle.partitions": str(default_task_count(self.spark)),
            f"{_STREAMING}.noDataMicroBatches.enabled": "false",
        }

    def start(self, source: DataFrame, **trigger: str | bool) -> list[StreamingQuery]:
        """Start the job with the given ``DataStreamWriter.trigger`` arguments (default: every minute)."""
        return self._launch(self.writers(source), trigger)

    def _launch(
        self, writers: dict[str, DataStreamWriter], trigger: dict
    ) -> list[StreamingQuery]:
        trigger = trigger or {"processingTime": "1 minute"}
        with _STARTING, settings(self.spark, self._unset(self.tuning())):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=self.progress_folder(name)
                )
                for name, writer in writers.items()
            ]

    def _unset(self, defaults: dict[str, str]) -> dict[str, str]:
        return {
            key: value
            for key, value in defaults.items()
            if self.spark.conf.get(key, None) is None
        }

    def catch_up(self, source: DataFrame) -> None:
        """Process all new data currently available in ``source``, then stop."""
        queries = self.start(source, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def progress_folder(self, name: str) -> str:
        """Return the checkpoint location of one of the job's sinks."""
        return f"{self.folder}/progress/{name}"

    def table(
        self, name: str, schema: str, keys: Sequence[str] = (), time: str | None = None
    ) -> VersionedTable:
        """Return one of the job's versioned tables, partitioned by day on the ``time`` column if given."""
        return VersionedTable(
            self.spark, f"{self.folder}/{name}", schema, keys, time, period_days=1
        )

    def append_to(self, name: str, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends to the job's Parquet table ``name``."""
        return df.writeStream.format("parquet").option("path", f"{self.folder}/{name}")

    def appended(self, name: str, schema: str) -> DataFrame:
        """Return the committed rows of a table written through ``append_to``."""
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")
