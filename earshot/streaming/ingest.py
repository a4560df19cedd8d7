"""Streaming jobs that ingest plays into tables from incoming text files and the live feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, size, trim, when
from pyspark.sql.streaming import DataStreamWriter

from earshot.functions.clock import arrived_within
from earshot.operators.cleaning import is_complete
from earshot.sources.parquet import VersionedTable
from earshot.sources.tables import FEED_SCHEMA, PLAY_SCHEMA
from earshot.sources.tsv import parse_by_position, split_fields, typed_fields
from earshot.streaming.base import StreamingJob
from earshot.streaming.feed import PLAY_KEY_COLUMNS, StatefulFeedJob


class PlayFileStream(StreamingJob):
    """Parse the non-blank lines from ``text_files.read_lines_stream`` and append them to a typed play table."""

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "plays": self.append_to("plays", parse_by_position(source, PLAY_SCHEMA))
        }

    def result(self) -> DataFrame:
        """Return the typed plays."""
        return self.appended("plays", PLAY_SCHEMA)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add the typed play columns and a ``verdict``: ``accepted``, or the first failed validation check."""
    typed_columns = typed_fields(PLAY_SCHEMA)
    validation_status = (
        when(trim("line_text") == "", "blank")
        .when(size("fields") != len(typed_columns), "field_count")
        .when(col("ts").isNull(), "bad_time")
        .when(~is_complete(), "missing_required")
        .otherwise("accepted")
    )
    return (
        split_fields(lines)
        .select("*", *typed_columns)
        .withColumn("verdict", validation_status)
        .drop("fields")
    )


class QuarantiningLoader(StreamingJob):
    """Validate and load the lines from ``text_files.read_lines_stream``, quarantining invalid ones.

    The checkpoint tracks processed files, so each file is loaded once.
    """

    @property
    def plays(self) -> VersionedTable:
        """The accepted plays, each with its source file name."""
        return self.table("plays", f"{PLAY_SCHEMA}, file_name string")

    @property
    def quarantine(self) -> VersionedTable:
        """The raw rejected lines, with the rejection reason in ``verdict``."""
        return self.table(
            "quarantine", "file_name string, line_text string, verdict string"
        )

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        return {"load": classify_lines(source).writeStream.foreachBatch(self._store)}

    def _store(self, lines: DataFrame, batch_id: int) -> None:
        is_accepted = col("verdict") == "accepted"
        self.plays.upsert(batch_id, lines.filter(is_accepted))
        self.quarantine.upsert(batch_id, lines.filter(~is_accepted))

    def result(self) -> DataFrame:
        """Count the accepted and quarantined lines by ``file_name`` and ``verdict``."""
        return (
            self.plays.read()
            .select("file_name", lit("accepted").alias("verdict"))
            .unionByName(self.quarantine.read().select("file_name", "verdict"))
            .groupBy("file_name", "verdict")
            .agg(count("*").alias("line_count"))
        )


class CleanPlayStream(StatefulFeedJob):
    """Append the feed's clean, deduplicated plays to a table, and quarantine late or future-dated rows."""

    @property
    def _mistimed(self) -> VersionedTable:
        return self.table("set_aside", f"{FEED_SCHEMA}, reason string")

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        """Quarantine a batch's late or future-dated rows, then stage its valid plays."""
        reason = when(col("ts") > col("received_at"), "dated_ahead").otherwise(
            "too_late"
        )
        rejected_df = batch_df.filter(~arrived_within(self.max_delay_sec))
        self._mistimed.upsert(batch_id, rejected_df.withColumn("reason", reason))
        super().take_in(batch_df, batch_id)

    def writers(self, source: DataFrame) -> dict[str, DataStreamWriter]:
        return {"plays": self.append_to("plays", source.select(*PLAY_KEY_COLUMNS))}

    def result(self) -> DataFrame:
        """Return the clean plays."""
        return self.appended("plays", PLAY_SCHEMA).select(*PLAY_KEY_COLUMNS)

    def set_aside(self) -> DataFrame:
        """Return the quarantined feed rows, with a ``reason`` of ``too_late`` or ``dated_ahead``."""
        return self._mistimed.read()
