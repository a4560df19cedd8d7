"""Read text files, and unpack them from archive tables that store one row per line.

An unpacked file is a folder ``file=<name>.parts`` whose part files, sorted by name, contain its
lines. This lets multiple tasks write one large file in parallel. The readers in this module treat
such a folder the same as a regular file.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    regexp_substr,
    replace,
    try_url_decode,
    url_encode,
)


def unpack_lines(lines: DataFrame, folder: str) -> None:
    """Write the files archived in ``lines`` (``file_name``, ``line_id``, ``line_text``) to a new folder."""
    (
        lines.select(
            _escape_file_name(col("file_name")).alias("file"), "line_id", "line_text"
        )
        .repartitionByRange("file", "line_id")
        .sortWithinPartitions("file", "line_id")
        .drop("line_id")
        .write.partitionBy("file")
        .text(folder)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 text file, or a folder recursively, into ``file_name`` and ``line_text`` columns."""
    return _with_file_name(spark.read.text(path, recursiveFileLookup=True))


def read_lines_stream(
    spark: SparkSession, folder: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream lines from files as they land under ``folder``, with the same schema as ``read_lines``."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    # By default, the file source skips files more than a week older than the latest file it has seen.
    reader = reader.option("maxFileAge", "36500d")
    return _with_file_name(reader.text(folder, recursiveFileLookup=True))


def _escape_file_name(file_name: Column) -> Column:
    """URL-encode a file name using ``~`` instead of ``%``, since file systems and Spark leave ``~`` unchanged."""
    escaped = replace(url_encode(file_name), lit("*"), lit("%2A"))
    return concat(replace(escaped, lit("%"), lit("~")), lit(".parts"))


def _with_file_name(df: DataFrame) -> DataFrame:
    folder = regexp_substr("_metadata.file_path", lit(r"/file=[^/]*\.parts/[^/]*$"))
    escaped = regexp_extract(folder, r"^/file=(.*)\.parts/", 1)
    decoded_name = try_url_decode(replace(escaped, lit("~"), lit("%")))
    return df.select(
        coalesce(decoded_name, "_metadata.file_name").alias("file_name"),
        col("value").alias("line_text"),
    )
