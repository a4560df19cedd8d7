"""Spark session utilities for shared storage, parallelism and scoped configuration."""

import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# A task can sort or aggregate this many plays in a few hundred megabytes of memory.
ROWS_PER_TASK = 250_000


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A single-machine session without the setting gets a temporary folder. A cluster does not,
    because files on one machine's disk are invisible to the others and vanish with it.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="earshot-"))
    return sc.getCheckpointDir()


def get_work_folder(spark: SparkSession, label: str, parent: str | None = None) -> str:
    """Return ``<parent>/<label>``, or a unique path in the shared folder if ``parent`` is not given."""
    if parent is not None:
        return f"{parent}/{label}"
    return f"{get_shared_folder(spark)}/earshot/{label}-{uuid.uuid4().hex}"


def list_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under ``folder`` that match a glob pattern, on any Hadoop-compatible file system."""
    escaped_folder = re.sub(r"([\\*?\[\]{}])", r"\\\1", folder)
    glob = spark._jvm.org.apache.hadoop.fs.Path(f"{escaped_folder}/{pattern}")
    matches = glob.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(glob)
    return [match.getPath().toString() for match in matches or ()]


def write_atomically(df: DataFrame, staging_folder: str, folder: str) -> None:
    """Atomically write ``df`` as Parquet to a new ``folder`` by staging the output and renaming it."""
    spark = df.sparkSession
    staging_path = f"{staging_folder}/{uuid.uuid4().hex}"
    df.write.parquet(staging_path)
    source, target = (
        spark._jvm.org.apache.hadoop.fs.Path(path) for path in (staging_path, folder)
    )
    fs = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(target) or not (
        fs.mkdirs(target.getParent()) and fs.rename(source, target)
    ):
        raise OSError(f"Could not move {staging_path} to {folder}.")


def check_safe_to_overwrite(spark: SparkSession, folder: str, suffix: str) -> None:
    """Raise if ``folder`` contains anything but a previous report's part files and Spark write artifacts."""
    spark_output_pattern = (
        rf"part-.*{re.escape(suffix)}|_SUCCESS|_temporary|\..*\.crc|\.spark-staging-.*"
    )
    for path in list_paths(spark, folder, "*"):
        name = path.rsplit("/", 1)[-1]
        if not re.fullmatch(spark_output_pattern, name):
            raise FileExistsError(
                f"{folder} is not an earlier report: it holds {name}."
            )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a Parquet table in the shared folder and read it back.

    The table survives executor loss, truncates the lineage of iterative jobs, and gives Spark
    accurate size statistics, so downstream joins broadcast it only if it really is small.
    """
    spark = df.sparkSession
    path = get_work_folder(spark, "step")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def default_task_count(spark: SparkSession) -> int:
    """Return the task count for stages whose cost Spark cannot estimate from input size."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return (
        int(shuffle_partitions)
        if shuffle_partitions
        else spark.sparkContext.defaultParallelism
    )


def task_count_for_rows(row_count: int) -> int:
    """Return the task count needed to limit each task to about ``ROWS_PER_TASK`` rows."""
    return row_count // ROWS_PER_TASK + 1


def spread(df: DataFrame) -> DataFrame:
    """Evenly repartition small but compute-heavy data, such as series to fit, without AQE coalescing."""
    return df.repartition(default_task_count(df.sparkSession))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def size_tasks_by_rows(df: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that sizes scan and shuffle partitions by the row count of ``df``.

    Spark sizes tasks by compressed bytes, which can put millions of narrow rows in a single task.
    """
    spark = df.sparkSession
    task_count = task_count_for_rows(df.count())
    overrides = {
        "spark.sql.files.minPartitionNum": str(task_count),
        "spark.sql.shuffle.partitions": str(task_count),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return settings(
        spark, overrides if task_count > spark.sparkContext.defaultParallelism else {}
    )
