"""Materialization of intermediate results and distributed prefix sums for corpus jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, spark_partition_id

from earshot.runtime import materialize, settings

_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def store(df: DataFrame) -> DataFrame:
    """Materialize a step to shared storage, in batches small enough for rows containing full documents.

    Spark cleans up the step's shuffle files when it finishes, so a job's peak disk usage is that of its
    largest step rather than the sum of all steps.
    """
    with settings(df.sparkSession, _STEP_SETTINGS):
        return materialize(df)


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[Column | str], *value_cols: str
) -> DataFrame:
    """Add an exclusive prefix sum ``<name>_before`` for each of ``value_cols``; ``order_by`` must be a total order.

    Each range partition is summed in its own task. Only one row per partition is gathered and
    broadcast, to offset it by the totals of the preceding partitions.
    """

    def sum_preceding(name: str, window: Window) -> Column:
        return coalesce(
            F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
        )

    partitioned = store(
        df.repartitionByRange(*order_by).withColumn("part", spark_partition_id())
    )
    offsets = (
        partitioned.groupBy("part")
        .agg(*[F.sum(name).alias(name) for name in value_cols])
        .select(
            "part",
            *[
                sum_preceding(name, Window.orderBy("part")).alias(f"{name}_before")
                for name in value_cols
            ],
        )
    )
    part_window = Window.partitionBy("part").orderBy(*order_by)
    prefix_sums = {
        f"{name}_before": col(f"{name}_before") + sum_preceding(name, part_window)
        for name in value_cols
    }
    return (
        partitioned.join(broadcast(offsets), "part")
        .withColumns(prefix_sums)
        .drop("part")
    )
