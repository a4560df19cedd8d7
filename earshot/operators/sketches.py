"""Approximate aggregations using sketches whose size is independent of the number of plays."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat,
    count,
    get,
    inline,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    split,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    unhex,
    xxhash64,
)

from earshot.functions.clock import utc_month
from earshot.operators.daily import with_date
from earshot.operators.sessions import SONG, span_duration

# A theta sketch keeps 2**13 hashes: 64 KB, for a standard error of about 1.1%.
_LOG_SKETCH_ENTRIES = 13
# A frequent-items sketch that tracks m items overcounts by at most 3.5 / m of all rows.
_FREQUENT_ITEMS_ERROR = 3.5
_MERGE_GROUPS = 512


def build_daily_audience_sketches(plays: DataFrame) -> DataFrame:
    """Return the exact ``play_count`` and mergeable user and song sketches for each date.

    A theta sketch keeps the smallest hashes of a set. Unlike HyperLogLog's running estimate, its
    result depends only on the distinct values, not on row order or duplicates.
    """
    return (
        with_date(plays)
        .groupBy("date")
        .agg(
            count("*").alias("play_count"),
            theta_sketch_agg(xxhash64("user_id"), _LOG_SKETCH_ENTRIES).alias("users"),
            theta_sketch_agg(xxhash64(*SONG), _LOG_SKETCH_ENTRIES).alias("songs"),
        )
    )


def roll_up_audience(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into approximate distinct counts at the ``day``, ``month`` and ``all`` levels."""
    periods = {"day": col("date"), "month": trunc("date", "month"), "all": lit(None)}
    levels = [
        struct(lit(k).alias("level"), v.alias("period")) for k, v in periods.items()
    ]
    estimates = [
        theta_sketch_estimate(theta_union_agg(name, _LOG_SKETCH_ENTRIES)).alias(
            f"approx_{name}"
        )
        for name in ("users", "songs")
    ]
    return (
        sketches.select("*", inline(array(*levels)))
        .groupBy("level", "period")
        .agg(
            coalesce("period", F.min("date")).alias("period_start"),
            F.sum("play_count").alias("play_count"),
            *estimates,
        )
        .drop("period")
    )


def estimate_monthly_session_quantiles(
    sessions: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate monthly percentiles of duration and track count from session spans.

    Each estimate is an observed value with a relative rank error of at most ``1 / accuracy``.
    """
    quantiles = [percentile / 100 for percentile in percentiles]
    monthly_stats = sessions.groupBy(utc_month("first_second").alias("month")).agg(
        count("*").alias("session_count"),
        percentile_approx(span_duration(), quantiles, accuracy).alias("durations"),
        percentile_approx("track_count", quantiles, accuracy).alias("track_counts"),
    )
    return monthly_stats.select("*", posexplode(lit(list(percentiles)))).select(
        "month",
        col("col").alias("percentile"),
        "session_count",
        get("durations", "pos").alias("duration_sec"),
        get("track_counts", "pos").alias("track_count"),
    )


def find_frequent_songs(
    plays: DataFrame, min_share: float = 0.001, max_error: float = 0.0002
) -> DataFrame:
    """Find every song with at least ``min_share`` of all plays in a single pass.

    Counts are never underestimated, and are overestimated by at most ``max_error`` of all plays.
    Per-task sketches are merged in two stages, so no single task has to read all of them.
    """
    if not 0 < max_error < min_share:
        raise ValueError("max_error must be positive and smaller than min_share.")
    top_k = math.ceil(1 / (min_share - max_error))
    max_items_tracked = lit(max(top_k, math.ceil(_FREQUENT_ITEMS_ERROR / max_error)))
    # The sketch takes one string per item. Hex-encode the ID so it cannot contain the separator.
    item = concat(F.hex("track_id"), lit(":"), "track_name")
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    item_fields = split("item", ":", 2)
    return (
        plays.withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            call_function("approx_top_k_accumulate", item, max_items_tracked).alias(
                "sketch"
            ),
            count("*").alias("plays"),
        )
        # Without a grouping key, empty partitions would emit an empty sketch, which Spark cannot serialize.
        .groupBy(lit(True).alias("all_plays"))
        .agg(merged_sketch.alias("sketch"), F.sum("plays").alias("total_plays"))
        .select(
            "total_plays",
            inline(call_function("approx_top_k_estimate", col("sketch"), lit(top_k))),
        )
        .filter(col("count") / col("total_plays") >= min_share)
        .select(
            unhex(item_fields[0]).cast("string").alias("track_id"),
            item_fields[1].alias("track_name"),
            col("count").alias("approx_play_count"),
            "total_plays",
        )
    )
