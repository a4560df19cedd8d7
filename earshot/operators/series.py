"""Keyed daily time series in long format: key columns, ``date`` and one value column.

Each key has at most one row per date, so every window and array in this module is bounded by the
date range, regardless of the number of underlying plays.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    array_repeat,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    get,
    greatest,
    lead,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from earshot.functions.clock import DAYS_PER_WEEK
from earshot.functions.numeric import array_median

DEFAULT_HOLDOUT_DAYS = 30
DEFAULT_HORIZON_DAYS = 90


def fill_calendar(
    series: DataFrame,
    keys: Sequence[str],
    value_col: str,
    *,
    start: Column | None = None,
    end: Column | None = None,
) -> DataFrame:
    """Zero-fill the missing dates between each key's first and last date.

    ``start`` and ``end`` extend every series to those dates. Rows with a null date are dropped.
    Each row is exploded over the missing dates that follow it, which avoids a calendar table join.
    """
    date = col("date")
    date_window = Window.partitionBy(*keys).orderBy(date)
    fill_start, fill_end = date, date
    if start is not None:
        fill_start = when(
            F.lag(date).over(date_window).isNull(), least(start, date)
        ).otherwise(date)
    if end is not None:
        fill_end = greatest(end, date)
    fill_end = coalesce(date_sub(lead(date).over(date_window), 1), fill_end)
    offset = col("_offset")
    return (
        series.filter(date.isNotNull())
        .withColumns(
            {"_from": datediff(fill_start, date), "_to": datediff(fill_end, date)}
        )
        .withColumn("_offset", explode(sequence("_from", "_to")))
        .select(
            *keys,
            date_add(date, offset).alias("date"),
            when(offset == 0, col(value_col)).otherwise(0).alias(value_col),
        )
    )


def with_position(dense_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``days_before``, ``days_after`` and ``series_days`` to the rows of gap-free series."""
    date_window = Window.partitionBy(*keys).orderBy("date")
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    indexed_df = dense_df.withColumns(
        {
            "days_before": row_number().over(date_window) - 1,
            "series_days": count("*").over(full_window).cast("int"),
        }
    )
    return indexed_df.withColumn(
        "days_after", col("series_days") - col("days_before") - 1
    )


def holdout_split(
    dense_df: DataFrame, keys: Sequence[str], holdout_days: int = DEFAULT_HOLDOUT_DAYS
) -> DataFrame:
    """Label each series' last ``holdout_days`` as ``test`` and the rest as ``train`` in ``split``.

    Series that would have no training data are dropped.
    """
    split = when(col("days_after") < holdout_days, "test").otherwise("train")
    eligible_df = with_position(dense_df, keys).filter(
        col("series_days") > holdout_days
    )
    return eligible_df.select(*dense_df.columns, split.alias("split"))


def pack_series(dense_df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per gap-free series, with its ``last_date`` and a ``history`` array of values."""
    points = sort_array(
        collect_list(struct("date", col(value_col).cast("double").alias("v")))
    )
    return dense_df.groupBy(*keys).agg(
        F.max("date").alias("last_date"), points["v"].alias("history")
    )


def append_days(
    packed_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    end: Column,
) -> DataFrame:
    """Extend packed series to ``end`` with the values in ``new_df``, zero-filling missing dates.

    Keys that occur only in ``new_df`` start a new series, with nulls in any additional columns.
    """
    empty_array = array().cast("array<double>")
    new_packed_df = pack_series(
        fill_calendar(new_df, keys, value_col, end=end), keys, value_col
    )
    old_values = coalesce("history", empty_array)
    new_values = coalesce("_fresh", empty_array)
    padding = array_repeat(
        lit(0.0), zeroifnull(datediff(end, "last_date") - size(new_values))
    )
    return (
        packed_df.join(
            new_packed_df.select(*keys, col("history").alias("_fresh")),
            list(keys),
            "full",
        )
        .withColumns(
            {"history": concat(old_values, padding, new_values), "last_date": end}
        )
        .drop("_fresh")
    )


def split_packed_holdout(
    packed_df: DataFrame, holdout_days: int = DEFAULT_HOLDOUT_DAYS
) -> DataFrame:
    """Move the last ``holdout_days`` of each packed series to ``actuals`` and add ``train_days``.

    Series that would have no training data are dropped.
    """
    train_days = size("history") - holdout_days
    return packed_df.filter(train_days > 0).withColumns(
        {
            "train_days": train_days,
            "actuals": F.slice("history", train_days + 1, holdout_days),
            "history": F.slice("history", 1, train_days),
            "last_date": date_sub("last_date", holdout_days),
        }
    )


def unpack_forecasts(forecasts: DataFrame) -> DataFrame:
    """Explode the ``means`` and ``stddevs`` arrays into one row per date after ``last_date``.

    Each row has a 1-based ``step``, ``date``, ``mean`` and ``stddev``.
    """
    step = col("_index") + 1
    return (
        forecasts.select("*", posexplode("means").alias("_index", "mean"))
        .withColumns(
            {
                "stddev": get("stddevs", "_index"),
                "step": step,
                "date": date_add("last_date", step),
            }
        )
        .drop("means", "stddevs", "last_date", "_index")
    )


def score_rows(
    scored: DataFrame, keys: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Explode ``scores`` into rows of ``name``, ``score`` and ``is_lowest`` (true for one row per key)."""
    min_index = (array_position("scores", array_min("scores")) - 1).alias("lowest")
    return scored.select(
        *keys, min_index, posexplode("scores").alias("index", "score")
    ).select(
        *keys,
        get(lit(list(names)), "index").alias("name"),
        "score",
        (col("index") == col("lowest")).alias("is_lowest"),
    )


def autocorrelation(
    dense_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    max_lag: int = 14,
    min_days: int = 28,
) -> DataFrame:
    """Return each series' autocorrelation at lags 1 to ``max_lag``, or null for a constant series."""
    date_window = Window.partitionBy(*keys).orderBy("date")
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    deviation = col("_deviation")
    lags = range(1, max_lag + 1)
    products = {
        f"_product_{lag}": deviation * F.lag(deviation, lag).over(date_window)
        for lag in lags
    }
    sums = (
        dense_df.withColumn(
            "_deviation", col(value_col) - avg(value_col).over(full_window)
        )
        .withColumns(products)
        .groupBy(*keys)
        .agg(
            count("*").cast("int").alias("series_days"),
            F.sum(deviation * deviation).alias("squares"),
            array(*[F.sum(name) for name in products]).alias("products"),
        )
        .filter(col("series_days") >= min_days)
    )
    return sums.select("*", posexplode("products").alias("index", "product")).select(
        *keys,
        (col("index") + 1).alias("lag_days"),
        "series_days",
        try_divide("product", "squares").alias("autocorrelation"),
    )


def flag_anomalies(
    dense_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weeks: int = 8,
    tolerance: float = 4.0,
) -> DataFrame:
    """Flag anomalies by comparing each day with the same weekday in the previous ``weeks`` weeks.

    ``expected`` is the median of those days and ``spread`` is their median absolute deviation (MAD),
    so the baseline is robust to earlier outages and spikes. A day is an anomaly if it deviates from
    ``expected`` by more than ``tolerance * max(spread, 1)``.
    """
    date_window = Window.partitionBy(*keys).orderBy("date")
    weekly_lags = [
        F.lag(value_col, DAYS_PER_WEEK * week).over(date_window)
        for week in range(1, weeks + 1)
    ]
    expected = col("expected")
    threshold = tolerance * greatest("spread", lit(1.0))
    return (
        dense_df.withColumn("peers", array(*weekly_lags))
        .filter(col("peers")[weeks - 1].isNotNull())
        .withColumn("expected", array_median(col("peers")))
        .withColumn("distances", transform("peers", lambda x: F.abs(x - expected)))
        .withColumn("spread", array_median(col("distances")))
        .withColumn("is_anomaly", F.abs(col(value_col) - expected) > threshold)
        .drop("peers", "distances")
    )
