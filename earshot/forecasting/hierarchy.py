"""Hierarchical forecasts, reconciled so that the groups sum to the total."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, grouping, lit, try_divide, when, zeroifnull

from earshot.forecasting import arima
from earshot.functions.numeric import floor_at_zero
from earshot.operators.series import DEFAULT_HORIZON_DAYS, fill_calendar, pack_series
from earshot.runtime import materialize


def reconciled_forecast(
    df: DataFrame, group_col: str, value_col: str, horizon: int = DEFAULT_HORIZON_DAYS
) -> DataFrame:
    """Forecast daily ``value_col`` per ``group_col`` and in total, over a shared date range.

    ``level`` is ``total`` or the name of the grouping column, in which null counts as its own
    group. The two levels are fitted independently, then ``reconcile`` makes their ``mean`` add up.
    """
    level = (
        when(grouping(group_col) == 1, "total").otherwise(lit(group_col)).alias("level")
    )
    series = materialize(
        df.groupingSets([["date", group_col], ["date"]], "date", group_col).agg(
            level, F.sum(value_col).alias(value_col)
        )
    )
    start, end = series.agg(F.min("date"), F.max("date")).first()
    keys = ["level", group_col]
    dense_series = fill_calendar(
        series, keys, value_col, start=lit(start), end=lit(end)
    )
    forecasts = arima.forecast(pack_series(dense_series, keys, value_col), horizon)
    return reconcile(forecasts.select(*keys, "date", "mean", "stddev")).drop("stddev")


def reconcile(forecasts: DataFrame) -> DataFrame:
    """Adjust ``mean`` so that each date's group forecasts are non-negative and sum to the total.

    The discrepancy between levels is distributed in proportion to forecast variance. This is the
    weighted least-squares solution, so lower-variance forecasts are adjusted less. Negative group
    forecasts are floored at 0, and the rest are rescaled to compensate.
    """
    date_window = Window.partitionBy("date")
    is_total = col("level") == "total"
    mean = col("mean")
    variance = col("stddev") ** 2
    sign = when(is_total, -1).otherwise(1)
    weight = zeroifnull(try_divide(variance, F.sum(variance).over(date_window)))
    adjusted_mean = floor_at_zero(
        mean - sign * weight * F.sum(sign * mean).over(date_window)
    )
    total = F.sum(when(is_total, mean)).over(date_window)
    group_sum = F.sum(when(~is_total, mean)).over(date_window)
    share = zeroifnull(try_divide(when(is_total, group_sum).otherwise(mean), group_sum))
    return forecasts.withColumn("mean", adjusted_mean).withColumn("mean", total * share)
