"""Public holidays as an exogenous regressor for daily series."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_set,
    datediff,
    size,
    transform,
    when,
    zeroifnull,
)

from earshot.forecasting import arima
from earshot.operators.relational import join_lookup
from earshot.operators.series import DEFAULT_HORIZON_DAYS


def with_holidays(packed: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add ``holiday_days``: the holidays of each series' ``country``, as day offsets from the series start."""
    calendars = holidays.groupBy("country").agg(
        collect_set("holiday_date").alias("_dates")
    )

    def to_day_offset(date: Column) -> Column:
        return datediff(date, "last_date") + size("history") - 1

    day_offsets = coalesce(
        transform("_dates", to_day_offset), array().cast("array<int>")
    )
    joined = join_lookup(packed, calendars, ["country"], "left")
    return joined.withColumn("holiday_days", day_offsets).drop("_dates")


def holiday_forecast(
    packed: DataFrame,
    holidays: DataFrame,
    horizon: int = DEFAULT_HORIZON_DAYS,
    min_days: int = 56,
) -> DataFrame:
    """Forecast packed series by regression on a holiday indicator with seasonal ARIMA errors.

    Returns the output of ``arima.forecast`` plus ``is_holiday`` and ``holiday_effect``. The effect
    is estimated jointly with the coefficients, and is 0 for a series without a past holiday.
    """
    regressor = transform(
        "history", lambda _, day: array_contains("holiday_days", day).cast("double")
    )
    model_input = with_holidays(
        packed.filter(size("history") >= min_days), holidays
    ).withColumns({"regressor": regressor, "last_day": size("history") - 1})
    lift = when(col("is_holiday"), col("holiday_effect")).otherwise(0.0)
    return (
        arima.forecast(model_input, horizon)
        .withColumn(
            "is_holiday", array_contains("holiday_days", col("last_day") + col("step"))
        )
        .withColumn("holiday_effect", zeroifnull("effect"))
        .withColumn("mean", col("mean") + lift)
        .drop("holiday_days", "last_day", "effect")
    )
