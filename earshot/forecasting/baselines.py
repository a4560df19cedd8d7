"""Baseline forecasts, used as benchmarks and as fallbacks when a model cannot be fitted."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    avg,
    ceil,
    col,
    desc,
    element_at,
    explode,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sqrt,
    transform,
    when,
)

from earshot.functions.clock import DAYS_PER_WEEK
from earshot.functions.numeric import array_mean
from earshot.operators.series import DEFAULT_HOLDOUT_DAYS

SIMPLE_WEEKS = 3


def last_week(step: Column) -> Column:
    """Return the seasonal naive forecast ``step`` days ahead, or null if ``history`` has under seven values."""
    days = size("history")
    return when(
        days >= DAYS_PER_WEEK,
        get("history", days - DAYS_PER_WEEK + (step - 1) % DAYS_PER_WEEK),
    )


def fill_with_simple_forecast(extended: DataFrame, horizon: int) -> DataFrame:
    """Fill ``means`` and ``stddevs`` with a baseline forecast where either is null, and set ``is_fallback``.

    Series longer than a week use each weekday's mean over at most the last ``SIMPLE_WEEKS`` weeks,
    with error variance accumulating weekly. Shorter series use their overall mean. A few days are
    too few to estimate the variance of a count, so it is floored at the mean, as for a Poisson
    distribution.
    """
    recent = col("_recent")
    days = size("_recent")
    is_fallback = col("is_fallback")
    level = col("_level")
    variance = col("_variance")
    use_seasonal = days > DAYS_PER_WEEK
    weekly_diffs = transform(
        recent, lambda y, day: y - get(recent, day - DAYS_PER_WEEK)
    )
    residuals = when(use_seasonal, array_compact(weekly_diffs)).otherwise(
        transform(recent, lambda y: y - level)
    )
    steps = sequence(lit(1), lit(horizon))

    def forecast_mean(step: Column) -> Column:
        same_weekday = sequence(
            days % DAYS_PER_WEEK + (step - 1) % DAYS_PER_WEEK,
            days - 1,
            lit(DAYS_PER_WEEK),
        )
        return when(
            use_seasonal, array_mean(transform(same_weekday, lambda day: recent[day]))
        ).otherwise(level)

    def forecast_stddev(step: Column) -> Column:
        return sqrt(
            variance
            * when(use_seasonal, ceil(step / DAYS_PER_WEEK)).otherwise(1 + 1 / days)
        )

    observed_variance = array_mean(
        transform(residuals, lambda residual: residual * residual)
    )
    lookback = least(size("history"), lit(SIMPLE_WEEKS * DAYS_PER_WEEK))
    return (
        extended.withColumn(
            "is_fallback", col("means").isNull() | col("stddevs").isNull()
        )
        .withColumn(
            "_recent", when(is_fallback, F.slice("history", -lookback, lookback))
        )
        .withColumn("_level", array_mean(recent))
        .withColumn("_variance", greatest(observed_variance, level))
        .withColumns(
            {
                "means": when(is_fallback, transform(steps, forecast_mean)).otherwise(
                    col("means")
                ),
                "stddevs": when(
                    is_fallback, transform(steps, forecast_stddev)
                ).otherwise(col("stddevs")),
            }
        )
        .drop("_recent", "_level", "_variance")
    )


def recent_weekday_means(
    series_df: DataFrame, value_col: str, weeks: int = 8
) -> list[float]:
    """Return one series' weekday means, Monday first, over its last ``weeks``; missing dates count as 0."""
    latest_rows = (
        series_df.select("date", value_col)
        .orderBy(desc("date"))
        .take(weeks * DAYS_PER_WEEK)
    )
    window_rows = [
        row
        for row in latest_rows
        if (latest_rows[0]["date"] - row["date"]).days < weeks * DAYS_PER_WEEK
    ]
    return [
        sum(row[value_col] for row in window_rows if row["date"].weekday() == weekday)
        / weeks
        for weekday in range(DAYS_PER_WEEK)
    ]


def rolling_origin_errors(
    packed_df: DataFrame,
    keys: Sequence[str],
    folds: int = 3,
    holdout_days: int = DEFAULT_HOLDOUT_DAYS,
) -> DataFrame:
    """Compute the MAE of four baselines on each packed series using rolling-origin cross-validation.

    Fold 1 tests on the last ``holdout_days``, fold 2 on the preceding window, and so on. Each fold
    trains on all earlier days and is skipped if it has less than a week of training data.
    """
    train_days = col("train_days")
    step = col("index") + 1

    def compute_weekday_mean(weekday: Column) -> Column:
        same_weekday = sequence(weekday, train_days - 1, lit(DAYS_PER_WEEK))
        return array_mean(transform(same_weekday, lambda day: get("history", day)))

    predictions = {
        "last_value": element_at("history", -1),
        "last_week": last_week(step),
        "mean": col("level"),
        "weekday_mean": get("weekday_means", (train_days + step - 1) % DAYS_PER_WEEK),
    }
    group_cols = [*keys, "fold", "train_days"]
    return (
        packed_df.withColumn("fold", explode(sequence(lit(1), lit(folds))))
        .withColumn("train_days", size("history") - col("fold") * holdout_days)
        .filter(train_days >= DAYS_PER_WEEK)
        .withColumn("actuals", F.slice("history", train_days + 1, holdout_days))
        .withColumn("history", F.slice("history", 1, train_days))
        .withColumn("level", array_mean(col("history")))
        .withColumn(
            "weekday_means",
            transform(lit(list(range(DAYS_PER_WEEK))), compute_weekday_mean),
        )
        .select("*", posexplode("actuals").alias("index", "actual"))
        .groupBy(*group_cols)
        .agg(
            *[
                avg(F.abs(col("actual") - pred)).alias(name)
                for name, pred in predictions.items()
            ]
        )
        .unpivot(group_cols, list(predictions), "method", "mae")
        .select(*keys, "fold", "method", "train_days", "mae")
    )
