"""Evaluate forecasts on holdout data: ``arima.backtest`` metrics and model comparison."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    col,
    count,
    greatest,
    lit,
    sequence,
    size,
    transform,
    zip_with,
)

from earshot.forecasting import arima, changepoints
from earshot.forecasting.baselines import last_week
from earshot.functions.numeric import array_mean, confidence_z_score
from earshot.operators.series import (
    DEFAULT_HOLDOUT_DAYS,
    split_packed_holdout,
    score_rows,
)

_RECENT_DAYS = 28


def errors_by_series(backtest: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each series' MAE and that of a seasonal naive baseline repeating the last training week."""
    return backtest.groupBy(*keys, "train_days").agg(
        avg("absolute_error").alias("mae"),
        avg(F.abs(col("actual") - col("naive"))).alias("naive_mae"),
    )


def coverage_by_step(backtest: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Return prediction interval coverage, MAE and mean interval width for each forecast step."""
    margin = confidence_z_score(confidence) * col("stddev")
    return backtest.groupBy("step").agg(
        count("*").alias("series_count"),
        avg((col("absolute_error") <= margin).cast("int")).alias("coverage"),
        avg("absolute_error").alias("mae"),
        avg(2 * margin).alias("mean_width"),
    )


def compare_models(
    packed: DataFrame, keys: Sequence[str], holdout_days: int = DEFAULT_HOLDOUT_DAYS
) -> DataFrame:
    """Score two baselines and two fitted models on the same holdout of series with ``holiday_days``.

    Returns ``model``, ``mae`` and ``is_best``; ties go to the simpler model. Forecasts are floored
    at 0 before scoring to match the published output. Series need four weeks of training data.
    """

    def mae(means: Column | str) -> Column:
        errors = zip_with(
            "actuals", means, lambda y, mean: F.abs(y - greatest(mean, lit(0)))
        )
        return array_mean(errors)

    recent_mean = array_mean(F.slice("history", -_RECENT_DAYS, _RECENT_DAYS))
    scores = {
        "recent_mean": mae(array_repeat(recent_mean, holdout_days)),
        "last_week": mae(transform(sequence(lit(1), lit(holdout_days)), last_week)),
        "changepoint_trend": mae("means"),
        "seasonal_arima": mae("arima_means"),
    }
    train_series = split_packed_holdout(
        packed.filter(size("history") >= _RECENT_DAYS + holdout_days), holdout_days
    )
    arima_forecasts = arima.extend(train_series, holdout_days).withColumnRenamed(
        "means", "arima_means"
    )
    return (
        changepoints.extend(arima_forecasts.drop("stddevs"), holdout_days)
        .select(*keys, array(*scores.values()).alias("scores"))
        .transform(score_rows, keys, list(scores))
        .toDF(*keys, "model", "mae", "is_best")
    )
