"""Additive weekday models with closed-form fits, computed using only Spark aggregations.

Both models aggregate each series to one row of sufficient statistics per weekday, then fit on
those seven rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    date_add,
    desc,
    explode,
    greatest,
    lit,
    map_from_entries,
    row_number,
    sequence,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    weekday,
    zeroifnull,
)

from earshot.operators.series import DEFAULT_HORIZON_DAYS, with_position


def _generate_future_dates(models_df: DataFrame, horizon: int) -> DataFrame:
    steps_df = models_df.withColumn("step", explode(sequence(lit(1), lit(horizon))))
    return steps_df.withColumn("date", date_add("last_date", "step"))


def _collect_weekday_map(value: Column) -> Column:
    return map_from_entries(collect_list(struct("weekday", value)))


def trend_weekday_forecast(
    dense_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    horizon: int = DEFAULT_HORIZON_DAYS,
    min_days: int = 28,
) -> DataFrame:
    """Forecast each gap-free series with a least-squares linear trend and per-weekday intercepts.

    Because each weekday has its own intercept, the slope is the within-weekday covariance of day
    and value divided by the within-weekday variance of day. Returns ``date``, the unclipped
    ``mean`` and ``trend_per_day``.
    """
    day = col("days_before").cast("double")
    y = col(value_col)
    weekday_stats_df = (
        with_position(dense_df, keys)
        .filter(col("series_days") >= min_days)
        .groupBy(*keys, "series_days", weekday("date").alias("weekday"))
        .agg(
            F.max("date").alias("last_date"),
            avg(day).alias("mean_day"),
            avg(y).alias("mean_value"),
            (F.sum(day * y) - avg(day) * F.sum(y)).alias("covariation"),
            (F.sum(day * day) - avg(day) * F.sum(day)).alias("variation"),
        )
    )
    models_df = weekday_stats_df.groupBy(*keys, "series_days").agg(
        F.max("last_date").alias("last_date"),
        (F.sum("covariation") / F.sum("variation")).alias("trend_per_day"),
        _collect_weekday_map(struct("mean_day", "mean_value")).alias("centres"),
    )
    centroid = col("centres")[weekday("date")]
    days_from_centroid = col("series_days") - 1 + col("step") - centroid["mean_day"]
    mean = centroid["mean_value"] + col("trend_per_day") * days_from_centroid
    return _generate_future_dates(models_df, horizon).select(
        *keys, "date", mean.alias("mean"), "trend_per_day"
    )


def level_weekday_forecast(
    observed_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    horizon: int = DEFAULT_HORIZON_DAYS,
    min_observations: int = 28,
    half_life: float = 28.0,
) -> DataFrame:
    """Forecast series with missing dates, such as daily averages, as a level plus weekday effects.

    Weights decay exponentially, halving every ``half_life`` observations. James-Stein shrinkage
    reduces the weekday effects by the fraction of their variance attributable to noise, so an exact
    weekly pattern is preserved and a spurious one is removed. Returns ``date``, ``mean`` and
    ``stddev``.
    """
    models_df = _fit_weekday_models(
        _weighted_weekday_sums(observed_df, keys, value_col, half_life), keys
    )
    future_df = _generate_future_dates(
        models_df.filter(col("values") >= min_observations), horizon
    )
    effect = zeroifnull(try_element_at("effects", weekday("date")))
    return future_df.select(
        *keys, "date", (col("level") + col("trust") * effect).alias("mean"), "stddev"
    )


def _weighted_weekday_sums(
    observed_df: DataFrame, keys: Sequence[str], value_col: str, half_life: float
) -> DataFrame:
    """Aggregate weights (``mass``) and deviations from the series' weighted mean (``level``) by weekday."""
    y, weight = col(value_col), col("weight")
    recency_window = Window.partitionBy(*keys).orderBy(desc("date"))
    series_window = recency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    deviation = y - col("level")
    return (
        observed_df.withColumn(
            "weight", F.pow(0.5, row_number().over(recency_window) / half_life)
        )
        .withColumn(
            "level",
            F.sum(weight * y).over(series_window) / F.sum(weight).over(series_window),
        )
        .groupBy(*keys, weekday("date").alias("weekday"))
        .agg(
            F.max("level").alias("level"),
            F.max("date").alias("last_date"),
            count("*").alias("values"),
            F.sum(weight).alias("mass"),
            F.sum(weight * weight).alias("squared_mass"),
            try_divide(F.sum(weight * deviation), F.sum(weight)).alias("effect"),
            F.sum(weight * deviation * deviation).alias("squares"),
        )
    )


def _fit_weekday_models(weekday_stats_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Decompose each series' variance into weekday effects and noise to get the shrinkage factor ``trust``."""
    total_weight = F.sum("mass")
    # Weighted degrees of freedom used by the per-weekday means and by the overall level alone.
    weekday_dof = F.sum(try_divide("squared_mass", "mass"))
    level_dof = F.sum("squared_mass") / total_weight
    ss_between = F.sum(col("mass") * col("effect") ** 2)
    noise_var = greatest(
        try_divide(F.sum("squares") - ss_between, total_weight - weekday_dof), lit(0.0)
    )
    shrinkage_factor = greatest(
        1 - try_divide(noise_var * (weekday_dof - level_dof), ss_between), lit(0.0)
    )
    fit_var_ratio = (
        level_dof + shrinkage_factor * (weekday_dof - level_dof)
    ) / total_weight
    return weekday_stats_df.groupBy(*keys).agg(
        F.sum("values").alias("values"),
        F.max("level").alias("level"),
        F.max("last_date").alias("last_date"),
        _collect_weekday_map(col("effect")).alias("effects"),
        shrinkage_factor.alias("trust"),
        sqrt(noise_var * (1 + fit_var_ratio)).alias("stddev"),
    )
