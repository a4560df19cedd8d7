"""Numeric column helpers for series and forecasts."""

from collections.abc import Iterable
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, get, lit, sort_array, try_divide, when


def floor_at_zero(value: Column) -> Column:
    """Replace negative values with 0. Unlike ``greatest``, this preserves nulls."""
    return when(value < 0, 0.0).otherwise(value)


def array_mean(values: Column) -> Column:
    """Return the mean of a numeric array, or null if it is empty."""
    return try_divide(
        aggregate(values, lit(0.0), lambda acc, x: acc + x), F.size(values)
    )


def array_median(values: Column) -> Column:
    """Return the median of a non-empty array, averaging the two middle values if its length is even."""
    sorted_values = sort_array(values)
    size = F.size(values)
    lower = ((size - 1) / 2).cast("int")
    upper = (size / 2).cast("int")
    return (get(sorted_values, lower) + get(sorted_values, upper)) / 2


def linear_score(
    features_col: str, weights: Iterable[float], intercept: float
) -> Column:
    """Apply a fitted linear model to an array column using native expressions that support codegen."""
    terms = [
        col(features_col)[index] * float(weight) for index, weight in enumerate(weights)
    ]
    return sum(terms, lit(float(intercept)))


def confidence_z_score(confidence: float) -> float:
    """Return the two-sided z-score for a confidence level, rounded to six decimals."""
    return round(NormalDist().inv_cdf(0.5 + confidence / 2), 6)


def bounded_forecast(output_col: str, confidence: float = 0.95) -> list[Column]:
    """Derive ``output_col``, ``lower_bound`` and ``upper_bound`` from the ``mean`` and ``stddev`` columns.

    Counts and durations cannot be negative, so all three are floored at 0 after the
    bounds are computed from the unfloored mean.
    """
    mean = col("mean")
    margin = confidence_z_score(confidence) * col("stddev")
    return [
        floor_at_zero(mean).alias(output_col),
        floor_at_zero(mean - margin).alias("lower_bound"),
        floor_at_zero(mean + margin).alias("upper_bound"),
    ]
