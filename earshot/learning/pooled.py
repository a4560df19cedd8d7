"""Linear models of daily activity, fitted on data pooled across all users."""

import datetime
from collections.abc import Iterator, Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    least,
    lit,
    size,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from earshot.functions.arrow import map_batches
from earshot.functions.clock import DAYS_PER_WEEK, is_weekend
from earshot.functions.numeric import floor_at_zero, linear_score
from earshot.runtime import materialize

BASELINE_DAYS = 14


def _solve_normal_equations(augmented_matrix: list[list[int]]) -> list[float] | None:
    """Solve the normal equations in rational arithmetic; return None if there is no unique solution.

    Exact arithmetic distinguishes a singular system from an ill-conditioned one. The coefficient
    matrix is positive semi-definite, so it is singular if and only if elimination hits a zero pivot.
    """
    rows = [[Fraction(entry) for entry in row] for row in augmented_matrix]
    for index in range(len(rows)):
        if rows[index][index] == 0:
            return None
        pivot_row = [entry / rows[index][index] for entry in rows[index]]
        rows = [
            [
                entry - row[index] * pivot_entry
                for entry, pivot_entry in zip(row, pivot_row)
            ]
            for row in rows
        ]
        rows[index] = pivot_row
    return [float(row[-1]) for row in rows]


def lag_regression(
    dense_series: DataFrame,
    keys: Sequence[str],
    value_col: str,
    lags: Sequence[int] = (1, 2, 7),
) -> DataFrame:
    """Fit a least-squares regression of each day's value on its lags and a weekend indicator.

    Spark aggregates the cross products in one pass, so the solver needs only those sums. Returns
    one row per ``term``, or no rows if the solution is not unique.
    """
    date_window = Window.partitionBy(*keys).orderBy("date")
    terms = {
        "intercept": lit(1),
        **{f"lag_{lag}": F.lag(value_col, lag).over(date_window) for lag in lags},
        "weekend": is_weekend("date").cast("int"),
    }
    term_names = list(terms)
    cross_products = [
        [F.sum(col(a) * col(b)) for b in [*term_names, value_col]] for a in term_names
    ]
    normal_equations = (
        dense_series.withColumns(terms)
        .filter(col(f"lag_{max(lags)}").isNotNull())
        .agg(
            count("*").alias("examples"),
            array(*map(array, cross_products)).alias("system"),
        )
        .filter(col("examples") > 0)
    )

    def solve(batch: pa.RecordBatch) -> Iterator[tuple]:
        for row in batch.to_pylist():
            for name, coefficient in zip(
                term_names, _solve_normal_equations(row["system"]) or ()
            ):
                yield name, coefficient, row["examples"]

    return map_batches(
        normal_equations, solve, "term string, coefficient double, example_count bigint"
    )


def _history_features(
    dense_series: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute each day's ``baseline`` and ``features`` array from the preceding days.

    Rolling means use differences of one running total, which is cheaper than a sliding window each.
    """
    date_window = Window.partitionBy(*keys).orderBy("date")
    history_window = date_window.rowsBetween(Window.unboundedPreceding, -1)
    total = col("total_before")
    days = col("days_before")
    baseline = col("baseline")

    def rolling_mean(span: int) -> Column:
        return try_divide(
            total - F.lag(total, span, 0).over(date_window), least(days, lit(span))
        )

    def same_weekday_mean(weeks: range) -> Column:
        values = [coalesce(col(f"week_{week}"), baseline) for week in weeks]
        return sum(values) / len(values)

    history_columns = {
        "baseline": rolling_mean(BASELINE_DAYS),
        **{f"mean_{span}": rolling_mean(span) for span in (1, 3, 7, 28, 56)},
        **{
            f"week_{week}": F.lag(value_col, week * DAYS_PER_WEEK).over(date_window)
            for week in range(1, 9)
        },
    }
    means = [col(name) for name in history_columns if name.startswith("mean_")]
    means += [
        total / days,
        same_weekday_mean(range(1, 3)),
        same_weekday_mean(range(3, 9)),
    ]
    weekday_features = [
        when(weekday("date") == day, baseline).otherwise(0.0)
        for day in range(DAYS_PER_WEEK)
    ]
    features = array(*[mean - baseline for mean in means], *weekday_features).alias(
        "features"
    )
    return (
        dense_series.withColumns(
            {
                "total_before": zeroifnull(F.sum(value_col).over(history_window)),
                "days_before": count("*").over(history_window),
            }
        )
        .withColumns(history_columns)
        .filter(days >= BASELINE_DAYS)
        .select(*keys, "date", col(value_col).alias("actual"), "baseline", features)
    )


def next_day_predictions(
    dense_series: DataFrame, keys: Sequence[str], value_col: str, cutoff: datetime.date
) -> DataFrame:
    """Predict each day from ``cutoff`` on with one ridge regression trained on the days before it.

    The model learns a correction to ``baseline``, the trailing 14-day mean, from shorter- and
    longer-term means and the weekday. Regularization is stronger with fewer training examples;
    with none, the correction is zero. Returns ``date``, ``actual``, ``baseline`` and ``predicted``.
    """
    examples = materialize(_history_features(dense_series, keys, value_col))
    training = examples.filter(col("date") < cutoff)
    num_examples, num_features = training.agg(
        count("*"), F.max(size("features"))
    ).first()
    correction = lit(0.0)
    if num_examples:
        labelled = training.select(
            array_to_vector("features").alias("features"),
            (col("actual") - col("baseline")).alias("label"),
        )
        model = LinearRegression(
            solver="normal", regParam=0.01 + num_features / num_examples
        ).fit(labelled)
        correction = linear_score("features", model.coefficients, model.intercept)
    predicted = floor_at_zero(col("baseline") + correction).alias("predicted")
    holdout = examples.filter(col("date") >= cutoff)
    return holdout.select(*keys, "date", "actual", "baseline", predicted)
