"""Fit and apply seasonal ARIMA (1,1,1)(1,1,1) with period 7, one model per series.

The operators take *packed* series (see ``operators.series.pack_series``): one row per key with
``last_date`` and ``history``. Rows are distributed evenly across Spark tasks, and each task fits
its series in blocks of similar length. All other columns pass through.
"""

import logging
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    element_at,
    exists,
    get,
    lit,
    sequence,
    size,
)

from earshot.forecasting.arima_math import (
    COEFFICIENTS,
    MEMORY,
    PERIOD,
    difference,
    estimate_coefficients,
    forecast_signals,
    smooth,
)
from earshot.forecasting.baselines import fill_with_simple_forecast, last_week
from earshot.functions.arrow import (
    list_column,
    list_rows,
    to_double_array,
    with_computed_columns,
)
from earshot.operators.relational import join_lookup
from earshot.operators.series import (
    DEFAULT_HOLDOUT_DAYS,
    DEFAULT_HORIZON_DAYS,
    split_packed_holdout,
    score_rows,
    unpack_forecasts,
)
from earshot.runtime import spread

# Differencing drops eight days, and two full weeks must remain.
MIN_FIT_DAYS = MEMORY + 2 * PERIOD

# Candidate model orders, simplest first, mapped to their free coefficients.
CANDIDATE_ORDERS = {
    "none": (),
    "ar": ("ar", "seasonal_ar"),
    "ma": ("ma", "seasonal_ma"),
    "full": COEFFICIENTS,
}

# A forecast is divergent if its magnitude exceeds this multiple of the series' peak.
_MAX_PEAK_MULTIPLIER = 3
_DAYS_PER_BLOCK = 1 << 16

Solver = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def _solve_in_blocks(
    batch: pa.RecordBatch, solve: Solver, n_outputs: int
) -> np.ndarray:
    """Apply ``solve(rows, signals, days)`` to a batch in blocks, returning NaN for unsolvable series.

    Each series' padded width depends only on its own length. If a block fails, its series are
    retried individually so that one bad series does not fail the rest.
    """
    signal_cols = [
        name for name in ("history", "regressor") if name in batch.schema.names
    ]
    series = [
        np.stack(row) for row in zip(*[list_rows(batch[name]) for name in signal_cols])
    ]
    days = np.array([row.shape[1] if np.isfinite(row).all() else 0 for row in series])
    pad_multiple = 2 ** np.maximum(np.frexp(days)[1] - 2, 5)
    widths = np.where(days >= MIN_FIT_DAYS, -(-days // pad_multiple) * pad_multiple, 0)
    pending_blocks = []
    for width in np.unique(widths[widths > 0]):
        rows = np.flatnonzero(widths == width)
        block_size = max(_DAYS_PER_BLOCK // width, 1)
        pending_blocks += np.split(
            rows[np.argsort(days[rows])], range(block_size, len(rows), block_size)
        )
    results = np.full((len(series), n_outputs), np.nan)
    while pending_blocks:
        rows = pending_blocks.pop()
        signals = np.zeros((len(rows), len(signal_cols), widths[rows[0]]))
        for padded, row in zip(signals, rows):
            padded[:, : days[row]] = series[row]
        try:
            with np.errstate(all="ignore"):
                results[rows] = solve(rows, signals, days[rows])
        except np.linalg.LinAlgError as error:
            if len(rows) > 1:
                pending_blocks.extend(rows[:, None])
            else:
                logging.getLogger(__name__).warning("Could not fit a series: %s", error)
    return results


def series_extremes(values: np.ndarray) -> np.ndarray:
    """Return a series' maximum absolute value and its largest week-over-week increase and decrease."""
    weekly_diff = values[PERIOD:] - values[:-PERIOD]
    return np.array([np.abs(values).max(), weekly_diff.max(), -weekly_diff.min()])


def is_divergent(
    means: np.ndarray, stddevs: np.ndarray, extremes: np.ndarray
) -> np.ndarray:
    """Flag forecasts outside the plausible range implied by their ``series_extremes``.

    On a short or sparse series, the maximum-likelihood model can mistake a one-day spike for a
    steep trend. A trend is accepted only to the extent that every week supports it, or if the fit
    is exact.
    """
    peak, max_increase, max_decrease = extremes.T
    trend_allowance = (
        np.maximum(-np.minimum(max_increase, max_decrease), 0) * means.shape[1] / PERIOD
    )
    is_exact_fit = stddevs[:, 0] <= 1e-6 * peak
    return ~is_exact_fit & (
        np.abs(means).max(axis=1) > _MAX_PEAK_MULTIPLIER * (peak + trend_allowance)
    )


def _is_estimable(min_days: int) -> Column:
    """Check that a series is long enough and is not just an exact weekly pattern plus a linear trend."""
    history = col("history")

    def has_nonzero_diff(day: Column) -> Column:
        daily_diff = get(history, day) - get(history, day - 1)
        return daily_diff != get(history, day - PERIOD) - get(history, day - MEMORY)

    has_min_days = size(history) >= max(min_days, MIN_FIT_DAYS)
    return has_min_days & exists(
        sequence(lit(MEMORY), size(history) - 1), has_nonzero_diff
    )


def fit_models(packed_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the maximum-likelihood coefficients of each estimable series."""
    output_cols = [*COEFFICIENTS, "sigma2", "log_likelihood"]

    def fit_block(_: np.ndarray, signals: np.ndarray, days: np.ndarray) -> np.ndarray:
        w = difference(signals)
        coefficients = estimate_coefficients(w, days - MEMORY)
        fit = smooth(w, days - MEMORY, coefficients)
        return np.column_stack([coefficients, fit.sigma2, fit.log_likelihood])

    def fit_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        return [
            to_double_array(column)
            for column in _solve_in_blocks(batch, fit_block, len(output_cols)).T
        ]

    estimable_df = spread(packed_df.filter(_is_estimable(MIN_FIT_DAYS)))
    models_df = with_computed_columns(
        estimable_df, fit_batch, ", ".join(f"{name} double" for name in output_cols)
    )
    return models_df.filter(col("log_likelihood").isNotNull()).select(
        *keys,
        size("history").alias("series_days"),
        *COEFFICIENTS,
        "sigma2",
        lit("exact").alias("likelihood_kind"),
        "log_likelihood",
    )


def select_orders(
    packed_df: DataFrame, keys: Sequence[str], min_days: int = 56
) -> DataFrame:
    """Compute the AIC of each of ``CANDIDATE_ORDERS`` for every series and flag the lowest."""

    def score_block(_: np.ndarray, signals: np.ndarray, days: np.ndarray) -> np.ndarray:
        w, days = difference(signals), days - MEMORY
        aic_scores = [
            2 * (len(free) + 1)
            - 2 * smooth(w, days, estimate_coefficients(w, days, free)).log_likelihood
            for free in CANDIDATE_ORDERS.values()
        ]
        return np.column_stack(aic_scores)

    def score_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        return [
            list_column(_solve_in_blocks(batch, score_block, len(CANDIDATE_ORDERS)))
        ]

    estimable_df = spread(packed_df.filter(_is_estimable(min_days)))
    scored_df = with_computed_columns(estimable_df, score_batch, "scores array<double>")
    return score_rows(scored_df, keys, list(CANDIDATE_ORDERS)).toDF(
        *keys, "candidate", "aic", "is_chosen"
    )


def with_coefficients(
    packed_df: DataFrame, coefficients: Mapping[str, float]
) -> DataFrame:
    """Add the same fixed ``coefficients`` to every series so that forecasting skips estimation."""
    return packed_df.withColumn(
        "coefficients", lit([float(coefficients[name]) for name in COEFFICIENTS])
    )


def with_models(
    packed_df: DataFrame, models_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join the ``coefficients`` from ``fit_models`` onto each series by key."""
    coefficients_df = models_df.select(
        *keys, array(*COEFFICIENTS).alias("coefficients")
    )
    return join_lookup(packed_df, coefficients_df, keys, "left")


def extend(
    packed_df: DataFrame, horizon: int = DEFAULT_HORIZON_DAYS, exact: bool = True
) -> DataFrame:
    """Forecast each series ``horizon`` days ahead, adding the arrays ``means`` and ``stddevs``.

    Existing ``coefficients`` are used as is. Missing or null ones are estimated and filled in,
    unless the series is too regular to identify them. If ``exact`` is false, presample errors are
    assumed to be 0 and the divergence check is skipped.

    If a ``regressor`` array accompanies ``history``, its ``effect`` is also estimated and excluded
    from the means. Series that are too short, fail to fit or diverge (see ``is_divergent``) fall
    back to a baseline forecast, flagged by ``is_fallback``.
    """
    if horizon < 1:
        raise ValueError(f"The horizon must be at least one day, got {horizon}.")
    if "coefficients" not in packed_df.columns:
        packed_df = packed_df.withColumn(
            "coefficients", lit(None).cast("array<double>")
        )
    nan_row = [np.nan] * len(COEFFICIENTS)

    def forecast_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        input_coefficients = np.array(
            [row or nan_row for row in batch["coefficients"].to_pylist()], dtype=float
        )

        def forecast_block(
            rows: np.ndarray, signals: np.ndarray, days: np.ndarray
        ) -> np.ndarray:
            coefficients = input_coefficients[rows]
            missing = np.isnan(coefficients).any(axis=1)
            coefficients[missing] = estimate_coefficients(
                difference(signals[missing]), days[missing] - MEMORY
            )
            means, stddevs, effects = forecast_signals(
                signals, days, coefficients, horizon, exact
            )
            coefficients[stddevs[:, 0] == 0] = np.nan
            if exact:
                extremes = np.array(
                    [
                        series_extremes(y[:n_days])
                        for y, n_days in zip(signals[:, 0], days)
                    ]
                )
                diverged = is_divergent(means, stddevs, extremes)
                means[diverged] = effects[diverged] = np.nan
            return np.column_stack([means, stddevs, coefficients, effects])

        results = _solve_in_blocks(
            batch, forecast_block, 2 * horizon + len(COEFFICIENTS) + 1
        )
        *arrays, effects = np.split(results, [horizon, 2 * horizon, -1], axis=1)
        return [*map(list_column, arrays), to_double_array(effects[:, 0])]

    forecast_schema = "means array<double>, stddevs array<double>, estimated array<double>, effect double"
    return (
        with_computed_columns(spread(packed_df), forecast_batch, forecast_schema)
        .withColumn("coefficients", coalesce("coefficients", "estimated"))
        .drop("estimated")
        .transform(fill_with_simple_forecast, horizon)
    )


def forecast(
    packed_df: DataFrame, horizon: int = DEFAULT_HORIZON_DAYS, exact: bool = True
) -> DataFrame:
    """Return the result of ``extend`` as rows with ``step``, ``date``, ``mean`` and ``stddev``."""
    return unpack_forecasts(
        extend(packed_df, horizon, exact).drop("history", "regressor", "coefficients")
    )


def backtest(
    packed_df: DataFrame, holdout_days: int = DEFAULT_HOLDOUT_DAYS, exact: bool = True
) -> DataFrame:
    """Hold out the last ``holdout_days`` of each series and forecast them from the preceding days.

    Only series longer than the holdout are included. Returns the ``forecast`` columns plus
    ``actual``, ``absolute_error``, ``train_days`` and ``naive``, the seasonal naive forecast from
    the last training week. Predictions are not clipped.
    """
    actual = element_at("actuals", col("step"))
    return (
        unpack_forecasts(
            extend(split_packed_holdout(packed_df, holdout_days), holdout_days, exact)
        )
        .withColumns(
            {
                "actual": actual,
                "absolute_error": F.abs(actual - col("mean")),
                "naive": last_week(col("step")),
            }
        )
        .drop("history", "actuals", "coefficients")
    )
