"""Incremental seasonal ARIMA updates whose cost is independent of history length.

Each fitted model summarizes its history in a Kalman filter, whose state is the contribution of past
days to each of the next eight (see ``arima_math``). Its forecasts match ``arima.extend`` on the full
series with the same coefficients.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from earshot.forecasting import arima
from earshot.forecasting.arima_math import (
    MEMORY,
    PERIOD,
    difference,
    lag_polynomial,
    presample_covariance,
)
from earshot.forecasting.baselines import fill_with_simple_forecast
from earshot.functions.arrow import list_column, list_rows, with_computed_columns
from earshot.operators.series import DEFAULT_HORIZON_DAYS

# Days of history a fitted model retains, for differencing new observations and for fallback forecasts.
RETAINED_HISTORY_DAYS = arima.MIN_FIT_DAYS

_STATE_WIDTHS = (1, 1, 3, MEMORY, MEMORY * MEMORY)
_SERIES_PER_BLOCK = 1024


@dataclass
class _Filters:
    """Kalman filters for a block of series. All fields except ``coefficients`` serialize to one array per series."""

    coefficients: np.ndarray
    days: np.ndarray
    squares: np.ndarray
    extremes: np.ndarray
    past: np.ndarray
    covariance: np.ndarray

    @classmethod
    def resume(cls, coefficients: np.ndarray, states: np.ndarray) -> "_Filters":
        """Restore filters from serialized states; a row of NaN initializes a new filter."""
        fields = np.split(np.nan_to_num(states), np.cumsum(_STATE_WIDTHS[:-1]), axis=1)
        filters = cls(
            coefficients, *fields[:-1], fields[-1].reshape(-1, MEMORY, MEMORY)
        )
        is_new = np.isnan(states[:, 0])
        filters.extremes[is_new], filters.covariance[is_new] = (
            -np.inf,
            presample_covariance(coefficients[is_new]),
        )
        return filters

    def states(self) -> np.ndarray:
        """Serialize the filter states in the format expected by ``resume``."""
        flat_covariance = self.covariance.reshape(len(self.past), -1)
        return np.hstack(
            [self.days, self.squares, self.extremes, self.past, flat_covariance]
        )

    def absorb(self, series: list[np.ndarray]) -> None:
        """Update the filters with each series' values after the first eight. Series must be sorted longest first."""
        self.extremes = np.maximum(
            self.extremes, [arima.series_extremes(y) for y in series]
        )
        counts = np.array([len(y) - MEMORY for y in series])
        diffs = difference(np.concatenate(series))
        offsets = np.cumsum(counts + MEMORY) - (counts + MEMORY)
        ar_weights, ma_weights = self._carried()
        transition = np.eye(MEMORY, k=1) - ma_weights[:, :, None] * np.eye(MEMORY)[0]
        weights = ar_weights + ma_weights
        for day in range(counts.max()):
            rows = slice(np.count_nonzero(counts > day))
            diff = diffs[offsets[rows] + day, None]
            state = self.past[rows]
            covariance = self.covariance[rows]
            innovation = diff - state[:, :1]
            variance = covariance[:, 0, :1] + 1
            gain = covariance[:, 0] / variance
            state = state + gain * innovation
            covariance = covariance - gain[:, :, None] * covariance[:, None, 0]
            self.past[rows] = (transition[rows] @ state[:, :, None])[:, :, 0] + weights[
                rows
            ] * diff
            self.covariance[rows] = transition[rows] @ covariance @ transition[rows].mT
            self.squares[rows] += innovation**2 / variance
            self.days[rows] += 1

    def forecast(
        self, last_values: np.ndarray, horizon: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return forecast means and standard deviations, given each series' last eight values.

        The recursion is vectorized over ten inputs: the state, a unit impulse per state component, and a unit error.
        """
        ar_weights, ma_weights = (
            weights.T[:, None].copy() for weights in self._carried()
        )
        # The axes are (day, input, series), so that each step works on contiguous memory.
        state = np.zeros((MEMORY + 1, MEMORY + 2, len(self.past)))
        state[:-1, 0], state[:-1, 1:-1] = self.past.T, np.eye(MEMORY)[:, :, None]
        values = np.zeros((MEMORY + horizon, *state.shape[1:]))
        error = np.eye(MEMORY + 2)[:, -1:]
        values[:MEMORY, 0] = last_values.T
        for day in range(MEMORY, MEMORY + horizon):
            diff = state[0] + error
            values[day] = diff + (
                values[day - 1] + values[day - PERIOD] - values[day - MEMORY]
            )
            state[:-1], error = state[1:] + ar_weights * diff + ma_weights * error, 0
        future = np.ascontiguousarray(values[MEMORY:].T)
        means = future[:, 0]
        jacobian = future[:, 1:-1]
        impulse_response = future[:, -1]
        variance_scale = np.cumsum(impulse_response**2, axis=1) + (
            (self.covariance @ jacobian) * jacobian
        ).sum(axis=1)
        return means, np.sqrt(np.maximum(self.squares / self.days * variance_scale, 0))

    def _carried(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the AR and MA weights of a day's differenced value and error on each of the next eight days."""
        ar, ma, seasonal_ar, seasonal_ma = self.coefficients.T
        return (
            -lag_polynomial(-ar, -seasonal_ar)[:, 1:],
            lag_polynomial(ma, seasonal_ma)[:, 1:],
        )


def update_models(models: DataFrame, horizon: int = DEFAULT_HORIZON_DAYS) -> DataFrame:
    """Update each model with the days appended to its ``history`` and add the ``arima.extend`` forecast columns.

    Rows are packed series with ``coefficients`` and ``state``, both initially null. A series is fitted
    on its own history once that is long enough. After that it retains only its filter state and its last
    ``RETAINED_HISTORY_DAYS`` values, to which the caller appends new observations.
    """

    def update_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        histories, coefficients, states = (
            list_rows(batch[name]) for name in ("history", "coefficients", "state")
        )
        results = np.full((len(batch), 2 * horizon + sum(_STATE_WIDTHS)), np.nan)
        empty_state = results[0, 2 * horizon :].copy()
        pending_values = [
            y[RETAINED_HISTORY_DAYS - MEMORY if len(state) else 0 :]
            for y, state in zip(histories, states)
        ]
        fitted_rows = [
            row
            for row, row_coefficients in enumerate(coefficients)
            if len(row_coefficients)
        ]
        fitted_rows.sort(key=lambda row: -len(pending_values[row]))
        for start in range(0, len(fitted_rows), _SERIES_PER_BLOCK):
            rows = fitted_rows[start : start + _SERIES_PER_BLOCK]
            stored_states = np.array(
                [states[row] if len(states[row]) else empty_state for row in rows]
            )
            filters = _Filters.resume(
                np.array([coefficients[row] for row in rows]), stored_states
            )
            filters.absorb([pending_values[row] for row in rows])
            means, stddevs = filters.forecast(
                np.array([histories[row][-MEMORY:] for row in rows]), horizon
            )
            means[arima.is_divergent(means, stddevs, filters.extremes)] = np.nan
            results[rows] = np.hstack([means, stddevs, filters.states()])
        return [
            list_column(part)
            for part in np.split(results, [horizon, 2 * horizon], axis=1)
        ]

    has_state = col("state").isNotNull()
    new_models = arima.extend(models.filter(~has_state), horizon).drop("effect")
    all_models = models.filter(has_state).unionByName(
        new_models, allowMissingColumns=True
    )
    updated = with_computed_columns(
        all_models,
        update_batch,
        "_means array<double>, _stddevs array<double>, _state array<double>",
    )
    is_updated = col("_state").isNotNull()
    has_model_forecast = ~col("is_fallback")
    updates = {
        "state": col("_state"),
        "history": when(
            is_updated,
            F.slice("history", -RETAINED_HISTORY_DAYS, RETAINED_HISTORY_DAYS),
        ).otherwise(col("history")),
        "means": when(is_updated, col("_means")).when(has_model_forecast, col("means")),
        "stddevs": when(is_updated, col("_stddevs")).when(
            has_model_forecast, col("stddevs")
        ),
    }
    return fill_with_simple_forecast(
        updated.withColumns(updates).drop("_means", "_stddevs", "_state"), horizon
    )
