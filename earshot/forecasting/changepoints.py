"""Additive forecast model with a piecewise linear trend plus weekday and holiday effects.

The decomposition follows Taylor and Letham, "Forecasting at Scale" (2018). Here, changepoints are
detected by forward selection with an information criterion, which requires neither sampling nor a
prior tuned to the scale of the counts.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from earshot.functions.arrow import list_rows, with_computed_columns
from earshot.functions.clock import DAYS_PER_WEEK
from earshot.operators.series import DEFAULT_HORIZON_DAYS, unpack_forecasts
from earshot.runtime import spread

_MIN_EFFECT_DAYS = 14
_MIN_SLOPE_DAYS = 21
_RECENT_DAYS = 56
_EXACT_FIT = 1e-12
_RANK_TOLERANCE = 1e-10

# Design matrix columns: six weekday contrasts, the holiday indicator, then the intercept and one hinge per changepoint.
_WEEKDAYS = slice(0, 6)
_HOLIDAY = slice(6, 7)
_TREND = slice(7, None)


class _SeriesForecast(NamedTuple):
    means: np.ndarray
    stddevs: np.ndarray
    trend_per_day: float
    changepoint_count: np.int32
    holiday_effect: float
    model_terms: str


def _hinge_features(days: int, knots: np.ndarray) -> np.ndarray:
    """Return one hinge column per knot: 0 up to that day, then increasing by 1 per day."""
    return np.maximum(np.arange(days, dtype=float)[:, None] - knots, 0)


def _hinge_products(values: np.ndarray) -> np.ndarray:
    """Return the dot product of ``values`` with each day's hinge feature, using two reverse cumulative sums."""
    suffix_sums = np.cumsum(values[::-1], axis=0)
    return (np.cumsum(suffix_sums, axis=0) - suffix_sums)[::-1]


class _ChangepointSearch:
    """Changepoint search for one series that evaluates all candidate days together in linear time.

    A changepoint must be at least three weeks from its neighbours and from both ends of the series;
    day 0 represents the initial slope. Candidate sets are scored by the Bayesian information
    criterion (BIC), counting two parameters per changepoint: location and magnitude.
    """

    def __init__(self, y: np.ndarray, fixed_features: np.ndarray):
        self.days = len(y)
        self.calendar = np.arange(len(y))
        left_vectors, singular_values, _ = np.linalg.svd(
            fixed_features, full_matrices=False
        )
        self._fixed = left_vectors[
            :, singular_values > _RANK_TOLERANCE * singular_values[0]
        ]
        self._y = self._unexplained(y)
        self._floor = _EXACT_FIT * (1 + y @ y)
        self._ramp_squares = np.cumsum(self.calendar**2)[::-1] - (
            _hinge_products(self._fixed) ** 2
        ).sum(axis=1)
        is_interior = (self.calendar >= _MIN_SLOPE_DAYS) & (
            self.calendar <= self.days - _MIN_SLOPE_DAYS
        )
        self._allowed = is_interior | (self.calendar == 0)

    def criterion(self, changepoints: list[int]) -> float:
        """Return the BIC of a set of changepoints; lower is better."""
        residuals = self._fit(changepoints)[1]
        return self.days * np.log(residuals @ residuals + self._floor) + 2 * len(
            changepoints
        ) * np.log(self.days)

    def with_best_addition(self, changepoints: list[int]) -> list[int]:
        """Return ``changepoints`` followed by the eligible day, if any, that most reduces the squared error."""
        basis, residuals = self._fit(changepoints)
        squared_norms = self._ramp_squares - (_hinge_products(basis) ** 2).sum(axis=1)
        gains = np.where(
            self._allowed,
            _hinge_products(residuals) ** 2 / np.maximum(squared_norms, _EXACT_FIT),
            -1,
        )
        for changepoint in changepoints:
            gains[
                max(changepoint - _MIN_SLOPE_DAYS + 1, 0) : changepoint
                + _MIN_SLOPE_DAYS
            ] = -1
        return (
            [*changepoints, int(gains.argmax())] if gains.max() >= 0 else changepoints
        )

    def settled(self, changepoints: list[int]) -> tuple[float, list[int]]:
        """Refine changepoint locations, individually and jointly, until the BIC stops improving."""
        score = self.criterion(changepoints)
        while changepoints:
            refined = changepoints
            for _ in changepoints:
                refined = self.with_best_addition(refined[1:])
            new_score, candidate = min(
                (self.criterion(option), option)
                for option in (refined, self._shifted(refined))
            )
            if new_score >= score or sorted(candidate) == sorted(changepoints):
                break
            score, changepoints = new_score, candidate
        return score, sorted(changepoints)

    def _shifted(self, changepoints: list[int]) -> list[int]:
        """Shift all changepoints jointly, estimating each offset from a step term fitted alongside its hinge."""
        knots = np.array(sorted(changepoints))
        hinges = _hinge_features(self.days, knots)
        features = self._unexplained(np.hstack([hinges, (hinges > 0) & (knots > 0)]))
        slopes, steps = np.split(np.linalg.lstsq(features, self._y)[0], 2)
        shifts = np.divide(steps, slopes, out=np.zeros(len(knots)), where=slopes != 0)
        new_knots = np.clip(np.rint(knots - shifts), 0, self.days - 1).astype(int)
        is_valid = (
            self._allowed[new_knots].all()
            and (np.diff(new_knots) >= _MIN_SLOPE_DAYS).all()
        )
        return new_knots.tolist() if is_valid else changepoints

    def _fit(self, changepoints: list[int]) -> tuple[np.ndarray, np.ndarray]:
        basis = np.linalg.qr(
            self._unexplained(_hinge_features(self.days, np.array(changepoints)))
        )[0]
        return basis, self._y - basis @ (basis.T @ self._y)

    def _unexplained(self, values: np.ndarray) -> np.ndarray:
        return values - self._fixed @ (self._fixed.T @ values)


def _find_changepoints(y: np.ndarray, fixed_features: np.ndarray) -> list[int]:
    """Return the days on which the slope changes, choosing their number by BIC.

    Forward selection stops after three consecutive additions without improvement. Backward
    elimination then removes changepoints while the score improves.
    """
    if len(y) < _MIN_SLOPE_DAYS:
        return []
    search = _ChangepointSearch(y, fixed_features)
    best = current = search.settled([])
    while (
        len(current[1]) < len(best[1]) + 3
        and (expanded := search.with_best_addition(current[1])) != current[1]
    ):
        current = search.settled(expanded)
        best = min(best, current)
    while True:
        pruned = [
            search.settled([day for day in best[1] if day != excluded_day])
            for excluded_day in best[1]
        ]
        if min([best, *pruned]) == best:
            return best[1]
        best = min(pruned)


def _calendar_terms(days: int, horizon: int, holiday_days: np.ndarray) -> np.ndarray:
    """Return the ``_WEEKDAYS`` and ``_HOLIDAY`` columns (zeroed for short series) and an intercept."""
    day_indices = np.arange(days + horizon)
    weekdays = (
        np.eye(DAYS_PER_WEEK)[day_indices % DAYS_PER_WEEK, 1:] - 1 / DAYS_PER_WEEK
    )
    effects = np.column_stack([weekdays, np.isin(day_indices, holiday_days)])
    return np.column_stack(
        [effects * (days >= _MIN_EFFECT_DAYS), np.ones(len(day_indices))]
    )


def _noise_variance(y: np.ndarray, fitted: np.ndarray, num_params: float) -> float:
    """Return the larger of the overall and recent residual variances.

    Short series give unreliable estimates, so their variance is floored at the mean count.
    """
    squared_errors = (y - fitted) ** 2
    variance = (
        max(squared_errors.mean(), squared_errors[-_RECENT_DAYS:].mean())
        * len(y)
        / max(len(y) - num_params, 1)
    )
    return variance if len(y) >= _MIN_EFFECT_DAYS else max(variance, y.mean())


def _shrink_effects(
    y: np.ndarray, features: np.ndarray, weights: np.ndarray, noise_variance: float
) -> np.ndarray:
    """Shrink each effect by the fraction attributable to noise, then refit the trend."""
    shrunk_weights = np.zeros_like(weights)
    for effect in (_WEEKDAYS, _HOLIDAY):
        explained_ss = max(
            np.sum((features[:, effect] @ weights[effect]) ** 2), _EXACT_FIT
        )
        shrunk_weights[effect] = weights[effect] * max(
            1 - len(weights[effect]) * noise_variance / explained_ss, 0
        )
    shrunk_weights[_TREND] = np.linalg.lstsq(
        features[:, _TREND], y - features @ shrunk_weights
    )[0]
    return shrunk_weights


def _forecast_series(
    y: np.ndarray, holiday_days: np.ndarray, horizon: int
) -> _SeriesForecast:
    days = len(y)
    x_fixed = _calendar_terms(days, horizon, holiday_days)
    knots = np.array(_find_changepoints(y, x_fixed[:days]), dtype=int)
    x_train, x_future = np.split(
        np.column_stack([x_fixed, _hinge_features(days + horizon, knots) / days]),
        [days],
    )
    x_pinv = np.linalg.pinv(x_train, _RANK_TOLERANCE)
    noise_variance = _noise_variance(
        y, x_train @ (x_pinv @ y), np.trace(x_pinv @ x_train)
    )
    weights = _shrink_effects(y, x_train, x_pinv @ y, noise_variance)
    slope_changes = weights[x_fixed.shape[1] :] / days
    fit_variance = noise_variance * np.sum(
        (x_future @ (x_pinv @ x_pinv.T)) * x_future, axis=1
    )
    drift_variance = _drift_variance(
        slope_changes[knots > 0], y - x_train @ weights, horizon
    )
    return _SeriesForecast(
        means=x_future @ weights,
        stddevs=np.sqrt(noise_variance + fit_variance + drift_variance),
        trend_per_day=slope_changes.sum(),
        changepoint_count=np.int32(np.count_nonzero(knots)),
        holiday_effect=weights[_HOLIDAY].item(),
        model_terms=("level", "level_and_effects", "full")[
            (days >= _MIN_EFFECT_DAYS) + (days >= _MIN_SLOPE_DAYS)
        ],
    )


def _drift_variance(
    slope_changes: np.ndarray, residuals: np.ndarray, horizon: int
) -> np.ndarray:
    """Return the forecast variance due to future changes in the trend.

    Future changepoints are assumed to have the historical frequency and magnitude, each lasting until
    the next. Level drift too brief for a changepoint is estimated from the lag-1 residual autocovariance.
    """
    days, steps = len(residuals), np.arange(horizon)
    expected_duration = np.cumsum((1 - len(slope_changes) / days) ** steps)
    changepoint_variance = (
        np.sum(slope_changes**2) / days * np.cumsum(expected_duration**2)
    )
    autocovariance = max(residuals[1:] @ residuals[:-1] / days, 0)
    return changepoint_variance + autocovariance * (steps + 1) / DAYS_PER_WEEK


def extend(packed: DataFrame, horizon: int = DEFAULT_HORIZON_DAYS) -> DataFrame:
    """Add forecast ``means`` and ``stddevs`` to packed series with ``holiday_days`` (see ``holidays``).

    Also adds each series' final ``trend_per_day``, ``changepoint_count`` and ``holiday_effect``.
    Short series use a reduced model, reported in ``model_terms``: ``level`` below two weeks of
    history, ``level_and_effects`` from two weeks, and ``full`` from three.
    """

    def forecast_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        series = zip(list_rows(batch["history"]), list_rows(batch["holiday_days"]))
        results = [
            _forecast_series(y, holiday_days, horizon) for y, holiday_days in series
        ]
        return [pa.array(column) for column in zip(*results)]

    added_schema = (
        "means array<double>, stddevs array<double>, trend_per_day double, "
        "changepoint_count int, holiday_effect double, model_terms string"
    )
    return with_computed_columns(spread(packed), forecast_batch, added_schema)


def changepoint_forecast(
    packed: DataFrame, horizon: int = DEFAULT_HORIZON_DAYS
) -> DataFrame:
    """Return the result of ``extend`` as rows with ``step``, ``date``, ``mean`` and ``stddev``."""
    return unpack_forecasts(extend(packed, horizon).drop("history", "holiday_days"))
