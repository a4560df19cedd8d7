"""Numerical routines for the weekly seasonal ARIMA model, vectorized over blocks of series.

With B the one-day backshift operator and w = (1 - B)(1 - B^7) y, the model is

    (1 - ar B)(1 - seasonal_ar B^7) w = (1 + ma B)(1 + seasonal_ma B^7) e,   e ~ N(0, sigma2).

The exact likelihood follows Ljung and Box, Biometrika 66 (1979): filter w with zero initial
conditions, then correct for the eight presample terms that affect the first eight days. Unlike a
Kalman filter, this needs no loop over days, so NumPy can process a whole block at once. Series are
processed independently, so a result does not depend on the rest of its block.

Arrays have one series per row. ``coefficients`` has the columns ``COEFFICIENTS``. ``signals`` has
the shape (series, channel, day): channel 0 is the series and channel 1, if present, a regressor.
"""

import logging
from collections.abc import Callable, Sequence
from itertools import combinations, product
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

COEFFICIENTS = ("ar", "ma", "seasonal_ar", "seasonal_ma")
PERIOD = 7
MEMORY = PERIOD + 1

# Differencing stationary counts twice pushes the optimal MA terms close to -1, so their bounds are wider.
_LIMITS = np.array([0.99, 0.9995, 0.99, 0.9995])
_MIN_VARIANCE = 1e-12

# Optimizer settings: initial grid, finite-difference width, step sizes and stopping criteria.
_START_LEVELS = (0.0, -0.8, 0.8)
_ROUNDING = 1e-6
_PROBE = 1e-4
_MIN_CURVATURE = 1e-6
_FLAT_STRIDE, _MAX_STRIDE = 0.15, 0.5
_STEP_LENGTHS = np.array([2.0, 1.0, 0.4, 0.08])
_MIN_GAIN = 1e-4
_MAX_NEWTON_STEPS = 300

# Evaluating this many series-days at a time keeps the arrays in the CPU cache.
_DAYS_PER_PASS = 1 << 15
_LAG = np.subtract.outer(np.arange(MEMORY), np.arange(MEMORY))


class SmoothingResult(NamedTuple):
    """Likelihood and smoothed estimates for a given set of coefficients.

    Attributes:
        log_likelihood: the log-likelihood of w at the optimal ``sigma2`` and ``effect``.
        sigma2: the error variance.
        effect: the regressor's coefficient; 0 if the regressor is absent or constant.
        past: the estimated presample contribution to each of the first eight days.
        past_covariance: the covariance of that estimate, divided by ``sigma2``.
        responses: each channel's residuals under zero initial conditions, followed by the
            residuals' unit impulse response to each of the eight presample terms.
    """

    log_likelihood: np.ndarray
    sigma2: np.ndarray
    effect: np.ndarray
    past: np.ndarray
    past_covariance: np.ndarray
    responses: np.ndarray


def _multiply(values: np.ndarray, factor: np.ndarray | float, lag: int) -> None:
    """Apply (1 + factor B^lag) in place along the first axis."""
    values[lag:] += factor * values[:-lag]


def _apply_inverse_filter(values: np.ndarray, factor: np.ndarray, lag: int) -> None:
    """Invert ``_multiply``, using 1 / (1 - x) = (1 + x)(1 + x^2)(1 + x^4)... in log(days) passes."""
    factor = -factor
    while lag < len(values) and factor.any():
        _multiply(values, factor, lag)
        # Flush tiny factors to 0 to avoid slow subnormal arithmetic.
        factor = factor * factor * (np.abs(factor) > 1e-9)
        lag = 2 * lag


def lag_polynomial(daily: np.ndarray, weekly: np.ndarray) -> np.ndarray:
    """Return the coefficients of (1 + daily B)(1 + weekly B^7)."""
    terms = np.zeros((len(daily), MEMORY + 1))
    terms[:, 0], terms[:, 1], terms[:, PERIOD], terms[:, MEMORY] = (
        1,
        daily,
        weekly,
        daily * weekly,
    )
    return terms


def difference(signals: np.ndarray) -> np.ndarray:
    """Apply (1 - B)(1 - B^7) to the signals, dropping the first eight days."""
    daily_diff = np.diff(signals)
    return daily_diff[..., PERIOD:] - daily_diff[..., :-PERIOD]


def presample_covariance(coefficients: np.ndarray) -> np.ndarray:
    """Return the covariance of the presample terms in the first eight values of w, divided by sigma2.

    The pure AR process has closed-form autocovariances, and applying both MA factors gives those
    of w. Over eight days the model is ``ar_op @ w = ma_op @ e + presample``. Since ``presample`` is
    independent of ``e``, its covariance follows by subtraction.
    """
    ar, ma, seasonal_ar, seasonal_ma = coefficients.T
    ar_op, ma_op = lag_polynomial(-ar, -seasonal_ar), lag_polynomial(ma, seasonal_ma)
    powers = np.vander(ar, MEMORY, increasing=True).T
    scale = (
        (1 - seasonal_ar * powers[PERIOD])
        * (1 - ar * ar)
        * (1 - seasonal_ar * seasonal_ar)
    )
    ar_autocov = list((powers + seasonal_ar * powers[::-1]) / scale)
    for _ in range(MEMORY):
        ar_autocov.append(
            ar * ar_autocov[-1]
            + seasonal_ar * (ar_autocov[-PERIOD] - ar * ar_autocov[-MEMORY])
        )
    autocov = np.array(ar_autocov[MEMORY:0:-1] + ar_autocov)
    for factor, lag in ((ma, 1), (seasonal_ma, PERIOD)):
        cross_terms = autocov[: -2 * lag] + autocov[2 * lag :]
        autocov = (1 + factor * factor) * autocov[lag:-lag] + factor * cross_terms
    ar_op, ma_op = (
        np.take(terms, _LAG, axis=1) * (_LAG >= 0) for terms in (ar_op, ma_op)
    )
    return (
        ar_op @ np.take(autocov.T, np.abs(_LAG), axis=1) @ ar_op.mT - ma_op @ ma_op.mT
    )


def _compute_filter_responses(
    w: np.ndarray, days: np.ndarray, coefficients: np.ndarray
) -> np.ndarray:
    """Return ``SmoothingResult.responses``, zero-padded beyond each row's ``days``.

    The filters run with days as the first axis, so each lag is a contiguous slice, and skip the
    padding. Rows with identical MA terms, which are common during optimization, share one impulse
    response.
    """
    (n_series, n_channels, width), min_days, max_days = w.shape, days.min(), days.max()
    ar, ma, seasonal_ar, seasonal_ma = np.ascontiguousarray(coefficients.T)
    filtered = w[:, :, :max_days].T.astype(float, order="C")
    _multiply(filtered, -ar, 1)
    _multiply(filtered, -seasonal_ar, PERIOD)
    _apply_inverse_filter(filtered, ma, 1)
    _apply_inverse_filter(filtered, seasonal_ma, PERIOD)

    _, unique_idx, inverse = np.unique(
        ma + 1j * seasonal_ma, return_index=True, return_inverse=True
    )
    padded = np.zeros((MEMORY - 1 + max_days, len(unique_idx)))
    impulse = padded[MEMORY - 1 :]
    impulse[0] = 1
    _apply_inverse_filter(impulse, ma[unique_idx], 1)
    _apply_inverse_filter(impulse, seasonal_ma[unique_idx], PERIOD)

    responses = np.empty((n_series, n_channels + MEMORY, width))
    responses[:, :n_channels, :max_days] = filtered.T
    responses[:, n_channels:, :max_days] = sliding_window_view(
        padded.T.copy()[inverse], max_days, axis=1
    )[:, ::-1]
    responses[:, :, min_days:max_days] *= (
        np.arange(min_days, max_days) < days[:, None, None]
    ).astype(float)
    responses[:, :, max_days:] = 0
    return responses


def smooth(
    w: np.ndarray, days: np.ndarray, coefficients: np.ndarray, exact: bool = True
) -> SmoothingResult:
    """Evaluate the model on the first ``days`` values of each row of differenced signals.

    The variance and regressor effect are set to their maximum-likelihood estimates. If ``exact``
    is false, presample values and errors are treated as 0 rather than unknown.
    """
    responses = _compute_filter_responses(w, days, coefficients)
    prior = (
        presample_covariance(coefficients)
        if exact
        else np.zeros((len(w), MEMORY, MEMORY))
    )
    return SmoothingResult(
        *_marginalize_presample(responses @ responses.mT, prior, days), responses
    )


def _marginalize_presample(
    gram: np.ndarray, prior: np.ndarray, days: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute the remaining ``SmoothingResult`` fields from the Gram matrix of its responses.

    Marginalizing the presample terms is a ridge regression of the residuals on the eight impulse
    responses.
    """
    n_series = len(gram)
    n_channels = gram.shape[1] - MEMORY
    system_matrix = np.eye(MEMORY) + prior @ gram[:, n_channels:, n_channels:]
    covariance = np.linalg.solve(system_matrix, prior)
    presample = covariance @ gram[:, n_channels:, :n_channels]
    residual_gram = (
        gram[:, :n_channels, :n_channels]
        - gram[:, :n_channels, n_channels:] @ presample
    )
    effect = np.zeros(n_series)
    if n_channels > 1:
        np.divide(
            residual_gram[:, 0, 1],
            residual_gram[:, 1, 1],
            out=effect,
            where=residual_gram[:, 1, 1] > 0,
        )
    sigma2 = (
        np.maximum(residual_gram[:, 0, 0] - effect * residual_gram[:, 0, -1], 0) / days
    )
    variance_term = days * (np.log(2 * np.pi * np.maximum(sigma2, _MIN_VARIANCE)) + 1)
    log_likelihood = -(variance_term + np.linalg.slogdet(system_matrix)[1]) / 2
    presample = presample[:, :, 0] - effect[:, None] * presample[:, :, -1]
    return log_likelihood, sigma2, effect, presample, covariance


def _max_likelihood_mask(
    w: np.ndarray, days: np.ndarray, points: np.ndarray
) -> np.ndarray:
    """Return a mask of the ``points`` that maximize each row's likelihood, within rounding tolerance.

    All rows are evaluated at the same coefficients, so presample quantities are computed once per
    point and the expensive MA filters run once per distinct pair of MA terms.
    """
    n_series, n_channels, max_days = *w.shape[:2], days.max()
    is_observed = (np.arange(max_days)[:, None, None] < days).astype(float)
    priors = presample_covariance(points)
    loglik = np.empty((n_series, len(points)))
    for ma_terms in np.unique(points[:, 1::2], axis=0):
        ma_filtered = w[:, :, :max_days].T.astype(float, order="C")
        impulse = np.eye(max_days, 1)[:, 0]
        for values in (ma_filtered, impulse):
            _apply_inverse_filter(values, ma_terms[0], 1)
            _apply_inverse_filter(values, ma_terms[1], PERIOD)
        lagged = sliding_window_view(np.pad(impulse, (MEMORY - 1, 0)), MEMORY)[
            :, ::-1
        ].copy()
        presample_gram = np.cumsum(lagged[:, :, None] * lagged[:, None], axis=0)[
            days - 1
        ]
        for index in np.flatnonzero((points[:, 1::2] == ma_terms).all(axis=1)):
            filtered = ma_filtered.copy()
            _multiply(filtered, -points[index, 0], 1)
            _multiply(filtered, -points[index, 2], PERIOD)
            filtered *= is_observed
            data_gram = np.einsum("dar,dbr->rab", filtered, filtered)
            cross = np.tensordot(lagged, filtered, (0, 0)).T
            gram = np.block([[data_gram, cross], [cross.mT, presample_gram]])
            loglik[:, index] = _marginalize_presample(gram, priors[index], days)[0]
    max_loglik = loglik.max(axis=1, keepdims=True)
    return ~(loglik < max_loglik - _ROUNDING * (1 + np.abs(max_loglik)))


def estimate_coefficients(
    w: np.ndarray, days: np.ndarray, free: Sequence[str] = COEFFICIENTS
) -> np.ndarray:
    """Return the exact maximum-likelihood coefficients; those not in ``free`` are fixed at 0.

    The optimizer starts from the best point on a coarse grid and refines it with Newton's method.
    """
    basis = np.eye(len(COEFFICIENTS))[[COEFFICIENTS.index(name) for name in free]]

    def neg_log_likelihood(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
        series_idx = np.repeat(rows, points.shape[1])
        flat_points = np.concatenate(points @ basis)
        chunk_size = max(_DAYS_PER_PASS // w.shape[-1], 1)
        chunks = [
            slice(start, start + chunk_size)
            for start in range(0, len(flat_points), chunk_size)
        ]
        loglik = [
            smooth(w[series_idx[c]], days[series_idx[c]], flat_points[c]).log_likelihood
            for c in chunks
        ]
        return np.nan_to_num(-np.concatenate(loglik), nan=np.inf).reshape(len(rows), -1)

    grid = _starting_grid(basis)
    rows = np.flatnonzero(
        ((w[:, 0] != 0) & (np.arange(w.shape[-1]) < days[:, None])).any(axis=1)
    )
    best_points = np.zeros((len(w), len(free)))
    if free and len(rows):
        row_idx, grid_idx = np.nonzero(
            _max_likelihood_mask(w[rows], days[rows], grid @ basis)
        )
        losses = np.full((len(rows), len(grid)), np.inf)
        losses[row_idx, grid_idx] = neg_log_likelihood(
            rows[row_idx], grid[grid_idx, None]
        )[:, 0]
        best_points[rows], best_loss = grid[losses.argmin(axis=1)], losses.min(axis=1)
        for _ in range(_MAX_NEWTON_STEPS):
            best_points[rows], new_loss = _newton_step(
                neg_log_likelihood, rows, best_points[rows], best_loss, basis @ _LIMITS
            )
            is_improving = best_loss - new_loss > _MIN_GAIN
            rows, best_loss = rows[is_improving], new_loss[is_improving]
            if not len(rows):
                break
        else:
            message = "%d fits were still improving after %d steps; their best points are used."
            logging.getLogger(__name__).warning(message, len(rows), _MAX_NEWTON_STEPS)
    return best_points @ basis


def _starting_grid(basis: np.ndarray) -> np.ndarray:
    """Return the grid over the free coefficients, excluding points where AR and MA factors cancel."""
    grid = np.array(list(product(_START_LEVELS, repeat=len(basis))))
    ar_terms = (grid @ basis)[:, 0::2]
    ma_terms = (grid @ basis)[:, 1::2]
    return grid[~((ar_terms != 0) & (ar_terms == -ma_terms)).any(axis=1)]


def _newton_step(
    loss_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    rows: np.ndarray,
    point: np.ndarray,
    current_loss: np.ndarray,
    bounds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Take one Newton step within ``bounds`` and return the new point and its loss, which never increases."""
    identity = np.eye(point.shape[1])
    pairs = list(combinations(range(len(identity)), 2))
    offsets = np.vstack(
        [identity, -identity, *[identity[i] + identity[j] for i, j in pairs]]
    )
    loss_deltas = (
        loss_fn(rows, point[:, None] + _PROBE * offsets) - current_loss[:, None]
    )
    forward, backward, cross = np.split(
        loss_deltas, [len(identity), 2 * len(identity)], axis=1
    )
    gradient = (forward - backward) / (2 * _PROBE)
    hessian = (forward + backward)[:, :, None] * identity
    for index, (i, j) in enumerate(pairs):
        hessian[:, i, j] = hessian[:, j, i] = (
            cross[:, index] - forward[:, i] - forward[:, j]
        )

    # A coefficient at its bound stays fixed unless the loss decreases towards the interior.
    is_free = (np.abs(point) < bounds) | (gradient * point > 0)
    hessian = np.where(
        is_free[:, :, None] & is_free[:, None], hessian / _PROBE**2, identity
    )
    eigvals, eigvecs = np.linalg.eigh(hessian)
    descent = -((gradient * is_free)[:, None] @ eigvecs)[:, 0]
    # The Newton step size is meaningless with near-zero or negative curvature; use a moderate fixed step.
    eigen_step = np.divide(
        descent,
        eigvals,
        out=_FLAT_STRIDE * np.sign(descent),
        where=eigvals > _MIN_CURVATURE,
    )
    step = (eigvecs @ np.clip(eigen_step, -_MAX_STRIDE, _MAX_STRIDE)[:, :, None]).mT
    trials = np.clip(point[:, None] + _STEP_LENGTHS[:, None] * step, -bounds, bounds)
    losses = np.column_stack([current_loss, loss_fn(rows, trials)])
    candidates = np.concatenate([point[:, None], trials], axis=1)
    return candidates[np.arange(len(rows)), losses.argmin(axis=1)], losses.min(axis=1)


def forecast_signals(
    signals: np.ndarray,
    days: np.ndarray,
    coefficients: np.ndarray,
    horizon: int,
    exact: bool = True,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forecast series of length ``days``, returning means, standard deviations and regressor effects.

    The means exclude the regressor's contribution. The standard deviations account for future
    errors and uncertainty in past errors; the coefficients are treated as known.
    """
    fit = smooth(difference(signals), days - MEMORY, coefficients, exact)
    n_channels = signals.shape[1]

    def take_tail(values: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
        return np.take_along_axis(
            values, ends[:, None, None] - np.arange(length, 0, -1), axis=2
        )

    def remove_regressor_effect(values: np.ndarray) -> np.ndarray:
        return values[:, 0] - fit.effect[:, None] * values[:, n_channels - 1]

    # Run the recursion for several inputs at once: the data, each of the eight presample terms,
    # and a unit shock on the first forecast day. The axes are (day, input, series).
    lookback = 2 * MEMORY
    values, errors = np.zeros((2, lookback + horizon, MEMORY + 2, len(days)))
    recent_responses = take_tail(fit.responses, days - MEMORY, MEMORY)
    values[:lookback, 0] = remove_regressor_effect(take_tail(signals, days, lookback)).T
    presample_contribution = (fit.past[:, None] @ recent_responses[:, n_channels:])[
        :, 0
    ]
    errors[MEMORY:lookback, 0] = (
        remove_regressor_effect(recent_responses) - presample_contribution
    ).T
    errors[MEMORY:lookback, 1:-1] = recent_responses[:, n_channels:].T
    errors[lookback, -1] = 1
    diffs = np.zeros_like(values)
    diffs[MEMORY:lookback] = difference(values[:lookback].T).T
    ar, ma, seasonal_ar, seasonal_ma = coefficients.T
    for day in range(lookback, lookback + horizon):
        lag1 = day - 1
        lag7 = day - PERIOD
        lag8 = day - MEMORY
        ar_part = ar * diffs[lag1] + seasonal_ar * (diffs[lag7] - ar * diffs[lag8])
        ma_part = (
            errors[day]
            + ma * errors[lag1]
            + seasonal_ma * (errors[lag7] + ma * errors[lag8])
        )
        diffs[day] = ar_part + ma_part
        values[day] = diffs[day] + values[lag1] + values[lag7] - values[lag8]

    forecasts = np.ascontiguousarray(values[lookback:].T)
    sensitivity = forecasts[:, 1:-1]
    presample_variance = ((fit.past_covariance @ sensitivity) * sensitivity).sum(axis=1)
    variance = fit.sigma2[:, None] * (
        np.cumsum(forecasts[:, -1] ** 2, axis=1) + presample_variance
    )
    return forecasts[:, 0], np.sqrt(np.maximum(variance, 0)), fit.effect
