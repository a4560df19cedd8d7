"""Reference seasonal ARIMA model as a multivariate Gaussian: slow, but independent of the library's filters."""

import numpy as np

_IMPULSE_RESPONSE_DAYS = 1 << 15


def difference_series(y):
    y = np.asarray(y, dtype=float)
    return y[8:] - y[7:-1] - y[1:-7] + y[:-8]


def covariance(coefficients, num_days):
    """Compute the covariance matrix of ``num_days`` differenced values from the spectrum, at unit noise variance."""
    ar, ma, seasonal_ar, seasonal_ma = coefficients
    backshift = np.exp(-2j * np.pi * np.fft.rfftfreq(_IMPULSE_RESPONSE_DAYS))
    frequency_response = (
        (1 + ma * backshift)
        * (1 + seasonal_ma * backshift**7)
        / (1 - ar * backshift)
        / (1 - seasonal_ar * backshift**7)
    )
    autocovariance = np.fft.irfft(np.abs(frequency_response) ** 2)
    return autocovariance[
        np.abs(np.subtract.outer(np.arange(num_days), np.arange(num_days)))
    ]


def log_likelihood(y, coefficients):
    """Return the exact log-likelihood of the differenced series at the MLE of the variance, and that estimate."""
    w = difference_series(y)
    cov = covariance(coefficients, len(w))
    sigma2 = w @ np.linalg.solve(cov, w) / len(w)
    return (
        -(len(w) * (np.log(2 * np.pi * sigma2) + 1) + np.linalg.slogdet(cov)[1]) / 2,
        sigma2,
    )


def integrate(initial_values, w):
    y = list(initial_values)
    for diff in w:
        y.append(diff + y[-1] + y[-7] - y[-8])
    return np.array(y)


def forecast(y, coefficients, horizon):
    """Return the conditional means and standard deviations of the next ``horizon`` values."""
    w = difference_series(y)
    num_obs = len(w)
    cov = covariance(coefficients, len(w) + horizon)
    weights = np.linalg.solve(cov[:num_obs, :num_obs], cov[:num_obs, num_obs:]).T
    conditional_cov = log_likelihood(y, coefficients)[1] * (
        cov[num_obs:, num_obs:] - weights @ cov[:num_obs, num_obs:]
    )
    integration_matrix = np.column_stack(
        [integrate([0] * 8, impulse)[8:] for impulse in np.eye(horizon)]
    )
    return integrate(y, weights @ w)[len(y) :], np.sqrt(
        np.diag(integration_matrix @ conditional_cov @ integration_matrix.T)
    )


def simulate(coefficients, num_days, seed):
    noise = np.random.default_rng(seed).normal(size=num_days - 8)
    return integrate(
        [0] * 8, np.linalg.cholesky(covariance(coefficients, num_days - 8)) @ noise
    )
