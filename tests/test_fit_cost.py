"""Test the filtering cost of evaluating the seasonal ARIMA likelihood."""

import numpy as np
import pytest

from earshot.forecasting import arima_math

DAYS = 100
CHANGES = np.random.default_rng(1).normal(size=DAYS)


@pytest.fixture
def evaluate(monkeypatch):
    """Return a function that computes the log-likelihood at each parameter point and counts the values filtered."""
    original_multiply = arima_math._multiply
    sizes = []

    def record_and_multiply(values, *args):
        sizes.append(values.size)
        original_multiply(values, *args)

    def evaluate_points(points, padding=0):
        sizes.clear()
        w = np.tile(np.pad(CHANGES, (0, padding)), (len(points), 1, 1))
        return arima_math.smooth(
            w, np.full(len(points), DAYS), np.array(points)
        ).log_likelihood, sum(sizes)

    monkeypatch.setattr(arima_math, "_multiply", record_and_multiply)
    return evaluate_points


def test_padding_is_not_filtered(evaluate):
    points = [[0.3, -0.9, 0.2, -0.8]]
    (unpadded, unpadded_cost), (padded, padded_cost) = evaluate(points), evaluate(
        points, padding=28
    )
    np.testing.assert_allclose(padded, unpadded, rtol=1e-12)
    assert padded_cost == unpadded_cost


def test_points_with_equal_ma_coefficients_share_computation(evaluate):
    points = [
        [ar, ma, 0.2, -0.8] for ar in np.linspace(-0.9, 0.9, 10) for ma in (0.9, -0.9)
    ]
    batched, batched_cost = evaluate(points)
    individual, individual_costs = zip(*[evaluate([point]) for point in points])
    np.testing.assert_allclose(batched, np.concatenate(individual), rtol=1e-12)
    assert batched_cost < 0.7 * sum(individual_costs)


@pytest.mark.parametrize("channels", [1, 2])
def test_selects_only_max_likelihood_starting_point_per_series(channels):
    w = np.random.default_rng(2).normal(size=(30, channels, 96))
    days = np.arange(15, 75, 2)
    grid = arima_math._starting_grid(np.eye(4))
    scores = np.column_stack(
        [
            arima_math.smooth(w, days, np.tile(point, (30, 1))).log_likelihood
            for point in grid
        ]
    )
    assert (
        arima_math._max_likelihood_mask(w, days, grid)
        == (scores == scores.max(axis=1, keepdims=True))
    ).all()
