"""Brute-force reference SARIMA model, using dense covariance matrices and derivative-free optimization."""

from __future__ import annotations

from itertools import product

import numpy as np


def seasonal_difference(values) -> np.ndarray:
    log_diffs = np.diff(np.log(np.asarray(values, float)))
    return log_diffs[12:] - log_diffs[:-12]


def covariance_matrix(
    size: int, ar: float, ma: float, seasonal_ma: float
) -> np.ndarray:
    """Return the covariance of `size` differences: a moving average of an AR(1) process with unit noise variance."""
    ma_lags = np.array([0, 1, 12, 13])
    weights = np.array([1, ma, seasonal_ma, ma * seasonal_ma])
    ar_autocov = np.cumprod(np.r_[1 / (1 - ar * ar), np.full(size + 13, ar)])
    lags = np.arange(size)
    autocov = (
        ar_autocov[np.abs(lags[:, None, None] + ma_lags[:, None] - ma_lags)]
        @ weights
        @ weights
    )
    return autocov[np.abs(lags[:, None] - lags)]


def noise_variance(w: np.ndarray, coefficients) -> float:
    return w @ np.linalg.solve(covariance_matrix(len(w), *coefficients), w) / len(w)


def loglik(w: np.ndarray, coefficients, sigma2: float | None = None) -> float:
    cov = covariance_matrix(len(w), *coefficients)
    quadratic_form = w @ np.linalg.solve(cov, w)
    sigma2 = quadratic_form / len(w) if sigma2 is None else sigma2
    return -0.5 * (
        len(w) * np.log(2 * np.pi * sigma2)
        + np.linalg.slogdet(cov)[1]
        + quadratic_form / sigma2
    )


def fit_coefficients(w: np.ndarray, ar_order: int) -> np.ndarray:
    """Maximize the log-likelihood by compass search, starting from the three best grid points."""
    axis = np.linspace(-0.9, 0.9, 7)
    grid = sorted(
        product(axis if ar_order else [0.0], axis, axis),
        key=lambda point: -loglik(w, point),
    )
    directions = [sign * unit for unit in np.eye(3)[1 - ar_order :] for sign in (1, -1)]

    def run_compass_search(point: np.ndarray) -> np.ndarray:
        step, best_loglik = 0.15, loglik(w, point)
        while step > 1e-3:
            candidates = [
                np.clip(point + step * direction, [-0.999, -1, -1], [0.999, 1, 1])
                for direction in directions
            ]
            logliks = [loglik(w, candidate) for candidate in candidates]
            if max(logliks) > best_loglik:
                point, best_loglik = candidates[np.argmax(logliks)], max(logliks)
            else:
                step /= 2
        return point

    return max(
        (run_compass_search(np.array(point)) for point in grid[:3]),
        key=lambda point: loglik(w, point),
    )


def log_forecast(
    values, coefficients, sigma2: float, horizon: int = 6
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-scale forecast mean and standard deviation by conditioning the joint Gaussian."""
    w = seasonal_difference(values)
    log_values = list(np.log(np.asarray(values, float)))
    n = len(w)
    joint_cov = sigma2 * covariance_matrix(n + horizon, *coefficients)
    gain = np.linalg.solve(joint_cov[:n, :n], joint_cov[:n, n:]).T
    for predicted_diff in gain @ w:
        log_values.append(
            predicted_diff + log_values[-1] + log_values[-12] - log_values[-13]
        )
    cumsum_matrix = np.tri(horizon)
    forecast_cov = (
        cumsum_matrix @ (joint_cov[n:, n:] - gain @ joint_cov[:n, n:]) @ cumsum_matrix.T
    )
    return np.array(log_values[-horizon:]), np.sqrt(np.diag(forecast_cov))


def fit_and_forecast(values, ar_order: int) -> tuple[np.ndarray, np.ndarray]:
    w = seasonal_difference(values)
    if not w.any():
        return log_forecast(values, (0.0, 0.0, 0.0), 1.0)[0], np.zeros(6)
    coefficients = fit_coefficients(w, ar_order)
    return log_forecast(values, coefficients, noise_variance(w, coefficients))
