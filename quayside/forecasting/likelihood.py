"""Numerical routines for forecasting: the exact Gaussian likelihood, vectorised over many short series.

The model of a differenced series is (1 - ar B) w = (1 + ma B)(1 + seasonal_ma B^12) e; see Box and
Jenkins, "Time Series Analysis". Arrays have time on the first axis and fits on the last.
`sizes` holds each fit's training length: the number of leading values it uses from its column of `w`.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np

SEASON = 12
# Beyond this many lags the autocovariances decay geometrically by the factor `ar`.
LAGS = SEASON + 2

AR_LIMIT = 0.9999
AR_GRID = np.arctanh([-0.95, -0.8, -0.55, -0.28, 0.0, 0.28, 0.55, 0.8, 0.95])
MA_GRID = (-0.98, -0.85, -0.6, -0.3, 0.0, 0.3, 0.6, 0.85, 0.98)
SEASONAL_GRID = (-0.9, -0.55, -0.25, 0.0, 0.3, 0.8)
PROBE = 2e-4
MAX_STEP = 0.5
MIN_GAIN = 1e-6
MAX_ITERATIONS = 100


def grid_search_initial_params(
    w: np.ndarray, sizes: np.ndarray, ar_order: int
) -> np.ndarray:
    """Return the lowest-deviance grid point for each prefix of a series, scoring all prefixes in one pass."""
    grid = np.array(list(product(MA_GRID, SEASONAL_GRID, *[AR_GRID] * ar_order)))
    sum_squares, log_det = _running_sums(w[: sizes.max(), None], _to_coefficients(grid))
    return grid[
        _deviance(sum_squares[sizes - 1], log_det[sizes - 1], sizes[:, None]).argmin(
            axis=1
        )
    ]


def maximise_likelihood(
    w: np.ndarray, sizes: np.ndarray, start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate (ar, ma, seasonal_ma) by maximum likelihood, using a trust-region Newton method.

    Convergence is checked per fit, so a result does not depend on the rest of the batch. The second array flags
    the fits that converged within `MAX_ITERATIONS`; the others return the best parameters found so far.
    """
    n_fits, n_params = start.shape
    best_params = start.copy()
    trial_params = start.copy()
    best_deviance = np.full(n_fits, np.inf)
    slope, curvature = np.zeros((2, n_fits, n_params))
    eigenvectors = np.zeros((n_fits, n_params, n_params))
    radius = np.full(n_fits, MAX_STEP / 4)
    active = np.arange(n_fits)
    for _ in range(MAX_ITERATIONS):
        deviance, gradient, hessian = _derivatives(
            w[:, active], sizes[active], trial_params[active]
        )
        improved = (deviance < best_deviance[active]) & np.isfinite(hessian).all(
            axis=(1, 2)
        )
        accepted = active[improved]
        best_params[accepted], best_deviance[accepted] = (
            trial_params[accepted],
            deviance[improved],
        )
        curvature[accepted], eigenvectors[accepted] = np.linalg.eigh(hessian[improved])
        slope[accepted] = (eigenvectors[accepted] * gradient[improved, :, None]).sum(
            axis=1
        )
        radius[active] = np.minimum(
            radius[active] * np.where(improved, 2, 0.25), MAX_STEP
        )

        step = np.clip(
            -slope / np.maximum(np.abs(curvature), 1e-6),
            -radius[:, None],
            radius[:, None],
        )
        trial_params = best_params + (eigenvectors * step[:, None, :]).sum(axis=2)
        # A moving-average coefficient and its reciprocal fit equally well; keep the invertible one.
        trial_params[:, :2] /= np.maximum(trial_params[:, :2] ** 2, 1)
        active = active[-(slope * step).sum(axis=1)[active] > MIN_GAIN]
        if not active.size:
            break
    return np.where(
        np.isfinite(best_deviance), _to_coefficients(best_params), 0.0
    ), ~np.isin(np.arange(n_fits), active)


def compute_variance_and_loglik(
    w: np.ndarray, sizes: np.ndarray, coefficients: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the maximum-likelihood noise variance and the log-likelihood for the given coefficients."""
    sum_squares, log_det = (
        sums[sizes - 1, np.arange(len(sizes))]
        for sums in _running_sums(w, coefficients)
    )
    return sum_squares / sizes, -0.5 * (
        _deviance(sum_squares, log_det, sizes) + sizes * (1 + np.log(2 * np.pi))
    )


def predict(
    w: np.ndarray, sizes: np.ndarray, coefficients: np.ndarray, horizon: int
) -> tuple[np.ndarray, ...]:
    """Return the mean and unit-noise variance of the cumulative sums 1 to `horizon` steps ahead, one row per fit."""
    padded = np.pad(w[: sizes.max()], ((0, horizon), (0, 0)))
    mean, variance = np.zeros((2, horizon, len(sizes)))
    for t, (_, covariance, predicted) in enumerate(_innovations(padded, coefficients)):
        mean[:, sizes == t] = predicted[:horizon, sizes == t].cumsum(axis=0)
        for step in range(min(horizon, t - sizes.min() + 1)):
            future_cov = covariance[: horizon - step, sizes + step == t]
            variance[step:, sizes + step == t] += (
                future_cov.cumsum(axis=0) ** 2 / future_cov[0]
            )
    return mean.T, variance.T


def _to_coefficients(params: np.ndarray) -> np.ndarray:
    """Convert optimiser parameters (ma, seasonal_ma, optional unconstrained AR term) to (ar, ma, seasonal_ma)."""
    ma, seasonal_ma, *raw_ar = np.moveaxis(params, -1, 0)
    return np.stack(
        [
            AR_LIMIT * np.tanh(raw_ar[0]) if raw_ar else np.zeros_like(ma),
            ma,
            seasonal_ma,
        ]
    )


def _autocovariances(
    ar: np.ndarray, ma: np.ndarray, seasonal_ma: np.ndarray
) -> np.ndarray:
    arma_acov = np.repeat(ar[None], LAGS + SEASON + 1, axis=0)
    arma_acov[0] = (1 + 2 * ar * ma + ma * ma) / (1 - ar * ar)
    arma_acov[1] = (1 + ar * ma) * (ar + ma) / (1 - ar * ar)
    for lag in range(2, len(arma_acov)):
        arma_acov[lag] *= arma_acov[lag - 1]
    lags = np.arange(LAGS + 1)
    return (1 + seasonal_ma**2) * arma_acov[lags] + seasonal_ma * (
        arma_acov[abs(lags - SEASON)] + arma_acov[lags + SEASON]
    )


def _innovations(
    w: np.ndarray, coefficients: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each time step's prediction error, its covariances with upcoming values, and their predictions.

    Uses the Schur recursion, which factors the covariance matrix one column at a time.
    """
    ar = coefficients[0]
    autocovariances = _autocovariances(*coefficients)
    backward, predicted = np.empty((2, len(w) + LAGS, *ar.shape))
    forward, backward[:LAGS], predicted[:LAGS] = (
        autocovariances[:-1],
        autocovariances[1:],
        0,
    )
    for t, observed in enumerate(w):
        window = slice(t, t + LAGS)
        error = observed - predicted[t]
        yield error, forward, predicted[window]
        reflection_coef = backward[t] / forward[0]
        predicted[window] += forward * (error / forward[0])
        forward_update = reflection_coef * backward[window]
        backward[window] -= reflection_coef * forward
        forward -= forward_update
        backward[window.stop] = ar * backward[window.stop - 1]
        predicted[window.stop] = ar * predicted[window.stop - 1]


def _running_sums(w: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    """Return the sum of squared standardised errors and the covariance log-determinant for every prefix."""
    sums = np.zeros((2, len(w) + 1, *coefficients.shape[1:]))
    for t, (error, covariance, _) in enumerate(_innovations(w, coefficients)):
        sums[0, t + 1] = sums[0, t] + error * error / covariance[0]
        sums[1, t + 1] = sums[1, t] + np.log(covariance[0])
    return sums[:, 1:]


def _deviance(
    sum_squares: np.ndarray, log_det: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return -2 times the log-likelihood, with the noise variance concentrated out and constant terms omitted."""
    return sizes * np.log(sum_squares / sizes) + log_det


def _derivatives(
    w: np.ndarray, sizes: np.ndarray, params: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute the deviance and its finite-difference gradient and Hessian in a single pass."""
    n_fits, n_params = params.shape
    identity = np.eye(n_params)
    pairs = list(combinations(range(n_params), 2))
    offsets = PROBE * np.array(
        [
            0 * identity[0],
            *identity,
            *-identity,
            *(identity[i] + identity[j] for i, j in pairs),
        ]
    )
    sums = _running_sums(
        w[: sizes.max(), None], _to_coefficients(params + offsets[:, None])
    )
    deviances = _deviance(
        *(term[sizes - 1, :, np.arange(n_fits)] for term in sums), sizes[:, None]
    )
    centre, forward, backward, cross_terms = np.split(
        deviances, [1, 1 + n_params, 1 + 2 * n_params], axis=1
    )
    hessian = (forward + backward - 2 * centre)[:, None] * identity
    for cross_term, (i, j) in zip(cross_terms.T, pairs):
        hessian[:, i, j] = hessian[:, j, i] = (
            cross_term - forward[:, i] - forward[:, j] + centre[:, 0]
        )
    return centre[:, 0], (forward - backward) / (2 * PROBE), hessian / PROBE**2
