"""SARIMA(p,1,1)(0,1,1,12) on log values, implemented as column expressions over a series' `actuals`.

The log transform, differencing and their inverses run in Spark. Only the likelihood of the differenced
values runs in Python, vectorised over Arrow batches.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    exp,
    get,
    log,
    size,
    sqrt,
    transform,
)

from quayside.forecasting import likelihood
from quayside.forecasting.likelihood import SEASON
from quayside.forecasting.series import point, seasonal_naive

# Number of observations lost to differencing at lags 1 and 12.
DIFFERENCING_OFFSET = SEASON + 1
# Standard normal quantiles for the two-sided 80% and 95% prediction intervals.
INTERVAL_Z_SCORES = {80: 1.281552, 95: 1.959964}

ESTIMATES = ("ar", "ma", "seasonal_ma", "sigma2", "loglik")
# `drift` is the expected cumulative sum of future differences; `variance` is that sum's variance for unit noise.
PATHS = ("drift", "variance")
PATH_FIELDS = ", ".join(f"{name}: array<double>" for name in PATHS)
ESTIMATE_FIELDS = ", ".join(f"{name}: double" for name in ESTIMATES)
FIT_TYPE = (
    f"struct<train_points: int, converged: boolean, {ESTIMATE_FIELDS}, {PATH_FIELDS}>"
)

# Differences below this threshold are floating-point error from an exactly periodic series.
MIN_NOISE_VARIANCE = 1e-13
# Large enough to amortise NumPy call overhead, small enough to fit in the CPU cache.
FITS_PER_PASS = 512


def repartition_for_fitting(models: DataFrame) -> DataFrame:
    """Repartition across all cores. Rows are small but slow to fit, and Spark would otherwise coalesce by size."""
    return models.repartition(models.sparkSession.sparkContext.defaultParallelism)


def fit(ar_order: Column, train_points: Column, horizon: int) -> Column:
    """Return an array of fitted models, one for each series prefix length in the `train_points` array."""

    @arrow_udf(f"array<{FIT_TYPE}>")
    def fit_models(
        differences: pa.Array, orders: pa.Array, train_lengths: pa.Array
    ) -> pa.Array:
        with np.errstate(all="ignore"):
            return _fit_batch(differences, orders, train_lengths, horizon)

    # The UDF is deterministic. The flag only stops Catalyst from inlining it into filters and evaluating it again.
    return fit_models.asNondeterministic()(_differences(), ar_order, train_points)


def apply_coefficients(horizon: int) -> Column:
    """Build a full-series fit from the existing ar, ma, seasonal_ma and sigma2 columns, without re-estimating."""

    @arrow_udf(f"struct<{PATH_FIELDS}>")
    def predict_paths(differences: pa.Array, coefficients: pa.Array) -> pa.Array:
        sizes = differences.value_lengths().to_numpy()
        with np.errstate(all="ignore"):
            paths = likelihood.predict(
                _to_padded_matrix(differences),
                sizes,
                _to_padded_matrix(coefficients),
                horizon,
            )
        return pa.StructArray.from_arrays(
            [_to_list_array(path) for path in paths], PATHS
        )

    paths = predict_paths(
        _differences(), array("ar", "ma", "seasonal_ma").cast("array<double>")
    )
    return paths.withField("train_points", size("actuals")).withField(
        "sigma2", col("sigma2")
    )


def bands(fitted: Column, horizon: Column) -> dict[str, Column]:
    """Return the point `forecast` (without bias correction) and its prediction interval bounds, all unrounded."""
    origin, step = fitted["train_points"], horizon - 1
    level = (
        point("actuals", origin)
        / seasonal_naive(origin)
        * seasonal_naive(origin + horizon)
    )
    drift = get(fitted["drift"], step)
    standard_error = sqrt(fitted["sigma2"] * get(fitted["variance"], step))
    columns = {"forecast": level * exp(drift)}
    for percent, z in INTERVAL_Z_SCORES.items():
        columns[f"lower{percent}"] = level * exp(drift - z * standard_error)
        columns[f"upper{percent}"] = level * exp(drift + z * standard_error)
    return columns


def is_finite(value: Column) -> Column:
    """Return false for infinities and for NaN, which Spark treats as greater than infinity."""
    return F.abs(value) < float("inf")


def _differences() -> Column:
    def compute_log_diff(index: Column) -> Column:
        current = index + DIFFERENCING_OFFSET + 1
        previous = index + DIFFERENCING_OFFSET
        logs = [
            log(point("actuals", pos))
            for pos in (current, previous, current - SEASON, previous - SEASON)
        ]
        return (logs[0] - logs[1]) - (logs[2] - logs[3])

    return transform(
        F.slice("actuals", DIFFERENCING_OFFSET + 1, size("actuals")),
        lambda _, i: compute_log_diff(i),
    )


def _to_padded_matrix(list_array: pa.ListArray) -> np.ndarray:
    """Convert variable-length lists to a zero-padded matrix with one column per list."""
    lengths = list_array.value_lengths().to_numpy()
    rows = np.zeros((len(list_array), lengths.max(initial=0)))
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = list_array.flatten().to_numpy(
        zero_copy_only=False
    )
    return rows.T.copy()


def _to_list_array(rows: np.ndarray) -> pa.ListArray:
    return pa.FixedSizeListArray.from_arrays(rows.ravel(), rows.shape[1]).cast(
        pa.list_(pa.float64())
    )


def _fit_batch(
    differences: pa.Array, orders: pa.Array, train_lengths: pa.Array, horizon: int
) -> pa.Array:
    """Fit all models in an Arrow batch in chunks of equal AR order and similar length, then regroup by input row."""
    w = _to_padded_matrix(differences)
    w[np.abs(w) < MIN_NOISE_VARIANCE] = 0
    rows = train_lengths.value_parent_indices().to_numpy()
    ar_orders = orders.fill_null(0).to_numpy()[rows]
    sizes = train_lengths.flatten().to_numpy() - DIFFERENCING_OFFSET

    estimates = np.zeros((len(ESTIMATES), len(sizes)))
    paths = np.zeros((2, len(sizes), horizon))
    converged = np.zeros(len(sizes), bool)
    for fit_indices, initial_params in _iter_fit_passes(w, rows, ar_orders, sizes):
        data = w[:, rows[fit_indices]], sizes[fit_indices]
        coefficients, converged[fit_indices] = likelihood.maximise_likelihood(
            *data, initial_params
        )
        estimates[:, fit_indices] = [
            *coefficients,
            *likelihood.compute_variance_and_loglik(*data, coefficients),
        ]
        paths[:, fit_indices] = likelihood.predict(*data, coefficients, horizon)
    if not converged.all():
        warnings.warn(
            f"{(~converged).sum()} of {len(sizes)} fits reached the limit of steps",
            stacklevel=2,
        )

    finite_estimates = (
        pa.array(values, mask=~np.isfinite(values)) for values in estimates
    )
    results = pa.StructArray.from_arrays(
        [
            train_lengths.flatten(),
            converged,
            *finite_estimates,
            *map(_to_list_array, paths),
        ],
        ["train_points", "converged", *ESTIMATES, *PATHS],
    )
    return pa.ListArray.from_arrays(
        [0, *train_lengths.value_lengths().to_numpy().cumsum()], results
    )


def _iter_fit_passes(
    w: np.ndarray, rows: np.ndarray, ar_orders: np.ndarray, sizes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices and initial parameters for each chunk of fits that can be optimised together."""
    for ar_order in np.unique(ar_orders):
        fit_indices = np.flatnonzero(ar_orders == ar_order)
        indices_by_row = np.split(
            fit_indices, np.flatnonzero(np.diff(rows[fit_indices])) + 1
        )
        initial_params = np.concatenate(
            [
                likelihood.grid_search_initial_params(
                    w[:, rows[idx[0]]], sizes[idx], ar_order
                )
                for idx in indices_by_row
            ]
        )
        for chunk in np.array_split(
            np.argsort(sizes[fit_indices]), math.ceil(len(fit_indices) / FITS_PER_PASS)
        ):
            yield fit_indices[chunk], initial_params[chunk]
