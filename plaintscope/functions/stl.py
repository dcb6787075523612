"""Robust seasonal-trend decomposition (STL) of short time series stored in an array column.

Implements Cleveland, Cleveland, McRae and Terpenning, "STL: A Seasonal-Trend
Decomposition Procedure Based on Loess", Journal of Official Statistics 6(1), 1990. Within a task,
series of equal length are stacked into a matrix for vectorised smoothing.
"""

import sys
from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this module by value into task closures so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SERIES_PER_BATCH = 64

# Residuals below this are floating-point error. Without this lower bound, numerical noise would
# determine the robustness weights of a perfectly fitted series.
_MIN_SCALE = 1e-10


class StlSettings(NamedTuple):
    """STL parameters: seasonal period, smoothing window sizes (in observations) and iteration counts."""

    period: int = 12
    seasonal_window: int = 7
    trend_window: int = 23
    low_pass_window: int = 13
    inner_passes: int = 2
    robust_passes: int = 15


def stl_components(values: Column, settings: StlSettings = StlSettings()) -> Column:
    """Decompose a series into `trend` and `seasonal` arrays. Null input yields null.

    The series must have no gaps and span at least two periods.
    """

    @arrow_udf("struct<trend: array<double>, seasonal: array<double>>")
    def decompose_batch(batch: pa.Array) -> pa.Array:
        series = batch.to_pylist()
        indices_by_length = defaultdict(list)
        for index, points in enumerate(series):
            if points is not None:
                indices_by_length[len(points)].append(index)
        results = [None] * len(series)
        for indices in indices_by_length.values():
            for start in range(0, len(indices), _SERIES_PER_BATCH):
                chunk = indices[start : start + _SERIES_PER_BATCH]
                trends, seasonals = decompose(
                    np.array([series[index] for index in chunk], dtype=float), settings
                )
                for index, trend, seasonal in zip(chunk, trends, seasonals):
                    results[index] = {"trend": trend, "seasonal": seasonal}
        return pa.array(
            results,
            pa.struct(
                {"trend": pa.list_(pa.float64()), "seasonal": pa.list_(pa.float64())}
            ),
        )

    return decompose_batch(values)


def decompose(
    series: np.ndarray, settings: StlSettings = StlSettings()
) -> tuple[np.ndarray, np.ndarray]:
    """Return the trend and seasonal components for each row of a matrix."""
    trend = np.zeros_like(series)
    weights = np.ones_like(series)
    for _ in range(1 + settings.robust_passes):
        for _ in range(settings.inner_passes):
            cycles = _smooth_cycle_subseries(series - trend, weights, settings)
            seasonal = cycles[:, settings.period : -settings.period] - _low_pass(
                cycles, settings
            )
            trend = _smooth(series - seasonal, weights, settings.trend_window)
        abs_residuals = np.abs(series - trend - seasonal)
        scale = np.maximum(
            6 * np.median(abs_residuals, axis=1, keepdims=True), _MIN_SCALE
        )
        weights = _kernel_weights(abs_residuals / scale, power=2)
    return trend, seasonal


def _smooth_cycle_subseries(
    detrended: np.ndarray, weights: np.ndarray, settings: StlSettings
) -> np.ndarray:
    """Smooth each cycle-subseries (e.g. all January values) and extrapolate one period at each end."""
    period = settings.period
    length = detrended.shape[1]
    extended = np.empty((len(detrended), length + 2 * period))
    # If the last cycle is incomplete, the leading phases have one extra observation.
    for phases in np.split(np.arange(period), [length % period]):
        if len(phases):
            n_obs = len(range(phases[0], length, period))
            indices = phases[:, None] + period * np.arange(n_obs + 2)
            values = detrended[:, indices[:, :n_obs]]
            fitted = _linear_loess(
                values,
                weights[:, indices[:, :n_obs]],
                settings.seasonal_window,
                margin=1,
            )
            fitted[..., 1:-1] = _fill_nan(fitted[..., 1:-1], values)
            fitted[..., [0, -1]] = _fill_nan(fitted[..., [0, -1]], fitted[..., [1, -2]])
            extended[:, indices] = fitted
    return extended


def _low_pass(cycles: np.ndarray, settings: StlSettings) -> np.ndarray:
    """Low-pass filter the smoothed cycle-subseries to isolate the variation that belongs to the trend."""
    moving_avg = cycles
    for window in (settings.period, settings.period, 3):
        moving_avg = np.lib.stride_tricks.sliding_window_view(
            moving_avg, window, axis=1
        ).mean(axis=2)
    return _smooth(
        moving_avg, np.ones((1, moving_avg.shape[1])), settings.low_pass_window
    )


def _smooth(values: np.ndarray, weights: np.ndarray, window: int) -> np.ndarray:
    return _fill_nan(_linear_loess(values, weights, window), values)


def _linear_loess(
    values: np.ndarray, weights: np.ndarray, window: int, margin: int = 0
) -> np.ndarray:
    """Fit degree-1 LOESS at every point along the last axis, extrapolating `margin` points at each end.

    Returns NaN where all neighbours have zero weight, and a weighted mean where no slope can be estimated.
    """
    length = values.shape[-1]
    span = min(window, length)
    eval_points = np.arange(-margin, length + margin)[:, None]
    neighbours = np.clip(eval_points - window // 2, 0, length - span) + np.arange(span)
    offsets = neighbours - eval_points
    bandwidth = np.abs(offsets).max(axis=1, keepdims=True) + (window - span) // 2
    local_weights = (
        _kernel_weights(np.abs(offsets) / bandwidth, power=3) * weights[..., neighbours]
    )
    with np.errstate(invalid="ignore", divide="ignore"):
        local_weights /= local_weights.sum(axis=-1, keepdims=True)
        mean_offset = (local_weights * offsets).sum(axis=-1, keepdims=True)
        variance = (local_weights * (offsets - mean_offset) ** 2).sum(
            axis=-1, keepdims=True
        )
        slope_factor = np.where(
            np.sqrt(variance) > 0.001 * (length - 1), mean_offset / variance, 0.0
        )
    return (
        local_weights
        * (1 - slope_factor * (offsets - mean_offset))
        * values[..., neighbours]
    ).sum(axis=-1)


def _kernel_weights(distance: np.ndarray, power: int) -> np.ndarray:
    """Compute bisquare (power=2) or tricube (power=3) weights from scaled distances.

    Distances up to 0.001 get weight 1, and distances above 0.999 get weight 0.
    """
    return np.where(
        distance <= 0.001,
        1.0,
        np.where(distance <= 0.999, (1 - distance**power) ** power, 0.0),
    )


def _fill_nan(values: np.ndarray, fallback: np.ndarray) -> np.ndarray:
    return np.where(np.isnan(values), fallback, values)
