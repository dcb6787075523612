"""Test the vectorised STL decomposition against a pointwise reference and synthetic series with known components."""

from collections import defaultdict
from datetime import date

import numpy as np
import pyarrow as pa
import pytest

from plaintscope.functions import stl
from plaintscope.operators import seasonal
from plaintscope.queries import seasonality
from tests.helpers import assert_same_rows, collect_rows, fetch_sql_rows


def fit_at(target: int, values, weights, window: int) -> float | None:
    """Return the LOESS estimate at `target` from a weighted least-squares line fitted to the nearest points."""
    indices = np.array(
        sorted(range(len(values)), key=lambda i: abs(i - target))[:window]
    )
    distance = np.abs(indices - target) / (
        np.abs(indices - target).max() + (window - len(indices)) // 2
    )
    fit_weights = (1 - distance**3) ** 3 * weights[indices]
    if fit_weights.sum() <= 0:
        return None
    weighted_std = np.sqrt(
        np.average(
            (indices - np.average(indices, weights=fit_weights)) ** 2,
            weights=fit_weights,
        )
    )
    if weighted_std <= 0.001 * (len(values) - 1):
        return np.average(values[indices], weights=fit_weights)
    return np.polyfit(indices - target, values[indices], 1, w=np.sqrt(fit_weights))[1]


def smooth(values, weights, window: int) -> np.ndarray:
    fits = [fit_at(i, values, weights, window) for i in range(len(values))]
    return np.array([value if fit is None else fit for value, fit in zip(values, fits)])


def decompose_reference(series: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    n = len(series)
    trend, weights = np.zeros(n), np.ones(n)
    for iteration in range(32):
        cycles = np.zeros(n + 24)
        for month in range(12):
            subseries = (series - trend)[month::12]
            sub_weights = weights[month::12]
            fits = smooth(subseries, sub_weights, 7)
            before = fit_at(-1, subseries, sub_weights, 7)
            after = fit_at(len(subseries), subseries, sub_weights, 7)
            cycles[month::12] = [
                fits[0] if before is None else before,
                *fits,
                fits[-1] if after is None else after,
            ]
        kernel = np.convolve(np.convolve(np.ones(12), np.ones(12)), np.ones(3)) / 432
        season = cycles[12:-12] - smooth(
            np.convolve(cycles, kernel, "valid"), np.ones(n), 13
        )
        trend = smooth(series - season, weights, 23)
        if iteration % 2:
            scaled_resid = np.abs(series - trend - season) / (
                6 * np.median(np.abs(series - trend - season))
            )
            weights = np.select(
                [scaled_resid <= 0.001, scaled_resid <= 0.999],
                [1, (1 - scaled_resid**2) ** 2],
                0,
            )
    return trend, season


def generate_seasonal_series(n_months: int, seed: int, noise: float) -> np.ndarray:
    time = np.arange(n_months)
    return (
        7
        + 0.02 * time
        + 0.1 * np.sin(2 * np.pi * time / 12)
        + np.random.default_rng(seed).normal(0, noise, n_months)
    )


def decompose_counts(spark, counts: dict[str, dict[int, int]]):
    facts = spark.createDataFrame(
        pa.Table.from_pylist(
            [
                {
                    "company": company,
                    "year": 2013 + month // 12,
                    "year_month": f"{2013 + month // 12}-{month % 12 + 1:02}",
                    "fact_count": int(n),
                }
                for company, series in counts.items()
                for month, n in series.items()
            ]
        )
    )
    return seasonal.decompose(
        seasonal.build_monthly_series(facts, ["company"]), ["company"]
    )


@pytest.mark.parametrize("months", [72, 89])
def test_stl_matches_reference_implementation(months):
    batch = np.array(
        [generate_seasonal_series(months, seed, noise=0.2) for seed in range(2)]
    )
    batch[1, 30] += 3
    for series, trend, season in zip(batch, *stl.decompose(batch)):
        assert np.allclose([trend, season], decompose_reference(series), atol=1e-7)


def test_recovers_trend_and_seasonality_despite_outlier(spark):
    volumes = np.exp(generate_seasonal_series(120, seed=0, noise=0.003))
    volumes[50] *= 20
    components = decompose_counts(spark, {"Firm": dict(enumerate(volumes))})
    assert collect_rows(components, "month", "residual_factor")[50][1] == pytest.approx(
        20, rel=0.05
    )
    ((_, first_month, last_month, growth, swing_pct),) = collect_rows(
        seasonal.summarize_trends(components, ["company"])
    )
    assert (first_month, last_month) == (date(2013, 1, 1), date(2022, 12, 1))
    assert growth == pytest.approx(np.exp(0.02 * 119), rel=0.02)
    assert swing_pct == pytest.approx(100 * (np.exp(0.2) - 1), rel=0.05)


def test_short_or_gapped_series_are_retained_with_null_components(spark):
    constant = dict.fromkeys(range(24), 5)
    counts = {
        "steady": constant,
        "short": dict.fromkeys(range(23), 5),
        "gap": constant | {25: 5},
    }
    actual = collect_rows(
        decompose_counts(spark, counts),
        "company",
        "decomposable",
        "trend",
        "seasonal_factor",
    )
    assert (
        actual[:48]
        == [("gap", False, None, None)] * 25 + [("short", False, None, None)] * 23
    )
    assert actual[48:] == [("steady", True, pytest.approx(5), pytest.approx(1))] * 24


def test_two_cycle_series_are_fitted_exactly(spark):
    counts = {
        f"Firm {seed}": dict(
            enumerate(np.random.default_rng(seed).integers(1, 500, 24))
        )
        for seed in range(20)
    }
    assert (
        collect_rows(decompose_counts(spark, counts), "residual_factor")
        == [(pytest.approx(1, abs=1e-9),)] * 480
    )


def test_series_are_decomposed_independently(spark):
    counts = {
        f"Firm {seed}": dict(
            enumerate(np.exp(generate_seasonal_series(60 + seed % 2, seed, 0.1)))
        )
        for seed in range(150)
    }
    isolated = decompose_counts(spark, {"Firm 149": counts["Firm 149"]})
    assert_same_rows(
        isolated,
        [
            row
            for row in collect_rows(decompose_counts(spark, counts))
            if row[0] == "Firm 149"
        ],
    )


def test_decomposition_queries_are_consistent(spark, sample_dir):
    components_by_kind = {
        "category": collect_rows(
            seasonality.decompose_category_volumes(spark, sample_dir)
        ),
        "company": collect_rows(
            seasonality.decompose_company_volumes(spark, sample_dir)
        ),
    }
    monthly_counts = sorted(
        row[:3] for row in fetch_sql_rows(sample_dir, "monthly_log_series")
    )
    assert [row[:3] for row in components_by_kind["category"]] == monthly_counts
    series = defaultdict(list)
    for kind, components in components_by_kind.items():
        for (
            name,
            month,
            complaints,
            decomposable,
            trend,
            season,
            residual,
        ) in components:
            if decomposable:
                assert trend * season * residual == pytest.approx(complaints)
                series[kind, name].append((month, trend, season))
    factors, summaries = [], []
    for (kind, name), points in series.items():
        factors_by_month = [
            [season for month, _, season in points if month.month == month_no]
            for month_no in range(1, 13)
        ]
        means = [float(np.mean(month_factors)) for month_factors in factors_by_month]
        factors += [
            (name, n + 1, len(factors_by_month[n]), means[n])
            for n in range(12)
            if kind == "category"
        ]
        (first_month, first_trend, _), (last_month, last_trend, _) = (
            points[0],
            points[-1],
        )
        swing_pct = 100 * (max(means) / min(means) - 1)
        summaries.append(
            (kind, name, first_month, last_month, last_trend / first_trend, swing_pct)
        )
    assert {kind for kind, _ in series} == {"category", "company"}
    assert_same_rows(seasonality.seasonal_factors(spark, sample_dir), factors)
    assert_same_rows(seasonality.trend_growth_summary(spark, sample_dir), summaries)
