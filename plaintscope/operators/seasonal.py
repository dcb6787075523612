"""Decompose monthly complaint volumes into trend, seasonal and residual components.

Spark aggregates the facts to monthly counts and distributes the series across the cluster. Each
series has one point per month, so it stays small regardless of the company's complaint volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    avg,
    col,
    collect_list,
    count,
    exp,
    get,
    log,
    month,
    months_between,
    posexplode,
    struct,
    when,
)

from plaintscope.domain import FIRST_SERIES_YEAR
from plaintscope.functions.parsing import month_start
from plaintscope.functions.stl import StlSettings, stl_components
from plaintscope.operators.prepare import in_years
from plaintscope.operators.trends import count_complaints


def build_monthly_series(
    facts: DataFrame,
    keys: Sequence[str],
    first_year: int | None = FIRST_SERIES_YEAR,
    last_month: str | None = None,
) -> DataFrame:
    """Return the complaint count and its natural logarithm per series and `month`, omitting empty months.

    Pass an inclusive `last_month` as `YYYY-MM` to exclude an incomplete trailing month.
    """
    period_facts = facts.filter(in_years(first_year))
    if last_month is not None:
        period_facts = period_facts.filter(col("year_month") <= last_month)
    return count_complaints(period_facts, *keys, "year_month").select(
        *keys,
        month_start(col("year_month")).alias("month"),
        "complaints",
        log("complaints").alias("log_complaints"),
    )


def decompose(
    series: DataFrame, keys: Sequence[str], settings: StlSettings = StlSettings()
) -> DataFrame:
    """Decompose monthly complaint counts into `trend` * `seasonal_factor` * `residual_factor`.

    Volumes grow roughly exponentially, so STL is applied on the log scale. A series with a gap or
    fewer than two cycles is not `decomposable`; its rows are retained with null components.
    """
    points = array_sort(collect_list(struct("month", "complaints", "log_complaints")))
    expected_months = months_between(F.max("month"), F.min("month")) + 1
    is_decomposable = (count("*") >= 2 * settings.period) & (
        count("*") == expected_months
    )
    fitted = (
        series.groupBy(*keys)
        .agg(points.alias("points"), is_decomposable.alias("decomposable"))
        .withColumn(
            "fit",
            stl_components(
                when(col("decomposable"), col("points.log_complaints")), settings
            ),
        )
        .select(
            *keys, "decomposable", "fit", posexplode("points").alias("index", "point")
        )
    )
    log_trend = get("fit.trend", "index")
    log_seasonal = get("fit.seasonal", "index")
    return fitted.select(
        *keys,
        "point.month",
        "point.complaints",
        "decomposable",
        exp(log_trend).alias("trend"),
        exp(log_seasonal).alias("seasonal_factor"),
        exp(col("point.log_complaints") - log_trend - log_seasonal).alias(
            "residual_factor"
        ),
    )


def compute_seasonal_factors(components: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the mean seasonal factor per decomposed series and calendar month; 1.08 means 8% above trend."""
    return (
        components.filter("decomposable")
        .groupBy(*keys, month("month").alias("month"))
        .agg(
            count("*").cast("int").alias("years"),
            avg("seasonal_factor").alias("factor"),
        )
    )


def summarize_trends(components: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `growth` (last / first trend value) and peak-to-trough seasonal variation per decomposed series."""
    trend_point = struct("month", "trend")
    monthly_stats = (
        components.filter("decomposable")
        .groupBy(*keys, month("month"))
        .agg(
            avg("seasonal_factor").alias("factor"),
            F.min(trend_point).alias("first"),
            F.max(trend_point).alias("last"),
        )
    )
    first_point = F.min("first")
    last_point = F.max("last")
    return monthly_stats.groupBy(*keys).agg(
        first_point["month"].alias("first_month"),
        last_point["month"].alias("last_month"),
        (last_point["trend"] / first_point["trend"]).alias("growth"),
        (100 * (F.max("factor") / F.min("factor") - 1)).alias("swing_pct"),
    )
