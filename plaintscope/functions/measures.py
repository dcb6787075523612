"""Ratios, null-safe sums and status labels. Rounding is left to the presentation layer."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    lit,
    reflect,
    try_divide,
    try_multiply,
    when,
)

OK, DIFF = "OK", "DIFF"

# P-values are clamped to this minimum so they can be plotted on a log scale.
MIN_P_VALUE = 1e-300


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return 100 * numerator / denominator, or null if the denominator is 0."""
    return try_divide(try_multiply(numerator, lit(100.0)), denominator)


def total(col: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return coalesce(F.sum(col), lit(0))


def sum_if(condition: Column, col: Column) -> Column:
    """Sum a column over the rows matching `condition`, returning 0 if none match."""
    return total(when(condition, col))


def reconciliation_status(is_match: Column) -> Column:
    """Return 'OK' if the reconciliation check passes, otherwise 'DIFF'."""
    return when(is_match, OK).otherwise(DIFF)


def chi_square_p_value(chi2: Column, dof: Column) -> Column:
    """Return the upper-tail p-value of a chi-square statistic, or 1 for zero degrees of freedom.

    Evaluates the regularised upper incomplete gamma function Q(dof / 2, chi2 / 2) using the
    Commons Math library bundled with Spark.
    """
    p_value = reflect(
        lit("org.apache.commons.math3.special.Gamma"),
        lit("regularizedGammaQ"),
        dof / 2.0,
        chi2 / 2.0,
    )
    return when(dof > 0, greatest(p_value.cast("double"), lit(MIN_P_VALUE))).otherwise(
        1.0
    )


def association_strength(cramers_v: Column) -> Column:
    """Label Cramer's V as a small, moderate or large effect size. Nulls are preserved."""
    return (
        when(cramers_v < 0.2, "small")
        .when(cramers_v < 0.4, "moderate")
        .when(cramers_v >= 0.4, "large")
    )
