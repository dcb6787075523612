"""Breakdown by dimension of each category's growth between two years."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, try_divide

from plaintscope.domain import LAST_COMPLETE_YEAR, LAST_YEAR_BEFORE_SURGE
from plaintscope.operators.duplicates import narrative_status
from plaintscope.operators.marts import with_templated_status
from plaintscope.operators.quality import MISSING_VALUE
from plaintscope.operators.shaping import explode_rows
from plaintscope.sources.scratch import materialize

DIMENSIONS = ("company", "issue", "state", "submitted_via", "templated_status")


def compute_growth_by_dimension(
    facts: DataFrame,
    narratives: DataFrame,
    year_before: int = LAST_YEAR_BEFORE_SURGE,
    year_after: int = LAST_COMPLETE_YEAR,
    dimensions: Sequence[str] = DIMENSIONS,
) -> DataFrame:
    """Return both years' complaint counts and the share of the category's change, per category, dimension and value.

    A dimension is a column of `facts`, or `templated_status`, which counts duplicates across all years.
    Null values are shown as '<<MISSING>>'. A dimension's `share_of_difference` sums to 1 in each
    category, but individual shares can be negative or above 1. Ratios are null if the denominator is 0.
    """
    dimensions = list(dict.fromkeys(dimensions))
    if not dimensions:
        raise ValueError("name at least one dimension")
    period_facts = facts.filter(col("year").isin(year_before, year_after))
    if "templated_status" in dimensions:
        period_facts = with_templated_status(period_facts, narrative_status(narratives))
    values = [
        {
            "dimension": name,
            "value": coalesce(col(name).cast("string"), lit(MISSING_VALUE)),
        }
        for name in dimensions
    ]
    counts = (
        period_facts.select("category", "year", explode_rows(values))
        .groupBy("category", "dimension", "value")
        .agg(
            count_if(col("year") == year_before).alias("complaints_before"),
            count_if(col("year") == year_after).alias("complaints_after"),
        )
    )
    difference = col("complaints_after") - col("complaints_before")
    counts = materialize(counts.withColumn("difference", difference), "growth")
    # Aggregate and join back, since a window would put all of a category's companies in one partition.
    totals = counts.groupBy("category", "dimension").agg(
        F.sum("difference").alias("whole")
    )
    return counts.join(totals, ["category", "dimension"]).select(
        *counts.columns,
        try_divide("complaints_after", "complaints_before").alias("growth"),
        try_divide("difference", "whole").alias("share_of_difference"),
    )
