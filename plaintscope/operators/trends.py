"""Complaint volumes by category, time and company.

Volumes count every filing, including duplicates. Facts with a null date are excluded only from the
time-based views. Every operator also accepts facts pre-aggregated by `shaping.preaggregate_counts`.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, substring, when

from plaintscope.domain import (
    BUREAUS,
    CATEGORIES,
    CREDIT_REPORTING,
    FIRST_COMPLETE_YEAR,
    LAST_COMPLETE_YEAR,
    TOTAL,
)
from plaintscope.functions import codes
from plaintscope.functions.measures import percent
from plaintscope.functions.parsing import month_number
from plaintscope.operators.prepare import in_years
from plaintscope.operators.ranking import top, top_n_per_group
from plaintscope.operators.shaping import (
    pivot_categories,
    count_facts,
    with_global_aggregates,
    with_total_row,
)


def count_complaints(facts: DataFrame, *keys: str) -> DataFrame:
    """Count `complaints` grouped by `keys`, excluding facts with a null in any key."""
    non_null_facts = facts
    for key in keys:
        non_null_facts = non_null_facts.filter(col(key).isNotNull())
    return non_null_facts.groupBy(*keys).agg(count_facts(facts).alias("complaints"))


def compute_category_shares(
    facts: DataFrame, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Return each category's complaint count and percentage of the total."""
    counts = with_total_row(count_complaints(facts, "category"), categories)
    return (
        with_global_aggregates(counts, everything=F.max("complaints"))
        .filter(col("category") != TOTAL)
        .select(
            "category", "complaints", percent("complaints", "everything").alias("pct")
        )
    )


def pivot_volume_by_category(
    facts: DataFrame, period: str, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Pivot complaint counts to one row per `year` or `year_month` and one column per category, null if empty."""
    return pivot_categories(
        count_complaints(facts, period, "category"), period, "complaints", categories
    )


def monthly_volume(facts: DataFrame) -> DataFrame:
    """Count complaints per category and month, with each month's share of the category's calendar-year total."""
    year_total = F.sum("complaints").over(
        Window.partitionBy("category", substring("year_month", 1, 4))
    )
    return (
        count_complaints(facts, "category", "year_month")
        .withColumn("year_total", year_total)
        .withColumn("share_of_year", col("complaints") / col("year_total"))
    )


def compute_seasonal_profile(
    facts: DataFrame,
    first_year: int | None = FIRST_COMPLETE_YEAR,
    last_year: int | None = LAST_COMPLETE_YEAR,
) -> DataFrame:
    """Compute each calendar month's mean percentage of annual complaints, per category.

    Years are weighted equally, and a year with no complaints in a month is excluded from that month's mean.
    Growth within a year appears here as seasonality; `seasonal.decompose` separates the two.
    """
    return (
        monthly_volume(facts.filter(in_years(first_year, last_year)))
        .groupBy("category", month_number(col("year_month")).alias("month"))
        .agg(
            count("*").cast("int").alias("years"),
            (100 * avg("share_of_year")).alias("mean_pct"),
        )
    )


def build_year_month_matrix(
    facts: DataFrame,
    category: str = CREDIT_REPORTING,
    first_year: int = FIRST_COMPLETE_YEAR,
    last_year: int = LAST_COMPLETE_YEAR + 1,
) -> DataFrame:
    """Pivot a category's volume to a row for every year and columns `m01` to `m12`; empty months are null."""
    category_facts = facts.filter(
        (col("category") == category) & in_years(first_year, last_year)
    )
    monthly_counts = count_complaints(category_facts, "year", "year_month")
    all_years = facts.sparkSession.range(
        first_year, last_year + 1, numPartitions=1
    ).toDF("year")
    month_columns = [
        F.sum(when(month_number(col("year_month")) == month, col("complaints"))).alias(
            f"m{month:02}"
        )
        for month in range(1, 13)
    ]
    return (
        monthly_counts.unionByName(all_years, allowMissingColumns=True)
        .groupBy("year")
        .agg(*month_columns)
    )


def top_companies(
    facts: DataFrame, bureaus: Mapping[str, str] = BUREAUS, n: int = 15
) -> DataFrame:
    """Return the top `n` companies by complaint count, flagging credit bureaus."""
    ranked = top(count_complaints(facts, "company"), n, "complaints", "company")
    return ranked.withColumn(
        "is_bureau", codes.bureau(col("company"), bureaus).isNotNull()
    )


def get_top_companies_by_category(facts: DataFrame, n: int = 5) -> DataFrame:
    """Return the top `n` companies by complaint count within each category."""
    ranked = top_n_per_group(
        count_complaints(facts, "category", "company"),
        n,
        "complaints",
        "company",
        "category",
    )
    return ranked.select("category", "position", "company", "complaints")
