"""Helpers for counting facts and reshaping small aggregates into reports."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from plaintscope.domain import CATEGORIES, TOTAL
from plaintscope.functions.measures import total, sum_if

FACT_COUNT = "fact_count"


def preaggregate_counts(facts: DataFrame, *keys: str) -> DataFrame:
    """Group facts by `keys` and store each group's count in `fact_count`.

    Operators that use `count_facts` accept the result in place of the facts, so a stage can build
    multiple reports from a single scan.
    """
    return facts.groupBy(*keys).agg(count_facts(facts).alias(FACT_COUNT))


def count_facts(facts: DataFrame, condition: Column | None = None) -> Column:
    """Count the facts in a group, optionally filtered by `condition`. Supports row-level and pre-aggregated input."""
    weight = col(FACT_COUNT) if FACT_COUNT in facts.columns else lit(1)
    return total(weight) if condition is None else sum_if(condition, weight)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in `dfs`."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def explode_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator column that expands each input row into the given rows of columns or literals."""
    structs = [
        struct(*[lit(value).alias(name) for name, value in row.items()]) for row in rows
    ]
    return inline(array(*structs))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame from literals in the query plan, without using a Python worker."""
    return spark.range(1, numPartitions=1).select(explode_rows(rows))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def with_total_row(counts: DataFrame, categories: Sequence[str] = ()) -> DataFrame:
    """Add a 'TOTAL' row to counts per `category`, and a zero-filled row for any missing `categories`.

    All other columns are summed, so the input may contain multiple rows per category.
    """
    measures = [column for column in counts.columns if column != "category"]
    labels = create_literal_df(
        counts.sparkSession, [{"category": label} for label in (*categories, TOTAL)]
    )
    return (
        counts.withColumn("category", explode(array("category", lit(TOTAL))))
        .unionByName(labels, allowMissingColumns=True)
        .groupBy("category")
        .agg(*[total(measure).alias(measure) for measure in measures])
    )


def with_global_aggregates(report: DataFrame, **aggregates: Column) -> DataFrame:
    """Add aggregates computed over the entire report to every row.

    The report is collected into a single array, so its row count must be bounded by a rule table
    or a fixed list (for example, one row per category).
    """
    collected = report.agg(
        collect_list(struct(*report.columns)).alias("report"),
        *alias_columns(aggregates),
    )
    return collected.select(inline("report"), *aggregates)


def share_within_group(count_col: str, *keys: str) -> Column:
    """Return `count_col` as a fraction of its total over pre-aggregated rows with the same `keys`."""
    return try_divide(count_col, F.sum(count_col).over(Window.partitionBy(*keys)))


def pivot_categories(
    counts: DataFrame, key: str, count_col: str, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Pivot to one row per key and one column per category, such as `credit_card`. Missing counts are null."""
    pivot_columns = {
        category.lower().replace(" ", "_"): F.sum(
            when(col("category") == category, col(count_col))
        )
        for category in categories
    }
    return counts.groupBy(key).agg(*alias_columns(pivot_columns))
