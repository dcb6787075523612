"""Rank rows by a measure in descending order. Ties are broken deterministically by name, in code point order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    desc,
    lit,
    posexplode,
    row_number,
    struct,
)

from plaintscope.operators.skew import with_running_total
from plaintscope.sources.scratch import Scratch


def top(df: DataFrame, n: int, measure_col: str, name_col: str) -> DataFrame:
    """Return the top `n` rows with their `position`. Each task emits only its local top `n`."""
    top_rows = df.orderBy(desc(measure_col), name_col).limit(n)
    entry = struct(
        (-col(measure_col)).alias("rank"),
        col(name_col),
        struct(*df.columns).alias("row"),
    )
    sorted_entries = top_rows.agg(array_sort(collect_list(entry)).alias("entries"))
    indexed_rows = sorted_entries.select(
        posexplode("entries.row").alias("index", "row")
    )
    return indexed_rows.select((col("index") + 1).alias("position"), "row.*")


def top_n_per_group(
    df: DataFrame, n: int, measure_col: str, name_col: str, *keys: str
) -> DataFrame:
    """Return the top `n` rows per group with their `position`. Spark applies the group limit before the shuffle."""
    position = row_number().over(
        Window.partitionBy(*keys).orderBy(desc(measure_col), name_col)
    )
    return df.withColumn("position", position).filter(col("position") <= n)


def rank_globally(df: DataFrame, measure_col: str, name_col: str) -> DataFrame:
    """Add a global `position` to every row without moving the data to a single partition."""
    return with_running_total(
        df,
        lit(1),
        [desc(measure_col), name_col],
        "position",
        Scratch(df.sparkSession, "ranking"),
    )
