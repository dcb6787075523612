"""Contingency tables and Pearson's chi-square test of independence, scalable to millions of tables.

Facts are first aggregated to cell counts. Each table is then represented as a single row with an
array of cells, so both variables must have low cardinality, as categories and outcomes do. Pass
high-cardinality keys, such as company, in `by`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    greatest,
    least,
    lit,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from plaintscope.functions.measures import (
    association_strength,
    chi_square_p_value,
    percent,
    total,
)
from plaintscope.operators.shaping import count_facts

TEST_COLUMNS = ("n", "chi2", "dof", "p_value", "cramers_v")

# A statistic below this threshold is floating-point error and is treated as zero.
_NEGLIGIBLE_CHI2 = 1e-12


def build_contingency_tables(
    facts: DataFrame,
    row: str,
    column: str,
    by: Sequence[str] = (),
    required: DataFrame | None = None,
) -> DataFrame:
    """Cross-tabulate two variables for each `by` group, excluding facts where either is null.

    Each table has its total count `n`, the level counts `row_levels` and `column_levels`, and `cells`:
    one per pair of observed levels, including zero counts. Without `by`, exactly one table is returned,
    even for empty input. `required` lists `by` values that get a table even if they have no facts.
    """
    counts = (
        facts.filter(col(row).isNotNull() & col(column).isNotNull())
        .groupBy(*by, col(row).alias("row"), col(column).alias("column"))
        .agg(count_facts(facts).alias("count"))
    )
    if required is not None:
        counts = counts.unionByName(required, allowMissingColumns=True)
    tables = counts.groupBy(*by).agg(
        total("count").alias("n"),
        array_sort(collect_set("row")).alias("rows"),
        array_sort(collect_set("column")).alias("columns"),
        collect_list(struct("row", "column", "count")).alias("counts"),
    )
    grid = transform(
        "rows",
        lambda row_level: transform(
            "columns", lambda level: _build_cell(row_level, level)
        ),
    )
    return tables.select(
        *by,
        "n",
        size("rows").alias("row_levels"),
        size("columns").alias("column_levels"),
        flatten(grid).alias("cells"),
    )


def _build_cell(row: Column, column: Column) -> Column:
    def sum_counts(predicate) -> Column:
        return aggregate(
            F.filter("counts", predicate),
            lit(0).cast("bigint"),
            lambda acc, x: acc + x["count"],
        )

    return struct(
        row.alias("row"),
        column.alias("column"),
        sum_counts(lambda x: (x["row"] == row) & (x["column"] == column)).alias(
            "observed"
        ),
        sum_counts(lambda x: x["row"] == row).alias("row_total"),
        sum_counts(lambda x: x["column"] == column).alias("column_total"),
    )


def _expected_count(cell: Column) -> Column:
    return cell["row_total"].cast("double") * cell["column_total"] / col("n")


def chi_square(tables: DataFrame) -> DataFrame:
    """Add `chi2`, `dof`, `p_value`, the effect size `cramers_v` and its `strength` to each table.

    Yates' continuity correction is applied to 2x2 tables. If either variable has only one level,
    the test is degenerate: chi2 and dof are 0, the p-value is 1 and the effect size is null.
    """
    dof, chi2 = col("dof"), col("chi2")
    min_levels = least("row_levels", "column_levels")

    def add_cell_contribution(acc: Column, cell: Column) -> Column:
        deviation = F.abs(cell["observed"] - _expected_count(cell))
        corrected = greatest(deviation - when(dof == 1, 0.5).otherwise(0.0), lit(0.0))
        return acc + corrected * corrected / _expected_count(cell)

    def finalize_statistic(statistic: Column) -> Column:
        return when((dof > 0) & (statistic >= _NEGLIGIBLE_CHI2), statistic).otherwise(
            0.0
        )

    raw_dof = (col("row_levels") - 1) * (col("column_levels") - 1)
    return (
        tables.withColumn("dof", when(min_levels >= 2, raw_dof).otherwise(0))
        .withColumn(
            "chi2",
            aggregate("cells", lit(0.0), add_cell_contribution, finalize_statistic),
        )
        .withColumns(
            {
                "p_value": chi_square_p_value(chi2, dof),
                "cramers_v": when(
                    dof > 0, sqrt(try_divide(chi2, col("n") * (min_levels - 1)))
                ),
            }
        )
        .withColumn("strength", association_strength(col("cramers_v")))
    )


def explode_cells(
    tables: DataFrame, row: str, column: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per cell, with its levels aliased as `row` and `column`, plus the table's `extra_columns`.

    `residual` is the Pearson residual: the scaled deviation from the count expected under independence.
    """
    cell = col("cell")
    expected = _expected_count(cell)
    return tables.withColumn("cell", explode("cells")).select(
        cell["row"].alias(row),
        cell["column"].alias(column),
        "cell.observed",
        "cell.row_total",
        "cell.column_total",
        percent(cell["observed"], cell["row_total"]).alias("row_pct"),
        expected.alias("expected"),
        ((cell["observed"] - expected) / sqrt(expected)).alias("residual"),
        *extra_columns,
    )
