"""Streaming dashboard metrics over raw complaints. Late-arriving complaints are never dropped."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    get,
    lit,
    try_divide,
    when,
)

from plaintscope.domain import PRODUCT_RULES, ProductRule, get_categories
from plaintscope.functions.measures import total, sum_if
from plaintscope.functions.parsing import year_of
from plaintscope.operators.prepare import (
    clean_narratives,
    drop_empty_text,
    in_years,
    select_categories,
    typed_facts,
)
from plaintscope.operators.shaping import explode_rows
from plaintscope.sources import filesystem
from plaintscope.sources.keyed_table import KeyedTable
from plaintscope.streaming.job import StreamJob, make_idempotent_sink

_MONTHLY_VOLUME_SCHEMA = "category string, year_month string, complaints bigint, with_narrative bigint, timely_yes bigint"
_TEMPLATED_SHARE_SCHEMA = "category string, year bigint, narratives bigint, templated bigint, templated_share double"

# A cell ID encodes (category, year) as one integer: category index * this value + year (0 if unknown).
_CELLS_PER_CATEGORY = 10_000


def monthly_volume(
    complaints: DataFrame, folder: str, rules: Sequence[ProductRule] = PRODUCT_RULES
) -> StreamJob:
    """Build a job that maintains complaint, narrative and timely response counts by category and month."""
    spark = complaints.sparkSession
    key = ("category", "year_month")
    table = KeyedTable(
        spark, filesystem.join(folder, "monthly_volume"), _MONTHLY_VOLUME_SCHEMA, key
    )
    facts = typed_facts(select_categories(complaints, rules), filtered_by_date=True)
    counts = (
        facts.filter(in_years())
        .groupBy(*key)
        .agg(
            count("*").alias("complaints"),
            count_if("has_narrative").alias("with_narrative"),
            count_if(col("timely") == "Yes").alias("timely_yes"),
        )
    )
    # The result size is bounded by the number of months, so rewriting it in every batch is cheap.
    writer = counts.writeStream.outputMode("complete").foreachBatch(
        make_idempotent_sink(table, table.replace)
    )
    return StreamJob(spark, folder, {"monthly_volume": writer}, table.read_or_empty)


def templated_share(
    complaints: DataFrame, folder: str, rules: Sequence[ProductRule] = PRODUCT_RULES
) -> StreamJob:
    """Build a job that maintains the share of templated narratives by category and year.

    A narrative is templated unless it is a singleton, the only filing with its text. The state store
    tracks every text, and each batch looks up only its own keys. A new text with one filing adds a
    singleton, and a later duplicate retracts it from the year in which it was originally counted.
    """
    spark = complaints.sparkSession
    table = KeyedTable(
        spark,
        filesystem.join(folder, "templated_share"),
        _TEMPLATED_SHARE_SCHEMA,
        ("category", "year"),
    )
    categories = get_categories(rules)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.replace(
            _update_shares(table.read_or_empty(), batch_df, categories), batch_id
        )

    counts = _aggregate_filing_counts(
        drop_empty_text(clean_narratives(select_categories(complaints, rules))),
        categories,
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(
        make_idempotent_sink(table, process_batch)
    )
    return StreamJob(spark, folder, {"templated_share": writer}, table.read_or_empty)


def _aggregate_filing_counts(narratives: DataFrame, categories: list[str]) -> DataFrame:
    """Union each batch's new filings with their texts' running count (`filings`) and sum of cell IDs (`cells`).

    Subtracting the new filings from the totals gives a text's state before the batch. If it had exactly one filing,
    the sum is that filing's cell ID. Both steps are aggregations, so hot keys are combined before the shuffle.
    """
    category_index = (
        array_position(lit(categories).cast("array<string>"), col("category")) - 1
    )
    cell_id = category_index * _CELLS_PER_CATEGORY + coalesce(
        year_of(col("date_received")), lit(0)
    )
    new_filings = narratives.select(
        "text_key", lit(1).alias("filings"), cell_id.alias("cells")
    )
    totals = new_filings.groupBy("text_key").agg(
        F.sum("filings").alias("filings"), F.sum("cells").alias("cells")
    )
    return totals.withColumn("is_new", lit(False)).unionByName(
        new_filings.withColumn("is_new", lit(True))
    )


def _update_shares(
    previous_shares: DataFrame, batch_df: DataFrame, categories: list[str]
) -> DataFrame:
    """Apply a batch from `_aggregate_filing_counts` to the previous shares, scanning the batch only once."""
    is_new = col("is_new")
    text_key = col("text_key")
    cell_id = col("cell")
    # Count new filings both per text and, using rows with a null key, per cell.
    grouping_keys = when(is_new, array(text_key, lit(None))).otherwise(array(text_key))
    grouping_cell = when(text_key.isNull(), col("cells")).alias("cell")
    totals = (
        batch_df.withColumn("text_key", explode(grouping_keys))
        .groupBy(text_key, grouping_cell)
        .agg(
            *[sum_if(~is_new, col(name)).alias(name) for name in ("filings", "cells")],
            *[
                sum_if(is_new, col(name)).alias(f"new_{name}")
                for name in ("filings", "cells")
            ],
        )
    )
    singleton_cell = when(col("filings") == 1, col("cells"))
    previous_singleton_cell = when(
        col("filings") - col("new_filings") == 1, col("cells") - col("new_cells")
    )
    deltas = totals.select(
        explode_rows(
            [
                {
                    "cell": cell_id,
                    "narratives": col("new_filings"),
                    "templated": col("new_filings"),
                },
                {"cell": singleton_cell, "narratives": 0, "templated": -1},
                {"cell": previous_singleton_cell, "narratives": 0, "templated": 1},
            ]
        )
    )
    category = get(
        lit(categories).cast("array<string>"),
        floor(cell_id / _CELLS_PER_CATEGORY).cast("int"),
    )
    return (
        deltas.withColumns(
            {"category": category, "year": cell_id % _CELLS_PER_CATEGORY}
        )
        .filter(col("year") > 0)
        .unionByName(previous_shares, allowMissingColumns=True)
        .groupBy("category", "year")
        .agg(
            total("narratives").alias("narratives"),
            total("templated").alias("templated"),
        )
        .withColumn("templated_share", try_divide("templated", "narratives"))
    )
