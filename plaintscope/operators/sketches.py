"""Fast approximate statistics for very large tables. Only fixed-size sketches are shuffled."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    unhex,
    when,
    xxhash64,
)

from plaintscope.functions.measures import total
from plaintscope.functions.parsing import year_of
from plaintscope.functions.text import text_key
from plaintscope.operators.duplicates import with_texts
from plaintscope.operators.prepare import drop_empty_text, in_years

ALL = "ALL"

# A frequent-items sketch with capacity m has a count error of at most 3.5 / m of the total item count.
_FREQUENT_ITEMS_ERROR = 3.5

# Merge large sketches in two stages so that no single task receives a sketch from every scan task.
_MERGE_BUCKETS = 1_024


def approx_distinct_counts(
    facts: DataFrame, narratives: DataFrame, precision: int = 15
) -> DataFrame:
    """Count complaints exactly and estimate distinct companies and texts per category and year, with 'ALL' totals.

    Totals are computed by merging the per-group HyperLogLog sketches. The relative standard error
    is about 1.04 / 2 ** (precision / 2).
    """
    companies = facts.select("category", "year", lit(1).alias("complaints"), "company")
    texts = drop_empty_text(narratives).select(
        "category", year_of(col("date_received")).alias("year"), "text_key"
    )

    def build_hll_sketch(column: str) -> Column:
        # Hash first so that empty strings are counted; the sketch would otherwise skip them.
        return hll_sketch_agg(
            when(col(column).isNotNull(), xxhash64(column)), precision
        )

    sketches = (
        companies.unionByName(texts, allowMissingColumns=True)
        .filter(in_years())
        .groupBy(
            "category", col("year").cast("string").alias("period"), _merge_bucket()
        )
        .agg(
            total("complaints").alias("complaints"),
            build_hll_sketch("company").alias("companies"),
            build_hll_sketch("text_key").alias("texts"),
        )
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("companies", "texts")
    ]
    merged = sketches.cube("category", "period").agg(
        F.sum("complaints").alias("complaints"), *estimates
    )
    return merged.fillna(ALL, ["category", "period"])


def approx_length_quartiles(facts: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Compute the exact min and max and approximate quartiles of narrative length per category and year."""
    quartiles = percentile_approx(
        "narrative_length", [0.25, 0.5, 0.75], math.ceil(1 / rank_error)
    )
    return (
        facts.filter(col("has_narrative") & in_years())
        .groupBy("category", "year")
        .agg(
            count("*").alias("narratives"),
            F.min("narrative_length").alias("min_length"),
            *[
                quartiles[index].alias(name)
                for index, name in enumerate(["p25", "p50", "p75"])
            ],
            F.max("narrative_length").alias("max_length"),
        )
    )


def approx_frequent_templates(
    narratives: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find duplicate texts that account for at least `min_share` of a category's non-empty narratives.

    The error in `copies` is at most `min_share` / 5 of those narratives. There are no false negatives,
    and no text with a share below 3/5 of `min_share` is returned. The sketches store hashes; a second
    scan retrieves the text of the heavy hitters.
    """
    if "text_key" not in narratives.columns:
        narratives = narratives.withColumn("text_key", text_key(col("narrative_clean")))
    max_error = min_share / 5
    share_threshold = min_share - max_error
    top_k = math.ceil(1 / (share_threshold - max_error))
    capacity = math.ceil(_FREQUENT_ITEMS_ERROR / max_error)
    partial_sketch = call_function(
        "approx_top_k_accumulate", F.hex("text_key"), lit(capacity)
    )
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), lit(capacity))
    frequent_items = call_function("approx_top_k_estimate", col("sketch"), lit(top_k))
    heavy_hitters = (
        drop_empty_text(narratives)
        .groupBy("category", _merge_bucket())
        .agg(partial_sketch.alias("sketch"), count("*").alias("narratives"))
        .groupBy("category")
        .agg(merged_sketch.alias("sketch"), F.sum("narratives").alias("narratives"))
        .select(
            "category", inline(frequent_items).alias("text_key", "copies"), "narratives"
        )
        .filter(
            (col("copies") >= 2)
            & (col("copies") >= share_threshold * col("narratives"))
        )
        .withColumn("text_key", unhex("text_key"))
    )
    return with_texts(heavy_hitters, narratives).select(
        "category", "narrative_clean", "copies", "narratives"
    )


def _merge_bucket() -> Column:
    return (spark_partition_id() % _MERGE_BUCKETS).alias("lane")
