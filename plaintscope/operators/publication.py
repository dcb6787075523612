"""Narrative publication lag, used to identify months whose templated share is not yet reliable."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    lit,
    max_by,
    min_by,
    percentile,
    struct,
    when,
)

from plaintscope.domain import PRODUCT_RULES, ProductRule
from plaintscope.functions import codes
from plaintscope.functions.measures import sum_if
from plaintscope.functions.parsing import parse_timestamp, year_month_of
from plaintscope.functions.text import has_narrative
from plaintscope.operators.updates import with_usable_id


def compute_publication_lag(
    complaints: DataFrame,
    updates: DataFrame,
    rules: Sequence[ProductRule] = PRODUCT_RULES,
) -> DataFrame:
    """Per category and month, compute the lag and count narratives exported, published later and currently present.

    Each valid ID is counted once, under the category and received date of its current record, and is
    excluded if either is null. The lag is the number of calendar days from that date to the first update
    with a narrative, even if later withdrawn, and can be negative. The median is exact and is computed
    from a histogram of lag days.
    """
    lag, frequency = col("lag_days"), col("n")
    days_to_publish = when(
        ~col("at_export"), datediff(col("first_published").cast("date"), "received")
    )
    histogram = (
        _aggregate_versions(complaints, updates, rules)
        .dropna(subset=["category", "received"])
        .withColumns(
            {"year_month": year_month_of(col("received")), "lag_days": days_to_publish}
        )
        .groupBy("category", "year_month", "at_export", "narrated", lag)
        .agg(count("*").alias("n"))
    )
    return histogram.groupBy("category", "year_month").agg(
        F.sum(frequency).alias("complaints"),
        sum_if(col("at_export"), frequency).alias("at_export"),
        sum_if(lag.isNotNull(), frequency).alias("published_later"),
        sum_if(col("narrated"), frequency).alias("with_narrative"),
        percentile(lag, 0.5, frequency).alias("median_lag_days"),
        F.max(lag).alias("max_lag_days"),
    )


def _aggregate_versions(
    complaints: DataFrame, updates: DataFrame, rules: Sequence[ProductRule]
) -> DataFrame:
    """Aggregate all versions to one row per complaint ID, in a single shuffle that excludes narrative text."""
    record = struct(
        codes.studied_category(col("product"), col("sub_product"), rules).alias(
            "category"
        ),
        parse_timestamp(col("date_received")).cast("date").alias("received"),
        has_narrative(col("narrative")).alias("narrated"),
    )
    versions = with_usable_id(
        complaints.unionByName(updates, allowMissingColumns=True)
    ).withColumn("record", record)
    export_record = min_by("record", "record_no")
    return (
        versions.groupBy("complaint_id")
        .agg(
            coalesce(max_by("record", "update_no"), export_record).alias("current"),
            coalesce(export_record["narrated"], lit(False)).alias("at_export"),
            F.min(when(col("record.narrated"), col("published_at"))).alias(
                "first_published"
            ),
        )
        .select("current.*", "at_export", "first_published")
    )
