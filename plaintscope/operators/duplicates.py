"""Duplicate detection and deduplication for mass-filed texts and repeated ids.

Each consumer defines "duplicate" differently, so their counts differ:

=====================  ==========================  =================  ===================
Used for               Copies are counted over     Empty texts        Flagged out of n
=====================  ==========================  =================  ===================
model training         all categories and years    excluded           all but the first
trends and statistics  one category, all years     count as one text  all n
conservative trend     one category and one year   count as one text  all n
dashboard              all categories and years    separate status    all n
=====================  ==========================  =================  ===================

"First" always means the lowest `record_no`. Full texts are shuffled only when they are part of
the result; otherwise their `text_key` is shuffled instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, min_by, struct, try_divide, when

from plaintscope.domain import (
    CREDIT_REPORTING,
    EMPTY_AFTER_CLEANING,
    FIRST_NARRATIVE_YEAR,
    LAST_COMPLETE_YEAR,
    TEMPLATED,
    UNIQUE,
)
from plaintscope.functions.measures import percent, sum_if
from plaintscope.functions.parsing import year_of
from plaintscope.functions.text import is_empty_key, preview
from plaintscope.operators import skew
from plaintscope.operators.prepare import drop_empty_text, in_years
from plaintscope.operators.ranking import top
from plaintscope.operators.shaping import with_global_aggregates, with_total_row
from plaintscope.sources.scratch import Scratch, materialize

CORPUS_COLUMNS = ("record_no", "complaint_id", "category", "narrative_clean")


def first_per_key(
    df: DataFrame, key: str, order_by: Column | str = "record_no"
) -> DataFrame:
    """Return the first row for each non-null key, with the key's row count in `copies`.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    value_columns = [column for column in df.columns if column != key]
    return (
        df.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(
            min_by(struct(*value_columns), order_by).alias("first"),
            count("*").alias("copies"),
        )
        .select(key, "first.*", "copies")
    )


def text_multiplicity(narratives: DataFrame) -> DataFrame:
    """Count the occurrences of each non-empty narrative's text, overall and within its category."""
    text_keys = drop_empty_text(narratives).select(
        "record_no", "complaint_id", "category", "text_key"
    )
    groupings = {"copies": ["text_key"], "copies_in_category": ["text_key", "category"]}
    return skew.with_group_sizes(text_keys, groupings).drop("text_key")


def dedup_with_weight(
    narratives: DataFrame, columns: Sequence[str] = CORPUS_COLUMNS
) -> DataFrame:
    """Deduplicate non-empty texts, keeping the first record's `columns` and the occurrence count in `mult`."""
    required_columns = dict.fromkeys(["text_key", "record_no", *columns])
    first_records = first_per_key(
        drop_empty_text(narratives).select(*required_columns), "text_key"
    )
    return first_records.select(*columns, col("copies").alias("mult"))


def dedup_report(narratives: DataFrame) -> DataFrame:
    """Count non-empty narratives that duplicate an earlier one from any category, per category and in total."""
    counts = (
        _count_filings(drop_empty_text(narratives), "category")
        .withColumn("repeats", _duplicate_count())
        .groupBy("category")
        .agg(F.sum("n").alias("narratives"), F.sum("repeats").alias("removed"))
    )
    return with_global_aggregates(
        with_total_row(counts), all_removed=F.max("removed")
    ).select(
        "category",
        "narratives",
        "removed",
        (col("narratives") - col("removed")).alias("kept"),
        percent("removed", "narratives").alias("removed_pct"),
        percent("removed", "all_removed").alias("share_of_repeats_pct"),
    )


def top_templates(
    narratives: DataFrame,
    category: str = CREDIT_REPORTING,
    n: int = 4,
    width: int = 300,
) -> DataFrame:
    """Return the `n` most frequent texts in a category, each as a preview of its first `width` characters.

    Counts are by text hash. Full texts are joined only for hashes with at least the `n`-th count, to break ties.
    """
    texts = drop_empty_text(narratives.filter(col("category") == category))
    with Scratch(narratives.sparkSession, "text-counts") as scratch:
        counts = scratch.materialize(
            texts.groupBy("text_key").agg(count("*").alias("copies"))
        )
        min_copies = min(
            (row.copies for row in counts.orderBy(desc("copies")).take(n)), default=0
        )
        candidates = with_texts(counts.filter(col("copies") >= min_copies), texts)
    ranked = top(candidates, n, "copies", "narrative_clean")
    return ranked.select(
        "position", "copies", preview(col("narrative_clean"), width).alias("preview")
    )


def with_texts(df: DataFrame, narratives: DataFrame) -> DataFrame:
    """Replace `text_key` with `narrative_clean` in a small DataFrame of distinct rows.

    `df` is materialized first, so the planner knows its size and can avoid shuffling unmatched texts.
    """
    texts = narratives.select("text_key", "narrative_clean")
    return (
        materialize(df, "chosen-texts")
        .join(texts, "text_key")
        .drop("text_key")
        .distinct()
    )


def template_flags(
    narratives: DataFrame, category: str = CREDIT_REPORTING
) -> DataFrame:
    """Flag narratives that are duplicated within a category, across all years and within their own year.

    The within-year flag is null if the year is unknown.
    """
    text_keys = _select_keys_with_year(
        narratives.filter(col("category") == category)
    ).drop("category")
    groupings = {
        "templated_global": ["text_key"],
        "templated_within": ["text_key", "year"],
    }
    flagged = skew.flag_duplicates(text_keys, groupings).drop("text_key")
    return flagged.withColumn(
        "templated_within", when(col("year").isNotNull(), col("templated_within"))
    )


def templated_trend(
    narratives: DataFrame,
    category: str = CREDIT_REPORTING,
    first_year: int | None = FIRST_NARRATIVE_YEAR,
    last_year: int | None = LAST_COMPLETE_YEAR,
) -> DataFrame:
    """Return yearly counts and percentages of `template_flags`. Duplicates outside the year range still count."""
    counts = _count_filings(
        _select_keys_with_year(narratives.filter(col("category") == category)), "year"
    )
    n = col("n")
    yearly = (
        counts.withColumn("copies", F.sum(n).over(Window.partitionBy("text_key")))
        .filter(in_years(first_year, last_year))
        .groupBy("year")
        .agg(
            F.sum(n).alias("narratives"),
            sum_if(col("copies") >= 2, n).alias("templated_global"),
            sum_if(n >= 2, n).alias("templated_within"),
        )
    )
    return yearly.withColumns(
        {
            "distinct_narratives": col("narratives") - col("templated_within"),
            "global_pct": percent("templated_global", "narratives"),
            "within_pct": percent("templated_within", "narratives"),
        }
    )


def narrative_status(narratives: DataFrame) -> DataFrame:
    """Label each narrative as empty after cleaning, templated or unique, counting duplicates across all data."""
    flagged = skew.flag_duplicates(
        _select_keys_with_year(narratives), {"repeated": ["text_key"]}
    )
    status = when(is_empty_key(col("text_key")), EMPTY_AFTER_CLEANING).when(
        col("repeated"), TEMPLATED
    )
    return flagged.select(
        "record_no",
        "complaint_id",
        "category",
        "year",
        status.otherwise(UNIQUE).alias("status"),
    )


def templated_share_by_year(narratives: DataFrame) -> DataFrame:
    """Return the share of non-empty narratives duplicated anywhere in the input, per category and year."""
    return templated_share(
        _select_keys_with_year(narratives), "category", "year"
    ).filter(in_years())


def templated_share(narratives: DataFrame, *keys: str) -> DataFrame:
    """Count non-empty narratives by `keys`, with the number and share duplicated anywhere in the input."""
    return (
        _count_filings(drop_empty_text(narratives), *keys)
        .withColumn("copies", F.sum("n").over(Window.partitionBy("text_key")))
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("narratives"),
            sum_if(col("copies") >= 2, col("n")).alias("templated"),
        )
        .withColumn("templated_share", try_divide("templated", "narratives"))
    )


def compare_definitions(
    narratives: DataFrame, category: str = CREDIT_REPORTING
) -> DataFrame:
    """Count a category's narratives flagged by each duplicate definition, per year."""
    text_window = Window.partitionBy("text_key")
    n = col("n")
    in_category = col("category") == category
    is_empty = is_empty_key(col("text_key"))
    counts = _count_filings(
        _select_keys_with_year(narratives), "category", "year"
    ).withColumns(
        {
            "repeats": _duplicate_count(),
            "copies": F.sum(n).over(text_window),
            "copies_in_category": F.sum(when(in_category, n)).over(text_window),
        }
    )
    return (
        counts.filter(in_category)
        .groupBy("year")
        .agg(
            F.sum(n).alias("narratives"),
            sum_if(is_empty, n).alias("emptied"),
            sum_if(~is_empty, col("repeats")).alias("repeats"),
            sum_if(col("copies_in_category") >= 2, n).alias("templated_global"),
            sum_if(in_years() & (n >= 2), n).alias("templated_within"),
            sum_if(~is_empty & (col("copies") >= 2), n).alias("templated_any_category"),
        )
    )


def _select_keys_with_year(narratives: DataFrame) -> DataFrame:
    year = year_of(col("date_received")).alias("year")
    return narratives.select("record_no", "complaint_id", "category", year, "text_key")


def _count_filings(narratives: DataFrame, *keys: str) -> DataFrame:
    """Count filings by text and `keys`. Pre-aggregating keeps window partitions small, even for frequent texts."""
    return narratives.groupBy("text_key", *keys).agg(
        count("*").alias("n"), F.min("record_no").alias("first_no")
    )


def _duplicate_count() -> Column:
    """Return the number of filings in a `_count_filings` row, excluding the text's first occurrence overall."""
    contains_first = col("first_no") == F.min("first_no").over(
        Window.partitionBy("text_key")
    )
    return col("n") - contains_first.cast("bigint")
