"""Build the fact and narrative tables from raw string records. All transformations are row-wise, with no shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode

from plaintscope.domain import PRODUCT_RULES, ProductRule
from plaintscope.functions import codes, text
from plaintscope.functions.parsing import (
    parse_id,
    parse_timestamp,
    year_month_of,
    year_of,
)

_UNTYPED_COLUMNS = (
    "product",
    "sub_product",
    "issue",
    "sub_issue",
    "company",
    "public_response",
    "response",
    "timely",
    "state",
    "zip_code",
    "tags",
    "submitted_via",
)
CATEGORICAL_COLUMNS = ("category", *_UNTYPED_COLUMNS)
NULLABLE_FACT_COLUMNS = (
    "complaint_id",
    "date_received",
    "date_sent",
    *CATEGORICAL_COLUMNS,
    "year",
    "year_month",
)


def select_categories(
    records: DataFrame, rules: Sequence[ProductRule] = PRODUCT_RULES
) -> DataFrame:
    """Filter records to in-scope products and add a `category` column."""
    product = col("product")
    sub_product = col("sub_product")
    in_scope_records = records.filter(codes.in_scope(product, sub_product, rules))
    return in_scope_records.withColumn(
        "category", codes.product_category(product, rules)
    )


def typed_facts(records: DataFrame, filtered_by_date: bool = False) -> DataFrame:
    """Convert each record to a typed fact without its narrative. Invalid values become null; no rows are dropped.

    Set `filtered_by_date` if the facts will be filtered by period before being materialised.
    The date is then parsed once per row instead of being reparsed in every filter.
    """
    date_received = col("date_received")
    parsed_date = parse_timestamp(date_received)
    typed_records = records.withColumns(
        {
            "complaint_id": parse_id(col("complaint_id")),
            "date_received": (
                _evaluate_once(parsed_date) if filtered_by_date else parsed_date
            ),
            "date_sent": parse_timestamp(col("date_sent")),
        }
    )
    return typed_records.select(
        "record_no",
        "complaint_id",
        "date_received",
        "date_sent",
        *_UNTYPED_COLUMNS,
        "category",
        year_of(date_received).alias("year"),
        year_month_of(date_received).alias("year_month"),
        text.has_narrative(col("narrative")).alias("has_narrative"),
        text.narrative_length(col("narrative")).alias("narrative_length"),
    )


def clean_narratives(
    records: DataFrame, row_id_col: str = "record_no", carry: Sequence[str] = ()
) -> DataFrame:
    """Return the original text, cleaned text and cleaned-text key for each record with a narrative.

    Narratives that are empty after cleaning are retained, with '' as their cleaned text.
    Columns listed in `carry` are passed through.
    """
    narrative = col("narrative")
    cleaned = records.filter(text.has_narrative(narrative)).select(
        row_id_col,
        *carry,
        parse_id(col("complaint_id")).alias("complaint_id"),
        "category",
        parse_timestamp(col("date_received")).alias("date_received"),
        narrative,
        _evaluate_once(text.normalize_text(narrative)).alias("narrative_clean"),
    )
    return cleaned.withColumn("text_key", text.text_key(col("narrative_clean")))


def drop_empty_text(narratives: DataFrame) -> DataFrame:
    """Drop narratives that are empty after cleaning."""
    return narratives.filter(~text.is_empty_key(col("text_key")))


def in_years(first_year: int | None = None, last_year: int | None = None) -> Column:
    """Return a predicate that `year` is non-null and within the inclusive bounds. None means unbounded."""
    year = col("year")
    condition = year.isNotNull()
    if first_year is not None:
        condition &= year >= first_year
    if last_year is not None:
        condition &= year <= last_year
    return condition


def _evaluate_once(expr: Column) -> Column:
    # Predicate pushdown inlines a projected expression into every filter that references it, but cannot
    # push those filters past a generator. A single-row explode ensures an expensive expression runs once.
    return explode(array(expr))
