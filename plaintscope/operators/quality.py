"""Data quality checks: column profiling, type conversion audits and count reconciliation."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    first,
    greatest,
    lit,
    percentile,
    replace,
    row_number,
    sqrt,
    struct,
    substring,
    try_divide,
    when,
)

from plaintscope.domain import (
    CATEGORIES,
    CREDIT_CARD,
    EXPORT_COLUMNS,
    PRODUCT_RULES,
    TOTAL,
    ProductRule,
)
from plaintscope.functions import codes
from plaintscope.functions.measures import percent, total, sum_if, reconciliation_status
from plaintscope.functions.parsing import (
    is_digits,
    parse_id,
    parse_timestamp,
    parse_year_prefix,
    year_of,
)
from plaintscope.functions.text import MONEY_TOKEN, has_narrative, is_empty_key
from plaintscope.operators.prepare import NULLABLE_FACT_COLUMNS
from plaintscope.operators.shaping import (
    explode_rows,
    create_literal_df,
    alias_columns,
    pivot_categories,
    with_total_row,
)

MISSING_VALUE = "<<MISSING>>"
DATE_COLUMNS = ("date_received", "date_sent")


def profile_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute value counts for the given string columns in one scan, grouping nulls under '<<MISSING>>'."""
    value_counts = (
        df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", coalesce("value", lit(MISSING_VALUE)).alias("value"))
        .agg(F.count("*").alias("n"))
    )
    totals = value_counts.groupBy("column_name").agg(
        F.sum("n").alias("total"), F.count("*").alias("distinct_values")
    )
    # The totals are safe to broadcast: there is only one row per profiled column.
    return value_counts.join(broadcast(totals), "column_name").select(
        "column_name",
        "value",
        "n",
        "total",
        percent("n", "total").alias("pct"),
        "distinct_values",
    )


def infer_column_types(
    records: DataFrame, columns: Sequence[str] = EXPORT_COLUMNS, min_share: float = 0.95
) -> DataFrame:
    """Infer each string column's type, requiring at least `min_share` of its non-null values to parse as that type."""
    value = col("value")
    # Numbers and dates start with a digit, sign, decimal point or space, all of which sort before ':'.
    candidate = when(value < ":", value).alias("candidate")
    counts = (
        records.unpivot([], list(columns), "column_name", "value")
        .unionByName(
            create_literal_df(
                records.sparkSession, [{"column_name": name} for name in columns]
            ),
            True,
        )
        .select("column_name", value.isNotNull().alias("is_filled"), candidate)
        .groupBy("column_name")
        .agg(
            count_if("is_filled").alias("filled"),
            F.count(parse_id(col("candidate"))).alias("whole_numbers"),
            F.count(parse_timestamp(col("candidate"))).alias("dates"),
        )
    )
    max_parsed_count = greatest("whole_numbers", "dates")
    inferred_type = (
        when(
            (max_parsed_count == 0) | (max_parsed_count < min_share * col("filled")),
            "text",
        )
        .when(col("whole_numbers") == max_parsed_count, "integer")
        .otherwise("timestamp")
    )
    return counts.withColumn("likely_type", inferred_type)


def profile_missing_values(
    facts: DataFrame, columns: Sequence[str] = NULLABLE_FACT_COLUMNS
) -> DataFrame:
    """Return the null count and percentage for each column, sorted by descending null count."""
    counts = facts.agg(
        F.count("*").alias("all_rows"),
        *[F.count(column).alias(column) for column in columns],
    )
    null_counts = explode_rows(
        {"column_name": name, "missing": col("all_rows") - col(name)}
        for name in columns
    )
    return (
        counts.select(null_counts, "all_rows")
        .select(
            "column_name",
            "missing",
            percent("missing", "all_rows").alias("missing_pct"),
        )
        .orderBy(desc("missing"), "column_name")
    )


def count_records(records: DataFrame) -> DataFrame:
    """Count all records and records with a narrative per category."""
    narrative_count = count_if(has_narrative(col("narrative")))
    return records.groupBy("category").agg(
        F.count("*").alias("records"), narrative_count.alias("with_narrative")
    )


def compute_narrative_coverage(
    records: DataFrame, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Compute the count and percentage of records with a narrative, per category and in total."""
    coverage = coalesce(percent("with_narrative", "records"), lit(0.0))
    return with_total_row(count_records(records), categories).withColumn(
        "narrative_pct", coverage
    )


def count_sub_product_exclusions(
    records: DataFrame,
    rules: Sequence[ProductRule] = PRODUCT_RULES,
    category: str = CREDIT_CARD,
) -> DataFrame:
    """Return one row counting the records for a category's products: total, retained and excluded by sub-product."""
    rules = [rule for rule in rules if rule.category == category]
    is_excluded = codes.is_excluded(col("product"), col("sub_product"), rules)
    return records.filter(col("product").isin(*[rule.product for rule in rules])).agg(
        F.count("*").alias("card_rows"),
        count_if(~is_excluded).alias("kept"),
        count_if(is_excluded).alias("dropped"),
    )


def pivot_by_raw_year(
    records: DataFrame, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Count records per category by the first four characters of `date_received`, without parsing or validation."""
    raw_years = records.filter(col("date_received").isNotNull()).select(
        substring("date_received", 1, 4).alias("year_text"),
        "category",
        lit(1).alias("n"),
    )
    return pivot_categories(raw_years, "year_text", "n", categories).fillna(0)


def audit_dates(records: DataFrame, columns: Sequence[str] = DATE_COLUMNS) -> DataFrame:
    """Count blank, unparseable and valid values in each date column, per category and in total."""
    counts = records.groupBy("category").agg(
        F.count("*").alias("facts"),
        *[F.count(column).alias(f"{column}_filled") for column in columns],
        *[
            F.count(parse_timestamp(col(column))).alias(f"{column}_usable")
            for column in columns
        ],
    )

    def build_audit_row(column: str) -> dict:
        row_count = col("facts")
        non_null_count = col(f"{column}_filled")
        valid_count = col(f"{column}_usable")
        return {
            "date_column": column,
            "category": col("category"),
            "facts": row_count,
            "blank": row_count - non_null_count,
            "unparseable": non_null_count - valid_count,
            "null_after_parse": row_count - valid_count,
            "usable": valid_count,
        }

    return with_total_row(counts).select(
        explode_rows(build_audit_row(column) for column in columns)
    )


def get_invalid_date_examples(
    records: DataFrame, date_col: str = "date_received", n: int = 10
) -> DataFrame:
    """Return the first `n` distinct unparseable values in a date column."""
    raw_date = col(date_col)
    return (
        records.filter(raw_date.isNotNull() & parse_timestamp(raw_date).isNull())
        .groupBy(raw_date.alias("date_text"))
        .agg(
            F.min("record_no").alias("first_record_no"),
            F.count("*").alias("occurrences"),
        )
        .orderBy("first_record_no")
        .limit(n)
    )


def reconcile_year_counts(records: DataFrame) -> DataFrame:
    """Compare counts by parsed year with counts by the raw date's year prefix, per category.

    They differ when a date is invalid or its UTC offset shifts it across a year boundary. A spike
    that appears in both is not a parsing artefact.
    """
    raw_date = col("date_received")
    year_counts = records.groupBy(
        "category",
        year_of(parse_timestamp(raw_date)).alias("parsed"),
        parse_year_prefix(raw_date).alias("written"),
    ).agg(F.count("*").alias("n"))
    count, zero = col("n"), lit(0).cast("bigint")
    unpivoted_years = explode_rows(
        [
            {"year": col("parsed"), "parsed_count": count, "text_count": zero},
            {"year": col("written"), "parsed_count": zero, "text_count": count},
        ]
    )
    difference = col("parsed_count") - col("text_count")
    return (
        year_counts.select("category", unpivoted_years)
        .filter(col("year").isNotNull())
        .groupBy("category", "year")
        .agg(
            F.sum("parsed_count").alias("parsed_count"),
            F.sum("text_count").alias("text_count"),
        )
        .withColumns({"difference": difference, "matches": difference == 0})
    )


def audit_keys(records: DataFrame) -> DataFrame:
    """Check whether `complaint_id` is a unique key, returning one row each for the fact and narrative tables."""
    raw_id = col("complaint_id")
    ids = records.select(
        parse_id(raw_id).alias("id"),
        raw_id.isNull().alias("is_blank"),
        is_digits(raw_id).alias("is_digits"),
        lit(True).alias("facts"),
        has_narrative(col("narrative")).alias("narratives"),
    )
    tables = ("facts", "narratives")

    def count_rows_per_id(table: str):
        in_table = col(table)
        conditions = {
            "rows": in_table,
            "blank": in_table & col("is_blank"),
            "other": in_table & ~col("is_digits"),
        }
        return struct(
            *[count_if(condition).alias(name) for name, condition in conditions.items()]
        ).alias(table)

    def build_audit_row(table: str) -> dict:
        counts = col(table)
        has_id = col("id").isNotNull()
        return {
            "table_name": table,
            "row_count": total(counts["rows"]),
            "blank_ids": total(counts["blank"]),
            "all_digits": total(counts["other"]) == 0,
            "null_ids": sum_if(~has_id, counts["rows"]),
            "distinct_ids": count_if(has_id & (counts["rows"] > 0)),
        }

    duplicate_count = col("row_count") - col("null_ids") - col("distinct_ids")
    return (
        ids.groupBy("id")
        .agg(*map(count_rows_per_id, tables))
        .select(explode_rows(map(build_audit_row, tables)))
        .withColumns(
            {
                "surplus_copies": duplicate_count,
                "is_unique": (duplicate_count == 0) & (col("null_ids") <= 1),
            }
        )
    )


def count_id_violations(facts: DataFrame) -> DataFrame:
    """Return one row counting null IDs, duplicate fact IDs and duplicate narrative IDs."""
    id_counts = facts.groupBy("complaint_id").agg(
        F.count("*").alias("facts"), count_if("has_narrative").alias("texts")
    )
    has_id = col("complaint_id").isNotNull()
    return id_counts.agg(
        sum_if(~has_id, col("facts")).alias("null_ids"),
        sum_if(has_id, col("facts") - 1).alias("repeated_ids"),
        sum_if(has_id & (col("texts") > 1), col("texts") - 1).alias(
            "repeated_narrative_ids"
        ),
    )


def summarize_narrative_lengths(facts: DataFrame) -> DataFrame:
    """Compute the mean, standard deviation and exact quartiles of narrative length, per category and in total.

    All statistics come from a histogram whose size is bounded by the maximum length, not the row count.
    """
    length = col("narrative_length")
    frequency = col("n")
    zero_total_row = create_literal_df(
        facts.sparkSession, [{"category": TOTAL, "n": 0}]
    )
    histogram = (
        facts.filter("has_narrative")
        .groupBy("category", length)
        .agg(F.count("*").alias("n"))
        .withColumn("category", explode(array("category", lit(TOTAL))))
        .unionByName(zero_total_row, allowMissingColumns=True)
    )
    # Use zero-scale decimals to avoid precision loss when subtracting the two large sums in the variance.
    weighted_length = length.cast("decimal(10,0)") * frequency.cast("decimal(14,0)")
    moments = histogram.groupBy("category").agg(
        F.sum(frequency).alias("narratives"),
        F.sum(weighted_length).alias("sum"),
        F.sum(weighted_length * length).alias("squares"),
        F.min(length).alias("min_length"),
        percentile(length, [0.25, 0.5, 0.75], frequency).alias("quartiles"),
        F.max(length).alias("max_length"),
    )
    count = col("narratives")
    variance_numerator = (count * col("squares") - col("sum") * col("sum")).cast(
        "double"
    )
    return moments.select(
        "category",
        "narratives",
        try_divide(col("sum").cast("double"), count).alias("mean_length"),
        sqrt(try_divide(variance_numerator, count * (count - 1.0))).alias("std_length"),
        "min_length",
        *[
            col("quartiles")[index].alias(name)
            for index, name in enumerate(["p25", "p50", "p75"])
        ],
        "max_length",
    )


def count_narratives(narratives: DataFrame) -> DataFrame:
    """Count all narratives and those that are empty after cleaning, per category."""
    empty_count = count_if(is_empty_key(col("text_key")))
    return narratives.groupBy("category").agg(
        F.count("*").alias("narratives"), empty_count.alias("emptied")
    )


def audit_empty_text(narratives: DataFrame) -> DataFrame:
    """Compute the count and percentage of narratives that are empty after cleaning, per category and in total."""
    return with_total_row(count_narratives(narratives)).withColumn(
        "emptied_pct", percent("emptied", "narratives")
    )


def get_cleaning_examples(narratives: DataFrame, n: int = 3) -> DataFrame:
    """Return original and cleaned previews of the first `n` narratives of each kind.

    The kinds are: contains both redaction masks, is empty after cleaning, and contains a monetary amount.
    If no narrative contains an amount, that kind falls back to the first `n` narratives overall.
    """
    original = col("narrative")
    cleaned = col("narrative_clean")

    def build_example(
        kind: str, condition, max_length: int, keep_newlines: bool = False
    ) -> dict:
        preview = substring(original, 1, max_length)
        return {
            "kind": kind,
            "matches": condition,
            "original_preview": (
                preview if keep_newlines else replace(preview, lit("\n"), lit(" "))
            ),
            "clean_preview": substring(cleaned, 1, max_length),
        }

    examples = explode_rows(
        [
            build_example(
                "both_masks", original.contains("{$") & original.contains("XXXX"), 300
            ),
            build_example("emptied", cleaned == "", 200, keep_newlines=True),
            build_example("money", cleaned.contains(MONEY_TOKEN), 280),
        ]
    )
    rank_window = Window.partitionBy("kind").orderBy(desc("matches"), "record_no")
    return (
        narratives.select("record_no", "category", examples)
        .filter(col("matches") | (col("kind") == "money"))
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= n)
        .withColumn("any_matches", first("matches").over(rank_window))
        .filter(col("matches") == col("any_matches"))
        .select("kind", "record_no", "category", "original_preview", "clean_preview")
    )


def reconcile_counts(
    expected: DataFrame,
    actuals: Sequence[DataFrame],
    categories: Sequence[str] = CATEGORIES,
) -> DataFrame:
    """Compare expected and actual counts per category and in total, setting `status` to 'OK' or 'DIFF'.

    Each input has a `category` and count columns. Each count in `expected` is compared with the
    actual column of the same name and returned as `expected_<name>`. Other actual columns pass through.
    """
    measures = [column for column in expected.columns if column != "category"]
    counts = expected.select(
        "category", *alias_columns({f"expected_{name}": col(name) for name in measures})
    )
    for actual in actuals:
        counts = counts.unionByName(actual, allowMissingColumns=True)
    counts_match = reduce(
        and_, [col(name) == col(f"expected_{name}") for name in measures]
    )
    return with_total_row(counts, categories).withColumn(
        "status", reconciliation_status(counts_match)
    )
