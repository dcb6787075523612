"""Data marts that join narratives to facts on complaint id.

The join key is not assumed to be unique. A null id matches nothing, and a duplicate id matches
every fact with that id. Where only counts are needed, both sides are pre-aggregated and their
counts multiplied, which avoids join fan-out on duplicate ids.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from plaintscope.domain import (
    CREDIT_REPORTING,
    EMPTY_AFTER_CLEANING,
    NARRATIVE_UNMATCHED,
    NO_NARRATIVE,
    RESPONSE_CODES,
    TEMPLATED,
    UNIQUE,
    ResponseCode,
)
from plaintscope.functions import codes
from plaintscope.functions.measures import sum_if, reconciliation_status
from plaintscope.operators import skew
from plaintscope.operators.duplicates import first_per_key, template_flags
from plaintscope.operators.shaping import (
    FACT_COUNT,
    explode_rows,
    preaggregate_counts,
    union_all,
)


def dashboard_facts(facts: DataFrame) -> DataFrame:
    """Select the fact columns that the dashboard filters and groups by."""
    return facts.select(
        "complaint_id",
        "category",
        "year",
        "year_month",
        "company",
        "response",
        "timely",
        "has_narrative",
    )


def templated_cube(status: DataFrame, facts: DataFrame) -> DataFrame:
    """Count non-empty narratives by year, category, company and whether they are templated.

    `status` is the output of `narrative_status`. A narrative is counted once per matching fact,
    or once under a null company if it has no match.
    """
    narrative_counts = (
        status.filter(col("status") != EMPTY_AFTER_CLEANING)
        .groupBy(
            "complaint_id",
            "year",
            "category",
            (col("status") == TEMPLATED).alias("is_templated"),
        )
        .agg(count("*").alias("narratives"))
    )
    return (
        narrative_counts.join(
            preaggregate_counts(facts, "complaint_id", "company"),
            "complaint_id",
            "left",
        )
        .groupBy("year", "category", "company", "is_templated")
        .agg(F.sum(col("narratives") * coalesce(FACT_COUNT, lit(1))).alias("n"))
    )


def with_templated_status(facts: DataFrame, status: DataFrame) -> DataFrame:
    """Add `templated_status` to every fact: the status of the first narrative with the fact's id.

    For unmatched facts, the status distinguishes complaints with no narrative from those whose
    narrative could not be matched, so that neither is mistaken for unique.
    """
    first_status = first_per_key(
        status.select("complaint_id", "record_no", "status"), "complaint_id"
    )
    fallback_status = when(col("has_narrative"), NARRATIVE_UNMATCHED).otherwise(
        NO_NARRATIVE
    )
    joined = skew.salted_join(
        facts, first_status.select("complaint_id", "status"), "complaint_id", "left"
    )
    return joined.select(
        *facts.columns, coalesce("status", fallback_status).alias("templated_status")
    )


def join_templated_outcomes(
    narratives: DataFrame,
    facts: DataFrame,
    response_codes: Sequence[ResponseCode] = RESPONSE_CODES,
    category: str = CREDIT_REPORTING,
) -> DataFrame:
    """Label a category's narratives as templated or unique and join them to facts on complaint id.

    Returns one row per match, for inspection. For counts, use `count_templated_outcomes`.
    """
    labelled = template_flags(narratives, category).select(
        col("record_no").alias("narrative_record_no"), "complaint_id", _template_label()
    )
    category_facts = facts.filter(col("category") == category).select(
        "record_no", "complaint_id", "company", "response"
    )
    return skew.salted_join(category_facts, labelled, "complaint_id").select(
        "narrative_record_no",
        col("record_no").alias("fact_record_no"),
        "complaint_id",
        "template_label",
        "company",
        "response",
        *_outcome_columns(response_codes),
    )


def count_templated_outcomes(
    narratives: DataFrame,
    facts: DataFrame,
    response_codes: Sequence[ResponseCode] = RESPONSE_CODES,
    category: str = CREDIT_REPORTING,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count `join_templated_outcomes` rows with a known outcome, grouped by label, outcome and fact columns `by`."""
    narrative_counts = (
        template_flags(narratives, category)
        .groupBy("complaint_id", _template_label())
        .agg(count("*").alias("narratives"))
    )
    has_known_outcome = col("response").isin(
        *[code.response for code in response_codes]
    )
    resolved_facts = facts.filter(
        (col("category") == category) & has_known_outcome
    ).select("complaint_id", *by, *_outcome_columns(response_codes))
    return (
        narrative_counts.join(
            preaggregate_counts(resolved_facts, *resolved_facts.columns), "complaint_id"
        )
        .groupBy(*by, "template_label", "outcome3", "outcome4")
        .agg(F.sum(col("narratives") * col(FACT_COUNT)).alias(FACT_COUNT))
    )


def reconcile_dashboard_tables(
    facts: DataFrame,
    status: DataFrame,
    projected_facts: DataFrame,
    cube: DataFrame,
    flags: DataFrame,
) -> DataFrame:
    """Run five checks reconciling the dashboard tables with the fact and non-empty narrative counts."""
    n = col("n")
    is_templated = col("is_templated")
    row_count = count("*")
    templated = count_if(col("status") == TEMPLATED)
    unique = count_if(col("status") == UNIQUE)
    cube_counts = {
        "cube_templated": sum_if(is_templated, n),
        "cube_unique": sum_if(~is_templated, n),
    }
    return _compare_metrics(
        [
            _aggregate_check_metrics(
                facts, "expected", structured_rows=row_count, flag_rows=row_count
            ),
            _aggregate_check_metrics(
                status,
                "expected",
                cube_templated=templated,
                cube_unique=unique,
                cube_total=templated + unique,
            ),
            _aggregate_check_metrics(
                projected_facts, "actual", structured_rows=row_count
            ),
            _aggregate_check_metrics(flags, "actual", flag_rows=row_count),
            _aggregate_check_metrics(
                cube,
                "actual",
                **cube_counts,
                cube_total=cube_counts["cube_templated"] + cube_counts["cube_unique"],
            ),
        ]
    )


def compare_checksums(**pairs: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Compare checksums of each named (actual, expected) pair over the actual table's columns. Rows must be distinct.

    Unlike totals, checksums detect rows in the wrong group. Only one value per task is shuffled.
    """

    def checksum(schema: StructType) -> Column:
        values = [col(field.name).cast(field.dataType) for field in schema]
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        return coalesce(
            bit_xor(xxhash64(*values, *[value.isNull() for value in values])), lit(0)
        )

    return _compare_metrics(
        [
            _aggregate_check_metrics(df, side, **{name: checksum(actual.schema)})
            for name, (actual, expected) in pairs.items()
            for side, df in (("actual", actual), ("expected", expected))
        ]
    )


def _compare_metrics(metric_dfs: Sequence[DataFrame]) -> DataFrame:
    metrics = union_all(metric_dfs)
    side_totals = [
        sum_if(col("side") == side, col("figure")).alias(side)
        for side in ("actual", "expected")
    ]
    return (
        metrics.groupBy("check_name")
        .agg(*side_totals)
        .withColumn("status", reconciliation_status(col("actual") == col("expected")))
    )


def _aggregate_check_metrics(
    df: DataFrame, side: str, **aggregates: Column
) -> DataFrame:
    metrics = [
        {"check_name": name, "side": side, "figure": value}
        for name, value in aggregates.items()
    ]
    return df.select(explode_rows(metrics))


def _template_label() -> Column:
    return (
        when(col("templated_global"), "Templated")
        .otherwise("Unique")
        .alias("template_label")
    )


def _outcome_columns(response_codes: Sequence[ResponseCode]) -> list[Column]:
    response = col("response")
    return [
        codes.outcome3(response, response_codes).alias("outcome3"),
        codes.outcome4(response, response_codes).alias("outcome4"),
    ]
