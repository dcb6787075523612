"""Campaign metrics for mass-filed texts: filing period, states, companies and relief rate."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, try_divide, when

from plaintscope.domain import NO_RELIEF, RESPONSE_CODES, ResponseCode
from plaintscope.functions import codes
from plaintscope.functions.measures import sum_if
from plaintscope.operators import skew
from plaintscope.operators.prepare import drop_empty_text


def compute_campaign_metrics(
    narratives: DataFrame,
    facts: DataFrame,
    response_codes: Sequence[ResponseCode] = RESPONSE_CODES,
) -> DataFrame:
    """Return one row per non-empty cleaned text duplicated in any category or year, keyed by `first_record_no`.

    Copies are joined to facts on `record_no`, so duplicate and null complaint ids cause no fan-out.
    Distinct counts exclude nulls. Ties are broken by name for `top_company` and by earliest month for
    `peak_month`. `relief_rate` is computed over copies with a known outcome, and is null if there are none.
    """
    value, n = col("value"), col("n")

    def has_value(aspect: str) -> Column:
        return (col("aspect") == aspect) & value.isNotNull()

    def most_frequent(aspect: str) -> Column:
        return F.min(when(has_value(aspect), struct(-n, value)))["value"]

    month = when(has_value("year_month"), value)
    relief_count = sum_if(has_value("outcome") & (value != NO_RELIEF), n)
    return (
        _value_counts(narratives, facts, response_codes)
        .groupBy("text_key")
        .agg(
            F.min("first_no").alias("first_record_no"),
            sum_if(col("aspect") == "outcome", n).alias("copies"),
            count_if(has_value("complaint_id")).alias("complaint_ids"),
            count_if(has_value("company")).alias("companies"),
            count_if(has_value("state")).alias("states"),
            most_frequent("company").alias("top_company"),
            F.min(month).alias("first_month"),
            F.max(month).alias("last_month"),
            most_frequent("year_month").alias("peak_month"),
            F.max(when(has_value("year_month"), n).otherwise(0)).alias("peak_copies"),
            try_divide(relief_count, sum_if(has_value("outcome"), n)).alias(
                "relief_rate"
            ),
        )
        .drop("text_key")
    )


def with_narrative_text(campaigns: DataFrame, narratives: DataFrame) -> DataFrame:
    """Add each campaign's `narrative_clean`, joining on its first record only to avoid hot keys."""
    texts = narratives.select(
        col("record_no").alias("first_record_no"), "narrative_clean"
    )
    return texts.join(campaigns, "first_record_no")


def _value_counts(
    narratives: DataFrame, facts: DataFrame, response_codes: Sequence[ResponseCode]
) -> DataFrame:
    """Count copies per text, aspect and value, including nulls. Grouping by value spreads hot keys across tasks."""
    text_keys = drop_empty_text(narratives).select("record_no", "text_key")
    duplicates = (
        skew.flag_duplicates(text_keys, {"repeated": ["text_key"]})
        .filter("repeated")
        .drop("repeated")
    )
    aspects = facts.filter("has_narrative").select(
        "record_no",
        col("complaint_id").cast("string"),
        "company",
        "state",
        "year_month",
        codes.outcome3(col("response"), response_codes).alias("outcome"),
    )
    return (
        duplicates.join(aspects, "record_no")
        .unpivot(["record_no", "text_key"], None, "aspect", "value")
        .groupBy("text_key", "aspect", "value")
        .agg(count("*").alias("n"), F.min("record_no").alias("first_no"))
    )
