"""Company response metrics: response types, relief and timeliness."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, try_divide, when

from plaintscope.domain import (
    BUREAUS,
    CATEGORIES,
    LISTED_RESPONSES,
    NO_RELIEF,
    RESPONSE_CODES,
    ResponseCode,
)
from plaintscope.functions import codes
from plaintscope.functions.measures import percent
from plaintscope.operators.association import explode_cells, build_contingency_tables
from plaintscope.operators.duplicates import templated_share
from plaintscope.operators.marts import with_templated_status
from plaintscope.operators.shaping import (
    share_within_group,
    count_facts,
    with_total_row,
)
from plaintscope.operators.trends import count_complaints

MISSING_RESPONSE = "(missing)"


def compute_response_distribution(facts: DataFrame) -> DataFrame:
    """Count complaints per response, grouping null responses under '(missing)'."""
    return count_complaints(facts.fillna({"response": MISSING_RESPONSE}), "response")


def compute_response_mix(
    facts: DataFrame, group_col: str, responses: Sequence[str] = LISTED_RESPONSES
) -> DataFrame:
    """Compute each listed response's percentage of the non-null responses in each group.

    A response present in any group gets a row in every group. Unlisted responses are omitted from the
    output but included in the denominator, so a group's percentages can sum to less than 100.
    """
    unlisted = "(unlisted)"
    response = col("response")
    with_response = facts.filter(response.isNotNull())
    recoded = with_response.withColumn(
        "response", when(response.isin(*responses), response).otherwise(unlisted)
    )
    cells = explode_cells(
        build_contingency_tables(recoded, group_col, "response"), group_col, "response"
    ).filter(response != unlisted)
    return cells.select(
        group_col,
        "response",
        col("observed").alias("complaints"),
        col("row_pct").alias("pct"),
    )


def compute_response_mix_by_narrative(
    facts: DataFrame, responses: Sequence[str] = LISTED_RESPONSES
) -> DataFrame:
    """Apply `compute_response_mix` to complaints grouped by whether they have a narrative."""
    narrative_group = when(col("has_narrative"), "Has narrative").otherwise(
        "No narrative"
    )
    return compute_response_mix(
        facts.withColumn("narrative_group", narrative_group),
        "narrative_group",
        responses,
    )


def compute_untimely_rate(
    facts: DataFrame, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Compute the percentages of timely and untimely responses among complaints with a non-null `timely`."""
    timely = col("timely")
    counts = (
        facts.filter(timely.isNotNull())
        .groupBy("category")
        .agg(
            count_facts(facts).alias("answered"),
            count_facts(facts, timely == "Yes").alias("yes"),
            count_facts(facts, timely == "No").alias("no"),
        )
    )
    return with_total_row(counts, categories).select(
        "category",
        "answered",
        percent("yes", "answered").alias("timely_pct"),
        percent("no", "answered").alias("untimely_pct"),
    )


def count_outcome_exclusions(
    facts: DataFrame,
    response_codes: Sequence[ResponseCode] = RESPONSE_CODES,
    categories: Sequence[str] = CATEGORIES,
) -> DataFrame:
    """Count the facts included in outcome tests and the exclusions by reason, per category and in total."""
    response = col("response")
    has_outcome = codes.outcome3(response, response_codes).isNotNull()
    counts = facts.groupBy("category").agg(
        count_facts(facts).alias("facts"),
        count_facts(facts, has_outcome).alias("tested"),
        count_facts(facts, response.isNull()).alias("no_response"),
        count_facts(facts, response.isNotNull() & ~has_outcome).alias(
            "open_or_unclear"
        ),
    )
    return with_total_row(counts, categories)


def summarize_outcomes_by_templated_status(
    facts: DataFrame,
    status: DataFrame,
    response_codes: Sequence[ResponseCode] = RESPONSE_CODES,
) -> DataFrame:
    """Compute each relief group's share of complaints with a response, per category and templated status."""
    with_response = facts.filter(col("response").isNotNull()).select(
        "record_no",
        "complaint_id",
        "category",
        "has_narrative",
        codes.relief_group(col("response"), response_codes).alias("relief_group"),
    )
    counts = count_complaints(
        with_templated_status(with_response, status),
        "category",
        "templated_status",
        "relief_group",
    )
    return counts.withColumn(
        "share", share_within_group("complaints", "category", "templated_status")
    )


def build_company_scorecard(
    facts: DataFrame,
    narratives: DataFrame,
    response_codes: Sequence[ResponseCode] = RESPONSE_CODES,
    bureaus: Mapping[str, str] = BUREAUS,
) -> DataFrame:
    """Return complaint volume, templated narrative share, relief rate and timely response rate per company.

    `narratives` must include a `company` column.
    """
    facts = facts.filter(col("company").isNotNull())
    outcome = codes.outcome3(col("response"), response_codes)
    response_stats = facts.groupBy("company").agg(
        count("*").alias("complaints"),
        try_divide(count_if(outcome != NO_RELIEF), count(outcome)).alias("relief_rate"),
        (count_if(col("timely") == "Yes") / count("*")).alias("timely_rate"),
    )
    narrative_stats = templated_share(narratives, "company")
    return (
        response_stats.join(narrative_stats, "company", "left")
        .fillna(0, ["narratives", "templated"])
        .select(
            "company",
            codes.bureau(col("company"), bureaus).alias("bureau"),
            "complaints",
            "narratives",
            "templated",
            "templated_share",
            "relief_rate",
            "timely_rate",
        )
    )
