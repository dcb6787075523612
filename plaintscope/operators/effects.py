"""Tests of association between complaint attributes and outcomes.

Test results use the output format of `association.chi_square`. With millions of complaints,
every p-value is close to zero, so compare the effect size `cramers_v` instead.
Only facts with a known outcome are tested.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, desc, get, lit

from plaintscope.domain import BUREAUS, CREDIT_REPORTING, RESPONSE_CODES, ResponseCode
from plaintscope.functions import codes
from plaintscope.operators.association import chi_square, build_contingency_tables
from plaintscope.operators.sampling import SEED, independent_samples
from plaintscope.operators.shaping import FACT_COUNT, create_literal_df
from plaintscope.operators.trends import count_complaints

SAMPLE_SIZES = (500, 1_000, 5_000, 20_000, 100_000, 500_000, 2_000_000)
CODINGS = ("outcome3", "outcome4")


def outcome_by_category(
    facts: DataFrame, response_codes: Sequence[ResponseCode] = RESPONSE_CODES
) -> DataFrame:
    """Test the association between category and outcome."""
    return chi_square(
        build_contingency_tables(
            _with_known_outcome(facts, response_codes), "category", "outcome3"
        )
    )


def outcome_by_bureau(
    facts: DataFrame,
    response_codes: Sequence[ResponseCode] = RESPONSE_CODES,
    bureaus: Mapping[str, str] = BUREAUS,
) -> DataFrame:
    """Test the association between bureau and outcome, within credit reporting to avoid confounding by category."""
    company = col("company")
    bureau_facts = facts.filter(
        (col("category") == CREDIT_REPORTING) & company.isin(*bureaus)
    )
    labelled = _with_known_outcome(bureau_facts, response_codes).withColumn(
        "bureau", codes.bureau(company, bureaus)
    )
    return chi_square(build_contingency_tables(labelled, "bureau", "outcome3"))


def flag_top_companies(facts: DataFrame, n: int = 10) -> DataFrame:
    """Add `is_top`: whether the company is in the top `n` by complaint count. False if the company is null."""
    top_companies = (
        count_complaints(facts, "company")
        .orderBy(desc("complaints"), "company")
        .limit(n)
    )
    flagged = facts.join(
        broadcast(top_companies.select("company", lit(True).alias("is_top"))),
        "company",
        "left",
    )
    return flagged.fillna({"is_top": False})


def outcome_by_top_company(
    facts: DataFrame,
    response_codes: Sequence[ResponseCode] = RESPONSE_CODES,
    n: int = 10,
) -> DataFrame:
    """Test the association between being a top-`n` company and outcome.

    The top companies are mostly credit bureaus, so the result is confounded by category.
    """
    return chi_square(
        build_contingency_tables(
            _with_known_outcome(flag_top_companies(facts, n), response_codes),
            "is_top",
            "outcome3",
        )
    )


def outcome_by_templated(
    outcome_counts: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Test the association between template label and outcome, using `marts.count_templated_outcomes` output."""
    return chi_square(
        build_contingency_tables(outcome_counts, "template_label", "outcome3", by)
    )


def templated_effect_by_company(outcome_counts: DataFrame) -> DataFrame:
    """Run `outcome_by_templated` per company and add each company's `templated` row count."""
    results = outcome_by_templated(
        outcome_counts.filter(col("company").isNotNull()), ["company"]
    )
    templated_count = get(
        F.filter("cells", lambda cell: cell["row"] == "Templated"), 0
    )["row_total"]
    return results.withColumn("templated", coalesce(templated_count, lit(0)))


def grouping_robustness(outcome_counts: DataFrame) -> DataFrame:
    """Run the `outcome_by_templated` test for each outcome `coding`: three-level and four-level."""
    unpivoted = outcome_counts.unpivot(
        ["template_label", FACT_COUNT], list(CODINGS), "coding", "outcome"
    )
    codings = create_literal_df(
        outcome_counts.sparkSession, [{"coding": coding} for coding in CODINGS]
    )
    return chi_square(
        build_contingency_tables(
            unpivoted, "template_label", "outcome", ["coding"], required=codings
        )
    )


def association_by_sample_size(
    facts: DataFrame,
    response_codes: Sequence[ResponseCode] = RESPONSE_CODES,
    sizes: Sequence[int] = SAMPLE_SIZES,
    seed: int = SEED,
) -> DataFrame:
    """Run the `outcome_by_category` test on a random sample of each size and on all facts.

    This shows that the p-value decreases as the sample grows, while the effect size remains stable.
    """
    sample_sizes = {str(size): size for size in sizes} | {"all": None}
    population = _with_known_outcome(facts, response_codes).select(
        "record_no", "category", "outcome3"
    )
    sample_names = create_literal_df(
        facts.sparkSession, [{"sample_name": name} for name in sample_sizes]
    )
    samples = independent_samples(population, sample_sizes, seed)
    return chi_square(
        build_contingency_tables(
            samples, "category", "outcome3", ["sample_name"], required=sample_names
        )
    )


def _with_known_outcome(
    facts: DataFrame, response_codes: Sequence[ResponseCode]
) -> DataFrame:
    response = col("response")
    resolved_facts = facts.filter(
        response.isin(*[code.response for code in response_codes])
    )
    return resolved_facts.withColumn(
        "outcome3", codes.outcome3(response, response_codes)
    )
