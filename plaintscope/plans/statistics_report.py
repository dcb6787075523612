"""Statistics stage: association tests for complaint outcomes and seasonal decomposition of volume."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from plaintscope.domain import CREDIT_REPORTING
from plaintscope.operators import effects, marts, outcomes, seasonal
from plaintscope.operators.association import TEST_COLUMNS, explode_cells
from plaintscope.operators.shaping import preaggregate_counts, union_all
from plaintscope.plans.workspace import Workspace
from plaintscope.session import run_together
from plaintscope.sources.dataset import Lookups
from plaintscope.sources.scratch import Scratch

STAGE = "statistics"


def write_statistics_reports(workspace: Workspace, lookups: Lookups) -> DataFrame:
    """Write test and decomposition reports from the fact and narrative tables; return the four effect sizes."""
    facts = workspace.facts.read()
    narratives = workspace.narratives.read()
    response_codes = lookups.response_codes
    series_key = ["category"]
    reporting_series = seasonal.build_monthly_series(
        facts.filter(col("category") == CREDIT_REPORTING), series_key
    )
    with Scratch(workspace.spark, STAGE) as scratch:
        counts, templated_counts, components, sample_size_study = run_together(
            workspace.spark,
            lambda: scratch.materialize(
                preaggregate_counts(facts, "category", "company", "response")
            ),
            lambda: scratch.materialize(
                marts.count_templated_outcomes(narratives, facts, response_codes)
            ),
            lambda: scratch.materialize(
                seasonal.decompose(reporting_series, series_key)
            ),
            lambda: effects.association_by_sample_size(facts, response_codes),
        )
        by_bureau = effects.outcome_by_bureau(counts, response_codes, lookups.bureaus)
        by_category = effects.outcome_by_category(counts, response_codes)
        by_top_company = effects.outcome_by_top_company(counts, response_codes)
        by_templated = effects.outcome_by_templated(templated_counts)
        tests = {
            "Outcome x Bureau (within CR)": by_bureau,
            "Outcome x Category": by_category,
            "Outcome x Top-company (CONFOUNDED)": by_top_company,
            "Outcome x Templated (CR narratives)": by_templated,
        }
        summary = union_all(
            test.select(
                lit(position).alias("position"),
                lit(name).alias("test_name"),
                *TEST_COLUMNS,
                "strength"
            )
            for position, (name, test) in enumerate(tests.items(), start=1)
        )
        return workspace.publish(
            STAGE,
            summary=summary.coalesce(1),
            left_out=outcomes.count_outcome_exclusions(
                counts, response_codes, lookups.categories
            ),
            outcome_by_bureau=explode_cells(by_bureau, "bureau", "outcome3"),
            outcome_by_category=explode_cells(by_category, "category", "outcome3"),
            outcome_by_top_company=explode_cells(by_top_company, "is_top", "outcome3"),
            outcome_by_templated=explode_cells(
                by_templated, "template_label", "outcome3"
            ),
            outcome_grouping=effects.grouping_robustness(templated_counts).select(
                "coding", *TEST_COLUMNS, "strength"
            ),
            sample_size_study=sample_size_study.select("sample_name", *TEST_COLUMNS),
            decomposition=components.withColumns(
                {
                    "seasonal_pct": _percent_deviation("seasonal_factor"),
                    "residual_pct": _percent_deviation("residual_factor"),
                }
            ),
            seasonal_factors=seasonal.compute_seasonal_factors(
                components, series_key
            ).withColumn("pct_against_trend", _percent_deviation("factor")),
            growth_and_swing=seasonal.summarize_trends(components, series_key),
        )["summary"]


def _percent_deviation(factor_col: str) -> Column:
    return 100 * (col(factor_col) - 1)
