"""Trends stage: descriptive reports on volumes, templates, seasonality, companies and outcomes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from plaintscope.domain import (
    CREDIT_REPORTING,
    FIRST_NARRATIVE_YEAR,
    LAST_COMPLETE_YEAR,
    TOTAL,
)
from plaintscope.operators import duplicates, outcomes, trends
from plaintscope.operators.shaping import (
    create_literal_df,
    preaggregate_counts,
    union_all,
)
from plaintscope.plans.workspace import Workspace
from plaintscope.session import run_together
from plaintscope.sources.dataset import Lookups
from plaintscope.sources.scratch import Scratch

STAGE = "trends"

# Headline metrics compare the last year before credit reporting complaints surged with the latest complete year.
VOLUME_YEARS = (2022, LAST_COMPLETE_YEAR)
TEMPLATE_YEARS = (FIRST_NARRATIVE_YEAR, LAST_COMPLETE_YEAR)


def write_trend_reports(workspace: Workspace, lookups: Lookups) -> DataFrame:
    """Write all descriptive reports from the stored fact and narrative tables, and return the headline metrics.

    The facts are pre-aggregated into three small count tables, each scanning only the columns it needs.
    All reports except the templated trend are derived from these tables.
    """
    facts = workspace.facts.read()
    narratives = workspace.narratives.read()
    categories = lookups.categories
    with Scratch(workspace.spark, STAGE) as scratch:
        monthly_counts, company_counts, response_counts = run_together(
            workspace.spark,
            lambda: scratch.materialize(
                preaggregate_counts(facts, "category", "year", "year_month")
            ),
            lambda: scratch.materialize(
                preaggregate_counts(facts, "category", "company")
            ),
            lambda: scratch.materialize(
                preaggregate_counts(
                    facts, "category", "response", "timely", "has_narrative"
                )
            ),
        )
        reports = workspace.publish(
            STAGE,
            templated_trend=duplicates.templated_trend(narratives),
            category_shares=trends.compute_category_shares(monthly_counts, categories),
            yearly_volume=trends.count_complaints(monthly_counts, "category", "year"),
            monthly_volume=trends.monthly_volume(monthly_counts),
            seasonal_profile=trends.compute_seasonal_profile(monthly_counts),
            year_month_matrix=trends.build_year_month_matrix(monthly_counts),
            top_companies=trends.top_companies(company_counts, lookups.bureaus),
            top_companies_by_category=trends.get_top_companies_by_category(
                company_counts
            ),
            response_distribution=outcomes.compute_response_distribution(
                response_counts
            ),
            response_mix_by_category=outcomes.compute_response_mix(
                response_counts, "category"
            ),
            response_mix_by_narrative=outcomes.compute_response_mix_by_narrative(
                response_counts
            ),
            untimely_rate=outcomes.compute_untimely_rate(response_counts, categories),
        )
    return workspace.publish(
        STAGE, summary=_build_headline_metrics(reports, categories)
    )["summary"]


def _build_headline_metrics(
    reports: dict[str, DataFrame], categories: Sequence[str]
) -> DataFrame:
    """Extract one row per metric and subject from the published reports."""
    reporting_volume = reports["yearly_volume"].filter(
        col("category") == CREDIT_REPORTING
    )
    # metric -> (report, subject column, value column, subjects, default value for a missing row)
    metric_specs = {
        "share_pct": (reports["category_shares"], "category", "pct", categories, None),
        "untimely_pct": (
            reports["untimely_rate"],
            "category",
            "untimely_pct",
            categories,
            None,
        ),
        "timely_pct": (
            reports["untimely_rate"],
            "category",
            "timely_pct",
            [TOTAL],
            None,
        ),
        "reporting_volume": (reporting_volume, "year", "complaints", VOLUME_YEARS, 0.0),
        "templated_within": (
            reports["templated_trend"],
            "year",
            "templated_within",
            TEMPLATE_YEARS,
            None,
        ),
        "within_pct": (
            reports["templated_trend"],
            "year",
            "within_pct",
            TEMPLATE_YEARS,
            None,
        ),
    }
    metric_dfs, default_rows = [], []
    for metric, (
        report,
        subject_col,
        value_col,
        subjects,
        default_value,
    ) in metric_specs.items():
        metric_dfs.append(
            report.filter(col(subject_col).isin(*subjects)).select(
                lit(metric).alias("metric"),
                col(subject_col).cast("string").alias("subject"),
                col(value_col).cast("double").alias("value"),
            )
        )
        default_rows += [
            {"metric": metric, "subject": str(subject), "value": default_value}
            for subject in subjects
        ]
    all_metrics = union_all(
        [*metric_dfs, create_literal_df(reporting_volume.sparkSession, default_rows)]
    )
    return all_metrics.groupBy("metric", "subject").agg(F.sum("value").alias("value"))
