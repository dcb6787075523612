"""Queries on templated (mass-filed) narratives: volumes, target companies and outcomes."""

from pyspark.sql import DataFrame, SparkSession

from plaintscope.operators import duplicates, marts, outcomes, prepare
from plaintscope.plans import campaign_register, dashboard_tables, training
from plaintscope.plans.workspace import Workspace
from plaintscope.queries.preparation import prepare_workspace
from plaintscope.session import run_together
from plaintscope.sources.dataset import Dataset


def templated_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of templated narratives by category and year."""
    return duplicates.templated_share_by_year(Dataset(spark, data_dir).narratives)


def text_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each narrative with the occurrence count of its cleaned text."""
    return duplicates.text_multiplicity(Dataset(spark, data_dir).narratives)


def dedup_with_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate narratives by cleaned text, keeping the occurrence count as a weight."""
    return duplicates.dedup_with_weight(Dataset(spark, data_dir).narratives)


def dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a CSV report of duplicate narrative counts per category and read it back."""
    report = duplicates.dedup_report(Dataset(spark, data_dir).narratives)
    return Workspace.temporary(spark).publish(training.STAGE, duplicates=report)[
        "duplicates"
    ]


def top_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four most frequent credit reporting texts."""
    return duplicates.top_templates(Dataset(spark, data_dir).narratives)


def reporting_template_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag templated credit reporting narratives, both across all years and within each year."""
    return duplicates.template_flags(Dataset(spark, data_dir).narratives)


def templated_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly templated share of credit reporting narratives under both definitions."""
    return duplicates.templated_trend(Dataset(spark, data_dir).narratives)


def narrative_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each narrative as templated, unique or empty after cleaning."""
    return duplicates.narrative_status(Dataset(spark, data_dir).narratives)


def duplicate_definitions_compared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the four definitions of a duplicate to explain discrepancies between the reports and the dashboard."""
    return duplicates.compare_definitions(Dataset(spark, data_dir).narratives)


def templated_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return templated and unique narrative counts by year, category and company."""
    data = Dataset(spark, data_dir)
    status = duplicates.narrative_status(data.narratives)
    return dashboard_tables.write_templated_cube(
        data.facts, status, Workspace.temporary(spark)
    )


def templated_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the templated status of every complaint, including those without a narrative."""
    data = Dataset(spark, data_dir)
    workspace = Workspace.temporary(spark)
    facts = data.facts
    status = duplicates.narrative_status(data.narratives)
    flags, _ = run_together(
        spark,
        lambda: dashboard_tables.store_templated_flag(facts, status, workspace),
        lambda: dashboard_tables.report_id_violations(facts, workspace),
    )
    return flags


def templated_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each credit reporting narrative, labelled templated or unique, to its complaint outcome."""
    data = Dataset(spark, data_dir)
    return marts.join_templated_outcomes(
        data.narratives, data.facts, data.response_codes
    )


def outcomes_by_templated_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the outcomes of all complaints by category and templated status."""
    data = Dataset(spark, data_dir)
    status = duplicates.narrative_status(data.narratives)
    return outcomes.summarize_outcomes_by_templated_status(
        data.facts, status, data.response_codes
    )


def company_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, templated share, relief rate and timeliness per company."""
    data = Dataset(spark, data_dir)
    narratives = prepare.clean_narratives(data.subset, carry=["company"])
    return outcomes.build_company_scorecard(
        data.facts, narratives, data.response_codes, data.bureaus
    )


def template_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the campaign register: each template's date range, states, companies and relief rate."""
    data = Dataset(spark, data_dir)
    return campaign_register.build_register(
        prepare_workspace(data), data.response_codes
    )
