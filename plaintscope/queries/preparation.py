"""Queries that build the fact and narrative tables."""

from pyspark.sql import DataFrame, SparkSession

from plaintscope.operators.duplicates import first_per_key
from plaintscope.plans import preparation
from plaintscope.plans.dashboard_tables import report_id_violations
from plaintscope.plans.workspace import Workspace
from plaintscope.sources.dataset import Dataset


def build_clean_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the typed fact table of in-scope complaints, excluding narrative text."""
    return preparation.write_facts(
        Dataset(spark, data_dir).subset, Workspace.temporary(spark)
    )


def build_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the narrative table with both raw and cleaned text."""
    return preparation.write_narratives(
        Dataset(spark, data_dir).subset, Workspace.temporary(spark)
    ).drop("text_key")


def clean_and_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full preparation stage and return the reconciliation checks that verify no rows were lost."""
    data = Dataset(spark, data_dir)
    return preparation.clean_and_prepare(
        data.subset, Workspace.temporary(spark), data.categories
    )


def dedup_by_complaint_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first fact row per complaint ID to allow one-to-one joins, and report the dropped rows."""
    facts = Dataset(spark, data_dir).facts
    report_id_violations(facts, Workspace.temporary(spark))
    columns = [
        "complaint_id",
        "record_no",
        "category",
        "date_received",
        "company",
        "response",
        "has_narrative",
    ]
    return first_per_key(facts.select(columns), "complaint_id")


def prepare_workspace(data: Dataset) -> Workspace:
    """Create a temporary workspace with the dataset's fact and narrative tables for downstream stages."""
    workspace = Workspace.temporary(data.spark)
    preparation.store_tables(data.subset, workspace)
    return workspace
