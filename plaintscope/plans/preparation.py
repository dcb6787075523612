"""Transform the string-typed subset into the fact and narrative tables read by all downstream stages."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from plaintscope.domain import CATEGORIES
from plaintscope.functions.text import has_narrative, is_empty_key
from plaintscope.operators import quality
from plaintscope.operators.prepare import clean_narratives, typed_facts
from plaintscope.plans.workspace import ReconciliationError, Workspace
from plaintscope.session import run_together

STAGE = "preparation"

log = logging.getLogger(__name__)


def write_facts(subset: DataFrame, workspace: Workspace) -> DataFrame:
    """Write only the fact table, validate its row count against the input, and return it."""
    workspace.facts.write(typed_facts(subset))
    facts = workspace.facts.read()
    _validate_row_count(
        "fact table", *run_together(workspace.spark, facts.count, subset.count)
    )
    return facts


def write_narratives(subset: DataFrame, workspace: Workspace) -> DataFrame:
    """Write only the narrative table, validate its row count against the input narratives, and return it."""
    workspace.narratives.write(clean_narratives(subset))
    narratives = workspace.narratives.read()
    (actual_count, empty_count), expected_count = run_together(
        workspace.spark,
        narratives.agg(count("*"), count_if(is_empty_key(col("text_key")))).first,
        subset.filter(has_narrative(col("narrative"))).count,
    )
    _validate_row_count("text table", actual_count, expected_count)
    log.info("cleaning emptied %d of %d narratives", empty_count, actual_count)
    return narratives


def store_tables(subset: DataFrame, workspace: Workspace) -> None:
    """Write the fact and narrative tables concurrently, overwriting any existing data."""
    run_together(
        workspace.spark,
        lambda: workspace.facts.write(typed_facts(subset)),
        lambda: workspace.narratives.write(clean_narratives(subset)),
    )


def self_check(
    subset: DataFrame, workspace: Workspace, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Reconcile the stored fact and narrative row counts with the source subset, per category and in total."""
    expected = quality.count_records(subset).withColumnsRenamed(
        {"records": "facts", "with_narrative": "narratives"}
    )
    fact_counts = (
        workspace.facts.read()
        .groupBy("category")
        .agg(
            count("*").alias("facts"),
            count_if(col("date_received").isNull()).alias("null_dates"),
            count_if(col("complaint_id").isNull()).alias("null_ids"),
        )
    )
    narrative_counts = quality.count_narratives(
        workspace.narratives.read()
    ).withColumnRenamed("emptied", "empty_texts")
    return quality.reconcile_counts(
        expected, [fact_counts, narrative_counts], categories
    ).select(
        "category",
        "expected_facts",
        "facts",
        "expected_narratives",
        "narratives",
        "null_dates",
        "null_ids",
        "empty_texts",
        "status",
    )


def clean_and_prepare(
    subset: DataFrame, workspace: Workspace, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Run the full stage: write both tables, publish data quality audits, and return the `self_check` report."""
    store_tables(subset, workspace)
    facts = workspace.facts.read()
    return workspace.publish(
        STAGE,
        self_check=self_check(subset, workspace, categories),
        date_audit=quality.audit_dates(subset),
        bad_dates=quality.get_invalid_date_examples(subset),
        year_reconciliation=quality.reconcile_year_counts(subset),
        key_health=quality.audit_keys(subset),
        missing_values=quality.profile_missing_values(facts),
        length_summary=quality.summarize_narrative_lengths(facts),
        text_examples=quality.get_cleaning_examples(workspace.narratives.read()),
    )["self_check"]


def _validate_row_count(table: str, actual_count: int, expected_count: int) -> None:
    if actual_count != expected_count:
        raise ReconciliationError(
            f"the {table} has {actual_count} rows where its input calls for {expected_count}"
        )
