"""Build the three dashboard tables: trimmed facts, templated counts and per-complaint status."""

import logging

from pyspark.sql import DataFrame

from plaintscope.operators import marts, quality
from plaintscope.operators.duplicates import narrative_status
from plaintscope.operators.trends import count_complaints
from plaintscope.plans.workspace import Workspace
from plaintscope.session import run_together
from plaintscope.sources.scratch import Scratch

STAGE = "dashboard"

log = logging.getLogger(__name__)


def build_dashboard_tables(source: Workspace, target: Workspace) -> DataFrame:
    """Write all three tables from the fact and narrative tables in `source`, and return the reconciliation report.

    Duplicate IDs inflate the templated counts. This is reported as 'DIFF' but does not fail the stage.
    """
    facts = source.facts.read()
    narratives = source.narratives.read()
    with Scratch(target.spark, STAGE) as scratch:
        status, *_ = run_together(
            target.spark,
            lambda: scratch.materialize(narrative_status(narratives)),
            lambda: target.dashboard_facts.write(marts.dashboard_facts(facts)),
            lambda: report_id_violations(facts, target),
        )
        cube, flags = run_together(
            target.spark,
            lambda: write_templated_cube(facts, status, target),
            lambda: store_templated_flag(facts, status, target),
        )
        checks = marts.reconcile_dashboard_tables(
            facts, status, target.dashboard_facts.read(), cube, flags
        )
        return target.publish(STAGE, reconciliation=checks)["reconciliation"]


def write_templated_cube(
    facts: DataFrame, status: DataFrame, workspace: Workspace
) -> DataFrame:
    """Write the templated counts and return the written table."""
    workspace.templated_cube.write(marts.templated_cube(status, facts))
    return workspace.templated_cube.read()


def store_templated_flag(
    facts: DataFrame, status: DataFrame, workspace: Workspace
) -> DataFrame:
    """Write each complaint's templated status, publish counts by status, and return the written table."""
    workspace.templated_flag.write(marts.with_templated_status(facts, status))
    flags = workspace.templated_flag.read()
    workspace.publish(STAGE, status_counts=count_complaints(flags, "templated_status"))
    return flags


def report_id_violations(facts: DataFrame, workspace: Workspace) -> None:
    """Report null and duplicate IDs, which prevent one-to-one table relationships in a BI tool."""
    violations = workspace.publish(STAGE, id_faults=quality.count_id_violations(facts))[
        "id_faults"
    ].first()
    log.info(
        "%d facts have no id and %d repeat an earlier id",
        violations.null_ids,
        violations.repeated_ids,
    )
    if violations.repeated_narrative_ids:
        log.warning(
            "%d narratives repeat an earlier id; the first one gives the status",
            violations.repeated_narrative_ids,
        )
