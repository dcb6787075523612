"""Incrementally refresh the dashboard tables as each delivery updates the current complaints.

A refresh cleans only the delivered narratives and writes only changed facts, counts and statuses.
The three tables commit each batch atomically, so a refresh can be interrupted or rerun at any point.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from plaintscope.domain import PRODUCT_RULES, ProductRule
from plaintscope.functions.measures import DIFF
from plaintscope.operators import mart_changes, marts, prepare, updates
from plaintscope.operators.duplicates import narrative_status
from plaintscope.operators.mart_changes import DashboardTables
from plaintscope.plans import deliveries
from plaintscope.plans.workspace import Workspace
from plaintscope.session import run_together, temporary_settings
from plaintscope.sources.scratch import Scratch

STAGE = "current_dashboard"

_SPARK_CONF = {
    # Most joins here are between a full table and a small change set. A hash join avoids sorting the table.
    "spark.sql.join.preferSortMergeJoin": "false",
    # The JVM does not JIT-compile larger methods, which parsing IDs, dates and text in one stage generates.
    "spark.sql.codegen.hugeMethodLimit": 8000,
}

log = logging.getLogger(__name__)


def initialize_tables(
    workspace: Workspace, rules: Sequence[ProductRule] = PRODUCT_RULES
) -> None:
    """Build all three tables from the current complaints, overwriting any existing data."""
    complaints = workspace.current_complaints.read()
    with temporary_settings(workspace.spark, _SPARK_CONF), Scratch(
        workspace.spark, STAGE
    ) as scratch:
        facts, status = run_together(
            workspace.spark,
            lambda: scratch.materialize(mart_changes.trimmed_facts(complaints, rules)),
            lambda: scratch.materialize(
                updates.current_status(complaints, scratch, rules)
            ),
        )
        workspace.current_dashboard.replace(
            facts=facts, cube=mart_changes.cube_cells(facts, status), status=status
        )


def read_tables(workspace: Workspace) -> DashboardTables:
    """Read the three tables as of the latest committed batch."""
    return mart_changes.visible(**workspace.current_dashboard.read())


def merge_delivery(
    delivery: DataFrame,
    workspace: Workspace,
    rules: Sequence[ProductRule] = PRODUCT_RULES,
) -> None:
    """Merge updates into the current complaints and the three tables, and quarantine those without a valid ID."""
    with temporary_settings(workspace.spark, _SPARK_CONF):
        run_together(
            workspace.spark,
            lambda: deliveries.merge_delivery(delivery, workspace),
            lambda: refresh_tables(delivery, workspace, rules),
        )


def refresh_tables(
    delivery: DataFrame,
    workspace: Workspace,
    rules: Sequence[ProductRule] = PRODUCT_RULES,
) -> None:
    """Upsert a delivery into the three tables as one batch. Skip the write if it contains no new updates."""
    tables = workspace.current_dashboard.read()
    with temporary_settings(workspace.spark, _SPARK_CONF), Scratch(
        workspace.spark, STAGE
    ) as scratch:
        latest_updates = scratch.materialize(updates.latest_updates(delivery))
        incoming_status = scratch.materialize(
            updates.status_arrivals(tables["status"], latest_updates, rules)
        )
        if incoming_status.isEmpty():
            log.info("the dashboard tables already hold this delivery")
            return
        new_updates = latest_updates.join(incoming_status, "complaint_id", "left_semi")
        status_changes, new_facts = run_together(
            workspace.spark,
            lambda: scratch.materialize(
                updates.status_changes(tables["status"], incoming_status)
            ),
            lambda: scratch.materialize(mart_changes.trimmed_facts(new_updates, rules)),
        )
        old_facts = scratch.materialize(
            tables["facts"].join(status_changes, "complaint_id", "left_semi")
        )
        cube_changes = mart_changes.cube_changes(
            tables["cube"], old_facts, new_facts, status_changes
        )
        workspace.current_dashboard.upsert(
            facts=new_facts, cube=cube_changes, status=status_changes
        )


def reconcile(
    workspace: Workspace, rules: Sequence[ProductRule] = PRODUCT_RULES
) -> DataFrame:
    """Compare totals and checksums with a full rebuild from the current complaints, reporting 'OK' or 'DIFF'.

    Unlike an incremental refresh, this cleans every narrative again.
    """
    tables = read_tables(workspace)
    subset = prepare.select_categories(
        updates.as_export(workspace.current_complaints.read()), rules
    )
    with temporary_settings(workspace.spark, _SPARK_CONF), Scratch(
        workspace.spark, STAGE
    ) as scratch:
        facts, status = run_together(
            workspace.spark,
            lambda: scratch.materialize(
                prepare.typed_facts(subset).select("record_no", *tables.facts.columns)
            ),
            lambda: scratch.materialize(
                narrative_status(prepare.clean_narratives(subset))
            ),
        )
        checksums = marts.compare_checksums(
            structured_checksum=(tables.facts, facts),
            cube_checksum=(tables.cube, marts.templated_cube(status, facts)),
            flag_checksum=(tables.flags, marts.with_templated_status(facts, status)),
        )
        checks = marts.reconcile_dashboard_tables(facts, status, *tables).unionByName(
            checksums
        )
        report = workspace.publish(STAGE, reconciliation=checks)["reconciliation"]
    if failed_checks := [
        check.check_name for check in report.collect() if check.status == DIFF
    ]:
        log.warning(
            "the dashboard tables differ from the current complaints in %s",
            ", ".join(failed_checks),
        )
    return report
