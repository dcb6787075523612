"""Run all table-building stages as one resumable pipeline.

Each stage writes a completion marker once its output has been written and reconciled. The marker
records the stage's input version, so a stage is skipped only if everything upstream is unchanged.
"""

import hashlib
import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, col, count, xxhash64

from plaintscope.domain import PRODUCT_RULES, ProductRule, get_categories
from plaintscope.operators.dashboard import yearly_overview
from plaintscope.plans import dashboard_tables, preparation, subset
from plaintscope.plans.workspace import Workspace, require_reconciled
from plaintscope.sources import csv_records, filesystem
from plaintscope.sources.csv_records import CsvFormat
from plaintscope.sources.tables import StoredTable

log = logging.getLogger(__name__)


def rebuild(
    csv_folder: str,
    workspace: Workspace,
    rules: Sequence[ProductRule] = PRODUCT_RULES,
    csv: CsvFormat = CsvFormat(),
) -> DataFrame:
    """Build the subset, fact, narrative and dashboard tables, and return their `yearly_overview`."""

    def run_subset_stage() -> DataFrame:
        return subset.build_subset(csv_folder, workspace, rules, csv)

    def run_preparation_stage() -> DataFrame:
        subset_df = workspace.subset.read()
        preparation.store_tables(subset_df, workspace)
        checks = preparation.self_check(subset_df, workspace, get_categories(rules))
        return workspace.publish(preparation.STAGE, self_check=checks)["self_check"]

    def run_dashboard_stage() -> DataFrame:
        checks = dashboard_tables.build_dashboard_tables(workspace, workspace)
        return checks.filter(col("check_name").endswith("_rows"))

    dashboard_outputs = [
        workspace.dashboard_facts,
        workspace.templated_cube,
        workspace.templated_flag,
    ]
    stages = [
        (
            subset.STAGE,
            run_subset_stage,
            [workspace.subset, workspace.export_quarantine],
        ),
        (
            preparation.STAGE,
            run_preparation_stage,
            [workspace.facts, workspace.narratives],
        ),
        (dashboard_tables.STAGE, run_dashboard_stage, dashboard_outputs),
    ]
    input_version = _fingerprint_inputs(
        workspace, csv_folder, (sorted(rules), csv.delimiter, csv.encoding)
    )
    for name, build, outputs in stages:
        input_version = _run_stage_if_needed(
            workspace, name, build, outputs, input_version
        )
    return yearly_overview(
        workspace.dashboard_facts.read(), workspace.templated_cube.read()
    )


def _run_stage_if_needed(
    workspace: Workspace,
    name: str,
    build: Callable[[], DataFrame],
    outputs: Sequence[StoredTable],
    input_version: str,
) -> str:
    """Run the stage unless it is up to date, and return its output version for the next stage's marker."""
    marker_path = workspace.path("_finished", name)
    last_input_version, _, output_version = (
        filesystem.read_marker(workspace.spark, marker_path) or ""
    ).partition(" ")
    if last_input_version == input_version and all(table.exists() for table in outputs):
        log.info("stage %s is up to date", name)
        return output_version
    filesystem.write_marker(workspace.spark, marker_path, "")
    require_reconciled(build(), f"the output of stage {name}")
    output_version = uuid.uuid4().hex
    filesystem.write_marker(
        workspace.spark, marker_path, f"{input_version} {output_version}"
    )
    log.info("stage %s finished", name)
    return output_version


def _fingerprint_inputs(workspace: Workspace, csv_folder: str, settings: tuple) -> str:
    """Hash the settings and the name, size and modification time of every input file."""
    filesystem.require_exists(workspace.spark, csv_folder, "CSV export")
    files = csv_records.list_files(workspace.spark, csv_folder)
    file_summary = files.agg(count("*"), bit_xor(xxhash64(*files.columns))).first()
    return hashlib.sha256(repr((tuple(file_summary), settings)).encode()).hexdigest()
