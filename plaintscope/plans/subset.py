"""Filter the CSV export to the configured categories and store the subset without type casting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, count

from plaintscope.domain import PRODUCT_RULES, TOTAL, ProductRule, get_categories
from plaintscope.functions.measures import OK, sum_if, reconciliation_status
from plaintscope.operators import quality
from plaintscope.operators.prepare import select_categories
from plaintscope.plans.workspace import Workspace
from plaintscope.session import run_together
from plaintscope.sources.csv_records import CsvFormat
from plaintscope.sources.export import CsvExport

STAGE = "subset"


def build_subset(
    csv_folder: str,
    workspace: Workspace,
    rules: Sequence[ProductRule] = PRODUCT_RULES,
    csv: CsvFormat = CsvFormat(),
) -> DataFrame:
    """Overwrite the subset and quarantine tables, and return actual versus expected row counts."""
    export = CsvExport.read(workspace.spark, csv_folder, csv)
    run_together(
        workspace.spark,
        lambda: workspace.subset.write(
            select_categories(export.records(numbered=True), rules)
        ),
        lambda: workspace.export_quarantine.write(export.quarantine()),
    )
    subset = workspace.subset.read()
    records = export.records(["product", "sub_product", "narrative"])
    expected = quality.count_records(select_categories(records, rules))
    checks = workspace.publish(
        STAGE,
        reconciliation=quality.reconcile_counts(
            expected, [quality.count_records(subset)], get_categories(rules)
        ),
        year_by_category=quality.pivot_by_raw_year(subset, get_categories(rules)),
    )["reconciliation"]
    is_total = col("category") == TOTAL
    summary = checks.agg(
        records.agg(count("*")).scalar().alias("rows_read"),
        sum_if(is_total, col("records")).alias("rows_kept"),
        sum_if(is_total, col("with_narrative")).alias("with_narrative"),
        reconciliation_status(bool_and(col("status") == OK)).alias("verdict"),
    )
    workspace.publish(STAGE, summary=summary)
    return checks
