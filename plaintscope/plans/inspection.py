"""Profile a raw CSV export before any data is filtered or stored."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col

from plaintscope.domain import PRODUCT_RULES, ProductRule, get_categories
from plaintscope.operators import quality
from plaintscope.operators.prepare import select_categories
from plaintscope.plans.workspace import Workspace
from plaintscope.sources.csv_records import CsvFormat
from plaintscope.sources.export import CsvExport, reconcile_line_counts

STAGE = "inspection"


def inspect_export(
    csv_folder: str, workspace: Workspace, csv: CsvFormat = CsvFormat()
) -> DataFrame:
    """Count records for each product and sub-product value, as a basis for defining product rules.

    Also reports file headers, rejected files, and physical line counts versus parsed record counts.
    """
    export = CsvExport.read(workspace.spark, csv_folder, csv)
    columns = ["product", "sub_product"]
    value_counts = quality.profile_values(export.records(columns), columns)
    value_counts = value_counts.withColumnsRenamed(
        {"n": "records", "total": "total_records"}
    )
    headers = export.files().withColumn(
        "header", array_join("header", " | ", null_replacement="")
    )
    workspace.publish(
        STAGE,
        product_values=value_counts,
        headers=headers,
        rejected_files=headers.filter(~col("accepted")),
        lines_against_records=reconcile_line_counts(
            workspace.spark, csv_folder, export.files()
        ),
    )
    return value_counts


def inspect_narratives(
    csv_folder: str,
    workspace: Workspace,
    rules: Sequence[ProductRule] = PRODUCT_RULES,
    csv: CsvFormat = CsvFormat(),
) -> DataFrame:
    """Report narrative coverage per category and the number of records dropped by the prepaid exclusion."""
    records = CsvExport.read(workspace.spark, csv_folder, csv).records(
        ["product", "sub_product", "narrative"]
    )
    return workspace.publish(
        STAGE,
        narrative_coverage=quality.compute_narrative_coverage(
            select_categories(records, rules), get_categories(rules)
        ),
        prepaid_exclusion=quality.count_sub_product_exclusions(records, rules),
    )["narrative_coverage"]
