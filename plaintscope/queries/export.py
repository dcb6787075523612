"""Queries that parse, validate and ingest the archived CSV export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from plaintscope.plans import inspection, rebuild, subset
from plaintscope.plans.workspace import Workspace
from plaintscope.sources import archive, export
from plaintscope.sources.dataset import Dataset
from plaintscope.sources.export import CsvExport


def read_raw_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid records as sixteen string columns plus the file number, and quarantine the rest."""
    csv_folder, workspace = _unpack_export(Dataset(spark, data_dir))
    parsed = CsvExport.read(spark, csv_folder)
    workspace.export_quarantine.write(parsed.quarantine())
    return parsed.records()


def export_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """List quarantined records with their rejection reason so they can be fixed upstream."""
    csv_folder, _ = _unpack_export(Dataset(spark, data_dir))
    quarantined = (
        CsvExport.read(spark, csv_folder).quarantine().filter(col("record_in_file") > 0)
    )
    return quarantined.select(
        "file_no", "record_in_file", "reason", size("fields").alias("fields")
    )


def export_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file's header against the sixteen expected columns and report whether the file is accepted."""
    csv_folder, _ = _unpack_export(Dataset(spark, data_dir))
    header_checks = export.check_headers(spark, csv_folder)
    return header_checks.select(
        "file_no", "header_fields", "unknown_fields", "missing_columns", "accepted"
    )


def line_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile physical line and record counts per file to verify that multiline narratives are not split."""
    csv_folder, _ = _unpack_export(Dataset(spark, data_dir))
    return export.reconcile_line_counts(
        spark, csv_folder, CsvExport.read(spark, csv_folder).files()
    ).drop("path")


def inspect_raw_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product and sub-product value counts before any filtering."""
    return inspection.inspect_export(*_unpack_export(Dataset(spark, data_dir)))


def inspect_narrative_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records with a narrative per category, directly from the CSV files."""
    data = Dataset(spark, data_dir)
    return inspection.inspect_narratives(*_unpack_export(data), data.product_rules)


def build_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the subset of in-scope categories, with all columns as strings."""
    data = Dataset(spark, data_dir)
    csv_folder, workspace = _unpack_export(data)
    subset.build_subset(csv_folder, workspace, data.product_rules)
    return workspace.subset.read().drop("record_no")


def subset_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile record and narrative counts per category between the stored subset and the CSV files."""
    data = Dataset(spark, data_dir)
    return subset.build_subset(*_unpack_export(data), data.product_rules)


def rebuild_from_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from the CSV files and return volume and templated share by year and category."""
    data = Dataset(spark, data_dir)
    return rebuild.rebuild(*_unpack_export(data), data.product_rules)


def _unpack_export(data: Dataset) -> tuple[str, Workspace]:
    workspace = Workspace.temporary(data.spark)
    archive.unpack(data.export_files, workspace.path("csv"))
    return workspace.path("csv"), workspace
