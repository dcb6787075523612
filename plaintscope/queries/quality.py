"""Data profiling and quality checks for the raw complaints and derived tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from plaintscope.functions import codes
from plaintscope.operators import quality
from plaintscope.operators.prepare import CATEGORICAL_COLUMNS
from plaintscope.sources.dataset import Dataset


def type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type of each raw string column from all of its values."""
    return quality.infer_column_types(Dataset(spark, data_dir).complaints)


def value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts for each categorical fact column and the derived outcome."""
    data = Dataset(spark, data_dir)
    facts = data.facts.withColumn(
        "outcome3", codes.outcome3(col("response"), data.response_codes)
    )
    return quality.profile_values(facts, [*CATEGORICAL_COLUMNS, "outcome3"]).drop(
        "total"
    )


def prepaid_exclusion_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the card complaints retained and those excluded as prepaid."""
    data = Dataset(spark, data_dir)
    return quality.count_sub_product_exclusions(data.complaints, data.product_rules)


def raw_year_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complaints by category and the year in the raw, unparsed date string."""
    return quality.pivot_by_raw_year(Dataset(spark, data_dir).subset)


def date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blank, unparseable and valid dates per category to show what time-based views exclude."""
    return quality.audit_dates(Dataset(spark, data_dir).subset)


def bad_date_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten distinct unparseable date strings."""
    return quality.get_invalid_date_examples(Dataset(spark, data_dir).subset)


def year_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile yearly counts from parsed dates against those from raw date strings."""
    return quality.reconcile_year_counts(Dataset(spark, data_dir).subset)


def key_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the complaint ID is a valid primary key for the fact and narrative tables."""
    return quality.audit_keys(Dataset(spark, data_dir).subset)


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values in each column of the typed fact table."""
    return quality.profile_missing_values(Dataset(spark, data_dir).facts)


def narrative_length_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize narrative lengths, including exact quartiles."""
    return quality.summarize_narrative_lengths(Dataset(spark, data_dir).facts)


def empty_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit narratives that are empty after cleaning."""
    return quality.audit_empty_text(Dataset(spark, data_dir).narratives)


def text_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return example narratives before and after cleaning for manual review."""
    return quality.get_cleaning_examples(Dataset(spark, data_dir).narratives)
