"""Approximate aggregations for quickly profiling a very large export."""

from pyspark.sql import DataFrame, SparkSession

from plaintscope.operators import sketches
from plaintscope.sources.dataset import Dataset


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct company and text counts by category and year, with totals."""
    data = Dataset(spark, data_dir)
    return sketches.approx_distinct_counts(data.dated_facts, data.narratives)


def approx_length_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate narrative length quartiles by category and year."""
    return sketches.approx_length_quartiles(Dataset(spark, data_dir).dated_facts)


def approx_heavy_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find texts that account for at least 0.5% of a category's narratives, with approximate counts."""
    return sketches.approx_frequent_templates(Dataset(spark, data_dir).narratives)
