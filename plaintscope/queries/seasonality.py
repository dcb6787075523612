"""Seasonal decomposition of monthly complaint volume by category and by company."""

from pyspark.sql import DataFrame, SparkSession

from plaintscope.operators import seasonal
from plaintscope.sources.dataset import Dataset


def monthly_log_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the decomposition input: monthly volume and log volume per category."""
    return seasonal.build_monthly_series(
        Dataset(spark, data_dir).dated_facts, ["category"]
    )


def decompose_category_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's monthly volume into multiplicative trend, seasonal and residual components."""
    return _decompose_monthly_volume(Dataset(spark, data_dir).dated_facts, ["category"])


def decompose_company_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each company's monthly volume into multiplicative trend, seasonal and residual components."""
    return _decompose_monthly_volume(Dataset(spark, data_dir).dated_facts, ["company"])


def seasonal_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's seasonal factors after detrending."""
    return seasonal.compute_seasonal_factors(
        decompose_category_volumes(spark, data_dir), ["category"]
    )


def trend_growth_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare long-term growth with seasonal amplitude for every category and company series."""
    keys = ["series_kind", "series_name"]
    facts = Dataset(spark, data_dir).dated_facts.unpivot(
        ["year", "year_month"], ["category", "company"], *keys
    )
    return seasonal.summarize_trends(_decompose_monthly_volume(facts, keys), keys)


def _decompose_monthly_volume(facts: DataFrame, keys: list[str]) -> DataFrame:
    return seasonal.decompose(seasonal.build_monthly_series(facts, keys), keys)
