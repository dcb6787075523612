"""Descriptive queries on complaint volume, seasonality, companies and responses."""

from pyspark.sql import DataFrame, SparkSession

from plaintscope.operators import growth, outcomes, trends
from plaintscope.plans.trend_report import write_trend_reports
from plaintscope.queries.preparation import prepare_workspace
from plaintscope.sources.dataset import Dataset


def trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full descriptive stage on stored fact and narrative tables and return its summary metrics."""
    data = Dataset(spark, data_dir)
    return write_trend_reports(prepare_workspace(data), data)


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's share of complaints."""
    data = Dataset(spark, data_dir)
    return trends.compute_category_shares(data.facts, data.categories)


def yearly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complaints per year, pivoted to one column per category."""
    return trends.pivot_volume_by_category(Dataset(spark, data_dir).dated_facts, "year")


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complaints by category and month, with each month's share of the yearly total."""
    return trends.monthly_volume(Dataset(spark, data_dir).dated_facts)


def monthly_volume_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complaints per month, pivoted to one column per category for line charts."""
    return trends.pivot_volume_by_category(
        Dataset(spark, data_dir).dated_facts, "year_month"
    )


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each calendar month's mean share of yearly complaints per category."""
    return trends.compute_seasonal_profile(Dataset(spark, data_dir).dated_facts)


def year_month_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a year-by-month matrix of credit reporting volume for a heatmap."""
    return trends.build_year_month_matrix(Dataset(spark, data_dir).dated_facts)


def top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top fifteen companies by complaint count, with credit bureaus flagged."""
    data = Dataset(spark, data_dir)
    return trends.top_companies(data.facts, data.bureaus)


def top_companies_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five companies by complaint count in each category."""
    return trends.get_top_companies_by_category(Dataset(spark, data_dir).facts)


def response_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of company responses across all categories."""
    return outcomes.compute_response_distribution(Dataset(spark, data_dir).facts)


def response_mix_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of company responses within each category."""
    return outcomes.compute_response_mix(Dataset(spark, data_dir).facts, "category")


def response_mix_by_narrative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of company responses for complaints with and without a narrative."""
    return outcomes.compute_response_mix_by_narrative(Dataset(spark, data_dir).facts)


def untimely_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the late response rate per category, excluding complaints with no recorded timeliness."""
    data = Dataset(spark, data_dir)
    return outcomes.compute_untimely_rate(data.facts, data.categories)


def surge_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each category's growth from 2022 to 2025 by company, issue, state, channel and templated status."""
    data = Dataset(spark, data_dir)
    return growth.compute_growth_by_dimension(data.dated_facts, data.narratives)
