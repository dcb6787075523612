"""Statistical tests of association between complaint attributes and outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from plaintscope.operators import effects, marts, outcomes
from plaintscope.operators.association import TEST_COLUMNS, explode_cells
from plaintscope.plans.statistics_report import write_statistics_reports
from plaintscope.queries.preparation import prepare_workspace
from plaintscope.sources.dataset import Dataset


def statistics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full statistics stage on stored fact and narrative tables and return the four effect sizes."""
    data = Dataset(spark, data_dir)
    return write_statistics_reports(prepare_workspace(data), data)


def outcome_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the complaints per category excluded from the tests because they have no clear outcome."""
    data = Dataset(spark, data_dir)
    return outcomes.count_outcome_exclusions(
        data.facts, data.response_codes, data.categories
    )


def outcome_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test for association between outcome and category, and report its strength."""
    data = Dataset(spark, data_dir)
    return effects.outcome_by_category(data.facts, data.response_codes).select(
        *TEST_COLUMNS, "strength"
    )


def outcome_category_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-cell residuals showing where outcome and category deviate from independence."""
    data = Dataset(spark, data_dir)
    return explode_cells(
        effects.outcome_by_category(data.facts, data.response_codes),
        "category",
        "outcome3",
    )


def association_by_sample_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test outcome by category on increasingly large random samples; significance grows but effect size is stable."""
    data = Dataset(spark, data_dir)
    return effects.association_by_sample_size(data.facts, data.response_codes).select(
        "sample_name", *TEST_COLUMNS
    )


def outcome_by_bureau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether credit reporting outcomes differ between credit bureaus."""
    data = Dataset(spark, data_dir)
    return _cells_with_test_statistics(
        effects.outcome_by_bureau(data.facts, data.response_codes, data.bureaus),
        "bureau",
    )


def outcome_by_top_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether outcomes differ between the top ten companies and all others."""
    data = Dataset(spark, data_dir)
    return _cells_with_test_statistics(
        effects.outcome_by_top_company(data.facts, data.response_codes), "is_top"
    )


def outcome_by_templated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether outcomes differ between templated and unique credit reporting complaints."""
    return _cells_with_test_statistics(
        effects.outcome_by_templated(_count_outcomes(Dataset(spark, data_dir))),
        "template_label",
    )


def outcome_grouping_robustness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the templating effect holds when an explanation is coded as a separate outcome."""
    test_results = effects.grouping_robustness(
        _count_outcomes(Dataset(spark, data_dir))
    )
    return test_results.select(
        "coding", col("column_levels").alias("levels"), *TEST_COLUMNS, "strength"
    )


def templated_effect_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test templated versus unique outcomes within each company to avoid confounding by company."""
    test_results = effects.templated_effect_by_company(
        _count_outcomes(Dataset(spark, data_dir), "company")
    )
    return test_results.select("company", "templated", *TEST_COLUMNS)


def _count_outcomes(data: Dataset, *group_cols: str) -> DataFrame:
    return marts.count_templated_outcomes(
        data.narratives, data.facts, data.response_codes, by=group_cols
    )


def _cells_with_test_statistics(test_result: DataFrame, row_dim: str) -> DataFrame:
    return explode_cells(test_result, row_dim, "outcome3", TEST_COLUMNS).select(
        row_dim, "outcome3", "observed", "row_pct", *TEST_COLUMNS
    )
