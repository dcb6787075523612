"""Classifier evaluation metrics computed from logged holdout predictions."""

from pyspark.sql import DataFrame, SparkSession

from plaintscope.operators import metrics
from plaintscope.plans.training import LEARNED_MODELS
from plaintscope.sources.dataset import Dataset


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline accuracy of always predicting credit reporting for each test view."""
    return metrics.evaluate_majority_baseline(Dataset(spark, data_dir).holdout_log)


def evaluate_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, macro F1 and weighted F1 on the balanced, unique and filing-weighted test views."""
    return metrics.evaluate_views(Dataset(spark, data_dir).holdout_log)


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per category, with macro and weighted averages."""
    return metrics.class_report(Dataset(spark, data_dir).holdout_log)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the accuracy of the two models on each test view."""
    return metrics.compare_models(Dataset(spark, data_dir).holdout_log, LEARNED_MODELS)


def confusion_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for each model."""
    return metrics.compute_confusion_matrix(Dataset(spark, data_dir).holdout_log)
