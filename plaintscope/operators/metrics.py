"""Classifier evaluation metrics computed from a prediction log.

The log has `model_name`, `actual`, `predicted`, `filings` and `in_balanced` columns. Because the
classes are highly imbalanced, each model is evaluated on three views:

- 'balanced': the class-balanced test sample. Measures how well the model separates the classes.
- 'unique': each distinct text counted once. Measures performance on the true distribution of texts.
- 'weighted': each text weighted by its filing count. Measures performance on the incoming volume.

Null or unknown predictions count as incorrect. Precision, recall and F1 are 0 when their denominator is 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    try_divide,
    when,
)

from plaintscope.domain import CATEGORIES, CREDIT_REPORTING
from plaintscope.functions.measures import sum_if
from plaintscope.operators.shaping import explode_rows, create_literal_df, alias_columns

TEST_VIEWS = ("balanced", "unique", "weighted")
_SCORE_COLUMNS = ("precision", "recall", "f1")
_VIEW_KEYS = ("model_name", "test_view")


def evaluate_views(
    predictions: DataFrame, labels: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Compute accuracy, macro F1 and weighted F1 per model and view. The macro average includes absent labels."""
    return (
        _compute_class_scores(predictions, labels)
        .groupBy(*_VIEW_KEYS)
        .agg(
            F.sum("support").alias("support"),
            (F.sum("correct") / F.sum("support")).alias("accuracy"),
            avg("f1").alias("macro_f1"),
            _weighted_mean("f1").alias("weighted_f1"),
        )
    )


def class_report(
    predictions: DataFrame,
    labels: Sequence[str] = CATEGORIES,
    views: Sequence[str] = ("unique", "weighted"),
) -> DataFrame:
    """Return precision, recall, F1 and support per label, plus 'macro avg' and 'weighted avg' rows."""
    # Each label contributes to three report rows: its own and the two averages.
    report_label = explode(array("label", lit("macro avg"), lit("weighted avg")))
    is_weighted = col("label") == "weighted avg"
    scores = {
        score: when(is_weighted, _weighted_mean(score)).otherwise(avg(score))
        for score in _SCORE_COLUMNS
    }
    return (
        _compute_class_scores(predictions, labels)
        .filter(col("test_view").isin(*views))
        .withColumn("label", report_label)
        .groupBy(*_VIEW_KEYS, "label")
        .agg(*alias_columns(scores), F.sum("support").alias("support"))
    )


def compute_confusion_matrix(
    predictions: DataFrame, labels: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Return the weight and row-normalised share of each (actual, predicted) label pair."""

    def build_cell(actual: str, predicted: str) -> dict:
        weight = _sum_weight_if(
            (col("actual") == actual) & (col("predicted") == predicted)
        )
        row_sum = _sum_weight_if(
            (col("actual") == actual) & col("predicted").isNotNull()
        )
        return {
            "actual": actual,
            "predicted": predicted,
            "weight": weight,
            "row_share": try_divide(weight, row_sum),
        }

    cells = explode_rows(
        build_cell(actual, predicted) for actual in labels for predicted in labels
    )
    return _aggregate_view_weights(predictions, labels).groupBy(*_VIEW_KEYS).agg(cells)


def compare_models(
    predictions: DataFrame, models: Sequence[str], labels: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Pivot accuracy to one row per view and one column per model; null where a model has no rows in a view."""
    views = create_literal_df(
        predictions.sparkSession, [{"test_view": view} for view in TEST_VIEWS]
    )
    is_correct = col("predicted") == col("actual")

    def compute_accuracy(model: str) -> Column:
        is_model = col("model_name") == model
        return try_divide(
            _sum_weight_if(is_model & is_correct), _sum_weight_if(is_model)
        ).alias(model)

    weights = _aggregate_view_weights(predictions, labels).unionByName(
        views, allowMissingColumns=True
    )
    return weights.groupBy("test_view").agg(*map(compute_accuracy, models))


def evaluate_majority_baseline(
    predictions: DataFrame,
    majority_label: str = CREDIT_REPORTING,
    labels: Sequence[str] = CATEGORIES,
) -> DataFrame:
    """Compute the accuracy of always predicting `majority_label`; by design, 1 / len(labels) on the balanced view."""
    majority_share = _sum_weight_if(col("actual") == majority_label) / F.sum("weight")
    accuracy = when(col("test_view") == "balanced", 1 / len(labels)).otherwise(
        majority_share
    )
    return (
        _aggregate_view_weights(predictions, labels)
        .groupBy(*_VIEW_KEYS)
        .agg(F.sum("weight").alias("support"), accuracy.alias("baseline_accuracy"))
    )


def _aggregate_view_weights(predictions: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Aggregate to one weight per model, view, actual and predicted label. Unknown predictions become null."""
    predicted = when(col("predicted").isin(*labels), col("predicted")).alias(
        "predicted"
    )
    return (
        predictions.filter(col("actual").isin(*labels) & (col("filings") >= 1))
        .groupBy("model_name", "actual", predicted)
        .agg(
            count_if("in_balanced").alias("balanced"),
            count("*").alias("unique"),
            F.sum("filings").alias("weighted"),
        )
        .unpivot(
            ["model_name", "actual", "predicted"],
            list(TEST_VIEWS),
            "test_view",
            "weight",
        )
        .filter(col("weight") > 0)
    )


def _compute_class_scores(predictions: DataFrame, labels: Sequence[str]) -> DataFrame:
    def count_class(label: str) -> dict:
        is_actual = col("actual") == label
        is_predicted = col("predicted") == label
        return {
            "label": label,
            "correct": _sum_weight_if(is_actual & is_predicted),
            "support": _sum_weight_if(is_actual),
            "answers": _sum_weight_if(is_predicted),
        }

    true_positives = col("correct")
    support = col("support")
    predicted_positives = col("answers")
    scores = {
        "precision": try_divide(true_positives, predicted_positives),
        "recall": try_divide(true_positives, support),
        "f1": try_divide(2.0 * true_positives, support + predicted_positives),
    }
    class_counts = (
        _aggregate_view_weights(predictions, labels)
        .groupBy(*_VIEW_KEYS)
        .agg(explode_rows(map(count_class, labels)))
    )
    return class_counts.withColumns(scores).fillna(0.0, list(_SCORE_COLUMNS))


def _sum_weight_if(condition: Column) -> Column:
    return sum_if(condition, col("weight"))


def _weighted_mean(score_col: str) -> Column:
    return try_divide(F.sum(col(score_col) * col("support")), F.sum("support"))
