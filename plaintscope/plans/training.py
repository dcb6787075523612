"""Training stage: split the deduplicated texts, train on a balanced sample, and evaluate on the holdout set."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, lit

from plaintscope.domain import CATEGORIES, CREDIT_REPORTING
from plaintscope.operators import duplicates, metrics
from plaintscope.operators.classify import (
    LogisticClassifier,
    SupportVectorClassifier,
    TrainingSet,
    prepare_training,
)
from plaintscope.operators.prepare import clean_narratives, drop_empty_text
from plaintscope.operators.sampling import (
    TEST,
    TRAIN,
    SplitSettings,
    in_balanced_sample,
    split_and_balance,
)
from plaintscope.plans.workspace import Workspace
from plaintscope.session import run_together
from plaintscope.sources.scratch import materialize

STAGE = "training"
LEARNED_MODELS = ("logistic", "linear_svm")
ALL_MODELS = (*LEARNED_MODELS, "baseline")


def split_corpus(
    narratives: DataFrame,
    settings: SplitSettings = SplitSettings(),
    columns: Sequence[str] = duplicates.CORPUS_COLUMNS,
) -> DataFrame:
    """Return `columns` for the distinct non-empty texts, with their train/test `side` and `balanced` flag.

    Deduplicating first prevents data leakage from a form letter appearing in both the train and test sets.
    """
    return split_and_balance(
        materialize(duplicates.dedup_with_weight(narratives, columns), "corpus"),
        settings,
    )


def draw_training_sample(
    narratives: DataFrame,
    settings: SplitSettings = SplitSettings(),
    subset: DataFrame | None = None,
) -> DataFrame:
    """Return the balanced training sample from `split_corpus`, for jobs that do not need the full corpus.

    Sampling uses only the keys, and a second scan fetches the texts, so the amount of text shuffled
    and stored is bounded by the sample size regardless of corpus size. If `narratives` is not
    materialized, pass its source `subset` so that the second scan cleans only the sampled rows.
    """
    sample = split_corpus(
        narratives, settings, ("record_no", "category", "text_key")
    ).filter(in_balanced_sample(TRAIN))
    sample_ids = broadcast(sample.select("record_no"))
    if subset is None:
        sample_texts = narratives.join(sample_ids, "record_no", "left_semi")
    else:
        sample_texts = clean_narratives(
            subset.join(sample_ids, "record_no", "left_semi")
        )
    return sample.join(
        sample_texts.select("text_key", "narrative_clean").dropDuplicates(["text_key"]),
        "text_key",
    )


def build_training_set(split_df: DataFrame, stop_words: Sequence[str]) -> TrainingSet:
    """Build the vocabulary and examples from only the balanced training sample, scanning the corpus once."""
    sample = split_df.filter(in_balanced_sample(TRAIN)).select(
        "record_no", "category", "narrative_clean"
    )
    return prepare_training(materialize(sample, "training-sample"), stop_words)


def train_and_save(
    narratives: DataFrame,
    stop_words: Sequence[str],
    workspace: Workspace,
    subset: DataFrame | None = None,
) -> None:
    """Train only the logistic classifier and save it to the workspace. See `draw_training_sample` for `subset`."""
    with build_training_set(
        draw_training_sample(narratives, subset=subset), stop_words
    ) as training_set:
        classifier = LogisticClassifier.fit(training_set)
    classifier.save(workspace.spark, workspace.model_folder)


def score_narratives(narratives: DataFrame, workspace: Workspace) -> DataFrame:
    """Classify non-empty narratives with the saved model; `agrees` flags predictions that match the category."""
    predictions = LogisticClassifier.load(
        workspace.spark, workspace.model_folder
    ).predict(drop_empty_text(narratives))
    matches_category = (col("predicted") == col("category")).alias("agrees")
    return predictions.select(
        "record_no", "complaint_id", "category", "predicted", matches_category
    )


def train_and_evaluate(
    narratives: DataFrame,
    stop_words: Sequence[str],
    workspace: Workspace,
    settings: SplitSettings = SplitSettings(),
    labels: Sequence[str] = CATEGORIES,
) -> DataFrame:
    """Train both classifiers, save the logistic one, and write the reports.

    Returns metrics on the three test views for both models and a baseline that always predicts credit reporting.
    """
    spark = workspace.spark
    split_df = split_corpus(narratives, settings)
    with build_training_set(split_df, stop_words) as training_set:
        logistic, svm, _ = run_together(
            spark,
            lambda: LogisticClassifier.fit(training_set),
            lambda: SupportVectorClassifier.fit(training_set),
            lambda: workspace.publish(
                STAGE,
                duplicates=duplicates.dedup_report(narratives),
                top_templates=duplicates.top_templates(narratives),
                set_sizes=_count_split_sizes(split_df),
            ),
        )
    predictions, _ = run_together(
        spark,
        lambda: materialize(
            _build_holdout_log(split_df.filter(col("side") == TEST), logistic, svm),
            "answers",
        ),
        lambda: logistic.save(spark, workspace.model_folder),
    )
    logistic_predictions = predictions.filter(col("model_name") == "logistic")
    return workspace.publish(
        STAGE,
        summary=_evaluate_predictions(predictions, labels),
        model_comparison=metrics.compare_models(predictions, ALL_MODELS, labels),
        class_report=metrics.class_report(logistic_predictions, labels),
        confusion=metrics.compute_confusion_matrix(logistic_predictions, labels),
        top_terms=logistic.top_terms(spark),
    )["summary"]


def _count_split_sizes(split_df: DataFrame) -> DataFrame:
    return split_df.groupBy("side", "category").agg(
        count("*").alias("texts"),
        count_if("balanced").alias("balanced_texts"),
        F.sum("mult").alias("filings"),
    )


def _build_holdout_log(
    test_df: DataFrame, logistic: LogisticClassifier, svm: SupportVectorClassifier
) -> DataFrame:
    """Return every model's predictions in the long format expected by `metrics`."""
    predictions = svm.predict(
        logistic.predict(test_df).withColumnRenamed("predicted", "logistic")
    ).select(
        col("category").alias("actual"),
        col("mult").alias("filings"),
        col("balanced").alias("in_balanced"),
        "logistic",
        col("predicted").alias("linear_svm"),
        lit(CREDIT_REPORTING).alias("baseline"),
    )
    return predictions.unpivot(
        ["actual", "filings", "in_balanced"],
        list(ALL_MODELS),
        "model_name",
        "predicted",
    )


def _evaluate_predictions(predictions: DataFrame, labels: Sequence[str]) -> DataFrame:
    text_counts = metrics.evaluate_views(
        predictions.withColumn("filings", lit(1)), labels
    )
    text_counts = text_counts.select(
        "model_name", "test_view", col("support").alias("texts")
    )
    return text_counts.join(
        metrics.evaluate_views(predictions, labels).drop("support"),
        ["model_name", "test_view"],
    )
