"""Sampling, text features and classifiers for predicting a complaint's category from its narrative."""

from pyspark.sql import DataFrame, SparkSession

from plaintscope.operators import features
from plaintscope.operators.classify import LogisticClassifier, SupportVectorClassifier
from plaintscope.operators.duplicates import CORPUS_COLUMNS, dedup_with_weight
from plaintscope.operators.features import Vocabulary
from plaintscope.operators.sampling import TEST, TRAIN, in_balanced_sample
from plaintscope.operators.updates import new_texts
from plaintscope.plans import training
from plaintscope.plans.workspace import Workspace
from plaintscope.sources.dataset import Dataset
from plaintscope.sources.scratch import materialize

_TEXT_COLUMNS = ("record_no", "category", "mult", "side")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the distinct texts 80/20 into training and test sets, stratified by category."""
    return training.split_corpus(Dataset(spark, data_dir).narratives).select(
        *_TEXT_COLUMNS
    )


def balanced_training_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct texts with a class-balanced sample of the training split flagged as `chosen`."""
    return _build_balanced_sample(Dataset(spark, data_dir), TRAIN)


def balanced_test_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct texts with a class-balanced sample of the test split flagged as `chosen`."""
    return _build_balanced_sample(Dataset(spark, data_dir), TEST)


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and return the unigram and bigram vocabulary of all distinct texts, with IDF values."""
    return _fit_and_reload_vocabulary(Dataset(spark, data_dir)).to_frame(spark)


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute normalized TF-IDF weights for each distinct text."""
    data = Dataset(spark, data_dir)
    corpus = _build_corpus(data)
    return features.fit_vocabulary(corpus, data.stop_words).weights(corpus, "record_no")


def tfidf_unseen_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for newly published narratives using the saved vocabulary fitted on the export."""
    data = Dataset(spark, data_dir)
    return _fit_and_reload_vocabulary(data).weights(
        new_texts(data.updates, data.product_rules), "update_no"
    )


def logistic_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a logistic regression model and predict the most probable category for each distinct text."""
    data = Dataset(spark, data_dir)
    split = training.split_corpus(data.narratives)
    with training.build_training_set(split, data.stop_words) as training_set:
        classifier = LogisticClassifier.fit(training_set)
    return classifier.predict(split).select(*_TEXT_COLUMNS, "predicted", "probability")


def linear_svm_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a linear SVM and predict the category for each distinct text."""
    data = Dataset(spark, data_dir)
    split = training.split_corpus(data.narratives)
    with training.build_training_set(split, data.stop_words) as training_set:
        classifier = SupportVectorClassifier.fit(training_set)
    return classifier.predict(split).select(*_TEXT_COLUMNS, "predicted")


def top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a report of the twenty most predictive terms per category and read it back."""
    data = Dataset(spark, data_dir)
    sample = training.draw_training_sample(data.narratives, subset=data.subset)
    with training.build_training_set(sample, data.stop_words) as training_set:
        classifier = LogisticClassifier.fit(training_set)
    return Workspace.temporary(spark).publish(
        training.STAGE, top_terms=classifier.top_terms(spark)
    )["top_terms"]


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all narratives with the reloaded classifier; `agrees` flags predictions matching the filed category."""
    data = Dataset(spark, data_dir)
    workspace = Workspace.temporary(spark)
    narratives = materialize(
        data.narratives.select(*CORPUS_COLUMNS, "text_key"), "cleaned-texts"
    )
    training.train_and_save(narratives, data.stop_words, workspace)
    return training.score_narratives(narratives, workspace)


def train_category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full modelling stage and return holdout metrics for both classifiers and the baseline."""
    data = Dataset(spark, data_dir)
    workspace = Workspace.temporary(spark)
    return training.train_and_evaluate(
        _materialize_narratives(data, workspace), data.stop_words, workspace
    )


def _build_balanced_sample(data: Dataset, split_name: str) -> DataFrame:
    is_sampled = in_balanced_sample(split_name).alias("chosen")
    return training.split_corpus(data.narratives).select(
        "record_no", "category", "side", is_sampled
    )


def _build_corpus(data: Dataset) -> DataFrame:
    return materialize(dedup_with_weight(data.narratives), "corpus")


def _fit_and_reload_vocabulary(data: Dataset) -> Vocabulary:
    folder = Workspace.temporary(data.spark).path("vocabulary")
    features.fit_vocabulary(_build_corpus(data), data.stop_words).save(
        data.spark, folder
    )
    return Vocabulary.load(data.spark, folder)


def _materialize_narratives(data: Dataset, workspace: Workspace) -> DataFrame:
    workspace.narratives.write(data.narratives)
    return workspace.narratives.read()
