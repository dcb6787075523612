"""Test feature extraction, classifiers and evaluation metrics."""

import random
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from plaintscope.domain import CATEGORIES
from plaintscope.operators import classify, metrics
from plaintscope.operators.classify import (
    LogisticClassifier,
    SupportVectorClassifier,
    prepare_training,
)
from plaintscope.operators.features import VocabularySettings, fit_vocabulary
from plaintscope.operators.shaping import create_literal_df
from plaintscope.plans import training
from plaintscope.session import temporary_settings
from plaintscope.sources.dataset import Dataset
from plaintscope.sources.filesystem import MissingInputError
from tests.helpers import assert_same_rows, make_narratives_df, collect_rows

KEYWORD_BY_CATEGORY = dict(
    zip(CATEGORIES, ["bureau", "collector", "escrow", "cashback"])
)


def make_documents_df(spark, texts: list[str], categories: list[str] | None = None):
    columns = {
        "record_no": range(len(texts)),
        "category": categories or ["any"] * len(texts),
        "narrative_clean": texts,
    }
    return spark.createDataFrame(pa.table(columns))


@pytest.fixture(scope="module")
def planted(spark):
    """Build a training set where each text contains random filler words and its category's keyword."""
    rng = random.Random(0)
    categories = list(CATEGORIES) * 40
    filler_words = "the bank sent late letter about money and never called back".split()
    texts = [
        " ".join(
            rng.sample([KEYWORD_BY_CATEGORY[category], *rng.sample(filler_words, 5)], 6)
        )
        for category in categories
    ]
    return prepare_training(make_documents_df(spark, texts, categories), ["the", "and"])


@pytest.fixture(scope="module")
def logistic(planted):
    return LogisticClassifier.fit(planted)


def test_tfidf_weights_match_hand_computed_values(spark):
    corpus = make_documents_df(spark, ["aa aa bb", "aa cc", "bb", "aa"])
    vocabulary = fit_vocabulary(corpus, [], VocabularySettings(min_documents=2))
    assert vocabulary.terms == ["aa", "bb"]
    raw_weights = np.array([(1 + np.log(2)) * (np.log(5 / 4) + 1), np.log(5 / 3) + 1])
    aa_weight, bb_weight = raw_weights / np.linalg.norm(raw_weights)
    unseen_df = make_documents_df(spark, ["bb zz aa aa", "zz"])
    assert_same_rows(
        vocabulary.weights(unseen_df, "record_no"),
        [(0, "aa", 2, aa_weight), (0, "bb", 1, bb_weight), (1, "", 0, 0)],
    )
    vectors = [
        row.features.toArray()
        for row in vocabulary.vectorize(unseen_df).orderBy("record_no").collect()
    ]
    assert np.allclose(vectors, [[aa_weight, bb_weight], [0, 0]])


def test_vocabulary_limits(spark):
    corpus = make_documents_df(spark, ["all most"] * 9 + ["all rare"])
    assert fit_vocabulary(corpus, []).terms == ["all most", "most"]
    assert fit_vocabulary(
        corpus, [], VocabularySettings(1, 1.0, max_terms=2)
    ).terms == ["all", "all most"]
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": 2_000}):
        assert fit_vocabulary(
            corpus, [], VocabularySettings(1, 1.0, max_terms=2)
        ).terms == ["all", "all most"]


def test_logistic_model_minimizes_l2_regularized_log_loss(planted, logistic):
    examples = planted.examples.collect()
    features = np.array([row.features.toArray() for row in examples])
    one_hot_labels = np.eye(4)[[int(row.label) for row in examples]]
    weights = logistic.model.coefficientMatrix.toArray()
    exp_logits = np.exp(features @ weights.T + logistic.model.interceptVector.toArray())
    residuals = exp_logits / exp_logits.sum(axis=1, keepdims=True) - one_hot_labels
    assert np.abs(residuals.T @ features + weights).max() < 0.01
    assert np.abs(residuals.sum(axis=0)).max() < 0.01


def test_both_models_learn_category_keywords(spark, planted, logistic):
    unseen_df = make_documents_df(
        spark,
        [f"new words {word}" for word in KEYWORD_BY_CATEGORY.values()],
        list(KEYWORD_BY_CATEGORY),
    )
    for model in (logistic, SupportVectorClassifier.fit(planted)):
        assert collect_rows(
            model.predict(unseen_df), "record_no", "predicted"
        ) == collect_rows(unseen_df, "record_no", "category")
    assert (
        dict(collect_rows(logistic.top_terms(spark, n=1), "category", "term"))
        == KEYWORD_BY_CATEGORY
    )


def test_save_and_load_preserve_predictions(spark, logistic, tmp_path):
    with pytest.raises(MissingInputError, match="saved model"):
        LogisticClassifier.load(spark, str(tmp_path))
    for _ in range(2):
        logistic.save(spark, str(tmp_path))
    texts = make_documents_df(
        spark, ["the escrow and letter", "bureau", "nothing known"]
    )
    predictions = collect_rows(
        LogisticClassifier.load(spark, str(tmp_path)).predict(texts)
    )
    assert predictions == collect_rows(logistic.predict(texts))
    assert all(
        predicted in CATEGORIES and 0.25 <= probability <= 1
        for *_, predicted, probability in predictions
    )


def test_interrupted_save_preserves_previous_model(
    spark, logistic, tmp_path, monkeypatch
):
    vocabulary = replace(logistic.vocabulary, stop_words=("a",))
    updated_model = replace(
        logistic, labels=logistic.labels[::-1], vocabulary=vocabulary
    )
    logistic.save(spark, str(tmp_path))
    for num_writes in (1, 2, 3):

        def write_then_interrupt(_, *writers):
            for write in writers[:num_writes]:
                write()
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(classify, "run_together", write_then_interrupt)
            updated_model.save(spark, str(tmp_path))
        loaded_model = LogisticClassifier.load(spark, str(tmp_path))
        assert loaded_model.labels == logistic.labels
        assert set(loaded_model.vocabulary.stop_words) == set(
            logistic.vocabulary.stop_words
        )
    updated_model.save(spark, str(tmp_path))
    loaded_model = LogisticClassifier.load(spark, str(tmp_path))
    assert (loaded_model.labels, loaded_model.vocabulary.stop_words) == (
        updated_model.labels,
        ("a",),
    )


@pytest.mark.parametrize(
    "categories", [["a", "a"], ["a", "b"]], ids=["one class", "two classes"]
)
def test_training_with_empty_vocabulary(spark, categories):
    texts = make_documents_df(spark, ["first", "second"], categories)
    training_set = prepare_training(texts, [])
    logistic = LogisticClassifier.fit(training_set)
    for model in (logistic, SupportVectorClassifier.fit(training_set)):
        assert all(
            predicted in categories
            for (predicted,) in collect_rows(model.predict(texts), "predicted")
        )
    assert collect_rows(logistic.top_terms(spark)) == []
    with pytest.raises(ValueError, match="no texts"):
        prepare_training(texts.limit(0), [])


def test_holdout_texts_do_not_leak_into_vocabulary(spark):
    split_df = spark.createDataFrame(
        pa.Table.from_pylist(
            [
                {
                    "record_no": 10 * group + n,
                    "category": "a",
                    "narrative_clean": word,
                    "side": split,
                    "balanced": balanced,
                }
                for group, (word, split, balanced) in enumerate(
                    [
                        ("seen", "train", True),
                        ("also", "train", True),
                        ("spare", "train", False),
                        ("secret", "test", True),
                    ]
                )
                for n in range(6)
            ]
        )
    )
    assert training.build_training_set(split_df, []).vocabulary.terms == [
        "also",
        "seen",
    ]


def test_duplicates_do_not_leak_across_train_test_split(spark):
    texts = [f"{first} {second}" for first in "abcde" for second in "abcde"]
    records = [
        {"narrative": f"{text} {{${amount}.00}}"}
        for text in texts
        for amount in range(4)
    ]
    split_rows = collect_rows(
        training.split_corpus(make_narratives_df(spark, records)),
        "narrative_clean",
        "side",
        "mult",
    )
    assert len({text for text, _, _ in split_rows}) == len(split_rows) == 25
    assert sum(weight for _, split, weight in split_rows if split == "test") == 20


def test_metrics_match_hand_computed_values(spark):
    prediction_log = create_literal_df(
        spark,
        [
            {
                "model_name": "m",
                "actual": actual,
                "predicted": predicted,
                "filings": filings,
                "in_balanced": False,
            }
            for actual, predicted, filings in [
                ("A", "A", 3),
                ("A", "B", 1),
                ("B", "B", 1),
                ("B", "B", 1),
            ]
        ],
    )
    assert_same_rows(
        metrics.evaluate_views(prediction_log, ["A", "B"]),
        [
            ("m", "unique", 4, 3 / 4, (2 / 3 + 4 / 5) / 2, (2 / 3 + 4 / 5) / 2),
            (
                "m",
                "weighted",
                6,
                5 / 6,
                (6 / 7 + 4 / 5) / 2,
                (4 * 6 / 7 + 2 * 4 / 5) / 6,
            ),
        ],
    )


def test_modelling_stage_outperforms_baseline_on_holdout(spark, sample_dir, workspace):
    dataset = Dataset(spark, sample_dir)
    summary = collect_rows(
        training.train_and_evaluate(dataset.narratives, dataset.stop_words, workspace)
    )
    text_counts = {(model, view): n for model, view, n, *_ in summary}
    accuracy = {(model, view): score for model, view, _, score, *_ in summary}
    assert len(summary) == 9 and accuracy["baseline", "balanced"] == 0.25
    for model in training.LEARNED_MODELS:
        assert accuracy[model, "balanced"] >= 0.75
        assert accuracy[model, "unique"] > accuracy["baseline", "unique"]
        assert (
            text_counts[model, "balanced"]
            < text_counts[model, "unique"]
            == text_counts[model, "weighted"]
        )
    report_names = {
        path.name for path in Path(workspace.path("reports", training.STAGE)).iterdir()
    }
    assert report_names >= {
        "duplicates",
        "set_sizes",
        "class_report",
        "confusion",
        "top_terms",
        "summary",
    }
    matches = [
        agrees
        for (agrees,) in collect_rows(
            training.score_narratives(dataset.narratives, workspace), "agrees"
        )
    ]
    assert sum(matches) / len(matches) >= 0.7


def test_training_partitions_are_capped_until_full_to_limit_gradient_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(classify, "_TEXTS_PER_TASK", 1)
    examples = prepare_training(
        make_documents_df(spark, ["late fee"] * 40), []
    ).examples
    assert (examples.rdd.getNumPartitions(), examples.count()) == (5, 40)
    assert [
        classify._num_training_tasks(num_texts) for num_texts in (400_000, 2_000_000)
    ] == [5, 20]
