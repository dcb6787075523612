import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from plaintscope.llm import queries
from plaintscope.llm.toxicity import (
    ToxicityModel,
    generate_counterfactuals,
    fit_toxicity,
    score_toxicity,
)
from tests.helpers import collect_rows
from tests.llm import plain
from tests.llm.plain import make_documents_df, generate_text


def make_labels_df(spark, labels):
    return spark.createDataFrame(labels, "doc_id long, toxic int")


def score_texts(spark, model, *texts):
    return [
        score
        for _, score in collect_rows(
            score_toxicity(make_documents_df(spark, enumerate(texts)), model),
            "doc_id",
            "score",
        )
    ]


@pytest.fixture(scope="module")
def biased(spark):
    """Return synthetic documents and labels where one identity term appears almost exclusively in toxic examples."""
    rng = random.Random(0)
    filler = generate_text(0, 40).split()
    examples = (
        [("gay idiot", 1)] * 60
        + [("gay", 1)] * 40
        + [("idiot", 1)] * 40
        + [("gay", 0)] * 3
    )
    examples += [("straight", 0)] * 100 + [("", 0)] * 400
    docs = [
        (doc_id, f"{' '.join(rng.sample(filler, 6))} {words}.")
        for doc_id, (words, _) in enumerate(examples)
    ]
    return make_documents_df(spark, docs), make_labels_df(
        spark, [(doc_id, toxic) for doc_id, (_, toxic) in enumerate(examples)]
    )


def test_counterfactuals_swap_whole_words_within_a_group():
    groups = [("woman", "man"), ("deaf", "blind")]
    assert list(generate_counterfactuals("A deaf Woman, many say", groups)) == [
        "a deaf man many say",
        "a blind woman many say",
    ]


def test_counterfactual_penalty_reduces_bias_and_still_flags_insults(spark, biased):
    texts = [
        "my neighbour is gay",
        "my neighbour is straight",
        "what a gay idiot",
        "“IDIOT”",
    ]
    mention_score, counterfactual_score, *_ = score_texts(
        spark, fit_toxicity(*biased, counterfactual_weight=0), *texts
    )
    assert mention_score > 0.5 > counterfactual_score
    mention_score, counterfactual_score, *insult_scores = score_texts(
        spark, fit_toxicity(*biased), *texts
    )
    assert (
        mention_score < 0.3
        and abs(mention_score - counterfactual_score) < 0.02
        and min(insult_scores) > 0.9
    )


def test_scores_edge_case_rows_and_insult_at_end_of_long_text(spark):
    docs_df = make_documents_df(
        spark, [*plain.EDGE_CASE_ROWS, (1, "fine " * 400_000 + "idiot")]
    ).withColumn("score", lit("old"))
    scored_df = score_toxicity(
        plain.with_conflicting_columns(docs_df),
        ToxicityModel({"idiot": 3, "idio*": 3}, -3),
    )
    actual = collect_rows(scored_df, "predicted", F.round("score", 3))
    assert actual == [(0, 0.047)] * len(plain.EDGE_CASE_ROWS) + [(1, 0.953)]
    plain.assert_conflicting_columns_preserved(scored_df)


@pytest.mark.parametrize(
    "labels, expected",
    [
        ([], 0.5),
        ([(9001, 0), (9002, 0), (9003, 0), (9004, None), (None, 1), (77, 1)], 0.125),
        ([(9001, 0), (9001, 1)], 0.75),
    ],
)
def test_falls_back_to_smoothed_prior_with_too_few_labels(spark, labels, expected):
    model = fit_toxicity(
        plain.with_conflicting_columns(make_documents_df(spark, plain.EDGE_CASE_ROWS)),
        make_labels_df(spark, labels),
    )
    assert score_texts(spark, model, "any text") == pytest.approx([expected], abs=1e-3)
    assert score_texts(spark, model) == []


def test_fit_respects_max_terms_and_max_examples(spark, biased):
    assert len(fit_toxicity(*biased, max_terms=1).weights) == 1
    assert fit_toxicity(*biased, max_examples=1).weights == {}


def test_held_out_f1_score(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    labels = dict(plain.read_table_rows(data_dir, "labels", "doc_id", "toxic"))
    held_out_rows = [
        row
        for row in queries.toxicity_scores(spark, data_dir).collect()
        if row.held_out and row.doc_id in labels
    ]
    true_positives = sum(row.predicted and labels[row.doc_id] for row in held_out_rows)
    assert (
        2
        * true_positives
        / sum(row.predicted + labels[row.doc_id] for row in held_out_rows)
        >= 0.95
    )
