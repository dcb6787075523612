import pytest
from pyspark.sql.functions import lit

from plaintscope.llm import queries
from plaintscope.llm.language import (
    fit_languages,
    identify_languages,
    filter_identified,
)
from tests.helpers import collect_rows
from tests.llm import plain
from tests.llm.plain import make_documents_df, generate_text

# Three synthetic languages; two of them share half their letters.
ALPHABETS = {"aa": "aeioukltmn", "bb": "aeioupqrsv", "cc": "абвгдежзик"}


def generate_multilingual_text(seed, **n_words):
    return " ".join(
        generate_text(f"{seed}{language}", n, ALPHABETS[language])
        for language, n in n_words.items()
    )


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (generate_multilingual_text(seed, **{language: 300}), language)
        for language in ALPHABETS
        for seed in range(20)
    ]
    examples += [(None, "aa"), ("no label", None)]
    return fit_languages(spark.createDataFrame(examples, "text string, lang string"))


def test_identifies_languages_and_proportions(spark, model):
    docs = [
        (1, generate_multilingual_text("x", aa=200)),
        (2, generate_multilingual_text("x", aa=60, bb=140)),
        (3, generate_multilingual_text("x", aa=40, bb=60, cc=100)),
        (4, generate_multilingual_text("x", bb=200, cc=1)),
        (5, generate_multilingual_text("x", aa=40_000, cc=160_000)),
    ]
    predictions = (
        identify_languages(make_documents_df(spark, docs), model)
        .orderBy("doc_id")
        .collect()
    )
    expected = [
        {"aa": 1},
        {"aa": 0.3, "bb": 0.7},
        {"aa": 0.2, "bb": 0.3, "cc": 0.5},
        {"bb": 1},
        {"aa": 0.2, "cc": 0.8},
    ]
    assert [row.lang_pred for row in predictions] == ["aa", "bb", "cc", "bb", "cc"]
    for row, shares in zip(predictions, expected):
        assert row.lang_shares == pytest.approx(shares, abs=0.03)
        assert row.score == pytest.approx(max(shares.values()), abs=0.03)


def test_edge_case_rows(spark, model):
    predictions = identify_languages(
        make_documents_df(spark, plain.EDGE_CASE_ROWS).withColumn("score", lit("old")),
        model,
    ).collect()
    assert len(predictions) == len(plain.EDGE_CASE_ROWS)
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in ALPHABETS and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.lang_shares) == ("und", 0, {})


def test_ties_are_broken_by_language_name(spark):
    tied_model = fit_languages(
        spark.createDataFrame(
            [("la le", "y"), ("la le", "x")], "text string, lang string"
        )
    )
    assert collect_rows(
        identify_languages(make_documents_df(spark, [(1, "la")]), tied_model),
        "lang_pred",
        "score",
    ) == [("x", 0.5)]


def test_filter_keeps_identified_rows_unchanged(spark, model):
    docs = [
        (1, generate_multilingual_text("y", aa=50)),
        (2, generate_multilingual_text("y", aa=50, cc=50)),
        (3, "1 2 3 — €"),
        (4, None),
    ]
    filtered_df = filter_identified(
        plain.with_conflicting_columns(make_documents_df(spark, docs)), model
    )
    assert collect_rows(filtered_df, "doc_id", "text") == docs[
        :1
    ] and filtered_df.columns == ["doc_id", "text", *plain.INTERNAL_COLUMN_NAMES]
    plain.assert_conflicting_columns_preserved(filtered_df)


def test_empty_tables(spark, model):
    assert collect_rows(identify_languages(make_documents_df(spark, []), model)) == []
    empty_model = fit_languages(
        make_documents_df(spark, []).withColumn("lang", lit("aa"))
    )
    assert collect_rows(
        identify_languages(make_documents_df(spark, [(1, "text")]), empty_model),
        "lang_pred",
        "score",
    ) == [("und", 0)]


def test_held_out_accuracy(spark, sample_dir):
    labels = dict(plain.read_table_rows(sample_dir, "documents", "doc_id", "lang"))
    predictions = queries.document_languages(spark, sample_dir).collect()
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert (
        len(predictions) == len(labels)
        and len(is_correct) > len(labels) / 5
        and sum(is_correct) >= 0.97 * len(is_correct)
    )
