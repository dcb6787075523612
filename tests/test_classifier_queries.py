"""End-to-end tests of the classifier queries on synthetic complaints where one keyword determines the category."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.ml import Estimator
from pyspark.sql import DataFrameWriter

from plaintscope.domain import CATEGORIES
from plaintscope.queries import modelling, streams
from tests import awkward
from tests.helpers import (
    make_complaint_table,
    collect_rows,
    fetch_sql_rows,
    make_update_table,
    write_tables,
)

KEYWORD_BY_CATEGORY = dict(
    zip(CATEGORIES, ["bureau", "collector", "escrow", "cashback"])
)
FILLER_WORDS = "the bank sent late letter about money and never called back".split()
N_SYNTHETIC_RECORDS = 200
EDGE_CASE_RECORDS = [
    {"narrative": None},
    {"narrative": "XXXX"},
    {"narrative": "zzz qqq", "complaint_id": None},
    {"narrative": "ZZZ, qqq!", "complaint_id": "1", "product": "Mortgage"},
    {"narrative": "escrow", "product": None},
]


def generate_synthetic_records(rng: random.Random, n: int) -> list[dict]:
    return [
        {
            "product": category,
            "narrative": " ".join(
                rng.sample(
                    [KEYWORD_BY_CATEGORY[category], *rng.sample(FILLER_WORDS, 6)], 7
                )
            ),
        }
        for category in rng.choices(CATEGORIES, weights=[3, 1, 1, 1], k=n)
    ]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    rng = random.Random(0)
    complaints = make_complaint_table(
        generate_synthetic_records(rng, N_SYNTHETIC_RECORDS) + EDGE_CASE_RECORDS
    )
    updates = [
        {"update_no": n, **record}
        for n, record in enumerate(
            generate_synthetic_records(rng, 20) + EDGE_CASE_RECORDS[:2]
        )
    ]
    tables = {
        "complaints": complaints,
        "complaint_updates": make_update_table(updates * 2),
        **awkward.build_lookup_tables(),
    }
    return write_tables(tmp_path_factory.mktemp("planted"), **tables)


@pytest.fixture
def stored_rows(monkeypatch):
    """Return a function that lists the row count of each written Parquet table containing a given column."""
    tables = []

    def spy_on_write(write):
        def write_and_capture(writer, path, **options):
            write(writer, path, **options)
            if part_files := list(Path(path.removeprefix("file:")).rglob("*.parquet")):
                tables.append(pq.read_table(part_files))

        return write_and_capture

    for method in ("parquet", "save"):
        monkeypatch.setattr(
            DataFrameWriter, method, spy_on_write(getattr(DataFrameWriter, method))
        )
    return lambda column: [
        len(table) for table in tables if column in table.column_names
    ]


@pytest.fixture(scope="module")
def sample_size(spark, data_dir) -> int:
    return modelling.balanced_training_sample(spark, data_dir).filter("chosen").count()


@pytest.mark.parametrize(
    "query", [modelling.logistic_predictions, modelling.linear_svm_predictions]
)
def test_labels_all_texts_and_predicts_holdout_correctly(spark, data_dir, query):
    predictions = collect_rows(
        query(spark, data_dir), "record_no", "side", "category", "predicted"
    )
    assert [row[0] for row in predictions] == sorted(
        row[0] for row in fetch_sql_rows(data_dir, "dedup_with_weight")
    )
    assert all(predicted in CATEGORIES for *_, predicted in predictions)
    holdout = [
        (actual, predicted)
        for n, split, actual, predicted in predictions
        if split == "test" and n <= N_SYNTHETIC_RECORDS
    ]
    assert len(holdout) > 30 and all(
        actual == predicted for actual, predicted in holdout
    )


def test_category_keywords_rank_first(spark, data_dir):
    terms = collect_rows(modelling.top_terms(spark, data_dir))
    assert len(terms) == 80
    assert {
        category: term for category, rank, term, _ in terms if rank == 1
    } == KEYWORD_BY_CATEGORY
    assert not {word for _, _, term, _ in terms for word in term.split()} & set(
        awkward.STOP_WORDS
    )


def test_saved_model_predicts_same_label_for_duplicates(spark, data_dir):
    *synthetic_rows, original, duplicate = collect_rows(
        modelling.score_with_saved_model(spark, data_dir),
        "record_no",
        "predicted",
        "agrees",
    )
    assert len(synthetic_rows) == N_SYNTHETIC_RECORDS and all(
        agrees for *_, agrees in synthetic_rows
    )
    assert original[1] == duplicate[1]


def test_redelivered_narratives_are_labelled_once(spark, data_dir):
    predictions = collect_rows(
        streams.stream_classify_narratives(spark, data_dir),
        "update_no",
        "category",
        "predicted",
    )
    assert [update_no for update_no, _, _ in predictions] == list(range(20))
    assert all(actual == predicted for _, actual, predicted in predictions)


@pytest.mark.parametrize(
    "query",
    [
        modelling.linear_svm_predictions,
        modelling.train_category_classifier,
        modelling.score_with_saved_model,
        streams.stream_classify_narratives,
        modelling.logistic_predictions,
        modelling.top_terms,
    ],
)
def test_shuffled_examples_are_cached_until_training_ends(
    spark, data_dir, query, monkeypatch, capsys
):
    fit_inputs = []

    def explain_and_interrupt(_, examples):
        fit_inputs.append(examples)
        examples.select("label", "features").explain()
        raise InterruptedError

    monkeypatch.setattr(Estimator, "fit", explain_and_interrupt)
    with pytest.raises(InterruptedError):
        query(spark, data_dir)
    _, *plans = capsys.readouterr().out.split("== Physical Plan ==")
    assert len(plans) == len(fit_inputs)
    assert not any(
        "Exchange" in plan.partition("InMemoryRelation")[0] for plan in plans
    )
    fit_inputs[0].select("label", "features").explain()
    assert "InMemoryRelation" not in capsys.readouterr().out


def test_scoring_materializes_cleaned_texts_and_sample_once(
    spark, data_dir, sample_size, stored_rows
):
    modelling.score_with_saved_model(spark, data_dir)
    assert stored_rows("narrative_clean") == [
        len(fetch_sql_rows(data_dir, "build_narratives")),
        sample_size,
    ]
    assert stored_rows("narrative") == []


def test_stream_materializes_only_sample_and_required_columns(
    spark, data_dir, sample_size, stored_rows
):
    streams.stream_classify_narratives(spark, data_dir)
    assert stored_rows("narrative_clean") == [sample_size]
    assert stored_rows("company") == []


def test_top_terms_materializes_only_sampled_texts(
    spark, data_dir, sample_size, stored_rows
):
    modelling.top_terms(spark, data_dir)
    assert stored_rows("narrative_clean") == [sample_size]
