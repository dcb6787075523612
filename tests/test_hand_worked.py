"""Test reports against hand-computed values for eight in-scope complaints and six logged predictions."""

import math

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from plaintscope.domain import CREDIT_CARD, CREDIT_REPORTING, DEBT_COLLECTION, MORTGAGE
from plaintscope.queries import duplicates, evaluation, quality, trends
from tests import awkward
from tests.helpers import assert_same_rows, make_complaint_table, write_tables

BUREAU, BUREAU_NAME = next(iter(awkward.BUREAUS.items()))
PAID = "Closed with monetary relief"
EXPLAINED = "Closed with explanation"

COLUMNS = (
    "complaint_id",
    "date_received",
    "product",
    "company",
    "response",
    "timely",
    "narrative",
)
COMPLAINTS = [
    ("12", "2024-01-10", MORTGAGE, "Bank", PAID, "Yes", "Fix it"),
    ("12.0", "2024-01-20", MORTGAGE, "Bank", EXPLAINED, "No", "own words!"),
    ("13", "2024-02-01", MORTGAGE, "Bank", "In progress", None, "XX"),
    ("x", "2024-12-31T23:30:00-05:00", MORTGAGE, "bank", None, "yes", None),
    (None, "2023-02-30", MORTGAGE, None, EXPLAINED, "Yes", " "),
    ("14", None, CREDIT_REPORTING, BUREAU, EXPLAINED, "Yes", "fix it, XXXX"),
    ("15", "2026-03-01", CREDIT_REPORTING, BUREAU, EXPLAINED, "<<MISSING>>", None),
    ("16", "", CREDIT_REPORTING, BUREAU, PAID, "Yes", None),
    ("17", "2024-01-01", "Not under study", "Bank", PAID, "Yes", "own words!"),
]

# Actual label, predicted label, filing count, and whether the text is in the balanced sample.
EXPECTED_ROWS = [
    (CREDIT_REPORTING, CREDIT_REPORTING, 6, True),
    (CREDIT_REPORTING, MORTGAGE, 1, False),
    (CREDIT_REPORTING, None, 1, False),
    (MORTGAGE, MORTGAGE, 2, True),
    (MORTGAGE, CREDIT_CARD, 0, True),
    ("No category", MORTGAGE, 9, True),
]


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    prediction_log = pa.table(
        dict(
            zip(("actual", "predicted", "filings", "in_balanced"), zip(*EXPECTED_ROWS))
        )
    )
    data_dir = write_tables(
        tmp_path_factory.mktemp("hand-worked"),
        complaints=make_complaint_table(
            dict(zip(COLUMNS, values)) for values in COMPLAINTS
        ),
        holdout_log=prediction_log.append_column("text_no", [range(6)]).append_column(
            "model_name", [["logistic"] * 6]
        ),
        **awkward.build_lookup_tables(),
    )
    return lambda query: query(spark, data_dir)


def test_value_profile(report):
    assert_same_rows(
        report(quality.value_profile).filter(
            col("column_name").isin("timely", "outcome3")
        ),
        [
            ("timely", "Yes", 4, 50.0, 4),
            ("timely", "<<MISSING>>", 2, 25.0, 4),
            ("timely", "No", 1, 12.5, 4),
            ("timely", "yes", 1, 12.5, 4),
            ("outcome3", "No relief", 4, 50.0, 3),
            ("outcome3", "Monetary relief", 2, 25.0, 3),
            ("outcome3", "<<MISSING>>", 2, 25.0, 3),
        ],
    )


def test_date_audit(report):
    assert_same_rows(
        report(quality.date_audit),
        [
            ("date_received", MORTGAGE, 5, 0, 1, 1, 4),
            ("date_received", CREDIT_REPORTING, 3, 1, 1, 2, 1),
            ("date_received", "TOTAL", 8, 1, 2, 3, 5),
            ("date_sent", MORTGAGE, 5, 5, 0, 5, 0),
            ("date_sent", CREDIT_REPORTING, 3, 3, 0, 3, 0),
            ("date_sent", "TOTAL", 8, 8, 0, 8, 0),
        ],
    )


def test_year_reconciliation(report):
    assert_same_rows(
        report(quality.year_reconciliation),
        [
            (MORTGAGE, 2023, 0, 1, -1, False),
            (MORTGAGE, 2024, 3, 4, -1, False),
            (MORTGAGE, 2025, 1, 0, 1, False),
            (CREDIT_REPORTING, 2026, 1, 1, 0, True),
        ],
    )


def test_key_health(report):
    assert_same_rows(
        report(quality.key_health),
        [
            ("facts", 8, 1, False, 2, 5, 1, False),
            ("narratives", 4, 0, False, 0, 3, 1, False),
        ],
    )


def test_missing_profile(report):
    all_null_columns = "date_sent sub_product issue sub_issue public_response state zip_code tags submitted_via".split()
    missing_counts = dict.fromkeys(all_null_columns, 8) | dict.fromkeys(
        ["date_received", "year", "year_month"], 3
    )
    missing_counts |= {
        "complaint_id": 2,
        "company": 1,
        "response": 1,
        "timely": 1,
        "product": 0,
        "category": 0,
    }
    assert_same_rows(
        report(quality.missing_profile),
        [(name, n, 12.5 * n) for name, n in missing_counts.items()],
    )


def test_narrative_length_summary(report):
    assert_same_rows(
        report(quality.narrative_length_summary),
        [
            (MORTGAGE, 3, 6.0, 4.0, 2, 4.0, 6.0, 8.0, 10),
            (CREDIT_REPORTING, 1, 12.0, None, 12, 12.0, 12.0, 12.0, 12),
            ("TOTAL", 4, 7.5, math.sqrt(59 / 3), 2, 5.0, 8.0, 10.5, 12),
        ],
    )


def test_seasonal_profile(report):
    january = (MORTGAGE, 1, 2, (200 / 3 + 100) / 2)
    february = (MORTGAGE, 2, 1, 100 / 3)
    assert_same_rows(report(trends.seasonal_profile), [january, february])


def test_company_scorecard(report):
    assert_same_rows(
        report(duplicates.company_scorecard),
        [
            ("Bank", None, 3, 2, 1, 0.5, 0.5, 1 / 3),
            ("bank", None, 1, 0, 0, None, None, 0.0),
            (BUREAU, BUREAU_NAME, 3, 1, 1, 1.0, 1 / 3, 2 / 3),
        ],
    )


def test_class_report(report):
    absent_labels = (CREDIT_CARD, DEBT_COLLECTION)
    assert_same_rows(
        report(evaluation.class_report).drop("model_name"),
        [
            *[
                (view, label, 0.0, 0.0, 0.0, 0)
                for view in ("unique", "weighted")
                for label in absent_labels
            ],
            ("unique", CREDIT_REPORTING, 1.0, 1 / 3, 1 / 2, 3),
            ("unique", MORTGAGE, 1 / 2, 1.0, 2 / 3, 1),
            ("unique", "macro avg", 3 / 8, 1 / 3, 7 / 24, 4),
            ("unique", "weighted avg", 7 / 8, 1 / 2, 13 / 24, 4),
            ("weighted", CREDIT_REPORTING, 1.0, 3 / 4, 6 / 7, 8),
            ("weighted", MORTGAGE, 2 / 3, 1.0, 4 / 5, 2),
            ("weighted", "macro avg", 5 / 12, 7 / 16, 29 / 70, 10),
            ("weighted", "weighted avg", 14 / 15, 4 / 5, 148 / 175, 10),
        ],
    )


def test_confusion_cells(report):
    cells = (
        report(evaluation.confusion_cells)
        .filter("test_view = 'weighted'")
        .drop("model_name", "test_view")
    )
    labels = (CREDIT_REPORTING, MORTGAGE, CREDIT_CARD, DEBT_COLLECTION)
    assert_same_rows(
        cells,
        [
            *[
                (CREDIT_REPORTING, label, weight, weight / 7)
                for label, weight in zip(labels, (6, 1, 0, 0))
            ],
            *[
                (MORTGAGE, label, weight, weight / 2)
                for label, weight in zip(labels, (0, 2, 0, 0))
            ],
            *[(actual, label, 0, None) for actual in labels[2:] for label in labels],
        ],
    )


def test_majority_baseline(report):
    assert_same_rows(
        report(evaluation.majority_baseline),
        [
            ("logistic", "balanced", 2, 0.25),
            ("logistic", "unique", 4, 0.75),
            ("logistic", "weighted", 10, 0.8),
        ],
    )
