"""Test each duplicate definition against hand-computed results on one input that distinguishes them all."""

import pytest

from plaintscope.domain import CREDIT_REPORTING, DEBT_COLLECTION, MORTGAGE
from plaintscope.operators import duplicates, marts
from tests.helpers import (
    assert_same_rows,
    make_facts_df,
    make_narratives_df,
    collect_rows,
)

FILINGS = [
    (CREDIT_REPORTING, 2023, "Alpha {$1.00}"),
    (CREDIT_REPORTING, 2023, "ALPHA XXXX {$2.00}!"),
    (CREDIT_REPORTING, 2024, "alpha\n{$3.00}"),
    (DEBT_COLLECTION, 2023, "beta"),
    (CREDIT_REPORTING, 2024, "beta"),
    (CREDIT_REPORTING, 2024, "XXXX"),
    (CREDIT_REPORTING, 2024, "123"),
    (MORTGAGE, 2024, "gamma"),
]


@pytest.fixture
def narratives(spark):
    records = [
        {"product": product, "date_received": f"{year}-05-01", "narrative": text}
        for product, year, text in FILINGS
    ]
    return make_narratives_df(spark, records)


def test_training_dedup_keeps_first_record_across_categories(narratives):
    assert collect_rows(
        duplicates.dedup_with_weight(narratives),
        "record_no",
        "category",
        "narrative_clean",
        "mult",
    ) == [
        (1, CREDIT_REPORTING, "alpha moneyamt", 3),
        (4, DEBT_COLLECTION, "beta", 2),
        (8, MORTGAGE, "gamma", 1),
    ]
    assert_same_rows(
        duplicates.dedup_report(narratives),
        [
            (CREDIT_REPORTING, 4, 3, 1, 75, 100),
            (DEBT_COLLECTION, 1, 0, 1, 0, 0),
            (MORTGAGE, 1, 0, 1, 0, 0),
            ("TOTAL", 6, 3, 3, 50, 100),
        ],
    )


def test_template_flags_are_scoped_to_category_and_include_empty_texts(narratives):
    assert collect_rows(
        duplicates.template_flags(narratives),
        "record_no",
        "templated_global",
        "templated_within",
    ) == [
        (1, True, True),
        (2, True, True),
        (3, True, False),
        (5, False, False),
        (6, True, True),
        (7, True, True),
    ]


def test_trend_counts_duplicates_outside_reported_years(narratives):
    assert_same_rows(
        duplicates.templated_trend(narratives, first_year=2024),
        [(2024, 4, 3, 2, 2, 75, 50)],
    )


def test_dashboard_status_counts_duplicates_across_categories(narratives):
    statuses = [
        status
        for _, status in collect_rows(
            duplicates.narrative_status(narratives), "record_no", "status"
        )
    ]
    assert statuses == ["templated"] * 5 + ["empty_after_cleaning"] * 2 + ["unique"]


def test_compare_definitions(narratives):
    assert collect_rows(duplicates.compare_definitions(narratives)) == [
        (2023, 2, 0, 1, 2, 2, 2),
        (2024, 4, 2, 2, 3, 2, 2),
    ]


def test_duplicate_detection_compares_full_text(spark):
    prefix = "word " * 20_000
    narratives = make_narratives_df(
        spark, [{"narrative": prefix + suffix} for suffix in ("one", "two", "two")]
    )
    assert collect_rows(
        duplicates.text_multiplicity(narratives), "record_no", "copies"
    ) == [(1, 1), (2, 2), (3, 2)]
    assert collect_rows(duplicates.top_templates(narratives, width=4)) == [
        (1, 2, "word ..."),
        (2, 1, "word ..."),
    ]


def test_null_and_duplicate_ids(spark):
    records = [
        {"complaint_id": "12", "company": "A"},
        {"complaint_id": "12.0", "company": "B", "narrative": "once"},
        {"complaint_id": "0012", "company": "B", "narrative": "twice"},
        {"complaint_id": None, "company": "C", "narrative": "twice"},
        {"complaint_id": None, "company": "C"},
    ]
    facts = make_facts_df(spark, records)
    status = duplicates.narrative_status(make_narratives_df(spark, records))
    assert collect_rows(
        marts.with_templated_status(facts, status), "record_no", "templated_status"
    ) == [
        (1, "unique"),
        (2, "unique"),
        (3, "unique"),
        (4, "narrative_unmatched"),
        (5, "no_narrative"),
    ]
    assert collect_rows(
        marts.templated_cube(status, facts), "company", "is_templated", "n"
    ) == [
        (None, True, 1),
        ("A", False, 1),
        ("A", True, 1),
        ("B", False, 2),
        ("B", True, 2),
    ]
