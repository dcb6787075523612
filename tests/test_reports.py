"""Hand-computed cases for null handling and denominators, where the reference SQL could share a bug with the code."""

import pytest

from plaintscope.domain import CREDIT_REPORTING, MORTGAGE
from plaintscope.operators import outcomes, quality, trends
from plaintscope.operators.shaping import create_literal_df, preaggregate_counts
from plaintscope.queries.quality import type_profile
from plaintscope.sources.dataset import Dataset
from tests.helpers import (
    make_complaint_table,
    make_facts_df,
    make_narratives_df,
    collect_rows,
    write_tables,
)


def test_denominator_includes_unlisted_responses(spark):
    records = [{"response": response} for response in ("Closed", "stray", None)]
    records.append({"product": MORTGAGE, "response": "stray"})
    assert collect_rows(
        outcomes.compute_response_mix(make_facts_df(spark, records), "category")
    ) == [
        (CREDIT_REPORTING, "Closed", 1, 50.0),
        (MORTGAGE, "Closed", 0, 0.0),
    ]


def test_top_companies_breaks_ties_by_code_point(spark):
    facts = make_facts_df(
        spark,
        [{"company": name} for name in ("b", "É", "Z", "a", "a", None, None, None)],
    )
    top_companies = trends.top_companies(facts, {"Z": "Zed"}, n=3)
    assert collect_rows(top_companies) == [
        (1, "a", 2, False),
        (2, "Z", 1, True),
        (3, "b", 1, False),
    ]


@pytest.mark.parametrize(
    "report",
    [
        trends.monthly_volume,
        trends.top_companies,
        outcomes.compute_response_mix_by_narrative,
    ],
)
def test_preaggregated_facts_produce_same_report(spark, awkward_dir, report):
    facts = Dataset(spark, awkward_dir).facts
    preaggregated = preaggregate_counts(
        facts, "category", "year_month", "company", "response", "has_narrative"
    )
    assert collect_rows(report(preaggregated)) == collect_rows(report(facts))


def test_type_profile(spark, tmp_path):
    records = [
        {
            "complaint_id": " 12.0",
            "date_received": "20240305",
            "date_sent": "20240305",
            "zip_code": "02301",
        },
        {
            "complaint_id": "-3",
            "date_received": "2024-03-05T10:00",
            "date_sent": None,
            "zip_code": "023XX",
        },
    ]
    data_dir = write_tables(tmp_path, complaints=make_complaint_table(records))
    profile = {row[0]: row[1:] for row in collect_rows(type_profile(spark, data_dir))}
    assert len(profile) == 16
    assert profile["complaint_id"] == (2, 2, 0, "integer")
    assert profile["date_received"] == (2, 1, 2, "timestamp")
    assert profile["date_sent"] == (1, 1, 1, "integer")
    assert profile["zip_code"] == (2, 1, 0, "text")
    assert profile["tags"] == (0, 0, 0, "text")


def test_cleaning_examples_fall_back_to_any_narrative_when_none_contains_an_amount(
    spark,
):
    narratives = make_narratives_df(
        spark, [{"narrative": f"line\nnumber {n}"} for n in range(5)]
    )
    assert collect_rows(
        quality.get_cleaning_examples(narratives, n=2), "kind", "original_preview"
    ) == [
        ("money", "line number 0"),
        ("money", "line number 1"),
    ]


def test_reconciliation_reports_category_differences_when_totals_match(spark):
    expected = create_literal_df(
        spark, [{"category": "a", "rows": 2}, {"category": "b", "rows": 3}]
    )
    actual = create_literal_df(
        spark, [{"category": "a", "rows": 2}, {"category": "c", "rows": 3}]
    )
    assert collect_rows(quality.reconcile_counts(expected, [actual], ["a", "d"])) == [
        ("TOTAL", 5, 5, "OK"),
        ("a", 2, 2, "OK"),
        ("b", 3, 0, "DIFF"),
        ("c", 0, 3, "DIFF"),
        ("d", 0, 0, "OK"),
    ]
