"""Test the campaign register, growth by dimension and publication lag against hand-computed values."""

from datetime import datetime

import pytest

from plaintscope.domain import CREDIT_REPORTING, MORTGAGE
from plaintscope.operators.growth import compute_growth_by_dimension
from plaintscope.operators.publication import compute_publication_lag
from plaintscope.plans import preparation
from plaintscope.plans.campaign_register import build_register
from plaintscope.sources.filesystem import MissingInputError
from tests.helpers import (
    make_complaint_table,
    make_facts_df,
    make_narratives_df,
    collect_rows,
    make_subset_df,
    make_update_table,
)

RELIEF = "Closed with monetary relief"
EXPLAINED = "Closed with explanation"


def test_campaign_register(spark, workspace):
    with pytest.raises(MissingInputError):
        build_register(workspace)
    columns = (
        "complaint_id",
        "narrative",
        "company",
        "state",
        "date_received",
        "response",
    )
    records = [
        ("7", "Fix it XXXX", "a", "NY", "2024-05-01", RELIEF),
        ("007", "FIX IT!", "B", "ny", "2023-12-31", EXPLAINED),
        (None, "fix it", None, None, "2024-05-09", "In progress"),
        ("8", "fix  it", None, "NY", "2023-12-01", None),
        ("9", "Undated", None, None, None, None),
        ("9", "undated", None, None, "soon", None),
        ("10", "filed once", "B", "TX", "2024-01-01", RELIEF),
        ("11", "XXXX", "B", "TX", "2024-01-01", RELIEF),
        ("12", "XX/XX", "B", "TX", "2024-01-01", RELIEF),
    ]
    preparation.store_tables(
        make_subset_df(spark, [dict(zip(columns, record)) for record in records]),
        workspace,
    )
    assert collect_rows(build_register(workspace)) == [
        (1, "fix it", 4, 2, 2, 2, "B", "2023-12", "2024-05", "2023-12", 2, 0.5),
        (5, "undated", 2, 1, 0, 0, None, None, None, None, 0, None),
    ]
    preparation.store_tables(make_subset_df(spark, []), workspace)
    assert collect_rows(build_register(workspace)) == []


def test_growth_with_custom_years_and_dimensions(spark):
    records = [
        {"date_received": "2019-01-01", "state": "NY"},
        {"date_received": "2020-01-01", "state": "NY", "narrative": "form letter"},
        {"date_received": "2021-01-01", "state": None, "narrative": "Form letter."},
        {"date_received": "2021-01-01", "state": "<<MISSING>>"},
        {"date_received": "2019-01-01", "state": "TX", "product": MORTGAGE},
        {"date_received": "2021-01-01", "state": "TX", "product": MORTGAGE},
    ]
    facts_df = make_facts_df(spark, records)
    narratives_df = make_narratives_df(spark, records)
    assert collect_rows(
        compute_growth_by_dimension(
            facts_df, narratives_df, 2019, 2021, ["state", "templated_status", "state"]
        )
    ) == [
        (CREDIT_REPORTING, "state", "<<MISSING>>", 0, 2, 2, None, 2.0),
        (CREDIT_REPORTING, "state", "NY", 1, 0, -1, 0.0, -1.0),
        (CREDIT_REPORTING, "templated_status", "no_narrative", 1, 1, 0, 1.0, 0.0),
        (CREDIT_REPORTING, "templated_status", "templated", 0, 1, 1, None, 1.0),
        (MORTGAGE, "state", "TX", 1, 1, 0, 1.0, None),
        (MORTGAGE, "templated_status", "no_narrative", 1, 1, 0, 1.0, None),
    ]


def test_publication_lag(spark):
    export_table = make_complaint_table(
        [
            {"narrative": "there from the start", "product": "Student loan"},
            {},
            {"narrative": " "},
            {"complaint_id": "2", "narrative": "not the first record of its id"},
            {"date_received": "2024-04-01"},
            {"date_received": None},
        ]
    )
    columns = ("update_no", "published_at", "complaint_id", "narrative")
    update_rows = [
        (1, datetime(2024, 6, 1), "1", "still there"),
        (3, datetime(2024, 7, 1), "2", None),
        (2, datetime(2024, 3, 15, 23, 59), "2", "withdrawn later"),
        (2, datetime(2024, 3, 15, 23, 59), "2", "withdrawn later"),
        (4, datetime(2024, 3, 4, 0, 1), "3.0", "a day early"),
        (5, datetime(2024, 8, 1), "3", "revised"),
    ]
    update_table = make_update_table(dict(zip(columns, row)) for row in update_rows)
    assert collect_rows(
        compute_publication_lag(
            spark.createDataFrame(export_table), spark.createDataFrame(update_table)
        )
    ) == [
        (CREDIT_REPORTING, "2024-03", 3, 1, 2, 2, 4.5, 10),
        (CREDIT_REPORTING, "2024-04", 1, 0, 0, 0, None, None),
    ]
