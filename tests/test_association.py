import math

import pytest

from plaintscope.operators.association import (
    TEST_COLUMNS,
    explode_cells,
    chi_square,
    build_contingency_tables,
)
from plaintscope.operators.effects import SAMPLE_SIZES, outcome_by_top_company
from plaintscope.operators.shaping import create_literal_df
from plaintscope.queries.statistics import association_by_sample_size
from tests.helpers import assert_same_rows, make_facts_df, collect_rows, fetch_sql_rows


def compute_chi_square(spark, table: list[list[int]]):
    counts = [
        {"a": i, "b": j, "fact_count": n}
        for i, row in enumerate(table)
        for j, n in enumerate(row)
        if n
    ]
    return chi_square(
        build_contingency_tables(create_literal_df(spark, counts), "a", "b")
    )


@pytest.mark.parametrize(
    "table, expected",
    [
        (
            [[10, 0, 10], [0, 10, 10]],
            (40, 20, 2, math.exp(-10), math.sqrt(0.5), "large"),
        ),
        (
            [[10, 20], [30, 40]],
            (
                100,
                25 / 56,
                1,
                math.erfc(math.sqrt(25 / 112)),
                math.sqrt(25 / 5600),
                "small",
            ),
        ),
        ([[1, 1], [1, 2]], (5, 0, 1, 1, 0, "small")),
        ([[5, 7, 9]], (21, 0, 0, 1, None, None)),
        (
            [[10**12, 0, 0], [0, 10**12, 10**12]],
            (3 * 10**12, 3e12, 2, 1e-300, 1, "large"),
        ),
    ],
    ids=[
        "empty cells",
        "continuity correction",
        "correction stops at zero",
        "one level",
        "trillions of rows",
    ],
)
def test_chi_square_matches_hand_computed_values(spark, table, expected):
    assert_same_rows(
        compute_chi_square(spark, table).select(*TEST_COLUMNS, "strength"), [expected]
    )


def test_squared_residuals_sum_to_chi_square_statistic(spark):
    cells = collect_rows(
        explode_cells(
            compute_chi_square(spark, [[9, 0, 4], [2, 7, 5], [0, 1, 8]]),
            "a",
            "b",
            ["chi2"],
        ),
        "residual",
        "chi2",
    )
    assert len(cells) == 9
    assert sum(residual**2 for residual, _ in cells) == pytest.approx(cells[0][1])


def test_top_companies_are_ranked_before_filtering_unclear_outcomes(spark):
    responses = (
        [("Big", "In progress")] * 3
        + [("Small", "Closed")] * 2
        + [("Big", "Closed"), (None, "Closed")]
    )
    facts_df = make_facts_df(
        spark,
        [{"company": company, "response": response} for company, response in responses],
    )
    cells_df = explode_cells(
        outcome_by_top_company(facts_df, n=1), "is_top", "outcome3"
    )
    assert collect_rows(cells_df, "is_top", "observed") == [(False, 3), (True, 1)]


def test_effect_size_is_stable_across_sample_sizes(spark, sample_dir):
    ((population_size, *_, effect_size, _),) = population_stats = fetch_sql_rows(
        sample_dir, "outcome_by_category"
    )
    stats_by_sample = {
        name: stats
        for name, *stats in collect_rows(association_by_sample_size(spark, sample_dir))
    }
    assert set(stats_by_sample) == {*map(str, SAMPLE_SIZES), "all"}
    for name, (n, *_, cramers_v) in stats_by_sample.items():
        assert n == (
            population_size if name == "all" else min(int(name), population_size)
        )
        assert abs(cramers_v - effect_size) < 4 / math.sqrt(n)
        assert n < population_size or stats_by_sample[name] == pytest.approx(
            population_stats[0][:5]
        )
    assert stats_by_sample["500"][3] > stats_by_sample["5000"][3]
