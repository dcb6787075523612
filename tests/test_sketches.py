"""Test sketch estimates against exact results."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, when

from plaintscope.operators.sketches import approx_frequent_templates
from plaintscope.queries import sketches
from tests.helpers import collect_rows, run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def records(data_dir: str, query_name: str) -> list[dict]:
    columns, rows = run_sql(data_dir, query_name)
    return [dict(zip(columns, row)) for row in rows]


def test_distinct_counts(spark, data_dir):
    texts = {
        row["record_no"]: row["narrative_clean"]
        for row in records(data_dir, "build_narratives")
    }
    groups = defaultdict(list)
    for fact in records(data_dir, "build_clean_facts"):
        for category in (fact["category"], "ALL") if fact["year"] else ():
            for period in (str(fact["year"]), "ALL"):
                groups[category, period].append(
                    (fact["company"], texts.get(fact["record_no"]) or None)
                )
    actual = collect_rows(sketches.approx_distinct_counts(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(groups)
    for category, period, complaint_count, *estimates in actual:
        assert complaint_count == len(groups[category, period])
        exact = [len(set(values) - {None}) for values in zip(*groups[category, period])]
        assert estimates == pytest.approx(exact, rel=0.03)


def test_length_quartiles(spark, data_dir):
    groups = defaultdict(list)
    for fact in records(data_dir, "build_clean_facts"):
        if fact["has_narrative"] and fact["year"]:
            groups[fact["category"], fact["year"]].append(fact["narrative_length"])
    actual = collect_rows(sketches.approx_length_quartiles(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(groups)
    for category, year, n, min_length, *quartiles, max_length in actual:
        lengths = sorted(groups[category, year])
        assert (n, min_length, max_length) == (len(lengths), lengths[0], lengths[-1])
        for quantile, estimate in zip([0.25, 0.5, 0.75], quartiles):
            within_tolerance = [
                length
                for rank, length in enumerate(lengths, 1)
                if abs(rank - quantile * n) <= 0.002 * n + 1
            ]
            assert estimate in within_tolerance


def test_frequent_templates(spark, data_dir):
    narratives = records(data_dir, "build_narratives")
    category_texts = [
        (row["category"], row["narrative_clean"])
        for row in narratives
        if row["narrative_clean"]
    ]
    exact_counts = Counter(category_texts)
    totals = Counter(category for category, _ in category_texts)
    actual = collect_rows(sketches.approx_heavy_templates(spark, data_dir))
    assert {row[:2] for row in actual} >= {
        key for key, n in exact_counts.items() if n >= max(2, 0.005 * totals[key[0]])
    }
    for category, text, estimate, narratives in actual:
        assert narratives == totals[category]
        assert abs(estimate - exact_counts[category, text]) <= 0.001 * narratives
        assert exact_counts[category, text] >= 0.003 * narratives


def test_frequent_templates_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    text = (
        when(row_id % 3 == 0, "hot")
        .when(row_id % 600 == 1, "light")
        .when(row_id % 600 < 6, "just heavy")
    )
    narratives = spark.range(300_000, numPartitions=5).select(
        lit("any").alias("category"),
        text.otherwise(row_id.cast("string")).alias("narrative_clean"),
    )
    actual = dict(
        collect_rows(approx_frequent_templates(narratives), "narrative_clean", "copies")
    )
    assert actual == pytest.approx({"hot": 100_000, "just heavy": 1_500}, abs=300)
