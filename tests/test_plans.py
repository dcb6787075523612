"""Tests for physical plan properties that are not visible in query results but determine performance at scale."""

import re

import pytest

from plaintscope.operators import duplicates, marts, sketches
from plaintscope.operators.features import fit_vocabulary
from plaintscope.plans import preparation
from plaintscope.queries import duplicates as duplicate_queries
from plaintscope.queries import quality, statistics, trends
from plaintscope.session import temporary_settings
from plaintscope.sources.dataset import Dataset
from plaintscope.sources.keyed_table import KeyedTable
from plaintscope.sources.scratch import Scratch


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
            df.explain("formatted")
        return capsys.readouterr().out

    return explain


def columns_read(plan: str) -> set[str]:
    return {
        name
        for schema in re.findall("ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }


def columns_shuffled(plan: str) -> set[str]:
    return {
        name
        for inputs in re.findall(r"\) Exchange\nInput .*", plan)
        for name in re.findall(r"(\w+)#", inputs)
    }


def test_scans_prune_columns_and_push_down_filters(spark, awkward_dir, plan_of):
    plan = plan_of(trends.top_companies(spark, awkward_dir))
    assert columns_read(plan) == {"product", "sub_product", "company"}
    assert re.search(r"PushedFilters: .*In\(product", plan)


def test_type_casting_does_not_shuffle(spark, awkward_dir, plan_of):
    assert "Exchange" not in plan_of(Dataset(spark, awkward_dir).facts)


def test_expensive_expressions_are_evaluated_once(spark, awkward_dir, plan_of):
    assert (
        plan_of(duplicate_queries.text_multiplicity(spark, awkward_dir)).count(
            "moneyamt"
        )
        == 1
    )
    assert plan_of(trends.seasonal_profile(spark, awkward_dir)).count("$1-$2-$3") == 1


def test_duplicates_are_counted_without_reading_text_columns(
    spark, awkward_dir, workspace, plan_of
):
    preparation.store_tables(Dataset(spark, awkward_dir).subset, workspace)
    status = duplicates.narrative_status(workspace.narratives.read())
    plan = plan_of(marts.templated_cube(status, workspace.facts.read()))
    assert columns_read(plan) == {
        "record_no",
        "complaint_id",
        "category",
        "date_received",
        "text_key",
        "company",
    }
    assert "text_key" in columns_shuffled(plan)


def test_vectorization_does_not_shuffle(spark, awkward_dir, workspace, plan_of):
    narratives = preparation.write_narratives(
        Dataset(spark, awkward_dir).subset, workspace
    )
    assert "Exchange" not in plan_of(
        fit_vocabulary(narratives, []).vectorize(narratives)
    )


@pytest.mark.parametrize(
    "query",
    [
        duplicate_queries.company_scorecard,
        duplicate_queries.templated_outcomes,
        quality.text_examples,
        statistics.templated_effect_by_company,
        trends.response_mix_by_category,
    ],
)
def test_queries_avoid_cross_joins_python_udfs_and_rdds(
    spark, awkward_dir, plan_of, query
):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|ExistingRDD",
        plan_of(query(spark, awkward_dir)),
    )


def test_text_cleaning_does_not_shuffle_even_for_small_tables(
    spark, awkward_dir, plan_of
):
    assert "Exchange" not in plan_of(Dataset(spark, awkward_dir).narratives)


@pytest.mark.parametrize(
    "report", [duplicates.top_templates, sketches.approx_frequent_templates]
)
def test_only_candidate_texts_are_shuffled(
    spark, awkward_dir, plan_of, monkeypatch, report
):
    captured_dfs = []
    materialize = Scratch.materialize
    monkeypatch.setattr(
        Scratch,
        "materialize",
        lambda self, df: captured_dfs.append(df) or materialize(self, df),
    )
    plan = plan_of(report(Dataset(spark, awkward_dir).narratives))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    count_plan = plan_of(captured_dfs[0])
    assert (
        "narrative_clean" not in columns_shuffled(count_plan)
        and "accumulate(narrative_clean" not in count_plan
    )


@pytest.mark.parametrize("bucketed, shuffles_of_notes", [(False, 1), (True, 0)])
def test_bucketing_avoids_snapshot_shuffle(
    spark, tmp_path, plan_of, bucketed, shuffles_of_notes
):
    table = KeyedTable(
        spark, str(tmp_path), "id bigint, note string", ("id",), bucketed=bucketed
    )
    table.replace(spark.range(20).selectExpr("id", "'old' AS note"))
    table.upsert(spark.range(15, 25).selectExpr("id", "'new' AS note"))
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert (
            len(re.findall(r"\) Exchange\nInput .*\bnote#", plan_of(table.read())))
            == shuffles_of_notes
        )
        assert dict(table.read().groupBy("note").count().collect()) == {
            "old": 15,
            "new": 10,
        }


def test_merge_on_read_prunes_columns_in_change_files(spark, tmp_path, plan_of):
    table = KeyedTable(
        spark, str(tmp_path), "id bigint, state string, note string", ("id",)
    )
    table.replace(spark.range(2).selectExpr("id", "'open' AS state", "'old' AS note"))
    for state in ("'closed'", "string(null)"):
        table.upsert(
            spark.range(1, 2).selectExpr("id", f"{state} AS state", "'new' AS note")
        )
    states = table.read().select("id", "state")
    assert "note" not in columns_read(plan_of(states))
    assert dict(states.collect()) == {0: "open", 1: None}
