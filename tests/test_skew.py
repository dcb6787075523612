"""Tests for data skew: a hot key with a third of all rows must produce exact results and be spread across tasks."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, count, floor, spark_partition_id, when

from plaintscope.functions.text import text_key
from plaintscope.operators import marts, ranking, skew
from plaintscope.operators.duplicates import narrative_status
from plaintscope.session import temporary_settings
from tests.helpers import make_facts_df, make_narratives_df, collect_rows

N_ROWS = 30_000


@pytest.fixture(autouse=True)
def like_a_cluster(spark):
    settings = {
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with temporary_settings(spark, settings):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the keys are 0, a third are null, and the rest occur once or twice."""
    record_no = col("record_no")
    key = when(record_no % 3 == 0, 0).when(record_no % 3 == 1, floor(record_no / 5))
    return (
        spark.range(N_ROWS)
        .toDF("record_no")
        .withColumns({"key": key, "kind": record_no % 7})
    )


def largest_partition_share(df) -> float:
    sizes = Counter(
        row[0] for row in collect_rows(df.select(spark_partition_id(), "*"))
    )
    return max(sizes.values()) / sizes.total()


def test_group_sizes_and_duplicate_flags(skewed):
    group_keys = {"all": ["key"], "same_kind": ["key", "kind"]}
    sizes = {
        name: count("*").over(Window.partitionBy(keys))
        for name, keys in group_keys.items()
    }
    counted = skew.with_group_sizes(skewed, group_keys)
    flagged = skew.flag_duplicates(skewed, group_keys)
    assert collect_rows(counted) == collect_rows(skewed.withColumns(sizes))
    assert collect_rows(flagged) == collect_rows(
        skewed.withColumns({name: size >= 2 for name, size in sizes.items()})
    )
    assert largest_partition_share(skewed.withColumns(sizes)) > 0.33
    assert (
        largest_partition_share(counted) < 0.15
        and largest_partition_share(flagged) < 0.15
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join(spark, skewed, how):
    right = spark.range(4_000).select(floor(col("id") / 2).alias("key"), "id")
    joined = skew.salted_join(skewed, right, "key", how)
    assert collect_rows(joined) == collect_rows(skewed.join(right, "key", how))
    assert largest_partition_share(joined) < 0.15


def test_salted_join_on_digests(spark, skewed):
    digest = text_key(col("key").cast("string"))
    left = skewed.withColumn("key", digest)
    right = spark.range(100).toDF("key").withColumn("key", digest)
    assert len(skew.find_hot_keys(left, "key")) == 1
    assert collect_rows(skew.salted_join(left, right, "key")) == collect_rows(
        left.join(right, "key")
    )


def test_global_ranking_avoids_single_partition(skewed):
    ranked = ranking.rank_globally(skewed, "kind", "record_no")
    expected = sorted(
        range(N_ROWS), key=lambda record_no: (-(record_no % 7), record_no)
    )
    assert collect_rows(ranked, "position", "record_no") == list(enumerate(expected, 1))
    assert largest_partition_share(ranked) < 0.3


def test_hot_key_is_counted_without_join_explosion(spark):
    n = 60_000
    records = [
        {
            "complaint_id": "7",
            "narrative": "same",
            "company": "Firm",
            "response": "Closed",
        }
    ] * n
    facts = make_facts_df(spark, records)
    narratives = make_narratives_df(spark, records)
    assert collect_rows(
        marts.templated_cube(narrative_status(narratives), facts), "n"
    ) == [(n * n,)]
    assert collect_rows(
        marts.count_templated_outcomes(narratives, facts), "fact_count"
    ) == [(n * n,)]
