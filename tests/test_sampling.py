from collections import Counter

import pytest
from pyspark.sql.functions import col, when
from plaintscope.queries import modelling
from tests.helpers import collect_rows, fetch_sql_rows


@pytest.fixture
def corpus(spark):
    record_no = col("record_no")
    category = (
        when(record_no < 103, "rare").when(record_no < 5_000, "usual").otherwise("hot")
    )
    return spark.range(100_000).toDF("record_no").withColumn("category", category)


def test_sampling_queries_use_same_train_test_split(spark, awkward_dir):
    split = collect_rows(modelling.stratified_split(spark, awkward_dir))
    corpus = fetch_sql_rows(awkward_dir, "dedup_with_weight")
    expected = sorted(
        (record_no, category, multiplicity)
        for record_no, _, category, _, multiplicity in corpus
    )
    assert [row[:3] for row in split] == expected
    for split_name, query in [
        ("train", modelling.balanced_training_sample),
        ("test", modelling.balanced_test_sample),
    ]:
        sample = collect_rows(query(spark, awkward_dir))
        assert [row[2] for row in sample] == [row[3] for row in split]
        class_counts = Counter(
            category for _, category, _, row_split in split if row_split == split_name
        )
        sampled_counts = Counter(
            (category, row_split)
            for _, category, row_split, is_sampled in sample
            if is_sampled
        )
        assert sampled_counts == {
            (category, split_name): min(class_counts.values())
            for category in class_counts
        }
