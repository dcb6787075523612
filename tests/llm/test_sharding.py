import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from plaintscope.llm import queries
from plaintscope.llm.sharding import assign_shards, permute, row_number_at, write_shards
from tests.helpers import sort_rows, collect_rows
from tests.llm import plain
from tests.llm.plain import make_documents_df


def expected_shard_positions(n_rows, n_shards):
    return sorted(
        (position % n_shards, position // n_shards) for position in range(n_rows)
    )


@pytest.mark.parametrize("n_rows", [1, 2, 3, 5, 16, 17, 1025])
def test_permutation_is_bijective_and_invertible(spark, n_rows):
    permuted_df = spark.range(n_rows).withColumn(
        "to", permute(col("id"), n_rows, seed=7)
    )
    actual = collect_rows(
        permuted_df.withColumn("back", permute(col("to"), n_rows, seed=7, inverse=True))
    )
    assert (
        sorted(position for _, position, _ in actual)
        == [restored_id for _, _, restored_id in actual]
        == list(range(n_rows))
    )


def test_permutation_is_well_distributed_for_trillions_of_rows(spark):
    n_rows = 3 * 10**12 + 1
    positions = np.array(
        collect_rows(spark.range(5000).withColumn("to", permute(col("id"), n_rows)))
    )[:, 1]
    assert (
        len(set(positions)) == 5000
        and 0 <= positions.min()
        and positions.max() < n_rows
    )
    assert np.bincount(positions * 10 // n_rows).min() > 400
    assert abs(np.corrcoef(positions[1:], positions[:-1])[0, 1]) < 0.05


def test_shard_assignment_depends_only_on_rank_and_seed(spark):
    docs_df = spark.range(500).select((col("id") * col("id") - 99).alias("doc_id"))
    sharded_df = assign_shards(docs_df, 7)
    actual = collect_rows(sharded_df)
    assert [row_number for _, row_number, _, _ in actual] == list(range(500))
    assert sorted(row[2:] for row in actual) == expected_shard_positions(500, 7)
    assert (
        actual
        == collect_rows(assign_shards(docs_df.repartition(9), 7))
        != collect_rows(assign_shards(docs_df, 7, seed=1))
    )
    assert sharded_df.filter(
        row_number_at(col("shard"), col("slot"), 7, 500) != col("row_number")
    ).isEmpty()


def test_edge_case_rows_and_skewed_ids_get_unique_positions(spark):
    docs = [*plain.EDGE_CASE_ROWS, (1, "long " * 400_000), *[(2, "same")] * 90]
    sharded_df = assign_shards(
        plain.with_conflicting_columns(make_documents_df(spark, docs)).withColumn(
            "shard", lit("old")
        ),
        24,
    )
    assert collect_rows(sharded_df, "shard", "slot") == expected_shard_positions(
        100, 24
    ) and collect_rows(sharded_df, "doc_id", "text") == sort_rows(docs)
    plain.assert_conflicting_columns_preserved(sharded_df)


def test_empty_table(spark):
    assert collect_rows(assign_shards(make_documents_df(spark, []), 3)) == []


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(90).toDF("doc_id"), 3), str(tmp_path / "out")
    )
    for shard in range(3):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(30))


def test_sample_corpus(spark, sample_dir):
    docs = plain.read_table_rows(sample_dir, "documents", "doc_id", "text")
    manifest_df = queries.shard_manifest(spark, sample_dir)
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in docs
    ]
    assert collect_rows(manifest_df.drop("shard", "slot")) == sort_rows(expected)
    assert collect_rows(manifest_df, "shard", "slot") == expected_shard_positions(
        len(docs), 24
    )
