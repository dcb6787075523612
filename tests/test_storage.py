from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit, raise_error, when

from plaintscope import domain
from plaintscope.session import temporary_settings
from plaintscope.sources import filesystem
from plaintscope.sources.dataset import Dataset, Lookups
from plaintscope.sources.filesystem import MissingInputError
from plaintscope.sources.keyed_table import KeyedTable
from plaintscope.sources.scratch import Scratch, get_checkpoint_dir
from plaintscope.sources.tables import (
    BatchedTable,
    BucketedTable,
    StoredTable,
    read_csv,
    write_csv,
)
from tests.helpers import make_complaint_table, collect_rows, write_tables

SCHEMA = "id bigint, note string"


def make_notes_df(spark, notes: dict):
    return spark.createDataFrame(
        pa.table({"id": list(notes), "note": pa.array(notes.values(), pa.string())})
    )


def make_failing_df(spark):
    return spark.range(2).withColumn(
        "note", when(col("id") == 1, raise_error("lost")).otherwise("partial")
    )


def test_write_overwrites_all_partitions(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "table"), SCHEMA, partition_by=("id",))
    with temporary_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        table.write(make_notes_df(spark, {1: "old", 2: "old"}))
        table.write(
            make_notes_df(spark, {2: "new", None: "unknown"}).withColumn(
                "surplus", lit(0)
            )
        )
    assert collect_rows(table.read()) == [(None, "unknown"), (2, "new")]


def test_missing_and_partially_written_tables_are_rejected(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "table"), SCHEMA)
    with pytest.raises(AnalysisException):
        table.write(spark.range(1))
    with pytest.raises(Exception, match="lost"):
        table.write(make_failing_df(spark))
    with pytest.raises(MissingInputError, match="no complete table"):
        table.read()


def test_csv_round_trip(spark, tmp_path):
    report = make_notes_df(
        spark, {1: ' padded, "quoted"\nand \\ broken ', 2: None}
    ).withColumn("share", col("id") / 3)
    write_csv(report, str(tmp_path / "report"))
    assert collect_rows(
        read_csv(spark, str(tmp_path / "report"), report.schema)
    ) == collect_rows(report)


@pytest.mark.parametrize("bucketed", [False, True])
def test_upserts_are_merged_on_read_until_next_snapshot(spark, tmp_path, bucketed):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ("id",), snapshot_every=3, bucketed=bucketed
    )
    expected = {}
    assert collect_rows(table.read_or_empty()) == []
    for change in [{1: "a", 2: "b"}, {2: "c", 3: "d"}, {2: None}, {4: "e"}, {1: "f"}]:
        table.upsert(make_notes_df(spark, change))
        expected |= change
        assert dict(collect_rows(table.read())) == expected
    superseded = {
        Path(path).relative_to(tmp_path).as_posix() for path in table.superseded_paths()
    }
    assert superseded == {
        "snapshot/version=0",
        "changes/version=1",
        "changes/version=2",
        "changes/version=3",
    }


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ("id",))
    table.replace(make_notes_df(spark, {0: "kept"}))
    with pytest.raises(Exception, match="lost"):
        table.upsert(make_failing_df(spark))
    assert collect_rows(table.read()) == [(0, "kept")]
    table.upsert(make_notes_df(spark, {1: "added"}))
    assert collect_rows(table.read()) == [(0, "kept"), (1, "added")]
    with pytest.raises(ValueError, match="already at version 1"):
        table.upsert(make_notes_df(spark, {1: "stale"}), number=0)


def test_bucketed_table_tolerates_failed_write_config_change_and_corrupt_marker(
    spark, tmp_path
):
    table = BucketedTable(
        spark, str(tmp_path / "the team's 100% table"), SCHEMA, key=("id",)
    )
    notes = {row_id: f"note {row_id}" for row_id in range(50)}
    with pytest.raises(Exception, match="lost"):
        table.write(make_failing_df(spark))
    with pytest.raises(MissingInputError, match="no complete table"):
        table.read()
    table.write(make_notes_df(spark, {0: "replaced"}))
    table.write(make_notes_df(spark, notes))
    with temporary_settings(
        spark,
        {"spark.sql.shuffle.partitions": 7, "spark.sql.autoBroadcastJoinThreshold": -1},
    ):
        assert collect_rows(table.read().join(spark.range(50), "id")) == list(
            notes.items()
        )
    filesystem.write_marker(spark, f"{table.path}/_BUCKETS", "[half writ")
    assert collect_rows(table.read()) == list(notes.items())
    assert not [
        entry
        for entry in spark.catalog.listTables()
        if entry.name.startswith("plaintscope_")
    ]


def test_batch_append_is_idempotent(spark, tmp_path):
    table = BatchedTable(spark, str(tmp_path), SCHEMA)
    assert collect_rows(table.read()) == []
    for batch_id, notes in [(0, {1: "a"}), (1, {2: "b"}), (1, {2: "b"})]:
        table.append(make_notes_df(spark, notes), batch_id)
    with pytest.raises(Exception, match="lost"):
        table.append(make_failing_df(spark), 2)
    assert collect_rows(table.read()) == [(1, "a"), (2, "b")]
    with pytest.raises(ValueError, match="already at batch 1"):
        table.append(
            make_notes_df(spark, {3: "from a stream that lost its checkpoint"}), 0
        )


def test_scratch_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    other_scratch = Scratch(spark, "neighbour")
    with Scratch(spark, "test") as scratch:
        assert scratch.folder.startswith(get_checkpoint_dir(spark))
        assert scratch.materialize(spark.range(3)).count() == 3
    assert not filesystem.exists(spark, scratch.folder)
    assert filesystem.exists(spark, other_scratch.folder)


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert get_checkpoint_dir(cluster_session) == "hdfs:///shared"


def test_latest_version_is_resolved_without_listing_earlier_versions(
    spark, tmp_path, monkeypatch
):
    keyed = KeyedTable(
        spark, str(tmp_path / "keyed"), SCHEMA, ("id",), snapshot_every=2
    )
    batched = BatchedTable(spark, str(tmp_path / "batched"), SCHEMA)
    with monkeypatch.context() as patch:
        for version in range(4):
            keyed.upsert(make_notes_df(spark, {version: "note"}))
            batched.append(make_notes_df(spark, {version: "note"}), version)
            patch.delattr(filesystem, "glob", raising=False)
        assert keyed.version() == batched.version() == 3 and keyed.read().count() == 4
    for table in (keyed, batched):
        filesystem.write_marker(spark, f"{table.path}/_RECENT", "[half writ")
        assert table.version() == 3 and table.read().count() == 4


def test_lookups_fall_back_to_defaults_but_dataset_requires_inputs(spark, tmp_path):
    assert Lookups(spark, str(tmp_path)).product_rules == domain.PRODUCT_RULES
    assert "the" in Lookups(spark).stop_words
    with pytest.raises(MissingInputError, match="complaints.parquet"):
        Dataset(spark, str(tmp_path)).facts.count()
    with pytest.raises(MissingInputError, match="product_rules.parquet"):
        Dataset(
            spark, write_tables(tmp_path, complaints=make_complaint_table([{}]))
        ).facts.count()


def test_handles_thousands_of_product_rules(spark, tmp_path):
    rules = [
        domain.ProductRule(f"p{n}", domain.CATEGORIES[n % 4], (f"s{n}",))._asdict()
        for n in range(6_000)
    ]
    complaints = make_complaint_table(
        {"product": f"p{n}", "sub_product": "s5998"} for n in range(5_997, 6_001)
    )
    data_dir = write_tables(
        tmp_path, complaints=complaints, product_rules=pa.Table.from_pylist(rules)
    )
    actual = collect_rows(Dataset(spark, data_dir).facts, "product", "category")
    assert actual == [("p5997", domain.CATEGORIES[1]), ("p5999", domain.CATEGORIES[3])]


def test_temporary_settings_restores_original_values(spark):
    set_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxPartitionNum"
    original_value = spark.conf.get(set_key)
    with temporary_settings(spark, {set_key: 3, unset_key: 5}):
        assert spark.conf.get(set_key) == "3"
    assert (spark.conf.get(set_key), spark.conf.get(unset_key, None)) == (
        original_value,
        None,
    )
