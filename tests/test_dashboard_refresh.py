"""Merged dashboard tables must match a full rebuild, and each batch must commit atomically across tables."""

import pytest
from pyspark.sql.functions import raise_error
from plaintscope.operators.marts import compare_checksums
from plaintscope.plans import dashboard_refresh
from plaintscope.sources import filesystem
from plaintscope.sources.keyed_table import KeyedTable
from plaintscope.sources.table_group import TableGroup
from tests.helpers import collect_rows


def get_failed_checks(workspace) -> list[str]:
    return [
        name
        for name, _, _, status in collect_rows(dashboard_refresh.reconcile(workspace))
        if status != "OK"
    ]


@pytest.mark.parametrize("stop_at", ["table", "_RECENT", "_VERSIONS", "_SUCCESS"])
def test_interrupted_batch_is_not_visible_in_any_table(
    spark, tmp_path, monkeypatch, stop_at
):
    tables = {
        name: KeyedTable(
            spark, str(tmp_path / name), "id bigint", ("id",), snapshot_every=1
        )
        for name in "ab"
    }
    group = TableGroup(spark, str(tmp_path / "commits"), tables)
    write_marker = filesystem.write_marker

    def interrupt_at_marker(session, path, text):
        if path.endswith(stop_at):
            raise InterruptedError("stopped")
        write_marker(session, path, text)

    group.replace(a=spark.range(1), b=spark.range(1))
    uncommitted_df = spark.range(1, 2)
    failing_df = uncommitted_df.select(
        raise_error("stopped").cast("bigint").alias("id")
    )
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(filesystem, "write_marker", interrupt_at_marker)
        group.upsert(
            a=uncommitted_df, b=failing_df if stop_at == "table" else uncommitted_df
        )
    assert [collect_rows(table) for table in group.read().values()] == [[(0,)]] * 2

    group.upsert(a=spark.range(2, 3), b=spark.range(2, 3))
    assert [collect_rows(table) for table in group.read().values()] == [
        [(0,), (2,)]
    ] * 2


def test_checksum_detects_null_position_without_json_serialization(spark, capsys):
    left, right = (
        spark.sql(f"SELECT string({a}) a, string({b}) b")
        for a, b in [("1", "null"), ("null", "1")]
    )
    checks = compare_checksums(equal=(left, left), swapped=(left, right))
    assert collect_rows(checks, "check_name", "status") == [
        ("equal", "OK"),
        ("swapped", "DIFF"),
    ]
    checks.explain("extended")
    assert "to_json" not in capsys.readouterr().out
