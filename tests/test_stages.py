"""End-to-end tests for the batch stages, from CSV input through stored tables, including interrupted runs."""

from pathlib import Path

import pytest

from plaintscope import cli
from plaintscope.domain import EXPORT_COLUMNS
from plaintscope.operators.prepare import typed_facts
from plaintscope.plans import (
    dashboard_tables,
    preparation,
    statistics_report,
    trend_report,
)
from plaintscope.plans.rebuild import rebuild
from plaintscope.plans.workspace import ReconciliationError
from plaintscope.queries.export import rebuild_from_export
from plaintscope.session import temporary_settings
from plaintscope.sources.dataset import Lookups
from plaintscope.sources.filesystem import MissingInputError
from tests.helpers import (
    make_complaint_table,
    collect_rows,
    make_subset_df,
    make_update_table,
    write_tables,
)

HEADER = "Complaint ID,Date received,Product,Consumer complaint narrative,Company\n"


@pytest.fixture
def csv_folder(tmp_path) -> Path:
    csv_dir = tmp_path / "csv"
    csv_dir.mkdir()
    (csv_dir / "export-1.csv").write_text(
        HEADER + '1,2024-01-05,Mortgage,"Fix\nit",A\n2,2024-02-05,Mortgage,,B\n'
    )
    return csv_dir


def list_parquet_files(table) -> set[Path]:
    return set(Path(table.path).rglob("*.parquet"))


def test_rebuild_resumes_after_interruption_and_detects_new_input(
    csv_folder, workspace, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(dashboard_tables, "store_templated_flag", interrupt)
        rebuild(str(csv_folder), workspace)
    completed_files = list_parquet_files(workspace.subset) | list_parquet_files(
        workspace.facts
    )
    interrupted_files = list_parquet_files(workspace.templated_cube)

    assert collect_rows(rebuild(str(csv_folder), workspace)) == [
        (2024, "Mortgage", 2, 1, 0, 0.0)
    ]
    assert (
        list_parquet_files(workspace.subset) | list_parquet_files(workspace.facts)
        == completed_files
    )
    assert list_parquet_files(workspace.templated_cube).isdisjoint(interrupted_files)

    (csv_folder / "export-2.csv").write_text(
        HEADER + "3,2026-01-05,Debt collection,FIX IT!,C\n"
    )
    assert collect_rows(rebuild(str(csv_folder), workspace)) == [
        (2024, "Mortgage", 2, 1, 1, 1.0)
    ]
    assert (
        workspace.subset.read().count() == workspace.templated_flag.read().count() == 3
    )


def test_dropped_rows_fail_reconciliation(spark, csv_folder, workspace, monkeypatch):
    monkeypatch.setattr(
        preparation, "typed_facts", lambda subset: typed_facts(subset).limit(1)
    )
    with pytest.raises(ReconciliationError, match="1 rows where its input calls for 2"):
        preparation.write_facts(make_subset_df(spark, [{}, {}]), workspace)
    with pytest.raises(ReconciliationError, match="stage preparation"):
        rebuild(str(csv_folder), workspace)
    assert not workspace.dashboard_facts.exists()


def test_stages_raise_on_missing_input(spark, workspace):
    for stage in (
        trend_report.write_trend_reports,
        statistics_report.write_statistics_reports,
    ):
        with pytest.raises(MissingInputError, match="facts"):
            stage(workspace, Lookups(spark))
    with pytest.raises(MissingInputError, match="facts"):
        dashboard_tables.build_dashboard_tables(workspace, workspace)


@pytest.fixture
def run(spark, workspace, capsys):
    """Yield a function that runs a CLI command on the workspace and returns its exit code and output."""

    def run_command(*args) -> tuple[int, str]:
        exit_code = cli.main([*map(str, args), "--workspace", workspace.folder])
        return exit_code, capsys.readouterr().out.replace(" ", "")

    with temporary_settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        yield run_command


def test_cli_builds_dashboard_from_csv(run, csv_folder, workspace):
    assert run("view", "overview")[0] == 1
    for args in (["subset", csv_folder], ["prepare"], ["dashboard-tables"]):
        exit_code, output = run(*args)
        assert exit_code == 0 and "|OK|" in output and "DIFF" not in output
    assert (
        "|selected|1|2|1.0|1|2024|2024|"
        in run("view", "overview", "--company", "A", "--first-year", 2024)[1]
    )
    reports_dir = Path(workspace.path("reports"))
    reports = {
        path.parent.relative_to(reports_dir).as_posix()
        for path in reports_dir.rglob("*.csv")
    }
    assert reports >= {
        "subset/summary",
        "subset/year_by_category",
        "preparation/date_audit",
        "dashboard/id_faults",
    }


def test_cli_merges_and_audits_deliveries(run, tmp_path):
    write_tables(tmp_path, raw=make_complaint_table([{"narrative": "same"}]))
    delivery = make_update_table(
        [{"update_no": 1, "complaint_id": "2", "narrative": "same"}]
    )
    write_tables(tmp_path / "landing", updates=delivery)
    assert "|unique|1|" in run("start-current", tmp_path / "raw.parquet")[1]
    assert "|1|unique|templated|false|" in run("merge", tmp_path / "landing")[1]
    assert (
        "|1970-01-01|1|1|0|0|1|0|"
        in run("stream", "delivery-audit", tmp_path / "landing")[1]
    )


def test_cli_updates_dashboard_incrementally(run, tmp_path):
    delivery = make_update_table(
        [{"update_no": 1, "complaint_id": "2", "narrative": "same"}]
    )
    write_tables(
        tmp_path, raw=make_complaint_table([{"narrative": "same"}]), updates=delivery
    )
    raw_path = tmp_path / "raw.parquet"
    updates_path = tmp_path / "updates.parquet"
    assert run("start-dashboard")[0] == 1
    run("start-current", raw_path)
    assert "|unique|1|" in run("start-dashboard")[1]
    run("merge", updates_path)
    assert run("check-dashboard")[1].count("|OK|") == 8
    assert "|2|2|1.0|" in run("view", "templated", "--current")[1]
    assert "|2024-03|2|1|1|2|" in run("publication-lag", raw_path, updates_path)[1]


def test_cli_reports_campaigns_and_growth(spark, run, workspace):
    preparation.store_tables(
        make_subset_df(spark, [{"narrative": "same", "company": "A"}] * 2), workspace
    )
    assert "|1|same|2|2|1|0|A|" in run("campaigns")[1]
    assert (
        "|company|A|0|2|2|NULL|1.0|"
        in run("growth", "--after", 2024, "--by", "company")[1]
    )
