"""Command-line interface with one subcommand per pipeline stage, all sharing a workspace directory."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from plaintscope import schemas
from plaintscope.domain import LAST_COMPLETE_YEAR, LAST_YEAR_BEFORE_SURGE
from plaintscope.operators import dashboard, growth, publication
from plaintscope.plans import (
    campaign_register,
    dashboard_refresh,
    dashboard_tables,
    deliveries,
    inspection,
    preparation,
    rebuild,
    statistics_report,
    subset,
    training,
    trend_report,
)
from plaintscope.plans.workspace import ReconciliationError, Workspace
from plaintscope.session import build_session
from plaintscope.sources.csv_records import CsvFormat
from plaintscope.sources.dataset import Lookups
from plaintscope.sources.filesystem import MissingInputError
from plaintscope.sources.tables import read_parquet
from plaintscope.streaming import complaints, export, updates
from plaintscope.streaming.job import read_parquet_stream

log = logging.getLogger("plaintscope")

Options = argparse.Namespace
Command = Callable[[Options, Workspace, Lookups], DataFrame]

_VIEWS = (
    "filters",
    "overview",
    "volumes",
    "companies",
    "templated",
    "outcomes",
    "timely",
)
_STREAMS = (
    "export",
    "monthly-volume",
    "templated-share",
    "latest-state",
    "delivery-audit",
    "classify",
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand, print the first rows of its result, and return the exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(f"plaintscope {options.command}", options.cores)
    try:
        result_df = options.run(
            options,
            Workspace(spark, options.workspace),
            Lookups(spark, options.lookups),
        )
    except (MissingInputError, ReconciliationError) as error:
        log.error("%s", error)
        return 1
    result_df.show(options.show, truncate=60)
    return 0


def _inspect_export(
    options: Options, workspace: Workspace, lookups: Lookups
) -> DataFrame:
    """Count the product values of a CSV export and check its headers and lines."""
    return inspection.inspect_export(
        options.csv, workspace, _csv_format(options)
    ).orderBy("records", ascending=False)


def _report_coverage(
    options: Options, workspace: Workspace, lookups: Lookups
) -> DataFrame:
    """Count the narratives per category in a CSV export."""
    return inspection.inspect_narratives(
        options.csv, workspace, lookups.product_rules, _csv_format(options)
    )


def _load_subset(options: Options, workspace: Workspace, lookups: Lookups) -> DataFrame:
    """Load the categories under study from a CSV export."""
    return subset.build_subset(
        options.csv, workspace, lookups.product_rules, _csv_format(options)
    )


def _prepare_tables(
    options: Options, workspace: Workspace, lookups: Lookups
) -> DataFrame:
    """Audit the subset and build the fact and text tables from it."""
    return preparation.clean_and_prepare(
        workspace.subset.read(), workspace, lookups.categories
    )


def _build_dashboard_tables(
    options: Options, workspace: Workspace, lookups: Lookups
) -> DataFrame:
    """Build the three dashboard tables."""
    source = Workspace(workspace.spark, options.source) if options.source else workspace
    return dashboard_tables.build_dashboard_tables(source, workspace)


def _rebuild(options: Options, workspace: Workspace, lookups: Lookups) -> DataFrame:
    """Build every table from a CSV export, skipping the stages that are up to date."""
    overview_df = rebuild.rebuild(
        options.csv, workspace, lookups.product_rules, _csv_format(options)
    )
    return overview_df.orderBy("year", "category")


def _report_trends(
    options: Options, workspace: Workspace, lookups: Lookups
) -> DataFrame:
    """Write the reports on volumes, templates, seasons, companies and outcomes."""
    return trend_report.write_trend_reports(workspace, lookups).orderBy(
        "metric", "subject"
    )


def _report_campaigns(
    options: Options, workspace: Workspace, lookups: Lookups
) -> DataFrame:
    """Write the register of mass-filed texts."""
    return campaign_register.build_register(workspace, lookups.response_codes).orderBy(
        "copies", ascending=False
    )


def _report_growth(
    options: Options, workspace: Workspace, lookups: Lookups
) -> DataFrame:
    """Break each category's growth between two years down by company, issue and other dimensions."""
    facts_df = workspace.facts.read()
    narratives_df = workspace.narratives.read()
    report_df = growth.compute_growth_by_dimension(
        facts_df, narratives_df, options.before, options.after, options.by
    )
    return workspace.publish("growth", by_dimension=report_df)["by_dimension"].orderBy(
        "difference", ascending=False
    )


def _report_publication_lag(
    options: Options, workspace: Workspace, lookups: Lookups
) -> DataFrame:
    """Report how many narratives were published only after the export, and how late."""
    raw_df = read_parquet(workspace.spark, options.complaints, schemas.COMPLAINTS)
    updates_df = read_parquet(
        workspace.spark, options.updates, schemas.COMPLAINT_UPDATES
    )
    report_df = publication.compute_publication_lag(
        raw_df, updates_df, lookups.product_rules
    )
    return workspace.publish("publication", lag=report_df)["lag"].orderBy(
        "year_month", ascending=False
    )


def _report_statistics(
    options: Options, workspace: Workspace, lookups: Lookups
) -> DataFrame:
    """Write the association tests and the seasonal decomposition."""
    return statistics_report.write_statistics_reports(workspace, lookups).orderBy(
        "position"
    )


def _train(options: Options, workspace: Workspace, lookups: Lookups) -> DataFrame:
    """Train, save and evaluate the category classifiers."""
    narratives_df = workspace.narratives.read()
    scores_df = training.train_and_evaluate(
        narratives_df, lookups.stop_words, workspace, labels=lookups.categories
    )
    return scores_df.orderBy("test_view", "model_name")


def _score(options: Options, workspace: Workspace, lookups: Lookups) -> DataFrame:
    """Label every stored narrative with the saved classifier."""
    workspace.predictions.write(
        training.score_narratives(workspace.narratives.read(), workspace)
    )
    return workspace.predictions.read()


def _query_view(options: Options, workspace: Workspace, lookups: Lookups) -> DataFrame:
    """Answer a dashboard view from the stored dashboard tables."""
    selections = [
        dashboard.Selection(
            "selected",
            options.category,
            options.first_year,
            options.last_year,
            options.company,
        )
    ]
    current_tables = (
        dashboard_refresh.read_tables(workspace) if options.current else None
    )
    facts_df = (
        current_tables.facts if current_tables else workspace.dashboard_facts.read()
    )
    views = {
        "filters": lambda: dashboard.filter_domains(facts_df).orderBy("position"),
        "overview": lambda: dashboard.overview(facts_df, selections),
        "volumes": lambda: dashboard.volume_views(
            facts_df, selections, options.top
        ).orderBy("view_name", "category", "item"),
        "companies": lambda: dashboard.top_companies(
            facts_df, selections, lookups.bureaus, options.top
        ).orderBy("position"),
        "templated": lambda: dashboard.templated_share(
            current_tables.cube if current_tables else workspace.templated_cube.read(),
            selections,
            options.include_incomplete,
        ).orderBy("category", "year"),
        "outcomes": lambda: dashboard.outcome_shares(
            facts_df, selections, lookups.response_codes
        ),
        "timely": lambda: dashboard.timely_rate(facts_df, selections),
    }
    return views[options.view]()


def _init_current_tables(
    options: Options, workspace: Workspace, lookups: Lookups
) -> DataFrame:
    """Write the tables of current complaints and of their templated status from raw complaints."""
    raw_df = read_parquet(workspace.spark, options.complaints, schemas.COMPLAINTS)
    deliveries.start_current_table(raw_df, workspace)
    deliveries.start_status_table(raw_df, workspace, lookups.product_rules)
    if workspace.current_dashboard.version() is not None:
        dashboard_refresh.initialize_tables(workspace, lookups.product_rules)
    return workspace.current_status.read().groupBy("status").count()


def _init_dashboard_tables(
    options: Options, workspace: Workspace, lookups: Lookups
) -> DataFrame:
    """Write dashboard tables from the current complaints, for every later merge to keep up to date."""
    dashboard_refresh.initialize_tables(workspace, lookups.product_rules)
    return (
        dashboard_refresh.read_tables(workspace)
        .flags.groupBy("templated_status")
        .count()
    )


def _reconcile_dashboard(
    options: Options, workspace: Workspace, lookups: Lookups
) -> DataFrame:
    """Reconcile the merged dashboard tables with the current complaints."""
    return dashboard_refresh.reconcile(workspace, lookups.product_rules).orderBy(
        "check_name"
    )


def _merge(options: Options, workspace: Workspace, lookups: Lookups) -> DataFrame:
    """Merge a delivery of updates into the current tables and list the status changes."""
    updates_df = read_parquet(
        workspace.spark, options.updates, schemas.COMPLAINT_UPDATES
    )
    if workspace.current_dashboard.version() is None:
        deliveries.merge_delivery(updates_df, workspace)
    else:
        dashboard_refresh.merge_delivery(updates_df, workspace, lookups.product_rules)
    return deliveries.refresh_status(updates_df, workspace, lookups.product_rules)


def _run_stream(options: Options, workspace: Workspace, lookups: Lookups) -> DataFrame:
    """Process the files that have arrived in a landing folder since the last run."""
    spark = workspace.spark
    job_dir = workspace.path("streams", options.job)
    rules = lookups.product_rules
    raw_df = read_parquet_stream(spark, options.landing, schemas.COMPLAINTS)
    updates_df = read_parquet_stream(spark, options.landing, schemas.COMPLAINT_UPDATES)
    job = {
        "export": lambda: export.build_export_ingest_job(
            spark, options.landing, job_dir, rules, _csv_format(options)
        ),
        "monthly-volume": lambda: complaints.monthly_volume(raw_df, job_dir, rules),
        "templated-share": lambda: complaints.templated_share(raw_df, job_dir, rules),
        "latest-state": lambda: updates.build_latest_state_job(updates_df, job_dir),
        "delivery-audit": lambda: updates.build_delivery_audit_job(
            updates_df, job_dir, rules
        ),
        "classify": lambda: updates.build_classification_job(
            updates_df, job_dir, workspace.model_folder, rules
        ),
    }[options.job]()
    if options.every:
        job.start(processingTime=options.every)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up()
    return job.result()


def _csv_format(options: Options) -> CsvFormat:
    return CsvFormat(options.delimiter, options.encoding)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="plaintscope", description="Analytics for consumer complaints."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, reads_csv: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--workspace",
            required=True,
            help="folder for tables, reports and the model",
        )
        subparser.add_argument(
            "--lookups", help="folder with rule tables that replace the built-in ones"
        )
        subparser.add_argument(
            "--cores",
            type=int,
            help="run on this many local cores instead of the submitted master",
        )
        subparser.add_argument(
            "--show", type=int, default=60, help="number of result rows to print"
        )
        if reads_csv:
            subparser.add_argument("--delimiter", default=",")
            subparser.add_argument("--encoding", default="UTF-8")
        return subparser

    for name, handler in {
        "inspect": _inspect_export,
        "coverage": _report_coverage,
        "subset": _load_subset,
        "rebuild": _rebuild,
    }.items():
        add_command(name, handler, reads_csv=True).add_argument(
            "csv", help="a CSV file or a folder of them"
        )
    add_command("prepare", _prepare_tables)
    add_command("trends", _report_trends)
    add_command("campaigns", _report_campaigns)
    add_command("statistics", _report_statistics)
    add_command("train", _train)
    add_command("score", _score)
    add_command("dashboard-tables", _build_dashboard_tables).add_argument(
        "--source", help="another workspace to read from"
    )
    add_command("start-current", _init_current_tables).add_argument(
        "complaints", help="Parquet table of raw complaints"
    )
    add_command("merge", _merge).add_argument(
        "updates", help="Parquet table of updates"
    )
    add_command("start-dashboard", _init_dashboard_tables)
    add_command("check-dashboard", _reconcile_dashboard)

    growth_parser = add_command("growth", _report_growth)
    growth_parser.add_argument(
        "--before",
        type=int,
        default=LAST_YEAR_BEFORE_SURGE,
        help="the year to compare with",
    )
    growth_parser.add_argument(
        "--after", type=int, default=LAST_COMPLETE_YEAR, help="the year to explain"
    )
    growth_parser.add_argument(
        "--by",
        nargs="+",
        default=growth.DIMENSIONS,
        help="fact columns, or templated_status",
    )

    lag_parser = add_command("publication-lag", _report_publication_lag)
    lag_parser.add_argument("complaints", help="Parquet table of raw complaints")
    lag_parser.add_argument("updates", help="Parquet table of all updates since")

    view_parser = add_command("view", _query_view)
    view_parser.add_argument("view", choices=_VIEWS)
    view_parser.add_argument(
        "--current",
        action="store_true",
        help="read the tables that merges keep up to date",
    )
    view_parser.add_argument(
        "--category",
        action="append",
        default=[],
        help="may be repeated; all by default",
    )
    view_parser.add_argument(
        "--company", action="append", default=[], help="may be repeated; all by default"
    )
    view_parser.add_argument("--first-year", type=int)
    view_parser.add_argument("--last-year", type=int)
    view_parser.add_argument("--top", type=int, default=15, help="number of companies")
    view_parser.add_argument(
        "--include-incomplete",
        action="store_true",
        help="also show years whose narratives still lag",
    )

    stream_parser = add_command("stream", _run_stream, reads_csv=True)
    stream_parser.add_argument("job", choices=_STREAMS)
    stream_parser.add_argument(
        "landing", help="folder in which files arrive: CSV for 'export', else Parquet"
    )
    stream_parser.add_argument(
        "--every",
        help="keep running and look for files at this interval, such as '10 minutes'",
    )
    return parser
