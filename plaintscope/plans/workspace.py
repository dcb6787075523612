"""Shared output directory for the tables that pipeline stages read and write."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from plaintscope import schemas
from plaintscope.functions.measures import DIFF
from plaintscope.session import run_together
from plaintscope.sources import filesystem
from plaintscope.sources.keyed_table import KeyedTable
from plaintscope.sources.scratch import Scratch
from plaintscope.sources.table_group import TableGroup
from plaintscope.sources.tables import StoredTable, read_csv, write_csv

log = logging.getLogger(__name__)


class ReconciliationError(RuntimeError):
    """Raised when a stage's output counts do not reconcile with its input."""


def require_reconciled(checks: DataFrame, output_name: str) -> None:
    """Raise `ReconciliationError` if any reconciliation check has the status 'DIFF'."""
    if failed := checks.filter(col("status") == DIFF).take(10):
        raise ReconciliationError(
            f"{output_name} does not match its input: {[row.asDict() for row in failed]}"
        )


class Workspace:
    """Layout of the tables, reports and model in an output directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.subset = StoredTable(spark, self.path("subset"), schemas.SUBSET)
        self.facts = StoredTable(spark, self.path("facts"), schemas.FACTS)
        self.narratives = StoredTable(
            spark, self.path("narratives"), schemas.NARRATIVES
        )
        self.dashboard_facts = StoredTable(
            spark, self.path("dashboard_facts"), schemas.DASHBOARD_FACTS, ("year",)
        )
        self.templated_cube = StoredTable(
            spark, self.path("templated_cube"), schemas.TEMPLATED_CUBE
        )
        self.templated_flag = StoredTable(
            spark, self.path("templated_flag"), schemas.TEMPLATED_FLAG
        )
        self.campaigns = StoredTable(spark, self.path("campaigns"), schemas.CAMPAIGNS)
        self.predictions = StoredTable(
            spark, self.path("predictions"), schemas.PREDICTIONS
        )
        self.current_complaints = KeyedTable(
            spark,
            self.path("current"),
            schemas.CURRENT_COMPLAINTS,
            ("complaint_id",),
            bucketed=True,
        )
        self.current_status = KeyedTable(
            spark,
            self.path("current_status"),
            schemas.CURRENT_STATUS,
            ("complaint_id",),
        )
        subpath = partial(self.path, "current_dashboard")
        self.current_dashboard = TableGroup(
            spark,
            subpath("commits"),
            {
                "facts": KeyedTable(
                    spark,
                    subpath("facts"),
                    schemas.DASHBOARD_FACTS,
                    ("complaint_id",),
                    bucketed=True,
                ),
                "cube": KeyedTable(
                    spark, subpath("cube"), schemas.CURRENT_CUBE, ("cell",)
                ),
                "status": KeyedTable(
                    spark,
                    subpath("status"),
                    schemas.CURRENT_STATUS,
                    ("complaint_id",),
                    bucketed=True,
                ),
            },
        )
        self.export_quarantine = StoredTable(
            spark, self.path("quarantine", "export"), schemas.EXPORT_QUARANTINE
        )
        self.complaint_quarantine = StoredTable(
            spark, self.path("quarantine", "complaints"), schemas.COMPLAINTS
        )
        self.update_quarantine = KeyedTable(
            spark,
            self.path("quarantine", "updates"),
            schemas.COMPLAINT_UPDATES,
            ("update_no",),
        )
        self.model_folder = self.path("model")

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Workspace":
        """Create a workspace in scratch space that lasts for the lifetime of the application."""
        return cls(spark, Scratch(spark, "workspace").folder)

    def path(self, *parts: str) -> str:
        """Return a path under the workspace root."""
        return filesystem.join(self.folder, *parts)

    def publish(self, stage: str, **reports: DataFrame) -> dict[str, DataFrame]:
        """Write reports concurrently as CSV to `reports/<stage>/<name>` and read them back, keyed by name."""

        def write_report(name: str) -> DataFrame:
            path = self.path("reports", stage, name)
            write_csv(reports[name], path)
            log.info("wrote report %s", path)
            return read_csv(self.spark, path, reports[name].schema)

        return dict(
            zip(
                reports,
                run_together(
                    self.spark, *[partial(write_report, name) for name in reports]
                ),
            )
        )
