"""Atomic commits across multiple keyed tables.

A batch first writes a new version of every table, then a single commit that lists the live
versions. Readers use the latest complete commit, so a batch is visible in all tables or in none.
No commit references the output of an interrupted batch, and the next batch overwrites it.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from plaintscope.session import run_together
from plaintscope.sources import filesystem
from plaintscope.sources.filesystem import MissingInputError
from plaintscope.sources.keyed_table import KeyedTable, Version
from plaintscope.sources.tables import (
    SUCCESS_MARKER,
    write_recent_versions,
    list_completed_partitions,
    read_recent_versions,
)

_VERSIONS_MARKER = "_VERSIONS"


@dataclass(frozen=True)
class TableGroup:
    """Tables sharing a commit log at `path`. Supports one writer at a time; access tables only through the group."""

    spark: SparkSession
    path: str
    tables: Mapping[str, KeyedTable]

    def version(self) -> int | None:
        """Return the latest committed batch ID, or None if there is none."""
        recent_ids = read_recent_versions(self.spark, self.path)
        committed_ids = [
            batch_id
            for batch_id in recent_ids
            if filesystem.exists(self.spark, self._marker(batch_id, SUCCESS_MARKER))
        ]
        return max(
            committed_ids or list_completed_partitions(self.spark, self.path, "batch"),
            default=None,
        )

    def read(self) -> dict[str, DataFrame]:
        """Return all tables by name as of the same batch. Later batches do not affect these DataFrames."""
        _, live_versions = self._latest_commit()
        return {
            name: table.read_versions(live_versions[name])
            for name, table in self.tables.items()
        }

    def replace(self, **table_dfs: DataFrame) -> None:
        """Replace each table's contents with the DataFrame passed under its name."""
        latest_id = self.version()
        self._commit(
            0 if latest_id is None else latest_id + 1,
            table_dfs,
            {name: [] for name in self.tables},
        )

    def upsert(self, **table_dfs: DataFrame) -> None:
        """Upsert into each table the DataFrame passed under its name."""
        latest_id, live_versions = self._latest_commit()
        self._commit(latest_id + 1, table_dfs, live_versions)

    def _commit(
        self,
        batch_id: int,
        table_dfs: Mapping[str, DataFrame],
        live_versions: Mapping[str, list[Version]],
    ) -> None:
        writes = [
            partial(table.stage, table_dfs[name], batch_id, live_versions[name])
            for name, table in self.tables.items()
        ]
        staged_versions = dict(zip(self.tables, run_together(self.spark, *writes)))
        write_recent_versions(self.spark, self.path, [batch_id - 1, batch_id])
        filesystem.write_marker(
            self.spark,
            self._marker(batch_id, _VERSIONS_MARKER),
            json.dumps(staged_versions),
        )
        filesystem.write_marker(self.spark, self._marker(batch_id, SUCCESS_MARKER), "")

    def _latest_commit(self) -> tuple[int, dict[str, list[Version]]]:
        batch_id = self.version()
        if batch_id is None:
            raise MissingInputError(
                f"no committed tables at {self.path}; run the stage that writes them first"
            )
        manifest = json.loads(
            filesystem.read_marker(self.spark, self._marker(batch_id, _VERSIONS_MARKER))
        )
        return batch_id, {
            name: [Version(*version) for version in versions]
            for name, versions in manifest.items()
        }

    def _marker(self, batch_id: int, name: str) -> str:
        return filesystem.join(self.path, f"batch={batch_id}", name)
