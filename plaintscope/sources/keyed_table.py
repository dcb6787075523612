"""A merge-on-read Parquet table with one row per key that supports upserts without a full rewrite.

Every write adds a numbered version: either a full snapshot or a change set. A version becomes
visible only once its write completes, and earlier versions are immutable, so readers always
see a consistent table, even during or after a failed write.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by

from plaintscope.sources import filesystem
from plaintscope.sources.filesystem import MissingInputError
from plaintscope.sources.tables import (
    BucketedTable,
    StoredTable,
    write_recent_versions,
    list_completed_partitions,
    create_empty_df,
    read_recent_versions,
)

_SNAPSHOT, _CHANGES = "snapshot", "changes"


class Version(NamedTuple):
    """A single write to a table: a snapshot or a change set."""

    number: int
    kind: str


@dataclass(frozen=True)
class KeyedTable:
    """A versioned table that supports one writer at a time. Keys must not be null.

    Set `bucketed` for large tables so reads shuffle only the changes, never the snapshot.
    """

    spark: SparkSession
    path: str
    schema: str
    key: tuple[str, ...]
    snapshot_every: int = 32
    bucketed: bool = False

    def version(self) -> int | None:
        """Return the latest complete version number, or None if there is none."""
        return max((version.number for version in self._live_versions()), default=None)

    def read(self) -> DataFrame:
        """Read the current rows by merging the latest snapshot with subsequent changes."""
        return self.read_versions(self._live_versions())

    def read_versions(self, live_versions: list[Version]) -> DataFrame:
        """Read the given snapshot and merge in the change sets that follow it."""
        if not live_versions:
            raise MissingInputError(f"no complete table at {self.path}")
        snapshot_df = self._part(live_versions[0]).read()
        if len(live_versions) == 1:
            return snapshot_df
        reader = self.spark.read.schema(self.schema).option(
            "basePath", filesystem.join(self.path, _CHANGES)
        )
        changes_df = reader.parquet(
            *[self._part(version).path for version in live_versions[1:]]
        )
        value_columns = [
            column for column in snapshot_df.columns if column not in self.key
        ]
        # Aggregate per column rather than over the whole row to allow column pruning.
        latest_values = [
            max_by(column, "version").alias(column) for column in value_columns
        ]
        latest_df = changes_df.groupBy(*self.key).agg(F.max("version"), *latest_values)
        unchanged_df = snapshot_df.join(changes_df, list(self.key), "left_anti")
        return unchanged_df.unionByName(latest_df.select(snapshot_df.columns)).select(
            snapshot_df.columns
        )

    def read_or_empty(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if nothing has been written yet."""
        return (
            create_empty_df(self.spark, self.schema)
            if self.version() is None
            else self.read()
        )

    def replace(self, df: DataFrame, number: int | None = None) -> None:
        """Replace the table contents with `df`, as the next version or as version `number`."""
        live_versions = self._live_versions()
        self._write(
            df, Version(self._next(number, live_versions), _SNAPSHOT), live_versions
        )

    def upsert(self, df: DataFrame, number: int | None = None) -> DataFrame:
        """Upsert `df`, which must have one row per key, and return its rows as stored."""
        live_versions = self._live_versions()
        version = Version(
            self._next(number, live_versions), _CHANGES if live_versions else _SNAPSHOT
        )
        self._write(df, version, live_versions)
        if len(live_versions) >= self.snapshot_every:
            self._write(
                self.read(),
                Version(version.number, _SNAPSHOT),
                [*live_versions, version],
            )
        return self._part(version).read()

    def stage(
        self, df: DataFrame, number: int, live_versions: list[Version]
    ) -> list[Version]:
        """Write `df` on top of any `live_versions`, for callers that track versions themselves.

        Returns the versions that make up the resulting table.
        """
        version = Version(number, _CHANGES if live_versions else _SNAPSHOT)
        self._part(version).write(df)
        if len(live_versions) < self.snapshot_every:
            return [*live_versions, version]
        return self.stage(self.read_versions([*live_versions, version]), number, [])

    def superseded_paths(self) -> list[str]:
        """Return the version directories that `read` no longer needs, so a retention policy can expire them."""
        return [
            self._part(version).path
            for version in sorted(set(self._versions()) - set(self._live_versions()))
        ]

    def _write(
        self, df: DataFrame, version: Version, live_versions: list[Version]
    ) -> None:
        write_recent_versions(self.spark, self.path, [*live_versions, version])
        self._part(version).write(df)

    def _next(self, number: int | None, live_versions: list[Version]) -> int:
        latest_number = live_versions[-1].number if live_versions else None
        next_number = 0 if latest_number is None else latest_number + 1
        if number is not None and number < next_number:
            raise ValueError(f"{self.path} is already at version {latest_number}")
        return next_number if number is None else number

    def _part(self, version: Version) -> StoredTable:
        path = filesystem.join(self.path, version.kind, f"version={version.number}")
        if self.bucketed and version.kind == _SNAPSHOT:
            return BucketedTable(self.spark, path, self.schema, key=self.key)
        return StoredTable(self.spark, path, self.schema)

    def _versions(self) -> list[Version]:
        return [
            Version(number, kind)
            for kind in (_SNAPSHOT, _CHANGES)
            for number in list_completed_partitions(
                self.spark, filesystem.join(self.path, kind), "version"
            )
        ]

    def _live_versions(self) -> list[Version]:
        recent_versions = [
            Version(*version) for version in read_recent_versions(self.spark, self.path)
        ]
        versions = [
            version for version in recent_versions if self._part(version).exists()
        ] or self._versions()
        snapshot = max(
            (version for version in versions if version.kind == _SNAPSHOT), default=None
        )
        if snapshot is None:
            return []
        return [
            snapshot,
            *sorted(
                version for version in versions if version.number > snapshot.number
            ),
        ]
