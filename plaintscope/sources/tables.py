"""Read and write fixed-schema Parquet tables and CSV reports."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from plaintscope.session import get_shuffle_partitions
from plaintscope.sources import filesystem
from plaintscope.sources.filesystem import MissingInputError

SUCCESS_MARKER = "_SUCCESS"
_RECENT_MARKER = "_RECENT"
_BUCKETS_MARKER = "_BUCKETS"

# RFC 4180 quoting, preserving surrounding whitespace and embedded line breaks.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table that is considered to exist only after a successful write."""

    spark: SparkSession
    path: str
    schema: str
    partition_by: tuple[str, ...] = ()

    def exists(self) -> bool:
        """Return whether the table has a success marker."""
        return filesystem.exists(self.spark, filesystem.join(self.path, SUCCESS_MARKER))

    def write(self, rows: DataFrame) -> None:
        """Overwrite the table with the schema's columns from `rows`. Raise if a column is missing."""
        rows = self._declared(rows)
        if self.partition_by:
            # Avoid every task writing a small file to every partition. Unlike a repartition,
            # a rebalance still spreads a large partition over many tasks.
            rows = rows.hint("rebalance", *self.partition_by)
        _overwrite_writer(rows).save(
            self.path, partitionBy=list(self.partition_by) or None
        )

    def read(self) -> DataFrame:
        """Read the table. Raise `MissingInputError` if it is missing or partially written."""
        if not self.exists():
            raise MissingInputError(
                f"no complete table at {self.path}; run the stage that writes it first"
            )
        df = self.spark.read.schema(self.schema).parquet(self.path)
        return (
            df.select(StructType.fromDDL(self.schema).fieldNames())
            if self.partition_by
            else df
        )

    def _declared(self, rows: DataFrame) -> DataFrame:
        schema = StructType.fromDDL(self.schema)
        return rows.select(schema.fieldNames()).to(schema)


@dataclass(frozen=True, kw_only=True)
class BucketedTable(StoredTable):
    """A stored table with one bucket per shuffle partition, so joins on `key` can avoid shuffling it.

    Spark only tracks bucketing in its catalog, so the folder is temporarily registered as an external
    table for each read and write. If the bucket metadata file is missing, it is read as plain Parquet.
    """

    key: tuple[str, ...]

    def write(self, rows: DataFrame) -> None:
        """Overwrite the table with one sorted file per bucket. The key should not be skewed."""
        num_buckets = get_shuffle_partitions(self.spark)
        writer = _overwrite_writer(
            self._declared(rows).repartition(num_buckets, *self.key)
        )
        with self._catalog_entry() as (table_name, location):
            writer.bucketBy(num_buckets, *self.key).sortBy(*self.key).saveAsTable(
                table_name, path=location
            )
        filesystem.write_marker(
            self.spark, self._note, json.dumps([num_buckets, self.key])
        )

    def read(self) -> DataFrame:
        """Read the table using the bucket spec it was written with, regardless of current session settings."""
        bucket_spec = _read_json_list(self.spark, self._note)
        if not bucket_spec or not self.exists():
            return super().read()
        num_buckets, key = bucket_spec
        columns = ", ".join(f"`{column}`" for column in key)
        bucket_clause = f"CLUSTERED BY ({columns}) INTO {num_buckets} BUCKETS"
        with self._catalog_entry() as (table_name, location):
            escaped_path = location.replace("\\", "\\\\").replace("'", "\\'")
            self.spark.sql(
                f"CREATE TABLE {table_name} ({self.schema}) USING parquet {bucket_clause} LOCATION '{escaped_path}'"
            )
            return self.spark.table(table_name)

    @property
    def _note(self) -> str:
        return filesystem.join(self.path, _BUCKETS_MARKER)

    @contextmanager
    def _catalog_entry(self) -> Iterator[tuple[str, str]]:
        table_name = f"plaintscope_{uuid.uuid4().hex}"
        try:
            yield table_name, filesystem.qualify_path(self.spark, self.path)
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@dataclass(frozen=True)
class BatchedTable:
    """An append-only Parquet table with one folder per batch ID. Readers only see completed batches."""

    spark: SparkSession
    path: str
    schema: str

    def version(self) -> int | None:
        """Return the ID of the latest completed batch, or None if there is none."""
        recent_ids = [
            batch_id
            for batch_id in read_recent_versions(self.spark, self.path)
            if self._batch(batch_id).exists()
        ]
        return max(recent_ids or self._batches(), default=None)

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append `rows` as batch `batch_id`. Retrying the latest batch is a no-op; an earlier ID raises an error."""
        latest_id = self.version()
        if latest_id is None or batch_id > latest_id:
            write_recent_versions(
                self.spark,
                self.path,
                [batch_id] if latest_id is None else [latest_id, batch_id],
            )
            self._batch(batch_id).write(rows)
        elif batch_id < latest_id:
            raise ValueError(f"{self.path} is already at batch {latest_id}")

    def read(self) -> DataFrame:
        """Read all completed batches."""
        paths = [self._batch(batch_id).path for batch_id in self._batches()]
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, self.schema)
        )

    def _batch(self, batch_id: int) -> StoredTable:
        return StoredTable(
            self.spark, filesystem.join(self.path, f"batch={batch_id}"), self.schema
        )

    def _batches(self) -> list[int]:
        return list_completed_partitions(self.spark, self.path, "batch")


def _overwrite_writer(rows: DataFrame) -> DataFrameWriter:
    return (
        rows.write.format("parquet")
        .mode("overwrite")
        .options(compression="snappy", partitionOverwriteMode="static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    )


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read an externally produced Parquet file or folder."""
    filesystem.require_exists(spark, path, "input table")
    return spark.read.schema(schema).parquet(path)


def list_completed_partitions(
    spark: SparkSession, folder: str, partition_column: str
) -> list[int]:
    """Return the sorted values of the `<partition_column>=<integer>` subfolders that have a success marker."""
    markers = filesystem.glob(
        spark, filesystem.join(folder, f"{partition_column}=*", SUCCESS_MARKER)
    )
    return sorted(
        int(marker.split("/")[-2].removeprefix(f"{partition_column}="))
        for marker in markers
    )


def write_recent_versions(spark: SparkSession, folder: str, versions: list) -> None:
    """Record the active and pending versions before a write, so readers can avoid listing the full history."""
    filesystem.write_marker(
        spark, filesystem.join(folder, _RECENT_MARKER), json.dumps(versions)
    )


def read_recent_versions(spark: SparkSession, folder: str) -> list:
    """Return the last recorded versions, completed or not, or [] if the marker is missing or partially written."""
    return _read_json_list(spark, filesystem.join(folder, _RECENT_MARKER))


def _read_json_list(spark: SparkSession, marker_path: str) -> list:
    try:
        return json.loads(filesystem.read_marker(spark, marker_path) or "[]")
    except (ValueError, Py4JJavaError):
        return []


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    ]
    return spark.range(0).select(null_columns)


def write_csv(rows: DataFrame, path: str) -> None:
    """Write `rows` as CSV with a header, overwriting the folder at `path`."""
    rows.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a report written by `write_csv`. Without a schema, all columns are strings."""
    filesystem.require_exists(spark, path, "report")
    return spark.read.options(**_CSV_OPTIONS).csv(path, schema=schema)
