"""Incrementally ingest CSV files into the subset table."""

import json
import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from plaintscope import schemas
from plaintscope.domain import PRODUCT_RULES, ProductRule
from plaintscope.operators.prepare import select_categories
from plaintscope.session import run_together
from plaintscope.sources import filesystem
from plaintscope.sources.csv_records import CsvFiles, CsvFormat
from plaintscope.sources.export import CsvExport
from plaintscope.sources.scratch import Scratch
from plaintscope.sources.tables import BatchedTable
from plaintscope.streaming.job import (
    StreamJob,
    get_checkpoint_location,
    create_file_stream_reader,
)

_QUERY_NAME = "arrivals"
_SCHEMAS = {"subset": schemas.INGESTED_SUBSET, "quarantine": schemas.EXPORT_QUARANTINE}
_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def build_export_ingest_job(
    spark: SparkSession,
    csv_folder: str,
    folder: str,
    rules: Sequence[ProductRule] = PRODUCT_RULES,
    csv: CsvFormat = CsvFormat(),
    max_files: int | None = None,
) -> StreamJob:
    """Build a job that appends in-scope records to `folder/subset` and malformed input to `folder/quarantine`.

    The stream only tracks new files; each batch of files is parsed by the same reader as a full export.
    """
    filesystem.require_exists(spark, csv_folder, "landing folder")
    subset, quarantine = (_table(spark, folder, name) for name in _SCHEMAS)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        paths = _list_batch_files(
            spark, get_checkpoint_location(folder, _QUERY_NAME), batch_id
        )
        with Scratch(batch_df.sparkSession, "ingest") as scratch:
            export = CsvExport(CsvFiles(paths, csv, scratch, indexed=False))
            run_together(
                spark,
                lambda: subset.append(
                    select_categories(export.records(), rules), batch_id
                ),
                lambda: quarantine.append(export.quarantine(), batch_id),
            )

    files = (
        create_file_stream_reader(spark, max_files)
        .load(csv_folder, "binaryFile", _FILE_LISTING_SCHEMA)
        .select("path")
    )
    return StreamJob(
        spark,
        folder,
        {_QUERY_NAME: files.writeStream.foreachBatch(ingest_batch)},
        subset.read,
    )


def read_ingested(
    spark: SparkSession, folder: str, table_name: str = "subset"
) -> DataFrame:
    """Read the 'subset' or 'quarantine' table written to `folder` by the job from `build_export_ingest_job`."""
    return _table(spark, folder, table_name).read()


def _table(spark: SparkSession, folder: str, table_name: str) -> BatchedTable:
    return BatchedTable(
        spark, filesystem.join(folder, table_name), _SCHEMAS[table_name]
    )


def _list_batch_files(
    spark: SparkSession, checkpoint_location: str, batch_id: int
) -> list[str]:
    """List a batch's files from the file source's metadata log, since the batch DataFrame omits empty files."""
    log_path = filesystem.join(checkpoint_location, "sources", "0", str(batch_id))
    _, *lines = (
        filesystem.read_marker(spark, log_path)
        or filesystem.read_marker(spark, f"{log_path}.compact")
    ).split("\n")
    paths = [
        unquote(entry["path"])
        for entry in map(json.loads, lines)
        if entry["batchId"] == batch_id
    ]
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
