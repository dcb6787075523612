"""Extraction of CSV files from an archive table that stores one file per row."""

import uuid
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import regexp_replace

from plaintscope.session import temporary_settings
from plaintscope.sources import filesystem

# Each row holds a whole file, so the default Arrow batch of thousands of rows would exhaust a Python worker's memory.
_BATCH_BYTES = 2 * 1024 * 1024


def unpack(archive: DataFrame, folder: str, *partition_cols: str) -> None:
    """Write each row's `csv_text` from the executors to a file named after its `file_no`.

    Files are written under `folder`, with one `<column>=<value>` directory level for each of
    `partition_cols`. Failed or re-executed tasks leave no partial or duplicate files.
    """
    files = archive.select(*partition_cols, "file_no", "csv_text")
    if mounted_path := filesystem.mounted_path(archive.sparkSession, folder):
        _write_directly(files, Path(mounted_path), partition_cols)
    else:
        _write_through_hadoop(files, folder, partition_cols)


def _write_through_hadoop(
    files: DataFrame, folder: str, partition_cols: tuple[str, ...]
) -> None:
    # The text writer ends every file with a newline, which does not affect line or record counts.
    content = regexp_replace("csv_text", r"\n\z", "")
    files.withColumn("csv_text", content).write.partitionBy(
        *partition_cols, "file_no"
    ).text(folder, lineSep="\n")


def _write_directly(
    files: DataFrame, folder: Path, partition_cols: tuple[str, ...]
) -> None:
    """On a mounted share Hadoop may start several processes per file to set permissions, so it is bypassed."""

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, content in zip(
                batch.drop_columns("csv_text").to_pylist(), batch["csv_text"]
            ):
                partition_dir = folder.joinpath(
                    *[f"{column}={row[column]}" for column in partition_cols]
                )
                partition_dir.mkdir(exist_ok=True, parents=True)
                # Readers skip hidden files, so they never see a partial write.
                temp_path = partition_dir / f".{uuid.uuid4().hex}"
                temp_path.write_bytes(content.as_buffer())
                temp_path.rename(partition_dir / f"file_no={row['file_no']}.csv")
            yield batch.select(["file_no"])

    folder.mkdir(parents=True)
    with temporary_settings(
        files.sparkSession, {"spark.sql.execution.arrow.maxBytesPerBatch": _BATCH_BYTES}
    ):
        files.mapInArrow(write_batches, "file_no bigint").write.format("noop").mode(
            "append"
        ).save()
