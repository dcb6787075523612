"""Read the CSV export and map each file's records to the sixteen-column schema.

Files differ in column order, header spelling and which columns are present, so each is mapped
using its own header. Files without a Product column are rejected. Records with more fields
than their header are quarantined, and records with fewer are padded with nulls.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat_ws,
    count,
    get,
    lit,
    lower,
    regexp_replace,
    shiftleft,
    size,
    transform,
    when,
)

from plaintscope.domain import EXPORT_COLUMNS, EXPORT_HEADERS, MISSING_MARKERS
from plaintscope.sources import csv_records, filesystem
from plaintscope.sources.csv_records import (
    HEADER_SEPARATOR_PATTERN,
    CsvFiles,
    CsvFormat,
    normalize_header,
)
from plaintscope.sources.scratch import Scratch

NO_PRODUCT_COLUMN = "file has no Product column"
TOO_MANY_FIELDS = "record has more fields than its header"

_NORMALIZED_HEADERS = {
    column: normalize_header(header) for column, header in EXPORT_HEADERS.items()
}

# Number of low bits in `record_no` that hold the position within the file. The high bits hold the file index.
_RECORD_BITS = 38


class CsvExport:
    """Parsed CSV export. Files are parsed and mapped once, and every view reads the result from scratch storage."""

    def __init__(self, files: CsvFiles):
        self._listing = files.listing()
        self._bound = files.records(list(EXPORT_HEADERS.values()), _record_columns())

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, csv_format: CsvFormat = CsvFormat()
    ) -> "CsvExport":
        """Parse a CSV file, or all files under a directory."""
        return cls(_open_csv_files(spark, path, csv_format))

    def records(
        self, columns: Sequence[str] = EXPORT_COLUMNS, numbered: bool = False
    ) -> DataFrame:
        """Return valid records from accepted files, with `file_no` and the requested string columns.

        If `numbered` is true, include a `record_no` that increases with file number and position in the file.
        This requires `indexed` files.
        """
        if unknown_columns := set(columns) - set(EXPORT_COLUMNS):
            raise ValueError(f"the export has no columns {sorted(unknown_columns)}")
        valid_df = self._bound.filter(
            col("reason").isNull() & (col("record_in_file") > 0)
        )
        return valid_df.select(*["record_no"] * numbered, "file_no", *columns)

    def quarantine(self) -> DataFrame:
        """Return the rejected records and empty files, with the rejection `reason`.

        `record_in_file` is 0 for a header, and null for a file with no records.
        """
        rejected_df = self._bound.filter(col("reason").isNotNull())
        empty_files_df = self._listing.join(self._headers(), "path", "left_anti")
        return rejected_df.select(
            "path", "file_no", "record_in_file", "reason", "fields"
        ).unionByName(
            empty_files_df.withColumn("reason", lit(NO_PRODUCT_COLUMN)),
            allowMissingColumns=True,
        )

    def files(self) -> DataFrame:
        """Return the `check_headers` report plus each file's number of `records`, regardless of field count."""
        counts_df = self._bound.groupBy("path").agg(
            F.max("record_in_file").alias("records")
        )
        return (
            _describe_files(self._listing, self._headers())
            .join(counts_df, "path", "left")
            .fillna({"records": 0})
        )

    def _headers(self) -> DataFrame:
        return self._bound.filter(col("record_in_file") == 0).select(
            "path", col("fields").alias("header")
        )


def check_headers(
    spark: SparkSession, path: str, csv_format: CsvFormat = CsvFormat()
) -> DataFrame:
    """Return one row per file comparing its `header` with the expected columns. Only headers are parsed."""
    files = _open_csv_files(spark, path, csv_format)
    return _describe_files(files.listing(), files.headers())


def reconcile_line_counts(
    spark: SparkSession, path: str, files_df: DataFrame
) -> DataFrame:
    """Compare each file's physical line count, excluding the header, with its record count from `CsvExport.files`.

    Lines are counted by an independent plain-text scan. Extra lines come from line
    breaks inside narratives and from empty lines.
    """
    scan_df = csv_records.with_path(csv_records.scan_lines(spark, path))
    line_counts_df = scan_df.groupBy("path").agg((count("*") - 1).alias("data_lines"))
    return (
        files_df.join(line_counts_df, "path", "left")
        .fillna({"data_lines": 0})
        .withColumn("extra_lines", col("data_lines") - col("records"))
        .select("path", "file_no", "data_lines", "records", "extra_lines")
    )


def standardize_columns(df: DataFrame) -> DataFrame:
    """Map an externally loaded export from its published headers to the sixteen standard string columns."""
    source_columns = {normalize_header(name): name for name in reversed(df.columns)}
    if _NORMALIZED_HEADERS["product"] not in source_columns:
        raise ValueError(f"there is no Product column among {df.columns}")
    return df.select(
        [
            (col(source_columns[key]) if key in source_columns else lit(None))
            .cast("string")
            .alias(column)
            for column, key in _NORMALIZED_HEADERS.items()
        ]
    )


def _open_csv_files(spark: SparkSession, path: str, csv_format: CsvFormat) -> CsvFiles:
    filesystem.require_exists(spark, path, "CSV export")
    return CsvFiles(path, csv_format, Scratch(spark, "export"))


def _record_columns() -> list[Column]:
    """Build the columns stored per record. Raw `fields` are retained only for headers and quarantined records."""
    fields = col("fields")
    positions = {
        name: col("positions")[index] for index, name in enumerate(EXPORT_HEADERS)
    }
    has_extra_fields = size(fields) > col("header_fields")
    reason = when(positions["product"] < 0, NO_PRODUCT_COLUMN).when(
        has_extra_fields, TOO_MANY_FIELDS
    )
    null_markers = lit(list(MISSING_MARKERS))
    values = {name: get(fields, position) for name, position in positions.items()}
    return [
        col("file_no"),
        (shiftleft("file_index", _RECORD_BITS) + col("record_in_file")).alias(
            "record_no"
        ),
        reason.alias("reason"),
        when(reason.isNotNull() | (col("record_in_file") == 0), fields).alias("fields"),
        *[
            when(~array_contains(null_markers, value), value).alias(name)
            for name, value in values.items()
        ],
    ]


def _describe_files(listing_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    missing_columns = [
        when(~array_contains("keys", key), name)
        for name, key in sorted(_NORMALIZED_HEADERS.items())
    ]
    return (
        listing_df.join(headers_df, "path", "left")
        .withColumn("header", coalesce("header", array()))
        .withColumn("keys", _normalize_headers(col("header")))
        .select(
            "path",
            "file_no",
            "header",
            size("header").alias("header_fields"),
            size(
                F.filter("keys", lambda key: ~key.isin(*_NORMALIZED_HEADERS.values()))
            ).alias("unknown_fields"),
            concat_ws(",", *missing_columns).alias("missing_columns"),
            array_contains("keys", _NORMALIZED_HEADERS["product"]).alias("accepted"),
        )
    )


def _normalize_headers(header: Column) -> Column:
    def normalize_name(name: Column) -> Column:
        return lower(regexp_replace(name, HEADER_SEPARATOR_PATTERN, ""))

    return transform(header, normalize_name)
