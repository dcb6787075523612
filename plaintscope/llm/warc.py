"""Write WARC archives with payload deduplication, and read archives that may be corrupt."""

import string
import uuid
from collections.abc import Iterator, Sequence
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, length, sha2, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plaintscope.llm.batches import CHUNK_BYTES, map_chunks
from plaintscope.llm.frames import look_up, utf8, valid_text
from plaintscope.llm.warc_format import (
    Entry,
    serialize_record,
    gzip_member,
    extract_payload,
    recover_entries,
)
from plaintscope.sources import filesystem

ENTRY_SCHEMA = """path string, offset long, length long, problem string, record_type string, record_id string,
    refers_to string, url string, fields map<string, string>, payload binary"""

PAGE_ID_FIELD = "Page-ID"

_FIELD_OF_COLUMN = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to": "warc-refers-to",
    "url": "warc-target-uri",
}


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    archive_bytes: int = 128 << 20,
) -> None:
    """Write one record per page to `.warc.gz` files in a new `output_dir`.

    Each task rolls over to a new file after about `archive_bytes` of HTML, so reader memory does not
    depend on the input partitioning. Only pages over 1 MB cause files to significantly exceed that size.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest ID
    is written as a response and the rest as revisits of it. Pages tied for the smallest ID, such as
    duplicate rows, are all responses. Null IDs sort last and omit the `Page-ID` field.
    Null HTML becomes an empty payload, a null URL becomes `about:blank`, and other columns are ignored.
    """
    warc_date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures_df = pages_df.select(
        col(id_col).alias("id"),
        valid_text(url_col).alias("url"),
        utf8(html_col).alias("payload"),
        sha2(utf8(html_col), 256).alias("digest"),
    )
    originals_df = (
        captures_df.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.min(struct(isnull("id").alias("unnamed"), "id", "url")).alias("original"),
            count("*").alias("n"),
        )
        .where(col("n") > 1)
        .drop("n")
    )
    is_revisit = ~col("id").eqNullSafe(col("original.id"))
    records_df = look_up(captures_df, originals_df, "digest", "id").withColumn(
        "original", when(is_revisit, col("original"))
    )

    def serialize_chunk(chunk: pa.RecordBatch) -> tuple:
        return (
            [
                _strip_trailing_zero(
                    b"".join(
                        _serialize_page(page, warc_date) for page in chunk.to_pylist()
                    )
                )
            ],
        )

    _write_members(
        map_chunks(records_df, serialize_chunk, "members binary", "payload"),
        output_dir,
        max(archive_bytes // CHUNK_BYTES, 1),
    )


def scan_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzip archives at `path`, returning one row per valid record or corrupt byte range.

    Corruption never fails the scan. A corrupt range becomes a gap row with a non-null `problem` and
    its raw bytes in `payload`, and reading resumes at the next record that passes validation.
    Empty files produce no rows. Each task loads one file at a time, which must be smaller than 2 GB.
    """
    schema = to_arrow_schema(StructType.fromDDL(ENTRY_SCHEMA))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for entry in recover_entries(content.as_py()):
                    rows.append(_entry_to_row(file_path, entry))
                    buffered_bytes += entry.length + len(entry.block)
                    if buffered_bytes >= CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "content")
        .mapInArrow(scan_partition, ENTRY_SCHEMA)
    )


def quarantine_gaps(entries_df: DataFrame, log_path: str) -> DataFrame:
    """Write a scan's corrupt ranges to a new Parquet table and return its valid records.

    Materialise the scan first to avoid reading the archives twice.
    """
    entries_df.where(col("problem").isNotNull()).write.parquet(log_path)
    return entries_df.where(col("problem").isNull()).drop("problem")


def resolve_revisits(
    records_df: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Add `original`, a struct of `columns` from the response that each revisit refers to.

    It is null for other records and for revisits whose response is missing.
    """
    responses_df = records_df.where(col("record_type") == "response").dropDuplicates(
        ["record_id"]
    )
    originals_df = responses_df.select(
        col("record_id").alias("refers_to"), struct(*columns).alias("original")
    )
    return look_up(records_df.drop("original"), originals_df, "refers_to", "record_id")


def _entry_to_row(path: str, entry: Entry) -> dict:
    header_columns = {
        column: entry.fields.get(field) for column, field in _FIELD_OF_COLUMN.items()
    }
    return {
        **entry._asdict(),
        **header_columns,
        "path": path,
        "payload": extract_payload(entry),
    }


def _serialize_page(page: dict, warc_date: str) -> bytes:
    original = page["original"]
    digest = page["digest"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest, warc_date),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _percent_encode(page["url"] or "about:blank"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID_FIELD: None if page["id"] is None else _percent_encode(str(page["id"])),
    }
    http_header = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    block = f"{http_header}Content-Length: {len(page['payload'])}\r\n\r\n".encode()
    if not original:
        return serialize_record(fields, block + page["payload"])
    fields["WARC-Profile"] = (
        "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    )
    fields["WARC-Refers-To"] = _record_id(original, digest, warc_date)
    return serialize_record(fields, block)


def _record_id(page: dict, digest: str, warc_date: str) -> str:
    """Build a deterministic record ID, so revisits can reference their response and task retries are idempotent."""
    capture_key = f"{page['id']} {digest} {warc_date} {page['url']}"
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, capture_key)}>"


def _percent_encode(value: str) -> str:
    return quote(value, safe=string.punctuation)


def _strip_trailing_zero(members: bytes) -> bytes:
    """Strip the trailing zero byte, which is the high byte of the last gzip member's size field.

    If that byte is nonzero, append an empty member first.
    """
    return (members if members.endswith(b"\0") else members + gzip_member(b""))[:-1]


def _write_members(chunks_df: DataFrame, output_dir: str, chunks_per_file: int) -> None:
    """Write gzip members to `.warc.gz` files using Spark's text writer.

    Spark has no binary writer, but the text writer passes bytes through to any filesystem and commits
    atomically. The line separator restores the zero byte stripped from each row's last member.
    """
    spark = chunks_df.sparkSession
    writer = chunks_df.select(col("members").cast("string")).write.option(
        "maxRecordsPerFile", chunks_per_file
    )
    writer.text(output_dir, compression="none", lineSep="\0")
    for part_file in filesystem.glob(spark, filesystem.join(output_dir, "part-*.txt")):
        filesystem.move(spark, part_file, f"{part_file.removesuffix('.txt')}.warc.gz")
