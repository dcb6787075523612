"""Test the CSV export reader against Python's csv module. The malformed files are synthetic."""

import csv
import gzip
import io
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import input_file_name, size

from plaintscope.domain import EXPORT_HEADERS, MISSING_MARKERS
from plaintscope.session import temporary_settings
from plaintscope.sources import archive, csv_records, filesystem
from plaintscope.sources.csv_records import CsvFormat
from plaintscope.sources.export import (
    NO_PRODUCT_COLUMN,
    TOO_MANY_FIELDS,
    CsvExport,
    check_headers,
    reconcile_line_counts,
    standardize_columns,
)
from plaintscope.sources.filesystem import MissingInputError
from plaintscope.sources.scratch import Scratch
from plaintscope.streaming.export import build_export_ingest_job, read_ingested
from tests import awkward
from tests.helpers import collect_rows

FEW_PARTITIONS_CONF = {"spark.sql.files.maxPartitionNum": 4}


@pytest.fixture(params=["whole files", "split files"])
def split_above(request, spark):
    """Yield a file split threshold: either larger than any test file, or small enough to split mid-record."""
    if request.param == "whole files":
        yield CsvFormat().split_above_bytes
    else:
        with temporary_settings(spark, FEW_PARTITIONS_CONF):
            yield 20


def write_files(folder, texts: dict[int, str], encoding: str = "utf-8") -> str:
    for file_no, text in texts.items():
        (folder / f"export-{file_no}.csv").write_bytes(text.encode(encoding))
    return str(folder)


def parse_records_with_python(texts: dict[int, str]) -> list[tuple]:
    def normalize_header(header: str) -> str:
        return re.sub("[-_ ]", "", header.lower())

    rows = []
    for file_no, text in sorted(texts.items()):
        reader = csv.reader(io.StringIO(text.removeprefix(chr(0xFEFF)), newline=""))
        header, *records = [fields for fields in reader if fields] or [[]]
        for fields in records:
            values = {
                normalize_header(name): field
                for name, field in zip(header, fields)
                if field not in MISSING_MARKERS
            }
            if "product" in map(normalize_header, header) and len(fields) <= len(
                header
            ):
                rows.append(
                    (
                        file_no,
                        *[
                            values.get(normalize_header(name))
                            for name in EXPORT_HEADERS.values()
                        ],
                    )
                )
    return rows


def test_records_match_python_csv_in_file_order(spark, tmp_path, split_above):
    texts = awkward.generate_csv_texts()
    export = CsvExport.read(
        spark, write_files(tmp_path, texts), CsvFormat(split_above_bytes=split_above)
    )
    numbered_rows = collect_rows(export.records(numbered=True))
    assert [row[1:] for row in numbered_rows] == parse_records_with_python(texts)
    assert len({row[0] for row in numbered_rows}) == len(numbered_rows)


@pytest.mark.parametrize("width", [3, 16])
def test_parses_fields_with_quotes_and_line_breaks(spark, tmp_path, split_above, width):
    rng, buffer = random.Random(width), io.StringIO()
    fragments = [
        '"',
        '""',
        ",",
        "\n",
        "\n\n",
        "\r\n",
        '",',
        ',"',
        "\\",
        " ",
        "#",
        "é",
        chr(0xFFFF),
        "word",
    ]
    csv.writer(buffer, lineterminator="\n").writerow(
        sorted(EXPORT_HEADERS.values(), key="Product".__ne__)[:width]
    )
    for _ in range(60):
        fields = [
            "".join(rng.choices(fragments, k=rng.choice([0, 1, 2, 5] * 12 + [1500])))
            for _ in range(width)
        ]
        csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"])).writerow(fields)
    texts = {1: buffer.getvalue()}
    export = CsvExport.read(
        spark, write_files(tmp_path, texts), CsvFormat(split_above_bytes=split_above)
    )
    assert [
        row[1:] for row in collect_rows(export.records(numbered=True))
    ] == parse_records_with_python(texts)


@pytest.mark.parametrize("lines", [13, 128])
def test_parses_records_across_batch_boundaries(spark, tmp_path, monkeypatch, lines):
    monkeypatch.setattr(csv_records, "RECORDS_PER_BATCH", lines)
    rng = random.Random(lines)
    texts = {file_no: awkward.csv_text(rng, 40) for file_no in range(150)}
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": lines}
    ):
        export = CsvExport.read(spark, write_files(tmp_path, texts))
    assert [
        row[1:] for row in collect_rows(export.records(numbered=True))
    ] == parse_records_with_python(texts)


def test_parses_records_with_more_lines_than_batch_size(spark, tmp_path):
    narratives = [f"{i} " + 'long "line",\n' * 120_000 for i in range(3)]
    buffer = io.StringIO()
    csv.writer(buffer).writerow(["Product", "Consumer complaint narrative"])
    csv.writer(buffer).writerows(["Mortgage", narrative] for narrative in narratives)
    export = CsvExport.read(spark, write_files(tmp_path, {1: buffer.getvalue()}))
    assert collect_rows(export.records(["narrative"])) == [
        (1, narrative) for narrative in narratives
    ]


def test_large_file_is_parsed_in_multiple_blocks(spark, tmp_path):
    folder = write_files(
        tmp_path, {1: "Product,Issue\n" + 'Mortgage,"two\nlines"\n' * 2_000}
    )
    records = CsvExport.read(
        spark, folder, CsvFormat(split_above_bytes=4_000)
    ).records()
    row_counts = [
        n for _, n in collect_rows(records.groupBy(input_file_name()).count())
    ]
    assert sum(row_counts) == 2_000 and max(row_counts) < 250


def test_malformed_quoting_parses_identically_with_and_without_splits(spark, tmp_path):
    rng = random.Random(0)
    fields = ["plain", 'a 5" crack', 'a crack of 5"', '"two\nlines"', '"x"",\n\n""y"']
    fields += ['"shut"early"', '""', "", '"\n"']
    parseable_body = "\n".join(
        ",".join(rng.choices(fields, k=rng.choice([1, 2, 3, 3, 3, 4])))
        for _ in range(600)
    )
    texts = {0: f"Product,Issue,Company\n{parseable_body}"}
    for file_no in range(1, 30):
        noise = "".join(rng.choices(['"', '"', ",", "\n", "\r\n", "\r", "ab"], k=300))
        texts[file_no] = (
            "\n" * 5 * file_no
            + f'Product,"An\n{"other " * file_no}\ncolumn",Issue\n{noise}'
        )
    folder = write_files(tmp_path, texts)

    def collect_outputs(csv_format: CsvFormat) -> list:
        export = CsvExport.read(spark, folder, csv_format)
        views = export.records(numbered=True), export.quarantine(), export.files()
        return [
            *map(collect_rows, views),
            collect_rows(check_headers(spark, folder, csv_format)),
        ]

    records, quarantine, files, headers = unsplit_outputs = collect_outputs(CsvFormat())
    assert [row[1:] for row in records if row[1] == 0] == parse_records_with_python(
        {0: texts[0]}
    )
    assert quarantine and headers == [row[:-1] for row in files]
    with temporary_settings(spark, FEW_PARTITIONS_CONF):
        assert collect_outputs(CsvFormat(split_above_bytes=37)) == unsplit_outputs


def test_record_with_too_many_fields_is_quarantined(spark, tmp_path):
    export = CsvExport.read(
        spark, write_files(tmp_path, {1: "Product\nA\n" + "," * 99_999 + "\nB\n"})
    )
    assert collect_rows(export.records(["product"])) == [(1, "A"), (1, "B")]
    assert collect_rows(
        export.quarantine(), "record_in_file", "reason", size("fields")
    ) == [(2, TOO_MANY_FIELDS, 100_000)]


def test_empty_files_are_reported_in_batch_and_streaming(spark, tmp_path):
    (landing_dir := tmp_path / "new files").mkdir()
    folder = write_files(landing_dir, {1: "", 2: "\n\r\n", 3: chr(0xFEFF)})
    (landing_dir / "copy [4].csv").write_text("Product\nMortgage\n")
    assert collect_rows(check_headers(spark, folder), "file_no", "header_fields") == [
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 1),
    ]
    job = build_export_ingest_job(spark, folder, str(tmp_path / "job"), max_files=2)
    job.catch_up()
    assert collect_rows(job.result(), "file_no") == [(4,)]
    for quarantine in (
        CsvExport.read(spark, folder).quarantine(),
        read_ingested(spark, job.folder, "quarantine"),
    ):
        assert collect_rows(quarantine, "file_no", "reason") == [
            (file_no, NO_PRODUCT_COLUMN) for file_no in (1, 2, 3)
        ]


def test_records_are_neither_sorted_nor_shuffled(spark, tmp_path, monkeypatch):
    materialized_dfs = []
    materialize = Scratch.materialize
    monkeypatch.setattr(
        Scratch,
        "materialize",
        lambda self, df: materialized_dfs.append(df) or materialize(self, df),
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        records = CsvExport.read(
            spark, write_files(tmp_path, awkward.generate_csv_texts())
        ).records(numbered=True)
        plans = [
            df._jdf.queryExecution().executedPlan().toString()
            for df in (*materialized_dfs, records)
        ]
    assert len(materialized_dfs) == 1 and not re.search(
        "Exchange|Sort|Join", "".join(plans)
    )


def test_unmatched_quote_does_not_corrupt_other_records(spark, tmp_path, split_above):
    folder = write_files(
        tmp_path,
        {
            1: 'Product,Issue\nMortgage,a 5" crack\nMortgage,"two\nlines"\nMortgage,last\n'
        },
    )
    export = CsvExport.read(spark, folder, CsvFormat(split_above_bytes=split_above))
    assert collect_rows(export.records(), "issue") == [
        ('a 5" crack',),
        ("last",),
        ("two\nlines",),
    ]


@pytest.mark.parametrize("delimiter", ["|", "\t"])
def test_custom_delimiter_encoding_and_column_selection(
    spark, tmp_path, split_above, delimiter
):
    folder = write_files(
        tmp_path,
        {4: 'Company;Product\n"Crédit; Sud";a,b\n'.replace(";", delimiter)},
        "latin-1",
    )
    export = CsvExport.read(
        spark, folder, CsvFormat(delimiter, "ISO-8859-1", split_above)
    )
    assert collect_rows(export.records(["product", "company"])) == [
        (4, "a,b", f"Crédit{delimiter} Sud")
    ]


def test_reads_compressed_file(spark, tmp_path, split_above):
    (tmp_path / "export-9.csv.gz").write_bytes(
        gzip.compress(b'Product,Issue\nMortgage,"two\nlines"\n')
    )
    export = CsvExport.read(
        spark, str(tmp_path), CsvFormat(split_above_bytes=split_above)
    )
    assert collect_rows(export.records(["issue"])) == [(9, "two\nlines")]


def test_quarantine_and_line_count_reconciliation(spark, tmp_path, split_above):
    texts = {
        1: 'Product,Issue\nA,"x\n""y"", z"\n\nB,b,\nC',
        2: "Issue,Company\nFees,Firm 1\n",
        3: "\n",
    }
    folder = write_files(tmp_path, texts)
    export = CsvExport.read(spark, folder, CsvFormat(split_above_bytes=split_above))
    assert collect_rows(export.records(["product", "issue"])) == [
        (1, "A", 'x\n"y", z'),
        (1, "C", None),
    ]
    assert collect_rows(export.quarantine(), "file_no", "record_in_file", "reason") == [
        (1, 2, TOO_MANY_FIELDS),
        (2, 0, NO_PRODUCT_COLUMN),
        (2, 1, NO_PRODUCT_COLUMN),
        (3, None, NO_PRODUCT_COLUMN),
    ]
    line_counts = reconcile_line_counts(spark, folder, export.files())
    assert collect_rows(line_counts.drop("path")) == [
        (1, 5, 3, 2),
        (2, 1, 1, 0),
        (3, 0, 0, 0),
    ]


@pytest.mark.parametrize(
    "mounted", [True, False], ids=["mounted share", "remote storage"]
)
def test_archive_unpack_preserves_records(spark, tmp_path, monkeypatch, mounted):
    if not mounted:
        monkeypatch.setattr(filesystem, "mounted_path", lambda *_: None)
    texts = awkward.generate_csv_texts() | {-5: "Product\nA", 2**50: "Product\nB\n\n"}
    folder = str(tmp_path / "csv")
    archive.unpack(
        spark.createDataFrame(
            pa.table({"file_no": list(texts), "csv_text": list(texts.values())})
        ),
        folder,
    )
    export = CsvExport.read(spark, folder)
    assert [
        row[1:] for row in collect_rows(export.records(numbered=True))
    ] == parse_records_with_python(texts)
    data_lines = {
        file_no: text.removesuffix("\n").count("\n") for file_no, text in texts.items()
    }
    assert (
        dict(
            collect_rows(
                reconcile_line_counts(spark, folder, export.files()),
                "file_no",
                "data_lines",
            )
        )
        == data_lines
    )


def test_archive_unpack_limits_arrow_batch_size(spark, tmp_path, monkeypatch):
    files = spark.range(0, 12, 1, 1).selectExpr(
        "id AS file_no", "concat(id, repeat('é', 500000 + id)) AS csv_text"
    )
    map_in_arrow = type(files).mapInArrow

    def check_batch_sizes(batches):
        for batch in batches:
            if batch.nbytes > 4_000_000:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield batch

    def checked_map_in_arrow(df, write, schema):
        return map_in_arrow(
            df, lambda batches: write(check_batch_sizes(batches)), schema
        )

    monkeypatch.setattr(type(files), "mapInArrow", checked_map_in_arrow)
    archive.unpack(files, str(tmp_path / "csv"))
    written_files = {
        path.name: path.read_bytes() for path in (tmp_path / "csv").iterdir()
    }
    assert written_files == {
        f"file_no={n}.csv": (str(n) + "é" * (500_000 + n)).encode() for n in range(12)
    }


def test_standardize_columns(spark):
    raw_df = spark.createDataFrame(
        pa.table({"PRODUCT": ["Mortgage"], "complaint-id": [7], "Other": ["x"]})
    )
    assert collect_rows(standardize_columns(raw_df)) == [
        ("7", None, None, "Mortgage", *[None] * 12)
    ]
    with pytest.raises(ValueError, match="no Product column"):
        standardize_columns(raw_df.drop("PRODUCT"))


def test_rejects_invalid_arguments(spark, tmp_path):
    with pytest.raises(MissingInputError, match="CSV export not found"):
        CsvExport.read(spark, str(tmp_path / "nowhere"))
    with pytest.raises(ValueError, match="delimiter"):
        CsvFormat(delimiter='"')
    with pytest.raises(ValueError, match="encoding"):
        CsvFormat(encoding="UTF-16")
    with pytest.raises(ValueError, match="colour"):
        CsvExport.read(spark, write_files(tmp_path, {1: "Product\n"})).records(
            ["colour"]
        )
