import gzip
import random

import pytest

from plaintscope.llm import queries, warc
from plaintscope.llm.warc_format import serialize_record, recover_entries
from tests.helpers import sort_rows, collect_rows
from tests.llm import plain
from tests.llm.plain import generate_text

PAGES_SCHEMA = "page_id long, url string, html string"


def make_gzip_member(number, block=None):
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:test:{number}>",
        "WARC-Date": "2024-01-01T00:00:00Z",
    }
    return serialize_record(
        fields, generate_text(number, 30).encode() if block is None else block
    )


def make_warc_record(number, block=None):
    return gzip.decompress(make_gzip_member(number, block))


def summarize_archive(archive):
    entries = list(recover_entries(archive))
    assert (
        b"".join(
            archive[entry.offset : entry.offset + entry.length] for entry in entries
        )
        == archive
    )
    numbers_by_record_id = {f"<urn:test:{number}>": number for number in range(10)}
    return [
        entry.problem or numbers_by_record_id.get(entry.fields["warc-record-id"])
        for entry in entries
    ]


# The corruption in these archives is synthetic.
@pytest.mark.parametrize(
    "archive, expected",
    [
        (b"", []),
        (make_gzip_member(1) + make_warc_record(2) + make_gzip_member(3), [1, 2, 3]),
        (
            make_warc_record(1, make_warc_record(7) + make_gzip_member(8))
            + make_warc_record(2),
            [1, 2],
        ),
        (
            b"junk \x1f\x8b\x08 WARC/1.1\r\n junk" + make_gzip_member(1),
            ["no version line", 1],
        ),
        (
            make_gzip_member(1)
            + make_gzip_member(2)[:-8]
            + bytes(8)
            + make_gzip_member(3),
            [1, "corrupt gzip member", 3],
        ),
        (make_gzip_member(1) + make_gzip_member(2)[:60], [1, "truncated gzip member"]),
        (
            make_warc_record(1)[:-30] + make_warc_record(2) + make_warc_record(3),
            ["wrong content length", 2, 3],
        ),
        (make_warc_record(1)[:45] + make_warc_record(2), ["malformed header", 2]),
        (
            make_warc_record(1).replace(b"Length: ", b"Length: 99")
            + make_warc_record(2),
            ["truncated record", 2],
        ),
        (
            make_warc_record(1).replace(b"Length: ", b"Length: -")
            + make_warc_record(2),
            ["malformed header", 2],
        ),
        (
            make_warc_record(1, b"text").replace(b"text", b"test")
            + make_gzip_member(2),
            ["block digest mismatch", 2],
        ),
        (gzip.compress(b"not a record") + make_gzip_member(1), ["no version line", 1]),
    ],
    ids=lambda value: str(value) if isinstance(value, list) else "",
)
def test_recovers_valid_records_and_reports_corruption(archive, expected):
    assert summarize_archive(archive) == expected


@pytest.mark.parametrize("form", [make_gzip_member, make_warc_record])
def test_random_corruption_does_not_affect_other_records(form):
    rng = random.Random(0)
    for _ in range(300):
        records = [form(number) for number in range(5)]
        corrupt_index = rng.randrange(5)
        start = rng.randrange(len(records[corrupt_index]))
        noise = rng.randbytes(rng.randrange(20))
        records[corrupt_index] = (
            records[corrupt_index][:start]
            + noise
            + records[corrupt_index][start + rng.randint(1, 200) :]
        )
        assert {0, 1, 2, 3, 4} - {corrupt_index} <= set(
            summarize_archive(b"".join(records))
        )


def test_gaps_are_quarantined_with_raw_bytes(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.warc.gz").write_bytes(
        make_gzip_member(1) + b"noise" + make_gzip_member(2)
    )
    (tmp_path / "in" / "b.warc.gz").write_bytes(
        gzip.compress(make_warc_record(3) + make_warc_record(4))
    )
    (tmp_path / "in" / "c.warc").write_bytes(b"")
    records_df = warc.quarantine_gaps(
        warc.scan_archives(spark, str(tmp_path / "in")), str(tmp_path / "gaps")
    )
    assert collect_rows(records_df, "record_id", "payload") == [
        (f"<urn:test:{n}>", generate_text(n, 30).encode()) for n in (1, 2, 3, 4)
    ]
    gaps_df = spark.read.parquet(str(tmp_path / "gaps"))
    assert collect_rows(gaps_df, "offset", "length", "problem", "payload") == [
        (len(make_gzip_member(1)), 5, "no version line", b"noise")
    ]


def test_archives_are_valid_gzip_and_revisits_resolve_to_original_payload(
    spark, tmp_path
):
    pages_df = spark.createDataFrame(
        [(1, "http://a.example/", "é" * 50), (2, "http://b.example/a b", "é" * 50)],
        PAGES_SCHEMA,
    )
    warc.write_archives(plain.with_conflicting_columns(pages_df), str(tmp_path / "out"))
    content = b"".join(
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "out").glob("*.warc.gz")
    )
    assert content.count(b"WARC/1.1\r\n") == 2 and content.count("é".encode()) == 50
    records_df = warc.resolve_revisits(warc.scan_archives(spark, str(tmp_path / "out")))
    assert collect_rows(records_df, "url", "payload", "original.payload") == [
        ("http://a.example/", "é".encode() * 50, None),
        ("http://b.example/a%20b", b"", "é".encode() * 50),
    ]


def test_large_partition_is_split_into_multiple_archives(spark, tmp_path):
    pages_df = spark.range(600, numPartitions=1).selectExpr(
        "id page_id", "'' url", "rpad(id, 10000, ' text') html"
    )
    warc.write_archives(pages_df, str(tmp_path / "out"), archive_bytes=2 << 20)
    sizes = [
        len(gzip.decompress(path.read_bytes()))
        for path in (tmp_path / "out").glob("*.warc.gz")
    ]
    assert len(sizes) >= 3 and max(sizes) < 1.1 * (2 << 20)
    entries_df = warc.scan_archives(spark, str(tmp_path / "out"))
    assert collect_rows(entries_df, "problem", "payload") == [
        (None, html.encode()) for (html,) in collect_rows(pages_df, "html")
    ]


def test_round_trip_of_edge_case_pages(spark, tmp_path):
    duplicate_html = "x" * 100
    delimiter_html = "\r\n\r\nWARC/1.1\r\n\0"
    large_html = "long " * 4_000_000
    pages = [
        (5, "http://a.example/", duplicate_html),
        (3, None, duplicate_html),
        (3, None, duplicate_html),
        (None, "http://b.example/\r\nWARC-Type: forged", duplicate_html),
        (6, "", duplicate_html[1:]),
        (7, "", duplicate_html[1:]),
        (8, "", None),
        (9, "", delimiter_html),
        (10, "", large_html),
    ]
    spark.createDataFrame(pages, PAGES_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    expected = [
        (page_id, len(html or ""), plain.sha256(html or ""), *record_metadata)
        for page_id, _, html in pages
        for record_metadata in [
            ("revisit", 3) if page_id in (5, None) else ("response", None)
        ]
    ]
    assert collect_rows(queries.warc_round_trips(spark, str(tmp_path))) == sort_rows(
        expected
    )


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], PAGES_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert collect_rows(queries.warc_round_trips(spark, str(tmp_path))) == []


def test_sample_pages(spark, sample_dir):
    pages = plain.read_table_rows(sample_dir, "pages", "page_id", "html")
    expected = [
        (page_id, len(html.encode()), plain.sha256(html)) for page_id, html in pages
    ]
    assert collect_rows(
        queries.warc_round_trips(spark, sample_dir).drop("record_type", "refers_to")
    ) == sort_rows(expected)
