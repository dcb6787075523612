"""Parallel, shuffle-free reader for CSV files with multi-line fields.

Spark's CSV source reads such a file in a single task, because a task that starts mid-file cannot
know whether it is inside quotes. This module reads files as blocks of lines. A first pass computes
the final quote state of each block of a large file for both possible initial states, which resolves
every block's actual initial state. All blocks then use the same parser, so results never depend on file size.

A quote opens a quoted field only at the start of a field. Anywhere else it is a literal character.
"""

import csv as python_csv
import re
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, sort_array, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plaintscope.session import limit_listing_parallelism, temporary_settings
from plaintscope.sources.scratch import Scratch

# Serialize this module with task closures so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECORDS_PER_BATCH = 2_000
HEADER_SEPARATOR_PATTERN = "[ _-]"

_EMPTY_LINES = (b"", b"\r")
_FILE_START_STATE = (False, 0)
# Decoded text never contains a lone surrogate, so it is a safe placeholder for a carriage return.
_CR_PLACEHOLDER = "\ud800"
_MAX_FIELD_SIZE = 2**31 - 1
_PARSED_SCHEMA = """path string, file_index long, file_no long, record_in_file long, fields array<string>,
    header_fields int, positions array<int>, block long, fragment binary"""


@dataclass(frozen=True)
class CsvFormat:
    """CSV format options and the block size used to split large files."""

    delimiter: str = ","
    encoding: str = "UTF-8"
    split_above_bytes: int = 128 * 1024 * 1024

    def __post_init__(self):
        if len(self.delimiter.encode()) != 1 or self.delimiter in '"\r\n':
            raise ValueError(
                f"the delimiter must be one ASCII character, no quote or line end: {self.delimiter!r}"
            )
        if self.encoding.upper() not in ("UTF-8", "ISO-8859-1", "US-ASCII"):
            raise ValueError(
                f"the encoding must be UTF-8, ISO-8859-1 or US-ASCII, not {self.encoding!r}"
            )


class CsvFiles:
    """Reader for a list of CSV files, or all files under a directory.

    Only small per-file and per-block metadata is collected and broadcast, comparable to Spark's own split list.
    If `indexed` is false, tasks receive metadata for split files only, and `file_index` is null.
    """

    def __init__(
        self,
        paths: str | list[str],
        csv: CsvFormat,
        scratch: Scratch,
        indexed: bool = True,
    ):
        self._spark = scratch.spark
        self._csv = csv
        self._scratch = scratch
        scan_df = scan_lines(self._spark, paths)
        input_files = [
            (path, parse_file_number(path))
            for path in (uri.replace(":///", ":/", 1) for uri in scan_df.inputFiles())
        ]
        self._files = dict(
            sorted(
                input_files, key=lambda file: (file[1] is not None, file[1], file[0])
            )
        )
        self._indexes = (
            {path: index for index, path in enumerate(self._files)} if indexed else None
        )
        self._is_split = col("_metadata.file_size") > csv.split_above_bytes
        self._scan = scan_df

    def listing(self) -> DataFrame:
        """Return the `path` and `file_no` of every file, including zero-byte files."""
        file_numbers = pa.array(self._files.values(), pa.int64())
        return self._spark.createDataFrame(
            pa.table(
                {"path": pa.array(self._files, pa.string()), "file_no": file_numbers}
            )
        )

    def headers(self) -> DataFrame:
        """Return the `path` and `header` (first record) of each file that has one, without parsing other records."""
        return self._headers(self._lines())

    def records(
        self, header_names: Sequence[str], columns: Sequence[Column | str]
    ) -> DataFrame:
        """Materialize `path`, `record_in_file` (0 for the header) and the given `columns` for every record.

        Column expressions may reference the record's `fields`, its file's `file_no` and `file_index`
        (position when sorted by file number), the `header_fields` count, and the `positions` of
        `header_names` (-1 for names missing from the file).
        """
        csv = self._csv
        split_headers = (
            self._headers(self._lines(self._is_split)).collect() if self._starts else []
        )
        layouts = {
            path: _resolve_column_layout(header, header_names)
            for path, header in split_headers
        }
        broadcast_metadata = self._spark.sparkContext.broadcast(
            (self._indexes, self._starts, layouts)
        )

        def parse_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            indexes, start_states, layouts = broadcast_metadata.value
            for (path, block, is_split), lines in _iter_blocks(batches, csv):
                file_info = _identify_file(path, indexes)
                layout = layouts.get(path)
                for record_index, text, is_complete in _assemble_records(
                    lines, *start_states.get((path, block), _FILE_START_STATE)
                ):
                    if is_split and not is_complete:
                        yield *file_info, record_index, None, None, None, block, text
                    else:
                        fields = _split_fields(text, csv)
                        layout = layout or _resolve_column_layout(fields, header_names)
                        yield *file_info, record_index, fields, *layout, None, None

        def parse_cross_block_records(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple]:
            indexes, _, layouts = broadcast_metadata.value
            for path, record_index, fields in _parse_fragments(batches, csv):
                yield *_identify_file(path, indexes), record_index, fields, *layouts[
                    path
                ], None, None

        output_columns = ["path", "record_in_file", *columns]
        parsed_df = self._store(
            _map_rows(self._lines(), parse_blocks, _PARSED_SCHEMA).select(
                *output_columns, "block", "fragment"
            )
        )
        complete_df = parsed_df.where(col("fragment").isNull()).drop(
            "block", "fragment"
        )
        if not self._starts:
            return complete_df
        cross_block_df = _gather_fragments(parsed_df.where(col("fragment").isNotNull()))
        return complete_df.unionByName(
            self._store(
                _map_rows(
                    cross_block_df, parse_cross_block_records, _PARSED_SCHEMA
                ).select(*output_columns)
            )
        )

    @cached_property
    def _starts(self) -> dict[tuple[str, int], tuple[bool, int]]:
        """Initial parser state per block of a split file: (in quotes, number of records started in earlier blocks)."""
        csv = self._csv

        def compute_transitions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for (path, block, _), lines in _iter_blocks(batches, csv):
                in_quotes, record_counts = [False, True], [0, 0]
                for line, ends_in_quotes in lines:
                    for start_state in (False, True):
                        record_counts[start_state] += (
                            not in_quotes[start_state] and line not in _EMPTY_LINES
                        )
                        in_quotes[start_state] = ends_in_quotes[in_quotes[start_state]]
                yield path, block, in_quotes, record_counts

        schema = (
            "path string, block long, ends_inside array<boolean>, begun array<long>"
        )
        with self._fixed_blocks():
            transitions = sorted(
                _map_rows(
                    self._lines(self._is_split), compute_transitions, schema
                ).collect()
            )
        start_states = {}
        for _, blocks in groupby(transitions, itemgetter(0)):
            in_quotes, record_offset = _FILE_START_STATE
            for path, block, ends_in_quotes, record_counts in blocks:
                start_states[path, block] = in_quotes, record_offset
                in_quotes, record_offset = (
                    ends_in_quotes[in_quotes],
                    record_offset + record_counts[in_quotes],
                )
        return start_states

    def _headers(self, lines_df: DataFrame) -> DataFrame:
        csv = self._csv
        start_states = self._spark.sparkContext.broadcast(self._starts)

        def extract_header_fragments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple]:
            for (path, block, _), lines in _iter_blocks(batches, csv):
                for record_index, text, _ in islice(
                    _assemble_records(
                        lines, *start_states.value.get((path, block), _FILE_START_STATE)
                    ),
                    1,
                ):
                    if record_index == 0:
                        yield path, record_index, block, text

        fragments_df = _map_rows(
            lines_df,
            extract_header_fragments,
            "path string, record_in_file long, block long, fragment binary",
        )
        schema = "path string, record_in_file long, header array<string>"
        parsed_df = _map_rows(
            _gather_fragments(fragments_df),
            lambda batches: _parse_fragments(batches, csv),
            schema,
        )
        return self._store(parsed_df.drop("record_in_file"))

    def _lines(self, condition: Column | None = None) -> DataFrame:
        return with_path(
            self._scan if condition is None else self._scan.where(condition)
        ).select(
            "path",
            col("_metadata.file_block_start").alias("block"),
            self._is_split.alias("is_split"),
            col("value").cast("binary").alias("line"),
        )

    def _store(self, rows: DataFrame) -> DataFrame:
        with self._fixed_blocks():
            return self._scratch.materialize(rows)

    def _fixed_blocks(self):
        """Pin block boundaries across scans, regardless of session settings and cluster size."""
        block_size = self._csv.split_above_bytes
        settings = {
            "maxPartitionBytes": block_size,
            "minPartitionNum": 1,
            "openCostInBytes": block_size // 40,
        }
        return temporary_settings(
            self._spark,
            {f"spark.sql.files.{key}": value for key, value in settings.items()},
        )


def scan_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read the physical lines of the given files, or all files under a directory, without the byte order mark."""
    with limit_listing_parallelism(spark):
        return spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)


def list_files(spark: SparkSession, directory: str) -> DataFrame:
    """Return the `path`, `length` and `modificationTime` of each non-empty file under a directory."""
    with limit_listing_parallelism(spark):
        return with_path(
            spark.read.load(directory, "binaryFile", recursiveFileLookup=True)
        ).drop("content")


def with_path(scan_df: DataFrame) -> DataFrame:
    """Add the source file `path` to each row of a file scan."""
    return scan_df.withColumn("path", col("_metadata.file_path"))


def parse_file_number(path: str) -> int | None:
    """Return the number after `file_no=` in the file or directory name, else the file name's last digits, else None."""
    # Ignore digits in URL escapes such as %20 and in extensions such as .bz2.
    name = re.sub(r"%[0-9A-F]{2}|\.[a-z]\w*$", "_", path.rpartition("/")[2])
    match = re.search("/file_no=(-?[0-9]+)/?[^/]*$", path) or re.search(
        "([0-9]+)[^0-9]*$", name
    )
    return int(match[1]) if match and -(2**63) <= int(match[1]) < 2**63 else None


def normalize_header(name: str) -> str:
    """Lowercase a header name and remove spaces, hyphens and underscores so it matches across files."""
    return re.sub(HEADER_SEPARATOR_PATTERN, "", name).lower()


def _identify_file(
    path: str, indexes: dict[str, int] | None
) -> tuple[str, int | None, int | None]:
    return path, None if indexes is None else indexes[path], parse_file_number(path)


def _resolve_column_layout(
    header: list[str], header_names: Sequence[str]
) -> tuple[int, list[int]]:
    keys = list(map(normalize_header, header))
    return len(keys), [
        keys.index(key) if key in keys else -1
        for key in map(normalize_header, header_names)
    ]


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], csv: CsvFormat
) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    """Yield each block's lines, flagging whether each ends in quotes when started outside and inside quotes."""
    delimiter = f"\\x{ord(csv.delimiter):02x}"
    quoted = '(?:[^"]|"")*'
    unquoted = f'(?:[^"{delimiter}][^{delimiter}]*)?{delimiter}'
    unclosed_quote = f'(?:(?:"{quoted}")?{unquoted})*"{quoted}'
    patterns = f"^{unclosed_quote}$", f'^{quoted}(?:"{unquoted}{unclosed_quote})?$'

    def with_quote_states(lines: pa.Array) -> Iterator[tuple]:
        columns = [
            lines,
            *[pc.match_substring_regex(lines, pattern) for pattern in patterns],
        ]
        texts, *ends_in_quotes = (
            column.to_numpy(zero_copy_only=False).tolist() for column in columns
        )
        return zip(texts, zip(*ends_in_quotes))

    for key, chunks in groupby(
        chain.from_iterable(map(_split_batch_by_block, batches)), itemgetter(0)
    ):
        yield key, chain.from_iterable(with_quote_states(lines) for _, lines in chunks)


def _split_batch_by_block(batch: pa.RecordBatch) -> Iterator[tuple[tuple, pa.Array]]:
    """Split a batch at block boundaries so unconsumed lines are never converted to Python objects."""
    path, block, is_split, lines = batch.columns
    is_boundary = pc.or_(
        pc.not_equal(path[1:], path[:-1]), pc.not_equal(block[1:], block[:-1])
    )
    for start, end in pairwise(
        [0, *is_boundary.to_numpy(zero_copy_only=False).nonzero()[0] + 1, len(batch)]
    ):
        yield (
            path[start].as_py(),
            block[start].as_py(),
            is_split[start].as_py(),
        ), lines[start:end]


def _assemble_records(
    lines: Iterable[tuple], in_quotes: bool, record_count: int
) -> Iterator[tuple[int, bytes, bool]]:
    """Yield (index, text, is_complete) for each record in a block. Records that span blocks are incomplete."""
    parts, is_complete = [], not in_quotes
    for line, ends_in_quotes in lines:
        if in_quotes or line not in _EMPTY_LINES:
            record_count += not in_quotes
            parts.append(line)
            if not (in_quotes := ends_in_quotes[in_quotes]):
                yield record_count - 1, b"\n".join(parts), is_complete
                parts, is_complete = [], True
    if parts:
        yield record_count - 1, b"\n".join(parts), False


def _split_fields(record: bytes, csv: CsvFormat) -> list[str]:
    text = record.removesuffix(b"\r").decode(csv.encoding, "replace")
    python_csv.field_size_limit(_MAX_FIELD_SIZE)
    # Mask the remaining carriage returns, which Python's reader would treat as record terminators.
    fields = next(
        python_csv.reader(
            [text.replace("\r", _CR_PLACEHOLDER)], delimiter=csv.delimiter
        )
    )
    return (
        [field.replace(_CR_PLACEHOLDER, "\r") for field in fields]
        if "\r" in text
        else fields
    )


def _gather_fragments(fragments_df: DataFrame) -> DataFrame:
    sorted_fragments = sort_array(collect_list(struct("block", "fragment")))["fragment"]
    return fragments_df.groupBy("path", "record_in_file").agg(
        sorted_fragments.alias("fragments")
    )


def _parse_fragments(
    batches: Iterator[pa.RecordBatch], csv: CsvFormat
) -> Iterator[tuple]:
    for batch in batches:
        for row in batch.to_pylist():
            yield row["path"], row["record_in_file"], _split_fields(
                b"\n".join(row["fragments"]), csv
            )


def _map_rows(
    rows: DataFrame, func: Callable[[Iterator], Iterator[tuple]], schema: str
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields tuples."""
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_rows = func(batches)
        while batch := list(islice(output_rows, RECORDS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(batch, row_type))

    return rows.mapInArrow(map_batches, schema)
