"""Helpers for building test data and comparing results."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from plaintscope.domain import CREDIT_REPORTING, EXPORT_COLUMNS
from plaintscope.operators.prepare import (
    clean_narratives,
    select_categories,
    typed_facts,
)
from plaintscope.queries import sql

_TEXT_FIELDS = [(column, pa.string()) for column in EXPORT_COLUMNS]
_COMPLAINTS_SCHEMA = pa.schema([("record_no", pa.int64()), *_TEXT_FIELDS])
_UPDATES_SCHEMA = pa.schema(
    [("update_no", pa.int64()), ("published_at", pa.timestamp("us")), *_TEXT_FIELDS]
)
_DEFAULT_VALUES = {"product": CREDIT_REPORTING, "date_received": "2024-03-05"}


def make_complaint_table(records: Iterable[dict]) -> pa.Table:
    """Build a table of raw complaints numbered from 1, defaulting to credit reporting in March 2024."""
    rows = [
        {"record_no": n, "complaint_id": str(n), **_DEFAULT_VALUES, **record}
        for n, record in enumerate(records, 1)
    ]
    return pa.Table.from_pylist(rows, _COMPLAINTS_SCHEMA)


def make_update_table(records: Iterable[dict]) -> pa.Table:
    """Build a table of raw updates with the same product and date defaults as `make_complaint_table`."""
    return pa.Table.from_pylist(
        [{"published_at": 0, **_DEFAULT_VALUES, **record} for record in records],
        _UPDATES_SCHEMA,
    )


def make_subset_df(spark, records: Iterable[dict]) -> DataFrame:
    return select_categories(spark.createDataFrame(make_complaint_table(records)))


def make_facts_df(spark, records: Iterable[dict]) -> DataFrame:
    return typed_facts(make_subset_df(spark, records))


def make_narratives_df(spark, records: Iterable[dict]) -> DataFrame:
    return clean_narratives(make_subset_df(spark, records))


def write_tables(folder: Path, **tables: pa.Table) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*[column.to_pylist() for column in table.columns]))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, rounding floats in the sort key so floating-point error does not affect the order."""

    def sort_key(row: tuple) -> list:
        return [
            (value is not None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(
    df: DataFrame, expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, (int, float)):
            return math.isclose(
                left, right, rel_tol=tolerance, abs_tol=0 if left and right else 1e-12
            )
        return left == right

    actual = collect_rows(df)
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def run_sql(data_dir: str, query_name: str) -> tuple[list[str], list[tuple]]:
    """Run the named query in DuckDB and return its column names and rows."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
        )
    result = connection.execute(sql.load_statements()[query_name])
    return [column[0] for column in result.description], result.fetchall()


def fetch_sql_rows(data_dir: str, query_name: str) -> list[tuple]:
    return run_sql(data_dir, query_name)[1]
