"""Helpers for running vectorized kernels on executors over size-bounded Arrow chunks."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, explode, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plaintscope.llm.arrays import lengths_to_offsets, run_offsets
from plaintscope.operators.shaping import unique_column_name

CHUNK_BYTES = 1 << 20
_ROW_OVERHEAD = 256

# A kernel returns one Arrow array, NumPy array or list per column of its schema.
Kernel = Callable[..., Sequence]


def append_columns(
    df: DataFrame,
    kernel: Kernel,
    schema: str,
    text: Column,
    *extra_columns: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Append the columns computed by `kernel(text, *extra_columns)`, replacing any with the same names.

    The kernel must return one row per input row. Only its arguments are serialized to the Python
    worker. A text is never split across chunks, regardless of its length.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @arrow_udf(spark_schema)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in _iter_chunks(
                pa.RecordBatch.from_struct_array(batch), "0", chunk_bytes
            ):
                yield _to_record_batch(
                    kernel(*chunk.columns), arrow_schema
                ).to_struct_array()

    arguments = struct(
        *[column.alias(str(i)) for i, column in enumerate([text, *extra_columns])]
    )
    result_col = unique_column_name("result", df)
    # Wrap the UDF in explode() so that pushing down a filter on the result cannot evaluate the kernel twice.
    result_df = df.withColumn(result_col, explode(array(apply_kernel(arguments))))
    return result_df.withColumns(
        {name: col(result_col)[name] for name in spark_schema.names}
    ).drop(result_col)


def map_chunks(
    df: DataFrame, kernel: Kernel, schema: str, payload_col: str
) -> DataFrame:
    """Apply `kernel` to record batch chunks, sized by the byte length of `payload_col`, and return its output rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _iter_chunks(batch, payload_col, CHUNK_BYTES):
                yield _to_record_batch(kernel(chunk), arrow_schema)

    return df.mapInArrow(apply_kernel, schema)


def map_groups(
    df: DataFrame, key: str, kernel: Kernel, schema: str, payload_col: str
) -> DataFrame:
    """Like `map_chunks`, but keep all rows with the same integer `key` contiguous in a single chunk.

    Unlike `applyInArrow`, this batches many small groups into one call. The caller must bound the group size.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for chunk in _iter_chunks(batch, payload_col, CHUNK_BYTES):
                if last_group_start := run_offsets(chunk[key].to_numpy())[-2]:
                    yield _to_record_batch(
                        kernel(pa.concat_batches([*buffer, chunk[:last_group_start]])),
                        arrow_schema,
                    )
                    buffer = []
                elif buffer and buffer[0][key][0] != chunk[key][0]:
                    yield _to_record_batch(
                        kernel(pa.concat_batches(buffer)), arrow_schema
                    )
                    buffer = []
                buffer.append(chunk[last_group_start:])
        if buffer:
            yield _to_record_batch(kernel(pa.concat_batches(buffer)), arrow_schema)

    return (
        df.repartition(key).sortWithinPartitions(key).mapInArrow(apply_kernel, schema)
    )


def _iter_chunks(
    batch: pa.RecordBatch, payload_col: str, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    sizes = (
        pc.binary_length(batch[payload_col]).fill_null(0).to_numpy().astype(np.int64)
        + _ROW_OVERHEAD
    )
    for start, end in pairwise(
        run_offsets(lengths_to_offsets(sizes)[:-1] // chunk_bytes)
    ):
        yield batch[start:end]


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
