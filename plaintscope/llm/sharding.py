"""Deterministically shuffle a corpus into equally sized shards using only built-in Spark functions.

Rows are numbered once, then a keyed Feistel network permutes the row numbers. A row's shard and slot
are determined by its row number, the row count and the seed, and the mapping is invertible
(Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002).
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    call_function,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    reverse,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from plaintscope.llm.frames import store
from plaintscope.operators.shaping import unique_column_name
from plaintscope.sources.scratch import Scratch

_FEISTEL_ROUNDS = 8
# `monotonically_increasing_id` stores the row offset in this many low bits and the partition ID above them.
_ROW_OFFSET_BITS = 33


def assign_shards(
    df: DataFrame, n_shards: int, order: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Add zero-based `row_number`, `shard` and `slot` columns, replacing any with the same names.

    Shard sizes differ by at most one row, and slots are contiguous. The result depends on the seed
    and the `order` columns, not on the input partitioning. Nulls sort first. Rows with equal sort
    keys, including duplicates, get distinct positions in a nondeterministic relative order.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    numbered_df, n_rows = with_row_numbers(df, order)
    position_col = unique_column_name("position", numbered_df)
    shuffled_df = numbered_df.withColumn(
        position_col, permute(col("row_number"), n_rows, seed)
    )
    shard_columns = {
        "shard": (col(position_col) % n_shards).cast("int"),
        "slot": _int_div(col(position_col), n_shards),
    }
    return shuffled_df.withColumns(shard_columns).drop(position_col)


def row_number_at(
    shard: Column, slot: Column, n_shards: int, n_rows: int, seed: int = 0
) -> Column:
    """Return the row number that `assign_shards` maps to a shard and slot, so a reader can resume."""
    return permute(slot * n_shards + shard, n_rows, seed, inverse=True)


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new directory, partitioned by shard, with file names sorting in slot order.

    Large shards are written by multiple tasks.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def with_row_numbers(df: DataFrame, order: Sequence[str]) -> tuple[DataFrame, int]:
    """Return the DataFrame with a global `row_number` ordered by `order`, and the total row count.

    Each task numbers one range partition. Only the per-partition counts are gathered and broadcast.
    """
    id_col, partition_col, offset_col = (
        unique_column_name(prefix, df) for prefix in ("place", "part", "start")
    )
    # Break ties by input partition ID so that a skewed key can span several range partitions.
    partitioned_df = df.withColumn(id_col, spark_partition_id()).repartitionByRange(
        *order, id_col
    )
    indexed_df = partitioned_df.sortWithinPartitions(*order).withColumn(
        id_col, monotonically_increasing_id()
    )
    indexed_df = store(indexed_df, Scratch(df.sparkSession, "row-numbers")).withColumn(
        partition_col, shiftright(id_col, _ROW_OFFSET_BITS)
    )
    preceding_count = F.sum("count").over(Window.orderBy(partition_col)) - col("count")
    offsets_df = (
        indexed_df.groupBy(partition_col)
        .count()
        .select(partition_col, preceding_count.alias(offset_col))
    )
    joined_df = indexed_df.join(broadcast(offsets_df), partition_col)
    row_number = col(offset_col) + col(id_col) % (1 << _ROW_OFFSET_BITS)
    return (
        joined_df.withColumn("row_number", row_number).drop(
            id_col, partition_col, offset_col
        ),
        indexed_df.count(),
    )


def permute(index: Column, n_rows: int, seed: int = 0, inverse: bool = False) -> Column:
    """Apply a seeded permutation of the integers in [0, `n_rows`).

    The Feistel domain size is `n_rows` rounded up to a perfect square. Out-of-range results are
    re-encrypted until they are in range (cycle walking). Each out-of-range value is visited at most
    once, which bounds the number of iterations.
    """
    radix = math.isqrt(max(n_rows - 1, 0)) + 1
    iterations = sequence(lit(0), lit(radix * radix - n_rows))

    def encrypt_if_out_of_range(value: Column, _: Column) -> Column:
        return when(value < n_rows, value).otherwise(
            _feistel_encrypt(value, radix, seed, inverse)
        )

    def cycle_walk(value: Column) -> Column:
        return when(value < n_rows, value).otherwise(
            aggregate(iterations, value, encrypt_if_out_of_range)
        )

    return transform(
        array(_feistel_encrypt(index.cast("long"), radix, seed, inverse)), cycle_walk
    )[0]


def _feistel_encrypt(value: Column, radix: int, seed: int, inverse: bool) -> Column:
    """Apply one pass of the Feistel network, or its inverse, to the two base-`radix` digits of `value`."""

    def make_state(left: Column, right: Column) -> Column:
        return struct(left.alias("left"), right.alias("right"))

    def round_function(half: Column, round_key: Column) -> Column:
        return pmod(xxhash64(lit(seed).cast("long"), round_key, half), radix)

    def encrypt_round(state: Column, round_key: Column) -> Column:
        return make_state(
            state.right,
            pmod(state.left + round_function(state.right, round_key), radix),
        )

    def decrypt_round(state: Column, round_key: Column) -> Column:
        return make_state(
            pmod(state.right - round_function(state.left, round_key), radix), state.left
        )

    round_keys = sequence(lit(1), lit(_FEISTEL_ROUNDS))
    return aggregate(
        reverse(round_keys) if inverse else round_keys,
        make_state(_int_div(value, radix), value % radix),
        decrypt_round if inverse else encrypt_round,
        lambda state: state.left * radix + state.right,
    )


def _int_div(value: Column, divisor: int) -> Column:
    return call_function("div", value, lit(divisor).cast("long"))
