"""Skew-resistant group counts, joins and running totals that never send a whole group to one task.

A single form letter or invalid ID can account for a third of a table, so a plain window or join on
such a key would put all of those rows in one partition.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    desc,
    element_at,
    explode,
    floor,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from plaintscope.operators.shaping import unique_column_name
from plaintscope.session import get_shuffle_partitions
from plaintscope.sources.scratch import Scratch

MAX_HOT_KEYS = 1_000
_MIN_SALTS = 64
_SAMPLE_FRACTION = 0.01
_MIN_ROWS_PER_SALT = 250

Scopes = Mapping[str, Sequence[str]]


def flag_duplicates(
    df: DataFrame, scopes: Scopes, row_id: str = "record_no"
) -> DataFrame:
    """Add a boolean column named after each scope, true if another row has the same values for its keys.

    The scopes must share their first key, and `row_id` must be unique.
    """
    sizes_df = _compute_salted_group_sizes(df, scopes, row_id)
    return sizes_df.select(
        *df.columns, *[(col(name) >= 2).alias(name) for name in scopes]
    )


def with_group_sizes(
    df: DataFrame,
    scopes: Scopes,
    row_id: str = "record_no",
    repeated_only: bool = False,
) -> DataFrame:
    """Like `flag_duplicates`, but add the exact group size for each scope, including the row itself.

    `repeated_only` drops rows that are unique in every scope, which avoids shuffling them again.
    """
    salted_window = _salted_window(scopes)
    sizes_df = _compute_salted_group_sizes(df, scopes, row_id)
    if repeated_only:
        sizes_df = sizes_df.filter(array_max(array(*scopes)) >= 2)
    return sizes_df.select(
        *df.columns, *[F.max(name).over(salted_window).alias(name) for name in scopes]
    )


def _compute_salted_group_sizes(
    df: DataFrame, scopes: Scopes, row_id: str
) -> DataFrame:
    """Split each group into salted buckets and sum their sizes across one representative row per bucket.

    Representative rows get the size of the whole group; all other rows get the size of their bucket.
    This scans the input once, whereas aggregating and joining back would scan it twice.
    """
    salted_window = _salted_window(scopes)
    is_representative = col(row_id) == F.min(row_id).over(salted_window)
    salted_df = df.withColumn("_salt", _salt(row_id, _num_salts(df))).withColumns(
        {
            "_slice_size": count("*").over(salted_window),
            "_lane": when(is_representative, -1).otherwise(col("_salt")),
        }
    )
    size_columns = {
        name: when(
            col("_lane") == -1,
            F.sum("_slice_size").over(Window.partitionBy(*keys, "_lane")),
        ).otherwise(col("_slice_size"))
        for name, keys in scopes.items()
    }
    shared_key = next(iter(scopes.values()))[0]
    return salted_df.repartition(shared_key, "_lane").withColumns(size_columns)


def _salted_window(scopes: Scopes):
    return Window.partitionBy(
        *dict.fromkeys(key for keys in scopes.values() for key in keys), "_salt"
    )


def _num_salts(df: DataFrame) -> int:
    return max(_MIN_SALTS, get_shuffle_partitions(df.sparkSession))


def _salt(row_id: str, num_salts: Column | int) -> Column:
    # Unlike rand(), a hash is deterministic, so a row keeps its salt when a task is retried.
    return pmod(xxhash64(row_id), lit(num_salts)).cast("int")


def find_hot_keys(df: DataFrame, key: str) -> dict:
    """Map the most frequent values of `key` to the number of salts to distribute their rows across.

    Frequencies are estimated from a sample. They affect only partitioning, never the results.
    """
    grouped_sample = df.select(key).sample(_SAMPLE_FRACTION, seed=0).groupBy(key)
    salt_counts = grouped_sample.agg(
        floor(count(key) / _SAMPLE_FRACTION / _MIN_ROWS_PER_SALT).alias("salts")
    )
    hot_keys = (
        salt_counts.filter(col("salts") > 1)
        .orderBy(desc("salts"), key)
        .take(MAX_HOT_KEYS)
    )
    max_salts = _num_salts(df)
    return {value: min(num_salts, max_salts) for value, num_salts in hot_keys}


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    row_id: str = "record_no",
) -> DataFrame:
    """Perform an inner or left equi-join, salting the left side's hot and null keys to reduce skew.

    Only right-side rows with hot keys are replicated; all others are shuffled once, as in a plain join.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join is 'inner' or 'left', not {how!r}")
    num_salts = lit(1)
    if hot_keys := find_hot_keys(left, key):
        salts_by_key = map_from_arrays(
            lit(list(hot_keys)), lit(list(hot_keys.values()))
        )
        num_salts = when(
            col(key).isin(*hot_keys), element_at(salts_by_key, col(key))
        ).otherwise(1)
    salt_col = unique_column_name("salt", left, right)
    left = left.withColumn(
        salt_col,
        _salt(row_id, when(col(key).isNull(), _num_salts(left)).otherwise(num_salts)),
    )
    right = right.withColumn(salt_col, explode(sequence(lit(0), num_salts - 1)))
    return left.join(right, [key, salt_col], how).drop(salt_col)


def deduplicate_by_key(
    df: DataFrame, key: str, order_by: str = "record_no"
) -> DataFrame:
    """Return the first row for each non-null key. The `order_by` column must not contain nulls.

    Intended for wide rows with few duplicates, where an aggregation would sort and spill each task's
    entire input before the shuffle while removing almost nothing. Instead, only hot keys are pre-filtered.
    """
    filtered = df.filter(col(key).isNotNull())
    if hot_keys := find_hot_keys(df, key):
        is_hot = col(key).isin(*hot_keys)
        min_by_key = dict(df.filter(is_hot).groupBy(key).agg(F.min(order_by)).collect())
        min_map = map_from_arrays(lit(list(min_by_key)), lit(list(min_by_key.values())))
        filtered = filtered.filter(
            when(is_hot, col(order_by) == element_at(min_map, col(key))).otherwise(True)
        )
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(order_by))
    partitioned = filtered.repartition(get_shuffle_partitions(df.sparkSession), key)
    return (
        partitioned.withColumn("_place", row_number)
        .filter(col("_place") == 1)
        .drop("_place")
    )


def with_running_total(
    df: DataFrame,
    value: Column,
    order_by: Sequence[Column | str],
    output_col: str,
    scratch: Scratch,
) -> DataFrame:
    """Add the cumulative sum of an integer `value`. `order_by` must define a total ordering.

    Each range partition is summed by its own task; only one subtotal per partition is collected.
    """
    partitioned = df.repartitionByRange(*order_by).withColumns(
        {"_range": spark_partition_id(), "_value": value}
    )
    partitioned = scratch.materialize(partitioned)
    subtotals = dict(partitioned.groupBy("_range").sum("_value").collect())
    offsets = accumulate(
        (subtotals.get(index, 0) for index in range(max(subtotals, default=0))),
        initial=0,
    )
    offset = lit(list(offsets)).cast("array<bigint>")[col("_range")]
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return partitioned.select(
        *df.columns, (offset + F.sum("_value").over(window)).alias(output_col)
    )
