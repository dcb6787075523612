"""Column expressions and DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha2,
    spark_partition_id,
    substring,
    unhex,
    xxhash64,
)

from plaintscope.operators.shaping import unique_column_name
from plaintscope.operators.skew import salted_join
from plaintscope.session import temporary_settings
from plaintscope.sources.scratch import Scratch

_STORE_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def utf8(text: str) -> Column:
    """Cast a text column to binary, replacing null with empty bytes."""
    return coalesce(col(text).cast("binary"), lit(b""))


def valid_text(text: str) -> Column:
    """Replace null with '' and invalid UTF-8 sequences with U+FFFD in a text column."""
    return make_valid_utf8(coalesce(col(text), lit("")))


def content_key(text: str) -> Column:
    """Return the first 16 bytes of the text's SHA-256 as a compact shuffle key. Null is treated as empty."""
    # Make the key non-nullable so that joins don't infer an IsNotNull filter, which would prevent exchange reuse.
    return coalesce(unhex(substring(sha2(utf8(text), 256), 1, 32)), lit(b""))


def store(df: DataFrame, scratch: Scratch) -> DataFrame:
    """Checkpoint `df` to shared storage, clean up its upstream shuffle files and return the stored DataFrame."""
    with temporary_settings(df.sparkSession, _STORE_SETTINGS):
        return scratch.materialize(df)


class RollingCheckpoint:
    """Checkpoints successive results, keeping only the latest so that disk usage does not grow with each iteration."""

    def __init__(self, purpose: str):
        self._purpose = purpose
        self._latest: Scratch | None = None

    def store(self, df: DataFrame) -> DataFrame:
        """Checkpoint `df` with `store`. Once it is written, the previous call's result can no longer be read."""
        scratch = Scratch(df.sparkSession, self._purpose)
        checkpointed = store(df, scratch)
        if self._latest:
            self._latest.release()
        self._latest = scratch
        return checkpointed


def look_up(
    df: DataFrame, lookup_df: DataFrame, join_key: str, row_id: str, how: str = "left"
) -> DataFrame:
    """Join `df` to a lookup table with one row per key, using salting to handle key skew in `df`.

    The salt is derived from `row_id` and the partition id, so even identical rows with a hot key can
    be spread across tasks, and the assignment stays deterministic when a task is retried.
    """
    salt_col = unique_column_name("spread", df, lookup_df)
    df = df.withColumn(salt_col, xxhash64(row_id, spark_partition_id()))
    return salted_join(df, lookup_df, join_key, how, salt_col).drop(salt_col)
