"""Shared streaming utilities: file sources, query lifecycle and idempotent sinks."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from plaintscope.session import (
    limit_listing_parallelism,
    is_local,
    get_shuffle_partitions,
    temporary_settings,
)
from plaintscope.sources import filesystem
from plaintscope.sources.keyed_table import KeyedTable
from plaintscope.sources.tables import BatchedTable

# Approximate micro-batch size when processing a backlog.
MAX_BATCH_BYTES = 64 * 1024**3

# Complaints can arrive years late and must still be counted, so there are no watermarks and state
# is never evicted. Keep it off-heap in RocksDB and use changelog checkpointing.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A set of streaming queries checkpointed in `folder`, with a `result` callable that reads their output.

    Each run resumes from the last checkpoint.
    """

    spark: SparkSession
    folder: str
    writers: Mapping[str, DataStreamWriter]
    result: Callable[[], DataFrame]

    def start(self, **trigger_options) -> list[StreamingQuery]:
        """Start the queries with the given trigger, such as `processingTime="10 minutes"`."""
        cores = self.spark.sparkContext.defaultParallelism
        settings = {
            **_STATE_STORE_CONF,
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": cores,
        }
        if is_local(self.spark):
            settings["spark.sql.shuffle.partitions"] = min(
                cores, get_shuffle_partitions(self.spark)
            )
        with temporary_settings(self.spark, settings):
            return [
                writer.trigger(**trigger_options).start(
                    checkpointLocation=get_checkpoint_location(self.folder, name)
                )
                for name, writer in self.writers.items()
            ]

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        # File sources list each batch using the caller's session settings, not the query's copy of them.
        with limit_listing_parallelism(self.spark):
            queries = self.start(availableNow=True)
            try:
                for query in queries:
                    query.awaitTermination()
            finally:
                for query in queries:
                    query.stop()


def get_checkpoint_location(folder: str, query_name: str) -> str:
    """Return the checkpoint path for a query of the job in `folder`."""
    return filesystem.join(folder, "checkpoints", query_name)


def create_file_stream_reader(
    spark: SparkSession, max_files: int | None = None
) -> DataStreamReader:
    """Create a file stream reader that limits each batch to `max_files` files, or to `MAX_BATCH_BYTES` if unset."""
    rate_limit = (
        {"maxFilesPerTrigger": max_files}
        if max_files
        else {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    )
    # By default, Spark ignores files whose modification time is over a week older than the newest file's.
    return spark.readStream.options(
        recursiveFileLookup=True, maxFileAge="36500d", **rate_limit
    )


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: str, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files from `folder` and its subfolders."""
    filesystem.require_exists(spark, folder, "landing folder")
    return create_file_stream_reader(spark, max_files).schema(schema).parquet(folder)


def make_idempotent_sink(
    table: KeyedTable | BatchedTable, write_batch: Callable[[DataFrame, int], object]
) -> Callable[[DataFrame, int], None]:
    """Wrap `write_batch` in an idempotent `foreachBatch` sink that uses the batch ID as the table version.

    If the job stops after writing a batch but before committing it to the checkpoint, Spark replays the
    batch. The replay goes to a no-op sink, so the state store catches up with the table without a second write.
    """

    def sink(batch_df: DataFrame, batch_id: int) -> None:
        if table.version() == batch_id:
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, batch_id)

    return sink
