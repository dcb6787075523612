"""Backfill a streaming job by replaying a stored table as a series of deliveries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod

from plaintscope.sources import archive, filesystem
from plaintscope.sources.scratch import Scratch
from plaintscope.streaming.job import StreamJob, read_parquet_stream

NUM_DELIVERIES = 3


def replay_table(
    df: DataFrame,
    schema: str,
    make_job: Callable[[DataFrame, str], StreamJob],
    num_deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Partition `df` into deliveries, stream them through `make_job(stream, folder)`, and return the job's result."""
    spark = df.sparkSession
    scratch = Scratch(df.sparkSession, "replay")
    deliveries_df = df.withColumn(
        "delivery", monotonically_increasing_id() % num_deliveries
    )
    deliveries_df.write.partitionBy("delivery").parquet(scratch.path("waiting"))
    return _replay_deliveries(
        spark,
        scratch,
        lambda landing, folder: make_job(
            read_parquet_stream(spark, landing, schema), folder
        ),
    )


def replay_archive(
    export_files: DataFrame,
    make_job: Callable[[str, str], StreamJob],
    num_deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Replay archived CSV files through `make_job(csv_folder, folder)`, in the same way as `replay_table`."""
    spark = export_files.sparkSession
    scratch = Scratch(export_files.sparkSession, "replay")
    deliveries_df = export_files.withColumn(
        "delivery", pmod("file_no", lit(num_deliveries))
    )
    archive.unpack(deliveries_df, scratch.path("waiting"), "delivery")
    return _replay_deliveries(spark, scratch, make_job)


def _replay_deliveries(
    spark: SparkSession, scratch: Scratch, make_job: Callable[[str, str], StreamJob]
) -> DataFrame:
    """Move deliveries into the landing folder one at a time, resuming the job from its checkpoint for each."""
    landing = scratch.path("landing")
    filesystem.make_folder(spark, landing)
    job = make_job(landing, scratch.path("job"))
    for index, delivery_path in enumerate(
        filesystem.glob(spark, scratch.path("waiting/delivery=*"))
    ):
        filesystem.move(
            spark, delivery_path, filesystem.join(landing, f"delivery-{index}")
        )
        job.catch_up()
    return job.result()
