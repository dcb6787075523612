"""Scratch space on shared storage for intermediate results that must survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from plaintscope.session import is_local
from plaintscope.sources import filesystem


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a local session may go without one."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can read and write"
        )
    return f"file:{tempfile.gettempdir()}"


class Scratch:
    """A uniquely named temporary directory under the checkpoint directory.

    It is deleted on `release`, when its `with` block exits, or otherwise when the application exits.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.folder = filesystem.join(
            get_checkpoint_dir(spark), f"plaintscope-{purpose}-{uuid.uuid4().hex}"
        )
        self._fs, self._made = filesystem.resolve(spark, self.folder)
        self._fs.mkdirs(self._made)
        self._fs.deleteOnExit(self._made)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self.release()

    def release(self) -> None:
        """Delete the directory immediately. Data stored in it can no longer be read."""
        self._fs.delete(self._made, True)
        self._fs.cancelDeleteOnExit(self._made)

    def path(self, name: str) -> str:
        """Return the path of `name` inside this directory."""
        return filesystem.join(self.folder, name)

    def materialize(self, df: DataFrame) -> DataFrame:
        """Write `df` to Parquet once and return a DataFrame that reads it back.

        Unlike a cache, this survives executor loss. Unlike a checkpoint, it allows column
        pruning in later scans and gives the planner accurate size statistics for broadcast joins.
        """
        path = self.path(uuid.uuid4().hex)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize `df` in a dedicated scratch directory that lasts until the application exits."""
    return Scratch(df.sparkSession, purpose).materialize(df)
