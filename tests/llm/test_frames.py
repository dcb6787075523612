import pytest
from pyspark.sql.functions import col, raise_error, when

from plaintscope.llm.frames import RollingCheckpoint
from plaintscope.sources import filesystem
from tests.helpers import collect_rows


def test_previous_checkpoint_is_deleted_only_after_successful_write(spark):
    checkpoint = RollingCheckpoint("test")
    first_df = checkpoint.store(spark.range(3))
    files = first_df.inputFiles()
    with pytest.raises(Exception, match="lost"):
        checkpoint.store(
            first_df.select(
                when(col("id") == 1, raise_error("lost")).otherwise(0).alias("id")
            )
        )
    second_df = checkpoint.store(first_df.withColumn("id", col("id") + 10))
    assert collect_rows(second_df) == [(10,), (11,), (12,)]
    assert files and not any(filesystem.exists(spark, path) for path in files)
