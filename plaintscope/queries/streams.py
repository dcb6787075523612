"""Streaming job backfills. Each replays a full table in several batches, restarting the job for every batch."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from plaintscope import schemas
from plaintscope.functions.text import has_narrative
from plaintscope.plans import training
from plaintscope.plans.workspace import Workspace
from plaintscope.sources.dataset import Dataset
from plaintscope.streaming import complaints, updates
from plaintscope.streaming.export import build_export_ingest_job
from plaintscope.streaming.replay import replay_archive, replay_table

# A backfill copies only the columns that its job reads.
_DATED_NARRATIVE_COLUMNS = ("product", "sub_product", "date_received", "narrative")


def stream_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the CSV files into the subset and count the ingested records by file and category."""
    data = Dataset(spark, data_dir)
    subset = replay_archive(
        data.export_files,
        partial(build_export_ingest_job, spark, rules=data.product_rules),
    )
    narrative_count = count_if(has_narrative(col("narrative"))).alias("with_narrative")
    return subset.groupBy("file_no", "category").agg(
        count("*").alias("records"), narrative_count
    )


def stream_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update monthly complaint counts incrementally, with no cutoff for late-arriving data."""
    data = Dataset(spark, data_dir)
    job = partial(complaints.monthly_volume, rules=data.product_rules)
    return replay_table(
        data.complaints.select(*_DATED_NARRATIVE_COLUMNS, "timely"),
        schemas.COMPLAINTS,
        job,
    )


def stream_templated_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the templated share per year, updating earlier years when a duplicate text arrives."""
    data = Dataset(spark, data_dir)
    job = partial(complaints.templated_share, rules=data.product_rules)
    return replay_table(
        data.complaints.select(*_DATED_NARRATIVE_COLUMNS), schemas.COMPLAINTS, job
    )


def stream_latest_complaint_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each complaint's latest published version and when its narrative first appeared."""
    return replay_table(
        Dataset(spark, data_dir).updates,
        schemas.COMPLAINT_UPDATES,
        updates.build_latest_state_job,
    )


def stream_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the IDs, dates and narratives in each daily delivery, deduplicating redelivered rows."""
    data = Dataset(spark, data_dir)
    job = partial(updates.build_delivery_audit_job, rules=data.product_rules)
    return replay_table(data.updates, schemas.COMPLAINT_UPDATES, job)


def stream_classify_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify newly published narratives on arrival using the saved model trained on the export."""
    data = Dataset(spark, data_dir)
    workspace = Workspace.temporary(spark)
    training.train_and_save(data.narratives, data.stop_words, workspace, data.subset)
    job = partial(
        updates.build_classification_job,
        model_folder=workspace.model_folder,
        rules=data.product_rules,
    )
    return replay_table(
        data.updates.select("update_no", "complaint_id", *_DATED_NARRATIVE_COLUMNS),
        schemas.COMPLAINT_UPDATES,
        job,
    )
