"""Streaming jobs over published updates. Redelivered updates are deduplicated, no matter how late they arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from plaintscope import schemas
from plaintscope.domain import PRODUCT_RULES, ProductRule
from plaintscope.functions import codes, text
from plaintscope.functions.parsing import parse_id, parse_timestamp
from plaintscope.operators.classify import LogisticClassifier
from plaintscope.operators.shaping import alias_columns
from plaintscope.operators.updates import (
    new_texts,
    once_per_update,
    with_usable_id,
    without_usable_id,
)
from plaintscope.sources import filesystem
from plaintscope.sources.keyed_table import KeyedTable
from plaintscope.sources.tables import BatchedTable
from plaintscope.streaming.job import StreamJob, make_idempotent_sink

_LATEST_STATE_SCHEMA = (
    "complaint_id bigint, versions bigint, update_no bigint, published_at timestamp_ntz, company string, "
    "response string, has_narrative boolean, narrative_first_at timestamp_ntz"
)
_DELIVERY_AUDIT_SCHEMA = (
    "delivery_day date, updates bigint, in_scope bigint, null_ids bigint, null_dates bigint, "
    "with_narrative bigint, emptied bigint"
)
_LABELS_SCHEMA = "update_no bigint, complaint_id bigint, category string, predicted string, probability double"


def build_latest_state_job(updates: DataFrame, folder: str) -> StreamJob:
    """Build a job that maintains each complaint's latest version and the time its narrative first appeared.

    Each batch upserts only the affected complaints. Updates without a valid ID go to `folder/quarantine`.
    """
    spark = updates.sparkSession
    table = KeyedTable(
        spark,
        filesystem.join(folder, "latest_state"),
        _LATEST_STATE_SCHEMA,
        ("complaint_id",),
    )
    quarantine = KeyedTable(
        spark,
        filesystem.join(folder, "quarantine"),
        schemas.COMPLAINT_UPDATES,
        ("update_no",),
    )
    version_columns = [
        "update_no",
        "published_at",
        "company",
        "response",
        "has_narrative",
    ]
    valid_updates = with_usable_id(updates).withColumn(
        "has_narrative", text.has_narrative(col("narrative"))
    )
    latest_state = (
        once_per_update(valid_updates.select("complaint_id", *version_columns))
        .groupBy("complaint_id")
        .agg(
            count("*").alias("versions"),
            F.max(struct(*version_columns)).alias("newest"),
            F.min(when(col("has_narrative"), col("published_at"))).alias(
                "narrative_first_at"
            ),
        )
        .select("complaint_id", "versions", "newest.*", "narrative_first_at")
    )
    quarantine_sink = make_idempotent_sink(
        quarantine,
        lambda batch_df, batch_id: quarantine.upsert(batch_df.distinct(), batch_id),
    )
    writers = {
        "latest_state": latest_state.writeStream.outputMode("update").foreachBatch(
            make_idempotent_sink(table, table.upsert)
        ),
        "quarantine": without_usable_id(updates).writeStream.foreachBatch(
            quarantine_sink
        ),
    }
    return StreamJob(spark, folder, writers, table.read_or_empty)


def build_delivery_audit_job(
    updates: DataFrame, folder: str, rules: Sequence[ProductRule] = PRODUCT_RULES
) -> StreamJob:
    """Build a job that maintains update counts per publication day, with data quality metrics for in-scope updates."""
    spark = updates.sparkSession
    table = KeyedTable(
        spark,
        filesystem.join(folder, "delivery_audit"),
        _DELIVERY_AUDIT_SCHEMA,
        ("delivery_day",),
    )
    is_in_scope = codes.in_scope(col("product"), col("sub_product"), rules)
    has_in_scope_narrative = is_in_scope & text.has_narrative(col("narrative"))
    checks = {
        "in_scope": is_in_scope,
        "null_ids": is_in_scope & parse_id(col("complaint_id")).isNull(),
        "null_dates": is_in_scope & parse_timestamp(col("date_received")).isNull(),
        "with_narrative": has_in_scope_narrative,
        "emptied": has_in_scope_narrative
        & (text.normalize_text(col("narrative")) == ""),
    }
    check_results = updates.select(
        "update_no",
        col("published_at").cast("date").alias("delivery_day"),
        *alias_columns(checks)
    )
    audit = (
        once_per_update(check_results)
        .groupBy("delivery_day")
        .agg(
            count("*").alias("updates"),
            *[count_if(name).alias(name) for name in checks]
        )
    )
    writer = audit.writeStream.outputMode("complete").foreachBatch(
        make_idempotent_sink(table, table.replace)
    )
    return StreamJob(spark, folder, {"delivery_audit": writer}, table.read_or_empty)


def build_classification_job(
    updates: DataFrame,
    folder: str,
    model_folder: str,
    rules: Sequence[ProductRule] = PRODUCT_RULES,
) -> StreamJob:
    """Build a job that appends the saved classifier's prediction for each new narrative to `folder/labels`."""
    spark = updates.sparkSession
    table = BatchedTable(spark, filesystem.join(folder, "labels"), _LABELS_SCHEMA)
    predictions = LogisticClassifier.load(spark, model_folder).predict(
        new_texts(updates, rules)
    )
    writer = predictions.drop("narrative_clean").writeStream.foreachBatch(
        make_idempotent_sink(table, table.append)
    )
    return StreamJob(spark, folder, {"labels": writer}, table.read)
