"""Tests for streaming jobs: restarts, late data, and failures between writing a batch and checkpointing it."""

import itertools
import os
import pickle
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from plaintscope import schemas
from plaintscope.domain import CREDIT_REPORTING, MORTGAGE
from plaintscope.operators.classify import LogisticClassifier, prepare_training
from plaintscope.sources.csv_records import CsvFormat
from plaintscope.sources.export import NO_PRODUCT_COLUMN, TOO_MANY_FIELDS
from plaintscope.sources.keyed_table import KeyedTable
from plaintscope.sources.tables import StoredTable
from plaintscope.streaming import complaints, updates
from plaintscope.streaming.export import build_export_ingest_job, read_ingested
from plaintscope.streaming.job import StreamJob, read_parquet_stream
from tests.helpers import make_complaint_table, collect_rows, make_update_table


class LandingZone:
    """A landing directory for input files and an output directory for the streaming job."""

    def __init__(self, spark, root):
        self.spark = spark
        self.folder = root / "landing"
        self.output = str(root / "job")
        self.folder.mkdir()
        self._numbers = itertools.count()

    def stream(self, schema: str):
        return read_parquet_stream(self.spark, str(self.folder), schema, max_files=1)

    def deliver(self, table: pa.Table):
        path = self.folder / f"delivery-{next(self._numbers)}.parquet"
        pq.write_table(table, path)
        return path


@pytest.fixture
def landing(spark, tmp_path) -> LandingZone:
    return LandingZone(spark, tmp_path)


@pytest.fixture
def crash(monkeypatch):
    """Return a function that runs a job and injects a failure right after it writes a batch to the given table."""
    original_write = StoredTable.write

    def run_with_failure(job, table_name: str) -> None:
        def write_then_fail(table, df):
            original_write(table, df)
            if f"/{table_name}/" in table.path:
                raise InterruptedError("stopped for the test")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped for the test"
        ):
            patch.setattr(StoredTable, "write", write_then_fail)
            job.catch_up()

    return run_with_failure


def test_monthly_volume_counts_late_rows_once(landing, crash):
    job = complaints.monthly_volume(landing.stream(schemas.COMPLAINTS), landing.output)
    landing.deliver(
        make_complaint_table(
            [{"timely": "Yes"}, {"narrative": "text"}, {"date_received": "bad"}]
        )
    )
    crash(job, "monthly_volume")
    late_file = landing.deliver(
        make_complaint_table([{"date_received": "2012-01-01"}, {}])
    )
    os.utime(late_file, (1e9, 1e9))
    job.catch_up()
    assert collect_rows(job.result()) == [
        (CREDIT_REPORTING, "2012-01", 1, 0, 0),
        (CREDIT_REPORTING, "2024-03", 3, 1, 1),
    ]


def test_late_duplicate_updates_earlier_year(landing, crash):
    def deliver(year: str, *texts: str) -> None:
        landing.deliver(
            make_complaint_table(
                {"narrative": text, "date_received": f"{year}-01-01"} for text in texts
            )
        )

    job = complaints.templated_share(landing.stream(schemas.COMPLAINTS), landing.output)
    deliver("2016", "one", "two", "three", "pair", "pair", "XXXX")
    job.catch_up()
    assert collect_rows(job.result(), "year", "narratives", "templated") == [
        (2016, 5, 2)
    ]
    deliver("2025", "one", "one", "pair", "new")
    crash(job, "templated_share")
    deliver("undated", "two", "one", "later")
    deliver("2020", "later")
    job.catch_up()
    assert collect_rows(job.result(), "year", "narratives", "templated") == [
        (2016, 5, 4),
        (2020, 1, 1),
        (2025, 4, 3),
    ]


def test_late_duplicate_correction_is_independent_of_processing_time(
    landing, monkeypatch
):
    monkeypatch.setattr(F, "current_timestamp", lambda: lit(datetime(2026, 1, 1)))
    job = complaints.templated_share(landing.stream(schemas.COMPLAINTS), landing.output)
    for year, texts in [
        (2016, ["one", "two"]),
        (2020, ["one", "one"]),
        (2025, ["one"]),
    ]:
        landing.deliver(
            make_complaint_table(
                {"narrative": text, "date_received": f"{year}-01-01"} for text in texts
            )
        )
        job.catch_up()
    assert collect_rows(job.result(), "year", "narratives", "templated") == [
        (2016, 2, 1),
        (2020, 2, 2),
        (2025, 1, 1),
    ]


def test_out_of_order_update_does_not_overwrite_latest_state(spark, landing, crash):
    def make_update(update_no: int, **overrides) -> dict:
        return {
            "update_no": update_no,
            "complaint_id": "5",
            "published_at": datetime(2026, 7, update_no),
            **overrides,
        }

    job = updates.build_latest_state_job(
        landing.stream(schemas.COMPLAINT_UPDATES), landing.output
    )
    latest_update = make_update(3, response="Closed")
    invalid_id_update = make_update(9, complaint_id="?")
    landing.deliver(
        make_update_table(
            [latest_update, make_update(2, narrative="text"), invalid_id_update]
        )
    )
    job.catch_up()
    landing.deliver(
        make_update_table(
            [
                make_update(1, company="A", narrative="old"),
                latest_update,
                invalid_id_update,
            ]
        )
    )
    crash(job, "latest_state")
    job.catch_up()
    assert collect_rows(job.result()) == [
        (5, 3, 3, datetime(2026, 7, 3), None, "Closed", False, datetime(2026, 7, 1))
    ]
    quarantine = KeyedTable(
        spark, f"{landing.output}/quarantine", schemas.COMPLAINT_UPDATES, ("update_no",)
    )
    assert collect_rows(quarantine.read(), "update_no", "complaint_id") == [(9, "?")]


def test_delivery_audit_deduplicates_redelivered_updates(landing):
    invalid_update = {
        "update_no": 1,
        "published_at": datetime(2026, 7, 1, 23, 59),
        "date_received": "?",
        "narrative": "XXXX",
    }
    job = updates.build_delivery_audit_job(
        landing.stream(schemas.COMPLAINT_UPDATES), landing.output
    )
    out_of_scope_update = {
        "update_no": 2,
        "published_at": datetime(2026, 12, 1),
        "product": None,
    }
    for delivery in (
        [invalid_update] * 25_000 + [out_of_scope_update],
        [invalid_update],
    ):
        landing.deliver(make_update_table(delivery))
        job.catch_up()
    assert collect_rows(job.result()) == [
        (date(2026, 7, 1), 1, 1, 1, 1, 1, 1),
        (date(2026, 12, 1), 1, 0, 0, 0, 0, 0),
    ]


@pytest.mark.parametrize("split_above", [1_000, 40])
def test_csv_files_are_ingested_exactly_once(spark, landing, crash, split_above):
    job = build_export_ingest_job(
        spark,
        str(landing.folder),
        landing.output,
        csv=CsvFormat(split_above_bytes=split_above),
    )
    (landing.folder / "export 1.csv").write_text(
        'Product,Issue\nMortgage,"two\nlines"\nMortgage,a,b\nOther,c\n'
    )
    crash(job, "subset")
    (landing.folder / "export 2.csv").write_text("ISSUE,product\nfees,Mortgage\n")
    (landing.folder / "export 3.csv").write_text("Issue\n")
    job.catch_up()
    assert collect_rows(job.result(), "file_no", "issue", "category") == [
        (1, "two\nlines", MORTGAGE),
        (2, "fees", MORTGAGE),
    ]
    quarantine = read_ingested(spark, landing.output, "quarantine")
    assert collect_rows(quarantine, "file_no", "reason") == [
        (1, TOO_MANY_FIELDS),
        (3, NO_PRODUCT_COLUMN),
    ]


def test_broadcast_size_does_not_grow_with_csv_file_count(spark, landing, monkeypatch):
    payloads = []
    broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: payloads.append(value) or broadcast(value),
    )
    job = build_export_ingest_job(spark, str(landing.folder), landing.output)
    for file_numbers in (range(2), range(2, 50)):
        for file_no in file_numbers:
            (landing.folder / f"export {file_no}.csv").write_text("Product\nMortgage\n")
        job.catch_up()
    small_batch_bytes, large_batch_bytes = (
        len(pickle.dumps(value)) for value in payloads
    )
    assert large_batch_bytes == small_batch_bytes
    assert collect_rows(job.result(), "file_no") == collect_rows(spark.range(50))


def test_backlog_file_listing_uses_one_task_per_core(spark, landing, monkeypatch):
    queries, start = [], StreamJob.start
    monkeypatch.setattr(
        StreamJob,
        "start",
        lambda job, **trigger: queries.extend(start(job, **trigger)) or queries,
    )
    for file_no in range(50):
        (landing.folder / f"export {file_no}.csv").write_text("Product\nMortgage\n")
    build_export_ingest_job(spark, str(landing.folder), landing.output).catch_up()
    tracker = spark.sparkContext.statusTracker()
    (listing_stage_id,) = tracker.getJobInfo(
        min(tracker.getJobIdsForGroup(queries[0].runId))
    ).stageIds
    assert (
        tracker.getStageInfo(listing_stage_id).numTasks
        == spark.sparkContext.defaultParallelism
    )


def test_streaming_predictions_match_batch_predictions(spark, landing, tmp_path, crash):
    training_df = spark.createDataFrame(
        pa.table(
            {
                "record_no": range(12),
                "category": [CREDIT_REPORTING, MORTGAGE] * 6,
                "narrative_clean": ["bureau", "escrow"] * 6,
            }
        )
    )
    model = LogisticClassifier.fit(prepare_training(training_df, []))
    model.save(spark, str(tmp_path / "model"))
    probability_by_text = dict(
        collect_rows(model.predict(training_df), "narrative_clean", "probability")
    )

    stream = landing.stream(schemas.COMPLAINT_UPDATES)
    job = updates.build_classification_job(
        stream, landing.output, str(tmp_path / "model")
    )
    mislabelled_update = {"update_no": 1, "complaint_id": "8", "narrative": "ESCROW!"}
    landing.deliver(
        make_update_table([mislabelled_update, {"update_no": 2, "narrative": "XXXX"}])
    )
    crash(job, "labels")
    landing.deliver(
        make_update_table([mislabelled_update, {"update_no": 3, "narrative": "bureau"}])
    )
    job.catch_up()
    assert collect_rows(job.result()) == [
        (1, 8, CREDIT_REPORTING, MORTGAGE, probability_by_text["escrow"]),
        (3, None, CREDIT_REPORTING, CREDIT_REPORTING, probability_by_text["bureau"]),
    ]
