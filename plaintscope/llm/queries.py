"""Predefined corpus jobs. Each takes a Spark session and a folder of Parquet tables, and reads its tables in full.

The tables are `documents` (doc_id, text, lang), `labels` (doc_id, toxic), `benchmark` (item_id, text)
and `pages` (page_id, url, html). Texts and token lists are reported as SHA-256 digests.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    map_keys,
    sha2,
    size,
    sort_array,
    try_element_at,
    when,
)

from plaintscope.llm import (
    bpe,
    decontamination,
    language,
    licenses,
    near_duplicates,
    repeats,
    sharding,
    toxicity,
    warc,
)
from plaintscope.llm.frames import store, utf8
from plaintscope.sources import filesystem
from plaintscope.sources.scratch import Scratch

N_SHARDS = 24
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(filesystem.join(folder, f"{name}.parquet"))


def default_vocabulary(
    spark: SparkSession, folder: str | None = None
) -> bpe.Vocabulary:
    """Load the byte-level BPE vocabulary from a folder on the submitting machine (default: `TOKENIZER_DIR`)."""
    return bpe.load_vocabulary(
        spark,
        f"file:{Path(folder or os.environ['TOKENIZER_DIR'], TOKENIZER_FILE).resolve()}",
    )


def is_held_out() -> Column:
    """Return whether a row is in the 25% holdout split excluded from training; false for a null id."""
    return coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's primary language and language proportions with a model fit on the training split."""
    docs = read_table(spark, sf_dir, "documents")
    predictions = language.identify_languages(
        docs, language.fit_languages(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        _detected_languages(),
    )


def _detected_languages() -> Column:
    return array_join(sort_array(map_keys("lang_shares")), ",").alias("languages")


def warc_round_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return the record metadata for each page.

    Size and digest describe the payload read back. Revisit records use the original response's payload.
    """
    result_scratch = Scratch(spark, "archived-pages")
    with Scratch(spark, "archives") as scratch:
        warc.write_archives(read_table(spark, sf_dir, "pages"), scratch.path("warc"))
        entries = warc.scan_archives(spark, scratch.path("warc")).withColumns(
            {
                "page_id": try_element_at(
                    "fields", lit(warc.PAGE_ID_FIELD.lower())
                ).cast("long"),
                "payload_bytes": length("payload").cast("long"),
                "payload_digest": sha2("payload", 256),
            }
        )
        entries = store(entries.drop("fields", "payload"), result_scratch)
    payload_cols = ["payload_bytes", "payload_digest"]
    records = warc.resolve_revisits(
        warc.quarantine_gaps(entries, result_scratch.path("gaps")),
        ["page_id", *payload_cols],
    )
    is_revisit = col("record_type") == "revisit"
    return records.select(
        "page_id",
        *[
            when(is_revisit, col("original")[name]).otherwise(col(name)).alias(name)
            for name in payload_cols
        ],
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes covered by repeated 400-byte substrings, and hash the remaining bytes."""
    deduplicated = repeats.remove_repeats(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    n_bytes = length(utf8("text")).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model fit on the training split's labels."""
    docs = read_table(spark, sf_dir, "documents")
    model = toxicity.fit_toxicity(
        docs, read_table(spark, sf_dir, "labels").filter(~is_held_out())
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    return near_duplicates.near_duplicate_groups(read_table(spark, sf_dir, "documents"))


def shard_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 24 shards balanced by row count.

    `size` is the text length in bytes plus 8 for the id; a null text has length 0 and checksum 0.
    `grown_shard` is null because adding a shard requires a full rebalance when sharding by row count.
    """
    manifest = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (length(utf8("text")).cast("long") + 8).alias("size"),
        crc32(utf8("text")).alias("text_crc32"),
    )
    return sharding.assign_shards(manifest, N_SHARDS, order=manifest.columns).select(
        *manifest.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def token_round_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    encoded = bpe.encode(
        read_table(spark, sf_dir, "documents"),
        default_vocabulary(spark),
        round_trip=True,
    )
    return encoded.select("doc_id", *token_digests())


def token_digests() -> list[Column]:
    """Build the `n_tokens`, `ids_sha256` and `decoded_sha256` columns for rows encoded with `round_trip=True`."""
    return [
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    ]


def license_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect the licenses that each document mentions or quotes."""
    return licenses.scan_licenses(read_table(spark, sf_dir, "documents")).drop(
        "matches"
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching benchmark items."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
