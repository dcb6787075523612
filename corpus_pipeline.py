"""Convert raw documents to training tokens: language filtering, deduplication, decontamination and BPE encoding.

Each stage takes a SparkSession, the output of the previous stage, and the corpus directory.
Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from plaintscope.llm import (
    bpe,
    decontamination,
    language,
    near_duplicates,
    queries,
    repeats,
)
from plaintscope.llm.frames import RollingCheckpoint

# About 50 short words. A duplicate substring this long indicates copied text rather than a common phrase.
MIN_PASSAGE_BYTES = 250


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no dominant language: null text, text without letters, or evenly mixed languages.

    The language model is fitted on the `lang` labels of the documents outside the held-out set.
    If none of them is labelled, no language can be identified and all documents are dropped.
    """
    return language.filter_identified(
        docs, language.fit_languages(docs.filter(~queries.is_held_out()))
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, including duplicate rows, keeping the document with the lowest ID.

    Documents with no words are retained.
    """
    return near_duplicates.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long duplicate substrings, drop documents with no remaining content, and recompute `n_chars`.

    Null and empty input texts pass through unchanged.
    """
    return repeats.deduplicate_substrings(docs, MIN_PASSAGE_BYTES).withColumn(
        "n_chars", length("text").cast("long")
    )


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null and empty texts are retained."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ID, token count, round-trip digests and token IDs. Null text yields no tokens."""
    encoded_df = bpe.encode(docs, queries.default_vocabulary(spark), round_trip=True)
    return encoded_df.select("doc_id", *queries.token_digests(), "token_ids")


STAGES = [
    ("language_id", filter_by_language),
    ("near_dedup", deduplicate_documents),
    ("suffix_array_dedup", remove_repeated_passages),
    ("decontamination", decontaminate_documents),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is checkpointed as Parquet and deleted once the next stage has written its output.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    checkpoint = RollingCheckpoint("corpus-pipeline")
    for _, stage in STAGES:
        docs = checkpoint.store(stage(spark, docs, sf_dir))
    return docs
