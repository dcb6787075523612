"""Vocabulary fitting and TF-IDF feature extraction."""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_if,
    desc,
    inline,
    inline_outer,
    lit,
    log,
    size,
    sort_array,
)

from plaintscope import schemas
from plaintscope.functions import tfidf
from plaintscope.functions.text import content_words, unigrams_and_bigrams
from plaintscope.session import run_together, get_shuffle_partitions
from plaintscope.sources import filesystem
from plaintscope.sources.tables import StoredTable

# Cap the partition count, since each partition sends its top `max_terms` to the task that selects the vocabulary.
_MAX_TOP_K_PARTITIONS = 256


@dataclass(frozen=True)
class VocabularySettings:
    """Document frequency bounds for terms, and how many of the most frequent eligible terms to keep."""

    min_documents: int = 5
    max_document_share: float = 0.9
    max_terms: int = 50_000


@dataclass(frozen=True)
class Vocabulary:
    """Fitted terms and their statistics in `term_index` order, with the stop words used to fit them.

    It has at most `max_terms` rows regardless of corpus size, so it fits in memory in every task.
    """

    table: pa.Table
    stop_words: tuple[str, ...]

    @property
    def terms(self) -> list[str]:
        """The terms in index order."""
        return self.table["term"].to_pylist()

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the vocabulary as a DataFrame."""
        return spark.createDataFrame(self.table, schemas.VOCABULARY)

    def weights(self, documents: DataFrame, id_column: str) -> DataFrame:
        """Return TF-IDF weights per document and in-vocabulary term. A document with none gets one row with term ''."""
        entries = tfidf.term_weights(
            col("terms"), self.terms, self.table["idf"].to_numpy()
        )
        exploded = with_terms(documents, self.stop_words).select(
            id_column, inline_outer(entries)
        )
        return exploded.fillna({"term": "", "term_count": 0, "weight": 0.0})

    def vectorize(self, documents: DataFrame) -> DataFrame:
        """Add the sparse `features` vector of each document. Supports streaming input."""
        features = tfidf.weight_vector(
            col("terms"), self.terms, self.table["idf"].to_numpy()
        )
        return with_terms(documents, self.stop_words).select(
            *documents.columns, features.alias("features")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the terms and stop words under `path`, overwriting any existing ones."""
        terms_table, stop_words_table = _get_vocabulary_tables(spark, path)
        stop_words_df = spark.createDataFrame(
            pa.table({"word": pa.array(self.stop_words, pa.string())})
        )
        run_together(
            spark,
            lambda: terms_table.write(self.to_frame(spark).coalesce(1)),
            lambda: stop_words_table.write(stop_words_df.coalesce(1)),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Vocabulary":
        """Load a vocabulary written by `save`."""
        terms, stop_words = (
            table.read().toArrow() for table in _get_vocabulary_tables(spark, path)
        )
        return cls(terms.sort_by("term_index"), tuple(stop_words["word"].to_pylist()))


def _get_vocabulary_tables(
    spark: SparkSession, path: str
) -> tuple[StoredTable, StoredTable]:
    return (
        StoredTable(spark, filesystem.join(path, "terms"), schemas.VOCABULARY),
        StoredTable(spark, filesystem.join(path, "stop_words"), schemas.STOP_WORDS),
    )


def with_terms(documents: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Add `terms`: the unigrams and bigrams of `narrative_clean` after stop word removal."""
    tokenized = documents.withColumn(
        "words", content_words(col("narrative_clean"), stop_words)
    )
    return tokenized.select(
        *documents.columns, unigrams_and_bigrams(col("words")).alias("terms")
    )


def fit_vocabulary(
    documents: DataFrame,
    stop_words: Sequence[str],
    settings: VocabularySettings = VocabularySettings(),
) -> Vocabulary:
    """Fit a vocabulary of the most frequent eligible terms, with idf = ln((1 + N) / (1 + doc_count)) + 1.

    `documents` is scanned twice, so pass a materialized table.
    """
    corpus_size = documents.count()
    # In a document's sorted terms, only the last occurrence of a term differs from the next element. This lets
    # one aggregation compute both document frequency and total count, without first grouping by document.
    sorted_terms = with_terms(documents, stop_words).select(
        sort_array("terms").alias("term")
    )
    occurrences = sorted_terms.select(
        inline(arrays_zip("term", F.slice("term", 2, size("term")).alias("following")))
    )
    is_last = ~col("term").eqNullSafe(col("following"))
    doc_count = col("doc_count")
    eligible = (
        occurrences.groupBy("term")
        .agg(count_if(is_last).alias("doc_count"), count("*").alias("total_count"))
        .filter(doc_count >= settings.min_documents)
        .filter(
            doc_count
            <= lit(settings.max_document_share).cast("decimal(10,9)") * corpus_size
        )
    )
    if get_shuffle_partitions(documents.sparkSession) > _MAX_TOP_K_PARTITIONS:
        eligible = eligible.repartition(_MAX_TOP_K_PARTITIONS, "term")
    top_terms = (
        eligible.orderBy(desc("total_count"), "term")
        .limit(settings.max_terms)
        .withColumn("idf", log((1 + corpus_size) / (1 + doc_count)) + 1)
        .toArrow()
        .sort_by("term")
    )
    return Vocabulary(
        top_terms.add_column(
            1, "term_index", pa.array(range(len(top_terms)), pa.int32())
        ),
        tuple(stop_words),
    )
