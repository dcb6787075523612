"""Language identification for documents that may mix several languages.

Each language has a byte n-gram model of its words, and each document is modelled as a mixture of
languages over words. Expectation-maximisation (EM) estimates the mixture weights, and a language is
selected only if it improves the log-likelihood by more than a penalty (based on Lui, Lau and Baldwin,
"Automatic Detection and Language Identification of Multilingual Documents", 2014).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from plaintscope.llm.arrays import (
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from plaintscope.llm.batches import CHUNK_BYTES, append_columns, map_chunks
from plaintscope.llm.frames import valid_text
from plaintscope.llm.words import Words, unicode_words
from plaintscope.operators.shaping import unique_column_name

UNDETERMINED = "und"

_NGRAM_ORDER = 4
_MAX_BUCKETS = 1 << 20
_BACKOFF_WEIGHT = 8.0
_EM_STEPS = 15
# Likelihood ratio floor that limits how much one outlier word, such as a name or checksum, can penalize a language.
_MIN_LIKELIHOOD_RATIO = 1e-4


class LanguageModel(NamedTuple):
    """Counts of hashed byte n-grams of lengths 1 to 4, with one row per language."""

    languages: list[str]
    counts: np.ndarray


def fit_languages(
    docs: DataFrame, text: str = "text", label: str = "lang", max_cells: int = 1 << 22
) -> LanguageModel:
    """Fit a `LanguageModel` by counting n-grams per language over the full texts.

    Rows with a null label are ignored, null texts are treated as empty and rows are not deduplicated.
    `max_cells` caps the total counters across languages, which bounds the data collected and later broadcast.
    """
    labelled = docs.filter(col(label).isNotNull())
    examples = labelled.select(
        valid_text(text).alias("text"), col(label).cast("string").alias("lang")
    )
    languages = sorted(row.lang for row in examples.select("lang").distinct().collect())
    n_buckets = min(_MAX_BUCKETS, max(max_cells // max(len(languages), 1), 1))
    partials = map_chunks(
        examples,
        lambda chunk: _count_ngrams(chunk, languages, n_buckets),
        "cell long, n double",
        "text",
    )
    totals = partials.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(languages) * n_buckets, np.float32)
    counts[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return LanguageModel(languages, counts.reshape(len(languages), n_buckets))


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text", penalty: float = 12.0
) -> DataFrame:
    """Add `lang_pred`, `score` and `lang_shares` columns computed from each full text, without a shuffle.

    `lang_shares` maps each selected language to its proportion of the words. `lang_pred` is the
    language with the largest proportion, with ties broken by name. `score` is that proportion times
    the total single-language posterior probability of the selected languages, so it is low for mixed
    or ambiguous texts. Each additional language must improve the log-likelihood by more than
    `penalty` nats plus half the log of the word count.

    Null texts and texts without letters get 'und', score 0 and an empty map, as do all texts if the
    model has no languages. Rows are classified independently, and existing output columns are replaced.
    """
    schema = "lang_pred string, score double, lang_shares map<string, double>"
    return _append_predictions(docs, model, text, penalty, schema)


def filter_identified(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.6,
    text: str = "text",
    penalty: float = 12.0,
) -> DataFrame:
    """Keep the rows whose primary language is identified with a score of at least `min_score`, adding no columns."""
    lang_col, score_col, shares_col = (
        unique_column_name(name, docs) for name in ("language", "score", "shares")
    )
    schema = f"{lang_col} string, {score_col} double, {shares_col} map<string, double>"
    scored = _append_predictions(docs, model, text, penalty, schema)
    return scored.filter((F.size(shares_col) > 0) & (col(score_col) >= min_score)).drop(
        lang_col, score_col, shares_col
    )


def _append_predictions(
    docs: DataFrame, model: LanguageModel, text: str, penalty: float, schema: str
) -> DataFrame:
    languages = model.languages
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(model.counts)
    # Intermediate arrays have one row per language, so use smaller chunks when there are more languages.
    chunk_bytes = CHUNK_BYTES * 4 // max(len(languages), 4)

    def predict(texts: pa.Array) -> tuple:
        return _predict(
            texts, LanguageModel(languages, broadcast_counts.value), penalty
        )

    return append_columns(
        docs, predict, schema, valid_text(text), chunk_bytes=chunk_bytes
    )


def _extract_words_with_letters(texts: pa.Array) -> Words:
    words = unicode_words(texts)
    return words.only(
        pc.match_substring_regex(words.vocabulary, r"\pL").to_numpy(
            zero_copy_only=False
        )
    )


def _to_padded_bytes(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the words' bytes and offsets, right-padding each word with spaces so that no n-gram spans two words."""
    return flatten_bytes(
        pc.binary_join_element_wise(vocabulary, " " * (_NGRAM_ORDER - 1), "")
    )


def _ngram_buckets(word_bytes: np.ndarray, n_buckets: int) -> Iterator[np.ndarray]:
    """Yield the hash bucket of the n-gram ending at each byte, for each order n starting from 0.

    The last word's padding wraps around to provide the first word's left context.
    """
    yield np.zeros(len(word_bytes), np.int64)
    ngrams = np.ones(len(word_bytes), np.uint64)
    for lag in range(_NGRAM_ORDER):
        ngrams = ngrams << 8 | np.roll(word_bytes, lag)
        yield ((mix64(ngrams) >> 32) * n_buckets >> 32).view(np.int64)


def _count_ngrams(
    chunk: pa.RecordBatch, languages: list[str], n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    cells, totals = [], []
    for language in pc.unique(chunk["lang"]).to_pylist():
        words = _extract_words_with_letters(
            chunk["text"].filter(pc.equal(chunk["lang"], language))
        )
        word_bytes, offsets = _to_padded_bytes(words.vocabulary)
        weights = np.repeat(
            np.bincount(words.codes, minlength=len(words.vocabulary)).astype(float),
            np.diff(offsets),
        )
        counts = np.zeros(n_buckets)
        for buckets in _ngram_buckets(word_bytes, n_buckets):
            np.add.at(counts, buckets, weights)
        nonzero_buckets = np.flatnonzero(counts > 0)
        cells.append(languages.index(language) * n_buckets + nonzero_buckets)
        totals.append(counts[nonzero_buckets])
    return np.concatenate(cells), np.concatenate(totals)


def _word_likelihoods(vocabulary: pa.Array, counts: np.ndarray) -> np.ndarray:
    """Return each word's likelihood per language, relative to its most likely language."""
    word_bytes, offsets = _to_padded_bytes(vocabulary)
    counts_by_order = (
        counts.take(buckets, axis=1)
        for buckets in _ngram_buckets(word_bytes, counts.shape[1])
    )
    context_counts = next(counts_by_order)
    prob = np.float32(1 / 256)
    for ngram_counts in counts_by_order:
        prob = (np.minimum(ngram_counts, context_counts) + _BACKOFF_WEIGHT * prob) / (
            context_counts + _BACKOFF_WEIGHT
        )
        context_counts = np.roll(ngram_counts, 1, axis=1)
    log_probs = np.add.reduceat(
        np.log(prob + np.finfo(np.float32).tiny), offsets[:-1], axis=1
    )
    return np.maximum(np.exp(log_probs - log_probs.max(axis=0)), _MIN_LIKELIHOOD_RATIO)


class _Evidence(NamedTuple):
    """Counts and per-language likelihoods of each text's distinct words. Texts without words are excluded."""

    likelihoods: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values within each text."""
        return np.add.reduceat(values, self.offsets[:-1], axis=-1)

    def of_texts(self, text_indices: np.ndarray) -> "_Evidence":
        """Return the subset for the texts at the given indices."""
        lengths = np.diff(self.offsets)[text_indices]
        positions = concat_ranges(self.offsets[text_indices], lengths)
        return _Evidence(
            self.likelihoods.take(positions, axis=1),
            self.counts[positions],
            lengths_to_offsets(lengths),
        )


def _fit_mixture_em(
    evidence: _Evidence, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM and return the mixture weights and log-likelihoods. Weights initialized to 0 remain 0."""
    lengths = np.diff(evidence.offsets)
    for _ in range(_EM_STEPS):
        joint = np.repeat(weights / weights.sum(axis=0), lengths, axis=1)
        joint *= evidence.likelihoods
        marginal = joint.sum(axis=0)
        joint *= evidence.counts / marginal
        # Clamp tiny weights to avoid slow arithmetic on subnormal floats.
        weights = np.where(weights > 0, np.maximum(evidence.total(joint), 1e-12), 0)
    return weights / weights.sum(axis=0), evidence.total(
        evidence.counts * np.log(marginal)
    )


def _select_mixtures(evidence: _Evidence, penalty: float) -> np.ndarray:
    """Greedily add languages by descending full-mixture weight while the log-likelihood gain exceeds the penalty."""
    n_languages = len(evidence.likelihoods)
    active = np.arange(len(evidence.offsets) - 1)
    full_weights, _ = _fit_mixture_em(
        evidence, np.ones((n_languages, len(active)), np.float32)
    )
    rank = np.argsort(np.argsort(-full_weights, axis=0, kind="stable"), axis=0)
    weights = (rank == 0).astype(np.float32)
    best_log_lik = (
        evidence.total(evidence.counts * np.log(evidence.likelihoods)) * weights
    ).sum(axis=0)
    min_gain = penalty + np.log(evidence.total(evidence.counts)) / 2
    for size in range(2, n_languages + 1):
        candidate, log_lik = _fit_mixture_em(
            evidence.of_texts(active), (full_weights * (rank < size))[:, active]
        )
        accepted = log_lik - best_log_lik[active] > min_gain[active]
        if not accepted.any():
            break
        active = active[accepted]
        weights[:, active], best_log_lik[active] = (
            candidate[:, accepted],
            log_lik[accepted],
        )
    return weights


def _predict(texts: pa.Array, model: LanguageModel, penalty: float) -> tuple:
    labels = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    mixtures = [[] for _ in labels]
    words, counts = _extract_words_with_letters(texts).counted()
    nonempty = np.flatnonzero(np.diff(words.offsets))
    if model.languages and len(nonempty):
        likelihoods = _word_likelihoods(words.vocabulary, model.counts).take(
            words.codes, axis=1
        )
        evidence = _Evidence(
            likelihoods, counts.astype(np.float32), np.unique(words.offsets)
        )
        weights = _select_mixtures(evidence, penalty)
        monolingual_log_lik = evidence.total(evidence.counts * np.log(likelihoods))
        posterior = np.exp(monolingual_log_lik - monolingual_log_lik.max(axis=0))
        labels[nonempty] = np.array(model.languages, object)[weights.argmax(axis=0)]
        scores[nonempty] = np.minimum(
            weights.max(axis=0)
            * (posterior * (weights > 0)).sum(axis=0)
            / posterior.sum(axis=0),
            1,
        )
        for lang_index, text_index in zip(*np.nonzero(weights)):
            mixtures[nonempty[text_index]].append(
                (model.languages[lang_index], float(weights[lang_index, text_index]))
            )
    return labels, scores, mixtures
