"""A toxicity classifier regularised to reduce bias against texts that mention identity groups.

The model is a sparse logistic regression over words and word stems. Its weights are non-negative,
so padding an insult with harmless text cannot lower the score. Every labelled sentence containing
an identity term is paired with counterfactuals that substitute another term, and the squared
logit difference is penalised (Garg et al., "Counterfactual Fairness in Text Classification
through Robustness", 2019).
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    lit,
    log,
    octet_length,
    try_divide,
    when,
    xxhash64,
)

from plaintscope.llm.arrays import lengths_to_offsets, offsets_to_segment_ids
from plaintscope.llm.batches import append_columns, map_chunks
from plaintscope.llm.frames import store, valid_text
from plaintscope.llm.words import Words, unicode_words
from plaintscope.sources.scratch import Scratch

# Identity group terms. Terms in the same tuple are interchangeable within a sentence.
IDENTITY_TERMS = (
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    ("gay", "straight", "lesbian", "bisexual", "queer", "homosexual", "heterosexual"),
    ("transgender", "cisgender", "nonbinary", "female", "male"),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    (
        "black",
        "white",
        "asian",
        "latino",
        "arab",
        "african",
        "european",
        "mexican",
        "chinese",
        "indian",
    ),
    ("immigrants", "citizens", "refugees", "foreigners", "locals"),
    ("deaf", "blind", "disabled", "autistic", "elderly", "young"),
)

_STEM_LENGTHS = range(3, 9)
# Critical value of the likelihood-ratio test at the 0.1% significance level, in nats.
_MIN_LOG_LIKELIHOOD_GAIN = 5.4
_MAX_TERM_BYTES = 100
_VECTOR_SCHEMA = "entries array<struct<term: int, value: int>>"
_MAX_SWEEPS = 100
_TOLERANCE = 1e-3
_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"[^\W_]+")


class ToxicityModel(NamedTuple):
    """Model coefficients. A text's logit is `bias` plus the weights of each distinct word and its stems (suffixed '*')."""

    weights: dict[str, float]
    bias: float


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    counterfactual_weight: float = 5.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    l1_penalty: float = 0.5,
    max_examples: int = 100_000,
    max_terms: int = 1_024,
    text_col: str = "text",
    id_col: str = "doc_id",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a toxicity model on the full text of the documents labelled 0 or 1 in `labels_df`.

    At most `max_examples` labelled documents are sampled by ID hash, and the model has at most
    `max_terms` terms. These limits bound all broadcast and collected data. `l1_penalty` controls
    sparsity, and `counterfactual_weight` is the penalty per sentence containing an identity term.

    Null labels and null IDs are ignored, null text is treated as empty, and conflicting labels
    resolve to toxic. If either class is missing, every text scores the smoothed fraction of toxic
    examples, which is 0.5 for an empty training set.
    """
    deduped_labels_df = (
        labels_df.select(
            col(id_col).alias("id"), (col(label_col).cast("int") > 0).alias("toxic")
        )
        .dropna()
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled_labels_df = broadcast(
        deduped_labels_df.orderBy(xxhash64("id"), "id").limit(max_examples)
    )
    texts_df = docs_df.select(
        col(id_col).alias("id"), valid_text(text_col).alias("text")
    )
    with Scratch(docs_df.sparkSession, "toxicity") as scratch:
        examples_df = store(
            texts_df.join(sampled_labels_df, "id").select("text", "toxic"), scratch
        )
        terms = _select_predictive_terms(examples_df, max_terms)
        vectors = map_chunks(
            examples_df,
            partial(_vectorize_examples, terms=terms),
            f"{_VECTOR_SCHEMA}, toxic boolean, n double",
            "text",
        )
        compute_deltas = partial(
            _counterfactual_deltas, terms=terms, identity_terms=identity_terms
        )
        deltas = map_chunks(
            examples_df, compute_deltas, f"{_VECTOR_SCHEMA}, n double", "text"
        )
        vectors, deltas = _aggregate_row_weights(
            vectors, max_examples
        ), _aggregate_row_weights(deltas, max_examples)
    weights, bias = _fit_coordinate_descent(
        vectors, deltas, len(terms), counterfactual_weight, l1_penalty
    )
    return ToxicityModel(
        {term: float(weight) for term, weight in zip(terms, weights) if weight > 0},
        bias,
    )


def score_toxicity(
    docs_df: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.3,
    text_col: str = "text",
) -> DataFrame:
    """Add `score`, the full text's toxicity probability, and `predicted`, 1 if `score >= threshold`, else 0.

    Null and empty texts get the model's lowest score. Rows are scored independently, without a shuffle.
    Existing columns with the same names are replaced.
    """
    terms = list(model.weights)
    weights = np.array(list(model.weights.values()))

    def score_batch(texts: pa.Array) -> tuple:
        doc_terms = _extract_known_terms(texts, terms)
        logits = model.bias + np.bincount(
            offsets_to_segment_ids(doc_terms.offsets),
            weights[doc_terms.codes],
            len(texts),
        )
        return (_sigmoid(logits),)

    scored_df = append_columns(
        docs_df, score_batch, "score double", valid_text(text_col)
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def generate_counterfactuals(
    sentence: str, identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> Iterator[str]:
    """Yield one variant of the sentence per identity term substitution, as space-separated lowercase words."""
    words = _WORD.findall(sentence.lower())
    for group in identity_terms:
        for original in filter(words.__contains__, group):
            for replacement in filter(original.__ne__, group):
                yield " ".join(
                    replacement if word == original else word for word in words
                )


def _with_stems(vocabulary: pa.Array) -> pa.Array:
    """Return the vocabulary followed by its stems of each length, null unless the word is longer than the stem.

    Stems let rare variants of the same insult share a feature.
    """
    word_lengths = pc.utf8_length(vocabulary)
    term_arrays = [vocabulary]
    for stem_length in _STEM_LENGTHS:
        longer_words = pc.if_else(
            pc.greater(word_lengths, stem_length), vocabulary, None
        )
        term_arrays.append(
            pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(longer_words, 0, stem_length), "*", ""
            )
        )
    return pa.concat_arrays(term_arrays)


def _words_to_terms(words: Words, terms: pa.Array, term_ids: pa.Array) -> Words:
    """Map each text's distinct words to terms. `term_ids` is aligned with `_with_stems` and null for non-terms."""
    term_ids_by_word = (
        term_ids.fill_null(-1).to_numpy().reshape(1 + len(_STEM_LENGTHS), -1).T
    )
    words, _ = words.only((term_ids_by_word >= 0).any(axis=1)).counted()
    flat_term_ids = term_ids_by_word[words.codes].ravel()
    valid_indices = np.flatnonzero(flat_term_ids >= 0)
    return Words(
        terms,
        flat_term_ids[valid_indices],
        np.searchsorted(valid_indices, term_ids_by_word.shape[1] * words.offsets),
    )


def _extract_known_terms(texts: pa.Array, terms: list[str]) -> Words:
    words = unicode_words(texts)
    known_terms = pa.array(terms, pa.string())
    return _words_to_terms(
        words, known_terms, pc.index_in(_with_stems(words.vocabulary), known_terms)
    )


def _term_counts(examples: pa.RecordBatch) -> tuple:
    words = unicode_words(examples["text"])
    terms = _with_stems(words.vocabulary).dictionary_encode()
    doc_terms, _ = _words_to_terms(words, terms.dictionary, terms.indices).counted()
    is_toxic = examples["toxic"].to_numpy(zero_copy_only=False)[
        offsets_to_segment_ids(doc_terms.offsets)
    ]
    count_terms = partial(np.bincount, minlength=len(terms.dictionary))
    return (
        terms.dictionary,
        count_terms(doc_terms.codes),
        count_terms(doc_terms.codes[is_toxic]),
    )


def _select_predictive_terms(examples_df: DataFrame, max_terms: int) -> list[str]:
    """Select the terms most associated with toxic texts by a likelihood-ratio test, strongest first.

    Ties are broken in descending term order, which puts longer forms before their stems.
    """
    n_texts, n_toxic = examples_df.agg(count("*"), count_if("toxic")).first()
    counts_df = map_chunks(
        examples_df, _term_counts, "term string, texts long, toxic long", "text"
    )
    counts_df = counts_df.filter(octet_length("term") <= _MAX_TERM_BYTES)
    counts_df = counts_df.groupBy("term").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
    )
    doc_freq = col("texts")
    toxic_freq = col("toxic")

    def log_likelihood(successes: Column, trials: Column) -> Column:
        return sum(
            when(n > 0, n * log(try_divide(n, trials))).otherwise(0)
            for n in (successes, trials - successes)
        )

    split_log_likelihood = log_likelihood(toxic_freq, doc_freq) + log_likelihood(
        n_toxic - toxic_freq, n_texts - doc_freq
    )
    gain = split_log_likelihood - log_likelihood(lit(n_toxic), lit(n_texts))
    predictive_df = counts_df.filter(
        (gain > _MIN_LOG_LIKELIHOOD_GAIN) & (toxic_freq * n_texts > doc_freq * n_toxic)
    )
    return [
        row.term
        for row in predictive_df.orderBy(gain.desc(), desc("term")).take(max_terms)
    ]


def _vectorize_examples(examples: pa.RecordBatch, terms: list[str]) -> tuple:
    doc_terms, counts = _extract_known_terms(examples["text"], terms).counted()
    entries = pa.StructArray.from_arrays([doc_terms.codes, counts], ["term", "value"])
    return (
        pa.LargeListArray.from_arrays(doc_terms.offsets, entries),
        examples["toxic"],
        np.ones(len(examples)),
    )


def _counterfactual_deltas(
    examples: pa.RecordBatch, terms: list[str], identity_terms: Sequence[Sequence[str]]
) -> tuple:
    """Return nonzero term count deltas per counterfactual. A sentence's counterfactuals share a total weight of 1."""
    alternation = "|".join(
        re.escape(term) for group in identity_terms for term in group
    )
    identity_regex = re.compile(rf"\b(?:{alternation})\b", re.IGNORECASE)
    texts = examples["text"].filter(
        pc.match_substring_regex(
            examples["text"], identity_regex.pattern, ignore_case=True
        )
    )
    deltas, weights = [], []
    for text in texts.to_pylist():
        for sentence in filter(identity_regex.search, _SENTENCE.findall(text)):
            sentence_terms = _extract_known_terms(
                pa.array(
                    [sentence, *generate_counterfactuals(sentence, identity_terms)]
                ),
                terms,
            )
            original, *variants = (
                Counter(term_ids.tolist())
                for term_ids in np.split(
                    sentence_terms.codes, sentence_terms.offsets[1:-1]
                )
            )
            for variant in filter(original.__ne__, variants):
                variant.subtract(original)
                deltas.append(
                    sorted(
                        (term_id, delta) for term_id, delta in variant.items() if delta
                    )
                )
                weights.append(1 / len(variants))
    return deltas, weights


def _aggregate_row_weights(df: DataFrame, limit: int) -> pa.Table:
    """Deduplicate rows, summing their weight `n`, and collect the top `limit` rows by weight."""
    group_cols = [column for column in df.columns if column != "n"]
    aggregated_df = df.groupBy(*group_cols).agg(F.round(F.sum("n"), 9).alias("n"))
    return (
        aggregated_df.orderBy(desc("n"), xxhash64(*group_cols)).limit(limit).toArrow()
    )


def _to_sparse_columns(
    vectors: pa.Table, n_terms: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Convert sparse row vectors to one (row indices, values) pair per term."""
    entries = vectors["entries"].combine_chunks()
    term_ids, values = (column.to_numpy() for column in entries.flatten().flatten())
    order = np.argsort(term_ids, kind="stable")
    row_indices, values = pc.list_parent_indices(entries).to_numpy()[order], values[
        order
    ].astype(np.float32)
    offsets = lengths_to_offsets(np.bincount(term_ids, minlength=n_terms))
    return [
        (row_indices[start:end], values[start:end]) for start, end in pairwise(offsets)
    ]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _fit_coordinate_descent(
    vectors: pa.Table,
    deltas: pa.Table,
    n_terms: int,
    counterfactual_weight: float,
    l1_penalty: float,
) -> tuple[np.ndarray, float]:
    """Minimise log loss + l1_penalty * sum of weights + counterfactual_weight * squared logit deltas."""
    is_toxic = vectors["toxic"].to_numpy()
    sample_weights = vectors["n"].to_numpy()
    penalty_weights = 2 * counterfactual_weight * deltas["n"].to_numpy()
    columns = list(
        zip(_to_sparse_columns(vectors, n_terms), _to_sparse_columns(deltas, n_terms))
    )
    weights = np.zeros(n_terms)
    bias = float(
        np.log(
            (sample_weights[is_toxic].sum() + 0.5)
            / (sample_weights[~is_toxic].sum() + 0.5)
        )
    )
    logits, logit_deltas = np.full(len(is_toxic), bias), np.zeros(len(penalty_weights))

    def newton_step(
        rows: np.ndarray | slice,
        values: np.ndarray | int,
        gradient: float,
        hessian: float,
    ) -> float:
        probs = _sigmoid(logits[rows])
        weighted_values = sample_weights[rows] * values
        gradient += weighted_values @ (probs - is_toxic[rows])
        hessian += weighted_values @ (values * probs * (1 - probs))
        # The Hessian is unreliable far from the optimum, so clip the step to bound the change in any logit.
        step_limit = 2 / np.max(values, initial=2)
        return min(max(-gradient / (hessian + 1e-9), -step_limit), step_limit)

    for _ in range(_MAX_SWEEPS):
        # A pseudocount of 0.5 per class keeps the bias finite when a class is missing.
        prior = _sigmoid(bias)
        step = newton_step(slice(None), 1, prior - 0.5, prior * (1 - prior))
        bias, max_update = bias + step, abs(step)
        logits += step
        for term_id, ((rows, values), (delta_rows, delta_values)) in enumerate(columns):
            weighted_deltas = penalty_weights[delta_rows] * delta_values
            step = max(
                newton_step(
                    rows,
                    values,
                    l1_penalty + weighted_deltas @ logit_deltas[delta_rows],
                    weighted_deltas @ delta_values,
                ),
                -weights[term_id],
            )
            if step:
                weights[term_id] += step
                logits[rows] += step * values
                logit_deltas[delta_rows] += step * delta_values
                max_update = max(max_update, abs(step))
        if max_update < _TOLERANCE:
            break
    return weights, float(bias)
