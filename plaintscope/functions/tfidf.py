"""Compute TF-IDF weights for a column of term arrays without a shuffle.

Spark's IDF supports neither the sublinear term frequency nor the +1 offset used here, and no
built-in function creates a sparse vector. Exploding and regrouping the terms would shuffle more
data than the original text, so this step uses Arrow UDFs instead.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this module by value into task closures so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def term_weights(
    terms: Column, vocabulary: Sequence[str], idf: Sequence[float]
) -> Column:
    """Return an array of (`term`, `term_count`, `weight`) structs, one per distinct in-vocabulary term."""
    vocab_array = pa.array(vocabulary, pa.string())
    idf_array = np.asarray(idf, dtype=float)

    @arrow_udf("array<struct<term: string, term_count: int, weight: double>>")
    def compute_weights(documents: pa.Array) -> pa.Array:
        offsets, indices, counts, weights = _compute_tfidf_csr(
            documents, vocab_array, idf_array
        )
        entries = pa.StructArray.from_arrays(
            [vocab_array.take(indices), counts, weights],
            ["term", "term_count", "weight"],
        )
        return pa.ListArray.from_arrays(offsets, entries)

    return compute_weights(terms)


def weight_vector(
    terms: Column, vocabulary: Sequence[str], idf: Sequence[float]
) -> Column:
    """Return the same weights as `term_weights` in a sparse MLlib vector indexed by vocabulary position."""
    vocab_array = pa.array(vocabulary, pa.string())
    idf_array = np.asarray(idf, dtype=float)

    @arrow_udf(VectorUDT())
    def build_sparse_vectors(documents: pa.Array) -> pa.Array:
        offsets, indices, _, weights = _compute_tfidf_csr(
            documents, vocab_array, idf_array
        )
        fields = {
            "type": np.zeros(len(documents), np.int8),
            "size": np.full(len(documents), max(len(vocab_array), 1), np.int32),
            "indices": pa.ListArray.from_arrays(offsets, indices),
            "values": pa.ListArray.from_arrays(offsets, weights),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    return build_sparse_vectors(terms)


def _compute_tfidf_csr(
    documents: pa.Array, vocabulary: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute a batch's TF-IDF matrix in CSR format, returning row offsets, term indices, counts and weights.

    Weights are (1 + ln(count)) * idf, L2-normalised per document.
    """
    n_features = max(len(vocabulary), 1)
    term_ids = (
        pc.index_in(pc.list_flatten(documents), vocabulary).fill_null(-1).to_numpy()
    )
    flat_indices = pc.list_parent_indices(documents).to_numpy() * n_features + term_ids
    flat_indices, counts = np.unique(flat_indices[term_ids >= 0], return_counts=True)
    rows, indices = np.divmod(flat_indices, n_features)
    weights = (1 + np.log(counts)) * idf[indices]
    weights /= np.sqrt(np.bincount(rows, weights**2))[rows]
    offsets = np.searchsorted(rows, np.arange(len(documents) + 1))
    return (
        offsets.astype(np.int32),
        indices.astype(np.int32),
        counts.astype(np.int32),
        weights,
    )
