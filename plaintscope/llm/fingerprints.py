"""Document fingerprinting with consistent weighted sampling (Ioffe, "Improved Consistent Sampling", 2010).

Each text is represented as a set of words weighted by 1 + ln(count). The probability that two
fingerprints match at a given sample equals the weighted Jaccard similarity of their texts: the sum
of the per-word minimum weights divided by the sum of the per-word maximum weights.
"""

from collections.abc import Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, sequence, size, substring, when

from plaintscope.llm.arrays import mix64
from plaintscope.llm.batches import append_columns
from plaintscope.llm.frames import valid_text
from plaintscope.llm.words import unicode_words

_HEX_DIGITS_PER_SAMPLE = 4
_HASHES_PER_PASS = 1 << 13
_HASHES_PER_TABLE = 3 << 20


def with_fingerprints(
    docs: DataFrame,
    outputs: Mapping[str, str] | None = None,
    n_samples: int = 128,
    seed: int = 0,
) -> DataFrame:
    """Add full-text fingerprint columns, with four hex digits per sample, without a shuffle.

    `outputs` maps each output column to its source text column (default: `fingerprint` to `text`).
    Columns fingerprinted in the same call reuse the samples of their shared words. Identical texts
    get identical fingerprints. Texts without words, including null and empty texts, get a fingerprint
    of all f's. Existing output columns are replaced.
    """
    outputs = outputs or {"fingerprint": "text"}

    def compute_fingerprints(*columns: pa.Array) -> list:
        texts = pa.concat_arrays(columns).dictionary_encode()
        digests = pa.array(
            [
                row.tobytes().hex()
                for row in _compute_signatures(
                    texts.dictionary, n_samples, seed
                ).astype(">u2")
            ]
        )
        return [
            digests.take(indices)
            for indices in np.split(texts.indices.to_numpy(), len(columns))
        ]

    schema = ", ".join(f"`{name}` string" for name in outputs)
    return append_columns(
        docs, compute_fingerprints, schema, *map(valid_text, outputs.values())
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching samples in two fingerprints, or null if either is null."""
    starts = sequence(lit(1), length(left), lit(_HEX_DIGITS_PER_SAMPLE))
    left, right = left.cast("binary"), right.cast("binary")

    def samples_match(start: Column) -> Column:
        return substring(left, start, _HEX_DIGITS_PER_SAMPLE) == substring(
            right, start, _HEX_DIGITS_PER_SAMPLE
        )

    return when(
        left.isNotNull() & right.isNotNull(),
        size(F.filter(starts, samples_match)) / size(starts),
    )


def _compute_signatures(texts: pa.Array, n_samples: int, seed: int) -> np.ndarray:
    """Return the minimum weighted hash per text and sample, hashing each distinct (word, count) once per chunk."""
    words, counts = unicode_words(texts).counted()
    terms, term_ids = np.unique(words.codes << 32 | counts, return_inverse=True)
    hashes = words.hashes()[terms >> 32]
    weights = 1 + np.log(terms & 0xFFFFFFFF)
    seeds = mix64(
        mix64(np.arange(1, n_samples + 1, dtype=np.uint64)) + seed % (1 << 64)
    )
    signatures = np.full((len(texts), n_samples), np.iinfo(np.int64).max)
    batch_size = _HASHES_PER_TABLE // n_samples + 1
    for batch_start in range(0, len(terms), batch_size):
        batch = slice(batch_start, batch_start + batch_size)
        weighted_hashes = _build_weighted_hash_table(
            hashes[batch], weights[batch], seeds
        )
        positions = np.flatnonzero(
            (term_ids >= batch_start) & (term_ids < batch_start + batch_size)
        )
        batch_indices = term_ids[positions] - batch_start
        for row, (start, end) in zip(
            signatures, pairwise(np.searchsorted(positions, words.offsets))
        ):
            if start < end:
                np.minimum(
                    row,
                    weighted_hashes.take(batch_indices[start:end], axis=0).min(axis=0),
                    out=row,
                )
    return signatures


def _build_weighted_hash_table(
    hashes: np.ndarray, weights: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Return a weighted hash per term and sample, with the rank in the high 32 bits and the sample id in the low 32.

    Positive floats sort in the same order as their bit patterns, so the minimum hash has the lowest rank.
    """
    table = np.empty((len(hashes), len(seeds)), [("name", "<u4"), ("rank", "<f4")])
    batch_size = _HASHES_PER_PASS // len(seeds) + 1
    for batch_start in range(0, len(hashes), batch_size):
        batch = slice(batch_start, batch_start + batch_size)
        table["name"][batch], table["rank"][batch] = _draw_weighted_samples(
            hashes[batch], weights[batch], seeds
        )
    return table.view("<i8")


def _draw_weighted_samples(
    hashes: np.ndarray, weights: np.ndarray, seeds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a sample id and rank per term and sample. The id identifies the term and its quantized weight.

    The two Gamma(2, 1) variates and the uniform variate derive from the term's hash, so they are the same in all texts.
    """
    random_bits = mix64(hashes[:, None] ^ seeds)
    base_ids = (random_bits * 0x9E3779B97F4A7C15 >> 33).astype(np.int32)
    uniform = (
        random_bits.view("<u2").astype(np.float32).reshape(len(hashes), 4, -1) + 0.5
    ) * 2.0**-16
    step = -np.log(uniform[:, 0] * uniform[:, 1])
    scale = -np.log(uniform[:, 2] * uniform[:, 3])
    offset = (base_ids >> 16).astype(np.float32) * 2.0**-15
    level = np.floor(np.log(weights).astype(np.float32)[:, None] / step + offset)
    return base_ids + level.astype(np.int32), scale * np.exp(
        step * (offset - level - 1)
    )
