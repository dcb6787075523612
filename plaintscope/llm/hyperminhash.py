"""HyperMinHash sketches of sets (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2017).

Elements are hashed into 256 buckets. Each bucket stores its minimum hash in a compact floating-point
register: 6 bits for the leading-zero count and 10 bits for the mantissa.
A register value of 0 marks an empty bucket.
"""

import numpy as np

from plaintscope.llm.arrays import mix64

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10

_VALUE_BITS = 53


def build_sketches(
    hashes: np.ndarray, set_indices: np.ndarray, n_sets: int
) -> np.ndarray:
    """Build one row of 16-bit registers per set from 64-bit element hashes and their set indices."""
    empty = 1 << _VALUE_BITS
    minima = np.full(n_sets * BUCKETS, empty)
    buckets = (hashes >> (64 - BUCKET_BITS)).view(np.int64)
    np.minimum.at(
        minima, set_indices * BUCKETS + buckets, hashes.view(np.int64) & (empty - 1)
    )
    fraction, exponent = np.frexp(minima)
    mantissa = (fraction * (2 << MANTISSA_BITS)).astype(np.int32) % (1 << MANTISSA_BITS)
    return (
        ((_VALUE_BITS - exponent + 1) << MANTISSA_BITS | mantissa)
        .astype(np.uint16)
        .reshape(n_sets, BUCKETS)
    )


def band_width(threshold: float, miss_rate: float = 1e-5) -> int:
    """Return the largest LSH band width whose false negative rate at `threshold` is at most `miss_rate`."""
    valid_widths = [
        width
        for width in range(1, 17)
        if (1 - threshold**width) ** (BUCKETS // width) <= miss_rate
    ]
    return max(valid_widths, default=1)


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Hash each LSH band of `width` registers in each sketch to a 64-bit key."""
    n_bands = BUCKETS // width
    bands = _densify(registers)[:, : n_bands * width].reshape(
        len(registers), n_bands, width
    )
    keys = mix64(np.arange(1, n_bands + 1, dtype=np.uint64))
    for i in range(width):
        keys = mix64(keys + bands[:, :, i])
    return keys.view(np.int64)


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty bucket in its fixed pseudorandom probe sequence.

    Otherwise all small sets would collide on their empty bands (Shrivastava, "Optimal Densification", 2017).
    Copied registers are tagged with their source bucket so that equal values from different buckets don't collide.
    """
    probe_order = np.argsort(
        mix64(np.arange(BUCKETS * BUCKETS, dtype=np.uint64)).reshape(BUCKETS, BUCKETS),
        axis=0,
    )
    dense = registers.astype(np.uint32)
    rows, buckets = np.nonzero(registers == 0)
    for probe in probe_order:
        values = registers[rows, probe[buckets]]
        dense[rows, buckets] = (probe[buckets] + 1) << 16 | values
        rows = rows[values == 0]
        buckets = buckets[values == 0]
    return dense


def expected_collisions(left_size: np.ndarray, right_size: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between two disjoint sets of the given sizes.

    A bucket's minimum is approximately exponentially distributed. Two minima collide if they have
    the same number of leading zeros and fall into the same equal-width mantissa bin.
    """
    left_rate = np.asarray(left_size)[..., None] / BUCKETS
    right_rate = np.asarray(right_size)[..., None] / BUCKETS
    rate = left_rate + right_rate
    lower_bounds = 0.5 ** np.arange(1, 33)
    overlap = (
        left_rate
        * right_rate
        / rate
        * (np.exp(-rate * lower_bounds) - np.exp(-2 * rate * lower_bounds))
    )
    return BUCKETS * (overlap * lower_bounds).sum(axis=-1) / (1 << MANTISSA_BITS)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the collision-corrected Jaccard estimate for non-empty sets and the number of buckets it is based on."""
    n_occupied = np.count_nonzero(left | right, axis=-1)
    n_matching = n_occupied - np.count_nonzero(left != right, axis=-1)
    return (
        np.maximum(n_matching - expected_collisions(left_size, right_size), 0)
        / n_occupied,
        n_occupied,
    )
