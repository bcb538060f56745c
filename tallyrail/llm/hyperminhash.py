"""HyperMinHash sketches (Yu and Weber, 2017): MinHash in 16 bits per bucket.

The leading bits of a hash select its bucket. Each bucket's *register* stores the minimum of the
remaining bits in a compact floating-point format: the number of leading zeros plus one, and the
``MANTISSA_BITS`` bits after the leading one. The register of an empty bucket is 0.
"""

from __future__ import annotations

import numpy as np

BUCKET_BITS = 8
NUM_BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
MAX_MISS_PROBABILITY = 1e-5

_FRACTION_BITS = 52
_SEEDED_RNG = np.random.RandomState(0)
# Row b defines the probe order used to fill empty bucket b during densification.
_DENSIFICATION_ORDER = np.array(
    [_SEEDED_RNG.permutation(NUM_BUCKETS) for _ in range(NUM_BUCKETS)], np.int16
)
_BAND_FACTORS = _SEEDED_RNG.randint(0, 2**63, NUM_BUCKETS, np.uint64) << np.uint64(
    1
) | np.uint64(1)


def compute_sketch(sorted_hashes: np.ndarray) -> np.ndarray:
    """Compute the sketch registers of a set from its 64-bit hashes, which must be in ascending order."""
    registers = np.zeros(NUM_BUCKETS, np.uint16)
    if not len(sorted_hashes):
        return registers
    buckets = sorted_hashes >> np.uint64(64 - BUCKET_BITS)
    is_bucket_min = np.concatenate(([True], buckets[1:] != buckets[:-1]))
    fraction = (sorted_hashes[is_bucket_min] << np.uint64(BUCKET_BITS)) >> np.uint64(
        64 - _FRACTION_BITS
    ) | np.uint64(1)
    significand, bit_length = np.frexp(fraction.astype(np.float64))
    mantissa = ((2 * significand - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers[buckets[is_bucket_min]] = (
        _FRACTION_BITS - bit_length + 1
    ) << MANTISSA_BITS | mantissa
    return registers


def choose_band_size(threshold: float) -> int:
    """Return the largest LSH band size whose false negative rate at the threshold is within ``MAX_MISS_PROBABILITY``."""
    valid_sizes = (
        rows
        for rows in range(1, 33)
        if (1 - threshold**rows) ** (NUM_BUCKETS // rows) <= MAX_MISS_PROBABILITY
    )
    return max(valid_sizes, default=1)


def compute_band_keys(registers: np.ndarray, rows: int) -> np.ndarray:
    """Return one LSH key per band of ``rows`` registers, or no keys for an empty set.

    Densification (Shrivastava, 2017) fills each empty bucket from the first non-empty bucket in
    its fixed probe order, so registers match at the same rate for small and large sets.
    """
    is_empty = registers == 0
    if is_empty.all():
        return np.empty(0, np.int64)
    densified = registers.astype(np.uint64)
    densified[is_empty] = registers[
        (_DENSIFICATION_ORDER[is_empty] + is_empty * np.int16(NUM_BUCKETS)).argmin(
            axis=1
        )
    ]
    return (
        (densified * _BAND_FACTORS)[: NUM_BUCKETS // rows * rows]
        .reshape(-1, rows)
        .sum(axis=1)
        .view(np.int64)
    )


def expected_collisions(left_size: np.ndarray, right_size: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between two disjoint, non-empty sets of the given sizes.

    The minimum hash in a bucket is approximately exponentially distributed. The probability
    that two minima share a mantissa value is summed over the leading-zero counts.
    """
    left_load, right_load = (
        np.asarray(n, np.float64)[..., None] / NUM_BUCKETS
        for n in (left_size, right_size)
    )
    lower_bounds = 2.0 ** -np.arange(1, 33)
    total_load = left_load + right_load
    density = (
        left_load
        * right_load
        / total_load
        * (np.exp(-total_load * lower_bounds) - np.exp(-total_load * 2 * lower_bounds))
    )
    return NUM_BUCKETS * (density * lower_bounds).sum(axis=-1) / (1 << MANTISSA_BITS)


def estimate_jaccard(
    left_sketch: np.ndarray,
    right_sketch: np.ndarray,
    left_size: np.ndarray,
    right_size: np.ndarray,
) -> np.ndarray:
    """Estimate the collision-corrected Jaccard similarity of non-empty sets from sketches; broadcasts over rows."""
    num_occupied = np.count_nonzero(left_sketch | right_sketch, axis=-1)
    num_matches = num_occupied - np.count_nonzero(left_sketch != right_sketch, axis=-1)
    return (
        np.maximum(num_matches - expected_collisions(left_size, right_size), 0)
        / num_occupied
    )


def jaccard_lower_bound(threshold: float) -> float:
    """Return a cutoff for Jaccard estimates that is more than five standard errors below the threshold."""
    return (
        threshold
        - 5 * (threshold * (1 - threshold) / NUM_BUCKETS) ** 0.5
        - 4 / NUM_BUCKETS
    )
