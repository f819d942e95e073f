"""Shingle sets and their HyperMinHash sketches (Yu and Weber, 2017).

The leading bits of a shingle's hash select a bucket. Each bucket's minimum hash is stored in a 16-bit register as
the number of leading zeros and the bits after the first set bit, like a small floating-point number.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from stockplan.llm.arrays import (
    extended,
    downcast_unsigned,
    counts_to_offsets,
    concat_ranges,
    run_starts,
    hash_words,
)

BUCKET_BITS = 8
BUCKETS = 2**BUCKET_BITS
MANTISSA_BITS = 10
EMPTY_REGISTER = 0
# From the paper: expected random collisions between two equal-sized sets, in units of buckets per mantissa value.
COLLISION_CONSTANT = 0.169919487159739

# The maximum probability that a pair exactly at the threshold shares no LSH band, and how many standard deviations
# its estimate may fall below the threshold. False negatives are far rarer for pairs above the threshold.
MAX_FALSE_NEGATIVE_RATE = 1e-5
TOLERANCE = 5

# Column b is a fixed permutation of all buckets: the probe sequence used to densify an empty bucket b.
PROBE_ORDER = downcast_unsigned(
    np.argsort(extended(0, np.arange(BUCKETS**2)).reshape(BUCKETS, BUCKETS), axis=0)
)


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array, along with per-text offsets.

    A text with at least one word but fewer than ``shingle_size`` produces a single shingle.
    """
    hashes, offsets = hash_words(texts)
    word_counts = np.diff(offsets)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_size + 1, 1), 0
    )
    padded_hashes = np.insert(hashes, np.repeat(offsets[1:], shingle_size - 1), 0)
    starts = concat_ranges(
        offsets[:-1] + (shingle_size - 1) * np.arange(len(texts)), shingle_counts
    )
    shingles = 0
    for position in range(shingle_size):
        shingles = extended(shingles, padded_hashes[starts + position])

    offsets = counts_to_offsets(shingle_counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first = np.zeros(len(shingles), bool)
    is_first[run_starts(shingles)] = is_first[offsets[:-1][shingle_counts > 0]] = True
    unique_indices = np.flatnonzero(is_first)
    return shingles[unique_indices], np.searchsorted(unique_indices, offsets)


def build_sketches(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one sketch, a row of ``BUCKETS`` registers, for each sorted shingle set."""
    rows = np.arange(len(offsets) - 1)
    register_indices = np.repeat(rows * BUCKETS, np.diff(offsets)) + (
        shingles >> (64 - BUCKET_BITS)
    ).astype(np.int64)
    min_indices = run_starts(register_indices)
    fraction, exponent = np.frexp(
        ((shingles[min_indices] << BUCKET_BITS) >> 11 | 1).astype(np.float64)
    )
    leading_zeros = 53 - exponent
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.int32)
    registers = np.full(len(rows) * BUCKETS, EMPTY_REGISTER, np.uint16)
    registers[register_indices[min_indices]] = (
        leading_zeros + 1
    ) << MANTISSA_BITS | mantissa
    return registers.reshape(-1, BUCKETS)


def choose_band_width(threshold: float) -> int:
    """Return the largest number of registers per band that satisfies ``MAX_FALSE_NEGATIVE_RATE``, or 1 if none does."""
    widths = range(1, BUCKETS // 8 + 1)
    return max(
        (
            width
            for width in widths
            if (1 - threshold**width) ** (BUCKETS // width) <= MAX_FALSE_NEGATIVE_RATE
        ),
        default=1,
    )


def band_keys(registers: np.ndarray, threshold: float) -> np.ndarray:
    """Return a hash key for each LSH band of each sketch. Sketches must be non-empty."""
    width = choose_band_width(threshold)
    num_bands = BUCKETS // width
    bands = _densify(registers)[:, : num_bands * width].reshape(-1, num_bands, width)
    keys = extended(0, np.arange(num_bands))
    for position in range(width):
        keys = extended(keys, bands[:, :, position])
    return keys


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_size, right_size
) -> tuple[np.ndarray, np.ndarray]:
    """Return the collision-corrected Jaccard estimate and the number of occupied buckets for each sketch pair."""
    occupied = np.count_nonzero(left | right, axis=-1)
    matches = occupied - np.count_nonzero(left != right, axis=-1)
    load_factor = (left_size + right_size) / BUCKETS
    size_balance = 4 * (left_size / BUCKETS) * (right_size / BUCKETS) / load_factor**2
    # Small sets leave buckets empty, and empty buckets cannot collide.
    occupancy_correction = 1 - np.exp(-load_factor) * (1 + load_factor)
    expected_collisions = (
        COLLISION_CONSTANT
        * 2.0 ** (BUCKET_BITS - MANTISSA_BITS)
        * size_balance
        * occupancy_correction
    )
    return (matches - expected_collisions) / occupied, occupied


def may_reach_threshold(
    left: np.ndarray, right: np.ndarray, left_size, right_size, threshold: float
) -> np.ndarray:
    """Return whether each pair's true similarity could reach ``threshold``, given its set sizes and estimate."""
    estimate, occupied = estimate_jaccard(left, right, left_size, right_size)
    unsampled_fraction = np.maximum(
        0, 1 - occupied * (1 + threshold) / (left_size + right_size)
    )
    margin = (
        TOLERANCE * np.sqrt(threshold * (1 - threshold) * unsampled_fraction / occupied)
        + 1 / occupied
    )
    passes_size_filter = np.minimum(
        left_size, right_size
    ) + 0.5 >= threshold * np.maximum(left_size, right_size)
    return passes_size_filter & (estimate + margin >= threshold)


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from a non-empty one, so that short texts do not match on their empty buckets."""
    densified = registers | np.arange(BUCKETS, dtype=np.uint32) << 16
    rows, buckets = np.nonzero(registers == EMPTY_REGISTER)
    for probes in PROBE_ORDER:
        is_hit = registers[rows, probes[buckets]] != EMPTY_REGISTER
        densified[rows[is_hit], buckets[is_hit]] = densified[
            rows[is_hit], probes[buckets[is_hit]]
        ]
        rows, buckets = rows[~is_hit], buckets[~is_hit]
        if not len(rows):
            break
    return densified
