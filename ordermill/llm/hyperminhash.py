"""HyperMinHash sketches of word shingles (Yu and Weber, IEEE TKDE 2020).

A single hash assigns a document's shingles to buckets. Each bucket's minimum is stored as its leading zero count and
the next few bits, like a small floating-point number, so a register takes 16 bits instead of 64 regardless of set
size. The trade-off is that different minima sometimes collide, which the estimator corrects for.
"""

from __future__ import annotations

import math

import numpy as np
from xxhash import xxh3_64_intdigest

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10

# A register holds the leading zero count plus one, followed by the mantissa. It is 0 for an empty bucket.
REGISTER = np.dtype("<u2")

# Number of hash bits used after the bucket index. A double represents them exactly.
_FRACTION_BITS = 52


def split_words(text: bytes) -> list[bytes]:
    """Split UTF-8 text into words on ASCII whitespace, lowercasing A-Z."""
    return text.lower().split()


def shingle_hashes(words: list[bytes], shingle_size: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit shingle hashes. Input shorter than `shingle_size` forms a single shingle."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    hashes = word_hashes
    for offset in range(1, min(shingle_size, len(words))):
        hashes = _mix_bits(hashes[:-1]) + word_hashes[offset:]
    hashes = np.sort(hashes)
    return np.concatenate((hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]))


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values. The multiplier is 2**64 divided by the golden ratio."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(32))


def build_registers(hashes: np.ndarray) -> np.ndarray:
    """Build the sketch of a set from its sorted hashes."""
    buckets, first_indices = np.unique(
        hashes >> np.uint64(64 - BUCKET_BITS), return_index=True
    )
    minima = hashes[first_indices] << np.uint64(BUCKET_BITS) >> np.uint64(
        64 - _FRACTION_BITS
    ) | np.uint64(1)
    significands, bit_lengths = np.frexp(minima.astype(np.float64))
    mantissas = ((2 * significands - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = np.zeros(BUCKETS, REGISTER)
    registers[buckets] = (_FRACTION_BITS - bit_lengths + 1) << MANTISSA_BITS | mantissas
    return registers


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Estimate the Jaccard similarity to each other set as (matches - expected collisions) / non-empty buckets."""
    is_filled = registers != 0
    num_matches = np.count_nonzero((other_registers == registers) & is_filled, axis=1)
    num_filled = np.count_nonzero((other_registers != 0) | is_filled, axis=1)
    return (num_matches - expected_collisions(size, other_sizes)) / np.maximum(
        num_filled, 1
    )


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between two disjoint sets of the given sizes.

    With a and b elements per bucket, the minima have densities a * exp(-a * x) and b * exp(-b * x) on [0, 1), and a
    register near x covers about x / (2 * ln 2 * 2**MANTISSA_BITS). This is the integral of their product.
    """
    a, b = size / BUCKETS, other_sizes / BUCKETS
    overlap = a * b / (a + b) ** 2 * (1 - (1 + a + b) * np.exp(-a - b))
    return BUCKETS * overlap / (2 * math.log(2) * 2**MANTISSA_BITS)


def jaccard_estimate_cutoff(threshold: float, miss_rate: float) -> float:
    """Return the binomial-tail cutoff that keeps the false negative rate at `threshold` below `miss_rate`."""
    cumulative_prob = 0.0
    for num_matches in range(BUCKETS + 1):
        cumulative_prob += (
            math.comb(BUCKETS, num_matches)
            * threshold**num_matches
            * (1 - threshold) ** (BUCKETS - num_matches)
        )
        if cumulative_prob > miss_rate:
            break
    return (num_matches - 1) / BUCKETS


class LshBanding:
    """Splits sketches into the longest LSH bands whose false negative rate at `threshold` is at most `miss_rate`."""

    def __init__(self, threshold: float, miss_rate: float):
        valid_row_counts = (
            rows
            for rows in range(1, BUCKETS + 1)
            if (1 - threshold**rows) ** (BUCKETS // rows) <= miss_rate
        )
        self.rows = max(valid_row_counts, default=1)
        self.bands = BUCKETS // self.rows
        self._threshold = threshold
        rng = np.random.default_rng(0)
        self._donor_ranks = rng.permuted(
            np.tile(np.arange(BUCKETS, dtype=np.uint16), (BUCKETS, 1)), axis=1
        )
        self._weights = rng.integers(
            1 << 64, size=(self.bands, self.rows), dtype=np.uint64
        ) | np.uint64(1)

    def keys(self, hashes: np.ndarray, registers: np.ndarray) -> np.ndarray:
        """Return one 64-bit key per band of a set's `registers`, or no keys for an empty set.

        The sketch is densified so that short texts do not collide on their empty buckets: each empty bucket copies the
        first filled bucket in its own fixed random order (Shrivastava, ICML 2017). A set so small that only an
        identical set can reach the threshold gets a single key, computed from the whole set.
        """
        if len(hashes) / (len(hashes) + 1) < self._threshold:
            return np.cumsum(hashes)[-1:].view(np.int64)
        source_buckets = np.arange(BUCKETS)
        filled = np.flatnonzero(registers)
        empty = np.flatnonzero(registers == 0)
        source_buckets[empty] = filled[
            self._donor_ranks[empty][:, filled].argmin(axis=1)
        ]
        values = _mix_bits(
            (
                source_buckets << 8 * REGISTER.itemsize | registers[source_buckets]
            ).astype(np.uint64)
        )
        return (
            (values[: self._weights.size].reshape(self._weights.shape) * self._weights)
            .sum(axis=1)
            .view(np.int64)
        )
