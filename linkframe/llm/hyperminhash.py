"""Vectorized HyperMinHash sketches (Yu and Weber, 2017).

A set's hashes are partitioned into buckets. Each bucket's minimum hash is stored in a 16-bit register, like a float:
six bits for the leading-zero count plus one, and ten for the bits after the leading one. An empty bucket stores 0.
"""

from __future__ import annotations

import numpy as np

from linkframe.llm.arrays import GOLDEN_GAMMA, hash_pairs, mix64, parent_indices

NUM_REGISTERS = 256
MANTISSA_BITS = 10

# Maximum probability that a pair exactly at the threshold shares no LSH band. It is far lower for more similar pairs.
MAX_FALSE_NEGATIVE_RATE = 1e-5

_FRACTION_BITS = 52
_STANDARD_ERRORS = 5


def build_sketches(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one row of registers for each list of 64-bit hashes."""
    min_hashes = np.ones((len(offsets) - 1) * NUM_REGISTERS)
    bucket = (hashes >> _FRACTION_BITS).view(np.int64) & (NUM_REGISTERS - 1)
    fraction = ((hashes & (2**_FRACTION_BITS - 1)) + 0.5) / 2**_FRACTION_BITS
    np.minimum.at(
        min_hashes, parent_indices(offsets) * NUM_REGISTERS + bucket, fraction
    )
    significand, exponent = np.frexp(min_hashes)
    mantissa = ((2 * significand - 1) * 2**MANTISSA_BITS).astype(np.int32)
    return (
        ((1 - exponent) << MANTISSA_BITS | mantissa)
        .astype("<u2")
        .reshape(-1, NUM_REGISTERS)
    )


def choose_band_width(threshold: float) -> int:
    """Return the largest band width, in registers, that satisfies ``MAX_FALSE_NEGATIVE_RATE`` at the threshold."""
    widths = range(1, NUM_REGISTERS + 1)
    return max(
        (
            width
            for width in widths
            if (1 - threshold**width) ** (NUM_REGISTERS // width)
            <= MAX_FALSE_NEGATIVE_RATE
        ),
        default=1,
    )


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Return a bigint LSH key for each band of each sketch.

    The sketched sets must be non-empty. A key modulo ``NUM_REGISTERS`` is its band index.
    """
    num_bands = NUM_REGISTERS // width
    bands = _densify(registers)[:, : num_bands * width].reshape(
        len(registers), num_bands, width
    )
    keys = np.zeros((len(registers), num_bands), np.uint64)
    for position in range(width):
        keys = hash_pairs(keys, bands[:, :, position])
    return keys.view(np.int64) & -NUM_REGISTERS | np.arange(num_bands)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Estimate each pair's Jaccard similarity as its fraction of matching registers, corrected for collisions."""
    num_matches, num_occupied = _compare_registers(left, right)
    return (num_matches - expected_collisions(left_sizes, right_sizes)) / num_occupied


def may_reach_threshold(
    threshold: float,
    left: np.ndarray,
    right: np.ndarray,
    left_sizes: np.ndarray,
    right_sizes: np.ndarray,
) -> np.ndarray:
    """Return a mask of the pairs whose estimated similarity is at least the threshold minus a margin of error."""
    num_matches, num_occupied = _compare_registers(left, right)
    cutoff = (
        threshold
        - _STANDARD_ERRORS * np.sqrt(threshold * (1 - threshold) / num_occupied)
        - 1 / num_occupied
    )
    # The collision correction only lowers an estimate, so skip it for pairs that are already below the cutoff.
    mask = num_matches / num_occupied >= cutoff
    mask[mask] = (
        estimate_jaccard(left[mask], right[mask], left_sizes[mask], right_sizes[mask])
        >= cutoff[mask]
    )
    return mask


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between two disjoint sets of the given sizes.

    A bucket's minimum hash is exponentially distributed. Hashes with the same leading-zero count span a power-of-two
    interval, which the mantissa divides into equal bins. Two registers collide when both hashes fall in the same bin.
    """
    left_rate = left_sizes / NUM_REGISTERS
    right_rate = right_sizes / NUM_REGISTERS
    interval_starts = 0.5 ** np.arange(1, 33)
    joint_survival = np.exp(-np.outer(left_rate + right_rate, interval_starts))
    expected_bin_width = ((joint_survival - joint_survival**2) * interval_starts).sum(
        axis=1
    ) / 2**MANTISSA_BITS
    return (
        NUM_REGISTERS
        * left_rate
        * right_rate
        / (left_rate + right_rate)
        * expected_bin_width
    )


def _compare_registers(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    num_occupied = np.count_nonzero(left | right, axis=1)
    return num_occupied - np.count_nonzero(left != right, axis=1), num_occupied


def _densify(registers: np.ndarray) -> np.ndarray:
    """Tag each register with its bucket index and fill in the empty registers.

    An empty register copies the first non-empty one in its bucket's fixed probe order.
    """
    probe_order = np.argsort(
        mix64(np.arange(NUM_REGISTERS**2, dtype=np.uint64) + GOLDEN_GAMMA).reshape(
            NUM_REGISTERS, NUM_REGISTERS
        ),
        axis=0,
    )
    tagged = registers | np.arange(NUM_REGISTERS, dtype=np.uint32) << 16
    rows, empty_buckets = np.nonzero(registers == 0)
    for probes in probe_order:
        source_buckets = probes[empty_buckets]
        found = registers[rows, source_buckets] != 0
        tagged[rows[found], empty_buckets[found]] = tagged[
            rows[found], source_buckets[found]
        ]
        rows = rows[~found]
        empty_buckets = empty_buckets[~found]
    return tagged
