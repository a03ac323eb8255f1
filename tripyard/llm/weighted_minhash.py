"""Weighted MinHash via improved consistent weighted sampling, and weighted Jaccard similarity.

See Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching" (2010).
"""

from __future__ import annotations

import numpy as np

# A weighted set is an array of this dtype, sorted by key.
ELEMENT_DTYPE = np.dtype([("key", "<u8"), ("weight", "<f4")])

# Elements are sampled in chunks of this size so their random numbers fit in the CPU cache.
_CHUNK_SIZE = 256
# The increment of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to 64-bit integers in place."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


def combine_hashes(columns: list[np.ndarray]) -> np.ndarray:
    """Combine hash columns into one hash per row. The result depends on column order."""
    combined = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        combined *= _GOLDEN_GAMMA
        combined += column
    return mix64(combined)


def compute_signature(elements: np.ndarray, num_samples: int) -> np.ndarray:
    """Compute a MinHash signature. Per-sample collision probability equals weighted Jaccard similarity."""
    min_log_a = np.full(num_samples, np.inf, np.float32)
    keys = np.zeros(num_samples, np.uint64)
    levels = np.zeros(num_samples, np.int64)
    sample_idx = np.arange(num_samples)
    for start in range(0, len(elements), _CHUNK_SIZE):
        chunk = elements[start : start + _CHUNK_SIZE]
        u1, u2, u3, u4, beta = _generate_uniforms(chunk["key"], num_samples, 5)
        r, c = -np.log(u1 * u2), -np.log(u3 * u4)
        level = np.floor(np.log(chunk["weight"]) / r + beta)
        log_a = np.log(c) - r * (level - beta + 1)
        min_idx = log_a.argmin(axis=1)
        is_lower = log_a[sample_idx, min_idx] < min_log_a
        min_log_a[is_lower], levels[is_lower] = (
            log_a[sample_idx, min_idx][is_lower],
            level[sample_idx, min_idx][is_lower],
        )
        keys[is_lower] = chunk["key"][min_idx[is_lower]]
    return combine_hashes([keys, levels.view(np.uint64), sample_idx.astype(np.uint64)])


def compute_band_keys(
    elements: np.ndarray, num_bands: int, band_size: int
) -> np.ndarray:
    """Return a signed 64-bit key for each LSH band of a weighted set's signature."""
    return combine_hashes(
        list(compute_signature(elements, num_bands * band_size).reshape(-1, num_bands))
    ).view(np.int64)


def common_weight(one: np.ndarray, other: np.ndarray) -> float:
    """Return the sum of the per-key minimum weights of two weighted sets.

    Dividing by the sum of the per-key maximum weights gives the weighted Jaccard similarity.
    """
    indices = np.searchsorted(other["key"], one["key"]).clip(max=len(other) - 1)
    min_weights = np.minimum(one["weight"], other["weight"][indices])
    return min_weights[one["key"] == other["key"][indices]].sum(dtype=float)


def _generate_uniforms(
    keys: np.ndarray, num_samples: int, count: int
) -> list[np.ndarray]:
    """Generate ``count`` matrices of uniform values in (0, 1), deterministic per sample and key."""
    num_draws = -(-count // 3)
    seeds = (
        np.arange(1, num_draws * num_samples + 1, dtype=np.uint64).reshape(
            num_draws, num_samples, 1
        )
        * _GOLDEN_GAMMA
    )
    bits = mix64(seeds + keys)
    bit_fields = (
        (bits[n // 3] >> np.uint64(n % 3 * 21)).astype(np.int32) for n in range(count)
    )
    return [
        ((field & (2**21 - 1)).astype(np.float32) + 0.5) / 2**21 for field in bit_fields
    ]
