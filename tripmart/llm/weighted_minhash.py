"""Compute weighted Jaccard similarity and the weighted MinHash signatures whose collision rate estimates it.

Sampling follows Ioffe, "Improved consistent sampling, weighted minhash and L1 sketching", 2010.
"""

from __future__ import annotations

import numpy as np

from tripmart.llm.arrays import GOLDEN_RATIO, mix64

# Each sample needs two uniform variates for each of two gamma variates, and one for an offset.
_UNIFORMS = 5


def consistent_samples(
    shingles: np.ndarray, weights: np.ndarray, bounds: np.ndarray, n_samples: int
) -> np.ndarray:
    """Return a signature of ``n_samples`` hashes for each non-empty vector delimited by the offsets in ``bounds``."""
    low = shingles.astype(np.uint32)
    high = (shingles >> 32).astype(np.uint32)
    log_weights = np.log(weights)
    starts = bounds[:-1]
    sizes = np.diff(bounds)
    seeds = mix64(np.arange(1, 1 + n_samples * _UNIFORMS, dtype=np.uint64)).astype(
        np.uint32
    )
    signatures = np.empty((len(starts), n_samples), np.uint64)
    for sample_idx, sample_seeds in enumerate(seeds.reshape(n_samples, _UNIFORMS)):
        u1, u2, u3, u4, offset = (_uniform(low, high, seed) for seed in sample_seeds)
        step, scale = -np.log(u1 * u2), -np.log(u3 * u4)
        level = np.floor(log_weights / step + offset)
        cost = np.log(scale) - step * (level - offset + 1)
        min_indices = np.flatnonzero(
            cost == np.repeat(np.minimum.reduceat(cost, starts), sizes)
        )
        argmin = min_indices[np.searchsorted(min_indices, starts)]
        signatures[:, sample_idx] = (
            shingles[argmin]
            + level[argmin].astype(np.int64).view(np.uint64) * GOLDEN_RATIO
        )
    return signatures


def band_hashes(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return a signed hash per LSH band of each signature, seeded by band index so bands do not share buckets."""
    bands = signatures.reshape(len(signatures), n_bands, -1)
    hashes = np.arange(n_bands, dtype=np.uint64)
    for sample_idx in range(bands.shape[2]):
        hashes = mix64(hashes + bands[:, :, sample_idx])
    return hashes.view(np.int64)


def weighted_jaccard(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> float:
    """Return the weighted Jaccard similarity, sum(min) / sum(max), of two (sorted shingles, weights) pairs."""
    (left_shingles, left_weights), (right_shingles, right_weights) = left, right
    right_indices = np.searchsorted(right_shingles[:-1], left_shingles)
    is_shared = right_shingles[right_indices] == left_shingles
    intersection = np.minimum(
        left_weights[is_shared], right_weights[right_indices[is_shared]]
    ).sum(dtype=float)
    return intersection / (
        left_weights.sum(dtype=float) + right_weights.sum(dtype=float) - intersection
    )


def _uniform(low: np.ndarray, high: np.ndarray, seed: np.uint32) -> np.ndarray:
    """Hash each shingle's low and high 32 bits with ``seed`` to a deterministic uniform value in (0, 1)."""
    # The multipliers come from MurmurHash3's finalizer.
    bits = (low ^ seed) * np.uint32(0x85EBCA6B)
    bits ^= bits >> 15
    bits += high
    bits *= np.uint32(0xC2B2AE35)
    return ((bits >> 9).view(np.int32).astype(np.float32) + 0.5) * 2.0**-23
