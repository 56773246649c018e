"""Weighted MinHash signatures for locality-sensitive hashing (LSH).

Sampling follows Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching", 2010:
two sets produce the same sample with probability equal to their weighted Jaccard similarity.
"""

from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.arrays import GOLDEN_GAMMA, hash_rows, mix64

# Sample elements in chunks so that the working set fits in the CPU cache.
_ELEMENTS_PER_CHUNK = 128


@dataclass(frozen=True)
class LshBanding:
    """LSH banding scheme with ``bands`` keys of ``rows`` samples each.

    Two sets with similarity s share no key with probability (1 - s ** rows) ** bands. With the
    defaults, this false negative rate is 0.04% at s = 0.8 and 0.0008% at s = 0.85.
    """

    bands: int = 20
    rows: int = 5
    seed: int = 0

    def keys(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one key per band for a set of 64-bit hashes with positive ``weights``."""
        return hash_rows(self.samples(elements, weights).reshape(self.rows, self.bands))

    def samples(self, elements: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one hash per sample, combining the selected element and its quantized weight."""
        count = self.bands * self.rows
        sample_ids = np.arange(count)
        salts = hash_rows([self.seed * count + np.arange(count)])
        min_log_a = np.full(count, np.inf, np.float32)
        best_hash = np.zeros(count, np.uint64)
        best_t = np.zeros(count, np.int64)
        log_weights = np.log(weights, dtype=np.float32)
        for start in range(0, len(elements), _ELEMENTS_PER_CHUNK):
            chunk = slice(start, start + _ELEMENTS_PER_CHUNK)
            hashes = mix64(salts[:, None] ^ elements[chunk])
            r, c, beta = _random_variables(hashes)
            t = np.floor(log_weights[chunk] / r + beta)
            log_a = np.log(c) - r * (t - beta + 1)
            chunk_argmin = log_a.argmin(axis=1)
            improved = np.flatnonzero(log_a[sample_ids, chunk_argmin] < min_log_a)
            idx = improved, chunk_argmin[improved]
            min_log_a[improved], best_hash[improved], best_t[improved] = (
                log_a[idx],
                hashes[idx],
                t[idx],
            )
        return hash_rows([best_hash, best_t])


def _random_variables(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deterministically derive two Gamma(2, 1) variates and one uniform variate from each hash."""
    scale = np.float32(2**-16)
    u = (hashes.view(np.uint16).reshape(*hashes.shape, 4) + np.float32(0.5)) * scale
    beta = ((hashes * GOLDEN_GAMMA) >> 48).astype(np.float32) * scale
    return -np.log(u[..., 0] * u[..., 1]), -np.log(u[..., 2] * u[..., 3]), beta
