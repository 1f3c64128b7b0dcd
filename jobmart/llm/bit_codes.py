"""One-bit vector quantization with a random rotation, for estimating inner products within a known error bound.

Based on Gao and Long, "RaBitQ: Quantizing High-Dimensional Vectors with a Theoretical Error Bound" (SIGMOD 2024).
Each vector is assigned to the cell of its nearest centroid and encoded as the sign bits of its rotated residual. One
correction factor makes the code an unbiased estimator of any inner product, and a second scalar bounds the error.
The error is proportional to the residual's norm, so vectors in a tight cluster remain distinguishable.
"""

import math
from typing import NamedTuple

import numpy as np

MAX_CELLS = 256

_KMEANS_ITERATIONS = 6


class Codes(NamedTuple):
    """Quantized vectors, each with its cell, packed sign bits, estimator scale factor, standard error for a unit
    query, and distance from the cell's centroid."""

    cell: np.ndarray
    code: np.ndarray
    scale: np.ndarray
    error: np.ndarray
    radius: np.ndarray

    def take(self, indices: np.ndarray) -> "Codes":
        return self._make(column[indices] for column in self)


class Quantizer(NamedTuple):
    """RaBitQ quantizer. ``rotation`` has orthonormal rows: it pads a vector to one component per bit and applies a
    random rotation."""

    centres: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, min_bits: int, seed: int) -> "Quantizer":
        """Fit up to sqrt(sample size) centroids with k-means. An empty sample gives one centroid at the origin."""
        rng, (sample_size, dimensions) = np.random.default_rng(seed), sample.shape
        bits = -(-max(min_bits, dimensions) // 64) * 64
        rotation = np.linalg.qr(rng.standard_normal((bits, dimensions)))[0].T.astype(
            np.float32
        )
        if sample_size == 0:
            return cls(np.zeros((1, dimensions)), rotation)
        centroids = _kmeans_plus_plus_init(
            sample, min(math.isqrt(sample_size), MAX_CELLS), rng
        )
        for _ in range(_KMEANS_ITERATIONS):
            cells = _nearest_centroids(sample, centroids)
            centroids = np.array(
                [sample[cells == cell].mean(axis=0) for cell in np.unique(cells)]
            )
        return cls(centroids, rotation)

    @property
    def dimensions(self) -> int:
        return self.rotation.shape[0]

    @property
    def bits(self) -> int:
        return self.rotation.shape[1]

    def encode(self, vectors: np.ndarray) -> Codes:
        cells = _nearest_centroids(vectors, self.centres)
        rotated = (vectors - self.centres[cells]) @ self.rotation
        radius = np.linalg.norm(rotated, axis=1)
        sqrt_bits = self.bits**0.5
        cosine = np.divide(
            np.abs(rotated).sum(axis=1),
            radius * sqrt_bits,
            np.ones_like(radius),
            where=radius > 0,
        )
        error = radius * np.sqrt(np.maximum(1 / cosine**2 - 1, 0) / (self.bits - 1))
        # Add a tolerance for rounding error: residuals are multiplied in single precision, and centroids in double.
        error += 1e-5 * radius + 1e-12 * np.linalg.norm(self.centres, axis=1)[cells]
        return Codes(
            cells,
            np.packbits(rotated > 0, axis=1),
            radius / (cosine * sqrt_bits),
            error,
            radius,
        )

    def offset_estimates(self, unit_queries: np.ndarray, codes: Codes) -> np.ndarray:
        """Estimate inner products with the vectors' residuals, with one row per query and one column per code."""
        signs = np.unpackbits(codes.code, axis=1).astype(np.float32) * 2 - 1
        return (
            np.linalg.multi_dot(
                [np.asarray(unit_queries, np.float32), self.rotation, signs.T]
            )
            * codes.scale
        )


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(
        vectors @ centroids.T - np.square(centroids).sum(axis=1) / 2, axis=1
    )


def _kmeans_plus_plus_init(
    sample: np.ndarray, num_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose initial centroids with k-means++, weighting each draw by squared distance to the nearest chosen one."""
    sq_norms = np.square(sample).sum(axis=1)
    sq_distances = np.full(len(sample), np.inf)
    indices = [rng.integers(len(sample))]
    while len(indices) < num_centroids:
        sq_distances = np.clip(
            sq_norms - 2 * (sample @ sample[indices[-1]]) + sq_norms[indices[-1]],
            0,
            sq_distances,
        )
        if not sq_distances.any():
            break
        indices.append(rng.choice(len(sample), p=sq_distances / sq_distances.sum()))
    return sample[indices]
