"""Binary quantization of unit vectors with an unbiased inner-product estimate (Gao and Long 2024).

Each vector is padded, randomly rotated and reduced to its sign bits. Its correction factor is the
inner product of the sign vector and the rotated vector. Dividing the signs by that factor and
inverting the rotation gives the original vector plus an orthogonal, zero-mean error.

Each vector gets two codes from independent rotations. The inner product of one vector's first code
and another's second is then also unbiased, so candidate pairs can be filtered without access to
either original vector.
"""

from statistics import NormalDist
from typing import NamedTuple

import numpy as np


class Sketches(NamedTuple):
    """Vectors reconstructed from binary codes, with their per-dimension error variance."""

    vectors: np.ndarray
    variance: np.ndarray

    def take(self, indices: np.ndarray | slice) -> "Sketches":
        """Select the rows at the given indices."""
        return Sketches(self.vectors[indices], self.variance[indices])


def quantise(
    unit_vectors: np.ndarray, rotation: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed sign bits and correction factor of each unit vector."""
    rotated = unit_vectors @ rotation
    return (
        np.packbits(rotated > 0, axis=1),
        np.abs(rotated).sum(axis=1) / rotated.shape[1] ** 0.5,
    )


def dequantise(
    codes: np.ndarray, factors: np.ndarray, rotation: np.ndarray
) -> Sketches:
    """Reconstruct unbiased estimates of the vectors passed to :func:`quantise`."""
    num_bits = rotation.shape[1]
    signs = np.unpackbits(codes, axis=1) * np.float32(2) - 1
    vectors = signs @ rotation.T.astype(np.float32) / (factors[:, None] * num_bits**0.5)
    return Sketches(vectors, (1 / factors**2 - 1) / (num_bits - 1))


def may_reach_threshold(
    left: Sketches, right: Sketches, threshold: float, miss_chance: float
) -> np.ndarray:
    """Return a mask of pairs whose inner product's upper confidence bound reaches the threshold.

    The variance is computed for a pair exactly at the threshold. It sums the contributions of each
    vector's error times the other vector's orthogonal component, and of the product of both errors.
    """
    max_variance = right.variance.max()
    dimension = left.vectors.shape[1]
    variance = (1 - threshold**2) * (
        left.variance + max_variance
    ) + dimension * left.variance * max_variance
    margin = -NormalDist().inv_cdf(miss_chance) * np.sqrt(variance)
    return left.vectors @ right.vectors.T >= (threshold - margin)[:, None]
