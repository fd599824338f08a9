"""Hilbert curve sort keys for randomly projected and shifted unit vectors."""

from dataclasses import dataclass

import numpy as np

from lendmark.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Half-width of the grid in standard deviations. Projected coordinates are standard normal.
_GRID_EXTENT = 4.0


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Compute each grid point's Hilbert index as big-endian bytes padded with zero bits.

    Vectorized implementation of Skilling, "Programming the Hilbert Curve" (2004).
    """
    axes = points.T.astype(np.uint32, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = np.uint32((1 << level) - 1)
        for axis in axes:
            is_bit_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_bit_set, np.uint32(0), (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    gray = np.concatenate(
        [axes >> level & 1 for level in reversed(range(bits))]
    ).astype(np.uint8)
    return np.packbits(np.bitwise_xor.accumulate(gray, axis=0).T, axis=1)


@dataclass(frozen=True)
class HilbertCurves:
    """A family of randomized Hilbert curves.

    Similar vectors that are far apart on one curve are likely to be close on another.
    """

    count: int = 8
    dimensions: int = 16
    bits: int = 8
    seed: int = 0

    def keys(self, unit_vectors: np.ndarray, curve_index: int) -> np.ndarray:
        """Project and shift unit vectors, then return their Hilbert keys on the given curve."""
        rng = np.random.default_rng([self.seed, curve_index])
        shift = rng.uniform(-0.5, 0.5, self.dimensions)
        projected = unit_vectors @ rng.standard_normal(
            (unit_vectors.shape[1], self.dimensions)
        )
        grid_points = ((projected + shift) / (2 * _GRID_EXTENT) + 0.5) * 2**self.bits
        return hilbert_keys(grid_points.clip(0, 2**self.bits - 1), self.bits)
