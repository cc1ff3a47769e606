"""Sort keys for vectors on randomly rotated and shifted Hilbert curves."""

from __future__ import annotations

import numpy as np

_KEY_BITS = 63


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of grid coordinates, with `bits` bits per axis.

    Vectorized version of the algorithm in Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = np.array(cells.T, np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_reflected = (axis >> level) & 1 == 1
            swap_mask = np.where(is_reflected, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_reflected, low_mask, swap_mask)
            axis ^= swap_mask
    # Interleaving the axes' bits, most significant first, gives the Gray code of the index.
    keys = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = (keys << 1) | ((keys ^ (axis >> level)) & 1)
    return keys


def projected_hilbert_keys(
    points: np.ndarray, num_curves: int, dimensions: int, seed: int
) -> np.ndarray:
    """Compute Hilbert keys for points on the unit sphere: one row per point, one column per curve.

    Each curve uses its own random projection and grid shift, so nearby points that a cell boundary
    separates on one curve stay close on another.
    """
    input_dim = points.shape[1]
    dimensions = min(dimensions, input_dim)
    bits = min(_KEY_BITS // dimensions, 16)
    rng = np.random.default_rng(seed)
    keys = []
    for _ in range(num_curves):
        projection = np.linalg.qr(rng.standard_normal((input_dim, dimensions)))[0]
        # Projected coordinates are approximately normal. Map them to roughly uniform on [0, 1].
        uniform = (1 + np.tanh(0.8 * np.sqrt(input_dim) * (points @ projection))) / 2
        shifted = 0.8 * uniform + 0.2 * rng.random(dimensions)
        keys.append(hilbert_keys((shifted * (1 << bits)).astype(np.int64), bits))
    return np.column_stack(keys)
