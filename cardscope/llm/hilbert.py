"""Hilbert curve indices in any number of dimensions (Skilling, "Programming the Hilbert curve", 2004)."""

import numpy as np


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates as big-endian bytes.

    Coordinates must be below 2^``bits``, which is at most 256. Cells with consecutive indices are adjacent in the grid.
    """
    axes = coordinates.T.astype(np.uint8, order="C")
    for level in range(bits - 1, 0, -1):
        low_bits_mask = np.uint8((1 << level) - 1)
        # If this axis has the current bit set, invert the first axis's low bits. Otherwise swap the low bits of both.
        for axis in axes:
            is_bit_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_bits_mask)
            axes[0] ^= np.where(is_bit_set, low_bits_mask, swap_mask)
            axis ^= swap_mask
    gray_code = np.concatenate([axes >> level & 1 for level in reversed(range(bits))])
    return np.packbits(np.bitwise_xor.accumulate(gray_code).T, axis=1)
