"""Bit packing, Hamming distance and Hamming ball utilities for 64-bit fingerprints."""

from itertools import combinations

import numpy as np


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit value into a row of 64 bits."""
    return np.unpackbits(
        np.ascontiguousarray(values).view(np.uint8), bitorder="little"
    ).reshape(-1, 64)


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack bits into 64-bit values. Inverse of :func:`unpack_bits`."""
    return np.packbits(bits, bitorder="little").view(np.uint64)


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise number of differing bits."""
    return np.bitwise_count(left ^ right)


def hamming_ball(width: int, radius: int) -> np.ndarray:
    """Return all XOR masks that flip at most ``radius`` of the lowest ``width`` bits, ordered by popcount."""
    bit_sets = (
        positions
        for num_flips in range(radius + 1)
        for positions in combinations(range(width), num_flips)
    )
    return np.array(
        [sum(1 << bit for bit in positions) for positions in bit_sets], np.uint64
    )
