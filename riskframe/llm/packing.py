"""Compact binary serialization for arrays of non-negative integers."""

import numpy as np
import zstandard


def _unsigned_dtype(width: int) -> str:
    """Return the smallest little-endian unsigned dtype with at least ``width`` bytes."""
    return f"<u{1 << (width - 1).bit_length()}"


def pack(numbers: np.ndarray) -> bytes:
    """Split integers into byte planes and compress with Zstandard. Works best when most values are small."""
    width = max(1, (int(numbers.max(initial=0)).bit_length() + 7) // 8)
    byte_planes = (
        np.ascontiguousarray(numbers, _unsigned_dtype(width))
        .reshape(-1, 1)
        .view(np.uint8)[:, :width]
        .T
    )
    return bytes([width]) + zstandard.compress(
        np.ascontiguousarray(byte_planes).tobytes(), 1
    )


def unpack(packed: bytes, dtype: type = np.int64) -> np.ndarray:
    """Decode the output of ``pack`` into a flat array of ``dtype``."""
    width = packed[0]
    byte_planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        width, -1
    )
    numbers = np.zeros((byte_planes.shape[1], 1), _unsigned_dtype(width))
    for byte_index, plane in enumerate(byte_planes):
        numbers.view(np.uint8)[:, byte_index] = plane
    return numbers.ravel().astype(dtype, copy=False)
