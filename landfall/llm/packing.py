"""Compress integer arrays into a single binary value to reduce shuffle row count and size."""

from __future__ import annotations

import io

import numpy as np
import zstandard

_SIZE_BYTES = 4


def compress(*arrays: np.ndarray) -> bytes:
    """Compress each byte plane of each array separately, omitting all-zero planes."""
    compressor = zstandard.ZstdCompressor(level=1)
    parts = []
    for array in arrays:
        parts.append(len(array).to_bytes(_SIZE_BYTES))
        planes = (
            np.ascontiguousarray(array).view(np.uint8).reshape(-1, array.itemsize).T
        )
        nonzero_mask = np.bitwise_or.reduce(array, keepdims=True).view(np.uint8)
        for plane, is_nonzero in zip(planes, nonzero_mask, strict=True):
            frame = compressor.compress(plane.copy()) if is_nonzero else b""
            parts += [len(frame).to_bytes(_SIZE_BYTES), frame]
    return b"".join(parts)


def decompress(packed: bytes, *dtypes: type[np.integer]) -> list[np.ndarray]:
    """Restore the arrays packed by :func:`compress`, given their original dtypes."""
    decompressor = zstandard.ZstdDecompressor()
    stream = io.BytesIO(packed)
    arrays = []
    for dtype in dtypes:
        array = np.zeros(int.from_bytes(stream.read(_SIZE_BYTES)), dtype)
        for plane in array.view(np.uint8).reshape(-1, array.itemsize).T:
            if frame := stream.read(int.from_bytes(stream.read(_SIZE_BYTES))):
                plane[:] = np.frombuffer(decompressor.decompress(frame), np.uint8)
        arrays.append(array)
    return arrays
