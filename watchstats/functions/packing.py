"""Delta and varint encoding of sorted integer runs, to compress lists that are shuffled often.

Each run is stored as deltas, seven bits per byte with the least significant group first (LEB128).
The high bit of each byte is the continuation bit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def pack_runs(bounds: np.ndarray, numbers: np.ndarray) -> pa.Array:
    """Encode each run `numbers[bounds[i]:bounds[i + 1]]` as one binary value.

    Runs must be non-empty and sorted ascending, with values from 0 to 2**35 - 1.
    """
    deltas = np.diff(numbers, prepend=0)
    deltas[bounds[:-1]] = numbers[bounds[:-1]]
    shifted = deltas[:, None] >> np.arange(0, 35, 7)
    byte_mask = (shifted > 0) | (np.arange(5) == 0)
    shifted = shifted[byte_mask]
    data = (shifted & 127 | (shifted > 127) << 7).astype(np.uint8)
    offsets = np.append(0, np.cumsum(byte_mask.sum(1)))[bounds].astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def unpack_runs(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode packed runs, returning their concatenated values and the length of each run."""
    packed = packed.cast(pa.large_binary())
    _, offsets, data = packed.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(packed) + 1, 8 * packed.offset)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    varint_ends = np.flatnonzero(data < 128)
    deltas = data[varint_ends].astype(np.int64)
    byte_counts = np.diff(varint_ends, prepend=-1)
    for i in range(1, byte_counts.max()):
        incomplete = np.flatnonzero(byte_counts > i)
        deltas[incomplete] = (
            deltas[incomplete] << 7 | data[varint_ends[incomplete] - i] & 127
        )
    bounds = np.searchsorted(varint_ends, offsets - offsets[0])
    deltas[bounds[1:-1]] -= np.add.reduceat(deltas, bounds[:-1])[:-1]
    return np.cumsum(deltas), np.diff(bounds)
