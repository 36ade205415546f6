"""Minimal perfect hashing of byte strings using hash and displace (Belazzougui et al., 2009)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from watchstats.llm.text import hash_spans, mix64, to_utf8_bytes


class MinimalPerfectHash:
    """Maps `n` distinct non-empty keys one-to-one onto `range(n)`. Unknown keys get arbitrary slots.

    A first-level hash assigns each key to one of `n` buckets. A multi-key bucket stores a seed that
    maps all its keys to free slots. A single-key bucket stores its slot, encoded as a negative number.
    """

    def __init__(self, keys: pa.Array):
        hashes, self.size = _hash_keys(keys), len(keys)
        if len(np.unique(hashes)) < self.size:
            raise ValueError("the keys of a perfect hash must all differ")
        buckets = self._buckets(hashes)
        bucket_sizes = np.bincount(buckets)[buckets]
        self._seeds = np.zeros(self.size, np.int32)
        is_free = np.ones(self.size, bool)
        for bucket_size in range(bucket_sizes.max(), 1, -1):
            key_indices = np.flatnonzero(bucket_sizes == bucket_size)
            pending = hashes[key_indices[np.argsort(buckets[key_indices])]].reshape(
                -1, bucket_size
            )
            seed = 0
            while len(pending):
                seed += 1
                slots = self._displaced(pending, np.uint64(seed))
                is_placed = (
                    is_free[slots] & (np.bincount(slots.ravel())[slots] == 1)
                ).all(1)
                self._seeds[self._buckets(pending[is_placed, 0])] = seed
                is_free[slots[is_placed]] = False
                pending = pending[~is_placed]
        self._seeds[buckets[bucket_sizes == 1]] = ~np.flatnonzero(is_free)

    def slots(self, keys: pa.Array) -> np.ndarray:
        hashes = _hash_keys(keys)
        seeds = self._seeds[self._buckets(hashes)]
        return np.where(
            seeds < 0, ~seeds, self._displaced(hashes, seeds.astype(np.uint64))
        )

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % self.size).astype(np.int64)

    def _displaced(self, hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        return self._buckets(mix64(hashes + seeds))


def _hash_keys(keys: pa.Array) -> np.ndarray:
    data, offsets = to_utf8_bytes(keys)
    return hash_spans(data, offsets[:-1], offsets[1:])
